"""Language identification by compression.

Each language has a dictionary: raw text in that language that a zstandard
compressor may refer back to.  A document is compressed with every dictionary,
in blocks short enough that the dictionary matters for all of them, and the
language whose total is smallest is the closest.  If the runner-up is nearly as
small, the document is rejected: ``accepted`` is false and ``lang`` is ``und``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame

from ticketlens.llm.sampling import labelled_passages

#: The training sample: so many passages of so many characters a language at most.
PASSAGES, PASSAGE_CHARS = 400, 800
BLOCK_BYTES = 4096
LEVEL = 3
#: The least relative gap between the two smallest totals.
LEAST_MARGIN = 0.01
UNDETERMINED = "und"
#: Vowel signs and other marks belong to the letters before them; digits, fractions and Roman numeral signs are no letters.
_NO_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


@dataclass(frozen=True)
class LanguageModel:
    """Raw-content dictionary of each language."""

    dictionaries: dict[str, bytes]


def train(rows: DataFrame, text: str, lang: str, passages: int = PASSAGES, passage_chars: int = PASSAGE_CHARS) -> LanguageModel:
    """Build one dictionary per non-null ``lang`` from a bounded sample of passages."""
    sample = labelled_passages(rows, text, lang, passages, passage_chars)
    return LanguageModel({str(k): " ".join(map(letters_only, v)).encode() for k, v in sorted(sample.items()) if v})


def letters_only(text: str) -> str:
    """The text in lower case with everything but letters and the marks on them turned into single blanks."""
    return _NO_LETTERS.sub(" ", text.lower())


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def compressors(model: LanguageModel) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for lang, content in model.dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        made[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=False, write_content_size=False)
    return made


def closest_language(text: str | None, coders: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
    """``(closest, score, accepted)``; the score is the tempered probability of the closest language.

    Texts that are null or have no letter are ``und`` with score 0.
    """
    data = letters_only(text or "").encode("utf-8", "replace")
    if not coders or not has_letter(text or ""):
        return UNDETERMINED, 0.0, False
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = sorted((sum(len(coder.compress(block)) for block in blocks), lang) for lang, coder in coders.items())
    least = sizes[0][0]
    score = 1 / sum(math.exp(max(-700.0, (least - size) / 4)) for size, _ in sizes)
    accepted = len(sizes) == 1 or sizes[1][0] - least >= LEAST_MARGIN * sizes[1][0]
    return sizes[0][1], score, accepted


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang, closest, score, accepted`` for every row of ``doc_id, text``."""

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coders = compressors(model)
        for frame in frames:
            found = [closest_language(text, coders) for text in frame["text"]]
            made = pd.DataFrame(found, columns=["closest", "score", "accepted"])
            made["lang"] = made["closest"].where(made["accepted"], UNDETERMINED)
            made["doc_id"] = frame["doc_id"].to_numpy()
            yield made[["doc_id", "lang", "closest", "score", "accepted"]]

    return documents.select("doc_id", "text").mapInPandas(
        label, "doc_id long, lang string, closest string, score double, accepted boolean")
