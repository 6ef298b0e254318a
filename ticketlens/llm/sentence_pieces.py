"""SentencePiece encoding and decoding over a given piece vocabulary.

An Aho-Corasick automaton over the bytes of all pieces reads each word once.  At
every position its output links list the pieces that end there, and the best
score of the position is relaxed with each (Viterbi).  Characters without a
piece fall back to byte pieces, so every text decodes to exactly itself.

Models made by byte-pair encoding number their merges instead of scoring pieces.
For them a piece only counts after a piece that no merge would join it to, which
leaves one candidate at each position: the one that the merges themselves give.

Pieces hold a blank only at their start, so words are encoded independently and
each different word once; the automaton steps through many words in parallel.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

from ticketlens.llm.batches import slices

MODEL_FILE = "piece_bpe_32k.model"
#: Words remembered by each Python worker; the memory is emptied when full.
REMEMBERED = 800_000
_BYTE_SCORE = -1e6
_WORD = re.compile(rb"\n| *[^ \n]+| +")


class Neighbours(dict):
    """Which pieces merging leaves next to each other, by ``left id * number of pieces + right id``.

    While a piece is built up, its last part grows through a few stages, and so
    does the first part of the piece after it.  The two pieces stay apart unless
    a merge across their border comes up while both of its parts exist.
    """

    def __init__(self, content: list[bytes], ranks: dict[bytes, float]):
        super().__init__()
        self.content, self.ranks = content, ranks
        self.blanks = sorted((len(piece) for piece in ranks if not piece.strip(b" ")), reverse=True)
        #: Stages of the last and of the first part of each piece: content, and the ranks between which it exists.
        self.last: dict[bytes, list[tuple[bytes, float, float]]] = {}
        self.first: dict[bytes, list[tuple[bytes, float, float]]] = {}
        for piece in sorted(ranks, key=lambda piece: (ranks[piece], len(piece))):
            if not piece.strip(b" "):
                # Merges of blanks come after all others.
                self.last[piece] = self.first[piece] = [(b" ", 0.0, ranks[piece])]
            elif len(piece.decode()) == 1:
                self.last[piece] = self.first[piece] = [(piece, 0.0, math.inf)]
        for piece in sorted(ranks, key=ranks.__getitem__):
            if piece not in self.last:
                self._add(piece, ranks[piece])

    def _add(self, piece: bytes, rank: float) -> None:
        """Find the two parts that merging joins to ``piece`` in the end; a piece without any never comes about."""
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in self.last and right in self.first and self._apart(left, right, rank):
                self.last[piece] = [*_until(self.last[right], rank), (piece, rank, math.inf)]
                self.first[piece] = [*_until(self.first[left], rank), (piece, rank, math.inf)]
                return

    def _apart(self, left: bytes, right: bytes, before: float = math.inf) -> bool:
        for a, a_from, a_until in self.last[left]:
            for b, b_from, b_until in self.first[right]:
                rank = self.ranks.get(a + b)
                if rank is not None:
                    moment = max(rank, a_from, b_from)
                    # Of equal merges the one further left comes first.
                    if moment < a_until and moment <= b_until and moment < before:
                        return False
        return True

    def __missing__(self, pair: int) -> bool:
        left, right = (self.content[i] for i in divmod(pair, len(self.content)))
        if right not in self.first:
            found = False
        elif left not in self.last:
            found = True
        elif not (left + right).strip(b" "):
            # Runs of blanks are taken from the left, as long as possible.
            length = len(left) + len(right)
            longest = next(n for n in self.blanks if n <= length)
            found = len(left) == longest
        else:
            found = self._apart(left, right)
        self[pair] = found
        return found


def _until(stages: list[tuple[bytes, float, float]], rank: float) -> list[tuple[bytes, float, float]]:
    *earlier, (piece, start, _) = stages
    return [*earlier, (piece, start, rank)]


@dataclass(frozen=True)
class Pieces:
    """Vocabulary and automaton: state by state and byte, the piece that ends there, and the next shorter one."""

    content: list[bytes]
    byte_ids: np.ndarray
    step: np.ndarray
    ending: np.ndarray
    shorter: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    #: For models made by byte-pair encoding only.
    neighbours: Neighbours | None


def model_bytes(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def load(model: bytes) -> Pieces:
    """Build the automaton level by level: a state's row is that of its longest proper suffix plus its own children."""
    source = sentencepiece.SentencePieceProcessor(model_proto=model)
    content, byte_ids, words = [], np.full(256, source.unk_id(), np.int32), {}
    for i in range(source.get_piece_size()):
        piece = source.id_to_piece(i)
        if source.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            content.append(bytes([int(piece[3:5], 16)]))
        elif source.is_control(i) or source.is_unknown(i):
            content.append(b"")
        else:
            content.append(piece.replace("▁", " ").encode())
            words[content[-1]] = i
    if any(b"\n" in w or re.search(rb"[^ ] ", w) for w in words):
        raise ValueError("pieces with line ends or inner blanks are not supported")
    children: list[dict[int, int]] = [{}]
    depth, piece_of = [0], [-1]
    for word, i in words.items():
        state = 0
        for byte in word:
            if byte not in children[state]:
                children[state][byte] = len(children)
                children.append({})
                depth.append(depth[state] + 1)
                piece_of.append(-1)
            state = children[state][byte]
        piece_of[state] = i
    edges = np.array([(s, b, c) for s, out in enumerate(children) for b, c in out.items()], np.int32).reshape(-1, 3)
    step = np.zeros((len(children), 256), np.int32)
    suffix, ending = np.zeros(len(children), np.int32), np.array(piece_of, np.int32)
    shorter = np.full(len(children), -1, np.int32)
    level_of = np.array(depth)[edges[:, 0]]
    for level in range(int(level_of.max(initial=0)) + 1):
        start, byte, child = edges[level_of == level].T
        if level:
            suffix[child] = step[suffix[start], byte]
        step[start, byte] = child
        step[child] = step[suffix[child]]
        link = suffix[child]
        shorter[child] = np.where(ending[link] >= 0, link, shorter[link])
    lengths = np.array([len(c) for c in content], np.int32)
    # Runs of blanks carry a mark instead of a score; they rank just below all scored pieces.
    scores = np.maximum([source.get_score(i) for i in range(len(content))], -float(len(content)))
    # Merges are numbered; logarithms of probabilities are never all whole numbers.
    merged = all(source.get_score(i).is_integer() for i in words.values())
    neighbours = Neighbours(content, {word: -source.get_score(i) for word, i in words.items()}) if merged else None
    return Pieces(content, byte_ids, step, ending, shorter, lengths, scores, neighbours)


def encode_words(words: list[bytes], pieces: Pieces) -> list[bytes]:
    """The best-scoring pieces of each word, as the bytes of 32-bit ids."""
    order = sorted(range(len(words)), key=lambda i: -len(words[i]))
    result = [b""] * len(words)
    at = 0
    while at < len(order):
        width = len(words[order[at]])
        chosen = order[at : at + max(1, min(20_000, 2_000_000 // max(width, 1)))]
        at += len(chosen)
        for i, found in zip(chosen, _lockstep([words[i] for i in chosen], width, pieces)):
            result[i] = found
    return result


def _lockstep(words: list[bytes], width: int, pieces: Pieces) -> Iterator[bytes]:
    """Encode words sorted by falling length, all at the same position at a time."""
    lengths = np.array([len(w) for w in words])
    data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width).T
    best = np.zeros((width + 1, len(words)))
    last = np.zeros((width + 1, len(words)), np.int32)
    state = np.zeros(len(words), np.int32)
    for t in range(width):
        live = int(np.searchsorted(-lengths, -t, side="left"))
        state = pieces.step[state[:live], data[t, :live]]
        top, piece = best[t, :live] + _BYTE_SCORE, pieces.byte_ids[data[t, :live]]
        hit = np.where(pieces.ending[state] >= 0, state, pieces.shorter[state])
        rows = np.flatnonzero(hit >= 0)
        hit = hit[rows]
        while len(rows):
            ending = pieces.ending[hit]
            start = t + 1 - pieces.lengths[ending]
            score = best[start, rows] + pieces.scores[ending]
            better = score > top[rows]
            if pieces.neighbours is not None:
                follows = np.flatnonzero(start > 0)
                pairs = last[start[follows], rows[follows]].astype(np.int64) * len(pieces.content) + ending[follows]
                better = np.ones(len(rows), bool)
                better[follows] = list(map(pieces.neighbours.__getitem__, pairs.tolist()))
            top[rows[better]], piece[rows[better]] = score[better], ending[better]
            hit = pieces.shorter[hit]
            # No other piece can follow once merging has given one.
            more = hit >= 0 if pieces.neighbours is None else (hit >= 0) & ~better
            rows, hit = rows[more], hit[more]
        best[t + 1, :live], last[t + 1, :live] = top, piece
    trail, place, rows = [], lengths.copy(), np.arange(len(words))
    while (place > 0).any():
        taken = np.where(place > 0, last[place, rows], -1)
        trail.append(taken)
        place = np.where(taken >= 0, place - pieces.lengths[taken], 0)
    if not trail:
        return iter([b""] * len(words))
    ids = np.stack(trail[::-1], axis=1)
    ends = np.cumsum((ids >= 0).sum(axis=1)) * 4
    packed = ids[ids >= 0].astype(np.int32).tobytes()
    return (packed[start:end] for start, end in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist()))


def decode_ids(ids: np.ndarray, pieces: Pieces) -> str:
    """The text of an array of token ids."""
    return b"".join(map(pieces.content.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


class Encoder:
    """Encodes texts, remembering the pieces of words it has met."""

    def __init__(self, model: bytes):
        self.pieces = load(model)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [_WORD.findall(b" " + text.encode("utf-8", "replace")) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set(chain.from_iterable(split)).difference(self.known))
        self.known.update(zip(new, encode_words(new, self.pieces)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]


def encode(documents: DataFrame, model: bytes | None = None) -> DataFrame:
    """``doc_id, ids, n_tokens, exact`` for every row of ``doc_id, text``.

    ``exact`` says whether the ids decode to the same text.  A null text has
    null ids, an empty one none.
    """
    content = model if model is not None else model_bytes()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(content)
        for frame in frames:
            missing = frame["text"].isna().to_numpy()
            at = 0
            for part in slices([frame]):
                texts = part["text"].tolist()
                ids = encoder.encode(texts)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "ids": [None if gone else i for i, gone in zip(ids, missing[at : at + len(part)])],
                    "n_tokens": [len(i) for i in ids],
                    "exact": [decode_ids(i, encoder.pieces) == t for i, t in zip(ids, texts)],
                })
                at += len(part)

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, ids array<int>, n_tokens long, exact boolean")


def decode(encoded: DataFrame, model: bytes | None = None) -> DataFrame:
    """``doc_id, text`` for every row of ``doc_id, ids``; null ids give a null text."""
    content = model if model is not None else model_bytes()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = load(content)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text": [None if i is None else decode_ids(i, pieces) for i in frame["ids"]]})

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, text string")
