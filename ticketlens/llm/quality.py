"""Text quality from a small byte-level convolutional network, trained and run in NumPy.

A document's bytes become a few channels that say what kind of byte each is.
Overlapping chunks of ``WIDTH`` bytes, one every ``STEP`` bytes and together
covering the whole document, pass through learned filters.  The answers are
max-pooled within stretches of ``POOL`` chunks, a logistic layer turns each
stretch into evidence, and the mean evidence of all stretches becomes one
probability that the document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ticketlens.llm.batches import slices
from ticketlens.llm.sampling import few_per_label, labelled_passages

WIDTH, STEP, POOL, FILTERS = 32, 8, 64, 16
#: Documents with at least this score are kept.
KEEP_SCORE = 0.3
#: The training sample: so many passages of each label at most, each of so many characters.
PASSAGES, PASSAGE_CHARS = 1500, 1500
#: Training takes about so many steps, whatever the size of the sample.
STEPS, BATCH, RATE = 900, 64, 0.01


def _channels() -> np.ndarray:
    """Byte values to channels: lower case, upper case, digit, blank, line end, sentence mark, other mark, beyond ASCII."""
    table = np.zeros((256, 8), np.float32)
    for value in range(256):
        char = chr(value)
        kind = (7 if value > 127 else 0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit()
                else 4 if char == "\n" else 3 if char.isspace() else 5 if char in ".,;:?'\"-()" else 6)
        table[value, kind] = 1
    return table


CHANNELS = _channels()


@dataclass(frozen=True)
class QualityModel:
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float


def stretches(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all stretches, padded with blanks to a common shape, and the index of the text each belongs to."""
    span = (POOL - 1) * STEP + WIDTH
    forward = POOL * STEP
    rows, owner = [], []
    for index, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        for start in range(0, max(len(data) - (WIDTH - STEP), 1), forward):
            rows.append(data[start : start + span].ljust(span))
            owner.append(index)
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, span), np.array(owner, np.int64)


def _chunks(stretch_bytes: np.ndarray) -> np.ndarray:
    """All overlapping chunks as rows of channels."""
    channels = CHANNELS[stretch_bytes]
    windows = np.lib.stride_tricks.sliding_window_view(channels, WIDTH, axis=1)[:, ::STEP]
    return np.ascontiguousarray(windows.transpose(0, 1, 3, 2)).reshape(-1, WIDTH * 8)


def _forward(stretch_bytes: np.ndarray, model: QualityModel) -> np.ndarray:
    """Evidence (log-odds) of each stretch."""
    answers = (_chunks(stretch_bytes) @ model.filters + model.filter_bias).reshape(-1, POOL, FILTERS)
    return np.maximum(answers.max(axis=1), 0) @ model.weights + model.bias


def fit(good: list[str], bad: list[str], seed: int = 1) -> QualityModel:
    """Train by Adam on the log loss of stretches; every text weighs the same, however many stretches it has."""
    rng = np.random.default_rng(seed)
    data, owner = stretches([*good, *bad])
    target = (owner < len(good)).astype(np.float32)
    weight = (1 / np.bincount(owner))[owner].astype(np.float32)
    params = [rng.normal(0, 0.08, (WIDTH * 8, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
              rng.normal(0, 0.3, FILTERS).astype(np.float32), np.array(0.0, np.float32)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    steps = max(1, len(data) // BATCH)
    epochs = -(-STEPS // steps)
    for epoch in range(epochs):
        order = rng.permutation(len(data))
        for chosen in np.array_split(order, steps):
            chunks = _chunks(data[chosen])
            answers = (chunks @ params[0] + params[1]).reshape(-1, POOL, FILTERS)
            top = answers.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(answers, top[:, None], 1)[:, 0], 0)
            odds = pooled @ params[2] + params[3]
            error = (1 / (1 + np.exp(-odds)) - target[chosen]) * weight[chosen] / weight[chosen].sum()
            back = error[:, None] * params[2] * (pooled > 0)
            picked = chunks.reshape(-1, POOL, WIDTH * 8)[np.arange(len(chosen))[:, None], top]
            grads = [np.einsum("bfw,bf->wf", picked, back) + 1e-4 * params[0], back.sum(0), pooled.T @ error + 1e-4 * params[2], error.sum()]
            step += 1
            rate = RATE * (1 - epoch / epochs)
            for i, grad in enumerate(grads):
                first[i] = 0.9 * first[i] + 0.1 * grad
                second[i] = 0.999 * second[i] + 0.001 * grad * grad
                params[i] = params[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
                params[i] = np.asarray(params[i], np.float32)
    return QualityModel(params[0], params[1], params[2], float(params[3]))


def train(rows: DataFrame, text: str, label: str, passages: int = PASSAGES) -> QualityModel:
    """Fit on a bounded sample of rows labelled 1 (good) or 0 (bad), in their natural proportion."""
    sample = labelled_passages(rows, text, label, passages, PASSAGE_CHARS)
    return fit(sample.get(1, []) or ["Text."], sample.get(0, []) or ["#"])


def train_with_labels(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      label: str = "quality", passages: int = PASSAGES) -> QualityModel:
    """Fit on documents whose labels stand in a table of their own, joined by ``key``.

    About three times as many labels as passages are drawn first, so copies and
    empty texts can be left out.  They go to the tasks that read the documents; no text is shuffled.
    """
    drawn = few_per_label(labels, key, label, 3 * passages)
    return train(documents.select(key, text).join(F.broadcast(drawn), key), text, label, passages)


def probabilities(texts: list[str], model: QualityModel) -> np.ndarray:
    """One probability per text: the mean evidence of its stretches."""
    data, owner = stretches(texts)
    evidence = np.concatenate([_forward(data[i : i + 128], model) for i in range(0, len(data), 128)])
    mean = np.bincount(owner, evidence, len(texts)) / np.bincount(owner, minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(mean, -50, 50)))


def score(documents: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the column ``into`` (0 to 1) to every row; null and empty texts are scored as a blank.

    A column of that name that the rows already have is replaced.
    """
    documents = documents.drop(into)
    schema = StructType([*documents.schema.fields, StructField(into, DoubleType())])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = pd.DataFrame({"text": frame[text]})
            found = [probabilities(part["text"].tolist(), model) for part in slices([texts])]
            yield frame.assign(**{into: np.concatenate(found) if found else np.empty(0)})

    return documents.mapInPandas(run, schema)
