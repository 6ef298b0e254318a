"""Sample documents so that their tokens meet target shares of sources, languages and topics.

Tokens are summed for each combination of source, language and topic.
Iterative proportional fitting scales this small table until its sums by
source, by language and by topic all match their targets; no cell may exceed
the tokens it has.  A cell's probability is its fitted over its real tokens, and
a document is chosen if a hash of it falls below that probability.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARGINS = ("source", "lang", "topic")
#: Share of all tokens to keep.
KEEP = 0.5
#: Without given targets, each category's share of tokens is raised to this power, which lifts the rare ones.
SMOOTHING = 0.7
ROUNDS, TOLERANCE = 200, 1e-6
#: Up to so many combinations of categories are sent to all tasks; more are joined by shuffling.
BROADCAST_CELLS = 50_000


def topic(text: Column) -> Column:
    """What a text is about, as far as its form shows: tables, code-like marks, or prose by length."""
    length = F.greatest(F.length(text), F.lit(1))
    bars = length - F.length(F.replace(text, F.lit("|"), F.lit("")))
    marks = length - F.length(F.translate(text, "#$%&*={}<>_", ""))
    return (F.when(text.isNull() | (F.length(text) == 0), "empty").when(bars * 50 > length, "table")
            .when(marks * 50 > length, "markup").when(length < 1000, "note").otherwise("article"))


def fit_cells(cells: np.ndarray, tokens: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """Rake ``tokens`` of cells with category numbers ``cells`` (one column a margin) to ``targets`` (tokens a category)."""
    fitted = tokens * min(1.0, targets[0].sum() / max(tokens.sum(), 1e-9))
    for _ in range(ROUNDS):
        before = fitted
        for column, target in enumerate(targets):
            sums = np.bincount(cells[:, column], fitted, len(target))
            fitted = np.minimum(fitted * (target / np.maximum(sums, 1e-12))[cells[:, column]], tokens)
        if np.abs(fitted - before).max(initial=0) <= TOLERANCE * max(tokens.max(initial=0), 1):
            break
    return fitted


def _shares(values: list[str], column: np.ndarray, tokens: np.ndarray, given: Mapping[str, float] | None) -> np.ndarray:
    if given is not None:
        wanted = np.array([float(given.get(v, 0.0)) for v in values])
    else:
        wanted = np.bincount(column, tokens, len(values)) ** SMOOTHING
    return wanted / max(wanted.sum(), 1e-12)


def sampling_plan(documents: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, keep: float = KEEP) -> DataFrame:
    """Add ``topic, tokens, probability, chosen`` to every document.

    ``targets`` maps ``source``, ``lang`` or ``topic`` to the wanted share of
    each category; a category left out gets none.  Null categories count as the
    category ``""``.  A ``topic`` that the documents already have is used; without
    one it is told from the form of the text.  Existing columns of the other
    three names are replaced.  Only one row per combination of categories reaches the driver.
    """
    if "topic" not in documents.columns:
        documents = documents.withColumn("topic", topic(F.col("text")))
    cell = [F.coalesce(F.col(m).cast("string"), F.lit("")).alias(f"__{m}") for m in MARGINS]
    words = F.size(F.split(F.coalesce("text", F.lit("")), " ")).cast("long")
    described = documents.withColumn("tokens", words).select("*", *cell)
    keys = [f"__{m}" for m in MARGINS]
    found = described.groupBy(*keys).agg(F.sum("tokens").alias("tokens")).orderBy(*keys).collect()
    tokens = np.array([r.tokens for r in found], float)
    names, columns = [], []
    for key in keys:
        values = sorted({r[key] for r in found})
        place = {v: i for i, v in enumerate(values)}
        names.append(values)
        columns.append(np.array([place[r[key]] for r in found], np.int64))
    cells = np.stack(columns, axis=1)
    given = targets or {}
    wanted = [keep * tokens.sum() * _shares(n, c, tokens, given.get(m)) for n, c, m in zip(names, columns, MARGINS)]
    chance = fit_cells(cells, tokens, wanted) / np.maximum(tokens, 1e-12)
    rows = [(*[r[k] for k in keys], float(p)) for r, p in zip(found, chance)]
    table = documents.sparkSession.createDataFrame(rows, ", ".join(f"{k} string" for k in keys) + ", probability double")
    if len(rows) <= BROADCAST_CELLS:
        table = F.broadcast(table)
    place = F.xxhash64(F.lit("mixing"), F.col("doc_id"), F.col("text")) / F.lit(2.0**64) + 0.5
    return (described.drop("probability", "chosen").join(table, keys, "left").drop(*keys)
            .withColumn("chosen", place < F.coalesce("probability", F.lit(0.0))))
