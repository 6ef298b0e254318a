"""Bounded, repeatable samples of labelled passages for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_passages(rows: DataFrame, text: str, label: str, per_label: int, passage_chars: int) -> dict[object, list[str]]:
    """At most ``per_label`` different passages for each non-null label, from texts all over the table.

    A text is chosen by a hash of its content, so copies count once however
    many there are, and the same rows always give the same sample.  A passage
    is up to ``passage_chars`` characters from a random place of its text.
    Labels are assumed to be few (classes, languages).
    """
    hashed = rows.where(F.col(label).isNotNull() & (F.length(text) > 0)).select(
        F.col(label).alias("label"), F.col(text).alias("text"), F.xxhash64(F.lit("sample"), F.col(text)).alias("h"))
    sizes = {r.label: r.n for r in hashed.groupBy("label").agg(F.approx_count_distinct("h").alias("n")).collect()}
    if not sizes:
        return {}
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, 1.3 * per_label / max(n, 1) + 20 / max(n, 1))))])
    position = F.col("h") / F.lit(2.0**64) + 0.5
    room = F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1
    passage = F.substring("text", (F.pmod(F.xxhash64("h"), room) + 1).cast("int"), F.lit(passage_chars))
    chosen = (hashed.where(position < share[F.col("label")]).select("label", "h", passage.alias("passage"))
              .groupBy("label", "h").agg(F.min("passage").alias("passage")).collect())
    picked: dict[object, list[str]] = {k: [] for k in sizes}
    for row in sorted(chosen, key=lambda r: r.h):
        if len(picked[row.label]) < per_label:
            picked[row.label].append(row.passage)
    return picked


def few_per_label(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """``key, label`` of about ``per_label`` rows of each non-null label, chosen by a hash of the key.

    The result is small enough to send to all tasks whatever the size of
    ``rows``.  Labels are assumed to be few.
    """
    known = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label)
    sizes = known.groupBy(label).count().collect()
    if not sizes:
        return known
    share = F.create_map(*[x for value, n in sizes for x in (F.lit(value), F.lit(min(1.0, per_label / n)))])
    return known.where(F.xxhash64(F.lit("few"), F.col(key)) / F.lit(2.0**64) + 0.5 <= share[F.col(label)])
