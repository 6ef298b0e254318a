"""Splits and folds: disjoint, complete, sized as promised, independent of partitioning."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from ticketlens.operators import splits
from ticketlens.plans import model_inputs, workload


def _rows(df) -> Counter:
    return Counter((r.incident_id, r.high_priority, r.split) for r in df.collect())


def test_stratified_split_sizes_and_partitioning(spark, small_dir):
    labels = workload.ticket_labels(spark, small_dir).select("incident_id", "high_priority")
    a = splits.stratified_split(labels, "high_priority")
    b = splits.stratified_split(labels.repartition(7), "high_priority")
    ka = _rows(a)
    assert ka == _rows(b)
    sizes = Counter((hp, s) for (_, hp, s), n in ka.items() for _ in range(n))
    for hp in (0, 1):
        n_c = sizes[(hp, "test")] + sizes[(hp, "train")]
        assert sizes[(hp, "test")] == -(-n_c // 5)


def test_folds_balanced(spark, small_dir):
    folds = model_inputs.stratified_folds(spark, small_dir)
    counts = Counter((r.high_priority, r.fold) for r in folds.collect())
    for hp in (0, 1):
        sizes = [counts[(hp, f)] for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_chronological_split_order(spark, small_dir):
    split = model_inputs.chronological_split(spark, small_dir)
    last_train = split.filter("split = 'train'").agg(F.max("open_time")).first()[0]
    first_test = split.filter("split = 'test' AND open_time IS NOT NULL").agg(F.min("open_time")).first()[0]
    assert first_test is None or last_train <= first_test


def test_exact_cuts_with_ties_nulls_and_every_share(spark):
    rows = [(f"T{i % 40}" if i % 7 else None, i % 3 or None, None if i % 5 == 0 else f"2024-01-01 {i % 24:02d}:{i % 60:02d}:00") for i in range(300)]
    df = spark.createDataFrame(rows, "incident_id string, label int, at string").withColumn("open_time", F.col("at").cast("timestamp"))
    sizes = Counter(label for _, label, _ in rows)
    for share in (0.0, 0.2, 0.5, 1.0):
        found = splits.stratified_split(df, "label", share).collect()
        tests = Counter(r.label for r in found if r.split == "test")
        assert len(found) == 300 and all(tests[c] == math.ceil(n * share) for c, n in sizes.items())
        timed = splits.chronological_split(df, train_share=share).collect()
        train = [r.open_time or dt.datetime.max for r in timed if r.split == "train"]
        later = [r.open_time or dt.datetime.max for r in timed if r.split == "test"]
        assert (len(timed), len(train)) == (300, math.floor(300 * share))
        assert max(train, default=dt.datetime.min) <= min(later, default=dt.datetime.max)
    folds = Counter((r.label, r.fold) for r in splits.stratified_folds(df, "label").collect())
    assert all(abs(folds[c, f] - n / 3) < 1 for c, n in sizes.items() for f in range(3))
    assert splits.stratified_split(df.limit(0), "label").count() == splits.chronological_split(df.limit(0)).count() == 0
