"""Trees learn from counts of equal rows as they do from the rows themselves."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ticketlens.learn import features, grouping, learners, tasks
from ticketlens.learn.tasks import LearnerSpec, TaskSpec, train_task
from ticketlens.operators.metrics import binary_metrics, macro_metrics


def _tickets(spark, n):
    """Made-up tickets: two categories and a number that differs in every row decide the class with some noise."""
    chance = F.crc32(F.col("id").cast("string")) % 100
    return spark.range(n).select(
        F.format_string("IM%010d", "id").alias("incident_id"), F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"),
        F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("ci_cat"), (chance + F.col("id") / n).alias("number_cnt"),
        ((chance > 60) & (F.col("id") % 7 > 0)).cast("int").alias("late"))


def _task(n):
    forest = {"numTrees": [5], "maxDepth": [3], "minInstancesPerNode": [2]}
    return TaskSpec("late", "late", False, "one_hot", ["ci_cat"], ["number_cnt"], lambda spark, _: _tickets(spark, n),
                    [LearnerSpec("logistic_regression", "logistic", None), LearnerSpec("random_forest", "forest", "balanced", forest)])


def _prepared(spark, n, kinds):
    spec = _task(n)
    rows = tasks.task_rows(spec, spark, "").withColumn("fold", (F.col("number_cnt") % 3).cast("int"))
    return tasks._prepare(spec, tasks.fit_features(spec, rows.where("split = 'train'")), rows, n, kinds)


def test_rows_to_train_trees_on_are_bounded(spark):
    small, large = (_prepared(spark, n, {"forest"})["forest"].vectors for n in (30_000, 90_000))
    assert [v.agg(F.sum("rows")).first()[0] for v in (small, large)] == [30_000, 90_000]
    assert large.count() < 1.3 * small.count() < 30_000


def test_only_one_of_many_equal_tickets_is_encoded(spark, monkeypatch):
    encoded = []

    class Watched:
        """Notes how many rows have all their features made."""

        def __init__(self, stage):
            self.stage = stage

        def transform(self, rows):
            if "n" in rows.columns:
                encoded.append(rows.count())
            return self.stage.transform(rows)

    spec = _task(30_000)
    rows = tasks.task_rows(spec, spark, "").withColumn("fold", (F.col("number_cnt") % 3).cast("int"))
    feats = tasks.fit_features(spec, rows)
    feats.stage = Watched(feats.stage)
    monkeypatch.setattr(tasks, "_vectors", lambda rows, keys, *_: rows)
    vectors = tasks._prepare(spec, feats, rows, 30_000, {"forest"})["forest"]
    assert len(encoded) == 1 and encoded[0] < 5000
    assert vectors.agg(F.sum("rows")).first()[0] == 30_000


@pytest.mark.parametrize("gaps", [False, True])
def test_dummies_have_mean_0_and_deviation_1(spark, gaps):
    level = F.when(F.col("id") % 5 > (0 if gaps else -1), F.concat(F.lit("it's "), F.col("id") % 7 % 4))
    rows = spark.range(500).select(level.alias("ci_cat"), level.alias("kb_number"), F.col("id").cast("double").alias("x"))
    fitted = features.fit_one_hot_scaled(rows, ["ci_cat", "kb_number"], ["x"])
    found = fitted.stage.transform(rows)
    assert len(fitted.feature_cols) == 7
    for c in fitted.feature_cols:
        assert tuple(found.agg(F.avg(c), F.stddev_pop(c)).first()) == pytest.approx((0, 1))


def test_partitions_of_whole_tables_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_SPREAD_ROWS", 1000)
    monkeypatch.setattr(tasks, "_MOST_ROWS_PER_TASK", 500)
    monkeypatch.setattr(tasks, "_ROWS_PER_TASK", 100)
    vectors = _prepared(spark, 20_000, {"logistic"})["logistic"].vectors
    assert vectors.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1000


def test_model_of_grouped_rows_reproduces_its_metrics(spark, tmp_path):
    spec = _task(30_000)
    result = train_task(spark, "", spec, models_root=str(tmp_path))
    test = tasks.task_rows(spec, spark, "").where("split = 'test'")
    for row in result.leaderboard.collect():
        found = binary_metrics(PipelineModel.load(result.model_paths[row.model]).transform(test)).first()
        assert (found.accuracy, found.precision, found.recall) == pytest.approx((row.test_accuracy, row.test_precision, row.test_recall))
        assert row.test_recall > 0.5


def test_boosting_on_groups_equals_boosting_on_rows(spark):
    rows = spark.range(3000).select((F.crc32(F.col("id").cast("string")) % 3 > F.col("id") % 4).cast("double").alias("label"),
                                    (F.col("id") % 4).cast("double").alias("x"), (F.col("id") % 6).cast("double").alias("y"))
    grouped = grouping.grouped_rows(rows, ["label", "x", "y"])
    assert grouped.count() < 200
    vectors = learners.assembler(["x", "y"])
    each, few = (learners.fit(learners.boosted(), vectors.transform(t), {"maxIter": 5, "maxDepth": 3})
                 for t in (rows.withColumn("weight", F.lit(1.0)), grouped.withColumn("weight", F.col("rows"))))
    both = learners.class_probabilities(few, learners.class_probabilities(each, vectors.transform(rows), "each"), "few")
    for row in both.select("each", "few").distinct().collect():
        assert row.each == pytest.approx(row.few)


@pytest.mark.parametrize("metrics", [binary_metrics, macro_metrics])
def test_metrics_count_the_rows_that_each_stands_for(spark, metrics):
    rows = spark.createDataFrame([(0.0, 0, 2.0), (1.0, 0, 1.0), (1.0, 1, 3.0), (0.0, 1, 1.0)], "label double, prediction int, rows double")
    repeated = rows.select("label", "prediction", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    assert metrics(rows, rows="rows").first() == metrics(repeated).first()
