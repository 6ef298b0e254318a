"""Model jobs: metrics are well formed, saved models reproduce test metrics, signal is found."""

from __future__ import annotations

import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import OneVsRestModel
from pyspark.sql import functions as F

from ticketlens.learn import features, learners, tasks
from ticketlens.learn.registry import Candidate, ModelRegistry
from ticketlens.learn.tasks import LearnerSpec, TaskSpec, scored, task_rows, train_task
from ticketlens.operators.metrics import binary_metrics
from ticketlens.plans import models
from ticketlens.sources.tables import read_tickets


@pytest.fixture(scope="module")
def priority_result(spark, small_dir):
    spec = TaskSpec(models.PRIORITY.name + "_test", models.PRIORITY.label, False, "one_hot",
                    models.PRIORITY.categorical, models.PRIORITY.numeric, models.PRIORITY.rows,
                    [LearnerSpec("logistic_regression", "logistic", None),
                     LearnerSpec("random_forest", "forest", "balanced", learners.PRIORITY_FOREST)])
    return spec, train_task(spark, small_dir, spec)


def test_metrics_in_unit_interval_and_f1_harmonic(priority_result):
    _, result = priority_result
    for row in result.leaderboard.collect():
        for split in ("train", "test"):
            p, r, f1 = row[f"{split}_precision"], row[f"{split}_recall"], row[f"{split}_f1"]
            assert all(0.0 <= v <= 1.0 for v in (p, r, f1, row[f"{split}_accuracy"]))
            expected = 0.0 if p + r == 0 else 2 * p * r / (p + r)
            assert f1 == pytest.approx(expected)


def test_saved_model_reproduces_test_metrics(spark, small_dir, priority_result):
    spec, result = priority_result
    board = {r.model: r for r in result.leaderboard.collect()}
    rows = task_rows(spec, spark, small_dir).filter(F.col("split") == "test")
    for name, path in result.model_paths.items():
        scored = PipelineModel.load(path).transform(rows)
        m = binary_metrics(scored).first()
        assert m.recall == pytest.approx(board[name].test_recall)
        assert m.accuracy == pytest.approx(board[name].test_accuracy)


def test_search_scores_name_one_choice(spark, small_dir, priority_result):
    _, result = priority_result
    chosen = [s for s in result.scores if s["chosen"]]
    assert len(chosen) == 1 and all(0.0 <= s["mean_score"] <= 1.0 for s in result.scores)


def test_forest_beats_majority_recall(priority_result):
    _, result = priority_result
    board = {r.model: r for r in result.leaderboard.collect()}
    # The majority baseline has recall 0; weighted forests must find some of the planted signal.
    assert board["random_forest"].train_recall > 0.0


def test_candidates_come_from_the_grid_of_their_task(priority_result):
    _, result = priority_result
    tried = [json.loads(s["params"]) for s in result.scores]
    assert len(tried) == learners.QUICK_SETTINGS * len(learners.QUICK_SIZES["numTrees"])
    assert all(value in learners.PRIORITY_FOREST[name] for combo in tried for name, value in combo.items() if name != "numTrees")
    assert len(learners.candidates(learners.PRIORITY_FOREST, None)) == 108
    thirty = learners.candidates(learners.PRIORITY_BOOSTED, 30)
    assert len({json.dumps(c) for c in thirty}) == 30 and thirty == learners.candidates(learners.PRIORITY_BOOSTED, 30)


def test_tasks_search_enough_candidates():
    tried = {task: [len(learners.chosen_candidates(ls.grid, ls.n_candidates, learners.SAMPLED)) for ls in spec.learners[1:]]
             for task, spec in models.TASKS.items()}
    assert tried == {"priority": [108, 30, 20], "routing": [25, 25, 25], "rfc": [20, 20, 20], "failure": [20, 20, 20]}


def test_boosting_per_class_runs_all_rounds_and_can_be_saved(spark, tmp_path):
    rows = spark.range(300).select((F.col("id") % 3).cast("double").alias("label"), (F.col("id") % 3 * 2.0).alias("x"),
                                   F.lit(1.0).alias("weight"))
    rows = learners.assembler(["x"]).transform(rows)
    base = learners.boosted()
    model = learners.fit(learners.one_vs_rest(base), rows, {"maxIter": 12, "maxDepth": 2, "stepSize": 0.5})
    assert all(m.getNumTrees == 12 for m in model.models)
    model.save(str(tmp_path / "model"))
    assert OneVsRestModel.load(str(tmp_path / "model")).transform(rows).where("prediction != label").isEmpty()


@pytest.mark.parametrize("levels", [10, 10_000])
def test_frequency_encoding_is_part_of_the_stage(spark, levels):
    train = spark.range(levels).select(F.concat(F.lit("kb"), "id").alias("kb_number"), F.col("id").cast("double").alias("x"))
    fitted = features.fit_frequency_scaled(train, ["kb_number"], ["x"])
    rows = spark.createDataFrame([("kb3", 1.0), ("unseen", 2.0), (None, None)], "kb_number string, x double")
    found = [r.f_kb_number for r in fitted.stage.transform(rows).collect()]
    assert found == pytest.approx([1 / levels, 0, 0])


def test_shares_are_found_among_few_values_however_many_there_are(spark):
    # Made-up categories, some with characters that need escaping.
    rows = spark.range(5000).select(F.concat(F.lit("it's \\ \"é\n"), "id").alias("value"), F.col("id").cast("double").alias("number"))
    values = [tuple(r) for r in rows.select("*", F.xxhash64("value")).collect()]
    lookup = features._lookup("value", values)
    searched = lookup.removeprefix("try_element_at(").removesuffix(", value)")
    assert rows.selectExpr(f"max(size({searched}))").first()[0] < 15
    assert rows.where(f"{lookup} is distinct from number").isEmpty()


def test_gaps_take_training_values(spark):
    train = spark.createDataFrame([("a", 0.0), ("a", 100.0), ("b", None)], "ci_cat string, closure_hours double")
    stage = features.fit_frequency_scaled(train, ["ci_cat"], ["closure_hours"]).stage
    gap, same = stage.transform(spark.createDataFrame([(None, None), ("a", 95.0)], train.schema)).collect()
    assert (gap.f_ci_cat, gap.f_closure_hours) == (same.f_ci_cat, same.f_closure_hours)


def test_every_new_ticket_is_scored_alike_alone_and_in_a_batch(spark, small_dir, tmp_path):
    saved = {}
    for task in (models.PRIORITY, models.RFC):
        spec = TaskSpec(task.name, task.label, False, task.encoding, task.categorical, task.numeric, task.rows,
                        [LearnerSpec("logistic_regression", "logistic", None)])
        result = train_task(spark, small_dir, spec, models_root=str(tmp_path / task.name))
        saved[task.name] = PipelineModel.load(result.model_paths["logistic_regression"])
        test = saved[task.name].transform(task_rows(spec, spark, small_dir).filter("split = 'test'"))
        assert binary_metrics(test).first().recall == pytest.approx(result.leaderboard.first().test_recall)
    tickets = read_tickets(spark, small_dir).limit(40).withColumn("priority", F.lit(None).cast("int")).cache()
    together = sorted(map(tuple, models.score_tickets(saved, tickets).collect()))
    assert len(together) == 40 and all(None not in row for row in together)
    one = together[7][0]
    assert set(map(tuple, models.score_tickets(saved, tickets.filter(F.col("incident_id") == one)).collect())) == {
        row for row in together if row[0] == one}


def _noisy(spark, classes, n=400):
    """Made-up rows whose class depends on ``x`` with much noise."""
    label = F.when(F.crc32(F.col("id").cast("string")) % 3 == 0, F.crc32(F.concat(F.lit("a"), "id")) % classes).otherwise(F.col("id") % classes)
    rows = spark.range(n).select(label.cast("double").alias("label"), (F.col("id") % classes + F.col("id") % 7 / 5).alias("x"),
                                 (F.col("id") % 11).cast("double").alias("y"), F.lit(1.0).alias("weight"), (F.col("id") % 3).alias("fold"))
    return learners.assembler(["x", "y"]).transform(rows)


@pytest.mark.parametrize("classes", [2, 3])
def test_first_trees_equal_a_fit_with_that_many_rounds(spark, classes):
    rows = _noisy(spark, classes)
    estimator = learners.boosted() if classes == 2 else learners.one_vs_rest(learners.boosted())
    long, short = (learners.fit(estimator, rows, {"maxIter": n, "maxDepth": 2}) for n in (8, 3))
    both = learners.class_probabilities(short, learners.class_probabilities(learners.first_trees(long, 3), rows, "first"), "fitted")
    for row in both.select("first", "fitted").distinct().collect():
        assert row.first == pytest.approx(row.fitted)


def test_search_scores_equal_separate_fits(spark):
    rows = _noisy(spark, 2)
    combos = [{"maxIter": n, "maxDepth": d} for d in (1, 3) for n in (2, 5)]
    found = learners.search(rows, learners.boosted(), "maxIter", combos, multiclass=False)
    for combo, score in zip(combos, found):
        recalls = []
        for fold in range(3):
            model = learners.fit(learners.boosted(), rows.where(F.col("fold") != fold), combo)
            recalls.append(binary_metrics(model.transform(rows.where(F.col("fold") == fold))).first().recall)
        assert score == pytest.approx(sum(recalls) / 3)


def test_forest_of_first_trees(spark):
    model = learners.fit(learners.forest(), _noisy(spark, 3), {"numTrees": 6, "maxDepth": 3})
    assert len(learners.first_trees(model, 4).trees) == 4
    first = learners.class_probabilities(learners.first_trees(model, 6), learners.class_probabilities(model, _noisy(spark, 3), "all"), "first")
    assert first.where("first != all").isEmpty()


def test_forest_that_remembers_places_grows_the_same_trees(spark):
    plain, remembering = learners.forest(), tasks._remembering(learners.forest(), 400, 6)
    assert remembering.getCacheNodeIds() and not tasks._remembering(learners.forest(), 10**9, 6).getCacheNodeIds()
    trees = [[t.toDebugString.split("\n", 1)[1] for t in learners.fit(f, _noisy(spark, 3), {"numTrees": 6, "maxDepth": 4}).trees]
             for f in (plain, remembering)]
    assert trees[0] == trees[1]


def test_probabilities_add_up_and_agree_with_the_prediction(spark):
    rows = _noisy(spark, 3)
    model = learners.fit(learners.one_vs_rest(learners.boosted()), rows, {"maxIter": 3, "maxDepth": 2})
    voted = model.transform(rows).select("features", F.col("prediction").alias("voted"))
    for row in learners.class_probabilities(model, voted).withColumn("likeliest", learners.likeliest("probabilities")).collect():
        assert sum(row.probabilities) == pytest.approx(1) and all(0 <= p <= 1 for p in row.probabilities)
        assert row.likeliest == row.voted


def test_same_rows_are_trained_once(spark, small_dir, priority_result):
    spec, result = priority_result
    assert train_task(spark, small_dir, spec).model_paths == result.model_paths


def test_publications_keep_earlier_versions(spark, small_dir, tmp_path, priority_result):
    spec, result = priority_result
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    with pytest.raises(FileNotFoundError, match="no published models for priority"):
        registry.latest("tickets", ["priority"])
    rows = task_rows(spec, spark, small_dir).where("split = 'test'")
    versions, scores = [], []
    for name in ("random_forest", "logistic_regression"):
        entry = registry.publish([Candidate("priority", name, result.model_paths[name], "tickets", 0.5, 0.5, 0.5)]).first()
        versions.append(entry.model_version)
        scores.append(scored(registry.load(versions[0]), rows).select("incident_id", "probabilities").orderBy("incident_id").collect())
        assert registry.latest("tickets", ["priority"]) == {"priority": versions[-1]}
    assert len(set(versions)) == 2 and scores[0] == scores[1]
    with pytest.raises(FileNotFoundError):
        registry.latest("other tickets", ["priority"])
    with pytest.raises(FileNotFoundError, match="no published model"):
        registry.load("unknown")
