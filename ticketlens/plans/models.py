"""Model jobs: train, tune and compare classifiers for the four ticket tasks, and score new tickets."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.learn import learners
from ticketlens.learn.registry import Candidate, ModelRegistry
from ticketlens.learn.tasks import CHANGE_CATEGORICAL, RFC_NUMERIC, LearnerSpec, TaskSpec, content_digest, scored, train_task
from ticketlens.operators.cleaning import type_tickets
from ticketlens.operators.features import with_durations
from ticketlens.plans.model_inputs import change_rows, priority_rows, routing_rows
from ticketlens.session import output_dir
from ticketlens.sources.snapshot import parse_snapshot_lines, typed_tickets
from ticketlens.sources.tables import read_snapshot_lines, read_tickets
from ticketlens.streaming.ledger import Epochs
from ticketlens.streaming.triage import run_triage


PRIORITY = TaskSpec(
    "priority", "high_priority", False, "one_hot", ["ci_cat", "ci_subcat", "category"], ["number_cnt"], priority_rows,
    [LearnerSpec("logistic_regression", "logistic", None),
     LearnerSpec("random_forest", "forest", "balanced", learners.PRIORITY_FOREST, None),
     LearnerSpec("boosted_trees", "boosted", "positive", learners.PRIORITY_BOOSTED, 30),
     LearnerSpec("boosted_trees_binned", "boosted", "positive", learners.PRIORITY_BINNED, 20)],
)
ROUTING = TaskSpec(
    "routing", "routing_class", True, "one_hot", ["ci_cat", "ci_subcat"], ["number_cnt"], routing_rows,
    [LearnerSpec("logistic_regression", "logistic", "balanced"),
     LearnerSpec("random_forest", "forest", "balanced", learners.ROUTING_FOREST, 25),
     LearnerSpec("boosted_trees", "ovr_boosted", None, learners.ROUTING_BOOSTED, 25),
     LearnerSpec("boosted_trees_balanced", "ovr_boosted", "balanced", learners.ROUTING_BALANCED, 25)],
)
RFC = TaskSpec(
    "rfc", "rfc_generated", False, "frequency", CHANGE_CATEGORICAL, RFC_NUMERIC, change_rows,
    [LearnerSpec("logistic_regression", "logistic", "balanced"),
     LearnerSpec("random_forest", "forest", "balanced", learners.CHANGE_FOREST, 20),
     LearnerSpec("boosted_trees", "boosted", "positive", learners.CHANGE_BOOSTED, 20),
     LearnerSpec("boosted_trees_balanced", "boosted", "balanced", learners.CHANGE_BALANCED, 20)],
)
FAILURE = TaskSpec(
    "failure", "change_failed_strict", False, "frequency", CHANGE_CATEGORICAL,
    RFC_NUMERIC + ["no_of_related_incidents"], change_rows, RFC.learners,
)
TASKS = {t.name: t for t in (PRIORITY, ROUTING, RFC, FAILURE)}


def _board(spark: SparkSession, tables_dir: str, spec: TaskSpec, effort: str = learners.QUICK) -> DataFrame:
    result = train_task(spark, tables_dir, spec, effort=effort)
    path = output_dir(spark, "leaderboards", spec.name)
    result.leaderboard.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(
        "model", *[f"{s}_{m}" for s in ("train", "test") for m in ("accuracy", "precision", "recall", "f1")]
    )


def priority_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four classifiers flagging priority 1 and 2 tickets; train and test metrics of class 1."""
    return _board(spark, tables_dir, PRIORITY)


def priority_model_full_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same four classifiers after trying every combination of their grids; a run for a cluster and a night.

    ``n_candidates`` is the number of combinations tried; their scores are
    written beside the leaderboard.
    """
    result = train_task(spark, tables_dir, PRIORITY, effort=learners.FULL)
    spark.createDataFrame(result.scores, SCORE_SCHEMA).write.mode("overwrite").parquet(output_dir(spark, "full_search", "scores"))
    tried = {ls.name: sum(s["model"] == ls.name for s in result.scores) or 1 for ls in PRIORITY.learners}
    counts = spark.createDataFrame(list(tried.items()), "model string, n_candidates long")
    board = result.leaderboard.join(F.broadcast(counts), "model")
    board.write.mode("overwrite").parquet(output_dir(spark, "full_search", "leaderboard"))
    return board


def routing_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four classifiers routing tickets to three category classes; macro metrics."""
    return _board(spark, tables_dir, ROUTING)


def rfc_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four classifiers predicting a request for change, split by time."""
    return _board(spark, tables_dir, RFC)


def change_failure_model(spark: SparkSession, tables_dir: str, drop_leak: bool = False) -> DataFrame:
    """Four classifiers predicting the strict change-failure label, split by time.

    ``drop_leak`` removes related incidents, which is part of the label.
    """
    spec = FAILURE
    if drop_leak:
        spec = TaskSpec(FAILURE.name + "_no_leak", FAILURE.label, False, "frequency", CHANGE_CATEGORICAL, RFC_NUMERIC,
                        change_rows, FAILURE.learners)
    return _board(spark, tables_dir, spec)


SCORE_SCHEMA = "task string, model string, candidate int, params string, mean_score double, metric string, chosen boolean"


def _scores(spark: SparkSession, tables_dir: str, spec: TaskSpec, names: list[str]) -> DataFrame:
    result = train_task(spark, tables_dir, spec, only=names)
    return spark.createDataFrame(result.scores, SCORE_SCHEMA)


def logistic_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression: binary (priority, unweighted) and multinomial (routing, balanced weights)."""
    boards = []
    for spec in (PRIORITY, ROUTING):
        board = train_task(spark, tables_dir, spec, only=["logistic_regression"]).leaderboard
        boards.append(board.select(F.lit(spec.name).alias("task"), "*"))
    return boards[0].unionByName(boards[1])


def random_forest_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted random forest tuned by 3-fold stratified cross-validation on recall (priority task)."""
    return _scores(spark, tables_dir, PRIORITY, ["random_forest"])


def boosted_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-loss boosted trees with positive-class weights, sampled 3-fold search on recall (priority task)."""
    return _scores(spark, tables_dir, PRIORITY, ["boosted_trees"])


def boosted_balanced_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees with balanced class weights, sampled 3-fold search (RFC task)."""
    return _scores(spark, tables_dir, RFC, ["boosted_trees_balanced"])


def boosted_binned_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees with positive-class weights, also searching the number of feature bins (priority task)."""
    return _scores(spark, tables_dir, PRIORITY, ["boosted_trees_binned"])


def boosted_multiclass_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-class boosted trees (one-vs-rest), unweighted and balanced, sampled search on macro F1."""
    return _scores(spark, tables_dir, ROUTING, ["boosted_trees", "boosted_trees_balanced"])


def cross_validation_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tried candidate of the priority task's tuned learners with its mean CV score and the chosen one."""
    return _scores(spark, tables_dir, PRIORITY, ["random_forest", "boosted_trees", "boosted_trees_binned"])


def registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, output_dir(spark, "model_registry"))


def publish_models(spark: SparkSession, tables_dir: str, tasks: Iterable[str] = tuple(TASKS)) -> DataFrame:
    """Train the tasks and publish the model with the highest test F1 of each; ties go to recall, then to the name."""

    def best(spec: TaskSpec) -> Candidate:
        result = train_task(spark, tables_dir, spec)
        row = min(result.leaderboard.collect(), key=lambda r: (-r.test_f1, -r.test_recall, r.model))
        return Candidate(spec.name, row.model, result.model_paths[row.model], trained_on, row.test_precision, row.test_recall, row.test_f1)

    trained_on = content_digest(read_tickets(spark, tables_dir))
    with ThreadPoolExecutor(len(TASKS)) as pool:
        chosen = list(pool.map(inheritable_thread_target(spark)(best), [TASKS[task] for task in tasks]))
    return registry(spark).publish(chosen).select("task", "model", "model_version", "test_precision", "test_recall", "test_f1")


def published_versions(spark: SparkSession, tables_dir: str, tasks: Iterable[str] = tuple(TASKS)) -> dict[str, str]:
    """The version to score with for each task: the last one published for the present ticket table."""
    return registry(spark).latest(content_digest(read_tickets(spark, tables_dir)), tasks)


def risk_columns(models: dict[str, PipelineModel], tickets: DataFrame, keep: Iterable[str] = ("incident_id",)) -> DataFrame:
    """``keep`` and, for each task, the predicted class and the array of class probabilities of every raw ticket row.

    All fill values are part of the saved models: no row is left out, and a
    ticket scores the same alone or among others.
    """
    keep = list(keep)
    found = with_durations(type_tickets(tickets, [c for c in keep if c != "incident_id"]))
    for task, model in models.items():
        found = scored(model, found, f"{task}_probabilities")
        p = F.col(f"{task}_probabilities")
        chosen = learners.likeliest(p) if TASKS[task].multiclass else (F.coalesce(F.get(p, 1), F.lit(0.0)) > 0.5).cast("int")
        found = found.withColumn(f"{task}_prediction", chosen)
    return found.select(*keep, *[f"{t}_{c}" for t in models for c in ("prediction", "probabilities")])


def score_tickets(models: dict[str, PipelineModel], tickets: DataFrame) -> DataFrame:
    """``incident_id`` and the prediction of each model for every raw ticket row."""
    return risk_columns(models, tickets).select("incident_id", *[f"{t}_prediction" for t in models])


def _probability(task: str, k: int = 1) -> F.Column:
    return F.coalesce(F.get(f"{task}_probabilities", F.lit(k)), F.lit(0.0))


def score_new_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every ticket of the CSV snapshots (new incident ids) with the published models."""
    saved = registry(spark)
    models = {task: saved.load(version) for task, version in published_versions(spark, tables_dir).items()}
    return score_tickets(models, typed_tickets(parse_snapshot_lines(read_snapshot_lines(spark, tables_dir)), ()))


def scored_ticket_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions, class probabilities and model versions for every accepted snapshot line, written as an audit table."""
    saved, versions = registry(spark), published_versions(spark, tables_dir)
    lines = typed_tickets(parse_snapshot_lines(read_snapshot_lines(spark, tables_dir)), ["line_id"])
    found = risk_columns({task: saved.load(v) for task, v in versions.items()}, lines, ["line_id", "incident_id"])
    audit = output_dir(spark, "scored_tickets")
    found.select(
        "line_id", "incident_id",
        F.col("priority_prediction").alias("high_priority"), _probability("priority").alias("high_priority_probability"),
        F.col("routing_prediction").alias("routing_class"), *[_probability("routing", k).alias(f"routing_probability_{k}") for k in range(3)],
        F.col("rfc_prediction").alias("rfc_generated"), _probability("rfc").alias("rfc_probability"),
        F.col("failure_prediction").alias("change_failed"), _probability("failure").alias("change_failed_probability"),
        *[F.lit(versions[task]).alias(f"{task}_version") for task in TASKS]).write.mode("overwrite").parquet(audit)
    return spark.read.parquet(audit)


TRIAGE_SCHEMA = ("incident_id string, change_id long, loaded_at timestamp, high_priority int, high_priority_probability double, "
                 "routing_class int, priority_version string, routing_version string")


def triage_new_tickets(spark: SparkSession, tables_dir: str, feed_dir: str, root: str) -> DataFrame:
    """High priority and routing class of each ticket of the change feed in ``feed_dir`` that the ticket table lacks.

    Each is scored once, as it first arrives, with the published models.  The
    versions in use when the stream began stay in use after a restart under ``root``.
    """
    saved, versions = registry(spark), Epochs(spark, f"{root}/versions", "task string, version string")
    in_use = {r.task: r.version for r in versions.rows().collect()}
    if not in_use:
        in_use = published_versions(spark, tables_dir, ["priority", "routing"])
        versions.write(spark.createDataFrame(list(in_use.items()), "task string, version string"), 0)
    models = {task: saved.load(version) for task, version in in_use.items()}

    def score(images: DataFrame) -> DataFrame:
        found = risk_columns(models, images, ["incident_id", "change_id", "loaded_at"])
        return found.select(
            "incident_id", "change_id", "loaded_at", F.col("priority_prediction").alias("high_priority"),
            _probability("priority").alias("high_priority_probability"), F.col("routing_prediction").alias("routing_class"),
            F.lit(in_use["priority"]).alias("priority_version"), F.lit(in_use["routing"]).alias("routing_version"))

    return run_triage(spark, feed_dir, read_tickets(spark, tables_dir), score, TRIAGE_SCHEMA, f"{root}/stream")
