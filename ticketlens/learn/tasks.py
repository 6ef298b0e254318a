"""The four classification tasks: rows, features, learners, search and evaluation.

``train_task`` fits every learner of a task on the train split only, tunes
the tree learners by 3-fold stratified cross-validation, saves each fitted
``PipelineModel`` (encoding, scaling, assembler and classifier together) and
returns the leaderboard and the search scores.  A finished training is kept
with a digest of its rows and settings, so the same rows are trained once.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.learn import learners
from ticketlens.learn.evaluation import leaderboard, order_models
from ticketlens.learn.features import FittedFeatures, class_weight_column, fit_frequency_scaled, fit_one_hot_scaled
from ticketlens.learn.grouping import counted_rows, fit_bins, grouped_rows, most_rows
from ticketlens.operators.splits import stratified_folds
from ticketlens.session import checkpoint_dir, output_dir, path_exists

CHANGE_CATEGORICAL = ["ci_cat", "ci_subcat", "impact", "category", "alert_status", "kb_number"]
RFC_NUMERIC = ["urgency", "priority", "number_cnt", "no_of_reassignments", "no_of_related_interactions",
               "handle_time_hrs", "resolution_hours", "closure_hours"]


@dataclass
class LearnerSpec:
    name: str
    kind: str  # logistic | forest | boosted | ovr_boosted
    weights: str | None
    grid: dict[str, list] = field(default_factory=dict)
    #: How many combinations of the grid a sampled search draws; ``None`` tries all.
    n_candidates: int | None = None


@dataclass
class TaskSpec:
    name: str
    label: str
    multiclass: bool
    encoding: str  # one_hot | frequency
    categorical: list[str]
    numeric: list[str]
    rows: Callable[[SparkSession, str], DataFrame]
    learners: list[LearnerSpec] = field(default_factory=list)


#: Columns of a finished training: one row for each learner.
TRAINED_SCHEMA = ("model string, path string, scores string, train_accuracy double, train_precision double, train_recall double, "
                  "train_f1 double, test_accuracy double, test_precision double, test_recall double, test_f1 double")

#: Training rows for each partition: small tables are fitted in few tasks, as every tree takes several jobs.
_ROWS_PER_TASK = 20_000
#: Larger tables are dealt out anew, in partitions of at most about so many rows.
_SPREAD_ROWS, _MOST_ROWS_PER_TASK = 1_000_000, 100_000
#: A forest remembers where each row stands in each tree if rows times trees are at most so many: 4 bytes each, kept twice for each fit.
_MOST_PLACES = 100_000_000


@dataclass
class Prepared:
    """Feature vectors with ``rows``, the number of tickets that each stands for, and the stages that make them from tickets."""

    vectors: DataFrame
    stages: list


@dataclass
class TaskResult:
    leaderboard: DataFrame
    scores: list[dict]
    model_paths: dict[str, str]


def _estimator(kind: str, n_weight: float, multiclass: bool):
    """The estimator and the name of its parameter for the number of trees."""
    if kind == "logistic":
        return learners.logistic(n_weight, multinomial=multiclass), None
    if kind == "forest":
        return learners.forest(), "numTrees"
    if kind == "boosted":
        return learners.boosted(), "maxIter"
    if kind == "ovr_boosted":
        return learners.one_vs_rest(learners.boosted()), "maxIter"
    raise ValueError(kind)


def task_rows(spec: TaskSpec, spark: SparkSession, tables_dir: str) -> DataFrame:
    return spec.rows(spark, tables_dir).withColumn("label", F.col(spec.label).cast("double"))


def fit_features(spec: TaskSpec, train: DataFrame):
    if spec.encoding == "one_hot":
        return fit_one_hot_scaled(train, spec.categorical, spec.numeric)
    return fit_frequency_scaled(train, spec.categorical, spec.numeric)


def content_digest(rows: DataFrame) -> str:
    """A digest of the rows, whatever their order: equal tables have equal digests."""
    row = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    return hashlib.sha256(str(tuple(rows.agg(F.count(F.lit(1)), F.sum(row), F.bit_xor(F.xxhash64(*rows.columns))).first())).encode()).hexdigest()


def scored(model: PipelineModel, rows: DataFrame, name: str = "probabilities") -> DataFrame:
    """Add the array of class probabilities to raw rows."""
    prepared = PipelineModel(stages=model.stages[:-1]).transform(rows)
    return learners.class_probabilities(model.stages[-1], prepared, name).select(*rows.columns, name)


def _vectors(rows: DataFrame, keys: list[str], feature_cols: list[str], partitions: int, stages: list) -> Prepared:
    """Assemble and keep the features, in at most so many partitions."""
    assembler = learners.assembler(feature_cols)
    vectors = assembler.transform(rows).select(*keys, "rows", "features")
    return Prepared(vectors.coalesce(max(1, partitions)).checkpoint().persist(), [*stages, assembler])


def _prepare(spec: TaskSpec, feats: FittedFeatures, folded: DataFrame, n_rows: int, kinds: set[str]) -> dict[str, Prepared]:
    """The vectors to train and test each kind of learner on; for trees, equal ones are counted where that leaves fewer rows."""
    keys = ["split", "label", spec.label, "fold"]
    if n_rows > _SPREAD_ROWS:
        folded = folded.repartition(-(-n_rows // _MOST_ROWS_PER_TASK))
    encoded, found = feats.stage.transform(folded), {}
    # What fits into one task is trained as it is.
    if kinds != {"logistic"} and n_rows > _ROWS_PER_TASK:
        # Tickets are counted by their categories as they are, so that only one of many equal ones is encoded.
        numbers = [f"f_{c}" for c in spec.numeric]
        plain = encoded.select(*keys, *spec.categorical, *numbers).persist()
        bins, binned = fit_bins(plain.where("split = 'train'"), numbers)
        # Sums lose the mark that bins are categories without order.
        in_bins = bins.transform(plain).withColumns({b: F.col(b) + 0.0 for b in binned.values()})
        described = [*keys, *spec.categorical, *binned.values()]
        n_grouped = most_rows(in_bins, described)
        if n_grouped < n_rows:
            names = [binned.get(c, c) for c in feats.feature_cols]
            counted = counted_rows(in_bins, described).withColumns({c: F.lit(None).cast("double") for c in spec.numeric})
            grouped = _vectors(grouped_rows(feats.stage.transform(counted), [*keys, *names], "n"), keys, names, n_grouped // _MOST_ROWS_PER_TASK, [feats.stage, bins])
            found = {kind: grouped for kind in kinds if kind != "logistic"}
        plain.unpersist()
    if kinds - found.keys():
        whole = _vectors(encoded.withColumn("rows", F.lit(1.0)), keys, feats.feature_cols, n_rows // _ROWS_PER_TASK, [feats.stage])
        found |= {kind: whole for kind in kinds - found.keys()}
    return found


def _remembering(forest: RandomForestClassifier, n_rows: int, n_trees: int) -> RandomForestClassifier:
    """The forest set to grow the same trees without leading every row down from the root at each level, where memory allows."""
    return forest.setCacheNodeIds(True).setCheckpointInterval(-1) if n_rows * n_trees <= _MOST_PLACES else forest


def _train(spec: TaskSpec, ls: LearnerSpec, vectors: DataFrame, class_weight: Column, effort: str):
    """The fitted classifier of one learner and what its search found."""
    train = vectors.where("split = 'train'")
    train = train.withColumn("weight", F.col("rows") * class_weight).select("label", "fold", "rows", "weight", "features")
    n_weight, n_rows = train.agg(F.sum("weight"), F.count(F.lit(1))).first()
    estimator, size = _estimator(ls.kind, float(n_weight or 1.0), spec.multiclass)
    if not ls.grid:
        return learners.fit(estimator, train), []
    combos = learners.chosen_candidates(ls.grid, ls.n_candidates, effort)
    if ls.kind == "forest":
        estimator = _remembering(estimator, n_rows, max(combo[size] for combo in combos))
    found = learners.search(train, estimator, size, combos, spec.multiclass, rows="rows")
    chosen = max(range(len(found)), key=lambda i: found[i])
    scores = [{"task": spec.name, "model": ls.name, "candidate": i, "params": json.dumps(combo, sort_keys=True),
               "mean_score": float(score), "metric": "macro_f1" if spec.multiclass else "recall", "chosen": i == chosen}
              for i, (combo, score) in enumerate(zip(combos, found))]
    return learners.fit(estimator, train, combos[chosen]), scores


def train_task(spark: SparkSession, tables_dir: str, spec: TaskSpec, only: list[str] | None = None, models_root: str | None = None,
               effort: str = learners.QUICK) -> TaskResult:
    """Train the learners of a task (or ``only`` some), each with a search of the given effort.

    Learners already trained on the same rows, with the same settings, are not
    trained again.
    """
    checkpoint_dir(spark)
    root = models_root or output_dir(spark, "models", spec.name)
    wanted = [ls for ls in spec.learners if only is None or ls.name in only]
    rows = task_rows(spec, spark, tables_dir).select(
        "incident_id", "split", "label", F.col("label").cast("int").alias(spec.label), *spec.categorical, *spec.numeric).checkpoint()
    digest = content_digest(rows)
    places = {ls.name: f"{root}/{ls.name}-" + hashlib.sha256(f"{digest} {ls} {spec.encoding} {effort}".encode()).hexdigest()[:20]
              for ls in wanted}
    missing = [ls for ls in wanted if not path_exists(spark, f"{places[ls.name]}/trained/_SUCCESS")]
    if missing:
        feats = fit_features(spec, rows.where("split = 'train'"))
        folded = stratified_folds(rows.where("split = 'train'"), spec.label).unionByName(rows.where("split != 'train'"), allowMissingColumns=True)
        n_rows = rows.count()
        prepared = _prepare(spec, feats, folded, n_rows, {ls.kind for ls in missing})

        def learn(ls: LearnerSpec) -> None:
            stages, vectors = prepared[ls.kind].stages, prepared[ls.kind].vectors
            class_weight = class_weight_column(rows.where("split = 'train'"), spec.label, ls.weights)
            model, scores = _train(spec, ls, vectors, class_weight, effort)
            path = f"{places[ls.name]}/{uuid.uuid4().hex}"
            PipelineModel(stages=[*stages, model]).save(path)
            predicted = learners.class_probabilities(model, vectors).select(
                F.lit(ls.name).alias("model"), "split", "label", "rows", learners.likeliest("probabilities").alias("prediction"))
            board = leaderboard(predicted, spec.multiclass, rows="rows").withColumns({"path": F.lit(path), "scores": F.lit(json.dumps(scores))})
            names = [part.split()[0] for part in TRAINED_SCHEMA.split(", ")]
            board.select(names).coalesce(1).write.mode("overwrite").parquet(f"{places[ls.name]}/trained")

        try:
            with ThreadPoolExecutor(len(missing)) as pool:
                list(pool.map(inheritable_thread_target(spark)(learn), missing))
        finally:
            for each in prepared.values():
                each.vectors.unpersist()
    trained = spark.read.schema(TRAINED_SCHEMA).parquet(*[f"{place}/trained" for place in places.values()])
    kept = {r.model: r for r in trained.select("model", "path", "scores").collect()}
    return TaskResult(order_models(trained.drop("path", "scores"), [ls.name for ls in wanted]),
                      [score for ls in wanted for score in json.loads(kept[ls.name].scores)],
                      {name: r.path for name, r in kept.items()})
