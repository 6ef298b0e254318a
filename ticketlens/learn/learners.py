"""Learners, their search spaces and the cross-validated search.

Third-party boosting libraries become presets of MLlib's gradient-boosted
trees: log-loss boosting with positive-class weights, boosting with balanced
class weights, and boosting that also tunes the number of feature bins.
Results are comparable with, not identical to, those libraries.
"""

from __future__ import annotations

import itertools
import json
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkContext, inheritable_thread_target
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    OneVsRest,
    OneVsRestModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.metrics import binary_metrics, macro_metrics

SEED = 42


def logistic(n_weight: float, multinomial: bool = False) -> LogisticRegression:
    """L2 logistic regression with the objective of C = 1: regParam = 1 / sum of weights, no standardisation."""
    return LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=1000, regParam=1.0 / max(n_weight, 1.0),
        elasticNetParam=0.0, standardization=False, family="multinomial" if multinomial else "binomial",
    )


#: How far a search goes: ``QUICK`` tries few settings of small ensembles with the shallowest trees of the grid, ``SAMPLED`` the number of combinations of
#: the full grid that the task names, ``FULL`` every combination.  Boosting takes several Spark jobs for each tree and
#: fold, so a search of the full grid, with up to 800 trees, is a run for the night.
QUICK, SAMPLED, FULL = "quick", "sampled", "full"
#: A quick search draws so many settings and scores ensembles of these sizes.
QUICK_SETTINGS = 2
QUICK_SIZES = {"maxIter": [10, 20], "numTrees": [50, 100]}

# The grid of each learner by task, in MLlib's parameters.  Unlimited depth is MLlib's deepest tree, 30 levels.
# Learners that limit the leaves of a tree (to 31, 64 and 100 or 128) get the depth that holds as many.
_STEPS = [0.01, 0.05, 0.1]
PRIORITY_FOREST = {"numTrees": [100, 200, 300], "maxDepth": [10, 20, 30], "minInstancesPerNode": [1, 2, 4],
                   "featureSubsetStrategy": ["sqrt", "log2"], "bootstrap": [True, False]}
PRIORITY_BOOSTED = {"maxIter": [200, 300, 500], "maxDepth": [3, 5, 7], "stepSize": _STEPS,
                    "subsamplingRate": [0.7, 0.8, 1.0], "featureSubsetStrategy": ["0.7", "0.8", "1.0"]}
PRIORITY_BINNED = {"maxIter": [300, 500, 800], "maxDepth": [4, 6, 8, 10], "stepSize": _STEPS, "maxBins": [64, 128]}
ROUTING_FOREST = {"numTrees": [200, 400, 600], "maxDepth": [10, 20, 30], "minInstancesPerNode": [1, 2, 5],
                  "featureSubsetStrategy": ["sqrt", "log2"]}
ROUTING_BOOSTED = {"maxIter": [300, 500, 800], "maxDepth": [3, 5, 7, 10], "stepSize": _STEPS,
                   "subsamplingRate": [0.7, 0.85, 1.0], "featureSubsetStrategy": ["0.7", "0.85", "1.0"]}
ROUTING_BALANCED = {**ROUTING_BOOSTED, "maxDepth": [5, 6, 7]}
CHANGE_FOREST = {"numTrees": [200, 400, 600], "maxDepth": [10, 20, 30], "minInstancesPerNode": [1, 2, 4],
                 "featureSubsetStrategy": ["sqrt", "log2"]}
CHANGE_BOOSTED = {"maxIter": [200, 400, 600], "maxDepth": [4, 6, 8], "stepSize": _STEPS,
                  "subsamplingRate": [0.7, 0.9, 1.0], "featureSubsetStrategy": ["0.7", "0.9", "1.0"]}
CHANGE_BALANCED = {"maxIter": [200, 400, 600], "maxDepth": [5, 6, 7], "stepSize": _STEPS, "subsamplingRate": [0.7, 0.9, 1.0]}


def candidates(space: dict, n_iter: int | None, seed: int = SEED) -> list[dict]:
    """Every combination of ``space``, or a seeded sample of ``n_iter`` of them."""
    keys = sorted(space)
    combos = [dict(zip(keys, values)) for values in itertools.product(*[space[k] for k in keys])]
    if n_iter is not None and n_iter < len(combos):
        combos = random.Random(seed).sample(combos, n_iter)
    return combos


def chosen_candidates(space: dict, n_iter: int | None, effort: str) -> list[dict]:
    """The combinations that a search of this effort tries."""
    if effort != QUICK:
        return candidates(space, None if effort == FULL else n_iter)
    size = next(name for name in QUICK_SIZES if name in space)
    small = {k: [min(v)] if k == "maxDepth" else v for k, v in space.items() if k != size}
    settings = candidates(small, QUICK_SETTINGS)
    return [{**setting, size: n} for setting in settings for n in QUICK_SIZES[size]]


def assembler(feature_cols: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=feature_cols, outputCol="features", handleInvalid="keep")


def first_trees(model, n: int):
    """The ensemble of the first ``n`` trees of a fitted one.

    For boosted trees this is the very model that ``n`` rounds give; the trees
    of a forest are independent draws, so any ``n`` of them make a forest of that size.
    """
    if isinstance(model, OneVsRestModel):
        return OneVsRestModel([first_trees(m, n) for m in model.models])
    java, gateway = model._java_obj, SparkContext._active_spark_context._gateway
    spark_ml = gateway.jvm.org.apache.spark.ml

    def first(kind, values):
        """A JVM array of the first values."""
        array = gateway.new_array(kind, n)
        for i in range(n):
            array[i] = values[i]
        return array

    if isinstance(model, GBTClassificationModel):
        trees = first(spark_ml.regression.DecisionTreeRegressionModel, java.trees())
        weights = first(gateway.jvm.double, java.treeWeights())
        return GBTClassificationModel(spark_ml.classification.GBTClassificationModel(java.uid(), trees, weights))
    trees = first(spark_ml.classification.DecisionTreeClassificationModel, java.trees())
    return RandomForestClassificationModel(
        spark_ml.classification.RandomForestClassificationModel(java.uid(), trees, java.numFeatures(), java.numClasses()))


def class_probabilities(model, rows: DataFrame, name: str = "probabilities") -> DataFrame:
    """Add ``name``, an array with the probability of each class, from a fitted classifier of any kind.

    A one-vs-rest model has one binary model for each class; their
    probabilities are scaled to add up to one, which keeps their order.
    """
    kept = rows.columns
    if not isinstance(model, OneVsRestModel):
        return model.transform(rows).select(*kept, vector_to_array("probability").alias(name))
    for i, binary in enumerate(model.models):
        rows = binary.transform(rows).select(*rows.columns, vector_to_array("probability")[1].alias(f"__p{i}"))
    each = [F.col(f"__p{i}") for i in range(len(model.models))]
    total = sum(each[1:], each[0])
    return rows.select(*kept, F.array(*[F.when(total > 0, p / total).otherwise(1 / len(each)) for p in each]).alias(name))


def likeliest(probabilities: str | Column) -> Column:
    """The class with the highest probability; the smallest of equals."""
    values = F.col(probabilities) if isinstance(probabilities, str) else probabilities
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def search(train: DataFrame, estimator, size: str, combos: list[dict], multiclass: bool, parallelism: int = 6,
           rows: str | None = None) -> list[float]:
    """Mean score of every combination over the folds of column ``fold``: recall, or macro F1 for several classes.

    Combinations that differ only in ``size``, the number of trees, share one
    fit for each fold: the largest ensemble is fitted, and all smaller ones are
    its first trees.  Column ``rows``, if named, says how many rows each one
    stands for in the scores.
    """
    settings: dict[str, list[int]] = {}
    for combo in combos:
        settings.setdefault(json.dumps({k: v for k, v in combo.items() if k != size}, sort_keys=True), []).append(combo[size])
    folds = [r.fold for r in train.select("fold").distinct().collect()]

    def score(job: tuple[str, int]) -> dict[tuple[str, int], float]:
        setting, fold = job
        sizes = sorted(set(settings[setting]))
        model = fit(estimator, train.where(F.col("fold") != fold), {**json.loads(setting), size: sizes[-1]})
        counted = [rows] if rows else []
        held = train.where(F.col("fold") == fold).select("label", "features", *counted)
        for n in sizes:
            held = class_probabilities(first_trees(model, n), held, f"p{n}")
        each = held.select("label", *counted, F.explode(F.array(*[F.struct(F.lit(n).alias("size"), likeliest(f"p{n}").alias("prediction"))
                                                        for n in sizes])).alias("x")).select("label", *counted, "x.*")
        found = (macro_metrics if multiclass else binary_metrics)(each, ["size"], rows=rows).collect()
        return {(setting, r.size): (r.f1 if multiclass else r.recall) or 0.0 for r in found}

    jobs = [(setting, fold) for setting in settings for fold in folds]
    with ThreadPoolExecutor(parallelism) as pool:
        found = list(pool.map(inheritable_thread_target(train.sparkSession)(score), jobs))
    totals: dict[tuple[str, int], float] = {}
    for part in found:
        for key, value in part.items():
            totals[key] = totals.get(key, 0.0) + value / len(folds)
    return [totals.get((json.dumps({k: v for k, v in c.items() if k != size}, sort_keys=True), c[size]), 0.0) for c in combos]


def fit(estimator, rows: DataFrame, params: dict | None = None):
    """Fit with ``params`` set on the estimator, or on the base of a one-vs-rest."""
    tuned = estimator.getClassifier() if isinstance(estimator, OneVsRest) else estimator
    return estimator.fit(rows, {tuned.getParam(k): v for k, v in (params or {}).items()})


def one_vs_rest(base: GBTClassifier) -> OneVsRest:
    return OneVsRest(classifier=base, featuresCol="features", labelCol="label", weightCol="weight", parallelism=3)


def forest() -> RandomForestClassifier:
    """Class-weighted random forest (weights come from the ``weight`` column)."""
    return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", seed=SEED)


def boosted() -> GBTClassifier:
    """Log-loss gradient-boosted trees with row weights; all rounds run, on all rows."""
    return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", seed=SEED, lossType="logistic")
