"""Boosted regression trees on lagged volume, pooled over every series.

One ``GBTRegressor`` (100 rounds, step 0.1, depth 5: about 31 leaves) is
trained on ``lag_1`` and ``lag_7`` of the train days of all series, so a
thousand series cost one distributed fit, not a thousand.  Backtests score
test days one step ahead with true lags.  Recursive forecasts feed each
prediction back as the next day's ``lag_1`` (``lag_7`` is actual for seven
steps, then predicted).  The fitted trees become one SQL expression that is
folded over the horizon, so one job forecasts all days of all series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.forecasting.common import drop_series_key, with_series_key
from ticketlens.operators.volume import join_keys, split_cut

FEATURES = ["lag_1", "lag_7"]


def _lags(series: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("date")
    return series.withColumns(
        {"lag_1": F.lag("incident_volume", 1).over(w).cast("double"),
         "lag_7": F.lag("incident_volume", 7).over(w).cast("double")}
    )


def regressor(max_iter: int = 100, step: float = 0.1, depth: int = 5, seed: int = 42) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, stepSize=step, maxDepth=depth,
                       seed=seed)
    return Pipeline(stages=[assembler, gbt])


def fit(series: DataFrame, keys: Sequence[str] = (), ratio: float | None = 0.8, max_iter: int = 100) -> PipelineModel:
    """Fit the pooled regressor on train days (all days when ``ratio`` is None) with both lags known."""
    frame, k = with_series_key(series, keys)
    rows = _lags(frame, k)
    if ratio is not None:
        cuts = split_cut(frame, k, ratio).select(*k, "cut_date")
        rows = join_keys(rows, cuts, k).filter(F.col("date") <= F.col("cut_date"))
    train = rows.dropna(subset=FEATURES).withColumn("label", F.col("incident_volume").cast("double"))
    return regressor(max_iter=max_iter).fit(train)


def boosted_lag_predictions(series: DataFrame, keys: Sequence[str] = (), ratio: float = 0.8,
                            max_iter: int = 100) -> DataFrame:
    """One-step-ahead predictions for test days (true lags): (keys, date, incident_volume, forecast)."""
    keys = list(keys)
    model = fit(series, keys, ratio, max_iter)
    frame, k = with_series_key(series, keys)
    cuts = split_cut(frame, k, ratio).select(*k, "cut_date")
    test = join_keys(_lags(frame, k), cuts, k).filter(F.col("date") > F.col("cut_date")).dropna(subset=FEATURES)
    scored = model.transform(test).select(*k, "date", "incident_volume", F.col("prediction").alias("forecast"))
    return drop_series_key(scored)


def boosted_lag_backtest(series: DataFrame, keys: Sequence[str] = (), ratio: float = 0.8,
                         max_iter: int = 100) -> DataFrame:
    keys = list(keys)
    scored = boosted_lag_predictions(series, keys, ratio, max_iter)
    return scored.groupBy(*keys).agg(
        F.lit("boosted_lag").alias("model"),
        F.count(F.lit(1)).cast("long").alias("n_scored"),
        F.avg(F.abs(F.col("incident_volume") - F.col("forecast"))).alias("mae"),
    )


def ensemble_sql(model: GBTRegressionModel, features: Sequence[str]) -> str:
    """A fitted ensemble as one SQL expression over the SQL expressions of its features."""

    def node(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if line.startswith("Predict:"):
            return f"{float(line.split()[1])!r}D"
        _, _, feature, _, threshold = line.rstrip(")").split()
        below = node(lines)
        next(lines)  # The "Else" of the same condition.
        return f"IF({features[int(feature)]} <= {float(threshold)!r}D, {below}, {node(lines)})"

    trees = (node(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees)
    return " + ".join(f"{float(weight)!r}D * {tree}" for weight, tree in zip(model.treeWeights, trees))


def recursive_steps(step: Callable[[Sequence[str]], str], series: DataFrame, keys: Sequence[str] = (),
                    horizon: int = 180) -> DataFrame:
    """Fold ``step`` over the horizon: (keys, step, date, forecast), all days of a series in one pass.

    ``step`` gives the SQL expression of the next volume, given those of
    ``FEATURES``.  The state of a series is the array of its volumes, latest
    first: seven actual ones, before which each step puts its prediction.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    frame, k = with_series_key(series, keys)
    ends = frame.groupBy(*k).agg(F.max("date").alias("__last"))
    # Only the last seven days of each series are gathered: a bounded amount per series.
    tail = join_keys(frame, ends, k).filter(F.col("date") > F.date_sub("__last", 7))
    lags = tail.groupBy(*k).agg(
        F.first("__last").alias("__last"),
        F.min_by("incident_volume", "date").cast("double").alias("__oldest"),
        *[F.max(F.when(F.col("date") == F.date_sub("__last", i), F.col("incident_volume"))).cast("double")
          .alias(f"__v{i}") for i in range(7)],
    )
    # Days before a short series started repeat its oldest known volume.
    state = lags.select(*k, "__last", F.array(*[F.coalesce(f"__v{i}", "__oldest") for i in range(7)]).alias("__past"))
    following = step(["past[0]", "past[6]"])
    folded = F.expr(f"aggregate(sequence(1, {int(horizon)}), __past, (past, i) -> concat(array({following}), past))")
    days = F.reverse(F.slice(folded, 1, horizon))
    out = state.select(*k, "__last", F.posexplode(days).alias("__i", "forecast"))
    out = out.select(*k, (F.col("__i") + 1).cast("int").alias("step"),
                     F.date_add("__last", (F.col("__i") + 1).cast("int")).alias("date"), "forecast")
    return drop_series_key(out)


def recursive_forecast(model: PipelineModel, series: DataFrame, keys: Sequence[str] = (), horizon: int = 180) -> DataFrame:
    """Forecast ``horizon`` days per series by feeding predictions back as lags."""
    return recursive_steps(lambda lags: ensemble_sql(model.stages[-1], lags), series, keys, horizon)
