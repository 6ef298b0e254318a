"""Fitted feature stages: one-hot or frequency encoding and standard scaling as SQL.

The fitted values are literals in one ``SQLTransformer`` statement: the
vocabulary (levels after the reference level), each level's train share,
each column's fill value for gaps, and its train mean and population
deviation.  All come from the training rows, so a row is encoded the same
alone or among others; only these statistics reach the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.operators import encoding
from ticketlens.operators.ranking import exact_quantile_value
from ticketlens.schema import MODE_FILLED

# Durations whose gaps take this quantile of the training rows; gaps of other numbers take the mean.
QUANTILE_FILLED = ["resolution_hours", "closure_hours"]
FILL_QUANTILE = 0.95


def _q(value: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _d(value: float) -> str:
    """A Spark SQL double literal (a bare decimal literal would be typed DECIMAL)."""
    v = float(value)
    return (repr(v) if math.isfinite(v) else "0.0") + "D"


def _col(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class FittedFeatures:
    stage: SQLTransformer
    feature_cols: list[str]


def _category_exprs(train: DataFrame, categorical: Sequence[str]) -> dict[str, str]:
    """Each categorical column as text; those that cleaning fills take the commonest train value for a gap."""
    filled = [c for c in categorical if c in MODE_FILLED]
    modes = train.agg(*[F.mode(c, True).alias(c) for c in filled]).first().asDict() if filled else {}
    texts = {c: f"CAST({_col(c)} AS STRING)" for c in categorical}
    return texts | {c: f"coalesce({texts[c]}, {_q(m)})" for c, m in modes.items() if m is not None}


def _number_exprs(train: DataFrame, numeric: Sequence[str]) -> dict[str, str]:
    """Each numeric column as a double; gaps in durations take a high quantile of the train values."""
    exprs = {}
    for c in numeric:
        exprs[c] = f"CAST({_col(c)} AS DOUBLE)"
        if c in QUANTILE_FILLED:
            fill = train.sparkSession.range(1).select(exact_quantile_value(train, c, FILL_QUANTILE)).first()[0]
            exprs[c] = f"coalesce({exprs[c]}, {_d(fill or 0.0)})"
    return exprs


def _scale_exprs(train: DataFrame, exprs: dict[str, str]) -> tuple[list[str], list[str]]:
    """(select expressions, output names) standardising each raw expression with train statistics."""
    if not exprs:
        return [], []
    view = train.selectExpr(*[f"{e} AS {_col(n)}" for n, e in exprs.items()])
    stats = encoding.fit_standardize(view, list(exprs)).collect()
    out, names = [], []
    for row in stats:
        mean = 0.0 if row["mean"] is None else float(row["mean"])
        name = f"f_{row['feature']}"
        out.append(f"(coalesce({exprs[row['feature']]}, {_d(mean)}) - {_d(mean)}) / {_d(row['scale'])} AS {_col(name)}")
        names.append(name)
    return out, names


def _level_shares(train: DataFrame, texts: dict[str, str]) -> dict[tuple[str, str], float]:
    """The share of rows with each level of each text expression, from counts of equal rows."""
    groups = train.groupBy(*[F.expr(e).alias(c) for c, e in texts.items()]).agg(F.count(F.lit(1)).alias("__n"))
    levels = groups.select("__n", F.explode(F.array(F.struct(F.lit(None).cast("string").alias("feature"), F.lit(None).cast("string").alias("level")), *[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in texts])).alias("x"))
    counts = {(r.feature, r.level): r.n for r in levels.groupBy("x.feature", "x.level").agg(F.sum("__n").alias("n")).collect()}
    # Every row also counts once without a feature.
    return {key: n / counts[None, None] for key, n in counts.items()}


def fit_one_hot_scaled(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> FittedFeatures:
    """Dummies for every train level but the first (sorted), plus numeric columns; all standardised.

    Mean and deviation of a dummy follow from the share of its level, so no row is encoded to find them.
    """
    vocab = encoding.fit_one_hot_vocabulary(train.select(*categorical).distinct(), categorical).orderBy("feature", "position").collect()
    texts = _category_exprs(train, categorical)
    shares = _level_shares(train, texts)
    selects, names = [], []
    for row in vocab:
        # Named by position: column names are case-insensitive, levels are not.
        name, share = f"f_{row['feature']}_{row['position']}", shares[row["feature"], row["level"]]
        scale = math.sqrt(share * (1 - share)) or 1.0
        dummy = f"CASE WHEN {texts[row['feature']]} = {_q(row['level'])} THEN 1.0D ELSE 0.0D END"
        selects.append(f"({dummy} - {_d(share)}) / {_d(scale)} AS {_col(name)}")
        names.append(name)
    scaled, numbers = _scale_exprs(train, _number_exprs(train, numeric))
    stage = SQLTransformer(statement="SELECT *, " + ", ".join(selects + scaled) + " FROM __THIS__")
    return FittedFeatures(stage, names + numbers)


def _lookup(text: str, values: list[tuple[str, float, int]]) -> str:
    """The number listed for a text, from (text, number, xxhash64 of the text).

    Spark searches a map from its start, so the texts are dealt out by hash to as
    many small maps: the cost for a ticket does not grow with their number.  One
    JSON literal holds them all, as Spark plans a literal for each text slowly.
    """
    if not values:
        return "NULL"
    maps: list[dict[str, float]] = [{} for _ in values]
    for value, number, hashed in sorted(values):
        maps[hashed % len(maps)][value] = number
    table = f"from_json({_q(json.dumps(maps))}, 'array<map<string, double>>', map('mode', 'FAILFAST'))"
    return f"try_element_at(get({table}, CAST(pmod(xxhash64({text}), {len(maps)}L) AS INT)), {text})"


def fit_frequency_scaled(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> FittedFeatures:
    """Categories replaced by their train share (null or unseen 0), unscaled; numeric columns standardised.

    The shares are part of the statement, so a saved model needs no table beside it.
    """
    shares: dict[str, list] = {c: [] for c in categorical}
    for row in encoding.fit_frequency_encoding(train, categorical).withColumn("hash", F.xxhash64("value")).collect():
        shares[row["feature"]].append((row["value"], float(row["share"]), row["hash"]))
    texts = _category_exprs(train, categorical)
    selects = []
    for c in categorical:
        selects.append(f"coalesce({_lookup(texts[c], shares[c])}, 0.0D) AS {_col('f_' + c)}")
    scaled, names = _scale_exprs(train, _number_exprs(train, numeric))
    statement = "SELECT *, " + ", ".join(selects + scaled) + " FROM __THIS__"
    return FittedFeatures(SQLTransformer(statement=statement), [f"f_{c}" for c in categorical] + names)


def class_weight_column(train: DataFrame, label: str, scheme: str | None) -> F.Column:
    """Row weights: None (1.0), 'balanced' n / (k n_c), or 'positive' 1 for class 0 and n_0 / n_1 for class 1."""
    if scheme is None:
        return F.lit(1.0)
    weights = encoding.class_weights(train, label, binary=scheme == "positive").collect()
    column = "balanced_weight" if scheme == "balanced" else "positive_weight"
    expr = F.lit(1.0)
    for row in weights:
        w = row[column]
        if w is not None:
            expr = F.when(F.col(label) == row["class_value"], F.lit(float(w))).otherwise(expr)
    return expr
