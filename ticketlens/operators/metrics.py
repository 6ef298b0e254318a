"""Classification and forecast metrics as single aggregations over scored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _safe(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p, r):
    return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def precision_recall_f1(hits: str, predicted: str, actual: str) -> list[Column]:
    """``precision, recall, f1`` from columns of counts; an empty denominator gives 0."""
    precision, recall = _safe(F.col(hits), F.col(predicted)), _safe(F.col(hits), F.col(actual))
    return [precision.alias("precision"), recall.alias("recall"), _f1(precision, recall).alias("f1")]


def _count(rows: str | None, where: Column | None = None) -> Column:
    """The number of rows that fulfil ``where``; column ``rows`` says how many each one stands for."""
    each = F.lit(1) if rows is None else F.col(rows)
    return F.coalesce(F.sum(each if where is None else F.when(where, each)), F.lit(0))


def binary_metrics(scored: DataFrame, by: Sequence[str] = (), label: str = "label",
                   prediction: str = "prediction", rows: str | None = None) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1; an empty denominator gives 0.

    A row counts as many times as its column ``rows`` says, or once.
    """
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    agg = scored.groupBy(*by).agg(
        _count(rows).alias("n"),
        _count(rows, y == p).alias("correct"),
        _count(rows, (y == 1) & (p == 1)).alias("tp"),
        _count(rows, p == 1).alias("pp"),
        _count(rows, y == 1).alias("ap"),
    )
    return agg.select(
        *by,
        F.col("n").cast("long").alias("n"),
        _safe(F.col("correct"), F.col("n")).alias("accuracy"),
        *precision_recall_f1("tp", "pp", "ap"),
    )


def macro_metrics(scored: DataFrame, by: Sequence[str] = (), label: str = "label",
                  prediction: str = "prediction", rows: str | None = None) -> DataFrame:
    """Accuracy and unweighted means of per-class precision, recall and F1.

    A row counts as many times as its column ``rows`` says, or once.  Classes are those seen in labels or predictions.  The confusion counts are
    one small aggregate; per-class figures are derived from it.
    """
    by = list(by)
    pairs = scored.groupBy(*by, F.col(label).cast("int").alias("__y"), F.col(prediction).cast("int").alias("__p")).agg(
        _count(rows).alias("__c")
    )
    per_class = (
        pairs.select(*by, F.explode(F.array(
            F.struct(F.col("__y").alias("k"), F.lit("y").alias("role"), F.col("__c").alias("c"), (F.col("__y") == F.col("__p")).alias("hit")),
            F.struct(F.col("__p").alias("k"), F.lit("p").alias("role"), F.col("__c").alias("c"), (F.col("__y") == F.col("__p")).alias("hit")),
        )).alias("x"))
        .groupBy(*by, F.col("x.k").alias("k"))
        .agg(
            F.sum(F.when((F.col("x.role") == "y") & F.col("x.hit"), F.col("x.c")).otherwise(0)).alias("tp"),
            F.sum(F.when(F.col("x.role") == "p", F.col("x.c")).otherwise(0)).alias("pp"),
            F.sum(F.when(F.col("x.role") == "y", F.col("x.c")).otherwise(0)).alias("ap"),
        )
    )
    prec, rec = _safe(F.col("tp"), F.col("pp")), _safe(F.col("tp"), F.col("ap"))
    per_class = per_class.withColumns({"prec": prec, "rec": rec}).withColumn("f1", _f1(F.col("prec"), F.col("rec")))
    macro = per_class.groupBy(*by).agg(
        F.avg("prec").alias("precision"), F.avg("rec").alias("recall"), F.avg("f1").alias("f1"),
        F.sum("tp").alias("correct"), F.sum("ap").alias("n"),
    )
    return macro.select(
        *by,
        F.col("n").cast("long").alias("n"),
        _safe(F.col("correct"), F.col("n")).alias("accuracy"),
        "precision",
        "recall",
        "f1",
    )


def mean_absolute_error(scored: DataFrame, by: Sequence[str] = (), actual: str = "actual",
                        forecast: str = "forecast") -> DataFrame:
    """Scored rows and MAE per group; rows without a forecast are not scored."""
    ok = F.col(forecast).isNotNull() & F.col(actual).isNotNull()
    return scored.groupBy(*by).agg(
        F.count_if(ok).cast("long").alias("n_scored"),
        F.avg(F.when(ok, F.abs(F.col(actual).cast("double") - F.col(forecast).cast("double")))).alias("mae"),
    )
