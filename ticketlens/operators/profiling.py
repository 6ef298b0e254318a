"""Profiles and exploration reports over ticket tables.

All reports are single aggregations: partial aggregates on every partition,
one shuffle of the (small) partial results, no driver-side loops.  Wide
"one value per column" results are computed in one pass and reshaped with
``unpivot`` so the table is scanned once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.text import is_labelled_urgency
from ticketlens.functions.times import hours_between, parse_day_first
from ticketlens.operators.ranking import exact_quantiles


def value_counts(df: DataFrame, cols: Sequence[str], count_col: str = "n_tickets") -> DataFrame:
    """Rows per distinct combination of ``cols``; nulls form their own group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def total_records(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total_records"))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Nulls per column, one pass, as (column_name, n_nulls) rows in column order."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "n_nulls")


def group_mean(df: DataFrame, by: Sequence[str], col: str, alias: str) -> DataFrame:
    """Mean of the non-null values of ``col`` per group (null when a group has none)."""
    return df.groupBy(*by).agg(F.avg(F.col(col).cast("double")).alias(alias))


def high_priority_hotspots(df: DataFrame) -> DataFrame:
    """Priority 1 and 2 tickets per (ci_cat, ci_subcat), most first."""
    return (
        df.filter(F.col("priority").isin(1, 2))
        .groupBy("ci_cat", "ci_subcat")
        .agg(F.count(F.lit(1)).alias("high_priority_count"))
        .orderBy(F.desc("high_priority_count"), F.asc_nulls_first("ci_cat"), F.asc_nulls_first("ci_subcat"))
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (nulls equal) and their difference.

    Grouping by every column collapses repeats map-side first, so only
    distinct rows per partition are shuffled.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return distinct_rows.agg(
        F.sum("__n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "n_distinct",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).alias("duplicate_rows"),
    )


def _sql_type(dt: T.DataType) -> str:
    return {"integer": "int", "long": "bigint"}.get(dt.typeName(), dt.simpleString())


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, SQL type, non-null count and model role of every column."""
    fields = df.schema.fields
    wide = df.agg(*[F.count(F.col(f.name)).alias(f.name) for f in fields])
    long = wide.unpivot([], [f.name for f in fields], "column_name", "non_null_count")

    def lookup(values: dict) -> F.Column:
        pairs = [x for k, v in values.items() for x in (F.lit(k), F.lit(v))]
        return F.try_element_at(F.create_map(*pairs), F.col("column_name"))

    numeric = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.DecimalType)
    return long.select(
        lookup({f.name: i + 1 for i, f in enumerate(fields)}).cast("int").alias("position"),
        "column_name",
        lookup({f.name: _sql_type(f.dataType) for f in fields}).alias("data_type"),
        F.col("non_null_count").cast("long").alias("non_null_count"),
        lookup({f.name: "numeric" if isinstance(f.dataType, numeric) else "categorical" for f in fields}).alias(
            "role"
        ),
    )


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) rows of the given numeric columns, as doubles; one more null for each, so that an empty table has all columns."""
    names = df.sparkSession.createDataFrame([(c, None) for c in cols], "column_name string, value double")
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value"
    ).unionByName(names)


def describe_numeric(df: DataFrame, cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column."""
    cols = list(cols)
    long = _long_values(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"], partitions).select(
        "column_name", F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75")
    )
    out = moments.join(quart, "column_name", "left")
    return out.select(
        "column_name",
        F.col("n").cast("long").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def approx_describe_numeric(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count, mean, min, max; approximate quartiles (rank error about n / accuracy).

    ``percentile_approx`` keeps a bounded sketch per partition, so this stays
    one cheap aggregation however large the table grows.
    """
    long = _long_values(df, cols)
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("qs"),
        F.max("value").alias("max"),
    )
    return agg.select(
        "column_name",
        F.col("n").cast("long").alias("n"),
        "mean",
        "min",
        F.col("qs")[0].alias("q25"),
        F.col("qs")[1].alias("q50"),
        F.col("qs")[2].alias("q75"),
        "max",
    )


def modal_value_by(df: DataFrame, by: Sequence[str], col: str, alias: str) -> DataFrame:
    """Commonest non-null ``col`` per group (smallest on ties, null if none) and the group's rows."""
    return df.groupBy(*by).agg(F.mode(col, True).alias(alias), F.count(F.lit(1)).alias("n_tickets"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are non-null.

    One aggregation computes the co-moments of all pairs; a constant column or
    fewer than two rows gives null instead of an error.
    """
    cols = list(cols)
    aggs = []
    for a in cols:
        for b in cols:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            xa, ya = F.when(both, x), F.when(both, y)
            aggs.append(
                F.struct(
                    F.lit(a).alias("col_a"),
                    F.lit(b).alias("col_b"),
                    F.try_divide(F.regr_sxy(ya, xa), F.sqrt(F.regr_sxx(ya, xa) * F.regr_syy(ya, xa))).alias("corr"),
                    F.count_if(both).alias("n_pairs"),
                ).alias(f"{a}__{b}")
            )
    wide = df.agg(*aggs)
    names = [f"{a}__{b}" for a in cols for b in cols]
    long = wide.select(F.explode(F.array(*names)).alias("s"))
    corr = F.col("s.corr")
    return long.select(
        "s.col_a",
        "s.col_b",
        # greatest/least skip nulls, so the clamp applies only to a defined correlation.
        F.when((F.col("s.n_pairs") >= 2) & corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"),
        F.col("s.n_pairs").cast("long").alias("n_pairs"),
    )


def box_stats(df: DataFrame, by: str, col: str, partitions: int | None = None) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of ``col`` per ``by`` (nulls left out)."""
    rows = df.select(by, F.col(col).cast("double").alias("__v")).dropna()
    q = exact_quantiles(rows, "__v", [0.25, 0.5, 0.75], [by], partitions).select(
        by, F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3")
    )
    fences = q.withColumns(
        {"__lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")), "__hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))}
    )
    # One row per group: a small broadcast side.
    joined = rows.join(F.broadcast(fences), by)
    inside = (F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi"))
    stats = joined.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("__v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("__v"))).alias("whisker_high"),
        F.count_if(~inside).alias("n_outliers"),
    )
    return stats.select(
        by, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def quality_audit(raw: DataFrame) -> DataFrame:
    """One-row audit of a raw extract: repeats, bad times, rows the cleaning drops."""
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    dup = distinct_rows.agg((F.sum("__n") - F.count(F.lit(1))).alias("d")).select("d").scalar()
    ids = raw.groupBy("incident_id").agg(F.count(F.lit(1)).alias("__n"))
    repeated = ids.agg(F.count_if(F.col("__n") > 1).alias("r")).select("r").scalar()
    opened, closed = parse_day_first("open_time"), parse_day_first("close_time")
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(opened.isNull()).alias("n_bad_open_time"),
        F.count_if(F.col("impact").isNull() | F.col("priority").isNull()).alias("n_dropped"),
        F.count_if(F.coalesce(is_labelled_urgency("urgency"), F.lit(False))).alias("n_labelled_urgency"),
        F.count_if(F.coalesce(closed < opened, F.lit(False))).alias("n_close_before_open"),
    ).select(
        F.col("n_rows").cast("long"),
        F.coalesce(dup, F.lit(0)).cast("long").alias("n_duplicate_rows"),
        F.coalesce(repeated, F.lit(0)).cast("long").alias("n_repeated_ids"),
        F.col("n_bad_open_time").cast("long"),
        F.col("n_dropped").cast("long"),
        F.col("n_labelled_urgency").cast("long"),
        F.col("n_close_before_open").cast("long"),
    )


def pair_histograms(df: DataFrame, cols: Sequence[str], hue: str, bins: int = 10) -> DataFrame:
    """Equal-width binned joint counts of every column pair (col_x <= col_y), per ``hue`` value."""
    cols = list(cols)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols], hue).dropna()
    ranges = rows.agg(*[x for c in cols for x in (F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"))])
    binned_cols = {}
    for c in cols:
        lo, hi = ranges.select(f"{c}__min").scalar(), ranges.select(f"{c}__max").scalar()
        raw_bin = F.floor(F.lit(bins) * (F.col(c) - lo) / (hi - lo)) + 1
        binned_cols[c] = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    binned = rows.select(*[binned_cols[c].alias(c) for c in cols], hue)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    exploded = binned.select(
        hue,
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"), F.col(a).alias("bin_x"),
                               F.col(b).alias("bin_y")) for a, b in pairs])
        ).alias("p"),
    )
    return exploded.groupBy("p.col_x", "p.col_y", "p.bin_x", "p.bin_y", hue).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def resolution_hours_expr() -> F.Column:
    return hours_between("open_time", F.coalesce("resolved_time", "close_time"))
