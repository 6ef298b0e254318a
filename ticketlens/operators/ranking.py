"""Exact global row numbers and quantiles without a single-task window.

A window ordered over a whole table (or partitioned by a two-valued label)
puts every row into one task.  Instead rows are range-partitioned on the sort
key (Spark samples the key to balance the partitions, so a hot value is split
across tasks by the tie-breaker), sorted within each partition, and numbered
locally.  The per-partition counts form a table with one row per partition;
its running sum gives each partition's offset, which is joined back by
broadcast.  The numbered rows are checkpointed first, so the counts and the
positions always describe the same materialised partitions, even after an
executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.joins import join_keys
from ticketlens.session import checkpoint_dir

_POSITION_MASK = (1 << 33) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_by`` order.

    Rows with equal sort keys get distinct consecutive numbers in an arbitrary
    order.  The work is spread over ``partitions`` balanced range partitions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tie_df = df.withColumn("__tie", F.rand(17))
    order = list(order_by) + [F.col("__tie")]
    ranged = tie_df.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
    tagged = ranged.withColumns(
        {
            "__pid": F.spark_partition_id(),
            "__pos": F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)),
        }
    ).checkpoint(eager=True)
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a tiny table, so an unpartitioned running sum is cheap.
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    return (
        tagged.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__off") + F.col("__pos")).cast("long"))
        .drop("__pid", "__pos", "__off", "__tie")
    )


def row_number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """0-based position of each row within its group, in ``order_by`` order.

    Groups may be arbitrarily large (a binary label puts half the table in one
    group): the global numbering above is taken over ``(*group_cols, *order_by)``
    and each group's starting offset, from a small per-group count table, is
    subtracted.
    """
    group_cols = list(group_cols)
    numbered = global_row_number(
        df, [F.col(c).asc_nulls_first() for c in group_cols] + list(order_by), "__global", partitions
    )
    if not group_cols:
        return numbered.withColumnRenamed("__global", name)
    # One row per group; groups are few (classes, columns), so the side is broadcast.
    firsts = numbered.groupBy(*group_cols).agg(F.min("__global").alias("__first"))
    joined = join_keys(numbered, F.broadcast(firsts), group_cols)
    return joined.withColumn(name, F.col("__global") - F.col("__first")).drop("__global", "__first")


def mark_first(
    df: DataFrame,
    group_cols: Sequence[str],
    coarse: Column,
    order_by: Sequence[Column],
    wanted: Callable[[Column], Column],
    name: str = "first",
) -> DataFrame:
    """Add ``name``: whether a row is among the first ``wanted(n)`` of the ``n`` rows of its group in ``order_by`` order.

    ``coarse`` is a non-null value with a bounded number of levels that never
    falls along ``order_by``, such as a hash prefix or an hour.  Counts per level
    show in which level each group is cut.  All rows of other levels are marked
    where they are, without a shuffle; only those of the cut level are ranked.
    Rows with equal sort keys are told apart in an arbitrary order.
    """
    groups = list(group_cols)
    keyed = df.withColumn("__coarse", coarse)
    counts = keyed.groupBy(*groups, "__coarse").agg(F.count(F.lit(1)).alias("__c"))
    # One row per group and level: small, however many rows there are.
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("__coarse").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.withColumns({
        "__before": F.coalesce(F.sum("__c").over(earlier), F.lit(0)),
        "__wanted": wanted(F.sum("__c").over(whole)).cast("long"),
    }).filter(F.col("__before") <= F.col("__wanted"))
    cuts = placed.groupBy(*groups).agg(
        F.max("__coarse").alias("__cut"), F.max("__wanted").alias("__wanted"), F.max("__before").alias("__before"))
    # One row per group (classes, or a single one).
    marked = join_keys(keyed, F.broadcast(cuts), groups)
    decided = marked.filter(F.col("__coarse") != F.col("__cut")).withColumn(name, F.col("__coarse") < F.col("__cut"))
    ranked = row_number_within(marked.filter(F.col("__coarse") == F.col("__cut")), groups, order_by, "__rank")
    ranked = ranked.withColumn(name, F.col("__rank") < F.col("__wanted") - F.col("__before")).drop("__rank")
    return decided.unionByName(ranked).drop("__coarse", "__cut", "__wanted", "__before")


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles by linear interpolation at position ``p (n - 1)`` of the sorted non-null values.

    Returns one row per group with ``n`` and one column ``q_<i>`` per entry of
    ``probs``.  Only the rows at the needed ranks are aggregated, so no task
    ever holds a group's values.
    """
    group_cols = list(group_cols)
    ungrouped = not group_cols
    if ungrouped:
        df, group_cols = df.withColumn("__all", F.lit(0)), ["__all"]
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    ranked = row_number_within(values, group_cols, [F.col("__v")], "__r", partitions)
    counts = values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    targets = counts
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        targets = targets.withColumns(
            {f"__lo{i}": F.floor(pos).cast("long"), f"__hi{i}": F.ceil(pos).cast("long"), f"__fr{i}": pos - F.floor(pos)}
        )
    needed = F.lit(False)
    for i in range(len(probs)):
        needed = needed | (F.col("__r") == F.col(f"__lo{i}")) | (F.col("__r") == F.col(f"__hi{i}"))
    picked = join_keys(ranked, F.broadcast(targets), group_cols).filter(needed)
    aggs = [F.first("n").alias("n")]
    for i in range(len(probs)):
        lo = F.max(F.when(F.col("__r") == F.col(f"__lo{i}"), F.col("__v")))
        hi = F.max(F.when(F.col("__r") == F.col(f"__hi{i}"), F.col("__v")))
        aggs.append((lo + (hi - lo) * F.first(f"__fr{i}")).alias(f"q_{i}"))
    out = picked.groupBy(*group_cols).agg(*aggs)
    return out.drop("__all") if ungrouped else out


def exact_quantile_value(df: DataFrame, col: str, q: float, partitions: int | None = None):
    """The exact interpolated ``q`` quantile of ``col`` (position ``q (n - 1)``) as a scalar ``Column``.

    Values are first counted per distinct value (map-side combined), the
    distinct values are range-partitioned and checkpointed, and each value's
    count of smaller rows comes from per-partition totals plus a running sum
    inside its partition.  No task ever holds more than one range of distinct
    values, unlike the ``percentile`` aggregate whose final task holds them all.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    counts = (
        df.select(F.col(col).cast("double").alias("__v"))
        .filter(F.col("__v").isNotNull())
        .groupBy("__v")
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    ranged = (
        counts.repartitionByRange(_partitions(df, partitions), "__v")
        .sortWithinPartitions("__v")
        .withColumn("__pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("__pid").agg(F.sum("__c").alias("__t"))
    # One row per partition: a tiny table, so an unpartitioned running sum is cheap.
    offsets = totals.select(
        "__pid", F.sum("__t").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)).alias("__off")
    ).fillna(0, subset=["__off"])
    inside = Window.partitionBy("__pid").orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.join(F.broadcast(offsets), "__pid").withColumn(
        "__before", F.coalesce(F.sum("__c").over(inside), F.lit(0)) + F.col("__off")
    )
    n = totals.agg(F.sum("__t").alias("n")).select("n").scalar()
    pos = F.lit(float(q)) * (n - 1)
    lo, hi = F.floor(pos), F.ceil(pos)

    def value_at(rank):
        hit = (F.col("__before") <= rank) & (rank < F.col("__before") + F.col("__c"))
        return placed.filter(hit).agg(F.max("__v").alias("v")).select("v").scalar()

    lo_v, hi_v = value_at(lo), value_at(hi)
    return lo_v + (hi_v - lo_v) * (pos - lo)


def running_totals(df: DataFrame, key: str, order: str, columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Replace each of ``columns`` by its sum over the rows of the same ``key`` up to this one in the order of ``order``.

    ``(key, order)`` must be unique.  Each task adds up one range of rows; what
    lies before the range comes from the totals of earlier ranges.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(_partitions(df, partitions), key, order).withColumn("__pid", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(key, "__pid").agg(*[F.sum(c).alias(c) for c in columns])
    ranges_before = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per key and range: small enough to broadcast.
    before = totals.select(key, "__pid", *[F.coalesce(F.sum(c).over(ranges_before), F.lit(0)).alias(f"__before_{c}") for c in columns])
    inside = Window.partitionBy("__pid", key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(F.broadcast(before), [key, "__pid"]).withColumns(
        {c: F.sum(c).over(inside) + F.col(f"__before_{c}") for c in columns}).select(*df.columns)
