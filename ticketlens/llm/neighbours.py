"""The row that follows each row in id order, without a single-task window."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ids share a group when they agree after division by this, so a group of unique ids has at most as many rows.
GROUP_WIDTH = 4096


def _group(column: Column, width: int) -> Column:
    return F.floor(column / F.lit(width)) if width & (width - 1) else F.shiftright(column, width.bit_length() - 1)


def previous_ids(ids: DataFrame, width: int = GROUP_WIDTH) -> DataFrame:
    """For the distinct values of the long column ``id``: ``id, previous`` (the next smaller one; null for the smallest).

    Ids are grouped by their high bits.  Within a group a window finds the
    neighbour; for the smallest id of each group it is the largest id of the
    group below, found by the same function on the much shorter list of groups.
    No group ever holds more than ``width`` distinct ids.
    """
    span = ids.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    distinct = ids.where(F.col("id").isNotNull()).select("id").distinct().withColumn("g", _group(F.col("id"), width))
    inside = distinct.withColumn("previous", F.lag("id").over(Window.partitionBy("g").orderBy("id")))
    if span.lo is None or span.lo // width == span.hi // width:
        return inside.select("id", "previous")
    tops = distinct.groupBy("g").agg(F.max("id").alias("top"))
    below = previous_ids(tops.select(F.col("g").alias("id")), width)
    step = below.join(tops.select(F.col("g").alias("previous"), "top"), "previous").select(
        F.col("id").alias("g"), F.col("top").alias("below"))
    return inside.join(step, "g", "left").select("id", F.coalesce("previous", "below").alias("previous"))


def with_next_row(rows: DataFrame, id_column: str, columns: Mapping[str, Column], width: int = GROUP_WIDTH) -> DataFrame:
    """``id_column``, each of ``columns`` and ``next_<column>``: its value in the next row by descending id, the first
    row following the last.

    Rows are shuffled once, by id group; one row per group travels twice, to
    the group above it.  Repeated ids stand next to each other, ordered by
    ``columns``; null ids count as the smallest long.
    """
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    keyed = rows.withColumn("__id", key)
    ids = keyed.select(F.col("__id").alias("id"))
    ends = ids.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    highest = F.lit(ends.hi).cast("long")
    # Groups whose last row must also see the top row of the group below (for the lowest group: of the highest).
    wanted = previous_ids(ids, width).select(
        F.coalesce("previous", highest).alias("__id"), _group(F.col("id"), width).alias("__g"), F.col("previous").isNull().alias("__first")
    ).where((_group(F.col("__id"), width) != F.col("__g")) | F.col("__first")).drop("__first").checkpoint()
    values = [c.alias(name) for name, c in columns.items()]
    own = keyed.select(id_column, "__id", _group(key, width).alias("__g"), F.lit(0).alias("__guest"), *values)
    guests = keyed.join(wanted, "__id").select(id_column, "__id", "__g", F.lit(1).alias("__guest"), *values)
    order = Window.partitionBy("__g").orderBy("__guest", F.desc("__id"), *columns)
    found = own.unionByName(guests).withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return found.where("__guest = 0").drop("__id", "__g", "__guest")
