"""Repair the structure of chats with the cheapest edits.

A chat may start with a system turn; after it, user and assistant turns must
alternate, beginning with the user and ending with the assistant.  Every row
of a damaged chat is kept, given another role or deleted, and missing turns
are inserted.  All ways to do so form a lattice of (rows read, last role
written); the cheapest way through it is found from both ends at once.

Spark finds the faults, orders the rows and rebuilds the turns.  Python only
sees one letter for each row.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space that does not count as text.
BLANKS = " \t\n\x0b\x0c\r"

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: Added for every truncated row that stays.
TRUNCATED_COST = 3

#: The letter of a row that has to go; others have the initial of their role, in upper case if truncated.
GONE = "x"
_ROLES = {"u": "user", "a": "assistant"}

Point = tuple[int, str]


def _edits(shape: str, point: Point) -> Iterator[tuple[str, int, Point]]:
    """Every edit possible after ``point`` (rows read, last role written), in alphabetical order."""
    row, role = point
    due = "a" if role == "u" else "u"
    if row < len(shape):
        yield DELETE, COSTS[DELETE], (row + 1, role)
    yield INSERT, COSTS[INSERT], (row, due)
    if row < len(shape) and shape[row] != GONE:
        extra = TRUNCATED_COST if shape[row].isupper() else 0
        initial = shape[row].lower()
        if initial == due or (initial == "s" and role == ""):
            yield KEEP, COSTS[KEEP] + extra, (row + 1, initial)
        yield REROLE, COSTS[REROLE] + extra, (row + 1, due)


def _edits_into(shape: str, point: Point) -> Iterator[tuple[str, int, Point]]:
    """Every edit that leads to ``point``, with the point before it."""
    for row in range(max(point[0] - 1, 0), point[0] + 1):
        for role in ("", "s", "u", "a"):
            for letter, cost, after in _edits(shape, (row, role)):
                if after == point:
                    yield letter, cost, (row, role)


@lru_cache(maxsize=1 << 14)
def cheapest_edits(shape: str) -> tuple[int, str]:
    """Least cost of a repair and, of all repairs that cheap, the alphabetically first list of edits.

    Dijkstra's search runs from the start and from the end.  It goes on until
    no further meeting of the two can be as cheap as the best one, so all
    equally cheap crossings are known.  The list of edits is then read off
    step by step, which needs no list for each point.
    """
    ends = [(len(shape), ""), (len(shape), "a")]
    heaps = [[(0, (0, ""))], [(0, end) for end in ends]]
    settled: list[dict[Point, int]] = [{}, {}]
    best = math.inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, point = heapq.heappop(heaps[side])
        if point in settled[side]:
            continue
        settled[side][point] = cost
        across = settled[1 - side]
        best = min(best, cost + across.get(point, math.inf))
        for _, step, other in (_edits_into if side else _edits)(shape, point):
            best = min(best, cost + step + across.get(other, math.inf))
            if other not in settled[side]:
                heapq.heappush(heaps[side], (cost + step, other))
    # What remains to be paid from each point that lies on a cheapest way.
    remaining = dict(settled[1])
    for point, cost in reversed(settled[0].items()):
        if any(remaining.get(after) == best - cost - step for _, step, after in _edits(shape, point)):
            remaining[point] = best - cost
    point, left, letters = (0, ""), best, []
    while left or point[0] < len(shape):
        letter, cost, point = next(e for e in _edits(shape, point) if remaining.get(e[2]) == left - e[1])
        letters.append(letter)
        left -= cost
    return int(best), "".join(letters)


def _plan(shape: str) -> tuple[int, str, list[int], list[str | None]]:
    """Cost, edits, and for each turn of the repaired chat its row (-1: inserted) and its new role (null: as it was)."""
    cost, audit = cheapest_edits(shape)
    rows, roles, row, last = [], [], 0, ""
    for letter in audit:
        if letter != DELETE:
            due = "a" if last == "u" else "u"
            last = shape[row].lower() if letter == KEEP else due
            rows.append(-1 if letter == INSERT else row)
            roles.append(None if letter == KEEP else _ROLES[due])
        row += letter != INSERT
    return cost, audit, rows, roles


def _plans(shapes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_plan(s) for s in shapes], columns=["cost", "audit", "rows", "roles"])


def _count(fault: str) -> Column:
    return F.count_if(F.col("fault") == fault).alias(fault)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (columns ``conv_id, turn, role, text``), with its repaired ``turns``.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count rows by their first fault; ``illegal`` counts
    neighbouring rows whose roles may not follow each other.  ``cost`` and
    ``audit`` describe the edits: Delete, Insert, Keep, Rerole.

    Rows are read by ``turn``, nulls first; rows with the same turn by role
    and text.  A null role or text counts as empty.  A role that starts with
    none of s, u and a cannot be kept.  Rows without ``conv_id`` are left
    out, further columns are ignored, and an empty table gives no rows.  A
    repaired chat is one value, so a task holds one whole chat at a time.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    # Partitioned once by conversation: neither the window nor the grouping shuffles again.
    marked = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same)).withColumn(
        "fault", F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated").otherwise(""))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), GONE)
              .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    row = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text", "copy", letter.alias("letter"),
                   initial.alias("initial"))
    chats = marked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(row)).alias("rows"), _count("blank"), _count("duplicate"), _count("truncated"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"))
    pairs = F.zip_with("rows", F.slice("rows", 2, F.size("rows")), lambda a, b: F.concat(a["initial"], b["initial"]))
    illegal = F.size(F.filter(pairs, lambda pair: pair.isNotNull() & ~pair.isin("su", "ua", "au"))).cast("long")
    plans = F.pandas_udf(_plans, "cost long, audit string, rows array<int>, roles array<string>")
    planned = chats.withColumn("illegal", illegal).withColumn(
        "plan", plans(F.array_join(F.transform("rows", lambda r: r["letter"]), "")))
    repaired = F.zip_with("plan.rows", "plan.roles", lambda row, role: F.struct(
        F.coalesce(role, F.get("rows", row)["role"]).alias("role"),
        F.coalesce(F.get("rows", row)["text"], F.lit("")).alias("text")))
    return planned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit",
                          repaired.alias("turns"))
