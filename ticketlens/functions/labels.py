"""Model labels as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Routing classes of ticket categories; any other text has no class.
ROUTING_CLASSES = {
    "incident": 0,
    "request for information": 1,
    "complaint": 2,
    "request for change": 2,
}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0).cast("int")


def high_priority(priority: str | Column = "priority") -> Column:
    """1 for priority 1 or 2, else 0 (null priority included)."""
    return _flag(F.coalesce(_c(priority).isin(1, 2), F.lit(False)))


def routing_class(category: str | Column = "category") -> Column:
    """incident 0, request for information 1, complaint / request for change 2, else null."""
    mapping = F.create_map(*[x for k, v in ROUTING_CLASSES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, _c(category)).cast("int")


def rfc_generated(related_changes: str | Column = "no_of_related_changes") -> Column:
    return _flag(F.coalesce(_c(related_changes) > 0, F.lit(False)))


def change_failed_strict(
    is_reopened: str | Column = "is_reopened",
    related_incidents: str | Column = "no_of_related_incidents",
    related_changes: str | Column = "no_of_related_changes",
) -> Column:
    """Reopened, or two or more related incidents, or two or more related changes."""
    cond = (_c(is_reopened) == 1) | (_c(related_incidents) >= 2) | (_c(related_changes) >= 2)
    return _flag(F.coalesce(cond, F.lit(False)))


def change_failed_broad(
    resolution_threshold: Column,
    is_reopened: str | Column = "is_reopened",
    related_incidents: str | Column = "no_of_related_incidents",
    reassignments: str | Column = "no_of_reassignments",
    resolution_hours: str | Column = "resolution_hours",
) -> Column:
    """Reopened, any related incident, three or more hand-offs, or a slow resolution."""
    cond = (
        F.coalesce(_c(is_reopened) == 1, F.lit(False))
        | F.coalesce(_c(related_incidents) > 0, F.lit(False))
        | F.coalesce(_c(reassignments) >= 3, F.lit(False))
        | F.coalesce(_c(resolution_hours) > resolution_threshold, F.lit(False))
    )
    return _flag(cond)
