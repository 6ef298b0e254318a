"""Label and feature tables derived from cleaned tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.labels import (
    change_failed_broad,
    change_failed_strict,
    high_priority,
    rfc_generated,
    routing_class,
)
from ticketlens.functions.times import hours_between

CHANGE_FEATURE_COLUMNS = [
    "incident_id", "open_time", "ci_cat", "ci_subcat", "impact", "urgency", "priority", "category",
    "alert_status", "kb_number", "number_cnt", "no_of_reassignments", "no_of_related_interactions",
    "no_of_related_incidents", "no_of_related_changes", "handle_time_hrs", "is_reopened",
    "resolution_hours", "closure_hours", "is_unresolved", "rfc_generated", "change_failed_strict",
    "change_failed_broad",
]

LABEL_COLUMNS = ["high_priority", "routing_class", "rfc_generated", "change_failed_strict", "change_failed_broad"]


def _percentile_scalar(df: DataFrame, col: str, q: float):
    """Exact interpolated percentile of ``col`` as a scalar, from a distributed rank of its distinct values."""
    from ticketlens.operators.ranking import exact_quantile_value

    return exact_quantile_value(df, col, q)


def with_durations(clean: DataFrame) -> DataFrame:
    """Hours from opening to resolution (or closing) and to closing; null while unknown."""
    return clean.withColumns({
        "resolution_hours": hours_between("open_time", F.coalesce("resolved_time", "close_time")),
        "closure_hours": hours_between("open_time", "close_time"),
    })


def change_features(clean: DataFrame, fill_q: float = 0.95, slow_q: float = 0.75) -> DataFrame:
    """Durations, filled gaps, the RFC label and both change-failure labels per cleaned row."""
    df = with_durations(clean).withColumn("is_unresolved", F.col("resolved_time").isNull().cast("int"))
    fill = _percentile_scalar(df, "resolution_hours", fill_q)
    df = df.withColumn("resolution_hours", F.coalesce(F.col("resolution_hours"), fill))
    slow = _percentile_scalar(df, "resolution_hours", slow_q)
    df = df.withColumns(
        {
            "rfc_generated": rfc_generated(),
            "change_failed_strict": change_failed_strict(),
            "change_failed_broad": change_failed_broad(slow),
        }
    )
    return df.select(*CHANGE_FEATURE_COLUMNS)


def ticket_labels(clean: DataFrame) -> DataFrame:
    """The five model labels of every cleaned row."""
    feats = change_features(clean)
    return feats.select(
        "incident_id",
        high_priority().alias("high_priority"),
        routing_class().alias("routing_class"),
        "rfc_generated",
        "change_failed_strict",
        "change_failed_broad",
    )
