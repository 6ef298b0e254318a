"""Ticket, change-feed and snapshot schemas, and the column groups jobs use."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 ticket columns in table order, with their types as extracted.
TICKET_FIELDS = [
    ("incident_id", T.StringType()),
    ("ci_name", T.StringType()),
    ("ci_cat", T.StringType()),
    ("ci_subcat", T.StringType()),
    ("wbs", T.StringType()),
    ("status", T.StringType()),
    ("impact", T.StringType()),
    ("urgency", T.StringType()),
    ("priority", T.IntegerType()),
    ("number_cnt", T.DoubleType()),
    ("category", T.StringType()),
    ("kb_number", T.StringType()),
    ("alert_status", T.StringType()),
    ("no_of_reassignments", T.IntegerType()),
    ("open_time", T.StringType()),
    ("reopen_time", T.StringType()),
    ("resolved_time", T.StringType()),
    ("close_time", T.StringType()),
    ("handle_time_hrs", T.DoubleType()),
    ("closure_code", T.StringType()),
    ("no_of_related_interactions", T.IntegerType()),
    ("related_interaction", T.StringType()),
    ("no_of_related_incidents", T.IntegerType()),
    ("no_of_related_changes", T.IntegerType()),
    ("related_change", T.StringType()),
]

TICKET_COLUMNS = [name for name, _ in TICKET_FIELDS]
TICKET_SCHEMA = T.StructType([T.StructField(n, t, n != "incident_id") for n, t in TICKET_FIELDS])

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), False),
        T.StructField("incident_id", T.StringType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("changed_at", T.TimestampType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
    + [T.StructField(n, t, True) for n, t in TICKET_FIELDS if n != "incident_id"]
)

SNAPSHOT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Timestamp text columns (day-first d-M-yyyy H:mm).
TIME_COLUMNS = ["open_time", "reopen_time", "resolved_time", "close_time"]

# Numeric columns of the raw extract, in table order.
NUMERIC_COLUMNS = [n for n, t in TICKET_FIELDS if isinstance(t, (T.IntegerType, T.DoubleType))]

INT_COLUMNS = [n for n, t in TICKET_FIELDS if isinstance(t, T.IntegerType)]
DOUBLE_COLUMNS = [n for n, t in TICKET_FIELDS if isinstance(t, T.DoubleType)]

# Columns whose nulls the cleaning step fills with the commonest value.
MODE_FILLED = ["ci_cat", "ci_subcat", "category"]

# Count-like columns whose nulls mean "none".
ZERO_FILLED = [
    "no_of_reassignments",
    "handle_time_hrs",
    "no_of_related_interactions",
    "no_of_related_incidents",
    "no_of_related_changes",
]
