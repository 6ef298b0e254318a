"""Exploration reports on the raw ticket extract, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import profiling
from ticketlens.schema import NUMERIC_COLUMNS, TICKET_COLUMNS
from ticketlens.sources.tables import read_tickets


def high_priority_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset categories and subcategories raising the most priority 1 and 2 tickets."""
    return profiling.high_priority_hotspots(read_tickets(spark, tables_dir))


HIGH_PRIORITY_HOTSPOTS_SQL = """
SELECT ci_cat, ci_subcat, CAST(count(*) AS BIGINT) AS high_priority_count
FROM tickets WHERE priority IN (1, 2)
GROUP BY ci_cat, ci_subcat
"""


def impact_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per raw impact value, null group kept."""
    return profiling.value_counts(read_tickets(spark, tables_dir), ["impact"])


IMPACT_DISTRIBUTION_SQL = "SELECT impact, CAST(count(*) AS BIGINT) AS n_tickets FROM tickets GROUP BY impact"


def urgency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per raw urgency text, null group kept."""
    return profiling.value_counts(read_tickets(spark, tables_dir), ["urgency"])


URGENCY_DISTRIBUTION_SQL = "SELECT urgency, CAST(count(*) AS BIGINT) AS n_tickets FROM tickets GROUP BY urgency"


def priority_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per raw priority, null group kept."""
    return profiling.value_counts(read_tickets(spark, tables_dir), ["priority"])


PRIORITY_DISTRIBUTION_SQL = "SELECT priority, CAST(count(*) AS BIGINT) AS n_tickets FROM tickets GROUP BY priority"


def total_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the extract, duplicates included."""
    return profiling.total_records(read_tickets(spark, tables_dir))


TOTAL_RECORDS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_records FROM tickets"


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in every ticket column (empty text and 'NA' are values)."""
    return profiling.null_counts(read_tickets(spark, tables_dir), TICKET_COLUMNS)


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS n_nulls FROM tickets"
    for c in TICKET_COLUMNS
)


def impact_urgency_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per raw (impact, urgency, priority) combination."""
    return profiling.value_counts(read_tickets(spark, tables_dir), ["impact", "urgency", "priority"])


IMPACT_URGENCY_PRIORITY_SQL = """
SELECT impact, urgency, priority, CAST(count(*) AS BIGINT) AS n_tickets
FROM tickets GROUP BY impact, urgency, priority
"""


def handle_time_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean raw handling hours per priority, missing values skipped."""
    return profiling.group_mean(read_tickets(spark, tables_dir), ["priority"], "handle_time_hrs", "avg_handle_time_hrs")


HANDLE_TIME_BY_PRIORITY_SQL = """
SELECT priority, avg(handle_time_hrs) AS avg_handle_time_hrs FROM tickets GROUP BY priority
"""


def reassignments_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean raw reassignments per priority, missing values skipped."""
    return profiling.group_mean(read_tickets(spark, tables_dir), ["priority"], "no_of_reassignments", "avg_reassignments")


REASSIGNMENTS_BY_PRIORITY_SQL = """
SELECT priority, avg(CAST(no_of_reassignments AS DOUBLE)) AS avg_reassignments FROM tickets GROUP BY priority
"""


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that repeat an earlier row in every column."""
    return profiling.duplicate_count(read_tickets(spark, tables_dir))


DUPLICATE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM tickets)) AS BIGINT) AS n_distinct,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets)) AS BIGINT) AS duplicate_rows
FROM tickets
"""


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, non-null count and model role of each ticket column."""
    return profiling.schema_profile(read_tickets(spark, tables_dir))


def _sql_type(name: str) -> str:
    from ticketlens.schema import INT_COLUMNS, DOUBLE_COLUMNS

    return "int" if name in INT_COLUMNS else "double" if name in DOUBLE_COLUMNS else "string"


SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_sql_type(c)}' AS data_type, "
    f"CAST(count({c}) AS BIGINT) AS non_null_count, "
    f"'{'categorical' if _sql_type(c) == 'string' else 'numeric'}' AS role FROM tickets"
    for i, c in enumerate(TICKET_COLUMNS)
)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each numeric column."""
    return profiling.describe_numeric(read_tickets(spark, tables_dir), NUMERIC_COLUMNS)


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
       CAST(max({c}) AS DOUBLE) AS max FROM tickets"""
    for c in NUMERIC_COLUMNS
)


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact counts, means, min and max with approximate quartiles, for very large extracts."""
    return profiling.approx_describe_numeric(read_tickets(spark, tables_dir), NUMERIC_COLUMNS)


def modal_priority_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commonest priority per raw (impact, urgency) pair; smallest on ties."""
    raw = read_tickets(spark, tables_dir).filter(F.col("impact").isNotNull() & F.col("urgency").isNotNull())
    return profiling.modal_value_by(raw, ["impact", "urgency"], "priority", "modal_priority")


MODAL_PRIORITY_MATRIX_SQL = """
WITH cells AS (
  SELECT impact, urgency, CAST(count(*) AS BIGINT) AS n_tickets
  FROM tickets WHERE impact IS NOT NULL AND urgency IS NOT NULL GROUP BY impact, urgency
), votes AS (
  SELECT impact, urgency, priority, count(*) AS c FROM tickets
  WHERE impact IS NOT NULL AND urgency IS NOT NULL AND priority IS NOT NULL
  GROUP BY impact, urgency, priority
), best AS (
  SELECT impact, urgency, priority,
         row_number() OVER (PARTITION BY impact, urgency ORDER BY c DESC, priority) AS r
  FROM votes
)
SELECT cells.impact, cells.urgency, best.priority AS modal_priority, cells.n_tickets
FROM cells LEFT JOIN best ON best.impact = cells.impact AND best.urgency = cells.urgency AND best.r = 1
"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns (pairwise non-null rows)."""
    return profiling.correlation_matrix(read_tickets(spark, tables_dir), NUMERIC_COLUMNS)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
            AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0
            AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
            THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS corr,
       CAST(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS n_pairs FROM tickets"""
    for a in NUMERIC_COLUMNS
    for b in NUMERIC_COLUMNS
)


def reassignment_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of reassignments per priority."""
    return profiling.box_stats(read_tickets(spark, tables_dir), "priority", "no_of_reassignments")


REASSIGNMENT_BOX_STATS_SQL = """
WITH rows AS (
  SELECT priority, CAST(no_of_reassignments AS DOUBLE) AS v FROM tickets
  WHERE priority IS NOT NULL AND no_of_reassignments IS NOT NULL
), q AS (
  SELECT priority, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM rows GROUP BY priority
), f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT f.priority, CAST(count(*) AS BIGINT) AS n, any_value(f.q1) AS q1, any_value(f.median) AS median,
       any_value(f.q3) AS q3,
       min(CASE WHEN v >= lo AND v <= hi THEN v END) AS whisker_low,
       max(CASE WHEN v >= lo AND v <= hi THEN v END) AS whisker_high,
       CAST(count(*) FILTER (WHERE v < lo OR v > hi) AS BIGINT) AS n_outliers
FROM rows JOIN f ON rows.priority = f.priority GROUP BY f.priority
"""


def unparseable_open_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose open time is missing or not a valid day-first time."""
    from ticketlens.operators.cleaning import unparseable_times

    return unparseable_times(read_tickets(spark, tables_dir)).select("incident_id", "open_time")


def ticket_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality audit of the raw extract."""
    return profiling.quality_audit(read_tickets(spark, tables_dir))


def _unparseable_sql() -> str:
    from ticketlens.plans.sql_common import day_first_sql

    return f"SELECT incident_id, open_time FROM tickets WHERE ({day_first_sql('open_time')}) IS NULL"


UNPARSEABLE_OPEN_TIMES_SQL = _unparseable_sql()


def _audit_sql() -> str:
    from ticketlens.plans.sql_common import day_first_sql

    o, c = day_first_sql("open_time"), day_first_sql("close_time")
    return f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets)) AS BIGINT) AS n_duplicate_rows,
  CAST((SELECT count(*) FROM (SELECT incident_id FROM tickets GROUP BY incident_id HAVING count(*) > 1)) AS BIGINT)
    AS n_repeated_ids,
  CAST(count(*) FILTER (WHERE ({o}) IS NULL) AS BIGINT) AS n_bad_open_time,
  CAST(count(*) FILTER (WHERE impact IS NULL OR priority IS NULL) AS BIGINT) AS n_dropped,
  CAST(count(*) FILTER (WHERE regexp_full_match(urgency, '[0-9]+ - .*')) AS BIGINT) AS n_labelled_urgency,
  CAST(count(*) FILTER (WHERE ({c}) < ({o})) AS BIGINT) AS n_close_before_open
FROM tickets"""


TICKET_QUALITY_AUDIT_SQL = _audit_sql()
