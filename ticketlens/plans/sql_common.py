"""Portable SQL building blocks shared by the reference SQL of several jobs.

They restate the cleaning and feature rules in DuckDB-flavoured SQL so that
tests can compare each Spark plan with an independent engine.
"""

from __future__ import annotations

from ticketlens.schema import TICKET_COLUMNS


def day_first_sql(col: str) -> str:
    """Day-first d-M-yyyy H:mm text to a timestamp, null when invalid."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%d-%m-%Y %H:%M') END"
    )


def _mode_sql(col: str) -> str:
    return (
        f"(SELECT {col} FROM tickets WHERE {col} IS NOT NULL GROUP BY {col} "
        f"ORDER BY count(*) DESC, {col} LIMIT 1)"
    )


_URGENCY_SQL = (
    "CASE WHEN regexp_full_match(urgency, '[1-5] - .*') THEN CAST(substr(urgency, 1, 1) AS DOUBLE) "
    "ELSE TRY_CAST(urgency AS DOUBLE) END"
)

_CLEAN_EXPR = {
    "ci_cat": f"coalesce(ci_cat, {_mode_sql('ci_cat')})",
    "ci_subcat": f"coalesce(ci_subcat, {_mode_sql('ci_subcat')})",
    "category": f"coalesce(category, {_mode_sql('category')})",
    "urgency": _URGENCY_SQL,
    "no_of_reassignments": "coalesce(no_of_reassignments, 0)",
    "handle_time_hrs": "coalesce(handle_time_hrs, 0)",
    "no_of_related_interactions": "coalesce(no_of_related_interactions, 0)",
    "no_of_related_incidents": "coalesce(no_of_related_incidents, 0)",
    "no_of_related_changes": "coalesce(no_of_related_changes, 0)",
    "related_change": "coalesce(related_change, '0')",
    "closure_code": "coalesce(closure_code, 'Not Closed')",
    "open_time": day_first_sql("open_time"),
    "reopen_time": day_first_sql("reopen_time"),
    "resolved_time": day_first_sql("resolved_time"),
    "close_time": day_first_sql("close_time"),
}

# Cleaned tickets as a CTE named "clean".
CLEAN_TICKETS_CTE = (
    "clean AS (SELECT "
    + ", ".join(f"{_CLEAN_EXPR.get(c, c)} AS {c}" for c in TICKET_COLUMNS)
    + ", CAST(reopen_time IS NOT NULL AS INTEGER) AS is_reopened"
    + ", CAST(resolved_time IS NOT NULL AS INTEGER) AS is_resolved"
    + " FROM tickets WHERE impact IS NOT NULL AND priority IS NOT NULL)"
)

_RES = "(date_diff('second', open_time, coalesce(resolved_time, close_time)) / 3600.0)"

# Change features as CTEs ending in one named "features".
CHANGE_FEATURES_CTE = (
    CLEAN_TICKETS_CTE
    + f""", raw_feat AS (
  SELECT *, {_RES} AS res_raw,
         date_diff('second', open_time, close_time) / 3600.0 AS closure_hours,
         CAST(resolved_time IS NULL AS INTEGER) AS is_unresolved
  FROM clean
), filled AS (
  SELECT *, coalesce(res_raw, (SELECT quantile_cont(res_raw, 0.95) FROM raw_feat)) AS resolution_hours
  FROM raw_feat
), features AS (
  SELECT incident_id, open_time, ci_cat, ci_subcat, impact, urgency, priority, category, alert_status,
         kb_number, number_cnt, no_of_reassignments, no_of_related_interactions, no_of_related_incidents,
         no_of_related_changes, handle_time_hrs, is_reopened, resolution_hours, closure_hours, is_unresolved,
         CAST(no_of_related_changes > 0 AS INTEGER) AS rfc_generated,
         CAST(is_reopened = 1 OR no_of_related_incidents >= 2 OR no_of_related_changes >= 2 AS INTEGER)
           AS change_failed_strict,
         CAST(is_reopened = 1 OR no_of_related_incidents > 0 OR no_of_reassignments >= 3
              OR coalesce(resolution_hours > (SELECT quantile_cont(resolution_hours, 0.75) FROM filled), false)
              AS INTEGER) AS change_failed_broad
  FROM filled
)"""
)

# Seeded key hash, lower-case hex MD5 of '42:' || incident_id.
SEEDED_HASH_SQL = "md5('42:' || incident_id)"
