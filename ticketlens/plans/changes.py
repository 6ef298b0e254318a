"""Change-feed jobs: merging the feed into the ticket table, and the history of all its versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators.changes import version_history
from ticketlens.schema import TICKET_COLUMNS
from ticketlens.session import output_dir
from ticketlens.sources.tables import read_ticket_changes, read_tickets
from ticketlens.streaming.ticket_table import TicketTable


def apply_ticket_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole change feed into the ticket table seeded from the extract.

    The table is rewritten as a new committed version; rerunning gives the
    same table because the merge is idempotent.
    """
    table = TicketTable(spark, output_dir(spark, "ticket_table"))
    table.seed(read_tickets(spark, tables_dir), epoch=0)
    table.merge(read_ticket_changes(spark, tables_dir), epoch=1)
    return table.rows()


APPLY_TICKET_CHANGES_SQL = """
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY changed_at DESC, change_id DESC, loaded_at) AS r
    FROM ticket_changes) WHERE r = 1
)
SELECT t.*, CAST(NULL AS TIMESTAMPTZ) AS changed_at FROM tickets t
WHERE t.incident_id NOT IN (SELECT incident_id FROM ticket_changes)
UNION ALL
SELECT incident_id, ci_name, ci_cat, ci_subcat, wbs, status, impact, urgency, priority, number_cnt, category,
       kb_number, alert_status, no_of_reassignments, open_time, reopen_time, resolved_time, close_time,
       handle_time_hrs, closure_code, no_of_related_interactions, related_interaction, no_of_related_incidents,
       no_of_related_changes, related_change, changed_at
FROM w WHERE op = 'upsert'
"""


def ticket_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version of each ticket with its period of validity, for audits and to restore earlier states."""
    path = output_dir(spark, "ticket_history")
    version_history(read_tickets(spark, tables_dir), read_ticket_changes(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_IMAGE = ", ".join(TICKET_COLUMNS)

TICKET_HISTORY_SQL = f"""
WITH arrived AS (
  SELECT * FROM ticket_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY loaded_at, changed_at, incident_id, op) = 1
), counting AS (
  SELECT * FROM arrived QUALIFY row_number() OVER (PARTITION BY incident_id, changed_at ORDER BY change_id DESC) = 1
), versions AS (
  SELECT {_IMAGE}, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM tickets
  UNION ALL SELECT {_IMAGE}, changed_at FROM counting WHERE op = 'upsert'
)
SELECT v.*, (SELECT min(changed_at) FROM counting c WHERE c.incident_id = v.incident_id
             AND (v.valid_from IS NULL OR c.changed_at > v.valid_from)) AS valid_to
FROM versions v
"""
