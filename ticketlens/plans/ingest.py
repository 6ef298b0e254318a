"""Ingestion jobs: CSV snapshots of the extract and loading raw snapshot lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators.cleaning import check_times
from ticketlens.plans.sql_common import day_first_sql
from ticketlens.schema import TIME_COLUMNS
from ticketlens.session import output_dir
from ticketlens.sources import snapshot
from ticketlens.sources.tables import read_snapshot_lines, read_tickets


def extract_ticket_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole extract as a CSV snapshot folder and return the snapshot read back, typed.

    The folder is the job's own output location, so a rerun replaces the previous snapshot.
    """
    path = output_dir(spark, "ticket_snapshot_csv")
    snapshot.write_csv_snapshot(read_tickets(spark, tables_dir), path, mode="overwrite")
    return snapshot.read_csv_snapshot(spark, path)


EXTRACT_TICKET_SNAPSHOT_SQL = "SELECT * FROM tickets"


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot.parse_snapshot_lines(read_snapshot_lines(spark, tables_dir))


def load_ticket_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticket rows from raw snapshot lines; malformed lines go to the quarantine table.

    Both tables are written in one pass over the parsed lines (persisted once).
    """
    parsed = _parsed(spark, tables_dir).persist()
    try:
        accepted_path = output_dir(spark, "snapshot_tickets")
        snapshot.typed_tickets(parsed).write.mode("overwrite").parquet(accepted_path)
        snapshot.rejected_lines(parsed).write.mode("overwrite").parquet(output_dir(spark, "snapshot_rejects"))
    finally:
        parsed.unpersist()
    return spark.read.parquet(accepted_path)


def snapshot_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot lines that cannot be loaded, with the reason; written as the quarantine table."""
    path = output_dir(spark, "snapshot_rejects_only")
    snapshot.rejected_lines(_parsed(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def strict_time_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each time column of the extract can be loaded strictly (``parse_timestamps`` with ``strict``)."""
    return check_times(read_tickets(spark, tables_dir))


STRICT_TIME_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n_values, count({c}) FILTER (({day_first_sql(c)}) IS NULL) AS n_invalid,
min({c}) FILTER (({day_first_sql(c)}) IS NULL) AS first_invalid, n_invalid = 0 AS passed FROM tickets""" for c in TIME_COLUMNS)
