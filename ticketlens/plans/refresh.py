"""Refresh of the processed ticket table from all sources: the extract, new snapshot files and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators.changes import base_state, merge_changes, visible_rows
from ticketlens.operators.cleaning import clean_tickets
from ticketlens.schema import TICKET_COLUMNS
from ticketlens.session import output_dir
from ticketlens.sources.snapshot import parse_snapshot_lines, rejected_lines, typed_tickets
from ticketlens.sources.tables import read_snapshot_lines, read_ticket_changes, read_tickets


def merged_tickets(tickets: DataFrame, delivered: DataFrame, changes: DataFrame) -> DataFrame:
    """Raw rows of the extract and of delivered snapshots after all changes; of fully equal rows one stays.

    Snapshot files overlap, so the same row often comes twice.  Rows of one
    ticket that differ anywhere all stay.
    """
    base = tickets.select(*TICKET_COLUMNS).unionByName(delivered.select(*TICKET_COLUMNS))
    return visible_rows(merge_changes(base_state(base), changes)).select(*TICKET_COLUMNS).distinct()


def refresh_processed_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the processed ticket table by the cleaned state of all sources, and the quarantine by the rejected lines."""
    parsed = parse_snapshot_lines(read_snapshot_lines(spark, tables_dir))
    rejected_lines(parsed).write.mode("overwrite").parquet(output_dir(spark, "processed", "rejects"))
    merged = merged_tickets(read_tickets(spark, tables_dir), typed_tickets(parsed, ()), read_ticket_changes(spark, tables_dir))
    # Written before cleaning, which reads all rows twice: once for the commonest values, once to fill them in.
    raw, processed = output_dir(spark, "processed", "merged"), output_dir(spark, "processed", "tickets")
    merged.write.mode("overwrite").parquet(raw)
    clean_tickets(spark.read.schema(merged.schema).parquet(raw)).write.mode("overwrite").parquet(processed)
    return spark.read.parquet(processed)
