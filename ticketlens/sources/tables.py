"""Typed readers of the ticket extract, the change feed and snapshot lines.

Each reader declares its schema instead of inferring it, so a stray value can
never flip a column's type, and Parquet scans prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.schema import CHANGE_SCHEMA, SNAPSHOT_LINE_SCHEMA, TICKET_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ticket extract: 25 columns, one row per extracted ticket row."""
    return spark.read.schema(TICKET_SCHEMA).parquet(table_path(tables_dir, "tickets"))


def read_ticket_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed: full ticket images with change id, op and times."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(table_path(tables_dir, "ticket_changes"))


def read_snapshot_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text lines of CSV snapshot files."""
    return spark.read.schema(SNAPSHOT_LINE_SCHEMA).parquet(table_path(tables_dir, "snapshot_lines"))
