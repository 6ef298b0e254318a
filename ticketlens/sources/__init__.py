"""Readers and writers of ticket data: Parquet extracts, CSV snapshots, JDBC."""

from ticketlens.sources.tables import read_snapshot_lines, read_ticket_changes, read_tickets, table_path

__all__ = ["read_snapshot_lines", "read_ticket_changes", "read_tickets", "table_path"]
