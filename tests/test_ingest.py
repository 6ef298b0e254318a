"""Snapshot extract and load: round trip, field splitting and the quarantine."""

from __future__ import annotations

import csv
import os

import duckdb
import pytest

from tests.compare import assert_same
from ticketlens.plans import ingest
from ticketlens.schema import TICKET_COLUMNS

NULL_TOKENS = {"", "NA", "N/A", "NULL", "#N/A", "nan"}
INTS = {"priority", "no_of_reassignments", "no_of_related_interactions", "no_of_related_incidents",
        "no_of_related_changes"}
DOUBLES = {"number_cnt", "handle_time_hrs"}


def _python_fields(line: str) -> list[str]:
    return next(csv.reader([line]))


def _to_int(v):
    try:
        f = float(v)
    except ValueError:
        return None
    import re

    if not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", v):
        return None
    return int(f) if abs(f) < 2**31 else None


def _to_double(v):
    try:
        return round(float(v), 6) + 0.0
    except ValueError:
        return None


def _expected(tables_dir: str):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{os.path.join(tables_dir, 'snapshot_lines.parquet')}')"
    ).fetchall()
    accepted, rejected = [], []
    for f, n, line in rows:
        if n == 0 or line == "":
            continue
        fields = _python_fields(line)
        if len(fields) != 25:
            rejected.append((f, n, line, len(fields), "field_count"))
            continue
        vals = []
        for name, v in zip(TICKET_COLUMNS, fields):
            if v in NULL_TOKENS:
                vals.append(None)
            elif name in INTS:
                vals.append(_to_int(v))
            elif name in DOUBLES:
                vals.append(_to_double(v))
            else:
                vals.append(v)
        accepted.append((f, n, *vals))
    return accepted, rejected


def test_load_job_writes_both_tables(spark, small_dir):
    accepted = ingest.load_ticket_snapshot(spark, small_dir)
    rejects = ingest.snapshot_rejects(spark, small_dir)
    exp_acc, exp_rej = _expected(small_dir)
    assert accepted.count() == len(exp_acc)
    assert rejects.count() == len(exp_rej)
    assert accepted.columns == ["file_name", "line_no", *TICKET_COLUMNS]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_snapshot_round_trip(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(ingest.extract_ticket_snapshot(spark, tables_dir), tables_dir, ingest.EXTRACT_TICKET_SNAPSHOT_SQL)


def test_snapshot_rerun_replaces(spark, small_dir):
    first = ingest.extract_ticket_snapshot(spark, small_dir).count()
    second = ingest.extract_ticket_snapshot(spark, small_dir).count()
    assert first == second
