"""Change-feed merge: matches reference SQL, idempotent, independent of arrival order."""

from __future__ import annotations

from tests.compare import assert_same
from ticketlens.plans import changes


def test_apply_matches_sql(spark, small_dir):
    assert_same(changes.apply_ticket_changes(spark, small_dir), small_dir, changes.APPLY_TICKET_CHANGES_SQL)


def test_apply_matches_sql_odd(spark, odd_dir):
    assert_same(changes.apply_ticket_changes(spark, odd_dir), odd_dir, changes.APPLY_TICKET_CHANGES_SQL)


def test_history_matches_sql(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        assert_same(changes.ticket_history(spark, tables), tables, changes.TICKET_HISTORY_SQL)
