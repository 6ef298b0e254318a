"""JDBC reads are split into range queries only when bounds and a partition count are given."""

from __future__ import annotations

import pytest

from ticketlens.sources.jdbc import jdbc_options


def test_partitioned_options():
    # Made-up connection details for the test.
    opts = jdbc_options("jdbc:mysql://db.example/itsm", "tickets", user="reader", password="not-a-secret",
                        partition_column="ticket_no", lower_bound="1", upper_bound="1000000", num_partitions=64)
    assert opts["partitionColumn"] == "ticket_no" and opts["numPartitions"] == "64"
    assert opts["dbtable"] == "tickets" and opts["fetchsize"] == "10000"


def test_partition_column_needs_bounds():
    with pytest.raises(ValueError):
        jdbc_options("jdbc:mysql://db.example/itsm", "tickets", partition_column="ticket_no")
