"""Reading the ticket table straight from the service-desk database over JDBC.

The read is split into ``num_partitions`` range queries on a numeric or date
column, so a large table is pulled by many executors in parallel instead of
one connection.  Credentials come from the caller (never from code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, partition_column: str | None = None, lower_bound: str | None = None,
                 upper_bound: str | None = None, num_partitions: int | None = None, fetch_size: int = 10000) -> dict:
    """Options of Spark's JDBC source; a partition column needs bounds and a partition count."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    return opts


def read_jdbc(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """Full scan of ``table``; filters and column choices on the result are pushed to the database."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, **options)).load()
