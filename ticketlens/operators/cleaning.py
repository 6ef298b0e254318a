"""Cleaning of the raw ticket extract into the typed table reports and models read.

Data-dependent constants (modes, percentiles) are scalar subqueries
(``DataFrame.scalar()``): Spark runs one merged global aggregate with partial
aggregation on every partition and inlines its single row, so no join and no
driver round trip is needed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import normalize_urgency
from ticketlens.functions.times import parse_day_first
from ticketlens.schema import MODE_FILLED, TICKET_COLUMNS, TIME_COLUMNS, ZERO_FILLED

CLEAN_EXTRA_COLUMNS = ["is_reopened", "is_resolved"]
CLEAN_COLUMNS = TICKET_COLUMNS + CLEAN_EXTRA_COLUMNS


def fill_mode(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Fill nulls with the column's commonest non-null value over all rows; smallest wins ties."""
    cols = list(cols)
    modes = df.agg(*[F.mode(c, True).alias(c) for c in cols])
    return df.withColumns({c: F.coalesce(F.col(c), modes.select(c).scalar()) for c in cols})


def fill_quantile(df: DataFrame, col: str, q: float = 0.95, exact: bool = True) -> DataFrame:
    """Fill nulls of ``col`` with its interpolated ``q`` quantile; large values are not capped.

    The exact quantile comes from a distributed weighted rank of the distinct
    values; ``exact=False`` uses a bounded ``percentile_approx`` sketch.
    """
    from ticketlens.operators.ranking import exact_quantile_value

    if exact:
        value = exact_quantile_value(df, col, q)
    else:
        value = df.agg(F.percentile_approx(col, q, 10000).cast("double").alias("q")).select("q").scalar()
    return df.withColumn(col, F.coalesce(F.col(col), value))


def presence_flags(df: DataFrame) -> DataFrame:
    """``is_reopened`` / ``is_resolved``: the raw time text is present."""
    return df.withColumns(
        {
            "is_reopened": F.col("reopen_time").isNotNull().cast("int"),
            "is_resolved": F.col("resolved_time").isNotNull().cast("int"),
        }
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Counts default to 0, ``related_change`` to '0', ``closure_code`` to 'Not Closed'."""
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in ZERO_FILLED}
    fills["related_change"] = F.coalesce(F.col("related_change"), F.lit("0"))
    fills["closure_code"] = F.coalesce(F.col("closure_code"), F.lit("Not Closed"))
    return df.withColumns(fills)


def drop_incomplete(df: DataFrame, cols: Iterable[str] = ("impact", "priority")) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (written as IS NOT NULL so Parquet scans can skip data)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def parse_timestamps(df: DataFrame, cols: Iterable[str] = TIME_COLUMNS, strict: bool = False) -> DataFrame:
    """Day-first text to ``timestamp_ntz``; unparseable or impossible values become null, or an error if ``strict``."""

    def parsed(c: str):
        time = parse_day_first(c)
        if not strict:
            return time
        invalid = F.col(c).isNotNull() & time.isNull()
        return F.when(invalid, F.raise_error(F.concat(F.lit(f"invalid time in {c}: "), F.col(c)))).otherwise(time)

    return df.withColumns({c: parsed(c) for c in cols})


def check_times(df: DataFrame, cols: Iterable[str] = TIME_COLUMNS) -> DataFrame:
    """One row per time column: its texts, how many are no valid time, the smallest of those, and whether all are valid."""
    invalid = {c: F.when(parse_day_first(c).isNull(), F.col(c)) for c in cols}
    found = df.agg(*[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n_values"), F.count(v).alias("n_invalid"),
                              F.min(v).alias("first_invalid"), (F.count(v) == 0).alias("passed")).alias(c)
                     for c, v in invalid.items()])
    return found.select(F.inline(F.array(*invalid)))


def type_tickets(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The cleaning steps that look at one row only: urgency, presence flags, defaults and times.

    No row is dropped and no value comes from other rows, so this also prepares
    single tickets for scoring.  ``keep`` names further columns to carry along.
    """
    df = raw.withColumn("urgency", normalize_urgency("urgency"))
    return parse_timestamps(fill_defaults(presence_flags(df))).select(*keep, *CLEAN_COLUMNS)


def clean_tickets(raw: DataFrame) -> DataFrame:
    """Raw extract -> cleaned tickets (25 typed columns plus ``is_reopened``, ``is_resolved``).

    Order matters: modes see every input row, including rows dropped later.
    """
    return type_tickets(drop_incomplete(fill_mode(raw, MODE_FILLED)))


def unparseable_times(raw: DataFrame, col: str = "open_time") -> DataFrame:
    """Rows whose time text is missing or does not parse day-first."""
    return raw.filter(parse_day_first(col).isNull())
