"""Text normalisation of raw ticket fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labelled urgency text such as "3 - Medium": the leading level 1..5 is kept.
LABELLED_URGENCY_PATTERN = r"^([1-5]) - .*$"

# Field values that CSV snapshots use for a missing value.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "#N/A", "nan"]

# Integer text, optionally written with a zero fraction such as "4.0".
INT_TEXT_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_urgency(col: str | Column) -> Column:
    """Urgency as a double: 'k - text' gives k, other numeric text its number, else null."""
    c = _c(col)
    labelled = F.regexp_extract(c, LABELLED_URGENCY_PATTERN, 1)
    return F.when(c.rlike(LABELLED_URGENCY_PATTERN), labelled.cast("double")).otherwise(c.try_cast("double"))


def is_labelled_urgency(col: str | Column) -> Column:
    return _c(col).rlike(r"^[0-9]+ - .*$")


def null_tokens_to_null(col: str | Column) -> Column:
    """Missing-value tokens of CSV snapshots (empty, NA, N/A, NULL, #N/A, nan) become null."""
    c = _c(col)
    return F.when(~c.isin(*NULL_TOKENS), c)


def parse_int_text(col: str | Column) -> Column:
    """Integer text, or decimal text with a zero fraction, as int; other text null."""
    c = _c(col)
    digits = F.regexp_replace(c, r"\.0*$", "")
    return F.when(c.rlike(INT_TEXT_PATTERN), digits.try_cast("int"))
