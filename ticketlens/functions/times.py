"""Day-first timestamp parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first ticket time text: d-M-yyyy H:mm, zero padding optional, minutes two digits.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"

# Full English weekday names, Monday first (weekday index 0..6).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Full English month names, January first (month 1..12).
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def parse_day_first(col: str | Column) -> Column:
    """Parse ``d-M-yyyy H:mm`` text into ``timestamp_ntz``; anything else is null.

    The text is checked against the pattern once; the date part is parsed as
    a calendar date (impossible dates such as 31 February give null) and the
    hour and minute are added as an interval (hour 24 gives null).  No step
    depends on the session time zone, so daylight-saving gaps cannot shift a
    time, and nothing raises under ANSI mode.
    """
    text = F.col(col) if isinstance(col, str) else col
    day = F.try_to_date(F.substring_index(text, " ", 1), "d-M-yyyy")
    clock = F.substring_index(text, " ", -1)
    hour = F.substring_index(clock, ":", 1).try_cast("int")
    minute = F.substring_index(clock, ":", -1).try_cast("int")
    valid = text.rlike(DAY_FIRST_PATTERN) & (hour < 24) & (minute < 60)
    return F.when(valid, day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute, F.lit(0)))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional hours (seconds / 3600); negatives kept."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e).cast("double") / F.lit(3600.0).cast("double")


def weekday_index(col: str | Column) -> Column:
    """Monday = 0 .. Sunday = 6."""
    return F.weekday(col)


def weekday_name(col: str | Column) -> Column:
    return F.date_format(col, "EEEE")


def month_name(col: str | Column) -> Column:
    return F.date_format(col, "MMMM")
