"""Ticket volume over time: daily counts, gap-free series, calendar profiles.

Ticket rows are reduced to per-day (or per-hour) counts by one aggregation
with map-side partial counts; everything after that works on tables whose
size is bounded by the calendar (days x keys), not by the ticket count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.times import month_name, weekday_name
from ticketlens.operators.joins import join_keys
from ticketlens.operators.keys import drop_series_key, with_series_key

# A Monday, used to name weekday indexes 0..6 from the calendar.
_A_MONDAY = "2024-01-01"


def _opened(df: DataFrame, ts_col: str) -> DataFrame:
    return df.filter(F.col(ts_col).isNotNull())


def daily_volume(df: DataFrame, ts_col: str = "open_time", id_col: str = "incident_id",
                 keys: Sequence[str] = ()) -> DataFrame:
    """Rows with a non-null id per open date (and keys); days without tickets are absent."""
    return (
        _opened(df, ts_col)
        .groupBy(*keys, F.to_date(ts_col).alias("open_date"))
        .agg(F.count(id_col).alias("n_tickets"))
    )


def daily_series(df: DataFrame, ts_col: str = "open_time", keys: Sequence[str] = ()) -> DataFrame:
    """Gap-free daily volume per key from the key's first to last open day; empty days are 0.

    The calendar of each key is generated with ``sequence`` from its own
    min/max date and left-joined to the daily counts (both sides are
    day-sized), so a key's series is the same alone or among others.
    """
    keys = list(keys)
    counts = (
        _opened(df, ts_col)
        .groupBy(*keys, F.to_date(ts_col).alias("date"))
        .agg(F.count(F.lit(1)).alias("incident_volume"))
    )
    spans = counts.groupBy(*keys).agg(F.min("date").alias("__first"), F.max("date").alias("__last"))
    calendar = spans.select(*keys, F.explode(F.sequence("__first", "__last")).alias("date"))
    right = counts.select(*[F.col(k).alias(f"__key_{k}") for k in keys], F.col("date").alias("__date"), "incident_volume")
    cond = [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys] + [F.col("date") == F.col("__date")]
    joined = calendar.join(right, cond, "left")
    return joined.select(
        *keys,
        "date",
        F.coalesce(F.col("incident_volume"), F.lit(0)).cast("long").alias("incident_volume"),
    )


def weekday_domain(spark: SparkSession) -> DataFrame:
    """day_index 0..6 with full English names, Monday first."""
    return spark.range(7).select(
        F.col("id").cast("int").alias("day_index"),
        weekday_name(F.date_add(F.lit(_A_MONDAY).cast("date"), F.col("id").cast("int"))).alias("day_name"),
    )


def month_domain(spark: SparkSession) -> DataFrame:
    """month 1..12 with full English names."""
    return spark.range(1, 13).select(
        F.col("id").cast("int").alias("month"),
        month_name(F.make_date(F.lit(2000), F.col("id").cast("int"), F.lit(1))).alias("month_name"),
    )


def volume_by_weekday(df: DataFrame, ts_col: str = "open_time") -> DataFrame:
    """Seven rows, Monday first; a weekday without tickets has null volume."""
    counts = _opened(df, ts_col).groupBy(F.weekday(ts_col).alias("day_index")).agg(
        F.count(F.lit(1)).alias("n_tickets")
    )
    return weekday_domain(df.sparkSession).join(F.broadcast(counts), "day_index", "left").select(
        "day_index", "day_name", "n_tickets"
    )


def volume_by_hour(df: DataFrame, ts_col: str = "open_time") -> DataFrame:
    return _opened(df, ts_col).groupBy(F.hour(ts_col).alias("open_hour")).agg(F.count(F.lit(1)).alias("n_tickets"))


def weekday_hour_pivot(df: DataFrame, ts_col: str = "open_time") -> DataFrame:
    """Weekday (rows, Monday first) by hour 0..23 (columns h0..h23) counts; empty cells 0."""
    hours = list(range(24))
    pivot = (
        _opened(df, ts_col)
        .select(F.weekday(ts_col).alias("day_index"), F.hour(ts_col).alias("__hour"))
        .groupBy("day_index")
        .pivot("__hour", hours)
        .count()
    )
    pivot = pivot.select("day_index", *[F.col(str(h)).alias(f"h{h}") for h in hours])
    out = weekday_domain(df.sparkSession).join(F.broadcast(pivot), "day_index", "left")
    return out.select(
        "day_index", "day_name", *[F.coalesce(F.col(f"h{h}"), F.lit(0)).cast("long").alias(f"h{h}") for h in hours]
    )


def month_weekday_pivot(df: DataFrame, ts_col: str = "open_time") -> DataFrame:
    """Month (rows, calendar order) by weekday (columns monday..sunday), years pooled.

    Empty cells of a month with tickets are 0; a month without any ticket keeps
    null in every weekday column.
    """
    days = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
    pivot = (
        _opened(df, ts_col)
        .select(F.month(ts_col).alias("month"), F.weekday(ts_col).alias("__wd"))
        .groupBy("month")
        .pivot("__wd", list(range(7)))
        .count()
    )
    pivot = pivot.select("month", *[F.coalesce(F.col(str(i)), F.lit(0)).cast("long").alias(d) for i, d in enumerate(days)])
    out = month_domain(df.sparkSession).join(F.broadcast(pivot), "month", "left")
    return out.select("month", "month_name", *days)


def volume_by_period(df: DataFrame, keys: Sequence[str] = ("ci_cat",), ts_col: str = "open_time",
                     grains: Sequence[str] = ("month", "quarter", "year")) -> DataFrame:
    """Tickets per calendar month, quarter and year (and keys); one pass over the tickets.

    Daily counts are taken once and then rolled up per grain, so the ticket
    table is scanned and shuffled a single time.
    """
    daily = _opened(df, ts_col).groupBy(*keys, F.to_date(ts_col).alias("__d")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    exploded = daily.select(
        *keys,
        "__n",
        F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("__d", g).alias("period_start")) for g in grains])).alias("__g"),
    )
    return exploded.groupBy("__g.grain", *keys, "__g.period_start").agg(F.sum("__n").cast("long").alias("n_tickets"))


def rate_by(df: DataFrame, by: str, flag: str, rate_col: str) -> DataFrame:
    """Rows and mean of a 0/1 flag per group, highest rate first."""
    return (
        df.groupBy(by)
        .agg(F.count(F.lit(1)).alias("n_tickets"), F.avg(F.col(flag).cast("double")).alias(rate_col))
        .orderBy(F.desc(rate_col), F.asc_nulls_first(by))
    )


def top_values(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The ``k`` commonest values with rank 1..k (ties by value ascending)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_tickets"))
    # The ranking runs over one row per distinct value, already aggregated.
    w = Window.orderBy(F.desc("n_tickets"), F.asc_nulls_first(col))
    top = counts.orderBy(F.desc("n_tickets"), F.asc_nulls_first(col)).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def latest(df: DataFrame, cols: Sequence[str], ts_col: str = "open_time", id_col: str = "incident_id",
           n: int = 10) -> DataFrame:
    """The ``n`` most recently opened rows (``TakeOrderedAndProject``: a top-n per partition)."""
    return _opened(df, ts_col).orderBy(F.desc(ts_col), F.desc(id_col)).limit(n).select(*cols)


def calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns(
        {
            "day_of_week": F.weekday(d).cast("int"),
            "week_of_year": F.weekofyear(d).cast("int"),
            "month": F.month(d).cast("int"),
            "day": F.dayofmonth(d).cast("int"),
            "is_weekend": F.weekday(d).isin(5, 6).cast("int"),
        }
    )


def lag_and_rolling(series: DataFrame, keys: Sequence[str] = (), lags: Sequence[int] = (1, 7, 14),
                    sizes: Sequence[int] = (7, 14), value: str = "incident_volume") -> DataFrame:
    """Lags and trailing means (including the current day) over a gap-free series.

    The window is partitioned by the series keys and ordered by date; a series
    is bounded by its calendar, so each window partition stays day-sized.
    """
    added = not list(keys)
    series, keys = with_series_key(series, keys)
    w = Window.partitionBy(*keys).orderBy("date")
    cols: dict[str, Column] = {f"lag_{k}": F.lag(value, k).over(w) for k in lags}
    for n in sizes:
        frame = w.rowsBetween(1 - n, 0)
        cols[f"rolling_{n}"] = F.when(F.count(value).over(frame) == n, F.avg(F.col(value).cast("double")).over(frame))
    out = series.withColumns(cols)
    return drop_series_key(out) if added else out


def daily_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Calendar, lag and rolling features; the first 14 days of each series are dropped."""
    keyed, k = with_series_key(series, keys)
    feats = lag_and_rolling(calendar_features(keyed), k)
    w = Window.partitionBy(*k).orderBy("date")
    feats = feats.withColumn("__i", F.row_number().over(w)).filter(F.col("__i") > 14).drop("__i")
    return feats.select(
        *keys, "date", "incident_volume", "day_of_week", "week_of_year", "month", "day", "is_weekend",
        "lag_1", "lag_7", "lag_14", "rolling_7", "rolling_14",
    )


def after_date(series: DataFrame, start: str) -> DataFrame:
    """Days on or after ``start`` (training after a structural break)."""
    return series.filter(F.col("date") >= F.lit(start).cast("date"))


def split_cut(series: DataFrame, keys: Sequence[str] = (), ratio: float = 0.8) -> DataFrame:
    """Per key: first and last date and the train cut-off, first + floor(ratio * days spanned)."""
    spans = series.groupBy(*keys).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    cut = F.date_add("first_date", F.floor(F.lit(ratio) * F.datediff("last_date", "first_date")).cast("int"))
    return spans.withColumn("cut_date", cut)


def date_split(series: DataFrame, keys: Sequence[str] = (), ratio: float = 0.8) -> DataFrame:
    """'train' up to first + floor(ratio * days spanned), per key; the rest 'test'."""
    cuts = split_cut(series, keys, ratio).select(*keys, "cut_date")
    joined = join_keys(series, cuts, keys)
    return joined.withColumn("split", F.when(F.col("date") <= F.col("cut_date"), "train").otherwise("test")).drop(
        "cut_date"
    )


def daily_backlog(df: DataFrame, key: str = "ci_cat") -> DataFrame:
    """``n_opened, n_closed, n_open`` per key and day, from the key's first to its last open day.

    Tickets are reduced to counts per day in one pass; the running balance is
    taken over those day-sized counts.
    """
    opened = F.to_date("open_time")
    closed = F.when(F.col("close_time").isNotNull(), F.greatest(opened, F.to_date("close_time")))
    moves = _opened(df, "open_time").select(key, F.explode(F.array(
        F.struct(opened.alias("date"), F.lit(1).alias("o"), F.lit(0).alias("c")),
        F.struct(closed.alias("date"), F.lit(0).alias("o"), F.lit(1).alias("c")))).alias("m")).filter("m.date is not null")
    counts = moves.groupBy(key, F.col("m.date").alias("date")).agg(F.sum("m.o").alias("o"), F.sum("m.c").alias("c"))
    spans = counts.filter("o > 0").groupBy(key).agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = spans.select(key, F.explode(F.sequence("first", "last")).alias("date"), F.lit(0).alias("o"), F.lit(0).alias("c"))
    # Closings after the last open day have no calendar row, so they are left out.
    days = calendar.withColumn("shown", F.lit(True)).unionByName(counts.withColumn("shown", F.lit(False)))
    daily = days.groupBy(key, "date").agg(F.sum("o").alias("n_opened"), F.sum("c").alias("n_closed"), F.max("shown").alias("shown"))
    so_far = Window.partitionBy(key).orderBy("date")
    balance = F.sum(F.col("n_opened") - F.col("n_closed")).over(so_far)
    return daily.withColumn("n_open", balance).filter("shown").select(key, "date", "n_opened", "n_closed", "n_open")


def level_shift(series: DataFrame, keys: Sequence[str], value: str = "incident_volume") -> DataFrame:
    """``break_date, mean_before, mean_after`` per series: the split into two levels with the least squared error.

    The squared error is least where the two means explain most of the spread.
    Of splits that are equally good within 1e-6 the earliest is taken; a series of one day has no break.
    """
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    sums = series.select(*keys, "date", F.sum(value).over(earlier).alias("s1"), F.count(value).over(earlier).alias("n1"),
                         F.sum(value).over(whole).alias("s"), F.count(value).over(whole).alias("n"))
    n2 = F.col("n") - F.col("n1")
    before = F.when(F.col("n1") > 0, F.col("s1") / F.col("n1"))
    after = (F.col("s") - F.coalesce("s1", F.lit(0))) / n2
    tried = sums.filter("n1 > 0 or n = 1").select(
        *keys, F.when(F.col("n1") > 0, F.col("date")).alias("break_date"), before.alias("mean_before"), after.alias("mean_after"),
        F.coalesce(F.col("n1") * n2 / F.col("n") * (before - after) * (before - after), F.lit(0.0)).alias("explained"))
    best = tried.withColumn("most", F.max("explained").over(whole)).filter("explained >= most - 1e-6")
    return best.groupBy(*keys).agg(F.min(F.struct("break_date", "mean_before", "mean_after")).alias("b")).select(*keys, "b.*")


def volume_spikes(df: DataFrame, keys: Sequence[str], name: str = "ci_name", weeks: int = 8) -> DataFrame:
    """Days of each series with far more tickets than on the same weekday before, and the ``name`` that grew most.

    A day is judged if the series has tickets on that weekday in each of the
    ``weeks`` before.  It is a spike above the upper box-plot fence of those
    volumes.  Tickets are counted once per series, day and name; all else works
    on these counts.
    """
    keys = list(keys)
    named = _opened(df, "open_time").groupBy(*keys, name, F.to_date("open_time").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    daily = named.groupBy(*keys, "date").agg(F.sum("n").alias("incident_volume"))
    week = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week")
    quartiles = F.percentile("incident_volume", F.array(F.lit(0.25), F.lit(0.75)))
    usual = daily.select(*keys, "date", "incident_volume", week).groupBy(*keys, F.date_add("date", F.col("week") * 7).alias("date")).agg(
        F.count(F.lit(1)).alias("weeks"), quartiles.alias("q")).where(F.col("weeks") == weeks)
    limits = usual.select(*keys, "date", (F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("upper_limit"))
    spikes = join_keys(daily, limits, [*keys, "date"]).where("incident_volume > upper_limit")

    days = spikes.select(*keys, F.col("date").alias("spike"), F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week"))
    days = days.withColumn("date", F.date_sub("spike", F.col("week") * 7))
    counts = join_keys(named.where(F.col(name).isNotNull()), days, [*keys, "date"]).groupBy(*keys, F.col("spike").alias("date"), name).agg(
        F.sum(F.when(F.col("week") == 0, F.col("n"))).alias("ci_volume"),
        (F.sum(F.when(F.col("week") > 0, F.col("n")).otherwise(0)) / weeks).alias("ci_usual_volume"))
    grown = counts.where("ci_volume is not null").groupBy(*keys, "date").agg(F.min_by(
        F.struct(name, "ci_volume", "ci_usual_volume"), F.struct(F.col("ci_usual_volume") - F.col("ci_volume"), F.col(name))).alias("most"))
    return join_keys(spikes, grown, [*keys, "date"], "left").select(*keys, "date", "incident_volume", "upper_limit", "most.*")
