"""Cleaned tickets and the workload, seasonality and risk reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.hashing import seeded_hash
from ticketlens.operators import volume
from ticketlens.operators.cleaning import clean_tickets as clean_operator
from ticketlens.operators.features import LABEL_COLUMNS
from ticketlens.operators.features import change_features as change_features_operator
from ticketlens.operators.features import ticket_labels as ticket_labels_operator
from ticketlens.operators.profiling import pair_histograms as pair_histograms_operator
from ticketlens.plans.sql_common import CHANGE_FEATURES_CTE, CLEAN_TICKETS_CTE, SEEDED_HASH_SQL
from ticketlens.session import output_dir
from ticketlens.sources.tables import read_tickets


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tickets, lazily, straight from the extract."""
    return clean_operator(read_tickets(spark, tables_dir))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a job's own output folder (replacing its earlier run) and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw extract and write the cleaned ticket table all reports and models read."""
    return write_table(cleaned(spark, tables_dir), output_dir(spark, "clean_tickets"))


CLEAN_TICKETS_SQL = f"WITH {CLEAN_TICKETS_CTE} SELECT * FROM clean"


def change_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_features_operator(cleaned(spark, tables_dir))


def change_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the change-risk feature table (durations, RFC and failure labels)."""
    return write_table(change_feature_table(spark, tables_dir), output_dir(spark, "change_features"))


CHANGE_FEATURES_SQL = f"WITH {CHANGE_FEATURES_CTE} SELECT * FROM features"


def ticket_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five model labels of every cleaned ticket row."""
    return ticket_labels_operator(cleaned(spark, tables_dir))


ROUTING_CLASS_SQL = (
    "CASE category WHEN 'incident' THEN 0 WHEN 'request for information' THEN 1 "
    "WHEN 'complaint' THEN 2 WHEN 'request for change' THEN 2 END"
)

TICKET_LABELS_SQL = f"""WITH {CHANGE_FEATURES_CTE}
SELECT incident_id, CAST(coalesce(priority IN (1, 2), false) AS INTEGER) AS high_priority,
       {ROUTING_CLASS_SQL} AS routing_class, rfc_generated, change_failed_strict, change_failed_broad
FROM features"""


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each class of every model label."""
    labels = ticket_labels(spark, tables_dir)
    long = labels.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("class_value")) for c in LABEL_COLUMNS])).alias("x")
    ).select("x.label", "x.class_value").filter(F.col("class_value").isNotNull())
    counts = long.groupBy("label", "class_value").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = counts.groupBy("label").agg(F.sum("n_rows").alias("__t"))
    # One row per label: a five-row broadcast side.
    return counts.join(F.broadcast(totals), "label").select(
        "label", F.col("class_value").cast("int"), "n_rows", (F.col("n_rows") / F.col("__t")).alias("share")
    )


LABEL_BALANCE_SQL = f"""WITH {CHANGE_FEATURES_CTE}, labels AS (
  SELECT CAST(coalesce(priority IN (1, 2), false) AS INTEGER) AS high_priority, {ROUTING_CLASS_SQL} AS routing_class,
         rfc_generated, change_failed_strict, change_failed_broad FROM features
), long AS (
  SELECT 'high_priority' AS label, high_priority AS class_value FROM labels UNION ALL
  SELECT 'routing_class', routing_class FROM labels UNION ALL
  SELECT 'rfc_generated', rfc_generated FROM labels UNION ALL
  SELECT 'change_failed_strict', change_failed_strict FROM labels UNION ALL
  SELECT 'change_failed_broad', change_failed_broad FROM labels
), counts AS (
  SELECT label, class_value, count(*) AS n_rows FROM long WHERE class_value IS NOT NULL GROUP BY label, class_value
)
SELECT label, CAST(class_value AS INTEGER) AS class_value, CAST(n_rows AS BIGINT) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY label) AS share FROM counts"""


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets opened on each calendar day that has tickets."""
    return volume.daily_volume(cleaned(spark, tables_dir))


DAILY_VOLUME_SQL = f"""WITH {CLEAN_TICKETS_CTE}
SELECT CAST(open_time AS DATE) AS open_date, CAST(count(incident_id) AS BIGINT) AS n_tickets
FROM clean WHERE open_time IS NOT NULL GROUP BY 1"""


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily volume from the first to the last open day."""
    return volume.daily_series(cleaned(spark, tables_dir))


DAILY_SERIES_SQL = f"""WITH {CLEAN_TICKETS_CTE}, counts AS (
  SELECT CAST(open_time AS DATE) AS d, count(*) AS n FROM clean WHERE open_time IS NOT NULL GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date FROM counts
)
SELECT days.date, CAST(coalesce(counts.n, 0) AS BIGINT) AS incident_volume
FROM days LEFT JOIN counts ON counts.d = days.date"""


def category_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily volume for every asset category at once."""
    return volume.daily_series(cleaned(spark, tables_dir), keys=["ci_cat"])


CATEGORY_DAILY_SERIES_SQL = f"""WITH {CLEAN_TICKETS_CTE}, counts AS (
  SELECT ci_cat, CAST(open_time AS DATE) AS d, count(*) AS n FROM clean WHERE open_time IS NOT NULL GROUP BY 1, 2
), spans AS (SELECT ci_cat, min(d) AS lo, max(d) AS hi FROM counts GROUP BY ci_cat
), days AS (
  SELECT ci_cat, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans
)
SELECT days.ci_cat, days.date, CAST(coalesce(counts.n, 0) AS BIGINT) AS incident_volume
FROM days LEFT JOIN counts ON counts.ci_cat IS NOT DISTINCT FROM days.ci_cat AND counts.d = days.date"""


def volume_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume per weekday, Monday first, all seven days present."""
    return volume.volume_by_weekday(cleaned(spark, tables_dir))


_WEEKDAYS_SQL = (
    "(SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), "
    "(4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) AS t(day_index, day_name))"
)

VOLUME_BY_WEEKDAY_SQL = f"""WITH {CLEAN_TICKETS_CTE}, c AS (
  SELECT isodow(open_time) - 1 AS day_index, count(*) AS n FROM clean WHERE open_time IS NOT NULL GROUP BY 1
)
SELECT CAST(w.day_index AS INTEGER) AS day_index, w.day_name, CAST(c.n AS BIGINT) AS n_tickets
FROM {_WEEKDAYS_SQL} w LEFT JOIN c ON c.day_index = w.day_index"""


def volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume per hour of day that has tickets."""
    return volume.volume_by_hour(cleaned(spark, tables_dir))


VOLUME_BY_HOUR_SQL = f"""WITH {CLEAN_TICKETS_CTE}
SELECT CAST(hour(open_time) AS INTEGER) AS open_hour, CAST(count(*) AS BIGINT) AS n_tickets
FROM clean WHERE open_time IS NOT NULL GROUP BY 1"""


def weekday_hour_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday by hour heat map of ticket volume."""
    return volume.weekday_hour_pivot(cleaned(spark, tables_dir))


WEEKDAY_HOUR_PIVOT_SQL = f"""WITH {CLEAN_TICKETS_CTE}, c AS (
  SELECT isodow(open_time) - 1 AS day_index, hour(open_time) AS h FROM clean WHERE open_time IS NOT NULL
)
SELECT CAST(w.day_index AS INTEGER) AS day_index, w.day_name, """ + ", ".join(
    f"CAST(count(c.h) FILTER (WHERE c.h = {h}) AS BIGINT) AS h{h}" for h in range(24)
) + f""" FROM {_WEEKDAYS_SQL} w LEFT JOIN c ON c.day_index = w.day_index GROUP BY w.day_index, w.day_name"""


def month_weekday_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by weekday seasonality matrix, years pooled."""
    return volume.month_weekday_pivot(cleaned(spark, tables_dir))


_DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
_MONTHS_SQL = (
    "(SELECT * FROM (VALUES (1, 'January'), (2, 'February'), (3, 'March'), (4, 'April'), (5, 'May'), "
    "(6, 'June'), (7, 'July'), (8, 'August'), (9, 'September'), (10, 'October'), (11, 'November'), "
    "(12, 'December')) AS t(month, month_name))"
)

MONTH_WEEKDAY_PIVOT_SQL = f"""WITH {CLEAN_TICKETS_CTE}, c AS (
  SELECT month(open_time) AS m, isodow(open_time) - 1 AS wd FROM clean WHERE open_time IS NOT NULL
)
SELECT CAST(mm.month AS INTEGER) AS month, mm.month_name, """ + ", ".join(
    f"CASE WHEN count(c.m) > 0 THEN CAST(count(c.m) FILTER (WHERE c.wd = {i}) AS BIGINT) END AS {d}"
    for i, d in enumerate(_DAYS)
) + f""" FROM {_MONTHS_SQL} mm LEFT JOIN c ON c.m = mm.month GROUP BY mm.month, mm.month_name"""


def volume_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly, quarterly and yearly volume per asset category."""
    return volume.volume_by_period(cleaned(spark, tables_dir))


VOLUME_BY_PERIOD_SQL = f"""WITH {CLEAN_TICKETS_CTE}, g AS (
  SELECT ci_cat, CAST(open_time AS DATE) AS d FROM clean WHERE open_time IS NOT NULL
)
SELECT grain, ci_cat, period_start, CAST(count(*) AS BIGINT) AS n_tickets FROM (
  SELECT 'month' AS grain, ci_cat, CAST(date_trunc('month', d) AS DATE) AS period_start FROM g UNION ALL
  SELECT 'quarter', ci_cat, CAST(date_trunc('quarter', d) AS DATE) FROM g UNION ALL
  SELECT 'year', ci_cat, CAST(date_trunc('year', d) AS DATE) FROM g
) GROUP BY grain, ci_cat, period_start"""


def rfc_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tickets raising a request for change, per asset category."""
    return volume.rate_by(change_feature_table(spark, tables_dir), "ci_cat", "rfc_generated", "rfc_rate")


RFC_RATE_BY_CATEGORY_SQL = f"""WITH {CHANGE_FEATURES_CTE}
SELECT ci_cat, CAST(count(*) AS BIGINT) AS n_tickets, avg(rfc_generated) AS rfc_rate FROM features GROUP BY ci_cat"""


def failure_rate_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tickets with the broad change-failure flag, per priority."""
    return volume.rate_by(change_feature_table(spark, tables_dir), "priority", "change_failed_broad", "failure_rate")


FAILURE_RATE_BY_PRIORITY_SQL = f"""WITH {CHANGE_FEATURES_CTE}
SELECT priority, CAST(count(*) AS BIGINT) AS n_tickets, avg(change_failed_broad) AS failure_rate
FROM features GROUP BY priority"""


def daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar, lag and rolling-mean features of the daily volume series."""
    return volume.daily_features(daily_series(spark, tables_dir))


DAILY_FEATURES_SQL = f"""WITH s AS ({DAILY_SERIES_SQL}), f AS (
  SELECT date, incident_volume,
    CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
    CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
    CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend,
    lag(incident_volume, 1) OVER w AS lag_1, lag(incident_volume, 7) OVER w AS lag_7,
    lag(incident_volume, 14) OVER w AS lag_14,
    avg(incident_volume) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7,
    avg(incident_volume) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS rolling_14,
    row_number() OVER w AS i
  FROM s WINDOW w AS (ORDER BY date)
)
SELECT date, incident_volume, day_of_week, week_of_year, month, day, is_weekend, lag_1, lag_7, lag_14,
       rolling_7, rolling_14 FROM f WHERE i > 14"""


def stable_period_series(spark: SparkSession, tables_dir: str, start: str = "2021-07-01") -> DataFrame:
    """Daily series from ``start`` on: the days after the structural break."""
    return volume.after_date(daily_series(spark, tables_dir), start)


STABLE_PERIOD_SERIES_SQL = f"SELECT * FROM ({DAILY_SERIES_SQL}) WHERE date >= DATE '2021-07-01'"


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten commonest ticket categories after cleaning."""
    return volume.top_values(cleaned(spark, tables_dir), "category", 10)


TOP_CATEGORIES_SQL = f"""WITH {CLEAN_TICKETS_CTE}, c AS (SELECT category, count(*) AS n FROM clean GROUP BY category)
SELECT category, CAST(n AS BIGINT) AS n_tickets,
       CAST(row_number() OVER (ORDER BY n DESC, category NULLS FIRST) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10"""


def latest_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most recently opened cleaned tickets."""
    return volume.latest(
        cleaned(spark, tables_dir), ["incident_id", "open_time", "ci_cat", "priority", "category", "status"]
    )


LATEST_TICKETS_SQL = f"""WITH {CLEAN_TICKETS_CTE}
SELECT incident_id, open_time, ci_cat, priority, category, status FROM clean WHERE open_time IS NOT NULL
ORDER BY open_time DESC, incident_id DESC LIMIT 10"""


def sample_tickets(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A reproducible sample of exactly ``n`` cleaned tickets (the first ``n`` by seeded hash)."""
    keyed = cleaned(spark, tables_dir).select("incident_id", seeded_hash("incident_id", seed).alias("__h"))
    # Only ``n`` rows are left to number, so the unpartitioned window is small.
    first = keyed.orderBy("__h", "incident_id").limit(n)
    return first.select("incident_id", F.row_number().over(Window.orderBy("__h", "incident_id")).alias("sample_rank"))


SAMPLE_TICKETS_SQL = f"""WITH {CLEAN_TICKETS_CTE}
SELECT incident_id, CAST(row_number() OVER (ORDER BY {SEEDED_HASH_SQL}) AS INTEGER) AS sample_rank FROM clean
QUALIFY sample_rank <= 1000"""


def approx_resolution_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of resolution hours per priority."""
    feats = change_feature_table(spark, tables_dir)
    agg = feats.groupBy("priority").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("resolution_hours", [0.25, 0.5, 0.75, 0.95], 10000).alias("q"),
    )
    return agg.select(
        "priority", F.col("n").cast("long").alias("n"),
        *[F.col("q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q95"])],
    )


def pair_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned joint counts of change-risk measures, split by the broad failure label."""
    cols = ["number_cnt", "no_of_reassignments", "no_of_related_incidents", "no_of_related_changes",
            "resolution_hours", "closure_hours", "handle_time_hrs"]
    return pair_histograms_operator(change_feature_table(spark, tables_dir), cols, "change_failed_broad")


def _pair_histograms_sql() -> str:
    cols = ["number_cnt", "no_of_reassignments", "no_of_related_incidents", "no_of_related_changes",
            "resolution_hours", "closure_hours", "handle_time_hrs"]
    rows = "SELECT * FROM features WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in cols + ["change_failed_broad"])
    bins = ", ".join(
        f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 1 ELSE CAST(least(10, floor(10 * ({c} - min({c}) OVER ()) "
        f"/ (max({c}) OVER () - min({c}) OVER ())) + 1) AS INTEGER) END AS b_{c}"
        for c in cols
    )
    pairs = " UNION ALL ".join(
        f"SELECT '{a}' AS col_x, '{b}' AS col_y, b_{a} AS bin_x, b_{b} AS bin_y, change_failed_broad FROM binned"
        for i, a in enumerate(cols) for b in cols[i:]
    )
    return f"""WITH {CHANGE_FEATURES_CTE}, r AS ({rows}), binned AS (SELECT {bins}, change_failed_broad FROM r)
SELECT col_x, col_y, CAST(bin_x AS INTEGER) AS bin_x, CAST(bin_y AS INTEGER) AS bin_y, change_failed_broad,
       CAST(count(*) AS BIGINT) AS n_rows FROM ({pairs}) GROUP BY ALL"""


PAIR_HISTOGRAMS_SQL = _pair_histograms_sql()
