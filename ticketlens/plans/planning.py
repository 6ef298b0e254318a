"""Reports for workforce and on-call planning: backlog, risky systems, changes in the level of volume, spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.labels import change_failed_strict, high_priority, rfc_generated
from ticketlens.operators import volume
from ticketlens.plans.sql_common import CLEAN_TICKETS_CTE
from ticketlens.plans.workload import CATEGORY_DAILY_SERIES_SQL, DAILY_SERIES_SQL, cleaned


def daily_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets opened, closed and still open at the end of each day, per asset category.

    A ticket closed before it was opened counts as closed on its opening day.
    """
    return volume.daily_backlog(cleaned(spark, tables_dir))


DAILY_BACKLOG_SQL = f"""WITH {CLEAN_TICKETS_CTE}, t AS (
  SELECT ci_cat, CAST(open_time AS DATE) AS opened,
         CASE WHEN close_time IS NOT NULL THEN greatest(CAST(open_time AS DATE), CAST(close_time AS DATE)) END AS closed
  FROM clean WHERE open_time IS NOT NULL
), days AS (SELECT ci_cat, date FROM ({CATEGORY_DAILY_SERIES_SQL}))
SELECT d.ci_cat, d.date, count(*) FILTER (t.opened = d.date) AS n_opened, count(*) FILTER (t.closed = d.date) AS n_closed,
       count(*) FILTER (t.opened <= d.date AND (t.closed IS NULL OR t.closed > d.date)) AS n_open
FROM days d JOIN t ON t.ci_cat = d.ci_cat GROUP BY d.ci_cat, d.date"""


def configuration_item_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket load and rates of high priority, change requests and failed changes per configuration item."""
    clean = cleaned(spark, tables_dir)
    total = clean.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    labelled = clean.select("ci_name", high_priority().alias("high"), rfc_generated().alias("rfc"),
                            change_failed_strict().alias("failed"))
    return labelled.groupBy("ci_name").agg(
        F.count(F.lit(1)).alias("n_tickets"), F.avg("high").alias("high_priority_rate"), F.avg("rfc").alias("rfc_rate"),
        F.avg("failed").alias("failure_rate"),
    ).select("ci_name", "n_tickets", (F.col("n_tickets") / total).alias("ticket_share"), "high_priority_rate", "rfc_rate",
             "failure_rate")


CONFIGURATION_ITEM_RISK_SQL = f"""WITH {CLEAN_TICKETS_CTE}
SELECT ci_name, count(*) AS n_tickets, count(*) / (SELECT count(*) FROM clean) AS ticket_share,
       avg(CASE WHEN priority <= 2 THEN 1 ELSE 0 END) AS high_priority_rate,
       avg(CASE WHEN no_of_related_changes > 0 THEN 1 ELSE 0 END) AS rfc_rate,
       avg(CASE WHEN is_reopened = 1 OR no_of_related_incidents >= 2 OR no_of_related_changes >= 2 THEN 1 ELSE 0 END)
         AS failure_rate
FROM clean GROUP BY ci_name"""


def _overall_and_by_category(clean: DataFrame) -> DataFrame:
    """Each ticket twice: in the overall series, whose ``ci_cat`` is null, and in that of its category."""
    return clean.select("open_time", "ci_name", F.explode(F.array(
        F.struct(F.lit(True).alias("overall"), F.lit(None).cast("string").alias("ci_cat")),
        F.struct(F.lit(False).alias("overall"), F.col("ci_cat")))).alias("s")).select("open_time", "ci_name", "s.*")


def volume_level_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day that best splits daily volume into two levels, overall (``ci_cat`` null) and per asset category."""
    series = volume.daily_series(_overall_and_by_category(cleaned(spark, tables_dir)), keys=["overall", "ci_cat"])
    return volume.level_shift(series, ["overall", "ci_cat"]).drop("overall")


VOLUME_LEVEL_SHIFT_SQL = f"""WITH series AS (
  SELECT NULL AS ci_cat, date, incident_volume AS v FROM ({DAILY_SERIES_SQL})
  UNION ALL SELECT ci_cat, date, incident_volume FROM ({CATEGORY_DAILY_SERIES_SQL})
), sides AS (
  SELECT ci_cat, date, avg(v) OVER earlier AS mean_before, avg(v) OVER later AS mean_after,
         coalesce(var_pop(v) OVER earlier * count(*) OVER earlier, 0) + var_pop(v) OVER later * count(*) OVER later AS error,
         row_number() OVER (PARTITION BY ci_cat ORDER BY date) AS day, count(*) OVER (PARTITION BY ci_cat) AS days
  FROM series
  WINDOW earlier AS (PARTITION BY ci_cat ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         later AS (PARTITION BY ci_cat ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), tried AS (SELECT *, min(CASE WHEN day > 1 THEN error END) OVER (PARTITION BY ci_cat) AS least FROM sides)
SELECT ci_cat, CASE WHEN days > 1 THEN min(date) END AS break_date, arg_min(mean_before, date) AS mean_before,
       arg_min(mean_after, date) AS mean_after
FROM tried WHERE days = 1 OR (day > 1 AND error <= least + 1e-6) GROUP BY ci_cat, days"""


def volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with unusually many tickets, overall (``ci_cat`` null) and per category, and the configuration item behind each."""
    return volume.volume_spikes(_overall_and_by_category(cleaned(spark, tables_dir)), ["overall", "ci_cat"]).drop("overall")


VOLUME_SPIKES_SQL = f"""WITH {CLEAN_TICKETS_CTE}, t AS (
  SELECT true AS overall, NULL AS ci_cat, ci_name, CAST(open_time AS DATE) AS date FROM clean WHERE open_time IS NOT NULL
  UNION ALL SELECT false, ci_cat, ci_name, CAST(open_time AS DATE) FROM clean WHERE open_time IS NOT NULL
), days AS (SELECT overall, ci_cat, date, count(*) AS v FROM t GROUP BY ALL
), spikes AS (
  SELECT d.overall, d.ci_cat, d.date, d.v, 2.5 * quantile_cont(b.v, 0.75) - 1.5 * quantile_cont(b.v, 0.25) AS upper_limit
  FROM days d JOIN days b ON b.overall = d.overall AND b.ci_cat IS NOT DISTINCT FROM d.ci_cat
    AND d.date - b.date BETWEEN 7 AND 56 AND (d.date - b.date) % 7 = 0
  GROUP BY ALL HAVING count(*) = 8 AND d.v > upper_limit
), items AS (
  SELECT s.overall, s.ci_cat, s.date, t.ci_name, count(*) FILTER (t.date = s.date) AS n, count(*) FILTER (t.date < s.date) / 8 AS usual
  FROM spikes s JOIN t ON t.overall = s.overall AND t.ci_cat IS NOT DISTINCT FROM s.ci_cat
    AND s.date - t.date BETWEEN 0 AND 56 AND (s.date - t.date) % 7 = 0
  WHERE t.ci_name IS NOT NULL GROUP BY ALL HAVING n > 0
), grown AS (
  SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY overall, ci_cat, date ORDER BY n - usual DESC, ci_name) = 1
)
SELECT s.ci_cat, s.date, s.v AS incident_volume, s.upper_limit, i.ci_name, i.n AS ci_volume, i.usual AS ci_usual_volume
FROM spikes s LEFT JOIN grown i ON i.overall = s.overall AND i.ci_cat IS NOT DISTINCT FROM s.ci_cat AND i.date = s.date"""
