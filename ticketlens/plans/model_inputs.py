"""Model inputs: splits, folds, fitted encodings, class weights and majority baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.labels import high_priority, routing_class
from ticketlens.operators import encoding, splits
from ticketlens.operators.metrics import binary_metrics, macro_metrics
from ticketlens.plans.sql_common import CHANGE_FEATURES_CTE, CLEAN_TICKETS_CTE, SEEDED_HASH_SQL
from ticketlens.plans.workload import ROUTING_CLASS_SQL, change_feature_table, cleaned

# Categorical features of the change tasks, replaced by their train share.
CHANGE_CATEGORICAL = ["ci_cat", "ci_subcat", "impact", "category", "alert_status", "kb_number"]
# Numeric features of the change tasks that are standardised.
CHANGE_NUMERIC = ["urgency", "priority", "number_cnt", "no_of_reassignments", "no_of_related_interactions",
                  "no_of_related_incidents", "handle_time_hrs", "resolution_hours", "closure_hours"]
# Categorical features of the priority task, one-hot encoded.
PRIORITY_CATEGORICAL = ["ci_cat", "ci_subcat", "category"]


def priority_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tickets with the high-priority label and their stratified split."""
    rows = cleaned(spark, tables_dir).withColumn("high_priority", high_priority())
    return splits.stratified_split(rows, "high_priority")


def routing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tickets with a routing class and their seeded random split."""
    rows = cleaned(spark, tables_dir).withColumn("routing_class", routing_class()).filter(
        F.col("routing_class").isNotNull()
    )
    return splits.random_split(rows)


def change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-feature rows with their chronological split."""
    return splits.chronological_split(change_feature_table(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split of cleaned tickets keeping the share of high-priority tickets."""
    labels = cleaned(spark, tables_dir).select("incident_id", high_priority().alias("high_priority"))
    return splits.stratified_split(labels, "high_priority").select("incident_id", "high_priority", "split")


_PRIORITY_RANKED = f"""WITH {CLEAN_TICKETS_CTE}, l AS (
  SELECT incident_id, CAST(coalesce(priority IN (1, 2), false) AS INTEGER) AS high_priority FROM clean
), r AS (
  SELECT *, row_number() OVER (PARTITION BY high_priority ORDER BY {SEEDED_HASH_SQL}, incident_id) - 1 AS rk,
         count(*) OVER (PARTITION BY high_priority) AS n FROM l
)"""

STRATIFIED_SPLIT_SQL = (
    _PRIORITY_RANKED + " SELECT incident_id, high_priority, CASE WHEN rk < ceil(n / 5.0) THEN 'test' ELSE 'train' END "
    "AS split FROM r"
)


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split of routing rows by a seeded hash of the ticket id."""
    labels = cleaned(spark, tables_dir).select("incident_id", routing_class().alias("routing_class")).filter(
        F.col("routing_class").isNotNull()
    )
    return splits.random_split(labels).select("incident_id", "routing_class", "split")


RANDOM_SPLIT_SQL = f"""WITH {CLEAN_TICKETS_CTE}, l AS (SELECT incident_id, {ROUTING_CLASS_SQL} AS routing_class FROM clean)
SELECT incident_id, routing_class,
  CASE WHEN CAST(concat('0x', substr({SEEDED_HASH_SQL}, 1, 8)) AS BIGINT) < 858993459.2 THEN 'test' ELSE 'train' END AS split
FROM l WHERE routing_class IS NOT NULL"""


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-feature rows split by open time: earliest 80% train."""
    return change_rows(spark, tables_dir).select("incident_id", "open_time", "split")


_CHANGE_SPLIT = f"""WITH {CHANGE_FEATURES_CTE}, s AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY open_time NULLS LAST, incident_id) <= floor(0.8 * count(*) OVER ())
            THEN 'train' ELSE 'test' END AS split FROM features
)"""

CHRONOLOGICAL_SPLIT_SQL = _CHANGE_SPLIT + " SELECT incident_id, open_time, split FROM s"


def date_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily series split at the 80% point of its date range."""
    from ticketlens.operators.volume import date_split as split_days
    from ticketlens.plans.workload import daily_series

    return split_days(daily_series(spark, tables_dir))


def _date_split_sql() -> str:
    from ticketlens.plans.workload import DAILY_SERIES_SQL

    return f"""WITH s AS ({DAILY_SERIES_SQL}), b AS (SELECT min(date) AS lo, max(date) AS hi FROM s)
SELECT date, incident_volume,
  CASE WHEN date <= lo + CAST(floor(0.8 * (hi - lo)) AS INTEGER) THEN 'train' ELSE 'test' END AS split
FROM s, b"""


DATE_SPLIT_SQL = _date_split_sql()


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three stratified cross-validation folds of the priority task's train rows."""
    train = stratified_split(spark, tables_dir).filter(F.col("split") == "train").select("incident_id", "high_priority")
    return splits.stratified_folds(train, "high_priority").select("incident_id", "high_priority", "fold")


STRATIFIED_FOLDS_SQL = (
    _PRIORITY_RANKED
    + f""", t AS (SELECT incident_id, high_priority FROM r WHERE rk >= ceil(n / 5.0))
SELECT incident_id, high_priority,
  CAST((row_number() OVER (PARTITION BY high_priority ORDER BY {SEEDED_HASH_SQL}, incident_id) - 1) % 3 AS INTEGER) AS fold
FROM t"""
)


def frequency_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency encoding of the change tasks' categorical features, fitted on train rows."""
    train = change_rows(spark, tables_dir).filter(F.col("split") == "train")
    return encoding.fit_frequency_encoding(train, CHANGE_CATEGORICAL)


FREQUENCY_ENCODING_SQL = _CHANGE_SPLIT + ", t AS (SELECT * FROM s WHERE split = 'train'), long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM t WHERE {c} IS NOT NULL" for c in CHANGE_CATEGORICAL
) + """), c AS (SELECT feature, value, count(*) AS n FROM long GROUP BY ALL)
SELECT feature, value, CAST(n AS BIGINT) AS n_rows, n / sum(n) OVER (PARTITION BY feature) AS share FROM c"""


def one_hot_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot vocabulary of the priority task's categorical features, fitted on train rows."""
    train = priority_rows(spark, tables_dir).filter(F.col("split") == "train")
    return encoding.fit_one_hot_vocabulary(train, PRIORITY_CATEGORICAL)


ONE_HOT_VOCABULARY_SQL = f"""WITH {CLEAN_TICKETS_CTE}, l AS (
  SELECT *, CAST(coalesce(priority IN (1, 2), false) AS INTEGER) AS high_priority FROM clean
), r AS (
  SELECT *, row_number() OVER (PARTITION BY high_priority ORDER BY {SEEDED_HASH_SQL}, incident_id) - 1 AS rk,
         count(*) OVER (PARTITION BY high_priority) AS n FROM l
), t AS (SELECT * FROM r WHERE rk >= ceil(n / 5.0)), long AS (""" + " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS feature, {c} AS level FROM t WHERE {c} IS NOT NULL" for c in PRIORITY_CATEGORICAL
) + """), ranked AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY level) AS i FROM long)
SELECT feature, level, CAST(i - 2 AS INTEGER) AS position FROM ranked WHERE i > 1"""


def standardize_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of the change tasks' numeric features on train rows."""
    train = change_rows(spark, tables_dir).filter(F.col("split") == "train")
    return encoding.fit_standardize(train, CHANGE_NUMERIC)


STANDARDIZE_STATS_SQL = _CHANGE_SPLIT + ", t AS (SELECT * FROM s WHERE split = 'train') " + " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS std_pop,
       CASE WHEN stddev_pop({c}) = 0 OR stddev_pop({c}) IS NULL THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM t"""
    for c in CHANGE_NUMERIC
)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task and class: train rows and the balanced and positive-class weights."""
    pri = priority_rows(spark, tables_dir).filter(F.col("split") == "train")
    rou = routing_rows(spark, tables_dir).filter(F.col("split") == "train")
    chg = change_rows(spark, tables_dir).filter(F.col("split") == "train")
    parts = [
        ("priority", encoding.class_weights(pri, "high_priority", True)),
        ("routing", encoding.class_weights(rou, "routing_class", False)),
        ("rfc", encoding.class_weights(chg, "rfc_generated", True)),
        ("failure", encoding.class_weights(chg, "change_failed_strict", True)),
    ]
    out = None
    for task, part in parts:
        part = part.select(F.lit(task).alias("task"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def _weights_sql(task: str, rows: str, label: str, binary: bool) -> str:
    pos = (
        f"CASE WHEN {label} = 0 THEN 1.0 ELSE (SELECT count(*) FILTER (WHERE {label} = 0) * 1.0 / "
        f"nullif(count(*) FILTER (WHERE {label} = 1), 0) FROM {rows}) END"
        if binary else "CAST(NULL AS DOUBLE)"
    )
    return f"""SELECT '{task}' AS task, CAST({label} AS INTEGER) AS class_value, CAST(count(*) AS BIGINT) AS n_rows,
  (SELECT count(*) FROM {rows} WHERE {label} IS NOT NULL) * 1.0 /
  ((SELECT count(DISTINCT {label}) FROM {rows}) * count(*)) AS balanced_weight, {pos} AS positive_weight
FROM {rows} WHERE {label} IS NOT NULL GROUP BY {label}"""


CLASS_WEIGHTS_SQL = (
    _CHANGE_SPLIT
    + f""", ct AS (SELECT * FROM s WHERE split = 'train'),
pl AS (SELECT incident_id, CAST(coalesce(priority IN (1, 2), false) AS INTEGER) AS high_priority FROM clean),
pr AS (SELECT *, row_number() OVER (PARTITION BY high_priority ORDER BY {SEEDED_HASH_SQL}, incident_id) - 1 AS rk,
       count(*) OVER (PARTITION BY high_priority) AS n FROM pl),
pt AS (SELECT * FROM pr WHERE rk >= ceil(n / 5.0)),
rt AS (SELECT * FROM (SELECT incident_id, {ROUTING_CLASS_SQL} AS routing_class FROM clean)
       WHERE routing_class IS NOT NULL
         AND CAST(concat('0x', substr({SEEDED_HASH_SQL}, 1, 8)) AS BIGINT) >= 858993459.2)
"""
    + " UNION ALL ".join(
        [
            _weights_sql("priority", "pt", "high_priority", True),
            _weights_sql("routing", "rt", "routing_class", False),
            _weights_sql("rfc", "ct", "rfc_generated", True),
            _weights_sql("failure", "ct", "change_failed_strict", True),
        ]
    )
)


def majority_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test metrics of always predicting 0, per binary task: the floor any model must beat."""
    pri = priority_rows(spark, tables_dir).filter(F.col("split") == "test").select(
        F.lit("priority").alias("task"), F.col("high_priority").alias("label")
    )
    chg = change_rows(spark, tables_dir).filter(F.col("split") == "test")
    rfc = chg.select(F.lit("rfc").alias("task"), F.col("rfc_generated").alias("label"))
    fail = chg.select(F.lit("failure").alias("task"), F.col("change_failed_strict").alias("label"))
    scored = pri.unionByName(rfc).unionByName(fail).withColumn("prediction", F.lit(0))
    return binary_metrics(scored, ["task"]).withColumnRenamed("n", "n_test")


def _majority_sql() -> str:
    def part(task: str, rows: str, label: str) -> str:
        return f"""SELECT '{task}' AS task, CAST(count(*) AS BIGINT) AS n_test,
  coalesce(count(*) FILTER (WHERE {label} = 0) * 1.0 / nullif(count(*), 0), 0) AS accuracy,
  0.0 AS precision, 0.0 AS recall, 0.0 AS f1 FROM {rows}"""

    return (
        _CHANGE_SPLIT
        + f""", ct AS (SELECT * FROM s WHERE split = 'test'),
pl AS (SELECT incident_id, CAST(coalesce(priority IN (1, 2), false) AS INTEGER) AS high_priority FROM clean),
pr AS (SELECT *, row_number() OVER (PARTITION BY high_priority ORDER BY {SEEDED_HASH_SQL}, incident_id) - 1 AS rk,
       count(*) OVER (PARTITION BY high_priority) AS n FROM pl),
pt AS (SELECT * FROM pr WHERE rk < ceil(n / 5.0))
"""
        + " UNION ALL ".join([part("priority", "pt", "high_priority"), part("rfc", "ct", "rfc_generated"),
                              part("failure", "ct", "change_failed_strict")])
    )


MAJORITY_BASELINE_METRICS_SQL = _majority_sql()


def majority_baseline_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro metrics of always predicting the commonest train routing class."""
    rows = random_split(spark, tables_dir)
    train_counts = rows.filter(F.col("split") == "train").groupBy("routing_class").agg(F.count(F.lit(1)).alias("n"))
    majority = train_counts.orderBy(F.desc("n"), F.asc("routing_class")).limit(1).select("routing_class").scalar()
    test = rows.filter(F.col("split") == "test").select(F.col("routing_class").alias("label"), majority.alias("prediction"))
    m = macro_metrics(test)
    return m.select(
        F.col("n").alias("n_test"), majority.cast("int").alias("predicted_class"), "accuracy",
        F.col("precision").alias("macro_precision"), F.col("recall").alias("macro_recall"), F.col("f1").alias("macro_f1"),
    )


MAJORITY_BASELINE_MACRO_SQL = f"""WITH {CLEAN_TICKETS_CTE}, rows AS (
  SELECT {ROUTING_CLASS_SQL} AS y,
    CASE WHEN CAST(concat('0x', substr({SEEDED_HASH_SQL}, 1, 8)) AS BIGINT) < 858993459.2 THEN 'test' ELSE 'train' END
      AS split
  FROM clean
), r AS (SELECT * FROM rows WHERE y IS NOT NULL),
maj AS (SELECT y AS m FROM r WHERE split = 'train' GROUP BY y ORDER BY count(*) DESC, y LIMIT 1),
te AS (SELECT y, (SELECT m FROM maj) AS p FROM r WHERE split = 'test'),
classes AS (SELECT y AS k FROM te UNION SELECT p FROM te),
pc AS (
  SELECT k, count(*) FILTER (WHERE y = k AND p = k) AS tp, count(*) FILTER (WHERE p = k) AS pp,
         count(*) FILTER (WHERE y = k) AS ap FROM classes, te GROUP BY k
), m AS (
  SELECT k, coalesce(tp * 1.0 / nullif(pp, 0), 0) AS pr, coalesce(tp * 1.0 / nullif(ap, 0), 0) AS re FROM pc
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM te) AS n_test, (SELECT CAST(m AS INTEGER) FROM maj) AS predicted_class,
  (SELECT count(*) FILTER (WHERE y = p) * 1.0 / count(*) FROM te) AS accuracy,
  avg(pr) AS macro_precision, avg(re) AS macro_recall,
  avg(CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END) AS macro_f1
FROM m"""
