"""Hand-worked edge cases on tiny frames built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketlens.functions.labels import change_failed_broad, change_failed_strict, routing_class
from ticketlens.functions.text import normalize_urgency, null_tokens_to_null, parse_int_text
from ticketlens.functions.times import hours_between, parse_day_first
from ticketlens.operators import encoding, profiling, splits, volume
from ticketlens.operators.cleaning import fill_mode, fill_quantile, parse_timestamps
from ticketlens.operators.metrics import binary_metrics, macro_metrics
from ticketlens.operators.ranking import exact_quantiles, global_row_number


def test_fill_mode_smallest_on_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    assert [r[0] for r in fill_mode(df, ["c"]).collect()] == ["b", "a", "b", "a", "a"]


def test_urgency(spark):
    df = spark.createDataFrame([("5 - Very Low",), ("3",), (None,), ("junk",)], "u string")
    assert [r[0] for r in df.select(normalize_urgency("u")).collect()] == [5.0, 3.0, None, None]


def test_fill_quantile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    got = [r[0] for r in fill_quantile(df, "x").collect()]
    assert got[:4] == [1.0, 2.0, 3.0, 4.0] and got[4] == pytest.approx(3.85)


def test_day_first_parse(spark):
    df = spark.createDataFrame([("05-02-2012 13:32",), ("5-2-2012 3:32",), ("31-02-2012 10:00",), ("0",),
                                ("10-6-2021 24:00",), ("2022-03-05 10:15",)], "s string")
    got = [r[0] for r in df.select(parse_day_first("s")).collect()]
    assert got[0] == dt.datetime(2012, 2, 5, 13, 32) and got[1] == dt.datetime(2012, 2, 5, 3, 32)
    assert got[2:] == [None, None, None, None]


def test_calendar_features(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),)], "date date")
    row = volume.calendar_features(df).first()
    assert (row.day_of_week, row.week_of_year, row.is_weekend) == (6, 53, 1)


def test_resolution_falls_back_to_close(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 10), None, dt.datetime(2021, 1, 1, 11, 30))],
                               "o timestamp_ntz, r timestamp_ntz, c timestamp_ntz")
    assert df.select(hours_between("o", F.coalesce("r", "c"))).first()[0] == pytest.approx(1.5)


def test_routing_class(spark):
    df = spark.createDataFrame([("complaint",), ("request for change",), ("other",)], "category string")
    assert [r[0] for r in df.select(routing_class()).collect()] == [2, 2, None]


def test_failure_labels(spark):
    df = spark.createDataFrame([(0, 1, 0, 0, 1.0)], "is_reopened int, no_of_related_incidents int, "
                               "no_of_related_changes int, no_of_reassignments int, resolution_hours double")
    row = df.select(change_failed_broad(F.lit(10.0)).alias("b"), change_failed_strict().alias("s")).first()
    assert (row.b, row.s) == (1, 0)


def test_duplicates_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 2)], "a int, b int")
    assert profiling.duplicate_count(df).first().duplicate_rows == 1


def test_modal_priority(spark):
    df = spark.createDataFrame([("1", "1", 3), ("1", "1", 2), ("1", "1", 3), ("1", "1", 2)], "impact string, urgency string, priority int")
    assert profiling.modal_value_by(df, ["impact", "urgency"], "priority", "m").first().m == 2


def test_correlation_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("a", "a")] == pytest.approx(1.0)


def test_daily_series_fills_gaps(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 9),), (dt.datetime(2021, 1, 1, 10),), (dt.datetime(2021, 1, 4, 9),)],
                               "open_time timestamp_ntz")
    assert [r.incident_volume for r in volume.daily_series(df).orderBy("date").collect()] == [2, 0, 0, 1]


def test_rolling_mean_needs_full_frame(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, i), i) for i in range(1, 9)], "date date, incident_volume long")
    got = [r.rolling_7 for r in volume.lag_and_rolling(df).orderBy("date").collect()]
    assert got[:6] == [None] * 6 and got[6:] == [4.0, 5.0]


def test_chronological_split(spark):
    rows = [(f"IM{i}", dt.datetime(2021, 1, 10 - i)) for i in range(7)]
    df = spark.createDataFrame(rows, "incident_id string, open_time timestamp_ntz")
    got = {r.incident_id: r.split for r in splits.chronological_split(df).collect()}
    assert sorted(k for k, v in got.items() if v == "train") == ["IM2", "IM3", "IM4", "IM5", "IM6"]


@pytest.mark.parametrize("n,train", [(10, 8), (11, 9)])
def test_date_split(spark, n, train):
    df = spark.createDataFrame([(dt.date(2021, 1, 1) + dt.timedelta(days=i), 1) for i in range(n)], "date date, incident_volume long")
    assert volume.date_split(df).filter("split = 'train'").count() == train


def test_one_hot_vocabulary(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "f string")
    assert [(r.level, r.position) for r in encoding.fit_one_hot_vocabulary(df, ["f"]).collect()] == [("b", 0), ("c", 1)]


def test_frequency_encoding(spark):
    train = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "f string")
    table = encoding.fit_frequency_encoding(train, ["f"])
    apply = spark.createDataFrame([("a",), ("b",), (None,), ("z",)], "f string").withColumn("i", F.monotonically_increasing_id())
    got = [r.f for r in encoding.apply_frequency_encoding(apply, table, ["f"]).orderBy("i").collect()]
    assert got == pytest.approx([2 / 3, 1 / 3, 0.0, 0.0])


def test_standardize(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "x double, k double")
    stats = {r.feature: r for r in encoding.fit_standardize(df, ["x", "k"]).collect()}
    assert (1.0 - stats["x"].mean) / stats["x"].scale == pytest.approx(-1.224745, abs=1e-6)
    assert stats["k"].scale == 1.0


def test_class_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "y int")
    rows = {r.class_value: r for r in encoding.class_weights(df, "y", True).collect()}
    assert rows[0].balanced_weight == pytest.approx(2 / 3) and rows[1].balanced_weight == pytest.approx(2.0)
    assert rows[0].positive_weight == 1.0 and rows[1].positive_weight == pytest.approx(3.0)


def test_metrics_all_zero_predictions(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 0), (1, 0)], "label int, prediction int")
    b = binary_metrics(df).first()
    assert (b.accuracy, b.precision, b.recall, b.f1) == (0.75, 0.0, 0.0, 0.0)
    assert macro_metrics(df).first().f1 == pytest.approx(3 / 7)


def test_naive_backtest(spark):
    from ticketlens.forecasting.naive import naive_backtest

    vols = [1] * 12 + [10, 12, 9]
    df = spark.createDataFrame([(dt.date(2021, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(vols)],
                               "date date, incident_volume long")
    row = naive_backtest(df).first()
    # 15 days: cut = first + floor(0.8 * 14) = day 11, so the test days are the last three.
    assert (row.n_scored, row.mae) == (2, 2.5)


def test_csv_null_tokens(spark):
    df = spark.createDataFrame([("2.0",), ("NA",), ("",)], "p string")
    got = [r[0] for r in df.select(parse_int_text(null_tokens_to_null("p"))).collect()]
    assert got == [2, None, None]


def test_global_row_number_is_exact(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v"))
    got = global_row_number(df, [F.col("v")], "r", partitions=7).collect()
    assert all(r.v == r.r for r in got)


def test_exact_quantiles_match_interpolation(spark):
    df = spark.createDataFrame([(g, float(v)) for g in ("a", "b") for v in range(1, 5)], "g string, v double")
    rows = {r.g: r for r in exact_quantiles(df, "v", [0.25, 0.75], ["g"]).collect()}
    assert rows["a"].q_0 == pytest.approx(1.75) and rows["b"].q_1 == pytest.approx(3.25) and rows["a"].n == 4


def test_day_first_parse_ignores_session_time_zone(spark):
    # 2:30 on 10 March 2024 does not exist in New York (clocks jump to 3:00); the ticket text must still read 2:30.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("10-03-2024 2:30",)], "s string")
        assert df.select(parse_day_first("s")).first()[0] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_strict_times_raise_and_lenient_times_become_null(spark):
    good = spark.createDataFrame([("1-2-2022 9:05",), (None,)], "open_time string")
    assert parse_timestamps(good, ["open_time"], strict=True).collect() == parse_timestamps(good, ["open_time"]).collect()
    bad = spark.createDataFrame([("1-2-2022 9:05\n",), ("31-02-2022 10:00",)], "open_time string")
    assert parse_timestamps(bad, ["open_time"]).filter("open_time is not null").isEmpty()
    with pytest.raises(Exception, match="invalid time in open_time"):
        parse_timestamps(bad, ["open_time"], strict=True).collect()


def test_level_shift_finds_the_step(spark):
    days = [("a", f"2022-01-0{i + 1}", v) for i, v in enumerate([1, 1, 5, 5])] + [("b", "2022-01-01", 7)]
    series = spark.createDataFrame(days, "k string, date string, incident_volume long")
    assert sorted(map(tuple, volume.level_shift(series, ["k"]).collect())) == [("a", "2022-01-03", 1.0, 5.0), ("b", None, None, 7.0)]


def test_summary_of_an_empty_table_names_every_column(spark):
    empty = spark.createDataFrame([], "a int, b double")
    for describe in (profiling.describe_numeric, profiling.approx_describe_numeric):
        assert {(r.column_name, r.n, r["mean"]) for r in describe(empty, ["a", "b"]).collect()} == {("a", 0, None), ("b", 0, None)}
