"""The capacity plan adds up over every grain and uses one forecaster, the best one, for each category."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ticketlens.plans import forecasts
from ticketlens.plans.workload import category_daily_series


def test_best_forecaster_has_the_lowest_error(spark):
    rows = [("a", "naive", 3.0), ("a", "boosted_lag", 2.0), ("a", "seasonal_arima", None), ("b", "naive", None), (None, "naive", 5.0),
            (None, "trend_seasonal", float("nan")), ("c", "trend_seasonal", 1.0), ("c", "naive", 1.0)]
    found = forecasts.best_forecasters(spark.createDataFrame(rows, "ci_cat string, model string, mae double"), ["ci_cat"])
    assert {tuple(r) for r in found.collect()} == {("a", "boosted_lag"), ("b", "naive"), (None, "naive"), ("c", "naive")}


def test_capacity_plan_adds_up(spark, small_dir):
    plan = forecasts.capacity_plan(spark, small_dir).collect()
    days, volume, models, periods = defaultdict(int), defaultdict(float), defaultdict(set), set()
    for r in plan:
        days[r.ci_cat, r.grain] += r.n_days
        volume[r.ci_cat, r.grain] += r.forecast_volume
        models[r.ci_cat].add(r.model)
        periods.add((r.grain, r.ci_cat, r.period_start))
    last = {r.ci_cat: r.incident_volume for r in category_daily_series(spark, small_dir).orderBy("date").collect()}
    assert set(models) == set(last) and len(periods) == len(plan) and set(days.values()) == {180}
    for category, used in models.items():
        assert len(used) == 1
        assert volume[category, "month"] == pytest.approx(volume[category, "quarter"]) == pytest.approx(volume[category, "year"])
    assert all(r.forecast_volume == r.n_days * last[r.ci_cat] for r in plan if r.model == "naive")
