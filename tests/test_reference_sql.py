"""Each job with reference SQL gives the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from ticketlens.plans import forecasts, ingest, model_inputs, planning, raw_reports, workload

CASES = {
    "high_priority_hotspots": (raw_reports.high_priority_hotspots, raw_reports.HIGH_PRIORITY_HOTSPOTS_SQL),
    "impact_distribution": (raw_reports.impact_distribution, raw_reports.IMPACT_DISTRIBUTION_SQL),
    "urgency_distribution": (raw_reports.urgency_distribution, raw_reports.URGENCY_DISTRIBUTION_SQL),
    "priority_distribution": (raw_reports.priority_distribution, raw_reports.PRIORITY_DISTRIBUTION_SQL),
    "total_records": (raw_reports.total_records, raw_reports.TOTAL_RECORDS_SQL),
    "null_counts": (raw_reports.null_counts, raw_reports.NULL_COUNTS_SQL),
    "impact_urgency_priority": (raw_reports.impact_urgency_priority, raw_reports.IMPACT_URGENCY_PRIORITY_SQL),
    "handle_time_by_priority": (raw_reports.handle_time_by_priority, raw_reports.HANDLE_TIME_BY_PRIORITY_SQL),
    "reassignments_by_priority": (raw_reports.reassignments_by_priority, raw_reports.REASSIGNMENTS_BY_PRIORITY_SQL),
    "duplicate_count": (raw_reports.duplicate_count, raw_reports.DUPLICATE_COUNT_SQL),
    "schema_profile": (raw_reports.schema_profile, raw_reports.SCHEMA_PROFILE_SQL),
    "describe_numeric": (raw_reports.describe_numeric, raw_reports.DESCRIBE_NUMERIC_SQL),
    "modal_priority_matrix": (raw_reports.modal_priority_matrix, raw_reports.MODAL_PRIORITY_MATRIX_SQL),
    "correlation_matrix": (raw_reports.correlation_matrix, raw_reports.CORRELATION_MATRIX_SQL),
    "reassignment_box_stats": (raw_reports.reassignment_box_stats, raw_reports.REASSIGNMENT_BOX_STATS_SQL),
    "unparseable_open_times": (raw_reports.unparseable_open_times, raw_reports.UNPARSEABLE_OPEN_TIMES_SQL),
    "ticket_quality_audit": (raw_reports.ticket_quality_audit, raw_reports.TICKET_QUALITY_AUDIT_SQL),
    "clean_tickets": (workload.clean_tickets, workload.CLEAN_TICKETS_SQL),
    "change_features": (workload.change_features, workload.CHANGE_FEATURES_SQL),
    "ticket_labels": (workload.ticket_labels, workload.TICKET_LABELS_SQL),
    "label_balance": (workload.label_balance, workload.LABEL_BALANCE_SQL),
    "daily_volume": (workload.daily_volume, workload.DAILY_VOLUME_SQL),
    "daily_series": (workload.daily_series, workload.DAILY_SERIES_SQL),
    "category_daily_series": (workload.category_daily_series, workload.CATEGORY_DAILY_SERIES_SQL),
    "volume_by_weekday": (workload.volume_by_weekday, workload.VOLUME_BY_WEEKDAY_SQL),
    "volume_by_hour": (workload.volume_by_hour, workload.VOLUME_BY_HOUR_SQL),
    "weekday_hour_pivot": (workload.weekday_hour_pivot, workload.WEEKDAY_HOUR_PIVOT_SQL),
    "month_weekday_pivot": (workload.month_weekday_pivot, workload.MONTH_WEEKDAY_PIVOT_SQL),
    "volume_by_period": (workload.volume_by_period, workload.VOLUME_BY_PERIOD_SQL),
    "rfc_rate_by_category": (workload.rfc_rate_by_category, workload.RFC_RATE_BY_CATEGORY_SQL),
    "failure_rate_by_priority": (workload.failure_rate_by_priority, workload.FAILURE_RATE_BY_PRIORITY_SQL),
    "daily_features": (workload.daily_features, workload.DAILY_FEATURES_SQL),
    "stable_period_series": (workload.stable_period_series, workload.STABLE_PERIOD_SERIES_SQL),
    "top_categories": (workload.top_categories, workload.TOP_CATEGORIES_SQL),
    "latest_tickets": (workload.latest_tickets, workload.LATEST_TICKETS_SQL),
    "sample_tickets": (workload.sample_tickets, workload.SAMPLE_TICKETS_SQL),
    "pair_histograms": (workload.pair_histograms, workload.PAIR_HISTOGRAMS_SQL),
    "stratified_split": (model_inputs.stratified_split, model_inputs.STRATIFIED_SPLIT_SQL),
    "random_split": (model_inputs.random_split, model_inputs.RANDOM_SPLIT_SQL),
    "chronological_split": (model_inputs.chronological_split, model_inputs.CHRONOLOGICAL_SPLIT_SQL),
    "date_split": (model_inputs.date_split, model_inputs.DATE_SPLIT_SQL),
    "stratified_folds": (model_inputs.stratified_folds, model_inputs.STRATIFIED_FOLDS_SQL),
    "frequency_encoding": (model_inputs.frequency_encoding, model_inputs.FREQUENCY_ENCODING_SQL),
    "one_hot_vocabulary": (model_inputs.one_hot_vocabulary, model_inputs.ONE_HOT_VOCABULARY_SQL),
    "standardize_stats": (model_inputs.standardize_stats, model_inputs.STANDARDIZE_STATS_SQL),
    "class_weights": (model_inputs.class_weights, model_inputs.CLASS_WEIGHTS_SQL),
    "majority_baseline_metrics": (model_inputs.majority_baseline_metrics, model_inputs.MAJORITY_BASELINE_METRICS_SQL),
    "majority_baseline_macro": (model_inputs.majority_baseline_macro, model_inputs.MAJORITY_BASELINE_MACRO_SQL),
    "daily_backlog": (planning.daily_backlog, planning.DAILY_BACKLOG_SQL),
    "configuration_item_risk": (planning.configuration_item_risk, planning.CONFIGURATION_ITEM_RISK_SQL),
    "volume_level_shift": (planning.volume_level_shift, planning.VOLUME_LEVEL_SHIFT_SQL),
    "volume_spikes": (planning.volume_spikes, planning.VOLUME_SPIKES_SQL),
    "strict_time_check": (ingest.strict_time_check, ingest.STRICT_TIME_CHECK_SQL),
    "naive_backtest": (forecasts.naive_backtest, forecasts.NAIVE_BACKTEST_SQL),
    "category_naive_backtest": (forecasts.category_naive_backtest, forecasts.CATEGORY_NAIVE_BACKTEST_SQL),
    "future_calendar": (forecasts.future_calendar, forecasts.FUTURE_CALENDAR_SQL),
    "naive_volume_forecast": (forecasts.naive_volume_forecast, forecasts.NAIVE_VOLUME_FORECAST_SQL),
    "category_naive_forecast": (forecasts.category_naive_forecast, forecasts.CATEGORY_NAIVE_FORECAST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)
