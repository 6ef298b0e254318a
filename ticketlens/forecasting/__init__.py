"""Forecasters of daily ticket volume for many series at once.

Tickets are first reduced by Spark to gap-free daily series (one row per key
and day).  Every forecaster then works per series key: Spark windows for the
naive models, grouped ``applyInPandas`` fits for the statistical models
(each group is one series, bounded by the calendar, never by ticket count),
and one pooled MLlib regressor for the boosted model.
"""
