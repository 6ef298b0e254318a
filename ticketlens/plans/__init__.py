"""Jobs: each takes a session and the folder holding the ticket tables and returns a DataFrame.

Modules group the jobs by what they answer: exploration reports on the raw
extract, workload and seasonality on cleaned tickets, model inputs, models,
forecasts, ingestion of snapshots and the change feed.  SQL constants next to
a job state the same result in portable SQL; the tests run them on DuckDB to
check the Spark plans.
"""
