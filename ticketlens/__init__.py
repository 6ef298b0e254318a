"""Service-desk ticket analytics on Spark.

Load, profile and clean ticket tables; report on workload, seasonality and
risk hotspots; train and compare classifiers for high-priority tickets,
routing, requests for change and change failures; forecast daily volume for
many series at once.  Everything is expressed with DataFrames, Spark SQL and
MLlib so that the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
