"""lakeworks: batch lakehouse analytics on Spark.

Sales star reports, daily sales typing and table history, type 2 dimensions,
catalog integrity checks, taxi-trip profiling and a trip-duration model, each
written as functions over Spark DataFrames so that Catalyst plans the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
