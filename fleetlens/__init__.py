"""fleetlens: usage telemetry and repository-automation analytics on Spark.

Every job is a function from DataFrames to a DataFrame built from native Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial aggregation before each shuffle.  Inputs are read at the edges
(:mod:`fleetlens.sources`); writes happen only in the jobs that store results.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
