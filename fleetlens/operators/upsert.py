"""Latest-value state tables: merge exports so each key keeps its latest time.

A state table is a folder of versions, ``v=<n>/`` (Parquet), plus a commit
log ``_commits/`` listing complete versions.  A merge reads the latest
committed version, combines it with the new rows by ``max`` per key, writes the
next version, and only then commits it.  ``max`` is idempotent and order-free,
so merging the same export twice, in any split or order, or rerunning after a
stop (an uncommitted version is simply rewritten) gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def committed_version(spark: SparkSession, state: str) -> int | None:
    """Latest committed version number, or None for a new table."""
    try:
        row = spark.read.parquet(f"{state}/_commits").agg(F.max("version")).first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


def read_state(spark: SparkSession, state: str) -> DataFrame | None:
    version = committed_version(spark, state)
    return None if version is None else spark.read.parquet(f"{state}/v={version}")


def latest_per_key(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per key with the greatest non-null ``value`` (null if all are null)."""
    return df.groupBy(*keys).agg(F.max(value).alias(value))


def merge_latest(spark: SparkSession, state: str, updates: DataFrame, keys: list[str],
                 value: str) -> DataFrame:
    """Merge ``updates`` into the state table at ``state`` and return the new state.

    The merged version is one aggregate over (state ∪ updates) - a single
    shuffle by key, with partial aggregation folding repeated rows first.
    """
    current_version = committed_version(spark, state)
    columns = [*keys, value]
    rows = updates.select(*columns)
    if current_version is not None:
        rows = spark.read.parquet(f"{state}/v={current_version}").select(*columns).unionByName(rows)
    version = (current_version or 0) + 1
    latest_per_key(rows, keys, value).write.mode("overwrite").parquet(f"{state}/v={version}")
    spark.createDataFrame([(version,)], "version bigint").write.mode("append") \
        .parquet(f"{state}/_commits")
    return spark.read.parquet(f"{state}/v={version}")
