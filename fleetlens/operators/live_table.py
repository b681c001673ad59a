"""A table that micro-batches keep current: one stored row per key, with its greatest value.

The table is split into parts, by a column or by a hash of the key.  A batch
rewrites only the parts that it changes, each into a new folder named after
the batch, and then lists the folders that are current::

    <path>/day=2026-02-01/batch_id=7/      a part as of batch 7
    <path>/_current/batch_id=7/            which folder of each part counts

What was current before is never touched, so a reader or a restart always
finds a whole table.  A batch that is repeated starts from the one before it
and gives the same folders again.

``DistinctCounts`` keeps such a table of distinct counts, and beside it what was counted::

    <path>/_seen/batch_id=7/               what batch 7 had first
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BUCKET = "bucket"


@dataclass(frozen=True)
class LiveTable:
    """Where a table is stored and how: ``schema`` in DDL, ``keys``, and the ``value`` that only grows.

    ``part`` is a key that the table is partitioned by.  Without it, keys are
    dealt out to ``buckets``, whose number stays the same for good.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    value: str
    part: str | None = None
    buckets: int = 64

    @property
    def _folder_column(self) -> str:
        return self.part or BUCKET

    def _read(self, spark: SparkSession, parts: dict[str, int]) -> DataFrame:
        schema = T.StructType.fromDDL(self.schema if self.part else f"{self.schema}, {BUCKET} int")
        if not parts:
            return spark.createDataFrame([], schema)
        folders = [f"{self.path}/{self._folder_column}={part}/batch_id={batch}" for part, batch in parts.items()]
        return spark.read.schema(schema).option("basePath", self.path).parquet(*folders).select(schema.fieldNames())

    def _parts(self, spark: SparkSession, before: int | None = None) -> dict[str, int]:
        """The current folder of each part, as of the last batch (before the given one)."""
        try:
            listed = spark.read.parquet(f"{self.path}/_current")
        except AnalysisException:  # no batch has changed anything yet
            return {}
        listed = listed if before is None else listed.filter(F.col("batch_id") < before)
        last = listed.agg(F.max("batch_id")).first()[0]
        return {r.part: r.batch for r in listed.filter(F.col("batch_id") == last).collect()} if last is not None else {}

    def current(self, spark: SparkSession) -> DataFrame:
        """The whole table."""
        return self._read(spark, self._parts(spark)).select(T.StructType.fromDDL(self.schema).fieldNames())

    def merge(self, batch: DataFrame, batch_id: int, combine: Callable[[str], Column] = F.max) -> None:
        """Merge the rows of a micro-batch; null values never replace others.

        ``combine`` makes one value of those that a key has in the table and in the batch.
        """
        spark, column = batch.sparkSession, self._folder_column
        rows = batch.select(*self.keys, self.value)
        if not self.part:
            rows = rows.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)  # a stateful batch should be computed once
        try:
            changed = [str(r[0]) for r in rows.select(column).distinct().collect()]
            if not changed:
                return
            before = self._parts(spark, batch_id)
            stored = self._read(spark, {part: before[part] for part in changed if part in before})
            names = list(dict.fromkeys([*self.keys, column]))
            merged = stored.unionByName(rows).groupBy(*names).agg(combine(self.value).alias(self.value))
            (merged.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", column)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(column, "batch_id").parquet(self.path))
            parts = before | dict.fromkeys(changed, batch_id)
            spark.createDataFrame(list(parts.items()), "part string, batch long").coalesce(1).write.mode(
                "overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.path}/_current/batch_id={batch_id}")
        finally:
            rows.unpersist()


@dataclass(frozen=True)
class DistinctCounts:
    """Counts, in ``table``, of the distinct values that a column ``of`` has with each key.

    Each value is stored once, by the first batch that has it.  A batch reads
    what earlier ones stored (of the parts that it touches, if the table is
    partitioned by a key), and adds the number of its new values to the counts.
    """

    table: LiveTable
    of: str

    def _seen(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """What earlier batches stored and this one may repeat."""
        try:
            seen = batch.sparkSession.read.parquet(f"{self.table.path}/_seen").filter(F.col("batch_id") < batch_id)
        except AnalysisException:  # this is the first batch
            return None
        if part := self.table.part:
            seen = seen.filter(F.col(part).isin([r[0] for r in batch.select(part).distinct().collect()]))
        return seen

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Count the values of a micro-batch that no earlier one had; nulls count as one value."""
        keys, folder = self.table.keys, f"{self.table.path}/_seen/batch_id={batch_id}"
        batch = batch.select(*keys, self.of)
        seen, new = self._seen(batch, batch_id), batch.distinct()
        if seen is not None:
            new = (seen.select(*batch.columns, F.lit(False).alias("new")).unionByName(batch.withColumn("new", F.lit(True)))
                   .groupBy(*batch.columns).agg(F.every("new").alias("new")).filter("new").drop("new"))
        new.sortWithinPartitions(*keys).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
        counts = batch.sparkSession.read.schema(batch.schema).parquet(folder).groupBy(*keys).agg(
            F.count(F.lit(1)).alias(self.table.value))
        self.table.merge(counts, batch_id, F.sum)
