"""Structured Streaming versions of the sighting, surface, install and triage jobs.

Sources are file streams over exported Parquet folders (in production, the
folder an exporter appends to); each query checkpoints its progress, so a
restart resumes where it stopped.  Each micro-batch is merged into a stored
table with one row per key, and a retried batch changes nothing.  Latest times
need no state but the table.  Distinct counts keep what they have counted in
files beside it, which cost a sequential read and write however many values
there are.  Counts of rows and the triage keep their state in Spark's state store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.periods import DEFAULT_AS_OF, PERIODS, cutoff
from fleetlens.operators.live_table import DistinctCounts, LiveTable
from fleetlens.plans import triage
from fleetlens.plans.usage import DESCRIPTION_WIDTH, counted_modules
from fleetlens.session import run_folder
from fleetlens.sources.tables import SCHEMAS, read_table

# The state store used when a session does not name one: RocksDB keeps state
# on local disk and in checkpoints instead of the executor heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and its output."""
    checkpoint: str
    output: str

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "StreamPaths":
        base = run_folder(spark, f"streams/{name}-{uuid.uuid4().hex[:12]}")
        return StreamPaths(f"{base}/checkpoint", f"{base}/output")


def use_rocksdb_when_unset(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_export_stream(spark: SparkSession, folder: str, name: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream of the export ``name`` from ``folder``, with its declared schema.

    ``folder`` may hold ``<name>.parquet`` (a single export) or a directory
    ``<name>.parquet/`` of part files that arrive over time.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    remote = "://" in path and not path.startswith("file:")
    if remote or Path(path.replace("file:", "")).is_dir():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_into_table(rows: DataFrame, paths: StreamPaths, table: LiveTable | DistinctCounts,
                   mode: str = "update") -> DataFrame:
    """Merge a stream into ``table`` until the available input is consumed, and return the table."""
    query = (rows.writeStream.outputMode(mode).option("checkpointLocation", paths.checkpoint)
             .foreachBatch(table.merge).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return (table.table if isinstance(table, DistinctCounts) else table).current(rows.sparkSession)


# ---------------------------------------------------------------- module sightings


def module_last_seen_merge(spark: SparkSession, folder: str, paths: StreamPaths,
                           files_per_batch: int | None = None) -> DataFrame:
    """Stream sighting exports into one latest time per (module_id, user_id)."""
    rows = read_export_stream(spark, folder, "module_last_seen", files_per_batch)
    table = LiveTable(paths.output, "module_id bigint, user_id bigint, last_seen timestamp_ntz",
                      ("module_id", "user_id"), "last_seen")
    return run_into_table(rows, paths, table, "append")


def module_daily_users(spark: SparkSession, folder: str, known_modules: DataFrame,
                       paths: StreamPaths, files_per_batch: int | None = None) -> DataFrame:
    """Stream distinct installations per module name and calendar day of sighting.

    The catalog is a static lookup joined to the stream.  Each (day, module,
    user) is stored once, then counted; late rows still count because what was
    counted is never dropped.  The stored table is partitioned by day.
    """
    ids = counted_modules(known_modules).select(F.col("id").alias("module_id"),
                                                F.col("module_name").alias("module"))
    rows = read_export_stream(spark, folder, "module_last_seen", files_per_batch)
    sightings = (rows.filter(F.col("last_seen").isNotNull()).join(ids, "module_id", "inner")
                 .select(F.to_date("last_seen").alias("day"), "module", "user_id"))
    table = LiveTable(paths.output, "day date, module string, users bigint", ("day", "module"), "users", part="day")
    return run_into_table(sightings, paths, DistinctCounts(table, "user_id"), "append")


# ---------------------------------------------------------------- surfaces and installs


def surface_counts_stream(spark: SparkSession, folder: str, paths: StreamPaths,
                          as_of: str | dt.date = DEFAULT_AS_OF,
                          files_per_batch: int | None = None) -> DataFrame:
    """Stream the per-period surface report: distinct ids per full description."""
    rows = read_export_stream(spark, folder, "surface_last_seen", files_per_batch)
    periods = F.array(*[F.when(F.col("last_seen") >= cutoff(as_of, d), F.lit(label))
                        for label, d in PERIODS])
    tagged = (rows.filter(F.col("last_seen") >= cutoff(as_of, max(d for _, d in PERIODS)))
              .select(F.explode(F.array_compact(periods)).alias("type"), "surface_description", "id"))
    table = LiveTable(paths.output, "type string, surface_description string, count bigint",
                      ("type", "surface_description"), "count", buckets=8)
    current = run_into_table(tagged, paths, DistinctCounts(table, "id"), "append")
    return current.select("type", F.substring("surface_description", 1, DESCRIPTION_WIDTH)
                          .alias("description"), "count")


def install_updates_hourly(spark: SparkSession, folder: str, paths: StreamPaths,
                           files_per_batch: int | None = None,
                           max_lateness: str | None = None) -> DataFrame:
    """Stream installation reports counted per event-time hour and raw platform.

    By default every row counts, however late, so window state is kept.  With
    ``max_lateness`` (e.g. ``"7 days"``) a watermark lets Spark drop the state
    of hours older than that, and rows arriving later than it are ignored.
    """
    use_rocksdb_when_unset(spark)
    rows = read_export_stream(spark, folder, "installs", files_per_batch) \
        .filter(F.col("updated_at").isNotNull())
    event = "updated_at"
    if max_lateness:
        # Watermarks need a zoned TIMESTAMP; window starts are turned back into wall-clock time.
        rows = rows.withColumn("_event", F.col("updated_at").cast("timestamp")) \
            .withWatermark("_event", max_lateness)
        event = "_event"
    counts = (rows.groupBy(F.window(event, "1 hour").alias("w"), F.col("os_platform").alias("platform"))
              .agg(F.count(F.lit(1)).alias("installs"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "platform",
                      "installs"))
    return run_into_table(counts, paths, LiveTable(
        paths.output, "window_start timestamp_ntz, platform string, installs bigint", ("window_start", "platform"),
        "installs", buckets=8))


# ---------------------------------------------------------------- triage


def pr_triage_stream(spark: SparkSession, folder: str, paths: StreamPaths,
                     org: str = triage.DEFAULT_ORG, files_per_batch: int | None = None) -> DataFrame:
    """Emit each safe bump once as search results arrive.

    ``dropDuplicates(pr_id)`` keeps every seen id in state, and the Parquet
    file sink commits each batch exactly once through its own log, so a
    request is written at most once across batches and restarts.
    """
    use_rocksdb_when_unset(spark)
    rows = read_export_stream(spark, folder, "pull_requests", files_per_batch)
    safe = (triage.classify(triage.with_bump(triage.in_scope(triage.candidates(rows, org))))
            .filter(F.col("compatible"))
            .select("pr_id", "repo", "number", "html_url", "from_version", "to_version"))
    query = (safe.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", paths.checkpoint).option("path", paths.output)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(safe.schema).parquet(paths.output)


# ---------------------------------------------------------------- jobs over exports


def stream_module_last_seen_merge_job(spark: SparkSession, root: str) -> DataFrame:
    return module_last_seen_merge(spark, root, StreamPaths.fresh(spark, "module_last_seen_merge"))


def stream_module_daily_users_job(spark: SparkSession, root: str) -> DataFrame:
    return module_daily_users(spark, root, read_table(spark, root, "known_modules"),
                              StreamPaths.fresh(spark, "module_daily_users"))


def stream_surface_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return surface_counts_stream(spark, root, StreamPaths.fresh(spark, "surface_counts"))


def stream_install_updates_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return install_updates_hourly(spark, root, StreamPaths.fresh(spark, "install_updates_hourly"))


def stream_pr_triage_job(spark: SparkSession, root: str) -> DataFrame:
    return pr_triage_stream(spark, root, StreamPaths.fresh(spark, "pr_triage"))
