"""Upserts and streams: order, splits, repeats and restarts do not change results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetlens.operators.live_table import DistinctCounts, LiveTable
from fleetlens.plans.state import merge_module_sightings
from fleetlens.streaming import jobs as streams
from tests.helpers import bag

# Module sightings with repeats, nulls and late rows (made up for the test).
ROWS = [(1, 10, dt.datetime(2026, 2, 1)), (1, 10, dt.datetime(2026, 2, 3)),
        (1, 10, dt.datetime(2026, 2, 2)), (1, 11, None), (1, 11, None),
        (2, 10, dt.datetime(2026, 1, 1)), (2, 10, dt.datetime(2026, 1, 1)),
        (3, 12, None), (3, 12, dt.datetime(2025, 12, 31))]
SCHEMA = "module_id bigint, user_id bigint, last_seen timestamp_ntz"
EXPECTED = {(1, 10, "2026-02-03T00:00:00"), (1, 11, None), (2, 10, "2026-01-01T00:00:00"),
            (3, 12, "2025-12-31T00:00:00")}


def test_upsert_any_split_and_repeat(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    first, second = spark.createDataFrame(ROWS[4:], SCHEMA), spark.createDataFrame(ROWS[:4], SCHEMA)
    state = f"{scratch}/state"
    merge_module_sightings(spark, state, first)
    merge_module_sightings(spark, state, second)
    out = merge_module_sightings(spark, state, df)
    assert set(bag(out.collect())) == EXPECTED
    assert out.count() == len(EXPECTED)


def _export_in_parts(spark, folder, name, rows, schema, parts):
    target = f"{folder}/{name}.parquet"
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(target)
    return target


def test_stream_merge_split_invariant(spark, scratch):
    for parts in (1, 3):
        folder = f"{scratch}/in{parts}"
        _export_in_parts(spark, folder, "module_last_seen", ROWS, SCHEMA, parts)
        paths = streams.StreamPaths(f"{scratch}/ck{parts}", f"{scratch}/out{parts}")
        out = streams.module_last_seen_merge(spark, folder, paths, files_per_batch=1)
        assert set(bag(out.collect())) == EXPECTED


def test_stream_restart_does_not_double_count(spark, scratch):
    folder = f"{scratch}/in"
    known = spark.createDataFrame([(1, "m1", "CONNECTION", ""), (2, "m2", "CONNECTION", "")],
                                  "id bigint, module_name string, module_type string, module_version string")
    target = _export_in_parts(spark, folder, "module_last_seen", ROWS[:5], SCHEMA, 2)
    paths = streams.StreamPaths(f"{scratch}/ck", f"{scratch}/out")
    streams.module_daily_users(spark, folder, known, paths, files_per_batch=1)
    spark.createDataFrame(ROWS[5:], SCHEMA).coalesce(1).write.mode("append").parquet(target)
    out = streams.module_daily_users(spark, folder, known, paths, files_per_batch=1)
    got = {(str(r.day), r.module, r.users) for r in out.collect()}
    assert got == {("2026-02-01", "m1", 1), ("2026-02-02", "m1", 1), ("2026-02-03", "m1", 1),
                   ("2026-01-01", "m2", 1)}
    assert os.path.isdir(f"{scratch}/ck/commits")


def test_stream_triage_emits_once(spark, scratch, data_dir):
    from fleetlens.plans.triage import bump_classification
    from fleetlens.sources.tables import read_table
    prs = read_table(spark, f"{data_dir}/odd", "pull_requests")
    rows = prs.collect()
    folder = f"{scratch}/in"
    _export_in_parts(spark, folder, "pull_requests", rows + rows[:50], prs.schema, 4)
    paths = streams.StreamPaths(f"{scratch}/ck", f"{scratch}/out")
    out = streams.pr_triage_stream(spark, folder, paths, files_per_batch=1)
    again = streams.pr_triage_stream(spark, folder, paths, files_per_batch=1)
    ids = [r.pr_id for r in again.collect()]
    assert len(ids) == len(set(ids)) == out.count()
    want = {r.pr_id for r in bump_classification(prs).filter(F.col("compatible")).collect()}
    assert set(ids) == want


def test_surface_and_hourly_streams_resume(spark, scratch, data_dir):
    from fleetlens.plans.usage import surface_counts
    from fleetlens.sources.tables import read_table
    root = f"{data_dir}/odd"
    surfaces = read_table(spark, root, "surface_last_seen")
    installs = read_table(spark, root, "installs")
    folder = f"{scratch}/in"
    s_rows, i_rows = surfaces.collect(), installs.collect()
    half_s, half_i = len(s_rows) // 2, len(i_rows) // 2
    s_target = _export_in_parts(spark, folder, "surface_last_seen", s_rows[:half_s], surfaces.schema, 2)
    i_target = _export_in_parts(spark, folder, "installs", i_rows[:half_i], installs.schema, 2)
    s_paths = streams.StreamPaths(f"{scratch}/sck", f"{scratch}/sout")
    i_paths = streams.StreamPaths(f"{scratch}/ick", f"{scratch}/iout")
    streams.surface_counts_stream(spark, folder, s_paths, files_per_batch=1)
    streams.install_updates_hourly(spark, folder, i_paths, files_per_batch=1)
    spark.createDataFrame(s_rows[half_s:], surfaces.schema).write.mode("append").parquet(s_target)
    spark.createDataFrame(i_rows[half_i:], installs.schema).write.mode("append").parquet(i_target)
    s_out = streams.surface_counts_stream(spark, folder, s_paths, files_per_batch=1)
    i_out = streams.install_updates_hourly(spark, folder, i_paths, files_per_batch=1)
    assert bag(s_out.collect()) == bag(surface_counts(surfaces).collect())
    hourly = (installs.filter(F.col("updated_at").isNotNull())
              .groupBy(F.date_trunc("hour", "updated_at").cast("timestamp_ntz").alias("window_start"),
                       F.col("os_platform").alias("platform"))
              .agg(F.count(F.lit(1)).alias("installs")))
    assert bag(i_out.collect()) == bag(hourly.collect())


TABLE = "k bigint, day date, n bigint"


def test_replayed_and_interrupted_batches_leave_one_row_per_key(spark, scratch):
    first, second = dt.date(2026, 2, 1), dt.date(2026, 2, 2)

    def rows(*values):
        return spark.createDataFrame(list(values), TABLE)

    for part in ("day", None):
        table = LiveTable(f"{scratch}/{part}", TABLE, ("k", "day"), "n", part, buckets=2)
        assert table.current(spark).count() == 0
        table.merge(rows((1, first, 1), (2, first, 5), (None, second, None)), 0)
        table.merge(rows((1, first, 3), (2, first, 4)), 1)
        for _ in range(2):  # the last batch is repeated, as after a stop before its progress was stored
            table.merge(rows((1, first, 4), (3, second, 1)), 2)
        table.merge(rows(), 3)
        expected = {(1, first, 4), (2, first, 5), (3, second, 1), (None, second, None)}
        assert bag(table.current(spark).collect()) == bag(expected)
        # a batch that stopped before its list of folders was written does not show
        rows((9, first, 9)).withColumn("bucket", F.lit(0)).withColumn("batch_id", F.lit(4)).write.mode("append").partitionBy(
            part or "bucket", "batch_id").parquet(table.path)
        assert bag(table.current(spark).collect()) == bag(expected)


def test_day_of_a_stored_stream_holds_one_count_per_module(spark, scratch):
    known = spark.createDataFrame([(1, "m1", "CONNECTION", "")],
                                  "id bigint, module_name string, module_type string, module_version string")
    day = dt.datetime(2026, 2, 1)
    _export_in_parts(spark, f"{scratch}/in", "module_last_seen", [(1, k, day) for k in range(6)], SCHEMA, 3)
    paths = streams.StreamPaths(f"{scratch}/ck", f"{scratch}/out")
    streams.module_daily_users(spark, f"{scratch}/in", known, paths, files_per_batch=1)
    newest = sorted(os.listdir(f"{scratch}/out/day=2026-02-01"))[-1]
    assert [(r.module, r.users) for r in spark.read.parquet(f"{scratch}/out/day=2026-02-01/{newest}").collect()] == [("m1", 6)]


def test_distinct_counts_store_each_value_once_and_survive_replays(spark, scratch):
    first, second = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
    batches = [[(first, 1, 10), (first, 1, 10), (first, 1, None), (second, 2, 10)],
               [(first, 1, 10), (first, 1, 11), (first, 1, None), (first, None, 10)],
               [], [(second, 2, 10), (second, 2, 12), (first, None, 10)]]
    for part in ("day", None):
        counts = DistinctCounts(LiveTable(f"{scratch}/{part}", TABLE, ("day", "k"), "n", part, buckets=2), "user")
        for number, rows in enumerate(batches):
            for _ in range(2):  # each batch is repeated, as after a stop before its progress was stored
                counts.merge(spark.createDataFrame(rows, "day date, k bigint, user bigint"), number)
        assert bag(counts.table.current(spark).select("day", "k", "n").collect()) == bag(
            {(first, 1, 3), (first, None, 1), (second, 2, 2)})
        seen = spark.read.parquet(f"{scratch}/{part}/_seen")
        assert seen.count() == seen.select("day", "k", "user").distinct().count() == 6


def test_distinct_counts_of_streams_need_no_state_store(spark, scratch):
    known = spark.createDataFrame([(1, "m1", "CONNECTION", "")],
                                  "id bigint, module_name string, module_type string, module_version string")
    _export_in_parts(spark, f"{scratch}/in", "module_last_seen", ROWS, SCHEMA, 2)
    _export_in_parts(spark, f"{scratch}/in", "surface_last_seen", [(1, "s", dt.datetime(2026, 2, 1))],
                     "id bigint, surface_description string, last_seen timestamp_ntz", 1)
    streams.module_daily_users(spark, f"{scratch}/in", known, streams.StreamPaths(f"{scratch}/mck", f"{scratch}/m"))
    streams.surface_counts_stream(spark, f"{scratch}/in", streams.StreamPaths(f"{scratch}/sck", f"{scratch}/s"))
    for checkpoint in ("mck", "sck"):
        assert os.path.isdir(f"{scratch}/{checkpoint}/commits") and not os.path.exists(f"{scratch}/{checkpoint}/state")
