"""Upgrade paths and history repair on hand-written rows."""

from __future__ import annotations

import datetime as dt

from fleetlens.plans import history

REPORTS = ("install_id bigint, reported_at timestamp_ntz, app_name string, app_build string, os_platform string, "
           "os_arch string, os_release string")


def test_upgrade_paths_count_moves_between_stays(spark):
    def report(install, day, build, app="cuebox"):
        return install, dt.datetime(2026, 1, day), app, build, "linux", "x64", "6.8.0"

    # Reports made up for the test: builds a and b are of one version.
    rows = [report(1, 1, "a"), report(1, 3, "b"), report(1, 5, "c"), report(1, 5, "c"), report(1, 9, "a"),
            report(1, 10, "c"), report(2, 2, "b"), report(2, 6, "c"), report(3, 1, "a"),
            report(4, 1, "a", "other"), report(4, 2, "c", "other")]
    aliases = spark.createDataFrame([("a", "1.0.0-stable"), ("b", "1.0.0-stable"), ("c", "2.0.0-stable")],
                                    "app_build string, version string")
    got = {(r.from_version, r.to_version): (r.moves, r.installs, round(r.mean_days_before, 9))
           for r in history.version_upgrade_paths(spark.createDataFrame(rows, REPORTS), aliases).collect()}
    # installation 1 leaves version 1 after 4 days and after 1 day, installation 2 after 4 days
    assert got == {("1.0.0-stable", "2.0.0-stable"): (3, 2, 3.0), ("2.0.0-stable", "1.0.0-stable"): (1, 1, 4.0)}


def test_repair_keeps_the_latest_run_and_names_missing_days(spark):
    def run(number, day, hour, users):
        return number, "1day", "m", users, dt.datetime(2026, 1, day, hour)

    # Stored runs made up for the test: one day was stored twice, one day has no run.
    rows = spark.createDataFrame([run(1, 1, 3, 5), run(2, 1, 4, 6), run(3, 3, 3, 7)],
                                 "id bigint, type string, module string, user_count bigint, ts timestamp_ntz")
    got = [tuple(r)[2:] for r in history.usage_history_repair(rows).orderBy("day").collect()]
    assert got == [(2, 1, 1, "repeated"), (0, 0, 0, "missing"), (1, 1, 0, "ok")]
    kept = history.mark_latest_runs(rows).filter("kept").select(rows.columns)
    assert sorted(r.id for r in kept.collect()) == [2, 3]
    assert history.mark_latest_runs(kept).filter("NOT kept").isEmpty()
