"""Build, release and period rules on hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions.periods import active_since
from fleetlens.plans.usage import build_versions, users_by_os_release, users_by_platform

# Build strings and the version each must give (made up for the test).
BUILDS = [
    ("2.1.0-47823d0-2493", "2.1.0-stable", "alias"),
    ("3.4.1+7323-stable-abc", "3.4.1-stable", "stable"),
    ("3.0.0-rc2+6000-stable-abc", "3.0.0-rc2", "stable"),
    ("3.5.0+7600-beta-abc", "3.5.0", "prefix"),
    ("7.0.0+1-stable-abc", "7.0.0", "prefix"),
    ("2.4.9+1-stable-abc", "2.4.9", "prefix"),
    ("4.1.2+10+20-stable-x-stable-y", "4.1.2+10-stable", "stable"),
    ("4.0.0+1-STABLE-abc", "4.0.0", "prefix"),
    ("1x2y3", "1x2y3", "prefix"),
    ("12345", "12345", "prefix"),
    ("1234", "other", "other"),
    ("v3.1.0", "other", "other"),
    (" 3.1.0", "other", "other"),
    ("３.1.0", "other", "other"),
    ("", "other", "other"),
    (None, "other", "other"),
]


def test_build_versions(spark):
    builds = spark.createDataFrame([(b,) for b, _, _ in BUILDS], "app_build string")
    aliases = spark.createDataFrame([("2.1.0-47823d0-2493", "2.1.0-stable")],
                                    "app_build string, version string")
    got = {r.app_build: (r.version, r.rule) for r in build_versions(builds, aliases).collect()}
    assert got == {b: (v, rule) for b, v, rule in BUILDS}


def test_period_edges(spark):
    # Times around the cutoffs for as_of 2024-01-31 (made up for the test).
    cases = [
        (dt.datetime(2024, 2, 5), (True, True, True)),
        (dt.datetime(2024, 1, 30), (True, True, True)),
        (dt.datetime(2024, 1, 29, 23, 59, 59), (False, True, True)),
        (dt.datetime(2024, 1, 24), (False, True, True)),
        (dt.datetime(2024, 1, 23, 23, 59, 59), (False, False, True)),
        (dt.datetime(2024, 1, 1), (False, False, True)),
        (dt.datetime(2023, 12, 31, 23, 59, 59), (False, False, False)),
        (None, (False, False, False)),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "ts timestamp_ntz")
    flags = df.select(*[F.coalesce(active_since("ts", "2024-01-31", d), F.lit(False)) for d in (1, 7, 30)])
    assert [tuple(r) for r in flags.collect()] == [f for _, f in cases]


def test_install_reports_agree(spark, data_dir):
    from fleetlens.plans.usage import active_installs_by_period, users_by_version
    from fleetlens.sources.tables import read_table
    root = f"{data_dir}/odd"
    installs = read_table(spark, root, "installs")
    aliases = read_table(spark, root, "build_aliases")
    heads = {r.type: r.installs for r in active_installs_by_period(installs).collect()}
    assert heads["1day"] <= heads["7day"] <= heads["30day"]
    for report in (users_by_version(installs, aliases), users_by_platform(installs),
                   users_by_os_release(installs)):
        sums = {r.type: r.total for r in report.groupBy("type").agg(F.sum("user_count").alias("total")).collect()}
        assert sums == {k: v for k, v in heads.items() if v}


def test_module_report_invariants(spark, data_dir):
    from fleetlens.plans.usage import module_catalog, module_usage
    from fleetlens.sources.tables import read_table
    root = f"{data_dir}/odd"
    known, seen = read_table(spark, root, "known_modules"), read_table(spark, root, "module_last_seen")
    rows = module_usage(known, seen).collect()
    names = {r.module for r in module_catalog(known).collect()}
    by_module: dict = {}
    for r in rows:
        by_module.setdefault(r.module, {})[r.type] = r.user_count
    assert set(by_module) == names and len(rows) == 3 * len(names)
    for counts in by_module.values():
        assert counts["1day"] <= counts["7day"] <= counts["30day"]
