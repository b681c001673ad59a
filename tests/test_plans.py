"""Physical plans: filters reach the scan, one scan per report, no Python in the hot path."""

from __future__ import annotations

from fleetlens.plans import triage, usage
from fleetlens.sources.tables import read_table


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_cutoff_and_columns_pushed_to_scan(spark, data_dir):
    df = usage.users_by_platform(read_table(spark, f"{data_dir}/sf0.001", "installs"))
    plan = _plan(df)
    assert "EqualTo(app_name,cuebox)" in plan
    assert "GreaterThanOrEqual(updated_at,2026-01-30T00:00)" in plan
    assert "ReadSchema: struct<app_name:string,os_platform:string,os_arch:string,updated_at:timestamp_ntz>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_one_scan_per_report(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for df in (usage.users_by_version(read_table(spark, root, "installs"), read_table(spark, root, "build_aliases")),
               usage.users_by_os_release(read_table(spark, root, "installs")),
               usage.module_usage(read_table(spark, root, "known_modules"),
                                  read_table(spark, root, "module_last_seen"))):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("installs.parquet") <= 1
        assert plan.count("module_last_seen.parquet") <= 1


def test_page_is_top_k(spark, data_dir):
    df = triage.merge_plan(read_table(spark, f"{data_dir}/sf0.001", "pull_requests"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan
