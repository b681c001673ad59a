"""The nightly job's stores: reruns replace their date, other dates stay, sinks check widths."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F


def test_quarantine_outputs(spark, data_dir, scratch):
    from fleetlens.plans.drift import load_repo_snapshot_job
    from fleetlens.plans.quality import load_telemetry
    summary = {r.table_name: r for r in load_telemetry(spark, f"{data_dir}/odd", f"{scratch}/load").collect()}
    for name, row in summary.items():
        assert row.rows_read == row.rows_accepted + row.rows_quarantined
        accepted = spark.read.parquet(f"{scratch}/load/accepted/{name}").count()
        quarantined = spark.read.parquet(f"{scratch}/load/quarantine/{name}")
        assert accepted == row.rows_accepted and quarantined.count() == row.rows_quarantined
        assert quarantined.filter(F.col("reason").isNull()).count() == 0
    files = load_repo_snapshot_job(spark, f"{data_dir}/odd", f"{scratch}/files")
    bad = spark.read.parquet(f"{scratch}/files/quarantine")
    assert bad.count() == files.filter(F.col("status") != "ok").count() > 0
