"""The inactivity model learns a planted signal; the forecast recovers a planted trend."""

from __future__ import annotations

import datetime as dt

from fleetlens.plans import models


def test_inactivity_model_held_out(spark):
    # Installations made up for the test: freebsd installs stop reporting, others do not.
    installs, reports = [], []
    for i in range(4000):
        platform = ["linux", "win32", "darwin", "freebsd"][i % 4]
        state = ("4.1.0+1-stable-a", platform, "x64", "6.8.0")
        days = [dt.datetime(2026, 1, 20)] + [dt.datetime(2026, 2, 20)] * (platform != "freebsd")
        reports += [(i, day, "cuebox", *state) for day in days]
        installs.append((i, "cuebox", *state, dt.datetime(2025, 6, 1), days[-1]))
    states = "app_name string, app_build string, os_platform string, os_arch string, os_release string"
    scored = models.install_inactivity_model(
        spark.createDataFrame(installs, f"install_id bigint, {states}, created_at timestamp_ntz, updated_at timestamp_ntz"),
        spark.createDataFrame(reports, f"install_id bigint, reported_at timestamp_ntz, {states}"),
        spark.createDataFrame([], "app_build string, version string"))
    rows = scored.collect()
    assert len(rows) == 3000  # those that are still active
    assert rows[0].held_out_auc > 0.95 and abs(rows[0].silence_auc - 0.5) < 0.01
    assert max(r.p_inactive for r in rows) < 0.5


def test_forecast_has_every_catalog_module(spark):
    # Stored daily counts made up for the test: module a gains 2 users a day, b has no history.
    history = spark.createDataFrame(
        [(i, "1day", "a", 10 + 2 * i, dt.datetime(2026, 1, 1, 3) + dt.timedelta(days=i)) for i in range(59)],
        "id bigint, type string, module string, user_count bigint, ts timestamp_ntz")
    catalog = spark.createDataFrame([(1, "a", "CONNECTION", ""), (2, "b", "CONNECTION", "")],
                                    "id bigint, module_name string, module_type string, module_version string")
    rows = models.module_adoption_forecast(catalog, history, "2026-03-01", horizon=2).orderBy("module", "forecast_day")
    got = [(r.module, round(r.forecast_users, 6), r.trend_error and round(r.trend_error, 6), r.unchanged_error)
           for r in rows.collect()]
    assert got == [("a", 128.0, 0.0, 3.0), ("a", 130.0, 0.0, 3.0), ("b", 0.0, None, None), ("b", 0.0, None, None)]


def test_linear_forecast_recovers_line(spark):
    start = dt.date(2026, 2, 1)
    # A history that grows by 2 users a day (made up for the test).
    rows = [("m", start + dt.timedelta(days=i), 10 + 2 * i) for i in range(28)]
    history = spark.createDataFrame(rows, "module string, day date, users bigint")
    out = models.linear_forecast(history, "module", "day", "users", "2026-03-01", 28, 3).collect()
    assert [round(r.forecast_users, 6) for r in sorted(out, key=lambda r: r.forecast_day)] == [66.0, 68.0, 70.0]
