"""Readers: declared schemas are enforced; forge JSON exports flatten to the tables."""

from __future__ import annotations

import json

import pytest

from fleetlens.plans.triage import merge_plan
from fleetlens.sources.forge import read_search_export
from fleetlens.sources.tables import SchemaMismatch, read_table


def test_schema_mismatch_fails(spark, scratch):
    spark.createDataFrame([(1, "x")], "install_id string, app_name string") \
        .write.parquet(f"{scratch}/installs.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "installs")


def test_search_export(spark, scratch):
    # Search results made up for the test: a safe bump, an issue and a human request.
    items = [
        {"id": 1, "number": 5, "title": "Bump a from 1.0.0 to 1.0.1", "state": "open",
         "repository_url": "https://api.forge.example/repos/cuebox-hq/cuebox-module-x",
         "html_url": "https://forge.example/cuebox-hq/cuebox-module-x/pull/5",
         "user": {"login": "dependabot[bot]"}, "pull_request": {"url": "u"},
         "created_at": "2026-02-01T10:00:00Z", "updated_at": "2026-02-02T10:00:00Z",
         "owner": "cuebox-hq", "repo_archived": False},
        {"id": 2, "number": 6, "title": "Bump b from 1.0.0 to 1.0.1", "state": "open",
         "repository_url": "https://api.forge.example/repos/cuebox-hq/cuebox-module-x",
         "html_url": "https://forge.example/cuebox-hq/cuebox-module-x/issues/6",
         "user": {"login": "dependabot[bot]"}, "created_at": "2026-02-01T10:00:00Z",
         "updated_at": "2026-02-02T10:00:00Z", "owner": "cuebox-hq", "repo_archived": False},
    ]
    path = f"{scratch}/search.jsonl"
    with open(path, "w") as fh:
        fh.write("\n".join(json.dumps(i) for i in items) + "\n")
    prs = read_search_export(spark, path)
    rows = {r.pr_id: r for r in prs.collect()}
    assert rows[1].is_pr and not rows[2].is_pr and rows[1].user_login == "dependabot[bot]"
    assert str(rows[1].updated_at) == "2026-02-02 10:00:00"
    assert [r.pr_id for r in merge_plan(prs).collect()] == [1]


def test_file_export(spark, scratch):
    import base64
    from fleetlens.plans.drift import load_repo_snapshot
    from fleetlens.sources.forge import read_file_export
    # Contents-API answers made up for the test: one body, one without a body.
    items = [{"repo_id": 1, "repo": "cuebox-module-x", "path": "README.md", "sha": "abc", "size": 2,
              "encoding": "base64", "content": base64.b64encode(b"hi").decode() + "\n"},
             {"repo_id": 1, "repo": "cuebox-module-x", "path": "big.bin", "sha": "def", "size": 9,
              "encoding": "none", "content": None}]
    path = f"{scratch}/files.jsonl"
    with open(path, "w") as fh:
        fh.write("\n".join(json.dumps(i) for i in items) + "\n")
    table = {r.path: (r.content, r.status) for r in load_repo_snapshot(read_file_export(spark, path)).collect()}
    assert table == {"README.md": ("hi", "ok"), "big.bin": (None, "missing_body")}


def test_repository_listing_keeps_broken_lines(spark, scratch):
    import datetime as dt

    from fleetlens.plans.drift import load_repo_listing

    good = '{"id": 1, "name": "a", "owner": {"login": "o", "x": 1}, "archived": false, "default_branch": "main", "pushed_at": "2026-01-02T03:04:05Z", "new": []}'
    later = good.replace("2026-01-02", "2026-01-03").replace("false", "true")
    broken = {good[:-1]: "not one complete JSON object", good + " x": "not one complete JSON object",
              good + good: "not one complete JSON object", "[]": "not one complete JSON object", "": "not one complete JSON object",
              '{"name": "b"}': "no id", '{"id": 3, "name": null}': "no name", '{"id": "x", "name": "c"}': "a field of another type",
              '{"id": 4, "name": "d", "pushed_at": "soon"}': "a field of another type"}
    spark.createDataFrame([(x,) for x in [good, later, good, '{"id": 2, "name": "é "}', *broken, *broken]], "line string") \
        .write.text(f"{scratch}/listing")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        loaded = load_repo_listing(spark, f"{scratch}/listing", f"{scratch}/out")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {tuple(r) for r in loaded.collect()} == {
        (1, "a", "o", True, "main", dt.datetime(2026, 1, 3, 3, 4, 5)), (2, "é ", None, None, None, None)}
    assert loaded.count() == 2
    assert {r.line: r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()} == broken
