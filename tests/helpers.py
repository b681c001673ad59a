"""Comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["installs", "build_aliases", "known_modules", "module_last_seen", "surface_last_seen",
          "repos", "pull_requests", "repo_files", "file_templates", "install_reports", "module_usage_history"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()
