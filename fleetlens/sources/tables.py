"""Declared schemas of the input tables and a strict reader.

Tables are read with a declared schema rather than an inferred one, so a column
renamed or retyped upstream fails the job at planning time instead of silently
producing nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "installs": T.StructType([
        T.StructField("install_id", T.LongType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("app_build", T.StringType()),
        T.StructField("os_platform", T.StringType()),
        T.StructField("os_arch", T.StringType()),
        T.StructField("os_release", T.StringType()),
        T.StructField("created_at", _TS),
        T.StructField("updated_at", _TS),
    ]),
    "build_aliases": T.StructType([
        T.StructField("app_build", T.StringType()),
        T.StructField("version", T.StringType()),
    ]),
    "known_modules": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("module_name", T.StringType()),
        T.StructField("module_type", T.StringType()),
        T.StructField("module_version", T.StringType()),
    ]),
    "module_last_seen": T.StructType([
        T.StructField("module_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("last_seen", _TS),
    ]),
    "surface_last_seen": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("surface_description", T.StringType()),
        T.StructField("last_seen", _TS),
    ]),
    "install_reports": T.StructType([
        T.StructField("install_id", T.LongType()),
        T.StructField("reported_at", _TS),
        T.StructField("app_name", T.StringType()),
        T.StructField("app_build", T.StringType()),
        T.StructField("os_platform", T.StringType()),
        T.StructField("os_arch", T.StringType()),
        T.StructField("os_release", T.StringType()),
    ]),
    "module_usage_history": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("module", T.StringType()),
        T.StructField("user_count", T.LongType()),
        T.StructField("ts", _TS),
    ]),
    "repos": T.StructType([
        T.StructField("repo_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("archived", T.BooleanType()),
        T.StructField("default_branch", T.StringType()),
        T.StructField("pushed_at", _TS),
    ]),
    "pull_requests": T.StructType([
        T.StructField("pr_id", T.LongType()),
        T.StructField("number", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("repository_url", T.StringType()),
        T.StructField("html_url", T.StringType()),
        T.StructField("user_login", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("is_pr", T.BooleanType()),
        T.StructField("repo_archived", T.BooleanType()),
        T.StructField("created_at", _TS),
        T.StructField("updated_at", _TS),
    ]),
    "repo_files": T.StructType([
        T.StructField("repo_id", T.LongType()),
        T.StructField("repo", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("sha", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("content", T.StringType()),
    ]),
    "file_templates": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("accepted", T.ArrayType(T.StringType())),
    ]),
}


class SchemaMismatch(ValueError):
    """Raised when a stored table's columns or types differ from the declaration."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet exports."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *, strict: bool = True) -> DataFrame:
    """Read export ``name`` from ``root`` with its declared schema.

    With ``strict`` the stored schema is compared to the declaration first (a
    footer read, no data scan), and any missing column or changed type raises
    :class:`SchemaMismatch`.  A stored table may change between
    two reads, so each read checks it.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Fail when ``stored`` lacks a declared column or holds it with another type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Read several exports at once."""
    return {n: read_table(spark, root, n) for n in names}
