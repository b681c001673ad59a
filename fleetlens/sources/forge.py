"""Reading raw forge exports (JSON Lines) into the flat tables the jobs use.

A search export holds one issue or pull request per line, with the author
nested (``user.login``) and pull requests marked by a ``pull_request`` object.
A file export holds the contents API answer: path, sha, size, encoding and the
base64 body.  Both are read with declared schemas and flattened with column
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.files import json_object
from fleetlens.sources.tables import SCHEMAS

SEARCH_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("repository_url", T.StringType()),
    T.StructField("html_url", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("login", T.StringType())])),
    T.StructField("pull_request", T.StructType([T.StructField("url", T.StringType())])),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
])

ITEM_CONTEXT = T.StructType([
    T.StructField("owner", T.StringType()),
    T.StructField("repo_archived", T.BooleanType()),
])

FILE_ITEM = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("repo", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("sha", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("content", T.StringType()),
])

#: An entry of the forge's repository listing; fields that are not named here are ignored.
REPO_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("owner", T.StructType([T.StructField("login", T.StringType())])),
    T.StructField("archived", T.BooleanType()),
    T.StructField("default_branch", T.StringType()),
    T.StructField("pushed_at", T.StringType()),
])


def _timestamp(c: str) -> F.Column:
    """ISO-8601 text such as ``2026-02-01T10:00:00Z`` as TIMESTAMP_NTZ (UTC wall clock)."""
    return F.to_timestamp_ntz(F.regexp_replace(F.col(c), "Z$", ""))


def read_search_export(spark: SparkSession, path: str) -> DataFrame:
    """Search results (JSON Lines with ``owner`` and ``repo_archived`` added) as ``pull_requests``."""
    schema = T.StructType(SEARCH_ITEM.fields + ITEM_CONTEXT.fields)
    raw = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    flat = raw.select(
        F.col("id").alias("pr_id"), "number", "title", "repository_url", "html_url",
        F.col("user.login").alias("user_login"), "state", "owner",
        F.col("pull_request").isNotNull().alias("is_pr"),
        F.coalesce("repo_archived", F.lit(False)).alias("repo_archived"),
        _timestamp("created_at").alias("created_at"), _timestamp("updated_at").alias("updated_at"))
    return flat.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["pull_requests"].fields])


def read_file_export(spark: SparkSession, path: str) -> DataFrame:
    """Contents-API answers (JSON Lines) as ``repo_files``; base64 bodies stay encoded."""
    raw = spark.read.schema(FILE_ITEM).option("mode", "FAILFAST").json(path)
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["repo_files"].fields])


def read_repo_listing(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a repository listing (JSON Lines) with the columns of ``repos``.

    ``line`` is the raw text and ``reason`` says why it can't be used, or is
    null: a line is one JSON object with an id and a name, whose fields have
    the declared types.
    """
    broken = "_broken"
    schema = T.StructType([*REPO_ITEM.fields, T.StructField(broken, T.StringType())])
    item = F.from_json("line", schema, {"columnNameOfCorruptRecord": broken})
    pushed = F.regexp_replace("item.pushed_at", "Z$", "").try_cast("timestamp_ntz")  # wall-clock time in UTC
    reason = (F.when(json_object("line").isNull(), F.lit("not one complete JSON object"))
              .when(F.col(f"item.{broken}").isNotNull()
                    | (F.col("item.pushed_at").isNotNull() & F.col("pushed_at").isNull()),
                    F.lit("a field of another type"))
              .when(F.col("item.id").isNull(), F.lit("no id"))
              .when(F.col("item.name").isNull(), F.lit("no name")))
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return lines.withColumn("item", item).withColumn("pushed_at", pushed).select(
        F.col("item.id").alias("repo_id"), "item.name", F.col("item.owner.login").alias("owner"), "item.archived",
        "item.default_branch", "pushed_at", "line", reason.alias("reason"))
