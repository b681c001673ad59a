"""Data-quality checks on the telemetry exports: dangling references, clock
skew, label collisions, catalog conflicts, and a validating loader that splits
each export into accepted and quarantined rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.periods import DEFAULT_AS_OF, cutoff
from fleetlens.plans.usage import DESCRIPTION_WIDTH, UNVERSIONED
from fleetlens.session import fresh_folder
from fleetlens.sources.tables import SCHEMAS, read_table

# Columns a report needs per telemetry table; a row missing any is quarantined.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "installs": ("install_id", "app_name"),
    "known_modules": ("id", "module_type"),
    "module_last_seen": ("module_id", "user_id", "last_seen"),
    "surface_last_seen": ("id", "last_seen"),
}

# The time column checked for clock skew per table.
TIME_COLUMNS: dict[str, str] = {
    "installs": "updated_at",
    "module_last_seen": "last_seen",
    "surface_last_seen": "last_seen",
}


def unknown_module_sightings(known_modules: DataFrame, module_last_seen: DataFrame) -> DataFrame:
    """Sightings of ids missing from the catalog, per id."""
    unknown = module_last_seen.join(known_modules.select(F.col("id").alias("module_id")),
                                    "module_id", "left_anti")
    return unknown.groupBy("module_id").agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_distinct("user_id").alias("users"),
                                            F.max("last_seen").alias("last_seen"))


def orphan_user_sightings(installs: DataFrame, module_last_seen: DataFrame) -> DataFrame:
    """Per module id: sightings by user ids matching no installation, and their share.

    Sightings are first folded to one row per (module_id, user_id) with its
    row count, so the join with installations sees at most one row per module
    for each user - a user holding a large share of all rows cannot skew it.
    """
    pairs = module_last_seen.groupBy("module_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    known_users = installs.select(F.col("install_id").alias("user_id"), F.lit(True).alias("_known"))
    tagged = pairs.join(known_users, "user_id", "left")
    orphan = F.col("_known").isNull()
    per_module = tagged.groupBy("module_id").agg(
        F.sum(F.when(orphan, F.col("n")).otherwise(F.lit(0))).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_users"),
        F.sum("n").alias("_rows"))
    return (per_module.filter(F.col("orphan_rows") > 0)
            .select("module_id", F.col("orphan_rows").cast("bigint"), "orphan_users",
                    (F.col("orphan_rows") / F.col("_rows")).alias("share")))


def future_dated_rows(tables: dict[str, DataFrame], as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per table: rows, null times, rows at or after the day after ``as_of``, latest time."""
    future = cutoff(as_of, -1)
    parts = []
    for name, column in TIME_COLUMNS.items():
        ts = F.col(column)
        parts.append(tables[name].agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(ts.isNull()).alias("null_times"),
            F.count_if(ts >= future).alias("future_rows"), F.max(ts).alias("max_time"))
            .select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def surface_label_collisions(surface_last_seen: DataFrame) -> DataFrame:
    """Stored labels shared by several distinct full descriptions.

    The list per label holds distinct descriptions sharing 128 leading code
    points, so its length is bounded by the report's own row.
    """
    names = (surface_last_seen.select("surface_description").filter(F.col("surface_description").isNotNull())
             .distinct()
             .withColumn("label", F.substring("surface_description", 1, DESCRIPTION_WIDTH)))
    grouped = names.groupBy("label").agg(F.count(F.lit(1)).alias("variants"),
                                         F.array_sort(F.collect_list("surface_description"))
                                         .alias("descriptions"))
    return grouped.filter(F.col("variants") >= 2)


def module_name_conflicts(known_modules: DataFrame) -> DataFrame:
    """Catalog names with several unversioned ids or several module types."""
    named = known_modules.filter(F.col("module_name").isNotNull())
    grouped = named.groupBy("module_name").agg(
        F.array_sort(F.collect_list(F.when(F.col("module_version") == F.lit(UNVERSIONED), F.col("id"))))
        .alias("unversioned_ids"),
        F.array_sort(F.collect_set("module_type")).alias("types"))
    return grouped.filter((F.size("unversioned_ids") > 1) | (F.size("types") > 1))


def validate_table(df: DataFrame, name: str) -> DataFrame:
    """Add ``reason``: null for accepted rows, else the first required column that is null."""
    reason = F.lit(None).cast("string")
    for column in reversed(REQUIRED_COLUMNS[name]):
        reason = F.when(F.col(column).isNull(), F.lit(f"null {column}")).otherwise(reason)
    return df.withColumn("reason", reason)


def load_summary(checked: DataFrame, name: str) -> DataFrame:
    """Counts of one validated table: read, accepted, quarantined, repeated accepted rows.

    Rows are grouped on every column once (partial aggregation folds copies
    before the shuffle); each group then contributes its size and, if
    accepted, one distinct row, so a single pass gives all four counts.
    """
    columns = [f.name for f in SCHEMAS[name].fields]
    groups = checked.groupBy(*columns, "reason").agg(F.count(F.lit(1)).alias("n"))
    accepted = F.col("reason").isNull()
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum(F.when(accepted, F.col("n"))), F.lit(0)).alias("rows_accepted"),
        F.coalesce(F.sum(F.when(~accepted, F.col("n"))), F.lit(0)).alias("rows_quarantined"),
        F.count_if(accepted).alias("_distinct"),
    ).select(F.lit(name).alias("table_name"), F.col("rows_read").cast("bigint"),
             F.col("rows_accepted").cast("bigint"), F.col("rows_quarantined").cast("bigint"),
             (F.col("rows_accepted") - F.col("_distinct")).cast("bigint").alias("rows_repeated"))


def load_telemetry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the four telemetry exports strictly, validate, and summarise per table.

    With ``out``, accepted rows are written as typed tables and quarantined
    rows, with their reason, to ``out/quarantine/<table>``.
    """
    summaries = []
    for name in REQUIRED_COLUMNS:
        checked = validate_table(read_table(spark, root, name), name)
        if out is not None:
            checked.filter(F.col("reason").isNull()).drop("reason") \
                .write.mode("errorifexists").parquet(f"{out}/accepted/{name}")
            checked.filter(F.col("reason").isNotNull()) \
                .write.mode("errorifexists").parquet(f"{out}/quarantine/{name}")
            checked = (spark.read.parquet(f"{out}/accepted/{name}").withColumn("reason", F.lit(None).cast("string"))
                       .unionByName(spark.read.parquet(f"{out}/quarantine/{name}")))
        summaries.append(load_summary(checked, name))
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


# ---------------------------------------------------------------- jobs over exports


def unknown_module_sightings_job(spark: SparkSession, root: str) -> DataFrame:
    return unknown_module_sightings(read_table(spark, root, "known_modules"),
                                    read_table(spark, root, "module_last_seen"))


def orphan_user_sightings_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_user_sightings(read_table(spark, root, "installs"),
                                 read_table(spark, root, "module_last_seen"))


def future_dated_rows_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return future_dated_rows({n: read_table(spark, root, n) for n in TIME_COLUMNS}, as_of=as_of)


def surface_label_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return surface_label_collisions(read_table(spark, root, "surface_last_seen"))


def module_name_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return module_name_conflicts(read_table(spark, root, "known_modules"))


def load_telemetry_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the exports, writing accepted and quarantined rows under ``out`` (default: a new run folder)."""
    return load_telemetry(spark, root, out or fresh_folder(spark, "telemetry_load"))
