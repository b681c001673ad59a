"""What the logs tell that the latest state can't: repaired usage history, retention
of new installations, and how installations move between release versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.periods import DEFAULT_AS_OF, as_date
from fleetlens.plans.usage import DEFAULT_APP, build_versions
from fleetlens.session import fresh_folder
from fleetlens.sources.tables import read_table

#: Length of a retention period, and the first registration week that the report log covers whole.
PERIOD_DAYS = 28
FIRST_WEEK = "2025-09-08"


def days_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(86_400_000_000.0)


def mark_latest_runs(history: DataFrame) -> DataFrame:
    """The stored history with ``day`` and ``kept``: whether a row is of its day's latest run of its type."""
    dated = history.withColumn("day", F.to_date("ts"))
    latest = dated.groupBy("type", "day").agg(F.max("ts").alias("_latest"))
    return (dated.join(latest, ["type", "day"]).withColumn("kept", F.col("ts") == F.col("_latest"))
            .select(*history.columns, "day", "kept"))


def usage_history_repair(history: DataFrame) -> DataFrame:
    """One row per type and calendar day: how many runs were stored, and what a repair keeps and removes."""
    first, last = history.agg(F.to_date(F.min("ts")), F.to_date(F.max("ts"))).first()
    per_run = history.groupBy("type", "ts").agg(F.count("*").alias("n"))
    per_day = per_run.groupBy("type", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("runs"), F.max_by("n", "ts").alias("rows_kept"), F.sum("n").alias("n"))
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    calendar = per_day.select("type").distinct().select("type", F.explode(days).alias("day"))
    zero = F.lit(0).cast("bigint")
    runs = F.coalesce("runs", zero)
    return calendar.join(per_day, ["type", "day"], "left").select(
        "day", "type", runs.alias("runs"), F.coalesce("rows_kept", zero).alias("rows_kept"),
        F.coalesce(F.col("n") - F.col("rows_kept"), zero).alias("rows_removed"),
        F.when(runs == 0, "missing").when(runs > 1, "repeated").otherwise("ok").alias("status"))


def install_retention_cohorts(installs: DataFrame, reports: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                              first_week: str | dt.date = FIRST_WEEK, app: str = DEFAULT_APP) -> DataFrame:
    """Share of each registration week's installations that report in each later four-week period.

    Only installations in the report log count, and only periods that are over for the whole week.
    """
    end = F.lit(as_date(as_of))
    new = installs.filter((F.col("app_name") == app)
                          & (F.col("created_at") >= F.lit(as_date(first_week)).cast("timestamp_ntz")))
    period = F.floor(days_between(F.col("created_at"), F.col("reported_at")) / PERIOD_DAYS).cast("int")
    members = (new.select("install_id", "created_at").join(reports.select("install_id", "reported_at"), "install_id")
               .groupBy("install_id", F.to_date(F.date_trunc("week", "created_at")).alias("cohort_week"))
               .agg(F.min("reported_at").alias("first_report"),
                    F.collect_set(F.when(period >= 0, period)).alias("periods"))
               .filter(F.col("first_report") < end.cast("timestamp_ntz")))
    # period -1 counts every member
    counts = (members.select("cohort_week", F.explode(F.concat(F.array(F.lit(-1)), "periods")).alias("period"))
              .groupBy("cohort_week", "period").agg(F.count("*").alias("n"))
              .groupBy("cohort_week").agg(F.map_from_entries(F.collect_list(F.struct("period", "n"))).alias("n")))
    over = F.floor((F.datediff(end, "cohort_week") - 7) / PERIOD_DAYS).cast("int")
    rows = (counts.filter(over >= 1)
            .select("cohort_week", "n", F.explode(F.sequence(F.lit(0), over - 1)).alias("period"))
            .select("cohort_week", "period", F.try_element_at("n", F.lit(-1)).alias("installs"),
                    F.coalesce(F.try_element_at("n", F.col("period")), F.lit(0)).cast("bigint").alias("retained")))
    return rows.withColumn("retention", F.col("retained") / F.col("installs"))


def version_upgrade_paths(reports: DataFrame, aliases: DataFrame, app: str = DEFAULT_APP) -> DataFrame:
    """Which release version follows which on the same installation, how often, and after how many days."""
    rows = reports.filter(F.col("app_name") == app).select("install_id", "reported_at", "app_build")
    versions = build_versions(rows.select("app_build").distinct(), aliases).select(
        F.col("app_build").alias("_build"), "version")
    rows = rows.join(versions, rows["app_build"].eqNullSafe(versions["_build"]), "left")
    by_time = Window.partitionBy("install_id").orderBy("reported_at", "app_build")
    before = F.lag(F.struct("version")).over(by_time)
    stays = (rows.withColumn("_before", before)
             .filter(F.col("_before").isNull() | ~F.col("_before.version").eqNullSafe(F.col("version"))))
    moves = stays.select("install_id", F.col("_before.version").alias("from_version"),
                         F.col("version").alias("to_version"), F.col("_before").isNotNull().alias("moved"),
                         days_between(F.lag("reported_at").over(by_time), F.col("reported_at")).alias("days"))
    return moves.filter("moved").groupBy("from_version", "to_version").agg(
        F.count("*").alias("moves"), F.count_distinct("install_id").alias("installs"),
        F.avg("days").alias("mean_days_before"))


# ---------------------------------------------------------------- jobs over exports


def usage_history_repair_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the cleaned history and the removed rows under ``out`` (default: a new run folder); report per day."""
    history = read_table(spark, root, "module_usage_history")
    out = out or fresh_folder(spark, "usage_history")
    marked = mark_latest_runs(history)
    marked.filter("kept").select(history.columns).write.mode("errorifexists").parquet(f"{out}/history")
    marked.filter("NOT kept").select(history.columns).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return usage_history_repair(history)


def install_retention_cohorts_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF,
                                  app: str = DEFAULT_APP) -> DataFrame:
    return install_retention_cohorts(read_table(spark, root, "installs"), read_table(spark, root, "install_reports"),
                                     as_of, app=app)


def version_upgrade_paths_job(spark: SparkSession, root: str, app: str = DEFAULT_APP) -> DataFrame:
    return version_upgrade_paths(read_table(spark, root, "install_reports"), read_table(spark, root, "build_aliases"),
                                 app)
