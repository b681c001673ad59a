"""Module analytics over sightings: usage by platform and app version,
released-version adoption, per-user module counts, activity days, rankings,
approximate usage, co-usage pairs and co-adoption clusters.

Sightings are joined to the catalog (a fixed table, broadcast by Spark's size
check) right after the scan.  Distinct counts group by (key, user) first, which
spreads a module holding a tenth of all rows over every task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.periods import DEFAULT_AS_OF, PERIODS, cutoff
from fleetlens.operators.cooccurrence import cooccurrence_counts
from fleetlens.operators.graph import connected_components
from fleetlens.operators.periods import unpivot_periods
from fleetlens.plans.usage import (build_versions, module_catalog, module_sightings,
                                   module_usage)
from fleetlens.session import work_dir
from fleetlens.sources.tables import read_table

# log2 of the HLL sketch size (DataSketches): 2^14 slots, about 0.8% standard error.
SKETCH_LG_K = 14


def recent_sightings(known_modules: DataFrame, module_last_seen: DataFrame,
                     as_of: str | dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Counted-module sightings of the last ``days`` days: (module, user_id, last_seen)."""
    rows = module_last_seen.filter(F.col("last_seen") >= cutoff(as_of, days))
    return module_sightings(known_modules, rows)


def module_usage_by_platform(known_modules: DataFrame, module_last_seen: DataFrame,
                             installs: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct installations per module and raw platform over 30 days."""
    users = (recent_sightings(known_modules, module_last_seen, as_of)
             .select("module", "user_id").distinct())
    platforms = installs.select(F.col("install_id").alias("user_id"),
                                F.col("os_platform").alias("platform"))
    return (users.join(platforms, "user_id", "inner")
            .groupBy("module", "platform").agg(F.count(F.lit(1)).alias("users")))


def module_usage_by_app_version(known_modules: DataFrame, module_last_seen: DataFrame,
                                installs: DataFrame, aliases: DataFrame,
                                as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct installations per module and normalised app version over 30 days.

    Each installation has exactly one build, so distinct users are counted per
    (module, raw build) first, and those counts add up exactly per version.
    The regexes then run once per distinct build of that small result.
    """
    users = (recent_sightings(known_modules, module_last_seen, as_of)
             .select("module", "user_id").distinct())
    builds = installs.select(F.col("install_id").alias("user_id"), "app_build")
    per_build = (users.join(builds, "user_id", "inner")
                 .groupBy("module", "app_build").agg(F.count(F.lit(1)).alias("n")))
    labels = build_versions(per_build.select("app_build").distinct(), aliases) \
        .select(F.col("app_build").alias("_build"), "version")
    versions = per_build.join(labels, per_build["app_build"].eqNullSafe(labels["_build"]), "inner")
    return versions.groupBy("module", "version").agg(F.sum("n").cast("bigint").alias("users"))


def module_version_adoption(known_modules: DataFrame, module_last_seen: DataFrame,
                            as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct installations per catalog (name, type, version) over 30 days, all builds."""
    rows = module_last_seen.filter(F.col("last_seen") >= cutoff(as_of, 30))
    catalog = known_modules.select(F.col("id").alias("module_id"), "module_name", "module_type",
                                   "module_version")
    return (rows.join(catalog, "module_id", "inner")
            .groupBy("module_name", "module_type", "module_version")
            .agg(F.count_distinct("user_id").alias("users")))


def modules_per_user_histogram(known_modules: DataFrame, module_last_seen: DataFrame,
                               as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How many installations used 1, 2, ... distinct modules over 30 days."""
    pairs = recent_sightings(known_modules, module_last_seen, as_of).select("module", "user_id").distinct()
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("modules"))
    return per_user.groupBy("modules").agg(F.count(F.lit(1)).alias("users"))


def user_last_activity_by_day(module_last_seen: DataFrame) -> DataFrame:
    """Installations per calendar day of their latest sighting (any module id)."""
    latest = (module_last_seen.groupBy("user_id").agg(F.max("last_seen").alias("last_active"))
              .filter(F.col("last_active").isNotNull()))
    return latest.groupBy(F.to_date("last_active").alias("day")).agg(F.count(F.lit(1)).alias("users"))


def module_rank_by_users(known_modules: DataFrame, module_last_seen: DataFrame,
                         as_of: str | dt.date = DEFAULT_AS_OF, k: int = 50) -> DataFrame:
    """Modules ranked by distinct installations within each period; ties share a rank.

    The window runs over the report (three rows per catalog name), partitioned
    by period.
    """
    usage = module_usage(known_modules, module_last_seen, as_of)
    rank = F.rank().over(Window.partitionBy("type").orderBy(F.col("user_count").desc()))
    return (usage.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
            .select("type", "module", "user_count", "rank"))


def _distinct_estimate(value: F.Column) -> F.Column:
    """Approximate distinct count of ``value`` through a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_LG_K))


def approx_module_usage(known_modules: DataFrame, module_last_seen: DataFrame,
                        as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The module report with HLL sketch distinct counts (zero stays exactly zero).

    No (module, user) shuffle: each task builds one compact binary sketch per
    module and period, and sketches are unioned after the shuffle, so a
    module holding a tenth of all rows costs one sketch per task.  Small
    counts are exact (the sketch keeps a list until it fills).
    """
    sightings = module_sightings(known_modules, module_last_seen).filter(
        F.col("last_seen") >= cutoff(as_of, 30))
    aggs = [_distinct_estimate(F.when(F.col("last_seen") >= cutoff(as_of, d), F.col("user_id")))
            .alias(f"n_{label}") for label, d in PERIODS]
    wide = sightings.groupBy("module").agg(*aggs)
    catalog = module_catalog(known_modules).select("module")
    filled = catalog.join(wide, "module", "left").fillna(0, subset=[f"n_{l}" for l, _ in PERIODS])
    return unpivot_periods(filled, ["module"], "user_count", keep_zero=True)


def approx_surface_totals(surface_last_seen: DataFrame) -> DataFrame:
    """All-time distinct pair ids per full description, by HLL sketch."""
    totals = surface_last_seen.groupBy("surface_description").agg(
        _distinct_estimate(F.col("id")).alias("count"))
    return totals.select(F.substring("surface_description", 1, 128).alias("description"),
                         F.col("count").cast("bigint").alias("count"))


# ---------------------------------------------------------------- co-usage


def co_usage_pairs(known_modules: DataFrame, module_last_seen: DataFrame,
                   as_of: str | dt.date = DEFAULT_AS_OF, min_shared: int = 20) -> DataFrame:
    """Module pairs sharing at least ``min_shared`` installations over 30 days, with Jaccard.

    Pairs are never enumerated per user.  Catalog names get dense indexes (the
    catalog is a fixed table); each user's set of indexes is gathered (at most
    one entry per catalog name); then each partition folds its users into a
    co-occurrence matrix with numpy and only matrix cells are shuffled.
    """
    names = module_catalog(known_modules).select("module")
    # Catalog-sized, used three times: numbered once and checkpointed.
    work_dir(known_modules.sparkSession)
    index = names.select("module", (F.row_number().over(Window.orderBy("module")) - 1)
                         .cast("int").alias("idx")).checkpoint()
    size = index.count()
    if size == 0:
        return names.select(F.col("module").alias("module_a"), F.col("module").alias("module_b"),
                            F.lit(0).cast("bigint").alias("shared_users"),
                            F.lit(0.0).alias("jaccard")).limit(0)
    pairs = (recent_sightings(known_modules, module_last_seen, as_of)
             .select("module", "user_id").distinct())
    indexed = pairs.join(index, "module", "inner")
    per_user = indexed.groupBy("user_id").agg(F.array_sort(F.collect_list("idx")).alias("modules"))
    cells = cooccurrence_counts(per_user.select("modules"), "modules", size)
    # The diagonal is each module's user count, so no second pass is needed.
    counts = cells.filter(F.col("a") == F.col("b")).select(F.col("a").alias("idx"), F.col("shared").alias("n"))
    shared = (cells.filter((F.col("a") < F.col("b")) & (F.col("shared") >= min_shared))
              .withColumnRenamed("shared", "shared_users"))
    named = index.join(counts, "idx", "left").select("idx", "module", F.coalesce("n", F.lit(0)).alias("n"))
    left = named.select(F.col("idx").alias("a"), F.col("module").alias("module_a"), F.col("n").alias("na"))
    right = named.select(F.col("idx").alias("b"), F.col("module").alias("module_b"), F.col("n").alias("nb"))
    out = shared.join(left, "a").join(right, "b")
    union = F.col("na") + F.col("nb") - F.col("shared_users")
    return out.select("module_a", "module_b", F.col("shared_users").cast("bigint"),
                      (F.col("shared_users") / union).alias("jaccard"))


def module_coadoption_clusters(known_modules: DataFrame, module_last_seen: DataFrame,
                               as_of: str | dt.date = DEFAULT_AS_OF, min_shared: int = 50) -> DataFrame:
    """Connected components of modules linked by at least ``min_shared`` shared installations."""
    nodes = module_catalog(known_modules).select(F.col("module").alias("node"))
    edges = co_usage_pairs(known_modules, module_last_seen, as_of, min_shared).select(
        F.col("module_a").alias("src"), F.col("module_b").alias("dst"))
    labels = connected_components(nodes, edges)
    size = F.count(F.lit(1)).over(Window.partitionBy("label"))
    return labels.select(F.col("node").alias("module"), F.col("label").alias("component"),
                         size.alias("component_size"))


# ---------------------------------------------------------------- jobs over exports


def _modules(spark: SparkSession, root: str):
    return read_table(spark, root, "known_modules"), read_table(spark, root, "module_last_seen")


def module_usage_by_platform_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return module_usage_by_platform(*_modules(spark, root), read_table(spark, root, "installs"), as_of=as_of)


def module_usage_by_app_version_job(spark: SparkSession, root: str,
                                    as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return module_usage_by_app_version(*_modules(spark, root), read_table(spark, root, "installs"),
                                       read_table(spark, root, "build_aliases"), as_of=as_of)


def module_version_adoption_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return module_version_adoption(*_modules(spark, root), as_of=as_of)


def modules_per_user_histogram_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return modules_per_user_histogram(*_modules(spark, root), as_of=as_of)


def user_last_activity_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return user_last_activity_by_day(read_table(spark, root, "module_last_seen"))


def module_rank_by_users_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return module_rank_by_users(*_modules(spark, root), as_of=as_of)


def approx_module_usage_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return approx_module_usage(*_modules(spark, root), as_of=as_of)


def approx_surface_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_surface_totals(read_table(spark, root, "surface_last_seen"))


def module_co_usage_pairs_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return co_usage_pairs(*_modules(spark, root), as_of=as_of)


def module_coadoption_clusters_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return module_coadoption_clusters(*_modules(spark, root), as_of=as_of)
