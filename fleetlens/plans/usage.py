"""The six usage reports and related installation reports over the telemetry exports.

Installation reports (by version, platform, OS release, application) count rows
of ``installs``; module and surface reports count distinct installations over
last-seen tables.  Each report is one scan of its fact table: the period tests
happen inside one aggregate (:mod:`fleetlens.operators.periods`).  Lookup
tables (``build_aliases``, the module catalog) are joined after the fact table
has been reduced, so their joins see one row per distinct key, and Spark's
size-checked broadcast picks the strategy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.periods import DEFAULT_AS_OF, PERIODS, cutoff
from fleetlens.functions.versions import (normalize_version, release_channel, release_group,
                                         version_rule)
from fleetlens.operators.periods import (distinct_period_counts, period_counts,
                                         sum_period_counts, unpivot_periods)
from fleetlens.sources.tables import read_table

DEFAULT_APP = "cuebox"

# Module catalog filter: unversioned connection modules.
CONNECTION_TYPE = "CONNECTION"
UNVERSIONED = ""

# Stored description labels are cut to this many code points, after grouping.
DESCRIPTION_WIDTH = 128


# ---------------------------------------------------------------- installs


def app_installs(installs: DataFrame, app: str = DEFAULT_APP) -> DataFrame:
    """Rows of one application, compared exactly (case and spaces matter)."""
    return installs.filter(F.col("app_name") == F.lit(app))


def install_period_cube(installs: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                        app: str = DEFAULT_APP) -> DataFrame:
    """Active rows per (build, platform, arch, release) and period, wide.

    When the version, platform and release reports run together (the nightly
    snapshot), one scan serves all three: each re-sums this aggregate to its
    own keys.  Run alone, each report aggregates only its own keys.
    """
    return period_counts(app_installs(installs, app), "updated_at",
                         ["app_build", "os_platform", "os_arch", "os_release"], as_of)


def users_by_platform(installs: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                      app: str = DEFAULT_APP, cube: DataFrame | None = None) -> DataFrame:
    """Active installations per period, platform and architecture (raw values)."""
    cube = cube if cube is not None else period_counts(
        app_installs(installs, app), "updated_at", ["os_platform", "os_arch"], as_of)
    wide = sum_period_counts(cube.withColumnRenamed("os_platform", "platform")
                             .withColumnRenamed("os_arch", "arch"), ["platform", "arch"])
    return unpivot_periods(wide, ["platform", "arch"], "user_count")


def users_by_os_release(installs: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                        app: str = DEFAULT_APP, cube: DataFrame | None = None) -> DataFrame:
    """Active installations per period, platform and release group.

    The release group is derived once per distinct (platform, release), after
    the first aggregation, and the two label columns are kept apart, so a
    release holding ``:`` is reported whole.
    """
    cube = cube if cube is not None else period_counts(
        app_installs(installs, app), "updated_at", ["os_platform", "os_release"], as_of)
    releases = sum_period_counts(cube, ["os_platform", "os_release"])
    grouped = releases.select(
        F.col("os_platform").alias("platform"),
        release_group("os_platform", "os_release").alias("release_group"),
        *[F.col(f"n_{label}") for label, _ in PERIODS])
    wide = sum_period_counts(grouped, ["platform", "release_group"])
    return unpivot_periods(wide, ["platform", "release_group"], "user_count")


def build_versions(builds: DataFrame, aliases: DataFrame) -> DataFrame:
    """Attach ``version`` and ``rule`` to a frame with an ``app_build`` column.

    Expects one row per distinct build (or few), so the regexes run once per
    build.  The alias table is small and fixed; Spark broadcasts it when its
    size estimate is under the broadcast threshold and shuffles otherwise.
    """
    labelled = builds.join(aliases.select("app_build", F.col("version").alias("_alias")),
                           on="app_build", how="left")
    return (labelled
            .withColumn("version", normalize_version("app_build", "_alias"))
            .withColumn("rule", version_rule("app_build", "_alias"))
            .drop("_alias"))


def users_by_version(installs: DataFrame, aliases: DataFrame,
                     as_of: str | dt.date = DEFAULT_AS_OF, app: str = DEFAULT_APP,
                     cube: DataFrame | None = None) -> DataFrame:
    """Active installations per period and normalised release version."""
    cube = cube if cube is not None else period_counts(
        app_installs(installs, app), "updated_at", ["app_build"], as_of)
    per_build = sum_period_counts(cube, ["app_build"])
    versions = build_versions(per_build, aliases)
    wide = sum_period_counts(versions, ["version"])
    return unpivot_periods(wide, ["version"], "user_count")


def users_by_app(installs: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active installations per period for every raw application name."""
    wide = period_counts(installs, "updated_at", ["app_name"], as_of)
    return unpivot_periods(wide, ["app_name"], "user_count")


def active_installs_by_period(installs: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                              app: str = DEFAULT_APP) -> DataFrame:
    """Headline: active installations of the app per period, always three rows."""
    rows = app_installs(installs, app)
    ts = F.col("updated_at")
    wide = rows.agg(*[F.count_if(ts >= cutoff(as_of, d)).alias(f"n_{label}")
                      for label, d in PERIODS])
    return unpivot_periods(wide, [], "installs", keep_zero=True)


def build_version_map(installs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every distinct build in the field with its version, rule and row count."""
    per_build = installs.groupBy("app_build").agg(F.count(F.lit(1)).alias("installs"))
    return build_versions(per_build, aliases).select("app_build", "version", "rule", "installs")


def os_release_groups(installs: DataFrame) -> DataFrame:
    """Every distinct (platform, release) with its release group and row count."""
    pairs = installs.groupBy("os_platform", "os_release").agg(F.count(F.lit(1)).alias("installs"))
    return pairs.select(F.col("os_platform").alias("platform"), "os_release",
                        release_group("os_platform", "os_release").alias("release_group"),
                        "installs")


def release_channel_mix(installs: DataFrame, aliases: DataFrame,
                        as_of: str | dt.date = DEFAULT_AS_OF, app: str = DEFAULT_APP) -> DataFrame:
    """Active installations per period, platform and release channel.

    Tracks how much of the field runs beta and nightly ("main") builds.  Rows
    are reduced to one per (build, platform) before the channel is derived.
    """
    wide = period_counts(app_installs(installs, app), "updated_at", ["app_build", "os_platform"], as_of)
    labelled = wide.join(aliases.select("app_build", F.col("version").alias("_alias")),
                         on="app_build", how="left")
    grouped = labelled.select(F.col("os_platform").alias("platform"),
                              release_channel("app_build", "_alias").alias("channel"),
                              *[F.col(f"n_{label}") for label, _ in PERIODS])
    summed = sum_period_counts(grouped, ["platform", "channel"])
    return unpivot_periods(summed, ["platform", "channel"], "user_count")


# ---------------------------------------------------------------- modules


def counted_modules(known_modules: DataFrame) -> DataFrame:
    """Catalog rows the module report counts: unversioned connection modules with a name."""
    return known_modules.filter(
        (F.col("module_type") == F.lit(CONNECTION_TYPE))
        & (F.col("module_version") == F.lit(UNVERSIONED))
        & F.col("module_name").isNotNull() & (F.col("module_name") != F.lit("")))


def module_catalog(known_modules: DataFrame) -> DataFrame:
    """Distinct counted module names with the number of catalog ids carrying each."""
    return (counted_modules(known_modules).groupBy(F.col("module_name").alias("module"))
            .agg(F.count(F.lit(1)).alias("ids")))


def module_sightings(known_modules: DataFrame, module_last_seen: DataFrame) -> DataFrame:
    """Sightings of counted ids, labelled with the module name: (module, user_id, last_seen).

    The catalog side is one row per id and does not grow with the data.
    """
    ids = counted_modules(known_modules).select(F.col("id").alias("module_id"),
                                                F.col("module_name").alias("module"))
    return module_last_seen.join(ids, on="module_id", how="inner") \
        .select("module", "user_id", "last_seen")


def module_usage(known_modules: DataFrame, module_last_seen: DataFrame,
                 as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct installations per catalog name and period, zero rows included.

    Ids sharing a name count a user once (the distinct count is per name).
    """
    sightings = module_sightings(known_modules, module_last_seen)
    wide = distinct_period_counts(sightings, "last_seen", ["module"], "user_id", as_of)
    catalog = module_catalog(known_modules).select("module")
    filled = catalog.join(wide, on="module", how="left").fillna(
        0, subset=[f"n_{label}" for label, _ in PERIODS])
    return unpivot_periods(filled, ["module"], "user_count", keep_zero=True)


def module_reach(known_modules: DataFrame, module_last_seen: DataFrame,
                 as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each catalog module's share of the installations using any counted module, per period.

    The denominator is itself a distinct count (installations seen with any
    counted module in the period), computed in the same way as the numerators
    and joined on the period label (three rows).
    """
    usage = module_usage(known_modules, module_last_seen, as_of)
    sightings = module_sightings(known_modules, module_last_seen)
    totals = unpivot_periods(distinct_period_counts(sightings, "last_seen", [], "user_id", as_of),
                             [], "module_users", keep_zero=True)
    return (usage.join(totals, on="type", how="inner")
            .select("type", "module", "user_count", "module_users",
                    F.when(F.col("module_users") > 0, F.col("user_count") / F.col("module_users"))
                    .otherwise(F.lit(0.0)).alias("reach")))


# ---------------------------------------------------------------- surfaces


def fit_description(description: str = "description") -> F.Column:
    """First 128 code points of a description (applied after grouping)."""
    return F.substring(F.col(description), 1, DESCRIPTION_WIDTH)


def surface_counts(surface_last_seen: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct pair ids per full description and period; label cut after grouping."""
    wide = distinct_period_counts(surface_last_seen, "last_seen", ["surface_description"], "id",
                                  as_of)
    long = unpivot_periods(wide, ["surface_description"], "count")
    return long.select("type", fit_description("surface_description").alias("description"),
                       "count")


def surface_totals(surface_last_seen: DataFrame) -> DataFrame:
    """All-time distinct pair ids per full description; label cut after grouping.

    ``count(DISTINCT id)`` is planned as a partial aggregate on (description,
    id) first, so a description holding most rows is still spread over tasks.
    """
    totals = surface_last_seen.groupBy("surface_description").agg(
        F.count_distinct("id").alias("count"))
    return totals.select(fit_description("surface_description").alias("description"),
                         F.col("count").cast("bigint").alias("count"))


# ---------------------------------------------------------------- jobs over exports


def users_by_platform_job(spark: SparkSession, root: str,
                          as_of: str | dt.date = DEFAULT_AS_OF, app: str = DEFAULT_APP) -> DataFrame:
    return users_by_platform(read_table(spark, root, "installs"), as_of=as_of, app=app)


def users_by_os_release_job(spark: SparkSession, root: str,
                            as_of: str | dt.date = DEFAULT_AS_OF, app: str = DEFAULT_APP) -> DataFrame:
    return users_by_os_release(read_table(spark, root, "installs"), as_of=as_of, app=app)


def users_by_version_job(spark: SparkSession, root: str,
                         as_of: str | dt.date = DEFAULT_AS_OF, app: str = DEFAULT_APP) -> DataFrame:
    return users_by_version(read_table(spark, root, "installs"),
                            read_table(spark, root, "build_aliases"), as_of=as_of, app=app)


def users_by_app_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return users_by_app(read_table(spark, root, "installs"), as_of=as_of)


def active_installs_by_period_job(spark: SparkSession, root: str,
                                  as_of: str | dt.date = DEFAULT_AS_OF, app: str = DEFAULT_APP) -> DataFrame:
    return active_installs_by_period(read_table(spark, root, "installs"), as_of=as_of, app=app)


def build_version_map_job(spark: SparkSession, root: str) -> DataFrame:
    return build_version_map(read_table(spark, root, "installs"),
                             read_table(spark, root, "build_aliases"))


def os_release_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return os_release_groups(read_table(spark, root, "installs"))


def module_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return module_catalog(read_table(spark, root, "known_modules"))


def module_usage_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return module_usage(read_table(spark, root, "known_modules"),
                        read_table(spark, root, "module_last_seen"), as_of=as_of)


def release_channel_mix_job(spark: SparkSession, root: str,
                            as_of: str | dt.date = DEFAULT_AS_OF, app: str = DEFAULT_APP) -> DataFrame:
    return release_channel_mix(read_table(spark, root, "installs"),
                               read_table(spark, root, "build_aliases"), as_of=as_of, app=app)


def module_reach_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return module_reach(read_table(spark, root, "known_modules"),
                        read_table(spark, root, "module_last_seen"), as_of=as_of)


def surface_counts_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return surface_counts(read_table(spark, root, "surface_last_seen"), as_of=as_of)


def surface_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return surface_totals(read_table(spark, root, "surface_last_seen"))
