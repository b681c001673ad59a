"""Learning from telemetry: which installations stop reporting, and where module
adoption is heading.

The inactivity model learns from the report log, where it is known what an
installation was like on a past day and whether it reported afterwards; then it
scores the installations of today.  The forecast fits a line to each module's
stored daily counts, as one grouped aggregate without per-module Python.  Both
say how well they do on held-out rows, beside a simpler guess.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.periods import DEFAULT_AS_OF, as_date, cutoff
from fleetlens.functions.versions import release_group
from fleetlens.plans.history import days_between, mark_latest_runs
from fleetlens.plans.usage import build_versions, module_catalog
from fleetlens.session import work_dir
from fleetlens.sources.tables import read_table

# Days after the reference point within which an installation must report again.
HORIZON_DAYS = 30
# Share of installations held out for evaluation, by hash of install_id.
TEST_SHARE = 0.2
CATEGORIES = ["version", "platform", "release_group"]
# Length of the vector that categories are hashed into, however many there are.
HASHED_FEATURES = 4096
# Module names are stored in the usage history up to this length.
STORED_NAME = 64


def install_features(states: DataFrame, aliases: DataFrame, at: Column) -> DataFrame:
    """What is known of installations at a point in time.

    ``states`` has install_id, created_at and the latest report before ``at``:
    app_build, os_platform, os_release and seen_at.  Other columns are kept.
    """
    versions = build_versions(states.select("app_build").distinct(), aliases).select(
        F.col("app_build").alias("_build"), "version")
    rows = states.join(versions, states["app_build"].eqNullSafe(versions["_build"]), "left").drop("_build")
    return (rows.withColumn("platform", F.col("os_platform"))
            .withColumn("release_group", release_group("os_platform", "os_release"))
            .withColumn("age_days", days_between(F.col("created_at"), at))
            .withColumn("silent_days", days_between(F.col("seen_at"), at))
            .drop("app_build", "os_platform", "os_release", "created_at", "seen_at"))


def inactivity_examples(installs: DataFrame, reports: DataFrame, aliases: DataFrame,
                        as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Installations that reported in the 30 days before ``t0 = as_of - 30 days``, as they were then.

    The label is 1 for those that sent nothing in the 30 days after it.
    """
    t0 = cutoff(as_of, HORIZON_DAYS)
    inside = reports.filter((F.col("reported_at") >= cutoff(as_of, 2 * HORIZON_DAYS))
                            & (F.col("reported_at") < cutoff(as_of, 0)))
    state = F.struct("app_build", "os_platform", "os_release", F.col("reported_at").alias("seen_at"))
    known = (inside.groupBy("install_id")
             .agg(F.max_by(state, F.when(F.col("reported_at") < t0, F.col("reported_at"))).alias("state"),
                  (F.count_if(F.col("reported_at") >= t0) == 0).cast("int").alias("label"))
             .filter(F.col("state").isNotNull()).select("install_id", "label", "state.*"))
    held_out = F.pmod(F.xxhash64("install_id"), F.lit(1000)) < int(TEST_SHARE * 1000)
    return install_features(known.join(installs.select("install_id", "created_at"), "install_id"), aliases, t0) \
        .withColumn("held_out", held_out)


def inactivity_pipeline() -> Pipeline:
    return Pipeline(stages=[
        FeatureHasher(inputCols=CATEGORIES, outputCol="hashed", numFeatures=HASHED_FEATURES),
        VectorAssembler(inputCols=["hashed", "age_days", "silent_days"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])


def area_under_curve(rows: DataFrame, score: str) -> float:
    """How often a row with label 1 has a higher score than one with label 0."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label")
    return float(evaluator.evaluate(rows.select(F.col("label").cast("double"), F.col(score).cast("double"))))


def install_inactivity_model(installs: DataFrame, reports: DataFrame, aliases: DataFrame,
                             as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The probability that each installation of the last 30 days is silent for the next 30.

    ``held_out_auc`` is the model's area under the ROC curve on installations
    that it didn't learn from; ``silence_auc`` is that of the days since the
    last report alone.
    """
    work_dir(installs.sparkSession)
    # every stage of the pipeline scans its input
    examples = inactivity_examples(installs, reports, aliases, as_of).checkpoint()
    model = inactivity_pipeline().fit(examples.filter(~F.col("held_out")))
    p_inactive = vector_to_array("probability")[1]
    test = model.transform(examples.filter("held_out")).withColumn("p_inactive", p_inactive)
    now = cutoff(as_of, 0)
    current = installs.filter((F.col("updated_at") >= cutoff(as_of, HORIZON_DAYS)) & (F.col("updated_at") < now)) \
        .select("install_id", "app_build", "os_platform", "os_release", "created_at", F.col("updated_at").alias("seen_at"))
    return model.transform(install_features(current, aliases, now)).select(
        "install_id", *CATEGORIES, "age_days", "silent_days", p_inactive.alias("p_inactive"),
        F.lit(area_under_curve(test, "p_inactive")).alias("held_out_auc"),
        F.lit(area_under_curve(test, "silent_days")).alias("silence_auc"))


# ---------------------------------------------------------------- forecast


def linear_forecast(history: DataFrame, key: str, day: str, value: str, as_of: str | dt.date,
                    window_days: int = 28, horizon: int = 7) -> DataFrame:
    """Least-squares line per ``key`` over the ``window_days`` before ``as_of``, projected ahead.

    Days without a row don't count.  A single day gives a level line.
    """
    end = as_date(as_of)
    start = end - dt.timedelta(days=window_days)
    inside = history.filter((F.col(day) >= F.lit(start)) & (F.col(day) < F.lit(end)))
    x, y = F.datediff(F.col(day), F.lit(start)).cast("double"), F.col(value).cast("double")
    fitted = (inside.groupBy(key).agg(F.coalesce(F.regr_slope(y, x), F.lit(0.0)).alias("slope"),
                                      F.avg(x).alias("x"), F.avg(y).alias("y"))
              .select(key, "slope", (F.col("y") - F.col("slope") * F.col("x")).alias("intercept")))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h")
    return fitted.select(key, "slope", "intercept", ahead).select(
        key, F.date_add(F.lit(end), F.col("h")).alias("forecast_day"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * (F.lit(float(window_days)) + F.col("h")))
        .alias("forecast_users"), "slope", "intercept")


def module_adoption_forecast(known_modules: DataFrame, usage_history: DataFrame,
                             as_of: str | dt.date = DEFAULT_AS_OF, window_days: int = 28,
                             horizon: int = 7) -> DataFrame:
    """Daily installations of every catalog module for the ``horizon`` days from ``as_of``.

    ``trend_error`` is the mean error of the same forecast made ``horizon`` days
    earlier, ``unchanged_error`` that of repeating the last count known then;
    both are null for a module without stored counts.
    """
    daily = mark_latest_runs(usage_history).filter((F.col("type") == "1day") & F.col("kept")) \
        .select("module", "day", "user_count")
    end = as_date(as_of)
    earlier = end - dt.timedelta(days=horizon)
    last = daily.filter(F.col("day") < F.lit(earlier)).groupBy("module").agg(F.max_by("user_count", "day").alias("last"))
    errors = (linear_forecast(daily, "module", "day", "user_count", earlier, window_days, horizon)
              .withColumnRenamed("forecast_day", "day").join(daily, ["module", "day"]).join(last, "module")
              .groupBy("module").agg(F.avg(F.abs(F.col("forecast_users") - F.col("user_count"))).alias("trend_error"),
                                     F.avg(F.abs(F.col("last") - F.col("user_count"))).alias("unchanged_error")))
    days = F.sequence(F.lit(end), F.date_add(F.lit(end), horizon - 1))
    wanted = (module_catalog(known_modules).select(F.substring("module", 1, STORED_NAME).alias("module")).distinct()
              .select("module", F.explode(days).alias("forecast_day")))
    ahead = linear_forecast(daily, "module", "day", "user_count", end, window_days, horizon)
    return (wanted.join(ahead, ["module", "forecast_day"], "left").join(errors, "module", "left")
            .select("module", "forecast_day", F.coalesce("forecast_users", F.lit(0.0)).alias("forecast_users"),
                    F.coalesce("slope", F.lit(0.0)).alias("slope"), "trend_error", "unchanged_error"))


def snapshot_forecast(snapshots: DataFrame, as_of: str | dt.date, period: str = "1day",
                      window_days: int = 28, horizon: int = 7) -> DataFrame:
    """The same trend fit over stored ``module_usage`` snapshots (one per ``snapshot_date``)."""
    history = snapshots.filter((F.col("report") == "module_usage") & (F.col("type") == period)) \
        .select(F.col("key1").alias("module"), "snapshot_date", "user_count")
    return linear_forecast(history, "module", "snapshot_date", "user_count", as_of, window_days, horizon)


# ---------------------------------------------------------------- jobs over exports


def install_inactivity_model_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return install_inactivity_model(read_table(spark, root, "installs"), read_table(spark, root, "install_reports"),
                                    read_table(spark, root, "build_aliases"), as_of)


def module_adoption_forecast_job(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return module_adoption_forecast(read_table(spark, root, "known_modules"),
                                    read_table(spark, root, "module_usage_history"), as_of)
