"""Dependency-update triage: from a pull-request search export to a merge plan.

Candidates are open bot pull requests of the organisation's unarchived
repositories.  A request is in scope when its repository is a module or
surface repository and it does not bump a protected base package; its title is
parsed into two versions, and a bump is safe ("compatible") when both are
valid semantic versions sharing a non-zero major, or both have major 0 and the
same minor.  Every step is a column expression or a filter; the page of latest
requests is a top-k (``TakeOrderedAndProject``), not a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.semver import is_semver, semver_part, strip
from fleetlens.session import fresh_folder
from fleetlens.sources.tables import read_table

DEFAULT_ORG = "cuebox-hq"
DEFAULT_LIMIT = 100

# The bot whose requests are triaged; candidates match it in any case, the
# scope test exactly.
BOT_LOGIN = "dependabot[bot]"
# Repository-name prefixes of module and surface repositories.
REPO_PREFIXES: tuple[str, ...] = ("cuebox-module-", "cuebox-surface-")
# Packages whose bumps are never merged automatically (tested on the lower-cased title).
PROTECTED_PACKAGES: tuple[str, ...] = ("@cuebox-module/base", "@cuebox-surface/base")
# Searched in the lower-cased title: package, from-version, to-version.
BUMP_PATTERN = r"bump (.+) (\d.+) to (\d.+)"

MERGE_METHOD = "squash"
FALLBACK_METHOD = "merge"


def repo_of(url: Column) -> Column:
    """Text after the last ``/`` of a repository URL."""
    return F.substring_index(url, "/", -1)


def candidates(prs: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Open bot pull requests of the org's unarchived repositories, one row per pr_id."""
    rows = prs.filter(
        F.col("is_pr") & (F.col("state") == F.lit("open")) & ~F.col("repo_archived")
        & (F.col("owner") == F.lit(org)) & (F.lower(F.col("user_login")) == F.lit(BOT_LOGIN)))
    # Copies of one pr_id are identical rows (overlapping result pages), so a
    # whole-row distinct keeps one per pr_id; unlike dropDuplicates on the id,
    # it plans as a hash aggregate on the row instead of sorting first() values.
    # On a stream, dropDuplicates is the stateful dedup operator the
    # append-mode sink accepts.
    unique = rows.dropDuplicates(["pr_id"]) if rows.isStreaming else rows.distinct()
    return unique.withColumn("repo", repo_of(F.col("repository_url")))


def in_scope_condition() -> Column:
    """Exact bot login, module or surface repository, no protected package in the title."""
    prefix_ok = F.lit(False)
    for prefix in REPO_PREFIXES:
        prefix_ok = prefix_ok | F.col("repo").startswith(prefix)
    title = F.lower(F.col("title"))
    protected = F.lit(False)
    for package in PROTECTED_PACKAGES:
        protected = protected | title.contains(package)
    return (F.col("user_login") == F.lit(BOT_LOGIN)) & prefix_ok & ~protected


def in_scope(df: DataFrame) -> DataFrame:
    """Requests by the exact bot login in module or surface repositories, not protected."""
    return df.filter(in_scope_condition())


def with_bump(df: DataFrame) -> DataFrame:
    """Add ``bump_package``, ``from_version``, ``to_version`` (null when the title does not match)."""
    title = F.lower(F.col("title"))
    matched = title.rlike(BUMP_PATTERN)
    package = F.regexp_extract(title, BUMP_PATTERN, 1)
    return df.select(
        "*",
        F.when(matched, F.regexp_replace(package, " from$", "")).alias("bump_package"),
        F.when(matched, strip(F.regexp_extract(title, BUMP_PATTERN, 2))).alias("from_version"),
        F.when(matched, strip(F.regexp_extract(title, BUMP_PATTERN, 3))).alias("to_version"))


def classify(df: DataFrame) -> DataFrame:
    """Add ``reason`` and ``compatible`` to a frame from :func:`with_bump`."""
    a, b = F.col("from_version"), F.col("to_version")
    major_a, major_b = semver_part(a, 1), semver_part(b, 1)
    minor_a, minor_b = semver_part(a, 2), semver_part(b, 2)
    reason = (F.when(a.isNull() | b.isNull(), F.lit("no_match"))
              .when(~is_semver(a) | ~is_semver(b), F.lit("invalid_version"))
              .when(major_a != major_b, F.lit("major_change"))
              .when((major_a == F.lit("0")) & (minor_a != minor_b), F.lit("minor_change"))
              .otherwise(F.lit("compatible")))
    return df.withColumn("reason", reason).withColumn("compatible", F.col("reason") == "compatible")


def recent_bot_prs(prs: DataFrame, org: str = DEFAULT_ORG, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The latest page of candidates: rank 1..limit by update time, newest first.

    ``orderBy().limit()`` is planned as a per-partition top-k merged on one
    task, so at most ``limit`` rows per partition move; the rank window then
    runs over the ``limit`` survivors only.
    """
    page = (candidates(prs, org)
            .orderBy(F.col("updated_at").desc(), F.col("html_url").asc(), F.col("pr_id").asc())
            .limit(limit))
    order = Window.orderBy(F.col("updated_at").desc(), F.col("html_url").asc(), F.col("pr_id").asc())
    return page.select(F.row_number().over(order).cast("int").alias("rank"), "pr_id", "repo",
                       "number", "title", "html_url", "user_login", "updated_at")


def in_scope_prs(prs: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Every in-scope candidate, no page limit."""
    return in_scope(candidates(prs, org)).select("pr_id", "repo", "number", "title", "html_url")


def bump_classification(prs: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Parsed versions and classification of every in-scope candidate."""
    parsed = classify(with_bump(in_scope(candidates(prs, org))))
    return parsed.select("pr_id", "repo", "number", "from_version", "to_version", "compatible",
                         "reason")


def merge_plan(prs: DataFrame, org: str = DEFAULT_ORG, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Safe bumps among the latest page: one row per request to merge."""
    page = (candidates(prs, org)
            .orderBy(F.col("updated_at").desc(), F.col("html_url").asc(), F.col("pr_id").asc())
            .limit(limit))
    safe = classify(with_bump(in_scope(page))).filter(F.col("compatible"))
    return safe.select("pr_id", "repo", "number", "html_url", "from_version", "to_version",
                       F.lit(MERGE_METHOD).alias("method"), F.lit(FALLBACK_METHOD).alias("fallback"))


def bot_pr_backlog(prs: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Per repository: open candidates, how many are safe, oldest and latest activity.

    One pass: the classification is a column of each candidate, counted in the same
    aggregate, so the candidates are shuffled once (by repository).
    """
    classified = classify(with_bump(candidates(prs, org)))
    safe = F.coalesce(in_scope_condition() & F.col("compatible"), F.lit(False))
    return classified.groupBy("repo").agg(
        F.count(F.lit(1)).alias("open_prs"),
        F.count_if(safe).alias("compatible_prs"),
        F.min("created_at").alias("oldest_created_at"),
        F.max("updated_at").alias("latest_updated_at"))


def superseded_bumps(prs: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Requests bumping the same package in one repository; all but the latest can close.

    The list of superseded ids is the report itself, so its length is the size
    of one (repository, package) group of open requests.
    """
    bumps = with_bump(candidates(prs, org)).filter(F.col("bump_package").isNotNull())
    groups = bumps.groupBy("repo", F.col("bump_package").alias("package")).agg(
        F.count(F.lit(1)).alias("pr_count"),
        F.max_by("pr_id", F.struct("updated_at", "pr_id")).alias("latest_pr_id"),
        F.collect_list("pr_id").alias("_ids"))
    return (groups.filter(F.col("pr_count") >= 2)
            .select("repo", "package", "pr_count", "latest_pr_id",
                    F.array_sort(F.array_remove("_ids", F.col("latest_pr_id")))
                    .alias("superseded_pr_ids")))


# ---------------------------------------------------------------- jobs over exports


def recent_bot_prs_job(spark: SparkSession, root: str,
                       org: str = DEFAULT_ORG, limit: int = DEFAULT_LIMIT) -> DataFrame:
    return recent_bot_prs(read_table(spark, root, "pull_requests"), org=org, limit=limit)


def in_scope_prs_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    return in_scope_prs(read_table(spark, root, "pull_requests"), org=org)


def bump_classification_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    return bump_classification(read_table(spark, root, "pull_requests"), org=org)


def bot_pr_backlog_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    return bot_pr_backlog(read_table(spark, root, "pull_requests"), org=org)


def superseded_bumps_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    return superseded_bumps(read_table(spark, root, "pull_requests"), org=org)


def write_merge_plan(plan: DataFrame, path: str) -> None:
    """Store a merge plan at a new ``path`` (an existing path is never replaced).

    The plan is deterministic, so a rerun over the same export stores the same table.
    """
    plan.write.mode("errorifexists").parquet(path)


def dependency_merge_plan_job(spark: SparkSession, root: str,
                              out: str | None = None, org: str = DEFAULT_ORG, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Triage job: plan from the export, stored at ``out`` (default: a new run folder) and read back."""
    plan = merge_plan(read_table(spark, root, "pull_requests"), org=org, limit=limit)
    out = out or fresh_folder(spark, "merge_plan")
    write_merge_plan(plan, out)
    return spark.read.parquet(out)
