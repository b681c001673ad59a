"""Configuration-drift audit: which managed repositories differ from the common
configuration, and the ordered commits that would fix them.

Per-file probes of a forge become joins over the exported file table: every
check first filters ``repo_files`` to the few paths it needs (the filter
reaches the Parquet scan), so unrelated bodies such as lock files and READMEs
are never decoded or shuffled.  Templates are a table of any length, joined to the
files by path; what a repository lacks is found by grouping the paths it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.files import body_bytes, body_status, body_text, git_blob_sha, let
from fleetlens.functions.yarnrc import (AGE_GATE_KEY, AGE_GATE_VALUE, PREAPPROVED_KEY,
                                        PREAPPROVED_SCOPE, SCRIPTS_KEY, SCRIPTS_VALUE,
                                        inspect_yarnrc)
from fleetlens.session import fresh_folder, ship_package, work_dir
from fleetlens.sources.forge import read_repo_listing
from fleetlens.sources.tables import SCHEMAS, read_table, table_path

DEFAULT_ORG = "cuebox-hq"
# Name prefixes of module and surface repositories (case-sensitive).
REPO_PREFIXES: tuple[str, ...] = ("cuebox-module-", "cuebox-surface-")
MANIFEST_PATH = "cuebox/manifest.json"
OPT_OUT_MARKER = ".github/.cuebox-manual-issue-templates"
FORBIDDEN_PATH = "package-lock.json"
PACKAGE_JSON = "package.json"
YARNRC = ".yarnrc.yml"

# Yarn pin in package.json; releases of major 4 below the minimum are raised to the target.
PACKAGE_MANAGER_PATTERN = r'"packageManager"\s*:\s*"yarn@(\d+\.\d+\.\d+)[^"]*"'
YARN_MINIMUM = (4, 10, 0)
YARN_TARGET = "4.13.0"

# Commit steps in order: (step_order, step, commit message).
STEPS: tuple[tuple[int, str, str], ...] = (
    (1, "workflow", "chore: add module checks workflow"),
    (2, "templates", "chore: update issue templates"),
    (3, "lock_file", "chore: remove package-lock.json"),
    (4, "yarn", "chore: update yarn config"),
)

PLAN_SCHEMA = T.StructType([
    T.StructField("repo_id", T.LongType()), T.StructField("repo", T.StringType()),
    T.StructField("default_branch", T.StringType()), T.StructField("step_order", T.IntegerType()),
    T.StructField("step", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("action", T.StringType()),
    T.StructField("blob_sha", T.StringType()), T.StructField("new_content", T.StringType()),
])


# ---------------------------------------------------------------- files


def decoded_files(repo_files: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """One row per (repo_id, path) with decoded ``raw`` bytes, ``content`` text and ``status``.

    Copies of a (repo_id, path) are identical rows, so a whole-row distinct
    keeps exactly one (and plans as a hash aggregate).  A frame that is
    already decoded (see :func:`audit_files`) is only filtered.
    """
    files = repo_files if paths is None else repo_files.filter(F.col("path").isin(paths))
    if "status" in repo_files.columns:
        return files
    files = files.distinct()
    raw = body_bytes("content", "encoding")
    return (files.withColumn("raw", raw)
            .withColumn("text", body_text("raw"))
            .withColumn("status", body_status("encoding", "text"))
            .drop("content").withColumnRenamed("text", "content"))


def audit_files(repo_files: DataFrame, templates: DataFrame) -> DataFrame:
    """The files the audit reads, decoded once and checkpointed for all checks.

    The export is scanned once, and files that only need to exist, such as
    lock files, lose their bodies there; the small decoded result is written to
    the checkpoint folder and every check reads it instead of the export.
    """
    work_dir(repo_files.sparkSession)
    fixed = [MANIFEST_PATH, OPT_OUT_MARKER, FORBIDDEN_PATH, PACKAGE_JSON, YARNRC]
    kinds = templates.select("path", F.col("kind").alias("_kind"))
    wanted = repo_files.join(kinds, "path", "left").filter(F.col("path").isin(fixed) | F.col("_kind").isNotNull())
    read = F.col("path").isin(PACKAGE_JSON, YARNRC) | F.coalesce(F.col("_kind") == "synced", F.lit(False))
    bodies = wanted.withColumn("content", F.when(read, F.col("content"))).select(repo_files.columns)
    return decoded_files(bodies).drop("raw").checkpoint()


def managed_repos(repos: DataFrame, repo_files: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Unarchived org repositories named with a module prefix that hold a manifest."""
    prefix_ok = F.lit(False)
    for prefix in REPO_PREFIXES:
        prefix_ok = prefix_ok | F.col("name").startswith(prefix)
    candidates = repos.filter((F.col("owner") == F.lit(org)) & ~F.col("archived") & prefix_ok)
    manifests = repo_files.filter(F.col("path") == F.lit(MANIFEST_PATH)).select("repo_id")
    return (candidates.join(manifests, on="repo_id", how="left_semi")
            .select("repo_id", F.col("name").alias("repo"), "default_branch"))


def _without_needed(repos: DataFrame, held: DataFrame, needed: DataFrame) -> DataFrame:
    """Rows (repo_id, repo, path) for each path of ``needed`` that a repository does not hold.

    The paths held are grouped by repository and taken from the list of all
    paths, so only what is missing becomes a row.
    """
    paths = needed.agg(F.sort_array(F.collect_set("path")).alias("paths")).scalar()
    found = held.groupBy("repo_id").agg(F.collect_set("path").alias("_held"))
    missing = F.array_except(paths, F.coalesce("_held", F.array().cast("array<string>")))
    return repos.join(found, "repo_id", "left").select("repo_id", "repo", F.explode(missing).alias("path"))


def missing_required_files(managed: DataFrame, repo_files: DataFrame, templates: DataFrame) -> DataFrame:
    """Required paths absent from managed repositories; content never compared."""
    required = templates.filter(F.col("kind") == "required").select("path", F.get("accepted", F.lit(0)).alias("content"))
    held = repo_files.select("repo_id", "path").join(required, "path", "left_semi")
    missing = _without_needed(managed.select("repo_id", "repo"), held, required)
    return missing.join(required, "path").select("repo_id", "repo", "path", "content")


def template_drift(managed: DataFrame, repo_files: DataFrame, templates: DataFrame) -> DataFrame:
    """Synced templates absent (create) or equal to no accepted variant (update).

    Repositories holding the opt-out marker are exempt.  Comparison is
    byte-exact on decoded text, with no trimming.
    """
    synced = templates.filter(F.col("kind") == "synced").select("path", "accepted")
    exempt = repo_files.filter(F.col("path") == F.lit(OPT_OUT_MARKER)).select("repo_id")
    targets = managed.select("repo_id", "repo").join(exempt, on="repo_id", how="left_anti")
    files = decoded_files(repo_files.join(synced, "path", "left_semi")).select("repo_id", "path", "content")
    accepted = F.coalesce(F.array_contains("accepted", F.col("content")), F.lit(False))
    stale = files.join(synced, "path").filter(~accepted).select("repo_id", "path")
    changes = (targets.join(stale, "repo_id").withColumn("action", F.lit("update"))
               .unionByName(_without_needed(targets, files, synced).withColumn("action", F.lit("create"))))
    return changes.join(synced, "path").select("repo_id", "repo", "path", "action",
                                               F.get("accepted", F.lit(0)).alias("new_content"))


def forbidden_files(managed: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Root ``package-lock.json`` files of managed repositories, with the sha to delete."""
    locks = (repo_files.filter(F.col("path") == F.lit(FORBIDDEN_PATH))
             .select("repo_id", "path", "sha").distinct())
    return managed.select("repo_id", "repo").join(locks, on="repo_id", how="inner") \
        .select("repo_id", "repo", "path", "sha")


def _version_below(parts: list[Column], minimum: tuple[int, ...]) -> Column:
    """Lexicographic integer comparison of version parts with ``minimum``."""
    below = F.lit(False)
    for i in reversed(range(len(minimum))):
        below = (parts[i] < F.lit(minimum[i])) | ((parts[i] == F.lit(minimum[i])) & below)
    return below


def package_manager_upgrades(managed: DataFrame, repo_files: DataFrame) -> DataFrame:
    """package.json pins of yarn 4 below the minimum, with the first pin replaced.

    The decoded text is bound once (``let``) and the row is emitted by a
    generator, so the body is decoded once however many regex tests read it.
    """
    pkg = decoded_files(repo_files, [PACKAGE_JSON]).select("repo_id", "content")
    rows = managed.select("repo_id", "repo").join(pkg, on="repo_id", how="inner")

    def upgrade(content: Column) -> Column:
        version = F.regexp_extract(content, PACKAGE_MANAGER_PATTERN, 1)
        canonical = version.rlike(r"^(0|[1-9]\d*)\.(0|[1-9]\d*)\.(0|[1-9]\d*)$")
        parts = [F.split(version, r"\.")[i].try_cast("bigint") for i in range(3)]
        pin = F.regexp_extract(content, PACKAGE_MANAGER_PATTERN, 0)
        # positions of text count code points, as overlay does; those of a pattern count UTF-16 units
        start, length = F.position(pin, content), F.char_length(pin)
        replacement = F.lit(f'"packageManager": "yarn@{YARN_TARGET}"')
        keep = (F.coalesce(content.rlike(PACKAGE_MANAGER_PATTERN), F.lit(False)) & canonical
                & (parts[0] == F.lit(YARN_MINIMUM[0])) & _version_below(parts, YARN_MINIMUM))
        return F.when(keep, F.struct(
            F.col("repo_id").alias("repo_id"), F.col("repo").alias("repo"),
            version.alias("current_version"), F.lit(YARN_TARGET).alias("target_version"),
            F.overlay(content, replacement, start, length).alias("new_content")))

    found = F.filter(F.array(let(F.col("content"), upgrade)), lambda r: r.isNotNull())
    return rows.select(F.inline(found))


def yarnrc_inspection(managed: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Managed repositories with a ``.yarnrc.yml``: its policy facts and amended text."""
    ship_package(repo_files.sparkSession)
    rc = decoded_files(repo_files, [YARNRC]).select("repo_id", "content")
    rows = managed.select("repo_id", "repo").join(rc, on="repo_id", how="inner")
    return rows.select("repo_id", "repo", inspect_yarnrc(F.col("content")).alias("rc"))


def yarnrc_policy_gaps(managed: DataFrame, repo_files: DataFrame,
                       inspection: DataFrame | None = None) -> DataFrame:
    """Settings each ``.yarnrc.yml`` lacks: one row per key, or one ``needs_review`` row."""
    rc = inspection if inspection is not None else yarnrc_inspection(managed, repo_files)

    def gap(key: str, action: str | Column, value: str | None, when: Column) -> Column:
        action = F.lit(action) if isinstance(action, str) else action
        return F.when(when, F.struct(F.lit(key).alias("key_name"), action.alias("action"),
                                     F.lit(value).cast("string").alias("value")))

    readable = F.col("rc.readable")
    list_action = (F.when(F.col("rc.list_state") == "absent", F.lit("create"))
                   .when(F.col("rc.list_state") == "without", F.lit("append")))
    gaps = F.array_compact(F.array(
        gap("*", "needs_review", None, ~readable),
        gap(SCRIPTS_KEY, "set", SCRIPTS_VALUE, readable & ~F.col("rc.has_scripts")),
        gap(AGE_GATE_KEY, "set", AGE_GATE_VALUE, readable & ~F.col("rc.has_gate")),
        gap(PREAPPROVED_KEY, list_action, PREAPPROVED_SCOPE,
            readable & ~F.col("rc.has_gate") & list_action.isNotNull()),
    ))
    return (rc.select("repo_id", "repo", F.explode(gaps).alias("g"))
            .select("repo_id", "repo", "g.key_name", "g.action", "g.value"))


def yarnrc_amended_content(managed: DataFrame, repo_files: DataFrame) -> DataFrame:
    """The new text of each ``.yarnrc.yml`` that lacks a setting and can be read.

    A file has a gap exactly when a script or age-gate setting is missing: a
    missing list alone is none.
    """
    gap = F.col("rc.readable") & (~F.col("rc.has_scripts") | ~F.col("rc.has_gate"))
    return (yarnrc_inspection(managed, repo_files).filter(gap)
            .select("repo_id", "repo", F.col("rc.amended").alias("new_content")))


# ---------------------------------------------------------------- plan


def change_plan(repos: DataFrame, repo_files: DataFrame, templates: DataFrame,
                org: str = DEFAULT_ORG) -> DataFrame:
    """Every planned file change of managed repositories, tagged with its commit step."""
    if "status" not in repo_files.columns:
        repo_files = audit_files(repo_files, templates)
    managed = managed_repos(repos, repo_files, org)
    step = {name: (order, message) for order, name, message in STEPS}

    def tag(df: DataFrame, name: str, action: Column, blob: Column, content: Column) -> DataFrame:
        order, message = step[name]
        return df.select("repo_id", F.lit(order).cast("int").alias("step_order"),
                         F.lit(name).alias("step"), F.lit(message).alias("message"), "path",
                         action.alias("action"), blob.cast("string").alias("blob_sha"),
                         content.cast("string").alias("new_content"))

    none = F.lit(None)
    workflow = tag(missing_required_files(managed, repo_files, templates), "workflow",
                   F.lit("create"), none, F.col("content"))
    drift = tag(template_drift(managed, repo_files, templates), "templates",
                F.col("action"), none, F.col("new_content"))
    locks = tag(forbidden_files(managed, repo_files), "lock_file", F.lit("delete"),
                F.col("sha"), none)
    upgrades = tag(package_manager_upgrades(managed, repo_files)
                   .withColumn("path", F.lit(PACKAGE_JSON)),
                   "yarn", F.lit("update"), none, F.col("new_content"))
    rc_rows = tag(yarnrc_amended_content(managed, repo_files).withColumn("path", F.lit(YARNRC)),
                  "yarn", F.lit("update"), none, F.col("new_content"))
    changes = workflow.unionByName(drift).unionByName(locks).unionByName(upgrades) \
        .unionByName(rc_rows)
    return (changes.join(managed, on="repo_id", how="inner")
            .select(*[f.name for f in PLAN_SCHEMA.fields]))


def compliance_report(repos: DataFrame, repo_files: DataFrame, templates: DataFrame,
                      org: str = DEFAULT_ORG) -> DataFrame:
    """One line per managed repository telling which checks pass."""
    if "status" not in repo_files.columns:
        repo_files = audit_files(repo_files, templates)
    managed = managed_repos(repos, repo_files, org)

    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("repo_id").distinct().withColumn(name, F.lit(True))

    opted = repo_files.filter(F.col("path") == F.lit(OPT_OUT_MARKER))
    parts = [
        flag(missing_required_files(managed, repo_files, templates), "_no_workflow"),
        flag(opted, "opted_out"),
        flag(template_drift(managed, repo_files, templates), "_drift"),
        flag(forbidden_files(managed, repo_files), "has_lock_file"),
        flag(package_manager_upgrades(managed, repo_files), "_upgrade"),
        flag(yarnrc_policy_gaps(managed, repo_files), "_gaps"),
    ]
    report = managed.select("repo_id", "repo")
    for p in parts:
        report = report.join(p, on="repo_id", how="left")
    false = F.lit(False)
    report = report.select(
        "repo_id", "repo",
        (~F.coalesce("_no_workflow", false)).alias("has_workflow"),
        F.coalesce("opted_out", false).alias("opted_out"),
        (~F.coalesce("_drift", false)).alias("templates_ok"),
        F.coalesce("has_lock_file", false).alias("has_lock_file"),
        (~(F.coalesce("_upgrade", false) | F.coalesce("_gaps", false))).alias("yarn_ok"))
    return report.withColumn("compliant", F.col("has_workflow") & F.col("templates_ok")
                             & ~F.col("has_lock_file") & F.col("yarn_ok"))


def drift_summary(plan: DataFrame) -> DataFrame:
    """Repositories and file changes per commit step, always one row per step."""
    spark = plan.sparkSession
    steps = spark.createDataFrame([(o, s) for o, s, _ in STEPS], "step_order int, step string")
    counts = plan.groupBy("step").agg(F.count_distinct("repo_id").alias("repos"),
                                      F.count(F.lit(1)).alias("files"))
    return (steps.join(counts, on="step", how="left")
            .select("step_order", "step", F.coalesce("repos", F.lit(0)).cast("bigint").alias("repos"),
                    F.coalesce("files", F.lit(0)).cast("bigint").alias("files")))


def apply_plan(repo_files: DataFrame, plan: DataFrame) -> DataFrame:
    """The file table after a plan: creates and updates write content, deletes remove.

    Works on the exported table (base64 bodies) and on a decoded table from
    :func:`audit_files` alike, returning the same shape it was given.
    """
    touched = plan.select("repo_id", "path")
    kept = repo_files.join(touched, on=["repo_id", "path"], how="left_anti")
    body = F.encode("new_content", "UTF-8")
    written = plan.filter(F.col("action") != "delete").select(
        "repo_id", "repo", "path", git_blob_sha(body).alias("sha"),
        F.octet_length(body).cast("bigint").alias("size"), F.lit("base64").alias("encoding"),
        F.base64(body).alias("_b64"), body.alias("raw"), F.col("new_content").alias("_text"),
        F.lit("ok").alias("status"))
    if "status" in repo_files.columns:
        written = written.withColumnRenamed("_text", "content")
    else:
        written = written.withColumnRenamed("_b64", "content")
    return kept.unionByName(written.select(*repo_files.columns))


def drift_fixpoint(repos: DataFrame, repo_files: DataFrame, templates: DataFrame,
                   org: str = DEFAULT_ORG, max_rounds: int = 5) -> DataFrame:
    """Apply the plan and audit again until nothing is planned or ``max_rounds`` pass.

    The rounds work on the decoded audit files only (the paths the checks
    read), so applying a plan never rewrites READMEs or lock-file bodies.
    Each round's plan and file table are checkpointed to the shared folder,
    so lineage stays one round deep however many rounds run.
    """
    files = audit_files(repo_files, templates)
    managed = managed_repos(repos, files, org).select("repo_id", "repo")
    review = (yarnrc_policy_gaps(managed, files).filter(F.col("action") == "needs_review")
              .select("repo_id").distinct().withColumn("needs_review", F.lit(True)))
    rounds = None
    plan = None
    for n in range(1, max_rounds + 1):
        plan = change_plan(repos, files, templates, org).checkpoint()
        per_repo = plan.select("repo_id").distinct().withColumn(f"r{n}", F.lit(1))
        rounds = per_repo if rounds is None else rounds.join(per_repo, "repo_id", "full")
        if plan.isEmpty():
            break
        files = apply_plan(files, plan).checkpoint()
        plan = None
    remaining = (change_plan(repos, files, templates, org) if plan is None else plan) \
        .groupBy("repo_id").agg(F.count(F.lit(1)).alias("remaining"))
    round_cols = [c for c in rounds.columns if c != "repo_id"]
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in round_cols), F.lit(0))
    rounds = rounds.select("repo_id", total.cast("int").alias("rounds"))
    return (managed.join(rounds, "repo_id", "left").join(remaining, "repo_id", "left")
            .join(review, "repo_id", "left")
            .select("repo_id", "repo", F.coalesce("rounds", F.lit(0)).cast("int").alias("rounds"),
                    F.coalesce("remaining", F.lit(0)).cast("bigint").alias("remaining"),
                    F.coalesce("needs_review", F.lit(False)).alias("needs_review")))


def load_repo_snapshot(repo_files: DataFrame) -> DataFrame:
    """The typed file table: decoded text or null, with a status per file."""
    return decoded_files(repo_files).select("repo_id", "repo", "path", "sha", "size", "content",
                                            "status")


def load_repo_listing(spark: SparkSession, listing: str, out: str | None = None) -> DataFrame:
    """Load the forge's repository listing; write ``repos`` and the lines that can't be read under ``out``.

    Pages overlap while repositories change, so of several lines of one id the
    latest push counts.  ``out`` defaults to a new run folder; the stored
    repository table is returned.
    """
    out = out or fresh_folder(spark, "repo_listing")
    lines = read_repo_listing(spark, listing)
    columns = [f.name for f in SCHEMAS["repos"].fields]
    others = [c for c in columns if c not in ("repo_id", "pushed_at")]
    latest = (lines.filter(F.col("reason").isNull()).groupBy("repo_id")
              .agg(F.max(F.struct("pushed_at", *others)).alias("latest")).select("repo_id", "latest.*").select(columns))
    latest.write.mode("errorifexists").parquet(table_path(out, "repos"))
    lines.filter(F.col("reason").isNotNull()).select("line", "reason").distinct().write.mode("errorifexists").parquet(
        f"{out}/quarantine")
    return read_table(spark, out, "repos")


# ---------------------------------------------------------------- jobs over exports


def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "repos"), read_table(spark, root, "repo_files"),
            read_table(spark, root, "file_templates"))


def managed_repos_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    return managed_repos(read_table(spark, root, "repos"), read_table(spark, root, "repo_files"), org=org)


def missing_required_files_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    repos, files, templates = _inputs(spark, root)
    return missing_required_files(managed_repos(repos, files, org=org), files, templates)


def template_drift_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    repos, files, templates = _inputs(spark, root)
    return template_drift(managed_repos(repos, files, org=org), files, templates)


def forbidden_files_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    repos, files = read_table(spark, root, "repos"), read_table(spark, root, "repo_files")
    return forbidden_files(managed_repos(repos, files, org=org), files)


def package_manager_upgrades_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    repos, files = read_table(spark, root, "repos"), read_table(spark, root, "repo_files")
    return package_manager_upgrades(managed_repos(repos, files, org=org), files)


def yarnrc_policy_gaps_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    repos, files = read_table(spark, root, "repos"), read_table(spark, root, "repo_files")
    return yarnrc_policy_gaps(managed_repos(repos, files, org=org), files)


def yarnrc_amended_content_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    repos, files = read_table(spark, root, "repos"), read_table(spark, root, "repo_files")
    return yarnrc_amended_content(managed_repos(repos, files, org=org), files)


def config_change_plan_job(spark: SparkSession, root: str,
                           out: str | None = None, org: str = DEFAULT_ORG) -> DataFrame:
    """Audit job: the plan table, stored at ``out`` (default: a new run folder) and read back."""
    plan = change_plan(*_inputs(spark, root), org=org)
    out = out or fresh_folder(spark, "change_plan")
    plan.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def repo_compliance_report_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    return compliance_report(*_inputs(spark, root), org=org)


def drift_summary_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    return drift_summary(change_plan(*_inputs(spark, root), org=org))


def drift_fixpoint_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    return drift_fixpoint(*_inputs(spark, root), org=org)


def load_repo_snapshot_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode the export; write the file table and a quarantine of bad bodies under ``out``.

    ``out`` defaults to a new run folder; the stored file table is returned.
    """
    table = load_repo_snapshot(read_table(spark, root, "repo_files"))
    out = out or fresh_folder(spark, "repo_snapshot")
    table.write.mode("errorifexists").parquet(f"{out}/files")
    stored = spark.read.parquet(f"{out}/files")
    stored.filter(F.col("status") != "ok").write.mode("errorifexists").parquet(f"{out}/quarantine")
    return stored
