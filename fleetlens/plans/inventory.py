"""Inventories over exported repository files: package-manager pins, declared
dependencies, base-package releases, manifest runtimes, template variants,
catalog coverage and blob-hash validation.

JSON bodies are parsed once into Spark's VARIANT type; field tests (is it an
object, is this member a string) are native expressions, and object members
are exploded as map entries, so no per-row Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.files import (body_bytes, git_blob_sha, json_members, json_object,
                                       json_string, let, variant_string)
from fleetlens.plans.drift import MANIFEST_PATH, PACKAGE_JSON, decoded_files, managed_repos
from fleetlens.plans.usage import module_catalog
from fleetlens.sources.tables import read_table

DEFAULT_ORG = "cuebox-hq"
BASE_PACKAGE = "@cuebox-module/base"
DEPENDENCY_KINDS: tuple[str, ...] = ("dependencies", "devDependencies")


def org_repos(repos: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Unarchived repositories of the organisation, any name."""
    return (repos.filter((F.col("owner") == F.lit(org)) & ~F.col("archived"))
            .select("repo_id", F.col("name").alias("repo")))


def _json_files(repo_files: DataFrame, path: str) -> DataFrame:
    """(repo_id, doc) of one path, the body parsed as VARIANT (null unless a JSON object)."""
    return decoded_files(repo_files, [path]).select("repo_id", json_object(F.col("content")).alias("doc"))


def yarn_version_inventory(repos: DataFrame, repo_files: DataFrame,
                           org: str = DEFAULT_ORG) -> DataFrame:
    """Repositories per ``packageManager`` value of the root package.json (null a value)."""
    docs = org_repos(repos, org).join(_json_files(repo_files, PACKAGE_JSON), "repo_id", "inner")
    value = json_string(F.col("doc"), "$.packageManager")
    return (docs.select("repo_id", value.alias("package_manager"))
            .groupBy("package_manager").agg(F.count_distinct("repo_id").alias("repos")))


def dependency_inventory(repos: DataFrame, repo_files: DataFrame,
                         org: str = DEFAULT_ORG) -> DataFrame:
    """Repositories per declared (package, version spec, dependency kind); strings only."""
    # Non-objects have a null doc, so their member maps are null and explode to nothing.
    docs = org_repos(repos, org).join(_json_files(repo_files, PACKAGE_JSON), "repo_id", "inner")
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"),
                               json_members(F.col("doc"), f"$.{k}").alias("members"))
                      for k in DEPENDENCY_KINDS])
    per_kind = docs.select("repo_id", F.explode(kinds).alias("k")).select(
        "repo_id", F.col("k.kind").alias("dependency_type"), F.col("k.members").alias("members"))
    entries = per_kind.select("repo_id", "dependency_type",
                              F.explode("members").alias("package", "value"))
    specs = entries.select("repo_id", "dependency_type", "package",
                           variant_string(F.col("value")).alias("version_spec"))
    return (specs.filter(F.col("version_spec").isNotNull())
            .groupBy("package", "version_spec", "dependency_type")
            .agg(F.count_distinct("repo_id").alias("repos")))


def base_package_versions(repos: DataFrame, repo_files: DataFrame,
                          org: str = DEFAULT_ORG) -> DataFrame:
    """The base-package spec each managed repository declares, and its version."""
    managed = managed_repos(repos, repo_files, org).select("repo_id", "repo")
    docs = managed.join(_json_files(repo_files, PACKAGE_JSON), "repo_id", "left")
    doc = F.col("doc")
    spec = F.coalesce(*[variant_string(json_members(doc, f"$.{k}")[F.lit(BASE_PACKAGE)])
                        for k in DEPENDENCY_KINDS])
    version = F.regexp_substr(F.col("base_spec"), F.lit(r"\d+\.\d+\.\d+"))
    return docs.select("repo_id", "repo", spec.alias("base_spec")) \
        .withColumn("base_version", version)


def manifest_fields(repos: DataFrame, repo_files: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Managed repositories with their parsed manifest (``doc``; null when unreadable)."""
    managed = managed_repos(repos, repo_files, org).select("repo_id", "repo")
    return managed.join(_json_files(repo_files, MANIFEST_PATH), "repo_id", "left")


def manifest_runtime_summary(repos: DataFrame, repo_files: DataFrame,
                             org: str = DEFAULT_ORG) -> DataFrame:
    """Managed repositories per manifest runtime type and API version."""
    docs = manifest_fields(repos, repo_files, org)
    return (docs.select("repo_id", json_string(F.col("doc"), "$.runtime.type").alias("runtime_type"),
                        json_string(F.col("doc"), "$.runtime.apiVersion").alias("api_version"))
            .groupBy("runtime_type", "api_version").agg(F.count(F.lit(1)).alias("repos")))


def catalog_repo_coverage(known_modules: DataFrame, repos: DataFrame, repo_files: DataFrame,
                          org: str = DEFAULT_ORG) -> DataFrame:
    """Catalog names and manifest ids side by side: which have repositories, and how many."""
    docs = manifest_fields(repos, repo_files, org)
    ids = (docs.select("repo_id", json_string(F.col("doc"), "$.id").alias("module"))
           .filter(F.col("module").isNotNull())
           .groupBy("module").agg(F.count(F.lit(1)).alias("repos")))
    catalog = module_catalog(known_modules).select("module", F.lit(True).alias("in_catalog"))
    return (catalog.join(ids, "module", "full")
            .select("module", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                    F.coalesce("repos", F.lit(0)).cast("bigint").alias("repos")))


def template_variant_inventory(repos: DataFrame, repo_files: DataFrame, templates: DataFrame,
                               org: str = DEFAULT_ORG) -> DataFrame:
    """Distinct contents of each synced template across managed repositories."""
    synced = templates.filter(F.col("kind") == "synced").select("path", "accepted")
    managed = managed_repos(repos, repo_files, org).select("repo_id")
    files = decoded_files(repo_files.join(synced, "path", "left_semi")).select("repo_id", "path", "content")
    held = files.join(managed, "repo_id", "left_semi")
    counts = held.groupBy("path", "content").agg(F.count_distinct("repo_id").alias("repos"))
    position = F.array_position("accepted", F.col("content"))
    return counts.join(synced, "path").select("path", "content", "repos",
                                              F.when(position > 0, (position - 1).cast("int")).alias("accepted_index"))


def blob_sha_mismatches(repo_files: DataFrame) -> DataFrame:
    """Decodable bodies whose git blob hash or byte length disagrees with the export.

    Each body is decoded and hashed once: the check builds a one-element array
    holding the row's result (empty when it matches) and ``inline`` emits it,
    so no filter copies the hash expression.
    """

    def check(body: F.Column) -> F.Column:
        return F.when(body.isNotNull(), F.struct(
            F.col("repo_id").alias("repo_id"), F.col("repo").alias("repo"), F.col("path").alias("path"),
            F.col("sha").alias("sha"), git_blob_sha(body).alias("computed_sha"),
            F.col("size").alias("size"), (F.octet_length(body) == F.col("size")).alias("size_matches")))

    result = let(body_bytes("content", "encoding"), check)
    mismatched = F.filter(F.array(result), lambda r: r.isNotNull()
                          & ((r["computed_sha"] != r["sha"]) | ~r["size_matches"]))
    return repo_files.select(F.inline(mismatched)).distinct()


# ---------------------------------------------------------------- jobs over exports


def yarn_version_inventory_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    return yarn_version_inventory(read_table(spark, root, "repos"), read_table(spark, root, "repo_files"), org=org)


def dependency_inventory_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    return dependency_inventory(read_table(spark, root, "repos"), read_table(spark, root, "repo_files"), org=org)


def base_package_versions_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    return base_package_versions(read_table(spark, root, "repos"), read_table(spark, root, "repo_files"), org=org)


def manifest_runtime_summary_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    return manifest_runtime_summary(read_table(spark, root, "repos"),
                                    read_table(spark, root, "repo_files"), org=org)


def catalog_repo_coverage_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    return catalog_repo_coverage(read_table(spark, root, "known_modules"),
                                 read_table(spark, root, "repos"), read_table(spark, root, "repo_files"), org=org)


def template_variant_inventory_job(spark: SparkSession, root: str, org: str = DEFAULT_ORG) -> DataFrame:
    return template_variant_inventory(read_table(spark, root, "repos"),
                                      read_table(spark, root, "repo_files"),
                                      read_table(spark, root, "file_templates"), org=org)


def blob_sha_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    return blob_sha_mismatches(read_table(spark, root, "repo_files"))
