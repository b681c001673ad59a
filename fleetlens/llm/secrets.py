"""Secret scan: which credentials in a corpus look live.

A credential that many owners or repositories have is an example, copied from
documentation; one that stands in a single place is likely to open something.  The scan finds candidates
in every text, counts the distinct repositories and owners of each over the
whole corpus, and calls those live that few of both share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import spans
from fleetlens.llm.batches import documents
from fleetlens.llm.spans import Kind
from fleetlens.session import fresh_folder

#: The value that an assignment gives, its second group.
ASSIGNED = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=-]++)")
BASE = (
    Kind("assign", ASSIGNED, lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 6,
         r"(?i)passw|secret|token|api_?key"),
    Kind("access", r"AKIA[A-Z0-9]++", lambda m: F.length(m) >= 20, "AKIA"),
    Kind("hex", r"[0-9a-f]{24,}+", lambda m: F.length(m) >= 24, r"[0-9a-f]{24}"),
)
#: Long tokens that mix cases and digits, as keys of other services do.
OTHER = Kind("key", r"(?:\G|(?<![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{24,}+",
             lambda m: m.rlike("[0-9]") & m.rlike("[a-z]") & m.rlike("[A-Z]"), r"[A-Za-z0-9+/_-]{24}")
#: More distinct owners, or repositories of whatever owner, than this make a credential an example.
MAX_OWNERS, MAX_REPOSITORIES = 2, 4


def _secret(span: Column) -> Column:
    """What is secret in a span: an assignment's value, else the whole match."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["found"], ASSIGNED, 2)).otherwise(span["found"])


def _candidates(docs: DataFrame, repository: list[str], owner: str) -> DataFrame:
    """Every row's id, text hash and candidates, stored once: small against the texts."""
    folder = fresh_folder(docs.sparkSession, "secrets")
    text = F.coalesce("text", F.lit(""))
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                F.xxhash64(*repository).alias("repository"), F.xxhash64(owner).alias("owner"),
                spans.find(text, (*BASE, OTHER)).alias("spans")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _sharing(found: DataFrame) -> DataFrame:
    """How many have each secret of a text.  Columns text_hash, secret, owners, repositories."""
    each = (found.where(F.size("spans") > 0)
            .select("text_hash", "repository", "owner", F.explode("spans").alias("span"))
            .select("text_hash", "repository", "owner", _secret(F.col("span")).alias("secret")).distinct()
            .withColumn("hash", F.sha2("secret", 256)))
    shared = each.groupBy("hash").agg(F.countDistinct("owner").alias("owners"),
                                      F.countDistinct("repository").alias("repositories"))
    return each.select("text_hash", "secret", "hash").distinct().join(shared, "hash").drop("hash")


def _is_live(shared: Column, max_owners: int, max_repositories: int) -> Column:
    return (shared["owners"] <= max_owners) & (shared["repositories"] <= max_repositories)


def scan_secrets(docs: DataFrame, repository: tuple[str, ...] = ("source", "lang"), owner: str = "source",
                 max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Find credentials in every whole text and tell live ones from examples.

    ``repository`` and ``owner`` name the columns that say where a document
    comes from; nulls there count as one unknown place.  Returns one row per
    input row: doc_id, spans (kinds assign, access and hex, and key where live),
    live (those spans whose secret at most ``max_owners`` owners and
    ``max_repositories`` repositories have) and shared (how many owners and
    repositories have the secret of each of the spans).  A null or empty text has none; null ids and repeated rows are scanned like
    others; an empty table gives no rows.  Other columns are ignored.
    """
    found = _candidates(docs, list(repository), owner)
    shared = _sharing(found).groupBy("text_hash").agg(F.map_from_entries(F.collect_list(
        F.struct("secret", F.struct("owners", "repositories")))).alias("shared"))
    marked = F.transform("spans", lambda s: F.struct(s.alias("span"), F.element_at("shared", _secret(s)).alias("shared")))
    rows = found.join(shared, "text_hash", "left").select("doc_id", marked.alias("marked"))
    live = F.filter("marked", lambda m: _is_live(m["shared"], max_owners, max_repositories))
    rows = rows.select("doc_id", live["span"].alias("live"), F.filter("marked", lambda m: (
        m["span"]["kind"] != OTHER.name) | _is_live(m["shared"], max_owners, max_repositories)).alias("marked"))
    return rows.select("doc_id", F.col("marked.span").alias("spans"), "live", F.col("marked.shared").alias("shared"))


def redact_secrets(docs: DataFrame, repository: tuple[str, ...] = ("source", "lang"), owner: str = "source",
                   max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """``docs`` with ``[secret]`` in place of every live secret, where it was found; examples stay.

    All rows and columns stay, nulls and repeated rows too.
    """
    found = _candidates(docs, list(repository), owner)
    live = _sharing(found).where(_is_live(F.struct("owners", "repositories"), max_owners, max_repositories))
    each = found.where(F.size("spans") > 0).dropDuplicates(["text_hash"]).select("text_hash", F.explode("spans").alias("span"))
    secret = _secret(F.col("span"))
    places = each.select("text_hash", secret.alias("secret"), (F.col("span.end") - F.length(secret)).alias("start"),
                         F.col("span.end").alias("end"))  # an assignment ends with its value
    folder = fresh_folder(docs.sparkSession, "live-secrets")
    (places.join(live, ["text_hash", "secret"]).groupBy("text_hash")
     .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")).write.parquet(folder))
    return spans.replace_in_texts(docs, docs.sparkSession.read.parquet(folder), lambda span: F.lit("[secret]"))


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Scan the whole ``documents`` table: counts, positions and live secrets per document."""
    base = F.filter("spans", lambda s: s["kind"] != OTHER.name)
    return scan_secrets(documents(spark, root)).select(
        "doc_id", *[spans.count(F.col("spans"), k.name).alias(f"n_{k.name}") for k in BASE],
        F.sha2(spans.written(base), 256).alias("base_sha256"), spans.written(F.col("spans")).alias("spans"),
        F.size("live").cast("long").alias("n_live"), spans.written(F.col("live")).alias("live_spans"),
        F.array_join(F.transform("shared", lambda n: F.concat_ws(":", n["owners"], n["repositories"])), ",")
        .alias("owners_repositories"))
