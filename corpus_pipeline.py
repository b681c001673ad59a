"""A corpus pipeline: from raw documents to the token ids that a model is trained on.

Each stage takes what the one before it kept.  All but the last return the
columns of ``documents``.  Nulls, repeated rows and empty tables are fine in
every stage: a document without text fails the quality rules, and of documents
that are alike the one with the smallest id stays, or one without any id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import documents
from fleetlens.llm.bpe import encode_documents
from fleetlens.llm.cascade import keep_good
from fleetlens.llm.leaks import find_leaks
from fleetlens.llm.near_copies import near_copies
from fleetlens.llm.secrets import redact_secrets
from fleetlens.llm.spans import lookup, unused_name
from fleetlens.session import fresh_folder
from fleetlens.sources.tables import table_path

#: Near copies share 80 % of their 5-word shingles.
SHINGLE_WORDS = 5


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, stored with a key for each row, as ids can be missing or repeated; and the key's name."""
    folder, key = fresh_folder(docs.sparkSession, "keyed"), unused_name(docs, "row")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder), key


def _without(keyed: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """The documents without the given rows (row), which are stored first: they are few and read twice."""
    folder = fresh_folder(keyed.sparkSession, "removed")
    rows.select(F.col("row").alias(key)).distinct().write.parquet(folder)
    return keyed.join(lookup(keyed.sparkSession.read.parquet(folder), 16), key, "left_anti").drop(key)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    (keyed, key), folder = _keyed(docs), fresh_folder(spark, "copies")
    near_copies(keyed.select(F.col(key).alias("doc_id"), "text"), SHINGLE_WORDS).select(
        F.col("doc_id").alias("row"), "component_id", "kept").write.parquet(folder)
    groups = spark.read.parquet(folder)
    # a group is named after its first row, which stays unless another has a smaller id
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    better = (groups.join(keyed.select(F.col(key).alias("row"), "doc_id"), "row").groupBy("component_id")
              .agg(smallest.alias("row")).where("row != component_id"))
    copies = groups.where("NOT kept").select("row").join(better, "row", "left_anti")
    return _without(keyed, key, copies.union(better.select("component_id")))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    keyed, key = _keyed(docs)
    leaks = find_leaks(keyed.select(F.col(key).alias("doc_id"), "text"), spark.read.parquet(table_path(root, "benchmark")))
    return _without(keyed, key, leaks.select(F.col("doc_id").alias("row")))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace live credentials; the documents stay."""
    return redact_secrets(docs)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(docs, vocabulary, decode=False).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality rules", good_quality),
    ("near copies", one_of_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the ``documents`` of a folder of exports, each stored before the next."""
    folder = fresh_folder(spark, "pipeline")
    docs = documents(spark, root)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
