"""Uniform shuffle of documents into shards of exact sizes.

Every order of the rows is equally likely, and the shards' row counts differ by
one at most.  No task sees more than a part of the rows:

1. The rows lie in parts.  A communication matrix, drawn from the multivariate
   hypergeometric distribution, says how many rows each part sends to each
   shard.  That is how a uniform shuffle would spread them, and it makes the
   shards' sizes exact.
2. Each part is permuted; its first rows go to shard 0, the next to shard 1...
3. After the exchange each shard is permuted again, in ranges of a random key.

"Random" keys are hashes of a seed and the row, so a task that runs again after
an executor is lost gives the same rows.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.batches import documents
from fleetlens.session import fresh_folder

SHARDS = 40
#: Rows that a shard's file holds besides the text: bytes for the id and the length.
ROW_BYTES = 16
#: Rows that one task orders at once, about.
ROWS_PER_PART = 500_000
#: Small control tables are sent to every task up to this size, else joined by a shuffle.
BROADCAST_BYTES = 64 << 20


def communication_matrix(part_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """How many rows each part sends to each shard, in a uniform shuffle."""
    rng, left, matrix = np.random.default_rng(seed), np.array(shard_rows, np.int64), []
    for n in part_rows:
        if left.sum() < 10**9:
            drawn = rng.multivariate_hypergeometric(left, n, method="marginals")
        else:  # numpy's sampler ends there; n different seats of all that are left follow the same law
            seats = rng.choice(int(left.sum()), n, replace=False, shuffle=False)
            drawn = np.bincount(np.searchsorted(np.cumsum(left), seats, side="right"), minlength=len(left))
        left -= drawn
        matrix.append(drawn.tolist())
    return matrix


def _random_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "size", "text_crc32")


def _small(table: DataFrame, cells: int) -> DataFrame:
    return F.broadcast(table) if 8 * cells <= BROADCAST_BYTES else table


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 1,
                        rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Give every document a shard and a place (slot) in it.

    Returns one row per input row: doc_id, size (UTF-8 bytes of the text plus
    16), text_crc32, law (``rows``: counts differ by one at most), shard, slot
    (from 0, without gaps) and grown_shard (null: this law moves rows freely when
    a shard is added).  A null text counts as empty; null ids and repeated rows
    are placed like others; an empty table gives no rows.  Other columns are
    ignored.  Only ids, sizes and checksums are exchanged, never texts.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    folder = fresh_folder(spark, "shards")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                F.crc32(text).alias("text_crc32")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    total = rows.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(4 * tasks, math.ceil(total / rows_per_part))
    rows = rows.withColumn("part", F.pmod(_random_key(seed), F.lit(parts)).cast("int"))

    sizes = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    part_rows = [sizes.get(p, 0) for p in range(parts)]
    shard_rows = [total // shards + (s < total % shards) for s in range(shards)]
    sent = np.cumsum(communication_matrix(part_rows, shard_rows, seed), axis=1).tolist()
    matrix = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps([{"part": p, "sent": s} for p, s in enumerate(sent)])),
        "array<struct<part:int,sent:array<long>>>")))
    local = Window.partitionBy("part").orderBy(_random_key(seed + 1), "doc_id", "size", "text_crc32")
    (rows.withColumn("place", F.row_number().over(local)).join(_small(matrix, parts * shards), "part")
     .select("doc_id", "size", "text_crc32",
             F.size(F.filter("sent", lambda upto: upto < F.col("place"))).alias("shard"))
     .write.parquet(f"{folder}/sent"))

    ranges = max(1, parts // shards)
    share = F.shiftrightunsigned(_random_key(seed + 2), 33)
    placed = spark.read.parquet(f"{folder}/sent").withColumn("range", F.floor(share * ranges / 2**31).cast("int"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "range").count()
              .select("shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    again = Window.partitionBy("shard", "range").orderBy(_random_key(seed + 2), "doc_id", "size", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(again))
            .join(_small(starts, 3 * shards * ranges), ["shard", "range"])
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    (F.col("start") + F.col("place") - 1).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle the whole ``documents`` table into 40 shards."""
    return shuffle_into_shards(documents(spark, root))
