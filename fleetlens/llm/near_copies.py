"""Near-duplicate documents by min-max hashing.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of 80 % or more; linked documents form groups, of which the one with
the smallest id is kept.

1. *Sketches.*  Each of 64 hash functions gives a document both its least and
   its greatest shingle hash, so that 128 values cost 64 evaluations.  They make
   32 bands of four.  Linked documents share a band but for one pair in 20
   million.  Documents with equal sets become one node before anything else.
2. *Centres.*  Documents that share bands are not compared pair by pair.  Each
   is compared, on its full set, with the most central one of each of its
   bands: the one that shares most bands with most others, as the text from
   which copies were made does.  Those that are not linked to it elect another
   centre among themselves.
3. *The rest.*  A set is now described by its differences from the centre.  Two
   sets of which one is not linked to the centre can only be similar if they
   share some of these differences, and the sizes say how many.  So they meet in
   one of the first differences of either, rarest first.  Edited copies differ
   from the centre each in its own way, so few pairs remain to compare, however
   large the group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import documents, list_array, map_batches, steps, texts
from fleetlens.llm.components import components
from fleetlens.llm.shingles import mixed, shingle_hashes
from fleetlens.llm.spans import lookup
from fleetlens.session import fresh_folder

HASHES, BANDS = 64, 32
MIN_PERCENT = 80


def _sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, how many there are, and a hash of the whole set."""
    values, counts = shingle_hashes(texts(batch), size, short=True)
    ends = np.cumsum(counts)
    sets = [np.unique(values[e - n:e]) for e, n in zip(ends, counts)]
    values, counts = np.concatenate(sets), np.array([len(s) for s in sets], np.int64)
    node = np.array([mixed(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64)
    return values, counts, mixed(node)


def bands_of(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Band keys of each non-empty set, one row for each set."""
    starts = np.cumsum(counts) - counts
    random = np.random.default_rng(3).integers(0, 2**63, (2, HASHES), np.uint64)
    signature = np.empty((2 * HASHES, len(counts)), np.uint64)
    for k in range(HASHES):
        hashed = values * (random[0, k] * np.uint64(2) + np.uint64(1)) + random[1, k]
        signature[k] = np.minimum.reduceat(hashed, starts)
        signature[HASHES + k] = np.maximum.reduceat(hashed, starts)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(counts), axis=1)
    for row in signature.reshape(-1, BANDS, len(counts)):
        keys = mixed(keys ^ row)
    return keys.T


def _sketch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        values, counts, node = _sets(batch, size)
        keys = np.zeros((len(counts), BANDS), np.uint64)
        if len(values):
            keys[counts > 0] = bands_of(values, counts[counts > 0])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts.astype(np.int64)),
             pa.array(node.view(np.int64), mask=counts == 0),
             list_array(keys[counts > 0].view(np.int64).ravel(), BANDS * (counts > 0), pa.int64())],
            ["doc_id", "text_hash", "n_shingles", "node", "bands"])


def _full_sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        values, counts, node = _sets(batch, size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(node.view(np.int64)), list_array(values.view(np.int64), counts, pa.int64())],
            ["node", "shingles"])


def _store(table: DataFrame, folder: str) -> DataFrame:
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Nodes a with b: sizes of their full sets, the shingles that only one has, and whether they are linked."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"))
    differ = F.concat(F.array_except("of_a", "of_b"), F.array_except("of_b", "of_a"))
    sizes = F.size("of_a") + F.size("of_b")
    return both.select("a", "b", F.size("of_a").cast("long").alias("n"), sizes.alias("sizes"), differ.alias("differ")).select(
        "a", "b", "n", "differ", ((100 + MIN_PERCENT) * F.size("differ") <= (100 - MIN_PERCENT) * F.col("sizes")).alias("linked"))


def _with_centres(members: DataFrame) -> DataFrame:
    """Members (band, node, weight) with each band's most central one."""
    top = members.groupBy("band").agg(F.max(F.struct("weight", "node"))["node"].alias("centre"))
    return members.join(top, "band")


def _members(nodes: DataFrame) -> DataFrame:
    """The nodes of bands that several share.  A node weighs as much as its bands have members."""
    each = nodes.select("node", F.explode("bands").alias("band"))
    shared = each.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = each.join(shared, "band")
    return members.join(members.groupBy("node").agg(F.sum("members").alias("weight")), "node").select("band", "node", "weight")


def _remaining(compared: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of nodes in different groups that may be similar, by their rarest differences from a common centre b."""
    more, less = 100 + MIN_PERCENT, 100 - MIN_PERCENT
    # two sets are similar if they share at least (excess of one + excess of the other) / 2 / more differences
    grouped = compared.join(labels.withColumnRenamed("node", "a"), "a", "left").select(
        F.col("b").alias("centre"), F.col("a").alias("node"), F.coalesce("root", "a").alias("group"), "linked", "differ",
        F.size("differ").alias("n"), (more * F.size("differ") - less * F.col("n")).alias("excess"))
    open_centres = grouped.groupBy("centre").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.min("excess").alias("least"),
        F.min(F.when(~F.col("linked"), F.col("excess"))).alias("least_far")).where("low < high AND least_far IS NOT NULL")
    grouped = grouped.join(open_centres.select("centre", "least", "least_far"), "centre")
    each = grouped.select("centre", "node", "group", F.explode("differ").alias("shingle"))
    common = each.groupBy("centre", "shingle").agg(
        F.count("*").alias("held"), F.min("group").alias("low"), F.max("group").alias("high")).where("held > 1")
    # differences that no other set has come first in the order of rarity; only their number matters
    known = (each.join(common, ["centre", "shingle"]).groupBy("centre", "node")
             .agg(F.array_sort(F.collect_list(F.struct("held", "shingle", "low", "high"))).alias("common")))
    ordered = grouped.drop("differ").join(known, ["centre", "node"]).withColumn("own", F.col("n") - F.size("common"))

    def needed(excess: Column) -> Column:
        return F.greatest(F.ceil(excess / (2 * more)), F.lit(1))

    def prefix(rows: DataFrame, partner: str, side: str) -> DataFrame:
        """The first differences with their places, less those that one group alone has."""
        length = F.col("n") - needed(F.col("excess") + F.col(partner)) + 1 - F.col("own")
        first = F.filter(F.transform(F.slice("common", 1, F.greatest(length, F.lit(0)).cast("int")), lambda t, k: F.struct(
            t["shingle"], (t["low"] < t["high"]).alias("open"), (F.col("n") - F.col("own") - k).alias("left"))), lambda t: t["open"])
        return rows.select("centre", F.explode(first).alias("t"), F.col("node").alias(side), F.col("group").alias(f"group_{side}"),
                           F.col("excess").alias(f"excess_{side}")).select(
            "centre", "t.shingle", F.col("t.left").alias(f"left_{side}"), side, f"group_{side}", f"excess_{side}")

    # of two sets in different groups one at least is not linked to the centre
    least = needed(F.col("excess_a") + F.col("excess_b"))
    return (prefix(ordered, "least_far", "a").join(prefix(ordered.where("NOT linked"), "least", "b"), ["centre", "shingle"])
            .where((F.col("group_a") != F.col("group_b")) & (F.col("left_a") >= least) & (F.col("left_b") >= least))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_copies(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Group near-duplicate documents.

    A document's set is that of its distinct shingles of ``shingle_words``
    words; with fewer words it is the whole sequence.  Returns one row per input
    row: doc_id, n_shingles, component_id (the smallest doc_id of the group) and
    kept (doc_id = component_id).  Without words or text the set is empty and
    the document is its own group.  Ids should be unique: repeated rows get the
    same result each.  Rows with a null doc_id join groups and are kept only if
    they have no words.  An empty table gives no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "near-copies")
    asked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    sketches = _store(map_batches(asked, lambda batches: _sketch(batches, shingle_words),
                                  "doc_id long, text_hash long, n_shingles long, node long, bands array<long>"),
                      f"{folder}/sketches")
    nodes = _store(sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("id"), F.min("text_hash").alias("text_hash"), F.first("bands").alias("bands")),
        f"{folder}/nodes")
    members = _store(_members(nodes), f"{folder}/members")
    asked_for = _store(nodes.join(members.select("node").distinct(), "node", "left_semi").select("text_hash"),
                       f"{folder}/asked")
    # of equal texts one is enough: the one that stands first by its id
    sources = (asked.join(lookup(asked_for, 16), "text_hash", "left_semi")
               .groupBy("text_hash").agg(F.first("text").alias("text")).select("text"))
    sets = _store(map_batches(sources, lambda batches: _full_sets(batches, shingle_words),
                              "node long, shingles array<long>"), f"{folder}/sets")
    central = _with_centres(members)

    def compare(bands: DataFrame, name: str) -> DataFrame:
        pairs = bands.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
        return _store(_compared(pairs, sets), f"{folder}/{name}")

    compared = compare(central, "compared")
    far = compared.where("NOT linked").select(F.col("a").alias("node"), F.col("b").alias("centre"))
    others = compare(_with_centres(central.join(far, ["node", "centre"], "left_semi").select("band", "node", "weight")), "others")
    links = compared.where("linked").select("a", "b").unionByName(others.where("linked").select("a", "b"))
    candidates = _store(_remaining(compared, components(links)), f"{folder}/candidates")
    more = _store(_compared(candidates, sets).where("linked").select("a", "b"), f"{folder}/more-links")
    labels = components(links.unionByName(more))
    groups = nodes.select("node", "id").join(labels, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = groups.groupBy("root").agg(F.min("id").alias("component_id"))
    of_node = groups.join(least, "root").select("node", "component_id")
    columns = ["doc_id", "n_shingles", "component_id"]
    return (sketches.where("n_shingles > 0").join(of_node, "node").select(columns)
            .unionByName(sketches.where("n_shingles = 0").withColumn("component_id", F.col("doc_id")).select(columns))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("n_shingles") == 0)))


def near_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Group the whole ``documents`` table by 4-word shingles."""
    return near_copies(documents(spark, root))
