"""Benchmark decontamination: test items that stand inside documents.

An item is contained in a document if the document has at least 80 % of the
item's 5-word shingles.  A comparison of whole signatures would miss a short
item in a long document, so only the item is sketched: under each of several
hash functions its least shingle is kept, and each of these is in the document
with the probability of the containment, whatever the document's length.

Items are partitioned by size, and a document is searched only for the sizes
that fit into it.  A document that holds any kept shingle of an item is then
compared with all of the item's shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import documents, map_batches, steps, texts
from fleetlens.llm.shingles import mixed, shingle_hashes
from fleetlens.sources.tables import table_path

SHINGLE_WORDS, MIN_PERCENT = 5, 80
#: Hash functions: an item at the limit is missed with a probability of 0.2 ** 12.
HASHES = 12
#: Text bytes of the items that are searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20


class SizeClass(NamedTuple):
    """Items whose number of shingles has the same binary length, with their sketches."""

    least: int
    shingles: list[np.ndarray]
    numbers: list[int]
    kept: np.ndarray
    kept_item: np.ndarray


def size_classes(items: list[str]) -> list[SizeClass]:
    """Partition the items by size and keep each one's least shingle under every hash."""
    values, counts = shingle_hashes(items, SHINGLE_WORDS, short=False)
    ends = np.cumsum(counts)
    sets = [np.unique(values[e - n:e]) for e, n in zip(ends, counts)]
    classes = []
    for bits in sorted({len(s).bit_length() for s in sets} - {0}):
        numbers = [k for k, s in enumerate(sets) if len(s).bit_length() == bits]
        pairs = {(int(sets[k][np.argmin(mixed(sets[k] + np.uint64(h)))]), i)
                 for i, k in enumerate(numbers) for h in range(HASHES)}
        kept = np.array(sorted(pairs), np.uint64).reshape(-1, 2)
        classes.append(SizeClass(min(len(sets[k]) for k in numbers), [sets[k] for k in numbers], numbers,
                                 kept[:, 0], kept[:, 1].astype(np.int64)))
    return classes


def _found(values: np.ndarray, counts: np.ndarray, group: SizeClass) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, shared shingles and the item's shingles, for items of one size in the texts."""
    ends = np.cumsum(counts)
    distinct = np.unique(group.kept)
    place = np.minimum(np.searchsorted(distinct, values), len(distinct) - 1)
    hits = np.flatnonzero(distinct[place] == values)
    owner = np.searchsorted(ends, hits, side="right")
    fits = 100 * counts[owner] >= MIN_PERCENT * group.least
    pairs = set()
    for text, value in set(zip(owner[fits].tolist(), values[hits[fits]].tolist())):
        first, last = (np.searchsorted(group.kept, np.uint64(value), side=side) for side in ("left", "right"))
        pairs |= {(text, int(item)) for item in group.kept_item[first:last]}
    for text, item in sorted(pairs):
        shingles = group.shingles[item]
        shared = int(np.isin(shingles, values[ends[text] - counts[text]:ends[text]]).sum())
        if 100 * shared >= MIN_PERCENT * len(shingles):
            yield text, group.numbers[item], shared, len(shingles)


def _search(batches: Iterable[pa.RecordBatch], classes: list[SizeClass], ids: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        values, counts = shingle_hashes(texts(batch), SHINGLE_WORDS, short=False)
        rows = [row for group in classes for row in _found(values, counts, group)]
        if rows:
            text, item, shared, size = map(list, zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array([ids[i] for i in item], pa.int64()),
                 pa.array(shared, pa.int64()), pa.array(size, pa.int64())],
                ["doc_id", "item_id", "shared", "item_shingles"])


def _blocks(items: Iterable) -> Iterator[list]:
    """Items in blocks of bounded size."""
    block, size = [], 0
    for item in items:
        if block and size + len(item.text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text)
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents contain which benchmark items (item_id, text).

    Returns one row for each document and item: doc_id, item_id, shared (the
    item's distinct shingles that the document has), item_shingles and
    containment, which is 0.8 or more.  The items are searched for in blocks, one
    pass over the documents for each 16 MB of them.  Null or empty texts, and
    items of fewer than five words, match nothing; repeated items count once,
    repeated documents each; a null doc_id stays null; either table may be
    empty.  Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    asked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = []
    for block in _blocks(items.toLocalIterator()):
        ids = [item.item_id for item in block]
        classes = spark.sparkContext.broadcast(size_classes([item.text for item in block]))
        found.append(map_batches(
            asked, lambda batches, ids=ids, classes=classes: _search(batches, classes.value, ids),
            "doc_id long, item_id long, shared long, item_shingles long"))
    return reduce(DataFrame.unionByName, found).withColumn("containment", F.col("shared") / F.col("item_shingles"))


def leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Search all ``documents`` for all items of ``benchmark``."""
    return find_leaks(documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))
