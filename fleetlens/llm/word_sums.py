"""Sums over the words of each document of values that belong to distinct words.

A value that is costly, or known only from the whole corpus, is found once for
each distinct word and not for each occurrence.  Texts stay where they are:
each block of documents sends every distinct word once, with the places (the
documents' numbers in the block) where it occurs.  Beside a word's value the
places become partial sums, and these go back to the blocks.

Words travel in buckets, as many in one row.  Rows are dealt out by the bucket
and a group of blocks, so a word that every document has does not meet in one
task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import list_array, map_batches, steps, texts

#: Text bytes and documents in a block, at most; a place takes two bytes.
BLOCK_BYTES, BLOCK_ROWS = 32 << 20, 1 << 16
#: Buckets of words, and blocks whose words of one bucket may meet in one task.
BUCKETS, GROUP_BLOCKS = 2048, 1024
#: Documents in one row of partial sums, and blocks that a task sums up before it sends them.
CHUNK, OPEN_BLOCKS = 1024, 256

#: Bucket rows have words, joined by spaces, how often each occurs, and the places.
#: Document rows have ids and numbers for a chunk of documents, and bucket -1 - block % BUCKETS.
SCHEMA = ("bucket int, part long, block long, words binary, times binary, places binary, "
          "start long, doc_id array<long>, facts array<double>")

#: How often each of a bucket's words occurs.
COUNTS = "bucket int, words binary, times binary"

#: Gives a row of values for each of a bucket's words, from what a table says of the bucket's words.
Values = Callable[[int, list[bytes], dict[bytes, int]], np.ndarray]


class Numbers(dict):
    """Numbers of distinct words, in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def buckets(words: Iterable[bytes]) -> np.ndarray:
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64) % np.uint64(BUCKETS)).astype(np.int64)


def cut_words(text: str, lower: bool) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased if ``lower``."""
    return (text.encode().lower() if lower else text.encode()).split()


def _row(**values: object) -> dict:
    return {name.split()[0]: None for name in SCHEMA.split(", ")} | values


def _places(batches: Iterable[pa.RecordBatch], lower: bool,
            facts: Callable[[list[str]], np.ndarray]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    cut = (part for batch in steps(batches, limit=BLOCK_BYTES)
           for part in (batch.slice(k, BLOCK_ROWS) for k in range(0, batch.num_rows, BLOCK_ROWS)))
    schema = pa.schema([("bucket", pa.int32()), ("part", pa.int64()), ("block", pa.int64()), ("words", pa.binary()),
                        ("times", pa.binary()), ("places", pa.binary()), ("start", pa.int64()),
                        ("doc_id", pa.list_(pa.int64())), ("facts", pa.list_(pa.float64()))])
    for number, batch in enumerate(cut):
        whole, block, part = texts(batch), (task << 32) + number, task // GROUP_BLOCKS
        numbers, sizes = Numbers(), np.zeros(len(whole), np.int64)

        def occurrences() -> Iterator[int]:
            for k, text in enumerate(whole):
                words = cut_words(text, lower)
                sizes[k] = len(words)
                yield from map(numbers.__getitem__, words)

        word = np.fromiter(occurrences(), np.int64)
        words, rows = list(numbers), []
        bucket = buckets(words)
        order = np.argsort(bucket, kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        word = rank[word]
        place = np.repeat(np.arange(len(whole), dtype=np.uint16), sizes)[np.argsort(word, kind="stable")]
        times = np.bincount(word, minlength=len(words)).astype(np.uint32)
        ends = np.concatenate([[0], np.cumsum(times, dtype=np.int64)])
        edges = np.concatenate([np.searchsorted(bucket[order], np.arange(BUCKETS)), [len(words)]])
        for b in range(BUCKETS):
            first, last = edges[b], edges[b + 1]
            if first < last:
                rows.append(_row(bucket=b, part=part, block=block, words=b" ".join([words[i] for i in order[first:last]]),
                                 times=times[first:last].tobytes(), places=place[ends[first]:ends[last]].tobytes()))
        table = np.column_stack([sizes, facts(whole)]).astype(np.float64)
        for start in range(0, len(whole), CHUNK):
            rows.append(_row(bucket=-1 - block % BUCKETS, part=part, block=block, start=start,
                             doc_id=batch.column("doc_id").slice(start, CHUNK).to_pylist(),
                             facts=table[start:start + CHUNK].ravel()))
        yield pa.RecordBatch.from_pylist(rows, schema)


def word_places(docs: DataFrame, lower: bool, facts: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """Where each distinct word occurs, and each document's number of words and ``facts``."""
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                       lambda batches: _places(batches, lower, facts), SCHEMA)


def _counted(batches: Iterable[pa.RecordBatch], lower: bool) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a block, in buckets."""
    for batch in steps(batches, limit=BLOCK_BYTES):
        numbers = Numbers()
        word = np.fromiter((numbers[w] for t in texts(batch) for w in cut_words(t, lower)), np.int64)
        words = list(numbers)
        yield from in_buckets(words, np.bincount(word, minlength=len(words)), buckets(words))


def in_buckets(words: list[bytes], times: np.ndarray, bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each bucket that has any of the words."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    ends = [*first[1:], len(words)]
    if len(found):
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()),
             pa.array([b" ".join([words[i] for i in order[a:b]]) for a, b in zip(first, ends)], pa.binary()),
             pa.array([times[order[a:b]].astype(np.int64).tobytes() for a, b in zip(first, ends)], pa.binary())],
            ["bucket", "words", "times"])


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each bucket, whose rows come one after another."""
    bucket, counts = None, Counter()
    for batch in batches:
        for r in batch.to_pylist():
            if r["bucket"] != bucket:
                yield from in_buckets(list(counts), np.array(list(counts.values())), np.full(len(counts), bucket or 0))
                bucket, counts = r["bucket"], Counter()
            for word, n in zip(r["words"].split(b" "), np.frombuffer(r["times"], np.int64).tolist()):
                counts[word] += n
    yield from in_buckets(list(counts), np.array(list(counts.values())), np.full(len(counts), bucket or 0))


def word_counts(docs: DataFrame, lower: bool) -> DataFrame:
    """How often each distinct word occurs in all texts: a row for each bucket of words."""
    return merged_counts(map_batches(docs.select("text"), lambda batches: _counted(batches, lower), COUNTS))


def merged_counts(counts: DataFrame) -> DataFrame:
    """Add up counts of words that come in several rows for each bucket."""
    return map_batches(counts.select("bucket", "words", "times").repartition("bucket").sortWithinPartitions("bucket"),
                       _merged, COUNTS)


def _partial_sums(batches: Iterable[pa.RecordBatch], n_values: int, values: Values) -> Iterator[pa.RecordBatch]:
    names = ["block", "start", "doc_id", "numbers"]
    sums: dict[int, np.ndarray] = {}
    known: tuple[int | None, dict[bytes, int]] = (None, {})

    def row(block: int, start: int, ids: list | None, numbers: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int64()), pa.array([start], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
             list_array(numbers.ravel(), np.array([numbers.size]), pa.float64())], names)

    def sent() -> Iterator[pa.RecordBatch]:
        for block, total in sums.items():
            for start in range(0, len(total), CHUNK):
                yield row(block, start, None, total[start:start + CHUNK])
        sums.clear()

    for batch in batches:
        for r in batch.to_pylist():
            if r["doc_id"] is not None:
                yield row(r["block"], r["start"], r["doc_id"], np.array(r["facts"]))
                continue
            if known[0] != r["bucket"]:
                known = r["bucket"], {}
            if r["block"] is None:  # a row of the table; these come before the blocks' rows
                known[1].update(zip(r["words"].split(b" "), np.frombuffer(r["times"], np.int64).tolist()))
                continue
            value = values(r["bucket"], r["words"].split(b" "), known[1])
            place = np.frombuffer(r["places"], np.uint16)
            times, need = np.frombuffer(r["times"], np.uint32), int(place.max()) + 1
            total = sums.get(r["block"], np.zeros((0, n_values)))
            if len(total) < need:
                total = sums[r["block"]] = np.concatenate([total, np.zeros((need - len(total), n_values))])
            for k in range(n_values):
                total[:need, k] += np.bincount(place, np.repeat(value[:, k], times), need)
            if len(sums) > OPEN_BLOCKS:
                yield from sent()
    yield from sent()


def _totals(batches: Iterable[pa.RecordBatch], n_facts: int, n_values: int) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each chunk of documents, which come one after another."""
    names = ["doc_id", "numbers"]
    key = ids = facts = total = None

    def out() -> pa.RecordBatch:
        numbers = np.column_stack([facts, total[:len(ids)]])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), list_array(numbers.ravel(), np.full(len(ids), numbers.shape[1]), pa.float64())],
            names)

    for batch in batches:
        for r in batch.to_pylist():
            if (r["block"], r["start"]) != key:
                if key:
                    yield out()
                key, total = (r["block"], r["start"]), np.zeros((CHUNK, n_values))
            numbers = np.array(r["numbers"])
            if r["doc_id"] is None:
                part = numbers.reshape(-1, n_values)
                total[:len(part)] += part
            else:
                ids, facts = r["doc_id"], numbers.reshape(-1, n_facts)
    if key:
        yield out()


def document_sums(places: DataFrame, value_names: Sequence[str], fact_names: Sequence[str], values: Values,
                  table: DataFrame | None = None) -> DataFrame:
    """Sum values over the words of each document.

    ``places`` come from :func:`word_places`, ``table`` from
    :func:`word_counts`.  Returns one row per document:
    doc_id, n_words, its facts, and the sums, all but the id as double.
    """
    n_facts, n_values = len(fact_names) + 1, len(value_names)
    if table is not None:
        places = places.unionByName(table, allowMissingColumns=True)
    by_bucket = places.repartition("bucket", "part").sortWithinPartitions("bucket", F.col("block").asc_nulls_first())
    sent = map_batches(by_bucket, lambda batches: _partial_sums(batches, n_values, values),
                       "block long, start long, doc_id array<long>, numbers array<double>")
    home = sent.repartition("block", "start").sortWithinPartitions("block", "start")
    names = ["n_words", *fact_names, *value_names]
    return map_batches(home, lambda batches: _totals(batches, n_facts, n_values),
                       "doc_id long, numbers array<double>").select(
        "doc_id", *[F.col("numbers")[k].alias(name) for k, name in enumerate(names)])
