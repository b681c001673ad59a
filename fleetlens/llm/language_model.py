"""Scores of documents under a language model that is learned from the others.

A small self-attention model (see ``attention``) reads the text word by word and
predicts the first subword id of each word from what it has read.  The rest of
the word's probability is a mix of two: how often the training documents go on to
this very word after that id, and how a second attention model spells it, id by
id.  How a word is spelled doesn't depend on its text, so the speller learns from
the distinct words and spells each of them once.  Every distinct word is
counted, so the counts grow with the corpus.

Texts are cut into words once, in blocks of documents.  Each block asks for what
is known of its distinct words, and keeps it; training and scoring then read the
blocks without a shuffle.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import attention
from fleetlens.llm.batches import documents, map_batches, steps, texts
from fleetlens.llm.bpe import PRETOKEN
from fleetlens.llm.word_sums import COUNTS, Numbers, buckets, cut_words, in_buckets, merged_counts
from fleetlens.session import fresh_folder

#: Text bytes in a block of documents, at most (one document at least).  Larger blocks have fewer distinct words in all.
BLOCK_BYTES = 16 << 20
#: Words that are encoded at once.
WORDS_TOGETHER = 50_000
FOLDS, HELD_OUT = 7, 2
#: The training documents are learned from in this many parts, each by the round that has its number.  Models
#: are averaged after each round, so early rounds are short: they only have to give the later ones a common start.
ROUNDS = [range(0, 1), range(1, 4), range(4, 16)]
PARTS = 16
#: Rows of the model's table that are averaged together.
CHUNK = 1024
#: Ids of distinct words that the speller learns from at once, at least (if there are as many).
SPELLED_TOGETHER = 1 << 16


def is_held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == HELD_OUT


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary, and the bytes that each of its ids stands for."""

    encoding: tiktoken.Encoding
    tokens: list[bytes]
    n_bytes: np.ndarray


@lru_cache(1)
def vocabulary_of(spec: str) -> Vocabulary:
    """Read a rank file's text; a Python worker keeps the result from task to task."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, spec.splitlines())}
    tokens = [b""] * (1 + max(ranks.values()))
    for token, rank in ranks.items():
        tokens[rank] = token
    return Vocabulary(tiktoken.Encoding("ranks", pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens={}), tokens,
                      np.array(list(map(len, tokens))))


#: White space on both sides of the space between two words, where a pre-token may reach across it.
JOINED = re.compile(r"\s \s")


def ids_of(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words, one word after another and each with a space before it, and how many each has."""
    flat, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for k in range(0, len(words), WORDS_TOGETHER):
        some = words[k:k + WORDS_TOGETHER]
        text = " " + b" ".join(some).decode()
        if JOINED.search(text):
            found = [vocabulary.encoding.encode_ordinary(" " + w.decode()) for w in some]
            flat.append(np.array([i for x in found for i in x], np.int32))
            lengths.append(np.array([len(x) for x in found], np.int32))
        else:  # a word's ids end where its bytes do
            ids = np.array(vocabulary.encoding.encode_ordinary(text), np.int32)
            word_ends = np.cumsum(np.fromiter(map(len, some), np.int64, len(some)) + 1)
            flat.append(ids)
            lengths.append(np.diff(np.searchsorted(np.cumsum(vocabulary.n_bytes[ids]), word_ends) + 1,
                                   prepend=0).astype(np.int32))
    return np.concatenate(flat), np.concatenate(lengths)


def packed(values: np.ndarray) -> bytes:
    """The lowest byte of each value, then the next one of each: most high bytes are zero, and compress well together."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type = np.int32) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


#: A block's documents: the number of the distinct word at each place (the last number is the end of a text).
BLOCK = "doc_id array<long>, held_out array<boolean>, sizes binary, places binary"
ARROW = pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                   ("sizes", pa.binary()), ("places", pa.binary()),
                   ("bucket", pa.int32()), ("words", pa.binary()), ("times", pa.binary())])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's documents in one row, and its distinct words, with their counts in training documents, in buckets."""
    for number, batch in enumerate(steps(batches, limit=BLOCK_BYTES)):
        block, numbers = (TaskContext.get().partitionId() << 32) + number, Numbers()
        found = [np.fromiter(map(numbers.__getitem__, cut_words(t, lower=True)), np.int32) for t in texts(batch)]
        words, sizes = list(numbers), np.array([len(x) + 1 for x in found])
        bucket = buckets(words)
        order = np.argsort(bucket, kind="stable")
        words = [words[k] for k in order]
        rank = np.empty(len(words), np.int32)
        rank[order] = np.arange(len(words))
        inside = np.ones(sizes.sum(), bool)
        inside[np.cumsum(sizes) - 1] = False
        places = np.full(len(inside), len(words), np.int32)
        places[inside] = rank[np.concatenate(found)]
        held_out = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        times = np.bincount(places[~np.repeat(held_out, sizes)], minlength=len(words) + 1)[:-1]
        yield pa.RecordBatch.from_pylist(
            [{"block": block, "doc_id": batch.column("doc_id").to_pylist(), "held_out": held_out.tolist(),
              "sizes": packed(sizes), "places": packed(places)}], ARROW)
        for part in in_buckets(words, times, bucket[order]):
            yield pa.RecordBatch.from_pylist([{"block": block} | r for r in part.to_pylist()], ARROW)


#: A bucket's distinct words with their counts, and the ids of each with an end behind them.
SPELLED = f"{COUNTS}, lengths binary, ids binary"


def _with_ids(batches: Iterable[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    """Add the ids of each bucket's words."""
    vocabulary = vocabulary_of(spec)
    for batch in batches:
        found = [ids_of(words.split(b" "), vocabulary) for words in batch.column("words").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([packed(lengths + np.int32(1)) for _, lengths in found], pa.binary()),
             pa.array([packed(np.insert(ids, np.cumsum(lengths), len(vocabulary.tokens))) for ids, lengths in found],
                      pa.binary())], [*batch.schema.names, "lengths", "ids"])


def spell(ids: np.ndarray, lengths: np.ndarray, by: attention.Classes, speller: attention.Model) -> np.ndarray:
    """The log probability of each word (its ids and an end) after its first id."""
    chance, begin = attention.run(ids, np.repeat(np.arange(len(lengths)), lengths), by, speller)
    end = np.cumsum(lengths) - 1
    chance[end] = begin[end]  # a word ends where another could begin
    chance[end - lengths + 1] = 0
    return np.add.reduceat(chance, end - lengths + 1)


class Corpus(NamedTuple):
    """The training documents, their words, and their distinct words."""

    n_docs: int
    n_words: int
    distinct: int

    @property
    def n_tokens(self) -> int:
        return self.n_words + self.n_docs


class Starts(NamedTuple):
    """How many words of the training documents start with each id, and how likely such a word is new.

    New words are expected about as often as words that were seen only once, but
    never more often than not: known words keep a share where all were seen once.
    """

    counts: np.ndarray
    new: np.ndarray


#: What each block is told of its distinct words: how often training documents have them, the log probability of
#: what comes after the first id, and their first and last ids.
ANSWERS = {"times": np.int64, "rest": np.float32, "first": np.int32, "last": np.int32}


def _answers(batches: Iterable[pa.RecordBatch], by: attention.Classes, speller: attention.Model,
             starts: Starts) -> Iterator[pa.RecordBatch]:
    """Tell each block what is known of its words; a bucket's own row comes before those of the blocks."""
    for batch in batches:
        told: list[tuple] = []
        for r in batch.to_pylist():
            words = r["words"].split(b" ")
            if r["block"] is None:
                number = dict(zip(words, range(len(words))))
                times, ids, lengths = np.frombuffer(r["times"], np.int64), unpacked(r["ids"]), unpacked(r["lengths"])
                end = np.cumsum(lengths) - 1
                first = ids[end - lengths + 1]
                new = starts.new[first]
                with np.errstate(divide="ignore"):  # a known word again, or one that is spelled anew
                    rest = np.logaddexp(np.log((1 - new) * times / np.maximum(starts.counts[first], 1)),
                                        np.log(new) + spell(ids, lengths, by, speller))
                known = times, rest.astype(np.float32), first, ids[end - 1]
                continue
            asked = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
            told.append((r["block"], r["bucket"], *[packed(x[asked]) for x in known]))
        if told:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*told), [pa.int64(), pa.int32(), *[pa.binary()] * len(ANSWERS)])],
                ["block", "bucket", *ANSWERS])


def told(row: dict, name: str, end: float) -> np.ndarray:
    """What a block was told of its distinct words, and the same of the end."""
    kind = ANSWERS[name]
    return np.concatenate([*[unpacked(x, kind) for x in row[name] or []], np.array([end], kind)])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def count_ids(counts: DataFrame, n_docs: int, n_ids: int) -> tuple[Corpus, Starts, np.ndarray]:
    """Measure the training documents; also count the ids of their distinct words."""
    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, n_ids), np.int64)
        for row in _rows(batches):
            times, lengths, ids = np.frombuffer(row["times"], np.int64), unpacked(row["lengths"]), unpacked(row["ids"])
            first, known = ids[np.cumsum(lengths) - lengths], times > 0
            np.add.at(total[0], first, times)
            total[1:] += [np.bincount(x, minlength=n_ids) for x in (
                first[times == 1], first[known], ids[np.repeat(known, lengths)])]
        found = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, total[:, found])], ["id", *names])

    names = ["n", "single", "distinct", "spelled"]
    total = np.zeros((4, n_ids), np.int64)
    for r in map_batches(counts, sums, "id long, n long, single long, distinct long, spelled long").groupBy("id").agg(
            *[F.sum(name).alias(name) for name in names]).collect():
        total[:, r.id] = r[1:]  # one row for each id of the vocabulary at most
    corpus = Corpus(n_docs, int(total[0].sum()), int(total[2].sum()))
    total[0, -1] = n_docs
    return corpus, Starts(total[0], (total[1] + 1) / (total[0] + total[1] + 2)), total[3]


#: What a model learns from at once: ids and whose they are; or words' first ids, whose they are, and the last ids.
Lesson = tuple[np.ndarray, ...]


def read_texts(row: dict, n_ids: int, chosen: np.ndarray | None = None) -> Lesson:
    """A block's documents, or the chosen ones, word by word."""
    places, sizes = unpacked(row["places"]), unpacked(row["sizes"], np.int64)
    if chosen is not None:
        places, sizes = places[np.repeat(chosen, sizes)], sizes[chosen]
    first, last = (told(row, name, n_ids - 1)[places] for name in ("first", "last"))
    return first, np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), last


def read_training_texts(rows: Iterable[dict], parts: range, n_ids: int) -> Iterator[Lesson]:
    """The training documents of some parts, word by word."""
    for row in rows:
        part = np.arange(len(row["held_out"])) % PARTS
        yield read_texts(row, n_ids, ~np.array(row["held_out"]) & (part >= parts[0]) & (part <= parts[-1]))


def read_training_words(rows: Iterable[dict], parts: range, n_ids: int) -> Iterator[Lesson]:
    """The distinct words of training documents, id by id, from the buckets of some parts."""
    def lesson() -> Lesson:
        lengths = np.concatenate([x for _, x in held])
        return np.concatenate([x for x, _ in held]), np.repeat(np.arange(len(lengths)), lengths)

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for row in rows:
        if row["bucket"] % PARTS in parts:
            lengths, known = unpacked(row["lengths"]), np.frombuffer(row["times"], np.int64) > 0
            held.append((unpacked(row["ids"])[np.repeat(known, lengths)], lengths[known]))
            if sum(len(x) for x, _ in held) >= SPELLED_TOGETHER:
                yield lesson()
                held.clear()
    if held:
        yield lesson()


def _averaged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average each chunk of rows, weighted by how much the tasks saw of each; a chunk's rows come together."""
    chunk = total = weight = None

    def out() -> pa.RecordBatch:
        mean = (total / np.maximum(weight, 1e-9)[:, None]).astype(np.float32)
        return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([mean.tobytes()])], ["chunk", "rows"])

    for r in _rows(batches):
        seen = np.frombuffer(r["seen"], np.float32)
        rows = np.frombuffer(r["rows"], np.float32).reshape(len(seen), -1) * seen[:, None].astype(np.float64)
        if r["chunk"] == chunk:
            total, weight = total + rows, weight + seen
        else:
            if chunk is not None:
                yield out()
            chunk, total, weight = r["chunk"], rows, seen.astype(np.float64)
    if chunk is not None:
        yield out()


def learn_attention(rows: DataFrame, by: attention.Classes,
                    read: Callable[[Iterable[dict], range, int], Iterator[Lesson]]) -> np.ndarray:
    """Train on everything that ``read`` finds in the rows, once.

    In each round every task starts from the same model and learns from its own
    rows; what they changed is averaged.
    """
    table = attention.Model.first(by).table
    for parts in ROUNDS:
        start = rows.sparkSession.sparkContext.broadcast((table, by))  # its size follows from the vocabulary

        def climb(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table, by = start.value
            model, squares = attention.Model(table.copy()), np.zeros(len(table), np.float32)
            seen = np.full(len(table), 1e-3, np.float32)
            for ids, owner, *last in read(_rows(batches), parts, model.n_ids):
                if not len(ids):
                    continue
                attention.run(ids, owner, by, model, squares, *last)
                for x in (ids, *last):
                    seen[:model.n_ids] += np.bincount(x, minlength=model.n_ids)
                seen[model.n_ids:] += len(ids)
            if seen[-1] > 1:
                change = model.table - table  # nothing for most ids, which takes little room in a shuffle
                for k in range(0, len(table), CHUNK):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k // CHUNK], pa.int32()), pa.array([change[k:k + CHUNK].tobytes()]),
                         pa.array([seen[k:k + CHUNK].tobytes()])], ["chunk", "rows", "seen"])

        learned = map_batches(rows, climb, "chunk int, rows binary, seen binary")
        mean = map_batches(learned.repartition("chunk").sortWithinPartitions("chunk"), _averaged, "chunk int, rows binary")
        found = sorted(mean.collect())
        if found:
            table = table + np.frombuffer(b"".join(r.rows for r in found), np.float32).reshape(table.shape)
        start.unpersist()
    return table


def _store(table: DataFrame, folder: str) -> DataFrame:
    table.write.option("compression", "zstd").parquet(folder)
    return table.sparkSession.read.parquet(folder)


def score_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Score every whole text, after learning from those that aren't held out.

    A document is held out if the CRC-32 of its id, as text, leaves 2 when
    divided by 7.  ``vocabulary`` is a byte-level BPE file of ranks.  Returns one row per
    input row: doc_id, held_out, n_tokens (words and one end), n_known (those
    that training documents have), train_tokens, base_score (the words' smoothed
    frequencies) and score (the model's log10 probability of the words).  A null
    or empty text has an end only; a null doc_id stays null and isn't held out;
    repeated rows are scored each; an empty table gives no rows.  Other columns
    are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()
    tokens = vocabulary_of(spec).tokens
    folder = fresh_folder(docs.sparkSession, "language-model")
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out(F.col("doc_id")).alias("held_out"), "text")
    cut = _store(map_batches(docs, _cut, f"block long, {BLOCK}, {COUNTS}"),
                 f"{folder}/cut")
    asked = cut.where("bucket IS NOT NULL").select("block", "bucket", "words", "times")
    cut = cut.where("bucket IS NULL").drop("bucket", "words", "times")
    counts = _store(map_batches(merged_counts(asked), lambda batches: _with_ids(batches, shared.value), SPELLED),
                    f"{folder}/counts")
    n_docs = cut.agg(F.coalesce(F.sum(F.size(F.filter("held_out", lambda x: ~x))), F.lit(0))).first()[0]
    corpus, starts, spelled = count_ids(counts, n_docs, len(tokens) + 1)
    by = attention.classes(tokens, spelled)
    speller = docs.sparkSession.sparkContext.broadcast((by, learn_attention(counts, by, read_training_words), starts))

    def answers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by, table, starts = speller.value
        return _answers(batches, by, attention.Model(table), starts)

    answered = map_batches(
        counts.unionByName(asked.drop("times"), allowMissingColumns=True).repartition("bucket")
        .sortWithinPartitions("bucket", F.col("block").asc_nulls_first()), answers,
        "block long, bucket int, " + ", ".join(f"{name} binary" for name in ANSWERS))
    answered = answered.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", *ANSWERS))).alias("told"))
    blocks = _store(cut.join(answered.select("block", *[f"told.{name}" for name in ANSWERS]), "block", "left"),
                    f"{folder}/blocks")

    by = attention.classes(tokens, starts.counts)
    model = docs.sparkSession.sparkContext.broadcast(
        (learn_attention(blocks.drop("doc_id", "times", "rest"), by, read_training_texts), by))
    distinct = corpus.distinct + bool(n_docs)  # with the end

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, by = model.value
        trained = attention.Model(table)
        for row in _rows(batches):
            first, owner, last = read_texts(row, trained.n_ids)
            places, times = unpacked(row["places"]), told(row, "times", corpus.n_docs)
            chance, begin = attention.run(first, owner, by, trained, last=last)
            score = (told(row, "rest", 0)[places] + chance - begin) / np.log(10)
            base = np.log10((times + 1) / (corpus.n_tokens + distinct + 1))[places]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_id"], pa.int64()), pa.array(row["held_out"], pa.bool_()),
                 pa.array(np.bincount(owner)), pa.array(np.bincount(owner, (times > 0)[places]).astype(np.int64)),
                 pa.array(np.bincount(owner, base)), pa.array(np.bincount(owner, score))],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return map_batches(blocks, scores, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                       "base_score double, score double").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(corpus.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def language_scores_job(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Score ``documents`` on the ids of the 50k byte-level vocabulary of ``$TOKENIZER_DIR``."""
    return score_documents(documents(spark, root),
                           vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
