"""Collocations: phrases whose words occur together more often than they do apart.

1. *Summaries.*  Every run of one to three words is hashed.  The hashes are
   dealt out into ranges, and each range keeps a Misra-Gries summary: counters
   that may be merged in any order and that, if there are more of them than the
   range's occurrences divided by the least count asked for, hold every run
   that reaches this count.
2. *Exact counts.*  The hashes that survive become a bit filter.  A second pass
   over the texts counts the runs that pass it, as text, so that neither a
   collision nor a counter's error has a part in the result.
3. *Scores.*  A phrase is cut into two parts where they are least tied to each
   other, and scored by its count squared over the product of theirs.

Each language has counts of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.batches import documents, map_batches, steps
from fleetlens.llm.shingles import mixed
from fleetlens.llm.word_sums import Numbers
from fleetlens.session import fresh_folder

#: Bytes of text of which each range of hashes has the runs, and the least number of ranges.
RANGE_BYTES, MIN_RANGES = 16 << 20, 1024
#: Bits of the filter for each range, and the most bits in all (256 MB, sent to every task).  A fuller
#: filter lets more rare phrases through to be counted; it never loses one.
RANGE_BITS, MAX_BITS = 17, 31
#: Text bytes that are cut into words at once.
TEXT_BYTES = 8 << 20
#: Entries that a summary takes up before it is reduced to its capacity.
PENDING = 1 << 20

#: Characters that end a piece of text.  All become the first, which is then a word of its own.
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
STOP = PIECE_ENDS[:1]
_ONE_STOP = bytes.maketrans(PIECE_ENDS, STOP * len(PIECE_ENDS))


def _cut(texts: list[str | None]) -> tuple[list[bytes], np.ndarray]:
    """Distinct words of the texts and the sequence of their numbers; 0 stands between pieces."""
    numbers = Numbers()
    numbers[STOP]
    joined = STOP.join((t or "").encode() for t in texts).lower().translate(_ONE_STOP)
    word = np.fromiter((numbers[w] for w in joined.replace(STOP, b" " + STOP + b" ").split()), np.int64)
    return list(numbers), word


def _runs(word: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where runs of 1, 2, ... words start that lie within a piece."""
    inside = word != 0
    start = inside
    for size in range(1, longest + 1):
        if size > 1:
            start = start[:-1] & inside[size - 1:]
        yield size, np.flatnonzero(start)


def _hashes(words: list[bytes], word: np.ndarray, starts: np.ndarray, size: int, lang: str) -> np.ndarray:
    """64-bit hashes of the runs of ``size`` words at ``starts``."""
    value = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    total = np.full(len(starts), xxhash.xxh3_64_intdigest(lang.encode(), size), np.uint64)
    for k in range(size):
        total = mixed(total + value[word[starts + k]])
    return total


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    for batch in steps(batches, limit=TEXT_BYTES):
        table = pa.Table.from_batches([batch])
        for lang in table.column("lang").unique().to_pylist():
            rows = table.filter(pc.equal(table.column("lang"), lang))
            yield (lang, *_cut(rows.column("text").to_pylist()))


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - (ranges.bit_length() - 1))).astype(np.int64)


def _summaries(batches: Iterable[pa.RecordBatch], longest: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Counts of the runs of some texts by range, and lastly how many runs each range was sent."""
    mass = np.zeros(ranges, np.int64)
    names = ["range", "mass", "hashes", "counts"]
    for lang, words, word in _by_language(batches):
        runs = [_hashes(words, word, starts, size, lang) for size, starts in _runs(word, longest)]
        hashes, counts = np.unique(np.concatenate(runs), return_counts=True)
        owner = _range_of(hashes, ranges)
        mass += np.bincount(owner, counts, ranges).astype(np.int64)
        found, first = np.unique(owner, return_index=True)
        ends = [*first[1:], len(hashes)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.nulls(len(found), pa.int64()),
             pa.array([hashes[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
             pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(first, ends)], pa.binary())], names)
    sent = np.flatnonzero(mass)
    yield pa.RecordBatch.from_arrays(
        [pa.array(sent, pa.int32()), pa.array(mass[sent], pa.int64()),
         pa.nulls(len(sent), pa.binary()), pa.nulls(len(sent), pa.binary())], names)


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, each too low by at most ``lost``.

    Each reduction takes the same amount from more counters than the capacity,
    so ``lost`` stays below the occurrences divided by the capacity.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._held = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._waiting.append((keys, counts))
        self._held += len(keys)
        if self._held >= PENDING:
            self.reduce()

    def reduce(self) -> None:
        """Merge what was added, then take so much from all counters that no more than the capacity are left."""
        parts = [(self.keys, self.counts), *self._waiting]
        self._waiting, self._held = [], 0
        self.keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        self.counts = np.bincount(place, np.concatenate([c for _, c in parts]), len(self.keys)).astype(np.int64)
        extra = len(self.keys) - self.capacity
        if extra > 0:
            taken = int(np.partition(self.counts, extra - 1)[extra - 1])
            self.lost += taken
            left = self.counts > taken
            self.keys, self.counts = self.keys[left], self.counts[left] - taken

    def reaching(self, least: int) -> np.ndarray:
        """Keys that may have occurred ``least`` times: all that did are among them."""
        self.reduce()
        return self.keys[self.counts + self.lost >= least]


def _filter_slices(batches: Iterable[pa.RecordBatch], least: int, ranges: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Merge each range's summaries, whose rows come one after another, into its slice of the filter."""
    current, mass, summary = None, 0, None
    slice_bits = (1 << bits) // ranges

    def done() -> pa.RecordBatch:
        keys = summary.reaching(least)
        places = (keys >> np.uint64(64 - bits)).astype(np.int64) - current * slice_bits
        flags = np.zeros(slice_bits, bool)
        flags[places] = True
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()),
                                           pa.array([np.packbits(flags).tobytes()], pa.binary())], ["range", "flags"])

    for batch in batches:
        for number, sent, hashes, counts in zip(*(batch.column(c) for c in ("range", "mass", "hashes", "counts"))):
            if number.as_py() != current:
                if summary:
                    yield done()
                current, mass, summary = number.as_py(), 0, None
            if hashes.is_valid:
                summary = summary or Summary(mass // least + 1)
                summary.add(np.frombuffer(hashes.as_buffer(), np.uint64),
                            np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64))
            else:
                mass += sent.as_py()  # these rows come before the range's counts
    if summary:
        yield done()


def frequent_filter(texts: DataFrame, longest: int, least: int) -> np.ndarray:
    """A bit filter that every run of words with ``least`` occurrences or more passes (first pass)."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(MIN_RANGES, 1 << (size // RANGE_BYTES).bit_length())
    bits = max(min(MAX_BITS, ranges.bit_length() - 1 + RANGE_BITS), ranges.bit_length() + 2)
    sent = map_batches(texts, lambda batches: _summaries(batches, longest, ranges),
                       "range int, mass long, hashes binary, counts binary")
    merged = map_batches(sent.repartition("range").sortWithinPartitions("range", F.col("mass").desc_nulls_last()),
                         lambda batches: _filter_slices(batches, least, ranges, bits), "range int, flags binary")
    flags = np.zeros((ranges, (1 << bits) // ranges // 8), np.uint8)
    for row in merged.toLocalIterator():
        flags[row["range"]] = np.frombuffer(row["flags"], np.uint8)
    return flags.ravel()


def _counted(batches: Iterable[pa.RecordBatch], longest: int, flags: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs that pass the filter, as text, with their occurrences in some texts; size 0 has all words."""
    bits = np.uint64(64 - (len(flags) * 8).bit_length() + 1)

    def rows(lang: str, size: int, phrases: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(phrases), pa.string()), pa.array([size] * len(phrases), pa.int32()),
             pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
            ["lang", "size", "phrase", "n"])

    for lang, words, word in _by_language(batches):
        yield rows(lang, 0, [b""], np.array([(word != 0).sum()]))
        for size, starts in _runs(word, longest):
            place = (_hashes(words, word, starts, size, lang) >> bits).astype(np.int64)
            starts = starts[(flags[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1]
            run = word[starts]
            for k in range(1, size):  # number the distinct runs, a word at a time
                run = np.unique(run, return_inverse=True)[1] * len(words) + word[starts + k]
            _, first, counts = np.unique(run, return_index=True, return_counts=True)
            if len(first):
                columns = [[words[i] for i in word[starts[first] + k]] for k in range(size)]
                yield rows(lang, size, list(map(b" ".join, zip(*columns))), counts)


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """Exact counts of all runs of up to ``longest`` words that occur ``least`` times or more.

    Returns lang, size (words), phrase (joined by spaces) and n, and for each
    language a row of size 0 with the number of all its words.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    flags = docs.sparkSession.sparkContext.broadcast(frequent_filter(texts, longest, least))
    counted = map_batches(texts, lambda batches: _counted(batches, longest, flags.value),
                          "lang string, size int, phrase string, n long")
    return (counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("size") == 0)))


def _scored(counts: DataFrame) -> DataFrame:
    """Phrases with the counts of both parts at their weakest cut."""
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    parts = counts.where("size > 0")
    words, k = F.split("phrase", " ", -1), F.col("k")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", F.array_join(F.slice(words, 1, k), " ").alias("first"),
        F.array_join(F.slice(words, k + 1, F.col("size") - k), " ").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    # decimals of 38 digits hold the products of counts of up to 16
    score = F.expr("CAST(a AS DECIMAL(16, 0)) * CAST(a AS DECIMAL(16, 0)) * 1000000"
                   " DIV (CAST(l AS DECIMAL(16, 0)) * CAST(r AS DECIMAL(16, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "size", "phrase", "a").agg(weakest).select("lang", "size", "phrase", "a", "cut.*")


def _without_parts(scored: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase."""
    size, words = F.col("size"), F.split("phrase", " ", -1)
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.array_join(F.slice(words, at, n), " "))))
    longer = (scored.where("size > 2").select("lang", F.col("a").alias("longer"), F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    return scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * percent, F.lit(True)))


def _first_of_each(phrases: DataFrame, most: int) -> DataFrame:
    """Number the best ``most`` phrases of each language.

    One language may have nearly all of them, so the best of many random parts
    of it are found first.
    """
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = max(1, round((phrases.count() / most) ** 0.5))
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    ahead = (phrases.withColumn("part", part)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
             .where(F.col("rank") <= most))
    return (ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
            .where(F.col("rank") <= most))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000,
                 part_percent: int = 50) -> DataFrame:
    """The best phrases of each language, of two to ``longest`` words.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends,
    and into words at spaces and tabs.  A phrase occurs ``least`` times at
    least and is left out if a longer one has ``part_percent`` of its
    occurrences or more.  The score is in millionths; equal scores are ordered
    by count, then by the phrase's bytes.

    Returns lang, rank, phrase, a (its count), l and r (counts of its parts at
    the weakest cut), n (all words of the language) and score.  A null text is
    empty and a null language is ``und``; repeated rows count each time; an
    empty table gives no rows; other columns are ignored.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "phrases")
    phrase_counts(docs, longest, least).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    _without_parts(_scored(counts), part_percent).write.parquet(f"{folder}/scored")
    best = _first_of_each(spark.read.parquet(f"{folder}/scored"), most)
    return best.join(counts.where("size = 0").select("lang", "n"), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The best 2000 phrases of each language of ``documents``."""
    return collocations(documents(spark, root))
