"""Quality rules for documents, tried in the order that rejects most for least work.

A document is kept if no rule rejects it, so the order of the rules never
changes a verdict, only the time it takes.  Each rule's cost and the share of
documents that it rejects are measured on a small sample; the rules then run as
a cascade, by rejections per second, that stops at the first rejection.

Two limits come before the cascade: fewer than 20 words, or more than 30 % of
the words inside 8-word passages that occur twice in the document.
"""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import documents, map_batches, steps, texts

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in a passage whose repetition counts.
PASSAGE = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
#: Documents on which the rules' cost and selectivity are measured.
SAMPLE_ROWS = 500

#: A rule says whether it rejects a text, given its whole text and its number of words.
Rule = Callable[[str, int], bool]


def word_chars(text: str) -> int:
    """Characters (code points) that aren't white space."""
    return len(text) - sum(map(text.count, WHITE_SPACE))


def symbols(text: str) -> int:
    return sum(map(text.count, SYMBOLS))


def full_lines(text: str) -> list[str]:
    """Lines that hold a word."""
    return [x for x in text.split("\n") if x.strip(WHITE_SPACE)]


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = full_lines(text)
    return len(lines) - len(set(lines))


def too_many_symbols(text: str, n_words: int) -> bool:
    """More than one symbol in ten words, as in markup, tables and junk."""
    return 10 * symbols(text) > n_words


def odd_word_length(text: str, n_words: int) -> bool:
    """A mean word length outside 3 to 10 characters."""
    return not 3 * n_words <= word_chars(text) <= 10 * n_words


def too_many_repeated_lines(text: str, n_words: int) -> bool:
    """More than half of the lines repeat an earlier one."""
    return 2 * repeated_lines(text) > len(full_lines(text))


def too_few_letters(text: str, n_words: int) -> bool:
    """Fewer than 80 % of the words hold a letter."""
    return 10 * sum(w.isalpha() or any(map(str.isalpha, w)) for w in text.split()) < 8 * len(text.split())


def mostly_bullets(text: str, n_words: int) -> bool:
    """More than 90 % of the lines start with a bullet."""
    lines = full_lines(text)
    return 10 * sum(x.lstrip()[:1] in tuple("-*•‣·") for x in lines) > 9 * len(lines)


def mostly_cut_off(text: str, n_words: int) -> bool:
    """More than 30 % of the lines end in an ellipsis."""
    lines = full_lines(text)
    return 10 * sum(x.rstrip().endswith(("...", "…")) for x in lines) > 3 * len(lines)


def stutters(text: str, n_words: int) -> bool:
    """More than a fifth of the words repeat the word before them."""
    found = text.split()
    return 5 * sum(a == b for a, b in zip(found, found[1:])) > len(found)


RULES: tuple[Rule, ...] = (too_many_symbols, odd_word_length, too_many_repeated_lines, too_few_letters,
                           mostly_bullets, mostly_cut_off, stutters)


def trial(sample: Sequence[str], rules: Sequence[Rule]) -> list[tuple[int, float]]:
    """How many texts each rule rejects, and the seconds that it takes."""
    sized, found = [(t, len(t.encode().split())) for t in sample], []
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(rule(t, n) for t, n in sized)
        found.append((rejected, time.perf_counter() - began))
    return found


def passes(text: str, n_words: int, cascade: Sequence[Rule]) -> bool:
    return not any(rule(text, n_words) for rule in cascade)


def repeated_words(cut: list[list[bytes]], length: int = PASSAGE) -> np.ndarray:
    """For each text's words: how many lie in passages of ``length`` words that it holds twice.

    Passages are compared by 64-bit sums of random numbers, one for each distinct word.
    """
    numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
    word = np.fromiter((numbers[w] for ws in cut for w in ws), np.int64)
    sizes = np.array([len(ws) for ws in cut], np.int64)
    if len(word) < length:
        return np.zeros(len(cut), np.int64)
    rng = np.random.default_rng(7)
    value = rng.integers(0, 2**64, len(numbers), np.uint64)[word]
    factors = rng.integers(0, 2**63, length, np.uint64) * np.uint64(2) + np.uint64(1)
    windows = len(word) - length + 1
    owner = np.repeat(np.arange(len(cut)), sizes)
    total = rng.integers(0, 2**64, len(cut), np.uint64)[owner[:windows]]
    for k in range(length):
        total += value[k:k + windows] * factors[k]
    inside = np.flatnonzero(owner[:windows] == owner[length - 1:])
    order = inside[np.argsort(total[inside], kind="stable")]
    same = total[order[1:]] == total[order[:-1]]
    found = np.union1d(order[1:][same], order[:-1][same])
    change = np.zeros(len(word) + 1, np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, found + length, -1)
    return np.bincount(owner, np.cumsum(change[:-1]) > 0, len(cut)).astype(np.int64)


def measure(batches: Iterable[pa.RecordBatch], cascade: Sequence[Rule]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        whole = texts(batch)
        cut = [t.encode().split() for t in whole]  # bytes are split at ASCII white space only
        n_words = np.array([len(ws) for ws in cut], np.int64)
        repeat = repeated_words(cut)
        failed = (n_words < MIN_WORDS) | (100 * repeat > MAX_REPEAT_PERCENT * n_words)
        kept = [not f and passes(t, n, cascade) for t, n, f in zip(whole, n_words.tolist(), failed)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words), pa.array(map(word_chars, whole), pa.int64()),
             pa.array(map(symbols, whole), pa.int64()), pa.array(map(repeated_lines, whole), pa.int64()),
             pa.array(repeat), pa.array(failed), pa.array(kept, pa.bool_())],
            ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept"])


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Order the rules by rejections per second on at most ``sample_rows`` documents.

    They are tried where the documents are; only counts and times come back.
    """
    def tried(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            rejected, seconds = zip(*trial(texts(batch), rules))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(rejected, pa.int64()),
                                              pa.array(seconds, pa.float64())], ["rule", "rejected", "seconds"])

    sample = docs.where(F.length("text") > 0).select("text").limit(sample_rows)
    sums = map_batches(sample, tried, "rule int, rejected long, seconds double").groupBy("rule").agg(
        F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()
    worth = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in sums}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -worth.get(k, 0))]


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES,
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Statistics and a verdict for every document.

    Words are runs of anything but ASCII white space.  Returns one row per
    input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too short or too repetitive) and kept.  A null
    or empty text has no words and fails; a null doc_id stays null; repeated
    rows are judged each; an empty table gives no rows.  Other columns are
    ignored.  The sample sets the order of the rules, never a verdict.
    """
    cascade = order_rules(docs, rules, sample_rows)
    return map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), lambda batches: measure(batches, cascade),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`judge_quality` would keep."""
    cascade = order_rules(docs, rules, sample_rows)

    def good(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            verdicts = next(measure([pa.RecordBatch.from_arrays(
                [pa.nulls(batch.num_rows, pa.int64()), batch.column("text")], ["doc_id", "text"])], cascade))
            yield batch.filter(verdicts.column("kept"))

    return map_batches(docs, good, docs.schema)


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge the whole ``documents`` table."""
    return judge_quality(documents(spark, root))
