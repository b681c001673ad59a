"""Passages of a text that match patterns, as native column expressions.

A span is a struct of start, rank, end, kind and found.  Positions count code
points; the end is exclusive.  ``rank`` orders kinds that start together.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.files import let

SPAN = "struct<start:int,rank:int,end:int,kind:string,found:string>"
#: ASCII white space between words.
GAP = r"[\x20\x09-\x0D]+"
#: Lookup tables are sent to every task up to this size, else joined by a shuffle.
BROADCAST_BYTES = 64 << 20
#: Spans that are handled one after another; longer lists are cut into blocks of as many.
BLOCK = 256


class Kind(NamedTuple):
    """A kind of span: all leftmost non-overlapping matches of ``pattern`` that ``keep`` accepts.

    Patterns start a run of characters at its first one only and never give
    back what they took, so that they take time in proportion to the text.
    ``hint`` is a cheaper pattern that every text with a match also matches.
    """

    name: str
    pattern: str
    keep: Callable[[Column], Column]
    hint: str


def _in_blocks(values: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` values."""
    last = F.greatest(F.floor((F.size(values) - 1) / BLOCK), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(values, k * BLOCK + 1, F.lit(BLOCK)))


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """0 and what ``add`` makes of it with the first value, with the first two, ..."""
    return F.aggregate(values, F.array(F.lit(0)),
                       lambda done, x: F.concat(done, F.array(add(F.element_at(done, -1), x).cast("int"))))


def matches(text: Column, pattern: Column | str, kind: str, rank: int, keep: Callable[[Column], Column]) -> Column:
    """Spans of all matches of a pattern that ``keep`` accepts.

    They are placed by the lengths of the matches and of the gaps between them.
    Lengths are added up in blocks first, and then within each, as a text may
    have any number of matches and arrays grow by being copied.
    """
    found = F.regexp_extract_all(text, F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(0))
    pieces = F.filter(F.zip_with(found, F.split(text, pattern, -1), lambda m, gap: F.struct(
        m.alias("found"), F.length(gap).alias("gap"), (F.length(gap) + F.length(m)).alias("length"))),
        lambda piece: piece["found"].isNotNull())

    def add(state: Column, piece: Column) -> Column:
        start, end = (state["at"] + piece["gap"]).cast("int"), (state["at"] + piece["length"]).cast("int")
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), piece["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(keep(piece["found"]), F.concat(state["out"], F.array(span)))
                        .otherwise(state["out"]).alias("out"))

    def placed(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda b: F.aggregate(b["length"], F.lit(0), lambda n, x: n + x))
        starts = F.slice(_running(lengths, lambda n, x: n + x), 1, F.size(blocks))
        return F.flatten(F.zip_with(blocks, starts, lambda b, at: F.aggregate(
            b, F.struct(at.alias("at"), F.array().cast(f"array<{SPAN}>").alias("out")), add, lambda state: state["out"])))

    return let(let(pieces, _in_blocks), placed)


def find(text: Column, kinds: tuple[Kind, ...]) -> Column:
    """All spans of the kinds, by start and then by the kinds' order.  A null text has none."""
    none = F.array().cast(f"array<{SPAN}>")
    return F.array_sort(F.concat(*[F.when(text.rlike(k.hint), matches(text, k.pattern, k.name, rank, k.keep)).otherwise(none)
                                   for rank, k in enumerate(kinds)]))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with each span replaced by its label.

    ``spans`` are ordered by start.  Where they overlap, all their characters
    go and the first one's label stays.
    """
    def block(found: Column, at: Column) -> Column:
        """The text from ``at`` to the end of these spans."""
        def add(part: Column) -> Column:
            def step(state: Column, span: Column) -> Column:
                free = span["start"] >= state["at"]
                between = F.substring(part, state["at"] - at + 1, span["start"] - state["at"])
                return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
                    free, F.concat(state["out"], between, label(span))).otherwise(state["out"]).alias("out"))
            return F.aggregate(found, F.struct(at.alias("at"), F.lit("").alias("out")), step, lambda state: state["out"])
        return let(F.substring(text, at + 1, F.greatest(F.array_max(found["end"]) - at, F.lit(0))), add)

    def whole(blocks: Column) -> Column:
        def joined(ends: Column) -> Column:
            rest = F.substring(text, F.element_at(ends, -1) + 1, F.length(text))
            return F.concat(F.array_join(F.zip_with(blocks, F.slice(ends, 1, F.size(blocks)), block), ""), rest)
        return let(_running(F.transform(blocks, lambda b: F.array_max(b["end"])), F.greatest), joined)

    return F.when(F.size(spans) > 0, let(let(spans, _in_blocks), whole)).otherwise(text)


def lookup(table: DataFrame, row_bytes: int) -> DataFrame:
    """The table, marked to be sent to every task if its rows, of about so many bytes, are few."""
    return F.broadcast(table) if table.count() * row_bytes <= BROADCAST_BYTES else table


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def replace_in_texts(docs: DataFrame, found: DataFrame, label: Callable[[Column], Column]) -> DataFrame:
    """``docs``, all columns and rows, with the spans of ``found`` (text_hash, spans) replaced in ``text``."""
    key, held = unused_name(docs, "text_hash"), unused_name(docs, "spans_found")
    few = lookup(found.select(F.col("text_hash").alias(key), F.col("spans").alias(held)), 200)
    clean = F.when(F.col(held).isNotNull(), masked(F.col("text"), F.col(held), label)).otherwise(F.col("text"))
    return (docs.withColumn(key, F.xxhash64(F.coalesce("text", F.lit("")))).join(few, key, "left")
            .withColumn("text", clean).select(docs.columns))
