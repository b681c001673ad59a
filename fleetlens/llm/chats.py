"""Conversations as training text, with the parts that a model is to learn from.

A template says what is written for each turn and which parts count for the
loss.  Texts can't be mistaken for the template's marks: a backslash is put
into every control string inside them, and taken out when the text is read
back.  A finite-state machine over the roles tells whether the turns come in a
valid order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns of a conversation that are put together first; a conversation may have any number of them.
BLOCK_TURNS = 1000
BROKEN = "broken"


@dataclass(frozen=True)
class Template:
    """How turns are written: ``turn`` role ``text`` the text ``end``."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    #: Strings that tokenizers or other templates read as marks.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    #: Roles whose texts count for the loss.
    learned: tuple[str, ...] = ("assistant",)
    #: The roles that may follow each role; a conversation starts after "".
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    #: Roles that may have the last word.
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        marks = self.controls()
        if any(first in mark[1:] + "\\" for first in {m[:1] for m in marks} for mark in marks):
            raise ValueError("the first character of a control string may not occur within one")

    def controls(self) -> tuple[str, ...]:
        return self.turn, self.text, self.end, *self.reserved

    def _inside(self, taken: str) -> str:
        """Pattern of the place behind a control string's first character, with any backslashes."""
        return "|".join(f"(?<={re.escape(c[0])}){taken}(?=\\\\*{re.escape(c[1:])})" for c in self.controls())

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(r"\\"), "")


def _state_after(template: Template, start: str, roles: Column) -> Column:
    """The last of ``roles`` if each may follow the one before it, else ``BROKEN``."""
    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, others in template.follows.items() for b in others])
    return F.aggregate(roles, F.lit(start), lambda state, role: F.when(
        F.array_contains(allowed, F.concat(state, F.lit("\n"), role)), role).otherwise(F.lit(BROKEN)))


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Write each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, segments (text and whether it counts for the loss; their
    texts joined are the training text), and valid (whether the order of roles
    is).  Conversations in an invalid order are written all the same.

    Turns are ordered by number, then by role and text; missing numbers come
    first, and repeated rows are turns of their own.  A null role or text is
    empty.  Rows without a conv_id are one conversation.  An empty table gives
    no rows; other columns are ignored.
    """
    states = ["", *template.follows.keys() - {""}]
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # turns next to each other first, so that a long conversation is not put together by one task alone
    blocks = (rows.groupBy("conv_id", F.expr(f"turn DIV {BLOCK_TURNS}").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        header = F.concat(F.lit(template.turn), template.escape(t["role"]), F.lit(template.text))
        return F.array(segment(header, F.lit(False)),
                       segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
                       segment(F.lit(template.end), F.lit(False)))

    after = F.create_map(*[c for s in states for c in (F.lit(s), _state_after(template, s, F.col("turns.role")))])
    blocks = blocks.select("conv_id", "block", F.flatten(F.transform("turns", written)).alias("segments"),
                           F.map_entries(after).alias("after"))
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "segments", "after"))).alias("b"))
    final = F.aggregate("b", F.lit(""), lambda state, b: F.coalesce(
        F.element_at(F.map_from_entries(b["after"]), state), F.lit(BROKEN)))
    return whole.select("conv_id", F.flatten("b.segments").alias("segments"), final.isin(*template.last).alias("valid"))


def training_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """Role and text of each turn of a training text."""
    pieces = F.split(formatted, re.escape(template.turn), -1)
    return F.transform(F.slice(pieces, 2, F.size(pieces)), lambda p: F.struct(
        template.unescape(F.substring_index(p, template.text, 1)).alias("role"),
        template.unescape(F.substring_index(F.substring_index(p, template.text, -1), template.end, 1)).alias("text")))


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text that counts for the loss."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")


def chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests of the turns and of the learned text, read back from the written conversations."""
    chats = format_chats(turns, template).select("conv_id", "valid", "segments",
                                                 training_text(F.col("segments")).alias("formatted"))
    read = chats.select("conv_id", "valid", F.length("formatted").cast("long").alias("formatted_chars"),
                        read_turns(F.col("formatted"), template).alias("turns"),
                        learned_text(F.col("segments"), template).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "valid")
