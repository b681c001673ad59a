"""Exact byte-pair encoding and decoding of documents.

A pre-token's encoding is found by dynamic programming over its prefixes, not
by repeated merging.  For every prefix exactly one vocabulary token can come
last in the prefix's encoding.  An Aho-Corasick automaton over the vocabulary
follows its suffix links to list the tokens that end at each position; a token
is the last one if it may follow the last token of the prefix before it.  Two
tokens may stand side by side if no merge across their border would have come
first, which their merge trees tell.  Back-pointers from the end give the ids.

The operator reads byte-level BPE vocabularies in the ``tokenizers`` library's
JSON format and gives the ids of that library.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import documents, list_array, map_batches, steps, texts

#: How byte-level BPE vocabularies cut a text into pre-tokens.
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Distinct pre-tokens and words that one task remembers before it starts anew.
REMEMBERED = 150_000
#: Longer pre-tokens are solved prefix by prefix; in others only those prefixes are that the end asks for.
DEEPEST = 100
#: Marks that are a pre-token of their own after a word's letters.
MARKS = frozenset(".,;:!?")


@lru_cache(1)
def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others, in order,
    for the characters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class BytePairEncoder:
    """Encodes and decodes texts with one vocabulary; see the module's text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        if spec["model"]["type"] != "BPE" or spec.get("normalizer"):
            raise ValueError("a byte-level BPE vocabulary without a normalizer is needed")
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        if len({a + b for a, b in merges}) != len(merges):
            raise ValueError("two merges make the same token")
        self.rank = {(self.vocab[a], self.vocab[b]): k for k, (a, b) in enumerate(merges)}
        self.parts = {self.vocab[a + b]: (self.vocab[a], self.vocab[b], k)
                      for k, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.cut = (re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
                    if self.special else None)
        letters = byte_letters()
        self.letters = dict(enumerate(letters))
        self.pretokens = regex.compile(PRETOKEN)
        self.edges: tuple[dict, dict] = {}, {}
        self.automaton = ahocorasick.Automaton()
        for text, token in self.vocab.items():
            if self._reachable(token):
                self.automaton.add_word(text, [(len(text), token)])
        self.automaton.make_automaton()
        for text, suffixes in self.automaton.items():  # a token's suffixes that are tokens too, longest first
            suffixes += [found[0] for end, found in self.automaton.iter(text) if end == len(text) - 1][1:]
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.bytes_of = {token: bytes(byte_of[c] for c in text) for text, token in self.vocab.items()}
        self.bytes_of |= {token: text.encode() for text, token in self.special.items()}
        self.fits = Neighbours(self)
        self.forget()

    def forget(self) -> None:
        """Drop the words that were remembered; which tokens fit together is true of any text."""
        self.known = Remembered(self)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts that once stood at the token's left (0) or right (1) edge, each with
        the rank of the merge that used it up; the token itself is never used up."""
        found = self.edges[side].get(token)
        if found is None:
            found = [(token, float("inf"))]
            part = token
            while part in self.parts:
                used, part = self.parts[part][2], self.parts[part][side]
                found.append((part, used))
            self.edges[side][token] = found
        return found

    def _keep_apart(self, left: int, right: int, until: float) -> bool:
        """True if no merge across the border comes before ``until`` and before the
        merges that made the two tokens.  Of equal merges the leftmost comes first."""
        rank, right_edge = self.rank, self._edge(right, 0)
        for a, a_until in self._edge(left, 1):
            for b, b_until in right_edge:
                if (a, b) in rank and (k := rank[a, b]) < a_until and k <= b_until and k < until:
                    return False
        return True

    def _reachable(self, token: int) -> bool:
        """True if merging the token's own characters ends in the token."""
        if token not in self.parts:
            return True
        left, right, rank = self.parts[token]
        return self._keep_apart(left, right, rank) and self._reachable(left) and self._reachable(right)

    def _last_token(self, end: int, longest: dict, last: dict) -> tuple[int, int]:
        """The last token, and its length, of the prefix that ends at a place; prefixes that it asks for are kept in ``last``."""
        for found in longest[end]:
            before = end - found[0]
            if before < 0 or self.fits[(last.get(before) or self._last_token(before, longest, last))[1]][found[1]]:
                break
        last[end] = found
        return found

    def encode_pretoken(self, pretoken: str) -> list[int]:
        """Ids of one pre-token, by the last token of each of its prefixes."""
        word = pretoken.encode().decode("latin-1").translate(self.letters)
        longest = dict(reversed([*self.automaton.iter(word)]))  # the longest token that ends at each place
        last: dict[int, tuple[int, int]] = {}
        for end in range(len(word) - 1) if len(word) > DEEPEST else ():
            self._last_token(end, longest, last)
        ids, end = [], len(word) - 1
        while end >= 0:
            length, token = last.get(end) or self._last_token(end, longest, last)
            ids.append(token)
            end -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as an int32 array; a special token's string gives that token."""
        known = self.known
        if self.cut and self.cut.search(text):
            parts = self.cut.split(text)
            return np.concatenate([np.array([self.special[x]], np.int32) if k % 2 else self.encode(x)
                                   for k, x in enumerate(parts)])
        return np.frombuffer(b"".join(map(known.__getitem__, words(text))), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the ids stand for, special tokens included."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


class Neighbours(dict):
    """For each token, which tokens may follow it: found when asked for, and at most ``4 * REMEMBERED`` pairs."""

    def __init__(self, encoder: BytePairEncoder):
        self.encoder, self.pairs = encoder, 0

    def __missing__(self, token: int) -> Followers:
        self[token] = found = Followers(self, token)
        return found


class Followers(dict):
    """Whether each token may follow ``left``."""

    def __init__(self, all_pairs: Neighbours, left: int):
        self.all_pairs, self.left = all_pairs, left

    def __missing__(self, right: int) -> bool:
        pairs = self.all_pairs
        if pairs.pairs >= 4 * REMEMBERED:
            pairs.clear()
            pairs.pairs = 0
        pairs.pairs += 1
        self[right] = fit = pairs.encoder._keep_apart(self.left, right, float("inf"))
        return fit


class Remembered(dict):
    """Ids of words and pre-tokens, as the bytes of an int32 array.

    At most twice ``REMEMBERED`` are held: when the newer half is full, it
    replaces the older one.
    """

    def __init__(self, encoder: BytePairEncoder):
        self.encoder, self.older = encoder, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word[0] == " " and word[1:].isalpha():
                parts = [word]
            elif word[0] == " " and word[-1] in MARKS and word[1:-1].isalpha():
                parts = [word[:-1], word[-1]]
            else:
                parts = self.encoder.pretokens.findall(word)
            ids = (array("i", self.encoder.encode_pretoken(word)).tobytes() if len(parts) == 1
                   else b"".join([self[x] for x in parts]))
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


#: A space that ends a word.  A pre-token always starts there.
WORD_END = re.compile(r"(?<=\S) ")
LOOSE_SPACE = re.compile(r"\s ")


def words(text: str) -> list[str]:
    """Cut a text where a pre-token surely starts: at each space after a word."""
    loose = text[:1] == " " or LOOSE_SPACE.search(text)
    first, *others = WORD_END.split(text) if loose else text.split(" ")
    return ([first] if first else []) + [" " + x for x in others]


@lru_cache(1)
def encoder_of(spec: str) -> BytePairEncoder:
    """The vocabulary's encoder, which a Python worker keeps from task to task."""
    return BytePairEncoder(spec)


def encode_batches(batches: Iterable[pa.RecordBatch], spec: str, decode: bool) -> Iterator[pa.RecordBatch]:
    encoder = encoder_of(spec)
    try:
        for batch in steps(batches):
            ids = [encoder.encode(t) for t in texts(batch)]
            columns = {"doc_id": batch.column("doc_id"),
                       "ids": list_array(np.concatenate(ids), [len(x) for x in ids], pa.int32())}
            if decode:
                columns["decoded"] = pa.array([encoder.decode(x.tolist()) for x in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)
    finally:
        encoder.forget()


def encode_documents(docs: DataFrame, vocabulary: str, decode: bool = True) -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``vocabulary`` is the path of a byte-level BPE vocabulary (``tokenizers``
    JSON), read where the job is started.  Returns one row per input row:
    doc_id, ids array<int>, and decoded string if ``decode``.  A null or empty
    text has no ids and decodes to the empty text; a null doc_id stays null;
    repeated rows are encoded each; an empty table gives no rows.  Other
    columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary, a few MB
    return map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
        lambda batches: encode_batches(batches, spec.value, decode),
        "doc_id long, ids array<int>" + ", decoded string" * decode)


def encoded_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts and digests of each document's ids and decoded text."""
    return encode_documents(docs, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def encoded_digests_job(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Encode ``documents`` with the 50k byte-level vocabulary of ``$TOKENIZER_DIR``."""
    return encoded_digests(documents(spark, root),
                           vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
