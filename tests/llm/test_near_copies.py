"""Near copies against comparing all pairs, in dense groups of edited texts."""

from __future__ import annotations

import random

import pytest

from fleetlens.llm import near_copies

ROWS = "doc_id long, text string"


def edited(words, edits, random_):
    words = list(words)
    for _ in range(edits):
        words[random_.randrange(len(words))] = f"new{random_.randrange(10**9)}"
    return " ".join(words)


def brute_force(texts):
    """The smallest id of each document's group, from all pairs."""
    sets = {}
    for k, text in texts:
        words = text.lower().split()
        sets[k] = {tuple(words[i:i + 4]) for i in range(len(words) - 3)}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: find(k) for k in sets}


@pytest.mark.parametrize("length", [60, 110])
def test_dense_groups_equal_brute_force(spark, length):
    random_ = random.Random(length)
    first = [f"w{k}" for k in range(length)]
    second = edited(first, length // 25, random_).split()  # another version, too far from the first
    texts = [edited(base, random_.randrange(1, 6), random_) for base in (first, second) for _ in range(110)]
    texts += [edited(t.split(), 1, random_) for t in texts[::7]]  # copies of copies
    rows = list(enumerate(texts))
    random_.shuffle(rows)
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(spark.createDataFrame(rows, ROWS)).collect()}
    assert found == brute_force(rows)


def test_fewer_pairs_than_documents_are_compared_in_a_large_group(spark, monkeypatch):
    random_, base, counts = random.Random(2), [f"w{k}" for k in range(100)], []
    remaining = near_copies._remaining

    def counted(*args):
        pairs = remaining(*args)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_copies, "_remaining", counted)
    rows = [(k, edited(base, random_.randrange(1, 5), random_)) for k in range(900)]
    near_copies.near_copies(spark.createDataFrame(rows, ROWS)).count()
    assert counts[0] < len(rows)
