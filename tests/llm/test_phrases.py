"""Collocations against plain counting, and the guarantee of the summaries."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from fleetlens.llm.phrases import Summary, collocations

RANDOM = random.Random(11)


def plain(rows, least, most):
    """All counts in one table, and every phrase scored by hand."""
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            cut = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(cut)
            for n in (1, 2, 3):
                counts.update((lang or "und", tuple(cut[i:i + n])) for i in range(len(cut) - n + 1))
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    found = {}
    for (lang, p), a in frequent.items():
        longer = [n for (other, q), n in frequent.items() if other == lang and len(q) == 3 > len(p) and p in (q[:2], q[1:])]
        if any(100 * n >= 50 * a for n in longer):
            continue
        parts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
        score, _, (l, r) = min((10**6 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(parts))
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return {(lang, k + 1, p.decode(), -a, l, r, words[lang], -s)
            for lang, best in found.items() for k, (s, a, p, l, r) in enumerate(sorted(best)[:most])}


def test_phrases_equal_plain_counts(spark):
    words = ["New", "york", "is", "Éa", "big", "日本", "the", "of"]
    texts = [" ".join(RANDOM.choice(words) + RANDOM.choice(["", "", "", ",", "\t", ".\n", " New York"]) for _ in range(n))
             for n in (3, 40, 900, 60, 5)]
    rows = [("en", texts[2]), ("de", texts[2]), (None, texts[1] * 3), ("und", texts[3]), ("en", texts[2]), ("en", texts[0]),
            ("fr", None), ("fr", ""), ("fr", "... ,,, \n"), ("en", "a " * 3000)]
    table = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], "lang string, text string, n long, size int, phrase string")
    for most in (2000, 7):
        found = [tuple(r) for r in collocations(table, most=most).collect()]
        assert len(found) == len(set(found)) and set(found) == plain(rows, 10, most)
    assert collocations(table.limit(0)).count() == 0


def test_summaries_lose_no_frequent_key_whatever_the_order():
    keys = np.array([k for k in range(40) for _ in range(k)] + list(range(1000, 4000)), np.uint64)
    np.random.default_rng(3).shuffle(keys)
    summary = Summary(len(keys) // 20 + 1)
    for start in range(0, len(keys), 50):
        summary.add(*np.unique(keys[start:start + 50], return_counts=True))
        summary.reduce()
        assert len(summary.keys) <= summary.capacity
    assert set(range(20, 40)) <= set(summary.reaching(20).tolist())
    assert summary.lost < 20
