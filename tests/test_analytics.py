"""Approximate jobs stay within their error bounds; graph jobs match brute force."""

from __future__ import annotations

import itertools
import math

import pytest
from fleetlens.plans import modules
from fleetlens.plans.usage import module_usage, surface_totals
from fleetlens.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    root = f"{data_dir}/odd"
    return {n: read_table(spark, root, n) for n in
            ("installs", "known_modules", "module_last_seen", "surface_last_seen")}


def test_approx_module_usage_within_bound(odd):
    exact = {(r.type, r.module): r.user_count for r in
             module_usage(odd["known_modules"], odd["module_last_seen"]).collect()}
    approx = {(r.type, r.module): r.user_count for r in
              modules.approx_module_usage(odd["known_modules"], odd["module_last_seen"]).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert (approx[key] == 0) if n == 0 else abs(approx[key] - n) <= 0.05 * n


def test_approx_surface_totals_within_bound(odd):
    exact = sorted((r.description or "", r["count"]) for r in surface_totals(odd["surface_last_seen"]).collect())
    approx = sorted((r.description or "", r["count"]) for r in
                    modules.approx_surface_totals(odd["surface_last_seen"]).collect())
    assert len(exact) == len(approx)
    for (d1, n), (d2, m) in zip(exact, approx):
        assert d1 == d2 and abs(n - m) <= max(0.05 * n, 0 if n >= 100 else n)


def _brute_pairs(odd, min_shared):
    sightings = modules.recent_sightings(odd["known_modules"], odd["module_last_seen"])
    users: dict = {}
    for r in sightings.select("module", "user_id").distinct().collect():
        users.setdefault(r.module, set()).add(r.user_id)
    out = {}
    for a, b in itertools.combinations(sorted(users), 2):
        shared = len(users[a] & users[b])
        if shared >= min_shared:
            out[(a, b)] = (shared, shared / len(users[a] | users[b]))
    return out


def test_co_usage_pairs_match_brute_force(odd):
    got = {(r.module_a, r.module_b): (r.shared_users, round(r.jaccard, 9)) for r in
           modules.co_usage_pairs(odd["known_modules"], odd["module_last_seen"], min_shared=5).collect()}
    want = {k: (s, round(j, 9)) for k, (s, j) in _brute_pairs(odd, 5).items()}
    assert got == want


@pytest.mark.parametrize("tile, open_matrices", [(1024, 16), (2, 1), (2, 16), (1, 3)])
def test_cooccurrence_is_exact_for_any_tile(spark, tile, open_matrices):
    from fleetlens.operators.cooccurrence import cooccurrence_counts
    # Item sets made up for the test, including empty and single-item sets.
    sets = [[0, 1, 2], [1, 2], [2], [], [0, 2, 3, 4], [4, 3], [0, 1, 2, 3, 4]] * 5
    df = spark.createDataFrame([(s,) for s in sets], "items array<int>").repartition(3)
    got = {(r.a, r.b): r.shared for r in cooccurrence_counts(df, "items", 5, tile, open_matrices).collect()}
    want = {}
    for s in sets:
        for a, b in itertools.combinations_with_replacement(sorted(set(s)), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_clusters_match_union_find(odd):
    edges = _brute_pairs(odd, 20)
    names = [r.module for r in modules.module_catalog(odd["known_modules"]).collect()]
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.module: (r.component, r.component_size) for r in
           modules.module_coadoption_clusters(odd["known_modules"], odd["module_last_seen"],
                                              min_shared=20).collect()}
    assert got == want
