"""Pull-request title parsing and classification on hand-written titles."""

from __future__ import annotations

import datetime as dt

from fleetlens.plans.triage import bump_classification, merge_plan, recent_bot_prs, superseded_bumps

# Titles and whether each bump is safe (made up for the test).
TITLES = [
    ("Bump lodash from 4.17.20 to 4.17.21", "compatible"),
    ("chore(deps): bump ws from 8.1.0 to 9.0.0", "major_change"),
    ("Bump a from 0.3.1 to 0.3.9", "compatible"),
    ("Bump a from 0.3.1 to 0.4.0", "minor_change"),
    ("Bump a from 0.0.1 to 0.0.2", "compatible"),
    ("Bump a from 1.2.0 to 1.1.0", "compatible"),
    ("Bump a from 1.0.0 to 1.1.0-RC.1", "compatible"),
    ("Bump a from 1.0.0 to 1.0.1 in /web", "invalid_version"),
    ("Bump a from 1.0 to 1.1", "invalid_version"),
    ("Bump actions/checkout from 3 to 4", "no_match"),
    ("Bump a from 01.0.0 to 1.0.1", "invalid_version"),
    ("Update the README", "no_match"),
]

SCHEMA = ("pr_id bigint, number bigint, title string, repository_url string, html_url string, "
          "user_login string, state string, owner string, is_pr boolean, repo_archived boolean, "
          "created_at timestamp_ntz, updated_at timestamp_ntz")


def pr(pr_id, title, repo="cuebox-module-x", login="dependabot[bot]", state="open",
       archived=False, updated=None):
    t = updated or dt.datetime(2026, 2, 1, 0, 0, pr_id % 60)
    return (pr_id, pr_id, title, f"https://api.forge.example/repos/cuebox-hq/{repo}",
            f"https://forge.example/cuebox-hq/{repo}/pull/{pr_id}", login, state, "cuebox-hq", True,
            archived, t, t)


def test_classification(spark):
    rows = [pr(i, t) for i, (t, _) in enumerate(TITLES)]
    got = {r.pr_id: r.reason for r in bump_classification(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(TITLES)}


def test_scope_and_page(spark):
    rows = [pr(1, "Bump a from 1.0.0 to 1.0.1"),
            pr(2, "Bump @cuebox-module/base from 1.0.0 to 1.1.0"),
            pr(3, "Bump a from 1.0.0 to 1.0.1", login="Dependabot[bot]"),
            pr(4, "Bump a from 1.0.0 to 1.0.1", repo="Cuebox-Module-x"),
            pr(5, "Bump a from 1.0.0 to 1.0.1", state="closed"),
            pr(6, "Bump a from 1.0.0 to 1.0.1", archived=True),
            pr(7, "Bump b from 2.0.0 to 2.0.1", updated=dt.datetime(2020, 1, 1)),
            pr(1, "Bump a from 1.0.0 to 1.0.1")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.pr_id for r in merge_plan(df).collect()) == [1, 7]
    assert sorted(r.pr_id for r in merge_plan(df, limit=4).collect()) == [1]
    assert merge_plan(df, limit=3).count() == 0
    ranks = [(r.rank, r.pr_id) for r in recent_bot_prs(df, limit=10).orderBy("rank").collect()]
    assert [p for _, p in ranks][-1] == 7 and len(ranks) == 5


def test_superseded(spark):
    rows = [pr(1, "Bump a from 1.0.0 to 1.0.1", updated=dt.datetime(2026, 1, 1)),
            pr(2, "Bump a from 1.0.0 to 1.0.2", updated=dt.datetime(2026, 1, 2)),
            pr(3, "Bump a from 1.0.0 to 1.0.3", updated=dt.datetime(2026, 1, 2)),
            pr(4, "Bump b from 1.0.0 to 1.0.3")]
    got = superseded_bumps(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.package, r.pr_count, r.latest_pr_id, r.superseded_pr_ids) for r in got] == \
        [("a", 3, 3, [1, 2])]
