"""Compliance and summary reports agree with their checks, rebuilt in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from fleetlens.plans import drift
from fleetlens.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    root = f"{data_dir}/odd"
    repos, files = read_table(spark, root, "repos"), read_table(spark, root, "repo_files")
    templates = read_table(spark, root, "file_templates")
    return repos, files, templates


def test_compliance_matches_checks(inputs):
    repos, files, templates = inputs
    managed = drift.managed_repos(repos, files)
    ids = {r.repo_id for r in managed.collect()}
    missing = {r.repo_id for r in drift.missing_required_files(managed, files, templates).collect()}
    drifted = {r.repo_id for r in drift.template_drift(managed, files, templates).collect()}
    locks = {r.repo_id for r in drift.forbidden_files(managed, files).collect()}
    upgrades = {r.repo_id for r in drift.package_manager_upgrades(managed, files).collect()}
    gaps = {r.repo_id for r in drift.yarnrc_policy_gaps(managed, files).collect()}
    opted = {r.repo_id for r in files.filter(files.path == drift.OPT_OUT_MARKER).collect()}
    report = {r.repo_id: r for r in drift.compliance_report(repos, files, templates).collect()}
    assert set(report) == ids
    for i, r in report.items():
        assert r.has_workflow == (i not in missing)
        assert r.opted_out == (i in opted)
        assert r.templates_ok == (i not in drifted)
        assert r.has_lock_file == (i in locks)
        assert r.yarn_ok == (i not in upgrades and i not in gaps)
        assert r.compliant == (r.has_workflow and r.templates_ok and not r.has_lock_file and r.yarn_ok)


def test_summary_matches_plan(inputs):
    repos, files, templates = inputs
    plan = drift.change_plan(repos, files, templates).collect()
    repos_per_step, files_per_step = defaultdict(set), defaultdict(int)
    for row in plan:
        repos_per_step[row.step].add(row.repo_id)
        files_per_step[row.step] += 1
    summary = drift.drift_summary(drift.change_plan(repos, files, templates)).collect()
    assert [(r.step_order, r.step) for r in sorted(summary)] == [(o, s) for o, s, _ in drift.STEPS]
    for r in summary:
        assert (r.repos, r.files) == (len(repos_per_step[r.step]), files_per_step[r.step])
    keys = [(row.repo_id, row.path) for row in plan]
    assert len(keys) == len(set(keys))
    steps = {(row.repo_id, row.step_order) for row in plan}
    assert all(len({s for rid, s in steps if rid == r}) <= 4 for r, _ in steps)
    gaps = {r.repo_id for r in drift.yarnrc_policy_gaps(drift.managed_repos(repos, files), files).collect()
            if r.action != "needs_review"}
    assert gaps == {row.repo_id for row in plan if row.path == drift.YARNRC}
