"""Configuration audit on hand-written repositories and files."""

from __future__ import annotations

import base64
import datetime as dt

import pytest
import yaml

from fleetlens.functions.yarnrc import inspect_text
from fleetlens.plans import drift

FILES_SCHEMA = "repo_id bigint, repo string, path string, sha string, size bigint, encoding string, content string"
REPOS_SCHEMA = "repo_id bigint, name string, owner string, archived boolean, default_branch string, pushed_at timestamp_ntz"

WORKFLOW = "name: checks\n"
BUG = "name: Bug report\n"
CONFIG = "blank_issues_enabled: false\n"
CHECKS, REPORT, SETTINGS = (".github/workflows/cuebox-module-checks.yaml", ".github/ISSUE_TEMPLATE/bug_report.yml",
                            ".github/ISSUE_TEMPLATE/config.yml")
TEMPLATES = [(CHECKS, "required", [WORKFLOW]), (REPORT, "synced", [BUG]),
             (SETTINGS, "synced", [CONFIG, CONFIG.rstrip("\n")])]


def b64(text: str) -> str:
    raw = base64.b64encode(text.encode()).decode()
    return "\n".join(raw[i:i + 60] for i in range(0, len(raw), 60)) + "\n"


def repo(i, name, archived=False):
    return (i, name, "cuebox-hq", archived, "main", dt.datetime(2026, 1, 1))


def file(i, name, path, text, encoding="base64"):
    return (i, name, path, f"sha{i}{path}", len(text.encode()), encoding,
            None if encoding == "none" else b64(text))


@pytest.fixture()
def tables(spark):
    # Repositories and file bodies made up for the test.
    repos = [repo(1, "cuebox-module-a"), repo(2, "cuebox-module-b"), repo(3, "cuebox-module-c"),
             repo(4, "cuebox-module-d", archived=True), repo(5, "Cuebox-Module-e"), repo(6, "tool-f"),
             repo(7, "cuebox-surface-g")]
    files = [file(i, n, drift.MANIFEST_PATH, "{}") for i, n in
             [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e"), (6, "f")]]
    files += [
        file(2, "b", CHECKS, "other workflow\n"),
        file(2, "b", REPORT, BUG.rstrip("\n")),
        file(2, "b", SETTINGS, CONFIG.rstrip("\n")),
        file(3, "c", drift.OPT_OUT_MARKER, ""),
        file(3, "c", REPORT, "stale\n"),
        file(3, "c", "package-lock.json", "{}"),
        file(3, "c", "package-lock.json", "{}"),
        file(3, "c", "sub/package-lock.json", "{}"),
        file(2, "b", "package.json", '{\n\t"packageManager": "yarn@4.9.2+sha512.abc",\n\t"x": 1\n}\n'),
        file(3, "c", "package.json", '{"packageManager": "yarn@4.10.0"}'),
        file(1, "a", "package.json", '{"packageManager": "yarn@4.09.0"}'),
        file(2, "b", ".yarnrc.yml", "nodeLinker: node-modules\n"),
        file(3, "c", ".yarnrc.yml", "a: [1\n"),
    ]
    return (spark.createDataFrame(repos, REPOS_SCHEMA), spark.createDataFrame(files, FILES_SCHEMA))


@pytest.fixture()
def templates(spark):
    return spark.createDataFrame(TEMPLATES, "path string, kind string, accepted array<string>")


def test_audit_steps(tables, templates):
    repos, files = tables
    managed = drift.managed_repos(repos, files)
    assert sorted(r.repo for r in managed.collect()) == ["cuebox-module-a", "cuebox-module-b",
                                                        "cuebox-module-c"]
    missing = {(r.repo_id, r.path) for r in drift.missing_required_files(managed, files, templates).collect()}
    assert missing == {(1, CHECKS), (3, CHECKS)}
    drifted = {(r.repo_id, r.path, r.action) for r in drift.template_drift(managed, files, templates).collect()}
    assert drifted == {(1, REPORT, "create"), (1, SETTINGS, "create"),
                       (2, REPORT, "update")}
    locks = [(r.repo_id, r.path) for r in drift.forbidden_files(managed, files).collect()]
    assert locks == [(3, "package-lock.json")]
    upgrades = drift.package_manager_upgrades(managed, files).collect()
    assert [(r.repo_id, r.current_version) for r in upgrades] == [(2, "4.9.2")]
    assert upgrades[0].new_content == '{\n\t"packageManager": "yarn@4.13.0",\n\t"x": 1\n}\n'
    gaps = {(r.repo_id, r.key_name, r.action) for r in drift.yarnrc_policy_gaps(managed, files).collect()}
    assert gaps == {(2, "enableScripts", "set"), (2, "npmMinimalAgeGate", "set"),
                    (2, "npmPreapprovedPackages", "create"), (3, "*", "needs_review")}


def test_plan_converges(tables, templates):
    repos, files = tables
    plan = drift.change_plan(repos, files, templates)
    steps = sorted({(r.repo_id, r.step_order, r.path, r.action) for r in plan.collect()})
    assert (3, 3, "package-lock.json", "delete") in steps
    assert (2, 4, ".yarnrc.yml", "update") in steps
    after = drift.apply_plan(files, plan)
    assert drift.change_plan(repos, after, templates).count() == 0
    fix = {r.repo_id: (r.rounds, r.remaining, r.needs_review)
           for r in drift.drift_fixpoint(repos, files, templates).collect()}
    assert fix == {1: (1, 0, False), 2: (1, 0, False), 3: (1, 0, True)}


@pytest.mark.parametrize("text, gaps", [
    (None, None),
    ("nodeLinker: node-modules\n", {"enableScripts", "npmMinimalAgeGate", "npmPreapprovedPackages:create"}),
    ("enableScripts: true\nnpmMinimalAgeGate: 1d\n", set()),
    ("npmMinimalAgeGate: 1d\n", {"enableScripts"}),
    ("enableScripts: false\nnpmPreapprovedPackages:\n  - \"@toolkit/*\"\n",
     {"npmMinimalAgeGate", "npmPreapprovedPackages:append"}),
    ("enableScripts: false\nnpmPreapprovedPackages:\n  - \"@cuebox-module/*\"\n", {"npmMinimalAgeGate"}),
    ("enableScripts: false\nnpmPreapprovedPackages: \"@cuebox-module/*\"\n", {"npmMinimalAgeGate"}),
    ("# enableScripts: false\n", {"enableScripts", "npmMinimalAgeGate", "npmPreapprovedPackages:create"}),
    ("packageExtensions:\n  x:\n    enableScripts: true\n",
     {"enableScripts", "npmMinimalAgeGate", "npmPreapprovedPackages:create"}),
    ("{enableScripts: false}\n", {"npmMinimalAgeGate", "npmPreapprovedPackages:create"}),
    ("enableScripts:\nnpmMinimalAgeGate: ~\n", set()),
    ("", {"enableScripts", "npmMinimalAgeGate", "npmPreapprovedPackages:create"}),
    ("- a\n", None),
    ("enableScripts: false\nenableScripts: true\n", None),
    ("a: [1\n", None),
])
def test_yarnrc_rules(text, gaps):
    facts = inspect_text(text)
    if gaps is None:
        assert not facts["readable"]
        return
    found = set()
    if not facts["has_scripts"]:
        found.add("enableScripts")
    if not facts["has_gate"]:
        found.add("npmMinimalAgeGate")
        if facts["list_state"] in ("absent", "without"):
            found.add("npmPreapprovedPackages:" + ("create" if facts["list_state"] == "absent" else "append"))
    assert found == gaps
    again = inspect_text(facts["amended"])
    assert again["has_scripts"] and again["has_gate"]
    rest = iter(facts["amended"])
    assert all(c in rest for c in text)  # nothing is removed or moved


POLICY = {"enableScripts": False, "npmMinimalAgeGate": "3d"}
SCOPE = "@cuebox-module/*"


@pytest.mark.parametrize("text, expected", [
    ("npmPreapprovedPackages: [a, b,]\n", {"npmPreapprovedPackages": ["a", "b", SCOPE]}),
    ("npmPreapprovedPackages: [\n  a, # one, two\n  b # three, ]\n]\n", {"npmPreapprovedPackages": ["a", "b", SCOPE]}),
    ("npmPreapprovedPackages: []\n", {"npmPreapprovedPackages": [SCOPE]}),
    ("{nodeLinker: pnp, }\n", {"nodeLinker": "pnp", "npmPreapprovedPackages": [SCOPE]}),
    ("{}\n", {"npmPreapprovedPackages": [SCOPE]}),
    ("nodeLinker: pnp\n...\n", {"nodeLinker": "pnp", "npmPreapprovedPackages": [SCOPE]}),
    ("---\nnodeLinker: pnp\n...", {"nodeLinker": "pnp", "npmPreapprovedPackages": [SCOPE]}),
    ("  nodeLinker: pnp\n  a:\n    b: 1\n", {"nodeLinker": "pnp", "a": {"b": 1}, "npmPreapprovedPackages": [SCOPE]}),
    ("npmPreapprovedPackages:\n  - a\n  - b: 1\n    c: 2\nnodeLinker: pnp\n",
     {"npmPreapprovedPackages": ["a", {"b": 1, "c": 2}, SCOPE], "nodeLinker": "pnp"}),
    ("npmPreapprovedPackages:\n- |\n  a\nnodeLinker: pnp\n",
     {"npmPreapprovedPackages": ["a\n", SCOPE], "nodeLinker": "pnp"}),
    ("npmPreapprovedPackages: &list\n  - a\n", {"npmPreapprovedPackages": ["a", SCOPE]}),
    ("npmPreapprovedPackages:\n- a # first\n-\n\n# next\nnodeLinker: pnp",
     {"npmPreapprovedPackages": ["a", None, SCOPE], "nodeLinker": "pnp"}),
])
def test_amended_yarnrc_is_valid_and_keeps_its_content(text, expected):
    amended = inspect_text(text)["amended"]
    assert yaml.safe_load(amended) == expected | POLICY
    rest = iter(amended)
    assert all(c in rest for c in text)  # nothing is removed or moved


def test_audit_stores_no_lock_file_body(spark, templates):
    rows = [file(1, "cuebox-module-a", "package-lock.json", "{}"), file(1, "cuebox-module-a", "package.json", "{}")]
    stored = drift.audit_files(spark.createDataFrame(rows, FILES_SCHEMA), templates)
    assert {r.path: r.content for r in stored.collect()} == {"package-lock.json": None, "package.json": "{}"}


KEYS = ["enableScripts: false", "npmMinimalAgeGate: 3d", "npmPreapprovedPackages:", '  - "@cuebox-module/*"']
NEW = "".join(f"{line}\n" for line in KEYS)


@pytest.mark.parametrize("text, amended", [
    ("a: 1 # one\n\n# later\n", f"a: 1 # one\n{NEW}\n# later\n"),
    ("a: 1\r\nb: 2", "a: 1\r\nb: 2\r\n" + NEW.replace("\n", "\r\n")),
    ("  a: 1\n...\n", "  a: 1\n" + "".join(f"  {line}\n" for line in KEYS) + "...\n"),
    ("# none\n...\n", f"# none\n{NEW}...\n"),
    ("---\n# none", f"---\n# none\n{NEW}"),
    ("a:\t1\t# tabs\n", f"a:\t1\t# tabs\n{NEW}"),
    ("a: |\n  text\n\n# later\n", f"a: |\n  text\n{NEW}\n# later\n"),
    ("a: |+\n  text\n\n", f"a: |+\n  text\n\n{NEW}"),
    ("a: &x [1]\nb: *x\nc: 3\n", f"a: &x [1]\nb: *x\nc: 3\n{NEW}"),
    ("a: &x [1]\nb: *x\n", f"a: &x [1]\nb: *x\n{NEW}"),
    ("npmPreapprovedPackages: [ x , ]\n", 'npmPreapprovedPackages: [ x, "@cuebox-module/*" , ]\n' + "".join(
        f"{line}\n" for line in KEYS[:2])),
    ("npmPreapprovedPackages:\n    - x # y\n# z\na: 1\n",
     'npmPreapprovedPackages:\n    - x # y\n    - "@cuebox-module/*"\n# z\na: 1\n' + "".join(f"{line}\n" for line in KEYS[:2])),
    ("{ a: 1 }\n", '{ a: 1, enableScripts: false, npmMinimalAgeGate: 3d, npmPreapprovedPackages: [ "@cuebox-module/*" ] }\n'),
])
def test_amended_yarnrc_follows_the_style_of_the_file(text, amended):
    assert inspect_text(text)["amended"] == amended


def test_tabs_may_not_indent_blocks():
    assert not inspect_text("a:\n\tb: 1\n")["readable"]
    assert inspect_text("a: {\n\tb: 1 }\n\t\n")["readable"]


def test_any_number_of_templates(spark, tables):
    repos, files = tables
    many = [(f"required/{k}", "required", [str(k)]) for k in range(1001)] + [(f"synced/{k}", "synced", [str(k)]) for k in range(1001)]
    templates = spark.createDataFrame(many, "path string, kind string, accepted array<string>")
    held = spark.createDataFrame([file(1, "a", "required/7", "other"), file(1, "a", "synced/7", "other"),
                                  file(1, "a", "synced/8", "8")], FILES_SCHEMA)
    managed, files = drift.managed_repos(repos, files), files.unionByName(held)
    missing = drift.missing_required_files(managed, files, templates).collect()
    assert {r.path for r in missing if r.repo_id == 1} == {f"required/{k}" for k in range(1001) if k != 7}
    assert len(missing) == 3002 and all(r.path == f"required/{r.content}" for r in missing)
    drifted = {r.path: r.action for r in drift.template_drift(managed, files, templates).collect() if r.repo_id == 1}
    assert drifted == {f"synced/{k}": "update" if k == 7 else "create" for k in range(1001) if k != 8}
    none = templates.limit(0)
    assert drift.missing_required_files(managed, files, none).count() == drift.template_drift(managed, files, none).count() == 0
