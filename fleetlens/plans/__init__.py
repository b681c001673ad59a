"""Batch jobs over the exports.

- ``usage``: the usage reports (installations by version, platform, OS release,
  application and channel; module usage and reach; surface counts and totals).
- ``snapshot``: the nightly job storing the six reports as a dated snapshot,
  its JSON dry run, and the width-checked report-table sink.
- ``triage``: dependency-bump pull requests into a merge plan.
- ``drift``: the configuration audit and its ordered change plan.
- ``inventory``: what the repositories declare (package managers, dependencies,
  base package, manifest runtimes, template variants) and blob-hash checks.
- ``quality``: validation and data-quality checks on the telemetry exports.
- ``installs`` and ``modules``: analytics over installations and sightings.
- ``state``: latest-time state tables merged from sighting exports.
- ``history``: repaired usage history, retention, and upgrade paths from the report log.
- ``models``: the inactivity model and the adoption forecast.

Each ``*.sql`` file beside these modules states, in DuckDB SQL over the same
tables, what one job returns at its default parameters."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of the SQL statement ``<name>.sql`` kept beside the jobs."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
