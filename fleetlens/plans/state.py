"""Merging sighting exports into latest-time state tables (batch upserts)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.upsert import merge_latest
from fleetlens.session import run_folder
from fleetlens.sources.tables import read_table

MODULE_KEYS = ["module_id", "user_id"]
SURFACE_KEYS = ["id", "surface_description"]


def merge_module_sightings(spark: SparkSession, state: str, export: DataFrame) -> DataFrame:
    """Upsert module sightings: one latest ``last_seen`` per (module_id, user_id)."""
    return merge_latest(spark, state, export, MODULE_KEYS, "last_seen")


def merge_surface_sightings(spark: SparkSession, state: str, export: DataFrame) -> DataFrame:
    """Upsert surface sightings: one latest ``last_seen`` per (id, description); null is a value."""
    return merge_latest(spark, state, export, SURFACE_KEYS, "last_seen")


def module_last_seen_upsert_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Merge the module export into ``state`` (default: a new table of this run)."""
    state = state or run_folder(spark, f"module_last_seen_state-{uuid.uuid4().hex[:12]}")
    return merge_module_sightings(spark, state, read_table(spark, root, "module_last_seen"))


def surface_last_seen_upsert_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    state = state or run_folder(spark, f"surface_last_seen_state-{uuid.uuid4().hex[:12]}")
    return merge_surface_sightings(spark, state, read_table(spark, root, "surface_last_seen"))
