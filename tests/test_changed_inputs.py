"""Inputs that change between runs, and texts that are easily damaged."""

from __future__ import annotations

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.files import json_object, json_string
from fleetlens.operators.graph import connected_components
from fleetlens.plans.drift import package_manager_upgrades
from fleetlens.sources.tables import SCHEMAS, SchemaMismatch, read_table


def test_pin_is_replaced_after_an_emoji(spark):
    text = '{"description": "\U0001F600\U0001F600", "packageManager": "yarn@4.1.0", "x": 1}'
    body = base64.b64encode(text.encode()).decode() + "\n"
    files = spark.createDataFrame([(1, "r", "package.json", "", len(text.encode()), "base64", body)], SCHEMAS["repo_files"])
    managed = spark.createDataFrame([(1, "r")], "repo_id long, repo string")
    row = package_manager_upgrades(managed, files).first()
    assert row.new_content == text.replace("yarn@4.1.0", f"yarn@{row.target_version}")


def test_components_of_a_path_longer_than_a_hundred_nodes(spark):
    nodes = spark.range(130).select(F.col("id").alias("node"))
    edges = spark.range(129).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert [r.label for r in connected_components(nodes, edges).select("label").distinct().collect()] == [0]


def test_schema_is_checked_on_every_read(spark, scratch):
    table = spark.createDataFrame([("b", "1.0")], SCHEMAS["build_aliases"])
    table.write.parquet(f"{scratch}/build_aliases.parquet")
    assert read_table(spark, scratch, "build_aliases").count() == 1
    table.drop("version").write.mode("overwrite").parquet(f"{scratch}/build_aliases.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "build_aliases")


@pytest.mark.parametrize(("text", "name"), [
    ('{"name": "a"}', "a"), (' {"name": "a"} \n', "a"), ('{"name": "a"} rest', None), ('{"name": "a"}}', None),
    ('{"name": "a"},{"name": "b"}', None), ('{"name": "a", "name": "b"}', "b"), ('["a"]', None), ("", None)])
def test_only_whole_objects_count_as_json_objects(spark, text, name):
    found = spark.createDataFrame([(text,)], "text string").select(json_string(json_object("text"), "$.name"))
    assert found.first()[0] == name
