"""Merges into the bucketed table: what changes, what stays untouched, and what a repeated or failed load does."""

from __future__ import annotations

import os

import pytest

from tradelake.sources.keyed_table import KeyedTable, Version

SCHEMA = "key string, read long, value string"


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), ["key"], ["read"], buckets=8)


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA)


def content(table, version=None):
    return {(r.key, r.read, r.value) for r in table.read(version).collect()}


def test_only_changed_buckets_are_written(spark, table):
    first = table.merge(rows(spark, *((f"k{i}", 1, "a") for i in range(100)), ("k1", 1, "a"), (None, 1, "a")))
    assert len(first.folders) == 8 and len(content(table)) == 101
    before = files(table.path)
    second = table.merge(rows(spark, ("k1", 2, "b"), ("k2", 0, "late"), ("k3", 1, "a")))
    changed = second.changed_since(first)
    assert len(changed) == 1 and table.read(second, changed).where("value = 'b'").count() == 1
    assert before.items() <= files(table.path).items()
    assert content(table) == content(table, first) - {("k1", 1, "a")} | {("k1", 2, "b")}
    third = table.merge(rows(spark, ("new", 1, "c"), (None, 2, "d")))
    assert content(table, third) - content(table, second) == {("new", 1, "c"), (None, 2, "d")}


def test_repeated_loads_change_nothing(spark, table):
    load = rows(spark, ("a", 1, "x"), ("b", 1, "y"))
    first = table.merge(load, "batch 0")
    assert table.merge(rows(spark, ("a", 9, "not read")), "batch 0") == first
    assert table.merge(load) == first
    assert table.merge(load, "batch 1").folders == first.folders
    assert table.version().load == "batch 1" and table.version(1) == first


def test_a_load_with_many_rows_for_a_key_is_moved_once(spark, table):
    load = spark.createDataFrame([("a", 1, "x", 0), ("a", 1, "y", 1), ("a", 0, "z", 2), ("b", 1, "x", 0)], f"{SCHEMA}, place int")
    latest = table._latest(load, 8, ["place"])
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    table.merge(load, within=["place"])
    assert content(table) == {("a", 1, "y"), ("b", 1, "x")} and table.read().columns == ["key", "read", "value"]
    later = spark.createDataFrame([("a", 2, "v", 0), ("a", 2, "w", 1), ("b", 0, "late", 9)], load.schema)
    table.merge(later, within=["place"])
    assert content(table) == {("a", 2, "w"), ("b", 1, "x")} and table.read().columns == ["key", "read", "value"]


def test_empty_loads_and_a_missing_table(spark, table):
    assert table.version() == Version()
    with pytest.raises(ValueError):
        table.read()
    table.merge(rows(spark, ("a", 1, "x")).limit(0))
    assert content(table) == set() and table.read().columns == ["key", "read", "value"]
    table.merge(rows(spark, ("a", 1, "x")))
    table.merge(rows(spark, ("a", 2, "y")).limit(0))
    assert content(table) == {("a", 1, "x")}


def test_of_two_merges_at_once_one_fails(spark, table):
    first = table.merge(rows(spark, ("a", 1, "x")))
    table.merge(rows(spark, ("a", 2, "y")))
    with pytest.raises(Exception, match="(?i)exist"):
        table._commit(first, first.columns, first.buckets, None, "nowhere", [])
    assert content(table) == {("a", 2, "y")}
