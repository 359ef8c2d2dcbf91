"""Appending staged files. All files here are made up for the test, some of them deliberately broken."""

from __future__ import annotations

import json

import pytest

from tradelake.sources.staged_import import StagedTable

COLUMNS = {"code": "string", "name": "string", "fees": "array<array<string>>"}


def rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


@pytest.fixture
def staged(tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "jsonl").mkdir()
    (tmp_path / "csv" / "one.csv").write_text(
        '\ufeffcode,fees,name\n007,"[[\'No\', \'Fee\'], [\'A\', None]]","He said ""a, b""\r\nand left "\n008,,\n009,"[[broken",x\n010,\n', newline="")
    (tmp_path / "csv" / "two more.csv").write_text("name,extra,code\n  spaced,1,0012\n", newline="")
    (tmp_path / "csv" / "empty.csv").write_text("")
    lines = [json.dumps({"fees": [["1"]], "code": "0013"}), "null", '{"code": "00', "", json.dumps({"code": "0014", "name": " a\n\"b\" "})]
    (tmp_path / "jsonl" / "shard.jsonl").write_text("\n".join(lines))
    return tmp_path


def test_files_are_read_by_name_and_only_once(spark, staged):
    table = StagedTable(spark, str(staged / "table"), COLUMNS)
    assert table.read().count() == table.rejects().count() == 0
    assert table.append(str(staged / "csv"), str(staged / "jsonl")) == 4
    good = [
        ("csv", "0012", "  spaced", None), ("csv", "007", 'He said "a, b"\r\nand left ', [["No", "Fee"], ["A", None]]), ("csv", "008", "", None),
        ("jsonl", "0013", "", [["1"]]), ("jsonl", "0014", ' a\n"b" ', None),
    ]
    assert rows(table.read().select("staged_as", *COLUMNS)) == sorted(good, key=repr)
    assert rows(table.rejects().select("staged_as", "line")) == [("csv", "010,"), ("csv", "[[broken"), ("jsonl", "null"), ("jsonl", '{"code": "00')]

    assert table.append(str(staged / "csv"), str(staged / "jsonl")) == 0
    (staged / "jsonl" / "later.jsonl").write_text('{"code": "0015"}')
    assert table.append(str(staged / "csv"), str(staged / "jsonl")) == 1
    assert rows(table.read().select("code")) == [("0012",), ("0013",), ("0014",), ("0015",), ("007",), ("008",)]


def test_an_unfinished_import_leaves_no_trace(spark, staged):
    table = StagedTable(spark, str(staged / "table"), COLUMNS)
    table.append(jsonl_paths=str(staged / "jsonl"))
    before = rows(table.read())
    table.read().write.parquet(str(staged / "table" / "records" / "load=import-unfinished" / "rejected=no"))
    assert rows(table.read()) == before
