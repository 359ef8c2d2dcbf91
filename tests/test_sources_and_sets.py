"""File sources, sinks and row-set helpers on small files and rows built by the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tradelake.operators.sets import apply_results, filter_flagged, union_batches
from tradelake.sources.files import (
    append_table,
    scan_csv_text,
    scan_file_inventory,
    scan_jsonl_shards,
    scan_sheet_range,
    split_rejects,
)
from tradelake.sources.key_lists import read_key_list


def write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, encoding="utf-8") as f:
        f.write(text)


def test_key_list_files(spark, tmp_path):
    write(str(tmp_path / "a.txt"), " 0101 \n\n  \n0102\t0103\n0101\n")
    by_line = sorted(r.key for r in read_key_list(spark, str(tmp_path)).collect())
    by_token = sorted(r.key for r in read_key_list(spark, str(tmp_path), split=True).collect())
    assert by_line == ["0101", "0101", "0102\t0103"]
    assert by_token == ["0101", "0101", "0102", "0103"]


def test_jsonl_shards_and_rejects(spark, tmp_path):
    write(str(tmp_path / "s0.jsonl"), '{"id": "1", "name": "a"}\nnull\n{"id": "2"}\n')
    write(str(tmp_path / "s1.jsonl"), '{"id": "3", "name": "c", "extra": 1}\n{"id": "4", "na\n')
    df = scan_jsonl_shards(spark, str(tmp_path), "id string, name string")
    good, bad = split_rejects(df, F.when(F.col("_corrupt_record").isNotNull(), F.lit("undecodable")))
    assert sorted((r.id, r.name) for r in good.collect()) == [("1", "a"), ("2", None), ("3", "c")]
    assert bad.count() == 2 and good.count() + bad.count() == df.count()


def test_csv_text_keeps_codes_quotes_and_breaks(spark, tmp_path):
    write(str(tmp_path / "c.csv"), '﻿code,name\n0101,"Horses, live"\n"0102","two\nlines ""q"""\n')
    rows = sorted(tuple(r) for r in scan_csv_text(spark, str(tmp_path / "c.csv")).collect())
    assert rows == [("0101", "Horses, live"), ("0102", 'two\nlines "q"')]


def test_file_inventory(spark, tmp_path):
    write(str(tmp_path / "pdf" / "2024" / "a_1.PDF"), "%PDF-1.4")
    write(str(tmp_path / "img" / "b.jpg"), "x")
    write(str(tmp_path / "notes.txt"), "x")
    rows = sorted(tuple(r)[:3] for r in scan_file_inventory(spark, str(tmp_path), ["pdf", ".jpg"]).collect())
    assert rows == [("img/b.jpg", "b.jpg", 1), ("pdf/2024/a_1.PDF", "a_1.PDF", 8)]


def test_sheet_range(spark):
    rows = spark.createDataFrame(
        [(0, ["Banner"]), (1, ["No", "Ref", "Code"]), (2, ["1", "R1", "0101"]), (3, ["2", None])],
        "row_no int, cells array<string>")
    out = scan_sheet_range(rows, 1, [1, 2], ["ref", "code"]).orderBy("row_no").collect()
    assert [(r.ref, r.code) for r in out] == [("R1", "0101"), ("", "")]


def test_append_table_is_not_idempotent(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    path = str(tmp_path / "t")
    append_table(df, path)
    append_table(df, path)
    assert spark.read.parquet(path).count() == 2


def test_union_filter_and_apply(spark):
    a = spark.createDataFrame([("DE", True, "Germany")], "code string, member boolean, name string")
    b = spark.createDataFrame([("NO", None)], "code string, member boolean")
    u = union_batches([a, b])
    assert sorted((r.code, r.name, r.batch_no) for r in u.collect()) == [("DE", "Germany", 0), ("NO", None, 1)]
    f = filter_flagged(u, "member", ["code", "name"], {"name": "country"})
    assert [tuple(r) for r in f.collect()] == [("DE", "Germany")] and f.columns == ["code", "country"]
    work = spark.createDataFrame([("k1", None, "old error"), ("k2", "Error", "boom")], "key string, status string, msg string")
    res = spark.createDataFrame([("k1", "Done", None)], "key string, status string, msg string")
    out = sorted(tuple(r) for r in apply_results(work, res, ["key"], ["status", "msg"]).collect())
    assert out == [("k1", "Done", "old error"), ("k2", "Error", "boom")]


def test_key_list_export_per_category_round_trips(spark, tmp_path):
    from tradelake.plans.payloads import write_flat_export

    rows = [("0101", "KR"), ("0102", "KR"), ("0101", "JP"), ("00123", "JP")]
    df = spark.createDataFrame(rows, "code string, country string")
    path = str(tmp_path / "lists")
    write_flat_export(df, path, by="country", fmt="text")
    back = read_key_list(spark, path)
    got = sorted((r.file_path.split("country=")[1].split("/")[0], r.key) for r in back.collect())
    assert got == sorted((c, k) for k, c in rows)
