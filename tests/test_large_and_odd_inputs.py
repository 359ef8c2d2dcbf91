"""Long texts, deep trees, tables in several parts and odd values, with literal expected results.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tradelake.functions.dates import parse_dmy, prose_date
from tradelake.functions.json_shapes import body_kind
from tradelake.functions.literals import restore_literal
from tradelake.operators.tree import expand_tree
from tradelake.plans import assets, payloads, rulings
from tradelake.streaming.jobs import landing_stream


def column(spark, values, expression, kind="string"):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.out for r in rows.select("i", expression("v").alias("out")).orderBy("i").collect()]


def test_texts_with_very_many_breaks_split(spark):
    long = "a" + "<br/>" * 200_000 + "b<br/>"
    assert column(spark, [long, "<br/> x <br/>\n y ", None], rulings.split_break_text) == ["a\u0001b", "x\u0001y ", None]


def test_very_long_quoted_literals_decode(spark):
    text = "x" * 200_000
    assert column(spark, [f"['{text}\\n', None]"], lambda c: restore_literal(c, "array<string>")) == [[text + "\n", None]]


def test_body_kinds(spark):
    bodies = ['{"a":1}', "[1] ", "null", "3", '{"a":1,"a":2}', '{"a":1}</html>', "[1] trailing", '{"a":', "", None, '1,"c":2']
    kinds = ["object", "array", "null", "scalar", "object", *["not_json"] * 6]
    assert column(spark, bodies, body_kind) == kinds


def test_dates_need_their_shape(spark):
    texts = ["1/2/2024", " 01/02/2024 ", "001/2/2024", "1/2/+12024", "31/02/2024", ""]
    assert column(spark, texts, parse_dmy) == [datetime.date(2024, 2, 1)] * 2 + [None] * 4
    assert column(spark, ["ngày 5\u00a0tháng 3\u00a0năm 2024"], prose_date) == ["05-03-2024"]


def test_trees_of_any_depth_and_cycles(spark):
    depth = 3000
    rows = [(i, "VN", i - 1 if i else None, 0, str(i), True) for i in range(depth)]
    rows += [(9001, "VN", 9002, 0, "x", True), (9002, "VN", 9001, 0, "y", True), (9003, "KR", 5, 0, "z", True)]
    nodes = spark.createDataFrame(rows, "node_id long, country string, parent_id long, sibling_index int, code string, has_children boolean")
    reached, unreached = expand_tree(spark, nodes)
    assert {(r.node_id, r.depth, r.root_id) for r in reached.collect()} == {(i, i, 0) for i in range(depth)}
    assert {r.node_id for r in unreached.collect()} == {9001, 9002, 9003}


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_in_parts(spark, tmp_path, parts):
    spark.range(30).repartition(parts).write.parquet(f"{tmp_path}/log.parquet")
    query = (
        landing_stream(spark, str(tmp_path), "log*.parquet").writeStream.format("parquet")
        .option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start(f"{tmp_path}/out")
    )
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 30


def test_flat_export_round_trip_keeps_every_field(spark, tmp_path):
    rows = {("0101", "VN", " 5 % "), ("0102", "", "two\nlines"), ("0103", None, ""), ("0104", "KR", None)}
    table = spark.createDataFrame(sorted(rows, key=str), "code string, country string, duty string")
    payloads.write_flat_export(table, f"{tmp_path}/out", by="country")
    back = payloads.read_flat_export(spark, f"{tmp_path}/out", "code string, duty string, country string", by="country")
    assert {(r.code, r.country, r.duty) for r in back.collect()} == rows


def test_pdf_trailer_allows_only_blanks_behind_it(spark):
    files = [("pdf/a_1.pdf", b"%PDF-1.4 %%EOF \r\n\t"), ("pdf/b_1.pdf", b"%PDF-1.4 %%EOF\x85")]
    table = spark.createDataFrame([(p, len(c), bytearray(c)) for p, c in files], "path string, length long, content binary")
    assert {r.path: r.valid for r in assets.audit_pdf_assets(table).collect()} == {"pdf/a_1.pdf": True, "pdf/b_1.pdf": False}


def test_each_ruling_sheet_row_gives_one_row_per_language(spark, sf001):
    sheets = spark.read.parquet(f"{sf001}/ruling_sheets.parquet")
    assert rulings.rich_text_cleanup_job(spark, sf001).count() == 3 * sheets.count()
    manifest = rulings.ruling_image_manifest_job(spark, sf001)
    repeats = sheets.groupBy("batch_no", "stt").count().where("count > 1")
    once = manifest.join(repeats, ["batch_no", "stt"], "left_anti").select(F.split("file_names", ", ").alias("n"), "n_images")
    assert once.where(F.size("n") != F.col("n_images")).isEmpty()
