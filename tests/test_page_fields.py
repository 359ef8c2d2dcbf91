"""Reading invoice and certificate pages in place. All pages here are made up for the test."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tradelake.functions.text import utrim
from tradelake.operators.elements import with_elements

AT = datetime.datetime(2024, 5, 1)
BOX = "ctl00_cplhContainer_"


def test_elements_hold_only_what_is_asked_for(spark):
    rows = spark.createDataFrame([(1, "<div><b id=x>a</b></div>"), (2, None)], "page_id long, html string")
    got = with_elements(rows, text_tags=("b",), fields=("tag", "attrs", "text_nodes")).collect()
    assert [[tuple(e) for e in row.elements] for row in got] == [[("div", {}, None), ("b", {"id": "x"}, ["a"])], []]


def test_trimming_takes_all_unicode_white_space_and_nothing_else(spark):
    chars = spark.range(1, 0xD800).select(F.col("id"), F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE").alias("c"))
    text = F.concat("c", F.lit("a"), "c", F.lit("b"), "c")
    assert chars.where(utrim(text) != F.regexp_replace(text, r"(?U)^\s+|\s+$", "")).count() == 0
    assert chars.where(utrim(text) != text).count() == 25
