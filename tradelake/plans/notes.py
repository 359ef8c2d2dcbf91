"""Explanatory-note outline: sections, chapters and headings cut from ordered note lines.

Only marker lines (sections, chapters, sub-chapters, headings) go through the
per-document window that finds where each span ends; the lines themselves are
attached to spans with a binned range join, so a document of any length is spread
over many tasks. Each span's lines are then gathered (they are the output) and split
into blocks with array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.text import utrim
from tradelake.operators.spans import assign_lines_to_spans
from tradelake.sources.tables import read_table

_SECTION = r"^PHẦN ([IVXLCDM]+)$"
_CHAPTER = r"^Chương (\d{1,2})$"
_HEADING = r"^\d{2}\.\d{2} - "
_SUBCHAPTER = "Phân Chương I"
_NOTES_OPEN = "Chú giải"
_GENERAL_SECTION = ("TỔNG QUÁT", "KHÁI QUÁT CHUNG")
_GENERAL_CHAPTER = "TỔNG QUÁT"


def clean_note_lines(lines: DataFrame) -> DataFrame:
    """Lines trimmed of Unicode white space, without blank and ``_x000D_`` lines, with their kind."""
    t = utrim("text")
    cleaned = lines.select("doc_id", "pos", t.alias("text")).where(
        (F.col("text") != "") & ~F.col("text").rlike(r"^(?:_x000D_)+$")
    )
    kind = (
        F.when(F.col("text").rlike(_SECTION), F.lit("section"))
        .when(F.col("text").rlike(_CHAPTER), F.lit("chapter"))
        .when(F.col("text").rlike(_HEADING), F.lit("heading"))
        .when(F.col("text").startswith(_SUBCHAPTER), F.lit("subchapter"))
    )
    return cleaned.withColumn("kind", kind)


def _next_pos(cond: Column, order_desc: Window) -> Column:
    """Smallest later position satisfying ``cond`` (a running min over the reversed order)."""
    return F.min(F.when(cond, F.col("pos"))).over(order_desc.rowsBetween(Window.unboundedPreceding, -1))


def marker_spans(cleaned: DataFrame) -> DataFrame:
    """Span ends and parents for every marker line, windowed over markers only."""
    markers = cleaned.where(F.col("kind").isNotNull())
    doc_end = cleaned.groupBy("doc_id").agg((F.max("pos") + 1).alias("doc_end"))
    rev = Window.partitionBy("doc_id").orderBy(F.col("pos").desc())
    fwd = Window.partitionBy("doc_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    kind = F.col("kind")
    m = markers.withColumns({
        "next_chapter": _next_pos(kind == "chapter", rev),
        "next_any": _next_pos(kind.isNotNull(), rev),
        "next_heading_stop": _next_pos(kind.isin("heading", "section", "chapter"), rev),
        "parent_chapter": F.last(
            F.when(kind == "chapter", F.regexp_extract("text", _CHAPTER, 1)), ignorenulls=True
        ).over(fwd),
    })
    return m.join(doc_end, "doc_id")


def _texts(items: Column) -> Column:
    return F.transform(items, lambda x: x["text"])


def _last_index(arr: Column, cond) -> Column:
    """0-based index of the last element meeting ``cond``, or -1."""
    return F.coalesce(F.array_max(F.transform(arr, lambda x, i: F.when(cond(x), i).otherwise(F.lit(-1)))), F.lit(-1))


def _slice0(arr: Column, start0: Column, end0: Column) -> Column:
    """Elements ``start0 .. end0 - 1`` (0-based) of an array; empty when the range is empty."""
    return F.slice(arr, start0 + 1, F.greatest(end0 - start0, F.lit(0)))


def _span_items(cleaned: DataFrame, spans: DataFrame, keys: list[str]) -> DataFrame:
    joined = assign_lines_to_spans(cleaned.select("doc_id", "pos", "text"), spans)
    return joined.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", "text"))).alias("items"))


def explanatory_note_sections(lines: DataFrame) -> DataFrame:
    """Sections with name, description, notes and general blocks as line arrays."""
    cleaned = clean_note_lines(lines)
    m = marker_spans(cleaned).where((F.col("kind") == "section") & F.col("next_chapter").isNotNull())
    spans = m.select(
        "doc_id", F.col("pos").alias("start"), F.col("next_chapter").alias("end"),
        F.regexp_extract("text", _SECTION, 1).alias("code"),
    )
    items = _span_items(cleaned, spans, ["doc_id", "start", "code"])
    n = F.size("items")
    rest = F.slice("items", 3, F.greatest(n - 2, F.lit(0)))
    r = F.col("__rest")
    out = items.select(
        "doc_id", "start", "code", F.get("items", 1)["text"].alias("name"), rest.alias("__rest"),
    ).withColumns({
        "__ni": _last_index(r, lambda x: x["text"].startswith(_NOTES_OPEN)),
        "__gi": _last_index(r, lambda x: x["text"].isin(*_GENERAL_SECTION)),
    })
    size = F.size(r)
    ni, gi = F.col("__ni"), F.col("__gi")
    first_open = F.least(
        F.when(ni >= 0, ni).otherwise(size), F.when(gi >= 0, gi).otherwise(size)
    )
    notes_end = F.when(gi > ni, gi).otherwise(size)
    general_end = F.when(ni > gi, ni).otherwise(size)
    empty = F.array().cast("array<string>")
    return out.select(
        "doc_id", F.col("start").cast("int").alias("start_pos"), "code", "name",
        _texts(_slice0(r, F.lit(0), first_open)).alias("description"),
        F.when(ni >= 0, _texts(_slice0(r, ni, notes_end))).otherwise(empty).alias("notes"),
        F.when(gi >= 0, _texts(_slice0(r, gi, general_end))).otherwise(empty).alias("general"),
    )


def explanatory_note_chapters(lines: DataFrame) -> DataFrame:
    """Chapters with description, notes and general blocks."""
    cleaned = clean_note_lines(lines)
    m = marker_spans(cleaned).where(F.col("kind") == "chapter")
    spans = m.select(
        "doc_id", F.col("pos").alias("start"), F.coalesce("next_any", "doc_end").alias("end"),
        F.lpad(F.regexp_extract("text", _CHAPTER, 1), 2, "0").alias("code"),
    )
    items = _span_items(cleaned, spans, ["doc_id", "start", "code"])
    n = F.size("items")
    out = items.select(
        "doc_id", "start", "code", F.get("items", 1)["text"].alias("description"),
        F.slice("items", 3, F.greatest(n - 2, F.lit(0))).alias("__rest"),
    )
    r = F.col("__rest")
    out = out.withColumn("__ti", _last_index(r, lambda x: x["text"] == _GENERAL_CHAPTER))
    ti, size = F.col("__ti"), F.size(r)
    empty = F.array().cast("array<string>")
    return out.select(
        "doc_id", F.col("start").cast("int").alias("start_pos"), "code", "description",
        F.when(ti >= 0, _texts(_slice0(r, F.lit(0), ti))).otherwise(_texts(r)).alias("notes"),
        F.when(ti >= 0, _texts(_slice0(r, ti, size))).otherwise(empty).alias("general"),
    )


def explanatory_note_headings(lines: DataFrame) -> DataFrame:
    """Headings with their description, following lines and parent chapter."""
    cleaned = clean_note_lines(lines)
    m = marker_spans(cleaned).where(F.col("kind") == "heading")
    spans = m.select(
        "doc_id", F.col("pos").alias("start"), F.coalesce("next_heading_stop", "doc_end").alias("end"),
        F.substring("text", 1, 5).alias("code"),
        F.expr("substring(text, instr(text, ' - ') + 3)").alias("description"),
        F.lpad("parent_chapter", 2, "0").alias("parent"),
    )
    items = _span_items(cleaned, spans, ["doc_id", "start", "code", "description", "parent"])
    n = F.size("items")
    return items.select(
        "doc_id", F.col("start").cast("int").alias("start_pos"), "code", "description",
        _texts(F.slice("items", 2, F.greatest(n - 1, F.lit(0)))).alias("lines"), "parent",
    )


def explanatory_note_sections_job(spark: SparkSession, base: str) -> DataFrame:
    return explanatory_note_sections(read_table(spark, base, "note_lines"))


def explanatory_note_chapters_job(spark: SparkSession, base: str) -> DataFrame:
    return explanatory_note_chapters(read_table(spark, base, "note_lines"))


def explanatory_note_headings_job(spark: SparkSession, base: str) -> DataFrame:
    return explanatory_note_headings(read_table(spark, base, "note_lines"))
