"""Tariff schedule pages: spanned two-row-header tables, product-specific origin rules and a
national 10-digit schedule (catalog, 8/13-digit crosswalk and long-form rates).

All three tokenize their pages once into an element table partitioned by page
(``stored_once``), pick the tables they read with page windows, turn them into rows
with ordered cells (``table_rows``) and give each body row its table's header through a
window over the table. Nothing joins elements with elements, so after the one
partitioning step per-page work runs without shuffles; only the final attachment of
URL-derived codes joins on ``page_id``. Output is long form (one row per cell) so that
the schema does not depend on what columns a page happens to carry.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.text import strip_controls, utrim
from tradelake.operators.elements import TABLE_COLUMNS, element_table, stored_once
from tradelake.operators.html_tables import (
    TABLE_TAGS,
    TABLE_TEXT_TAGS,
    has_class,
    page_first,
    page_positions,
    stripped_text,
    table_rows,
)

_PAGE_TAGS = TABLE_TAGS + ("div",)


def _elements(pages: DataFrame) -> DataFrame:
    """The pages' table elements, tokenized once for all the branches of a job."""
    el = element_table(pages.select("page_id", "html"), tags=_PAGE_TAGS, text_tags=TABLE_TEXT_TAGS)
    return stored_once(el, columns=TABLE_COLUMNS)


def _expand(cells: Column, value) -> Column:
    """Repeat each cell's value ``colspan`` times, as rendered."""
    return F.flatten(F.transform(cells, lambda c: F.array_repeat(value(c), c["colspan"])))


# --- spanned schedule tables ----------------------------------------------------------------

def spanned_headers(top: Column, bottom: Column) -> Column:
    """Column names from two header rows.

    A top cell spanning both rows (``rowspan`` > 1) names its columns ``top - top``
    (the row repeats it); other top columns take the next unused bottom cell in order
    and read ``top - bottom``, or ``top`` alone when that bottom cell is empty or
    missing. ``colspan`` repeats a cell in both rows.
    """
    tops = _expand(top, lambda c: F.struct(stripped_text(c["text_nodes"]).alias("text"),
                                           (c["rowspan"] > 1).alias("spans")))
    bottoms = _expand(F.coalesce(bottom, F.array()), lambda c: stripped_text(c["text_nodes"]))

    def name(t, i):
        unspanned_before = F.size(F.filter(F.slice(tops, 1, i), lambda x: ~x["spans"]))
        low = F.when(t["spans"], t["text"]).otherwise(F.get(bottoms, unspanned_before))
        return F.when(F.coalesce(low, F.lit("")) == "", t["text"]).otherwise(F.concat_ws(" - ", t["text"], low))

    return F.transform(tops, name)


def spanned_schedule_table(pages: DataFrame, container_id: str = "dataflame", table_id: str = "datatable") -> DataFrame:
    """Schedule tables with two header rows turned into long rows of column and value.

    The table is the first ``table#<table_id>`` inside ``div#<container_id>`` on each page.
    Its first two rows are headers (see ``spanned_headers``); every later row is data,
    with ``colspan`` cells repeated and ``rowspan`` ignored. Columns:
    ``page_id, row_no`` (data rows from 1), ``col_no`` (from 0), ``column, value``.
    A data cell beyond the last header keeps a null column name.
    """
    el = _elements(pages)
    tag, attrs = F.col("tag"), F.col("attrs")
    el = el.withColumn("__box", page_first((tag == "div") & (attrs["id"] == container_id)))
    el = el.withColumn("__chosen", page_first(
        (tag == "table") & (attrs["id"] == table_id) & F.array_contains("path", F.col("__box"))))
    rows = table_rows(el, carry=("__chosen",)).where(F.col("table_pos") == F.col("__chosen"))
    table = Window.partitionBy("page_id", "table_pos")
    rows = rows.withColumns({
        "top": F.max(F.when(F.col("row_no") == 0, F.col("cells"))).over(table),
        "bottom": F.max(F.when(F.col("row_no") == 1, F.col("cells"))).over(table),
    })
    body = rows.where(F.col("row_no") >= 2).select(
        "page_id", (F.col("row_no") - 1).alias("row_no"),
        spanned_headers(F.col("top"), F.col("bottom")).alias("headers"),
        _expand(F.col("cells"), lambda c: stripped_text(c["text_nodes"])).alias("values"),
    )
    long = body.select("page_id", "row_no", "headers", F.posexplode("values").alias("col_no", "value"))
    return long.select(
        "page_id", F.col("row_no").cast("int").alias("row_no"), F.col("col_no").cast("int").alias("col_no"),
        F.get(F.col("headers"), F.col("col_no")).alias("column"), "value",
    )


# --- product-specific origin rules ------------------------------------------------------------

def first_code(c: Column) -> Column:
    """The first of several codes a cell lists on separate lines, trimmed."""
    return utrim(F.regexp_extract(c, r"(?U)^\s*([^\r\n]*)", 1))


def origin_rules(pages: DataFrame, table_id: str = "psrtable", surplus_header: int | None = 2) -> DataFrame:
    """The rule table of each page with its surplus header removed and merged codes repaired.

    Headers are the ``thead`` cells of ``table#<table_id>`` (first such table per page),
    trimmed; the header at position ``surplus_header`` (0-based) does not label a column
    and is removed. Each ``tbody`` row becomes one rule; its cells pair with the
    remaining headers by position. ``code`` is the ``Code`` cell with only the first of
    several line-separated codes kept; ``code_length`` its length (to spot malformed
    codes). Columns: ``page_id, row_no, code, code_length, fields`` where ``fields`` is
    the ordered ``(column, value)`` array of the row.
    """
    el = _elements(pages)
    el = el.withColumn("__chosen", page_first((F.col("tag") == "table") & (F.col("attrs")["id"] == table_id)))
    rows = table_rows(el, carry=("__chosen",)).where(F.col("table_pos") == F.col("__chosen"))
    head_cells = F.filter(F.col("cells"), lambda c: c["cell_tag"] == "th")
    head_texts = F.transform(head_cells, lambda c: stripped_text(c["text_nodes"]))
    table = Window.partitionBy("page_id", "table_pos")
    heads = F.collect_list(F.when(F.col("in_head"), F.struct("row_pos", head_texts.alias("t")))).over(table)
    all_heads = F.flatten(F.transform(F.array_sort(heads), lambda r: r["t"]))
    if surplus_header is not None:
        k = surplus_header
        headers = F.filter(all_heads, lambda _, i: i != k)
    else:
        headers = all_heads
    body = rows.select(
        "page_id", "row_pos", "in_head", headers.alias("headers"),
        F.transform(F.filter(F.col("cells"), lambda c: c["cell_tag"] == "td"),
                    lambda c: stripped_text(c["text_nodes"])).alias("values"),
    ).where(~F.col("in_head") & (F.size("values") > 0))
    fields = F.transform(F.col("values"), lambda v, i: F.struct(F.get(F.col("headers"), i).alias("column"),
                                                              v.alias("value")))
    code_at = F.array_position(F.col("headers"), F.lit("Code")).cast("int")
    raw_code = F.when(code_at > 0, F.get(F.col("values"), code_at - 1))
    ranked = body.select("page_id", "row_pos", first_code(raw_code).alias("code"), fields.alias("fields"))
    w = Window.partitionBy("page_id").orderBy("row_pos")
    return ranked.select(
        "page_id", F.row_number().over(w).cast("int").alias("row_no"), "code",
        F.length("code").alias("code_length"),
        F.transform("fields", lambda f: F.struct(
            f["column"].alias("column"),
            F.when(f["column"] == "Code", first_code(f["value"])).otherwise(f["value"]).alias("value"))
        ).alias("fields"),
    )


# --- national 10-digit schedule ----------------------------------------------------------------

class Schedule(NamedTuple):
    catalog: DataFrame
    crosswalk: DataFrame
    rates: DataFrame


def _clean(c: Column) -> Column:
    """Cell text with CR, LF, TAB and NBSP deleted, then trimmed."""
    return strip_controls(F.array_join(c, ""))


def _with_zebras(el: DataFrame) -> DataFrame:
    """Adds ``__zebras``: the sorted positions of the page's striped tables."""
    return el.withColumn("__zebras", page_positions((F.col("tag") == "table") & has_class(F.col("attrs"), "zebra")))


def _zebra_no() -> Column:
    """0-based place of a row's table among the page's striped tables, or -1."""
    return (F.array_position(F.col("__zebras"), F.col("table_pos")) - 1).cast("int")


def schedule_catalog(listing_pages: DataFrame, origin: str = "https://tariff.example.test/") -> DataFrame:
    """10-digit codes of each heading's listing pages: ``hs4, hs10, link, commodity_name``.

    The heading is the last four characters of the listing link (the page's URL
    without its paging suffix). Code and link come from the row's first anchor, with
    ``..`` in the link replaced by the site origin; the name is cell 1 with CR, LF and TAB
    removed and trimmed. The header row is skipped.
    """
    el = _with_zebras(_elements(listing_pages))
    rows = table_rows(el, carry=("__zebras",)).where((_zebra_no() == 0) & (F.col("row_no") >= 1))
    anchor = F.filter(F.col("cells"), lambda c: c["link"].isNotNull())
    link_cell = F.get(anchor, 0)
    heading_link = F.regexp_replace(F.col("url"), r"&selectT=.*$", "")
    urls = listing_pages.select("page_id", F.substring(heading_link, -4, 4).alias("hs4"))
    out = rows.select(
        "page_id", "row_pos",
        F.array_join(link_cell["link_text"], "").alias("hs10"),
        F.replace(link_cell["link"], F.lit(".."), F.lit(origin)).alias("link"),
        utrim(F.translate(F.array_join(F.get(F.col("cells"), 1)["text_nodes"], ""), "\r\n\t", "")).alias(
            "commodity_name"),
    ).where(link_cell.isNotNull())
    return out.join(urls, "page_id").select("hs4", "hs10", "link", "commodity_name", "page_id", "row_pos")


def schedule_crosswalk(code_pages: DataFrame) -> DataFrame:
    """13- and 8-digit lines under each 10-digit code: ``hs10, level, code, name``.

    The first striped table lists 13-digit codes and the second 8-digit codes; pages with
    fewer than two such tables give nothing. ``hs10`` is the last ten characters of the URL.
    """
    el = _with_zebras(_elements(code_pages))
    rows = table_rows(el, carry=("__zebras",))
    rows = rows.where((F.size("__zebras") >= 2) & _zebra_no().isin(0, 1) & (F.col("row_no") >= 1))
    urls = code_pages.select("page_id", F.substring("url", -10, 10).alias("hs10"))
    out = rows.select(
        "page_id", "row_pos",
        F.when(_zebra_no() == 0, F.lit(13)).otherwise(F.lit(8)).alias("level"),
        F.array_join(F.get(F.col("cells"), 0)["text_nodes"], "").alias("code"),
        utrim(F.array_join(F.get(F.col("cells"), 1)["text_nodes"], "")).alias("name"),
    ).where(F.get(F.col("cells"), 0).isNotNull())
    return out.join(urls, "page_id").select("hs10", "level", "code", "name", "page_id", "row_pos")


RATE_BLOCKS = (("import", 1), ("conventional", 2), ("ecommerce", 3))


def schedule_rates(rate_pages: DataFrame) -> DataFrame:
    """Long-form rates of each 10-digit code: ``hs10, block, row_no, attribute, value``.

    Import, conventional and e-commerce tables are the first table in centered blocks 1,
    2 and 3 (counting from 0) of the main container; export is the last striped table.
    Pages with fewer than two striped tables are skipped. Attributes are the header
    cells, cleaned, lower-cased, spaces turned into ``_`` and prefixed with the block.
    Headers and values pair by position and stop at the shorter side; a repeated header
    keeps its last value. Export and e-commerce values append a space and the cell
    image's ``src``.
    """
    tag, attrs = F.col("tag"), F.col("attrs")
    el = _with_zebras(_elements(rate_pages))
    el = el.withColumn("__main", page_first((tag == "div") & has_class(attrs, "main-container")))
    el = el.withColumn("__centers", page_positions(
        (tag == "div") & (attrs["align"] == "center") & F.array_contains("path", F.col("__main"))))
    # For a table: the 0-based number of the innermost centered block holding it.
    holder = F.try_element_at(F.filter("path", lambda p: F.array_contains(F.col("__centers"), p)), F.lit(-1))
    el = el.withColumn("__block_no", F.when(tag == "table", (F.array_position("__centers", holder) - 1).cast("int")))
    first_in_block = F.min(F.when(tag == "table", F.col("pos"))).over(Window.partitionBy("page_id", "__block_no"))
    names = F.create_map(*[x for name, i in RATE_BLOCKS for x in (F.lit(i), F.lit(name))])
    el = el.withColumn("__block_tables", F.collect_list(F.when(
        (tag == "table") & (F.col("pos") == first_in_block) & F.col("__block_no").isin([i for _, i in RATE_BLOCKS]),
        F.struct(F.col("pos").alias("table_pos"), names[F.col("__block_no")].alias("block")))
    ).over(Window.partitionBy("page_id")))
    rows = table_rows(el, carry=("__zebras", "__block_tables")).where(F.size("__zebras") >= 2)
    centered = F.transform(F.filter("__block_tables", lambda b: b["table_pos"] == F.col("table_pos")),
                           lambda b: b["block"])
    is_export = F.col("table_pos") == F.try_element_at("__zebras", F.lit(-1))
    blocks = F.array_union(centered, F.when(is_export, F.array(F.lit("export"))).otherwise(F.array()))
    rows = rows.select("page_id", "table_pos", "row_no", "cells", F.explode(blocks).alias("block"))
    table = Window.partitionBy("page_id", "table_pos", "block")
    header_names = F.transform(F.filter("cells", lambda c: c["cell_tag"] == "th"),
                               lambda c: F.lower(_clean(c["text_nodes"])))
    rows = rows.withColumn("names", F.max(F.when(F.col("row_no") == 0, header_names)).over(table))
    with_img = F.col("block").isin("export", "ecommerce")

    def value(c):
        base = _clean(c["text_nodes"])
        return F.when(with_img & c["img_src"].isNotNull(), F.concat(base, F.lit(" "), c["img_src"])).otherwise(base)

    body = rows.where(F.col("row_no") >= 1).select(
        "page_id", "block", "row_no", "names",
        F.transform(F.filter("cells", lambda c: c["cell_tag"] == "td"), value).alias("values"))
    pairs = F.arrays_zip(F.col("names"), F.col("values"))
    long = body.select("page_id", "block", "row_no", F.posexplode(pairs).alias("i", "p"))
    attribute = F.concat(F.col("block"), F.lit("_"), F.replace(F.col("p.names"), F.lit(" "), F.lit("_")))
    long = long.where(F.col("p.names").isNotNull() & F.col("p.values").isNotNull()).select(
        "page_id", "block", "row_no", "i", attribute.alias("attribute"), F.col("p.values").alias("value"))
    last = long.groupBy("page_id", "block", "row_no", "attribute").agg(F.max_by("value", "i").alias("value"))
    urls = rate_pages.select("page_id", F.substring("url", -10, 10).alias("hs10"))
    return last.join(urls, "page_id").select("hs10", "block", F.col("row_no").cast("int").alias("row_no"),
                                             "attribute", "value", "page_id")


def national_tariff_schedule(listing_pages: DataFrame, code_pages: DataFrame, rate_pages: DataFrame) -> Schedule:
    """The catalog, crosswalk and rate tables of a national 10-digit schedule."""
    return Schedule(schedule_catalog(listing_pages), schedule_crosswalk(code_pages), schedule_rates(rate_pages))


def rates_with_catalog(schedule: Schedule) -> DataFrame:
    """Long-form rates carrying each code's heading and commodity name from the catalog.

    A code listed on several listing pages keeps its first listing (lowest page, row),
    so the join never multiplies rate rows.
    """
    entry = F.struct("page_id", "row_pos")
    cat = schedule.catalog.groupBy("hs10").agg(
        F.min_by("hs4", entry).alias("hs4"), F.min_by("commodity_name", entry).alias("commodity_name"))
    return schedule.rates.join(cat, "hs10", "left").select(
        "hs4", "hs10", "commodity_name", "block", "row_no", "attribute", "value", "page_id")


__all__ = [
    "Schedule", "national_tariff_schedule", "origin_rules", "rates_with_catalog", "schedule_catalog",
    "schedule_crosswalk", "schedule_rates", "spanned_headers", "spanned_schedule_table",
]
