"""HTML tables of the page corpus as cell and row tables.

Built on the element table: every element knows its ancestors' positions and tags,
so the row, cell and table an element belongs to are array lookups on that element
alone. Cells, images and anchors are then grouped into rows, one group per ``tr``, so
no step gathers more than one table row into a group, and no step joins elements with
other elements: on an element table partitioned by page nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.text import strip_controls, utrim

# Elements a table extraction needs from the tokenizer, and those that carry text.
TABLE_TAGS = ("table", "thead", "tbody", "tr", "th", "td", "img", "a", "input")
TABLE_TEXT_TAGS = ("th", "td", "a")


def nearest(tag: str) -> Column:
    """Position of the innermost ancestor with ``tag``, or null when there is none."""
    k = F.array_position(F.reverse(F.col("path_tags")), F.lit(tag)).cast("int")
    return F.when(k > 0, F.element_at(F.col("path"), -k))


def _span(name: str) -> Column:
    value = F.expr(f"try_cast(trim(attrs['{name}']) AS INT)")
    return F.greatest(F.coalesce(value, F.lit(1)), F.lit(1))


def table_cells(el: DataFrame) -> DataFrame:
    """One row per ``th``/``td`` cell with its row, table, spans, text nodes and first image and link.

    Columns: ``page_id, table_pos, row_pos, cell_pos, cell_tag, colspan, rowspan,
    text_nodes, img_src, link, link_text``. ``el`` is an element table holding at least
    ``TABLE_TAGS`` with text for ``th``, ``td`` and ``a``.
    """
    is_cell = F.col("tag").isin("td", "th")
    cell_key = F.when(is_cell, F.col("pos")).otherwise(F.greatest(nearest("td"), nearest("th")))
    keyed = el.where(F.col("tag").isin("td", "th", "img", "a")).withColumn("cell_pos", cell_key)
    keyed = keyed.where(F.col("cell_pos").isNotNull())
    own = F.when(is_cell, F.struct(
        nearest("table").alias("table_pos"), nearest("tr").alias("row_pos"), F.col("tag").alias("cell_tag"),
        _span("colspan").alias("colspan"), _span("rowspan").alias("rowspan"), F.col("text_nodes"),
    ))
    img = F.when(F.col("tag") == "img", F.col("pos"))
    anchor = F.when(F.col("tag") == "a", F.col("pos"))
    cells = keyed.groupBy("page_id", "cell_pos").agg(
        F.max(own).alias("c"),
        F.min_by(F.col("attrs")["src"], img).alias("img_src"),
        F.min_by(F.col("attrs")["href"], anchor).alias("link"),
        F.min_by(F.col("text_nodes"), anchor).alias("link_text"),
    )
    cells = cells.where(F.col("c.row_pos") > F.coalesce(F.col("c.table_pos"), F.lit(-1)))
    return cells.select(
        "page_id", "c.table_pos", "c.row_pos", "cell_pos", "c.cell_tag", "c.colspan", "c.rowspan",
        "c.text_nodes", "img_src", "link", F.col("link_text"),
    )


def table_rows(el: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``tr``: its table, whether it sits in ``thead``, its number in the table and its cells.

    Columns: ``page_id, table_pos, row_pos, row_no, in_head, cells`` plus ``carry`` where
    ``row_no`` counts a table's rows from 0 in document order (rows of nested tables
    belong to the nested table) and ``cells`` is the ordered array of the row's cell
    structs (``cell_pos, cell_tag, colspan, rowspan, text_nodes, img_src, link, link_text``;
    image and link are the first inside the cell). Rows without cells keep an empty array.

    One aggregation groups each row's ``tr``, cells, images and anchors; when ``el`` is
    already partitioned by page (``stored_once``) it needs no shuffle. ``carry`` names
    columns of ``el`` that are constant within a row (per-page or per-table values the
    caller computed with page windows); they are kept on every row.
    """
    tag = F.col("tag")
    is_cell = tag.isin("td", "th")
    row_key = F.when(tag == "tr", F.col("pos")).otherwise(nearest("tr"))
    cell_key = F.when(is_cell, F.col("pos")).otherwise(F.greatest(nearest("td"), nearest("th")))
    items = el.where(tag.isin("tr", "td", "th", "img", "a")).select(
        "page_id", row_key.alias("row_pos"),
        F.when(tag == "tr", F.struct(
            nearest("table").alias("table_pos"),
            F.coalesce(nearest("thead") > nearest("table"), F.lit(False)).alias("in_head"))).alias("tr"),
        F.when(is_cell, F.struct(
            F.col("pos").alias("cell_pos"), tag.alias("cell_tag"), _span("colspan").alias("colspan"),
            _span("rowspan").alias("rowspan"), F.col("text_nodes"))).alias("cell"),
        F.when(tag == "img", F.struct(cell_key.alias("cell_pos"), F.col("pos"),
                                      F.col("attrs")["src"].alias("v"))).alias("img"),
        F.when(tag == "a", F.struct(cell_key.alias("cell_pos"), F.col("pos"), F.col("attrs")["href"].alias("v"),
                                    F.col("text_nodes"))).alias("a"),
        *carry,
    ).where(F.col("row_pos").isNotNull())
    grouped = items.groupBy("page_id", "row_pos").agg(
        F.max("tr").alias("tr"),
        F.array_sort(F.collect_list("cell")).alias("cells"),
        F.array_sort(F.collect_list("img")).alias("imgs"),
        F.array_sort(F.collect_list("a")).alias("anchors"),
        *[F.max(c).alias(c) for c in carry],
    ).where(F.col("tr").isNotNull())

    def first_in(items_col: str, c):
        return F.get(F.filter(F.col(items_col), lambda x: x["cell_pos"] == c["cell_pos"]), 0)

    cells = F.transform(F.col("cells"), lambda c: F.struct(
        c["cell_pos"].alias("cell_pos"), c["cell_tag"].alias("cell_tag"), c["colspan"].alias("colspan"),
        c["rowspan"].alias("rowspan"), c["text_nodes"].alias("text_nodes"),
        first_in("imgs", c)["v"].alias("img_src"), first_in("anchors", c)["v"].alias("link"),
        first_in("anchors", c)["text_nodes"].alias("link_text"),
    ))
    in_table = Window.partitionBy("page_id", "table_pos").orderBy("row_pos")
    return grouped.select("page_id", F.col("tr.table_pos").alias("table_pos"), "row_pos",
                          F.col("tr.in_head").alias("in_head"), cells.alias("cells"), *carry).select(
        "page_id", "table_pos", "row_pos", (F.row_number().over(in_table) - 1).cast("int").alias("row_no"),
        "in_head", "cells", *carry,
    )


def page_first(cond: Column) -> Column:
    """Position of the first element of the page meeting ``cond`` (a page window; no shuffle
    when the element table is partitioned by page)."""
    return F.min(F.when(cond, F.col("pos"))).over(Window.partitionBy("page_id"))


def page_positions(cond: Column) -> Column:
    """Sorted positions of the page's elements meeting ``cond`` (a page window)."""
    return F.array_sort(F.collect_list(F.when(cond, F.col("pos"))).over(Window.partitionBy("page_id")))


def tables_of(el: DataFrame) -> DataFrame:
    """One row per ``table`` element: ``page_id, table_pos, end_pos, attrs, table_no`` (0-based per page)."""
    page = Window.partitionBy("page_id").orderBy("pos")
    return el.where(F.col("tag") == "table").select(
        "page_id", F.col("pos").alias("table_pos"), "end_pos", "attrs", "path", "path_tags",
        (F.row_number().over(page) - 1).cast("int").alias("table_no"),
    )


def has_class(attrs: Column, name: str) -> Column:
    """Whether a ``class`` attribute lists ``name``."""
    return F.array_contains(F.split(F.coalesce(attrs["class"], F.lit("")), r"\s+"), name)


def stripped_text(text_nodes: Column) -> Column:
    """Each text node trimmed of Unicode white space, then joined with nothing."""
    return F.array_join(F.transform(text_nodes, lambda x: utrim(x)), "")


def flat_text(text_nodes: Column) -> Column:
    """All text nodes joined, CR, LF, TAB and NBSP deleted, then trimmed."""
    return strip_controls(F.array_join(text_nodes, ""))


def extract_links(el: DataFrame, attr: str = "href", block: Column | None = None,
                  container: Column | None = None) -> DataFrame:
    """Ordered links of each page: ``page_id, link_no, pos, url, text``.

    Anchors carrying ``attr`` (``href`` or ``src``) count. With ``container`` (a condition on
    elements) only anchors inside the first matching element count; with ``block`` only the
    first anchor inside each matching element (a result block) counts. ``el`` needs ``a``
    elements with text and the container or block elements; everything is page windows, so
    an element table partitioned by page needs no shuffle.
    """
    page = Window.partitionBy("page_id")
    is_link = (F.col("tag") == "a") & F.map_contains_key(F.col("attrs"), F.lit(attr))
    if container is not None:
        el = el.withColumn("__box", F.min(F.when(container, F.col("pos"))).over(page))
        is_link = is_link & F.array_contains(F.col("path"), F.col("__box"))
    if block is not None:
        el = el.withColumn("__blocks", page_positions(block))
        holder = F.try_element_at(F.filter("path", lambda p: F.array_contains(F.col("__blocks"), p)), F.lit(-1))
        el = el.withColumn("__block", F.when(is_link, holder))
        in_block = Window.partitionBy("page_id", "__block")
        el = el.withColumn("__first", F.min(F.when(is_link, F.col("pos"))).over(in_block))
        is_link = is_link & F.col("__block").isNotNull() & (F.col("pos") == F.col("__first"))
    links = el.where(is_link)
    ordered = Window.partitionBy("page_id").orderBy("pos")
    return links.select(
        "page_id", (F.row_number().over(ordered) - 1).cast("int").alias("link_no"), "pos",
        F.col("attrs")[attr].alias("url"), utrim(F.array_join(F.coalesce("text_nodes", F.array()), "")).alias("text"),
    )
