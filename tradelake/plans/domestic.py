"""Domestic classification rulings: labelled fields of each new ruling's detail page.

New rulings are the ids of the current listing snapshot that the previous snapshot
lacks (a distinct set difference per ruling kind). Their detail pages are tokenized
once; each label cell (``th``) is paired with its next ``td`` sibling by a window over
that row's cells, and the labelled values are pivoted to columns with one aggregate per
page. Rich-text fields keep their markup with anchors replaced by their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.text import utrim
from tradelake.operators.elements import element_table, stored_once
from tradelake.operators.html_tables import nearest
from tradelake.plans.rulings import clean_rich_text

# Detail-page labels (Korean) and the output column each fills, in page order:
# reference number, implementation date, implementing agency, decided code (an input's
# value), product name, product description, decision reason, image count, images.
LABELS = (
    ("참조번호", "ref_no", "text"),
    ("시행일자", "implementation_date", "text"),
    ("시행기관", "implementing_agency", "text"),
    ("결정세번", "decision_code", "input"),
    ("품명", "product_name", "html"),
    ("물품설명", "product_description", "html"),
    ("결정사유", "decision_reason", "html"),
    ("이미지건수", "image_count", "text"),
    ("관련 이미지", "images", "images"),
)


def new_ruling_ids(current: DataFrame, previous: DataFrame) -> DataFrame:
    """``(kind, ruling_id)`` listed now but not before, without duplicates (``EXCEPT DISTINCT``)."""
    return current.select("kind", "ruling_id").subtract(previous.select("kind", "ruling_id"))


def labelled_fields(pages: DataFrame) -> DataFrame:
    """One row per label cell: ``page_id, th_pos, label, text, inner_html, input_value, images``."""
    el = stored_once(element_table(pages.select("page_id", "html"), tags=("th", "td", "input", "img"),
                                   text_tags=("th", "td"), html_tags=("td",)))
    cells = el.where(F.col("tag").isin("th", "td"))
    siblings = Window.partitionBy("page_id", "parent_pos").orderBy("pos").rowsBetween(1, Window.unboundedFollowing)
    heads = cells.select(
        "page_id", "tag", F.col("pos").alias("th_pos"), utrim(F.array_join("text_nodes", "")).alias("label"),
        F.min(F.when(F.col("tag") == "td", F.col("pos"))).over(siblings).alias("td_pos"),
    ).where((F.col("tag") == "th") & F.col("label").isin([x[0] for x in LABELS])).drop("tag")
    tds = cells.where(F.col("tag") == "td").select(
        "page_id", F.col("pos").alias("td_pos"), utrim(F.array_join("text_nodes", "")).alias("text"), "inner_html")
    inside = el.where(F.col("tag").isin("input", "img")).select(
        "page_id", nearest("td").alias("td_pos"), "pos", "tag", F.col("attrs")["value"].alias("value"),
        F.col("attrs")["src"].alias("src"))
    parts = inside.groupBy("page_id", "td_pos").agg(
        F.min_by("value", F.when(F.col("tag") == "input", F.col("pos"))).alias("input_value"),
        F.array_sort(F.collect_list(F.when(F.col("tag") == "img", F.struct("pos", "src")))).alias("imgs"),
    ).select("page_id", "td_pos", "input_value", F.transform("imgs", lambda x: x["src"]).alias("images"))
    return (
        heads.join(tds, ["page_id", "td_pos"], "left")
        .join(parts, ["page_id", "td_pos"], "left")
        .select("page_id", "th_pos", "label", "text", "inner_html", "input_value", "images")
    )


def _rich(c) -> F.Column:
    return utrim(clean_rich_text(c, strip_breaks=True))


def ruling_details(pages: DataFrame) -> DataFrame:
    """Labelled fields of every detail page, one column per label, plus ``missing`` labels.

    The first cell with a label counts. Text fields are the cell's text trimmed; the decided code is the cell's input value
    trimmed; rich fields are the cell's markup with anchors unwrapped and CR, LF and TAB
    removed; images are the cell's image sources in order.
    """
    f = labelled_fields(pages)
    aggs = []
    for label, name, how in LABELS:
        hit = F.col("label") == label
        if how == "text":
            value = F.col("text")
        elif how == "input":
            value = utrim(F.col("input_value"))
        elif how == "html":
            value = _rich(F.col("inner_html"))
        else:
            value = F.coalesce(F.col("images"), F.array().cast("array<string>"))
        aggs.append(F.min_by(value, F.when(hit, F.col("th_pos"))).alias(name))
        aggs.append(F.max(hit).alias(f"__has_{name}"))
    wide = f.groupBy("page_id").agg(*aggs)
    missing = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.col(f"__has_{name}"), F.lit(False)), F.lit(label)) for label, name, _ in LABELS
    ]))
    return wide.select("page_id", *[name for _, name, _ in LABELS], missing.alias("missing"))


def domestic_rulings(detail_pages: DataFrame, current: DataFrame, previous: DataFrame) -> DataFrame:
    """Labelled fields of each new ruling of each kind, from its detail page.

    ``detail_pages``: ``(page_id, kind, ruling_id, html)``; ``current`` and ``previous``:
    listing snapshots of ``(kind, ruling_id)``. A page lacking any label fails and is left
    to ``domestic_ruling_rejects``.
    """
    new = new_ruling_ids(current, previous)
    pages = detail_pages.join(new, ["kind", "ruling_id"], "left_semi")
    details = ruling_details(pages.select("page_id", "html")).where(F.size("missing") == 0).drop("missing")
    return pages.select("page_id", "kind", "ruling_id").join(details, "page_id").drop("page_id")


def domestic_ruling_rejects(detail_pages: DataFrame, current: DataFrame, previous: DataFrame) -> DataFrame:
    """New rulings whose detail page lacks labels: ``kind, ruling_id, missing``."""
    new = new_ruling_ids(current, previous)
    pages = detail_pages.join(new, ["kind", "ruling_id"], "left_semi")
    details = ruling_details(pages.select("page_id", "html")).select("page_id", "missing")
    joined = pages.select("page_id", "kind", "ruling_id").join(details, "page_id", "left")
    all_labels = F.array(*[F.lit(label) for label, _, _ in LABELS])
    return joined.select("kind", "ruling_id", F.coalesce(F.col("missing"), all_labels).alias("missing")).where(
        F.size("missing") > 0)
