"""Ids listed in search result pages.

Result grids carry each record's id in a hidden cell (``style="display:none;"``). The
pages are tokenized into the element table, only hidden ``td`` cells are kept, and a
cell counts when its whole trimmed text matches the id pattern. A narrow job: one
Python pass per page, then a filter; nothing is grouped or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.text import utrim
from tradelake.operators.elements import element_table

# Certificate-of-origin ids are 8 digits; fee-invoice ids 5 to 7 digits.
CERTIFICATE_ID = r"\d{8}"
INVOICE_ID = r"\d{5,7}"


def is_hidden(style) -> F.Column:
    """``display:none`` with any spacing, case and trailing semicolon."""
    s = F.lower(F.regexp_replace(F.coalesce(style, F.lit("")), r"\s+", ""))
    return F.regexp_replace(s, ";+$", "") == "display:none"


def listing_ids(pages: DataFrame, pattern: str = CERTIFICATE_ID) -> DataFrame:
    """``(page_id, pos, id)`` for every hidden cell whose trimmed text is wholly an id.

    Duplicates are kept: a record listed on two pages appears twice.
    """
    el = element_table(pages.select("page_id", "html"), tags=("td",), text_tags=("td",))
    text = utrim(F.array_join(F.col("text_nodes"), ""))
    hidden = el.where(is_hidden(F.col("attrs")["style"])).select("page_id", "pos", text.alias("id"))
    return hidden.where(F.col("id").rlike(f"^(?:{pattern})$"))


def certificate_listing_ids(certificate_pages: DataFrame, invoice_pages: DataFrame) -> DataFrame:
    """Certificate ids from certificate search pages and invoice ids from invoice search pages.

    Columns: ``kind`` (``certificate`` or ``invoice``), ``page_id, pos, id``.
    """
    co = listing_ids(certificate_pages, CERTIFICATE_ID).select(F.lit("certificate").alias("kind"), "*")
    inv = listing_ids(invoice_pages, INVOICE_ID).select(F.lit("invoice").alias("kind"), "*")
    return co.unionByName(inv)
