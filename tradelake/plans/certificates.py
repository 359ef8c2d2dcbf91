"""Certificate-of-origin tables from landed certificate readings.

Every landed reading of a certificate is one ``co_records`` row; a certificate may be
read several times (refreshes, repeats, late arrivals). The header, transport and
parties tables take the reading with the greatest ``seq``; the child tables
(declarations, goods, remarks) apply every reading in ``seq`` order as keyed upserts,
so children missing from a newer reading are kept. Each job reads only the columns
it needs, so the Parquet scan is pruned to them. A table that takes ``merge`` can also be had
with the rows of every reading, for a merge elsewhere.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.dates import parse_dmy
from tradelake.functions.text import utrim
from tradelake.operators.latest import Merge, latest_by_key, merge_child_items
from tradelake.plans.sqlparts import dmy, latest as sql_latest, utrim as sql_utrim
from tradelake.sources.tables import read_table

HEADER_COLUMNS = [
    "status", "tax_code", "issuing_authority", "form", "importing_country", "reference_no",
    "total_value", "total_quantity", "total_weight", "declaration_place", "is_show_fob_value",
]


def certificate_headers(co: DataFrame, merge: Merge = latest_by_key) -> DataFrame:
    """Current header per certificate: the greatest-``seq`` reading, dates parsed, text untouched."""
    latest = merge(
        co, ["doc_id"], ["seq"],
        columns=["account", "issuance_date", "certified_date", *HEADER_COLUMNS],
    )
    return latest.select(
        "doc_id",
        F.col("account").alias("company_name"),
        "status", "tax_code", "issuing_authority", "form", "importing_country", "reference_no",
        parse_dmy("issuance_date").alias("issuance_date"),
        parse_dmy("certified_date").alias("certified_date"),
        "total_value", "total_quantity", "total_weight", "declaration_place", "is_show_fob_value",
    )


def certificate_transport(co: DataFrame, merge: Merge = latest_by_key) -> DataFrame:
    """Transport details from the greatest-``seq`` reading, departure date parsed."""
    cols = ["transport_type", "departure_date", "vessel_aircraft_name", "port_of_loading",
            "port_of_discharge", "transport_doc"]
    latest = merge(co, ["doc_id"], ["seq"], columns=cols)
    return latest.select(
        "doc_id", "transport_type", parse_dmy("departure_date").alias("departure_date"),
        "vessel_aircraft_name", "port_of_loading", "port_of_discharge", "transport_doc",
    )


def _party_item(arr: str, i: int):
    return F.coalesce(utrim(F.get(F.col(arr), i)), F.lit(""))


def certificate_parties(co: DataFrame, merge: Merge = latest_by_key) -> DataFrame:
    """Exporter and importer: name and two address lines, trimmed, '' when missing."""
    latest = merge(co, ["doc_id"], ["seq"], columns=["consigned_from", "consigned_to"])
    return latest.select(
        "doc_id",
        _party_item("consigned_from", 0).alias("name_export"),
        _party_item("consigned_from", 1).alias("address_export"),
        _party_item("consigned_from", 2).alias("address_export2"),
        _party_item("consigned_to", 0).alias("name_import"),
        _party_item("consigned_to", 1).alias("address_import"),
        _party_item("consigned_to", 2).alias("address_import2"),
    )


def certificate_declarations(co: DataFrame, merge: Merge = latest_by_key) -> DataFrame:
    """Invoice declarations merged over readings, keyed by ``(doc_id, invoice_number)``."""
    merged = merge_child_items(
        co.select("doc_id", "seq", "declarations"), "doc_id", "declarations",
        child_key=["invoice_number"], order=["seq"],
        value_cols=["item_num", "invoice_date", "invoice_link"], merge=merge,
    )
    return merged.select(
        "doc_id", "invoice_number", "item_num",
        parse_dmy("invoice_date").alias("invoice_date"), "invoice_link",
    )


GOODS_CELLS = ["item_number", "item_id", "marks", "description", "origin_criterion",
               "fob_value", "invoice_number_and_date"]


def _goods_rows(co: DataFrame) -> DataFrame:
    """Every grid row after the header, numbered from 1, with its cell count."""
    rows = co.select("doc_id", "seq", F.posexplode("goods").alias("item_num", "cells"))
    return rows.where(F.col("item_num") > 0).select(
        "doc_id", "seq", F.col("item_num").cast("int").alias("item_num"), "cells",
        F.coalesce(F.size("cells"), F.lit(-1)).alias("n_cells"),
    )


def certificate_goods(co: DataFrame, merge: Merge = latest_by_key) -> DataFrame:
    """Goods rows merged over readings as upserts keyed by ``(doc_id, item_id)``; short rows excluded."""
    rows = _goods_rows(co).where(F.col("n_cells") >= 7)
    cells = rows.select(
        "doc_id", "seq", "item_num",
        F.get("cells", 0).try_cast("int").alias("item_number"),
        *[F.get("cells", i).alias(name) for i, name in enumerate(GOODS_CELLS) if i > 0],
    ).where(F.col("item_id").isNotNull())
    merged = merge(
        cells, ["doc_id", "item_id"], ["seq", "item_num"],
        columns=["item_num", "item_number", *GOODS_CELLS[2:]],
    )
    return merged.select("doc_id", "item_id", "item_num", "item_number", *GOODS_CELLS[2:])


def certificate_goods_rejects(co: DataFrame) -> DataFrame:
    """Grid rows with fewer than seven cells: ``(doc_id, seq, item_num, n_cells, error)``."""
    return (
        _goods_rows(co).where(F.col("n_cells") < 7)
        .select("doc_id", "seq", "item_num", "n_cells", F.lit("short_row").alias("error"))
    )


def certificate_remarks(co: DataFrame, merge: Merge = latest_by_key) -> DataFrame:
    """Remark options merged over readings, keyed by ``(doc_id, label)``; NULL ``checked`` kept."""
    merged = merge_child_items(
        co.select("doc_id", "seq", "remarks"), "doc_id", "remarks",
        child_key=["label"], order=["seq"], value_cols=["checked"], merge=merge,
    )
    return merged.select("doc_id", "label", "checked")


def certificate_attachments(co: DataFrame, merge: Merge | None = None) -> DataFrame:
    """Distinct origin-document and attached-invoice URLs per certificate over all readings."""
    origin = co.select("doc_id", "seq", F.lit("origin_doc").alias("kind"), F.explode("origin_docs").alias("url"))
    attached = co.select(
        "doc_id", "seq", F.lit("attached_invoice").alias("kind"), F.explode("attached_invoices").alias("url")
    )
    links = origin.unionByName(attached).where(F.col("url").isNotNull())
    return merge(links, ["doc_id", "kind", "url"], ["seq"], columns=[]) if merge else links.drop("seq").distinct()


def _no_restriction(value) -> bool:
    return value is None or str(value).strip() in ("", "-1", "0", "All")


def certificate_search(
    headers: DataFrame,
    date_from: str | _dt.date = "2024-01-01",
    date_to: str | _dt.date = "2024-03-31",
    form: str | None = None,
    importing_country: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Certificates issued in an inclusive date range, optionally matching form, country and status.

    A criterion that is NULL, blank, '-1', '0' or 'All' imposes no restriction.
    """
    cond = F.col("issuance_date").between(F.to_date(F.lit(str(date_from))), F.to_date(F.lit(str(date_to))))
    for name, value in (("form", form), ("importing_country", importing_country), ("status", status)):
        if not _no_restriction(value):
            cond = cond & (F.col(name) == F.lit(value))
    return headers.where(cond).select("doc_id", "issuance_date", "form", "importing_country", "status")


def certificate_page(headers: DataFrame, offset: int = 0, n: int = 50) -> DataFrame:
    """Rows ``offset .. offset + n - 1`` of the headers ordered by ``doc_id``, with their position.

    The global order is a top-k (each partition keeps only its first ``offset + n``
    rows), so the page costs one small exchange, not a full sort.
    """
    page = headers.select("doc_id", "status").orderBy("doc_id").limit(offset + n)
    numbered = page.withColumn("position", (F.row_number().over(Window.orderBy("doc_id")) - 1).cast("bigint"))
    return numbered.where(F.col("position") >= offset).select("position", "doc_id", "status")


def _account_ranges(co: DataFrame, lookback: int) -> DataFrame:
    ranges = co.groupBy("account").agg(F.date_add(F.to_date(F.max("fetched_at")), 1).alias("range_end"))
    return ranges.withColumn("range_start", F.date_sub("range_end", lookback))


def account_day_windows(co: DataFrame, days: int = 11, lookback: int = 180) -> DataFrame:
    """Adjacent inclusive windows of ``days`` days per account, counted back from the range end."""
    ranges = _account_ranges(co, lookback)
    n_windows = F.ceil((F.datediff("range_end", "range_start") + 1) / F.lit(days)).cast("int")
    win = ranges.select(
        "account", "range_start", "range_end",
        F.explode(F.sequence(F.lit(0), n_windows - 1)).alias("window_no"),
    )
    end = F.date_sub("range_end", F.col("window_no") * days)
    start = F.greatest(F.date_sub(end, days - 1), F.col("range_start"))
    return win.select(
        "account", F.col("window_no").cast("int").alias("window_no"),
        start.alias("start_date"), end.alias("end_date"),
    )


def account_month_windows(co: DataFrame, lookback: int = 180) -> DataFrame:
    """Month-aligned windows per account: the first covers 80 days, each earlier one ends the
    day before the previous start and starts on the 1st of the month before its end's month."""
    ranges = _account_ranges(co, lookback)
    max_windows = lookback // 28 + 3
    win = ranges.select(
        "account", "range_start", "range_end",
        F.explode(F.sequence(F.lit(0), F.lit(max_windows))).alias("window_no"),
    )
    k = F.col("window_no")
    start0 = F.date_sub("range_end", 80)
    end1 = F.date_sub(start0, 1)
    month1 = F.trunc(end1, "MM")
    # For k >= 1 the start is the 1st of month(end1) - (2k - 1); for k >= 2 the end is the day
    # before the previous window's start.
    start_k = F.add_months(month1, -(2 * k - 1))
    end_k = F.date_sub(F.add_months(month1, -(2 * k - 3)), 1)
    end = F.when(k == 0, F.col("range_end")).when(k == 1, end1).otherwise(end_k)
    start = F.when(k == 0, start0).otherwise(start_k)
    out = win.select(
        "account", k.cast("int").alias("window_no"),
        F.greatest(start, F.col("range_start")).alias("start_date"), end.alias("end_date"),
        "range_start",
    )
    return out.where(F.col("end_date") >= F.col("range_start")).drop("range_start")


# --- jobs over a landed corpus folder -------------------------------------------------------

def certificate_headers_job(spark: SparkSession, base: str) -> DataFrame:
    return certificate_headers(read_table(spark, base, "co_records"))


def certificate_transport_job(spark: SparkSession, base: str) -> DataFrame:
    return certificate_transport(read_table(spark, base, "co_records"))


def certificate_parties_job(spark: SparkSession, base: str) -> DataFrame:
    return certificate_parties(read_table(spark, base, "co_records"))


def certificate_declarations_job(spark: SparkSession, base: str) -> DataFrame:
    return certificate_declarations(read_table(spark, base, "co_records"))


def certificate_goods_job(spark: SparkSession, base: str) -> DataFrame:
    return certificate_goods(read_table(spark, base, "co_records"))


def certificate_remarks_job(spark: SparkSession, base: str) -> DataFrame:
    return certificate_remarks(read_table(spark, base, "co_records"))


def certificate_attachments_job(spark: SparkSession, base: str) -> DataFrame:
    return certificate_attachments(read_table(spark, base, "co_records"))


def certificate_search_job(spark: SparkSession, base: str) -> DataFrame:
    return certificate_search(certificate_headers_job(spark, base))


def certificate_page_job(spark: SparkSession, base: str) -> DataFrame:
    return certificate_page(certificate_headers_job(spark, base))


def account_day_windows_job(spark: SparkSession, base: str) -> DataFrame:
    return account_day_windows(read_table(spark, base, "co_records"))


def account_month_windows_job(spark: SparkSession, base: str) -> DataFrame:
    return account_month_windows(read_table(spark, base, "co_records"))


# --- reference SQL (DuckDB over the landed tables) ------------------------------------------

_LATEST_CO = sql_latest("co_records", "doc_id", "seq DESC")

CERTIFICATE_HEADERS_SQL = f"""
SELECT doc_id, account AS company_name, status, tax_code, issuing_authority, form, importing_country,
       reference_no, {dmy('issuance_date')} AS issuance_date, {dmy('certified_date')} AS certified_date,
       total_value, total_quantity, total_weight, declaration_place, is_show_fob_value
FROM {_LATEST_CO}
"""

CERTIFICATE_TRANSPORT_SQL = f"""
SELECT doc_id, transport_type, {dmy('departure_date')} AS departure_date, vessel_aircraft_name,
       port_of_loading, port_of_discharge, transport_doc
FROM {_LATEST_CO}
"""

CERTIFICATE_PARTIES_SQL = f"""
SELECT doc_id,
       coalesce({sql_utrim('consigned_from[1]')}, '') AS name_export,
       coalesce({sql_utrim('consigned_from[2]')}, '') AS address_export,
       coalesce({sql_utrim('consigned_from[3]')}, '') AS address_export2,
       coalesce({sql_utrim('consigned_to[1]')}, '') AS name_import,
       coalesce({sql_utrim('consigned_to[2]')}, '') AS address_import,
       coalesce({sql_utrim('consigned_to[3]')}, '') AS address_import2
FROM {_LATEST_CO}
"""

CERTIFICATE_DECLARATIONS_SQL = f"""
WITH items AS (
  SELECT doc_id, seq, generate_subscripts(declarations, 1) AS pos, unnest(declarations) AS d FROM co_records
), keyed AS (
  SELECT doc_id, seq, pos, d.invoice_number AS invoice_number, d.item_num AS item_num,
         d.invoice_date AS invoice_date, d.invoice_link AS invoice_link
  FROM items WHERE d IS NOT NULL AND d.invoice_number IS NOT NULL
)
SELECT doc_id, invoice_number, item_num, {dmy('invoice_date')} AS invoice_date, invoice_link
FROM {sql_latest('keyed', 'doc_id, invoice_number', 'seq DESC, pos DESC')}
"""

CERTIFICATE_GOODS_SQL = f"""
WITH rows AS (
  SELECT doc_id, seq, generate_subscripts(goods, 1) - 1 AS item_num, unnest(goods) AS cells FROM co_records
), good AS (
  SELECT doc_id, seq, item_num::INTEGER AS item_num, TRY_CAST(cells[1] AS INTEGER) AS item_number,
         cells[2] AS item_id, cells[3] AS marks, cells[4] AS description, cells[5] AS origin_criterion,
         cells[6] AS fob_value, cells[7] AS invoice_number_and_date
  FROM rows WHERE item_num > 0 AND len(cells) >= 7 AND cells[2] IS NOT NULL
)
SELECT doc_id, item_id, item_num, item_number, marks, description, origin_criterion, fob_value,
       invoice_number_and_date
FROM {sql_latest('good', 'doc_id, item_id', 'seq DESC, item_num DESC')}
"""

CERTIFICATE_REMARKS_SQL = f"""
WITH items AS (
  SELECT doc_id, seq, generate_subscripts(remarks, 1) AS pos, unnest(remarks) AS r FROM co_records
), keyed AS (
  SELECT doc_id, seq, pos, r.label AS label, r.checked AS checked FROM items
  WHERE r IS NOT NULL AND r.label IS NOT NULL
)
SELECT doc_id, label, checked FROM {sql_latest('keyed', 'doc_id, label', 'seq DESC, pos DESC')}
"""

CERTIFICATE_ATTACHMENTS_SQL = """
SELECT DISTINCT doc_id, 'origin_doc' AS kind, u AS url FROM co_records, unnest(origin_docs) AS t(u) WHERE u IS NOT NULL
UNION
SELECT DISTINCT doc_id, 'attached_invoice' AS kind, u AS url FROM co_records, unnest(attached_invoices) AS t(u)
WHERE u IS NOT NULL
"""

CERTIFICATE_SEARCH_SQL = f"""
SELECT doc_id, issuance_date, form, importing_country, status FROM ({CERTIFICATE_HEADERS_SQL})
WHERE issuance_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

CERTIFICATE_PAGE_SQL = f"""
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY doc_id) - 1)::BIGINT AS position, doc_id, status
  FROM ({CERTIFICATE_HEADERS_SQL})
) WHERE position >= 0 AND position < 50
"""

_RANGES = """
  SELECT account, CAST(max(fetched_at) AS DATE) + 1 AS range_end, CAST(max(fetched_at) AS DATE) + 1 - 180 AS range_start
  FROM co_records GROUP BY account
"""

ACCOUNT_DAY_WINDOWS_SQL = f"""
WITH RECURSIVE ranges AS ({_RANGES}),
w(account, window_no, end_date, range_start) AS (
  SELECT account, 0, range_end, range_start FROM ranges
  UNION ALL
  SELECT account, window_no + 1, end_date - 11, range_start FROM w WHERE end_date - 11 >= range_start
)
SELECT account, window_no::INTEGER AS window_no, greatest(end_date - 10, range_start) AS start_date, end_date
FROM w
"""

ACCOUNT_MONTH_WINDOWS_SQL = f"""
WITH RECURSIVE ranges AS ({_RANGES}),
w(account, window_no, start_date, end_date, range_start) AS (
  SELECT account, 0, range_end - 80, range_end, range_start FROM ranges
  UNION ALL
  SELECT account, window_no + 1,
         CAST(date_trunc('month', start_date - 1) - INTERVAL 1 MONTH AS DATE), start_date - 1, range_start
  FROM w WHERE start_date - 1 >= range_start
)
SELECT account, window_no::INTEGER AS window_no, greatest(start_date, range_start) AS start_date, end_date FROM w
"""
