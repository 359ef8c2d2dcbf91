"""The stored certificate and invoice tables, and how a new load of readings changes them.

Each row is stored with the order of the reading it comes from (``read``), so a load is merged with the stored
rows alone, never with the readings of earlier loads, and a late reading can't replace a newer one. The tables are
kept in buckets (``sources/keyed_table.py``): a load writes only the buckets it changes, and what it changed is found
by comparing those alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.plans import certificates, invoices
from tradelake.session import scratch_dir
from tradelake.sources.keyed_table import KeyedTable, Version
from tradelake.sources.tables import read_table

Table = tuple[Callable[..., DataFrame], list[str]]

#: How each table is read from certificate readings, and its key.
CERTIFICATE_TABLES: dict[str, Table] = {
    "certificate_headers": (certificates.certificate_headers, ["doc_id"]),
    "certificate_transport": (certificates.certificate_transport, ["doc_id"]),
    "certificate_parties": (certificates.certificate_parties, ["doc_id"]),
    "certificate_declarations": (certificates.certificate_declarations, ["doc_id", "invoice_number"]),
    "certificate_goods": (certificates.certificate_goods, ["doc_id", "item_id"]),
    "certificate_remarks": (certificates.certificate_remarks, ["doc_id", "label"]),
    "certificate_attachments": (certificates.certificate_attachments, ["doc_id", "kind", "url"]),
}
#: The same for invoice readings.
INVOICE_TABLES: dict[str, Table] = {
    "fee_invoice_headers": (invoices.fee_invoice_headers, ["invoice_doc_id"]),
    "fee_invoice_lines": (invoices.fee_invoice_lines, ["invoice_doc_id", "co_num"]),
}

#: Rows that were left out of a table, with their key.
REJECT_TABLES: dict[str, Table] = {
    "certificate_goods_rejects": (certificates.certificate_goods_rejects, ["doc_id", "seq", "item_num"]),
    "fee_invoice_line_rejects": (invoices.fee_invoice_line_rejects, ["invoice_doc_id", "fetched_at", "item_num"]),
}


def _every_row(rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """All rows, none merged: the first key carries the order of the row's reading and its place in it."""
    read, *place = order
    first = F.struct(F.col(keys[0]).alias("id"), F.col(read).alias("read"), (F.col(place[0]) if place else F.lit(0)).alias("place"))
    return rows.select(first.alias(keys[0]), *keys[1:], *columns)


def rows_by_reading(table: Callable[..., DataFrame], id_col: str, readings: DataFrame) -> DataFrame:
    """What each reading says of the table's rows, with its order as ``read`` and their place in it as ``__place``."""
    each, first = table(readings, merge=_every_row), F.col(id_col)
    return each.withColumns({"read": first["read"], "__place": first["place"], id_col: first["id"]})


def stored_table(spark: SparkSession, store: str, name: str) -> KeyedTable:
    """One of the tables, or of the reject tables, of the store."""
    keys = (CERTIFICATE_TABLES | INVOICE_TABLES | REJECT_TABLES)[name][1]
    # Attachments and rejects are only ever added: a known key brings nothing new.
    collects = name in REJECT_TABLES or name == "certificate_attachments"
    return KeyedTable(spark, f"{store}/{name}", keys, keys[-1:] if collects else ["read"])


def _merge_all(store: str, readings: DataFrame, tables: dict[str, Table], rejects: str, load: str | None) -> dict[str, Version]:
    rows = {name: rows_by_reading(table, keys[0], readings) for name, (table, keys) in tables.items()}
    rows[rejects] = REJECT_TABLES[rejects][0](readings).withColumn("__place", F.lit(0))
    # The tables don't depend on each other, so Spark works on several at once.
    with ThreadPoolExecutor(8) as pool:
        merged = pool.map(lambda name: stored_table(readings.sparkSession, store, name).merge(rows[name], load, ["__place"]), rows)
        return dict(zip(rows, merged))


def load_certificates(co: DataFrame, store: str, load: str | None = None) -> dict[str, Version]:
    """Merge certificate readings into the seven certificate tables of a store; the version of each afterwards.

    Rows with a known key take the values of the newer reading, new keys are added and all others stay. Grid rows
    that are too short go to ``certificate_goods_rejects``. A load that repeats the name of the last one is skipped,
    table by table, so a load that failed halfway can be repeated.
    """
    return _merge_all(store, co, CERTIFICATE_TABLES, "certificate_goods_rejects", load)


def load_invoices(inv: DataFrame, store: str, load: str | None = None) -> dict[str, Version]:
    """The same for invoice readings, their two tables and ``fee_invoice_line_rejects``."""
    return _merge_all(store, inv, INVOICE_TABLES, "fee_invoice_line_rejects", load)


def row_changes(table: KeyedTable, before: Version, after: Version, how: str = "full") -> DataFrame:
    """Keys whose rows may differ between two versions, with the rows as ``old`` and ``new`` (null: no such key).

    Only buckets written in between are read. Joined "inner", only keys in both versions count.
    """
    buckets = after.changed_since(before)
    sides = []
    for version, side in ((before, "old"), (after, "new")):
        rows = table.read(version, buckets) if version.number else table.read(after, [])
        values = [F.col(c) for c in rows.columns if c not in (*table.keys, "read")]
        sides.append(rows.select(*table.keys, F.struct(F.lit(True).alias("there"), *values).alias(side)))
    return sides[0].join(sides[1], table.keys, how)


def load_report(spark: SparkSession, store: str, before: dict[str, Version], after: dict[str, Version]) -> DataFrame:
    """Per table: its rows in both versions, the keys that only the later one has, and those whose values changed."""
    report = None
    for name in CERTIFICATE_TABLES | INVOICE_TABLES:
        table = stored_table(spark, store, name)
        # From file footers, without reading rows. No key is ever deleted, so those that are more are new.
        rows_before, rows_after = (table.read(version).count() if version.number else 0 for version in (before[name], after[name]))
        changes = row_changes(table, before[name], after[name], "inner")
        counts = changes.agg(F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("changed")).select(
            F.lit(name).alias("table_name"),
            F.lit(rows_before).cast("long").alias("rows_before"),
            F.lit(rows_after).cast("long").alias("rows_after"),
            F.lit(rows_after - rows_before).cast("long").alias("inserted"),
            "changed",
        )
        report = counts if report is None else report.unionByName(counts)
    return report


def field_changes(table: KeyedTable, before: Version, after: Version) -> DataFrame:
    """One row for each key and column whose value differs between two versions, with both values as text.

    ``change`` is ``inserted`` where the earlier version lacks the key, else ``changed``.
    """
    rows = row_changes(table, before, after)
    columns = [name for name in rows.schema["new"].dataType.fieldNames() if name != "there"]
    fields = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("old")[name].cast("string").alias("old_value"),
            F.col("new")[name].cast("string").alias("new_value"),
        )
        for name in columns
    ]
    change = F.when(F.col("old").isNull(), "inserted").otherwise("changed").alias("change")
    each = rows.select(*table.keys, change, F.inline(F.array(*fields)))
    differs = ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return each.where(differs).select(*table.keys, "column_name", "change", "old_value", "new_value")


def _two_loads(rows: DataFrame, since: str) -> tuple[DataFrame, DataFrame]:
    early = F.col("fetched_at") < F.lit(since).cast("timestamp_ntz")
    return rows.where(early), rows.where(~F.coalesce(early, F.lit(False)))


def trade_store_refresh_job(spark: SparkSession, base: str, since: str = "2024-01-01 00:00:00") -> DataFrame:
    """Store all readings fetched before ``since``, load the others, and report what each table gained."""
    store = scratch_dir(spark, "trade-store")
    loads = zip(*(_two_loads(read_table(spark, base, name), since) for name in ("co_records", "fee_invoices")))
    before, after = (load_certificates(co, store) | load_invoices(inv, store) for co, inv in loads)
    return load_report(spark, store, before, after)


def certificate_change_feed_job(spark: SparkSession, base: str, since: str = "2024-01-01 00:00:00") -> DataFrame:
    """What the readings fetched from ``since`` on change in the certificate headers stored before, field by field."""
    table = stored_table(spark, scratch_dir(spark, "certificate-changes"), "certificate_headers")
    loads = _two_loads(read_table(spark, base, "co_records"), since)
    before, after = (table.merge(rows_by_reading(certificates.certificate_headers, "doc_id", co), within=["__place"]) for co in loads)
    return field_changes(table, before, after)


# --- reference SQL (DuckDB over the landed tables) ------------------------------------------

_HEADERS_BEFORE = re.sub(
    r"\bco_records\b", "(SELECT * FROM co_records WHERE fetched_at < TIMESTAMP '2024-01-01')", certificates.CERTIFICATE_HEADERS_SQL
)

CERTIFICATE_CHANGE_FEED_SQL = f"""
WITH earlier AS ({_HEADERS_BEFORE}), later AS ({certificates.CERTIFICATE_HEADERS_SQL}),
earlier_text AS (SELECT doc_id, COLUMNS(* EXCLUDE doc_id)::VARCHAR FROM earlier),
later_text AS (SELECT doc_id, COLUMNS(* EXCLUDE doc_id)::VARCHAR FROM later),
o AS (FROM earlier_text UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE doc_id)))),
n AS (FROM later_text UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE doc_id))))
SELECT n.doc_id, n.column_name, CASE WHEN o.doc_id IS NULL THEN 'inserted' ELSE 'changed' END AS change, old_value, new_value
FROM n LEFT JOIN o ON n.doc_id IS NOT DISTINCT FROM o.doc_id AND n.column_name = o.column_name
WHERE old_value IS DISTINCT FROM new_value
"""
