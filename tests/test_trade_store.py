"""Loads merged into the stored certificate and invoice tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from tradelake.plans.certificates import certificate_headers
from tradelake.plans.trade_store import (
    CERTIFICATE_TABLES, INVOICE_TABLES, REJECT_TABLES, certificate_change_feed_job, load_certificates, load_invoices, load_report,
    rows_by_reading, stored_table,
)
from tradelake.sources.tables import read_table


def test_two_loads_equal_one_and_a_repeated_load_changes_nothing(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    co, inv = read_table(spark, base, "co_records"), read_table(spark, base, "fee_invoices")
    # The second load also brings readings that are older than those already stored.
    late = F.col("seq") % 3 == 0
    store = str(tmp_path / "store")
    first = F.unix_seconds(F.col("fetched_at").cast("timestamp")) % 2 == 0
    one = load_certificates(co.where(~late), store) | load_invoices(inv.where(first), store)
    two = load_certificates(co.where(late), store) | load_invoices(inv.where(~first), store)
    again = load_certificates(co.where(late), store) | load_invoices(inv.where(~first), store)
    assert again == two

    for tables, readings in ((CERTIFICATE_TABLES, co), (INVOICE_TABLES, inv), (REJECT_TABLES, None)):
        for name, (table, _) in tables.items():
            stored = stored_table(spark, store, name).read().drop("read")
            expected = table(readings or (co if "certificate" in name else inv)).distinct()
            assert sorted(map(repr, stored.select(expected.columns).collect())) == sorted(map(repr, expected.collect())), name
    for row in load_report(spark, store, one, two).collect():
        assert row.rows_after == row.rows_before + row.inserted == stored_table(spark, store, row.table_name).read().count()
    for row in load_report(spark, store, two, again).collect():
        assert (row.rows_before, row.inserted, row.changed) == (row.rows_after, 0, 0)


def test_rows_are_stored_without_merging_each_reading_first(spark):
    base = os.path.join(data_root(), "sf0.001")
    for tables, name in ((CERTIFICATE_TABLES, "co_records"), (INVOICE_TABLES, "fee_invoices")):
        for table, keys in tables.values():
            rows = rows_by_reading(table, keys[0], read_table(spark, base, name))
            assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def as_text(value):
    return str(value).lower() if isinstance(value, bool) else value if value is None else str(value)


def test_changes_turn_the_table_before_into_the_one_after(spark):
    base = os.path.join(data_root(), "sf0.001")
    co = read_table(spark, base, "co_records")
    early = co.where(F.col("fetched_at") < F.lit("2024-01-01").cast("timestamp_ntz"))
    before, after = (
        {(r.doc_id, c): as_text(r[c]) for r in certificate_headers(rows).collect() for c in r.asDict()} for rows in (early, co)
    )
    changes = certificate_change_feed_job(spark, base).collect()
    known = {doc_id for doc_id, _ in before}
    for r in changes:
        assert before.get((r.doc_id, r.column_name)) == r.old_value != r.new_value
        assert r.change == ("changed" if r.doc_id in known else "inserted")
    written = before | {(r.doc_id, r.column_name): r.new_value for r in changes}
    assert changes and {k: v for k, v in after.items() if v is not None and k[1] != "doc_id"} == {
        k: v for k, v in written.items() if v is not None and k[1] != "doc_id"
    }
