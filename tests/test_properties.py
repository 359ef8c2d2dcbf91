"""Properties of the merges, ids, windows and streams on the landed tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tradelake.operators.latest import upsert_by_key
from tradelake.plans import certificates
from tradelake.plans.fetch_log import attempt_status
from tradelake.plans.trade_store import load_certificates, stored_table
from tradelake.sources.tables import read_table
from tradelake.streaming.jobs import attempt_status_table, certificate_tables, start_attempt_status, start_certificate_upsert


def same(a, b) -> bool:
    return rows_of_spark(a)[1] == rows_of_spark(b)[1]


def test_upsert_twice_changes_nothing(spark, sf001):
    co = read_table(spark, sf001, "co_records").select("doc_id", "seq", "status")
    target = co.where(F.col("seq") % 2 == 0)
    batch = co.where(F.col("seq") % 2 == 1)
    once = upsert_by_key(target, batch, ["doc_id"], ["seq"])
    twice = upsert_by_key(once, batch, ["doc_id"], ["seq"])
    assert same(once, twice)
    assert same(once, upsert_by_key(co.limit(0), co, ["doc_id"], ["seq"]))


def test_headers_do_not_depend_on_partitioning(spark, sf001):
    co = read_table(spark, sf001, "co_records")
    a = certificates.certificate_headers(co.repartition(1))
    b = certificates.certificate_headers(co.repartition(7, "account"))
    assert same(a, b)


def test_day_windows_tile_the_range(spark, sf001):
    rows = certificates.account_day_windows(read_table(spark, sf001, "co_records")).collect()
    by_account = {}
    for r in rows:
        by_account.setdefault(r.account, []).append((r.start_date, r.end_date))
    for windows in by_account.values():
        windows.sort()
        assert all((s2 - e1).days == 1 for (_, e1), (s2, _) in zip(windows, windows[1:]))
        assert all(0 <= (e - s).days <= 10 for s, e in windows)


def test_children_have_parents_and_rejects_complete_the_input(spark, sf001):
    co = read_table(spark, sf001, "co_records")
    heads = {r.doc_id for r in certificates.certificate_headers(co).select("doc_id").collect()}
    for child in (certificates.certificate_declarations(co), certificates.certificate_goods(co),
                  certificates.certificate_remarks(co)):
        assert {r.doc_id for r in child.select("doc_id").distinct().collect()} <= heads
    grid_rows = co.select(F.explode("goods")).count()
    header_rows = co.where(F.size("goods") > 0).count()
    kept = co.select(F.posexplode("goods").alias("i", "cells")).where(
        (F.col("i") > 0) & (F.coalesce(F.size("cells"), F.lit(-1)) >= 7)).count()
    rejected = certificates.certificate_goods_rejects(co).count()
    assert kept + rejected + header_rows == grid_rows


def test_restarted_stream_equals_batch(spark, sf001, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    data = pq.read_table(os.path.join(sf001, "co_records.parquet"))
    half = data.num_rows // 2
    pq.write_table(data.slice(0, half), os.path.join(landing, "co_records-0.parquet"))
    start_certificate_upsert(spark, landing, "co_records*.parquet", table, ckpt).awaitTermination()
    pq.write_table(data.slice(half), os.path.join(landing, "co_records-1.parquet"))
    start_certificate_upsert(spark, landing, "co_records*.parquet", table, ckpt).awaitTermination()
    start_certificate_upsert(spark, landing, "co_records*.parquet", table, ckpt).awaitTermination()
    streamed = certificate_tables(spark, table)
    co = read_table(spark, sf001, "co_records")
    assert same(streamed["headers"], certificates.certificate_headers(co))
    assert same(streamed["declarations"], certificates.certificate_declarations(co))
    assert same(streamed["goods"], certificates.certificate_goods(co))
    # Each landed file was merged once, as a batch of its own, and the run without new files merged nothing.
    version = stored_table(spark, table, "certificate_headers").version()
    assert (version.number, version.load) == (2, "batch 1")
    # A replayed batch changes nothing.
    assert load_certificates(co, table, "batch 1")["certificate_headers"] == version


def test_restarted_attempt_stream_equals_batch(spark, sf001, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    data = pq.read_table(os.path.join(sf001, "attempt_log.parquet"))
    for i in range(3):
        pq.write_table(data.slice(i * data.num_rows // 3, -(-data.num_rows // 3)), os.path.join(landing, f"attempt_log-{i}.parquet"))
        start_attempt_status(spark, landing, "attempt_log*.parquet", table, ckpt).awaitTermination()
    assert same(attempt_status_table(spark, table), attempt_status(read_table(spark, sf001, "attempt_log")))
