"""Stored tariff measures with ids that survive later loads of responses.

A measure is known by its code, country and the source's own reference. It keeps the id of the load that brought it;
new measures are numbered on from the highest id. Measures, footnotes and conditions are kept in key buckets
(``sources/keyed_table.py``), each with the response it was last listed in, so an older or a repeated response changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.dense_ids import assign_dense_ids
from tradelake.operators.latest import latest_by_key
from tradelake.plans.payloads import current_measures, current_responses, payload_rejects
from tradelake.session import scratch_dir
from tradelake.sources.keyed_table import KeyedTable
from tradelake.sources.tables import read_table

_MEASURE = ["code", "country", "measure_ref"]
_RESPONSE = ["fetched_at", "payload_id"]
_FIELDS = {
    "measure_type": "measureType", "duty_expression": "dutyExpression", "geographical_area": "geographicalArea",
    "validity_start": "validityStart", "legal_base": "legalBase",
}


def stored_measures(spark: SparkSession, store: str, name: str) -> KeyedTable:
    """``measures``, ``footnotes``, ``conditions`` (one row a measure, its items as an array), ``responses`` or ``rejects``."""
    keys = {"measures": _MEASURE, "responses": _MEASURE[:2], "rejects": ["payload_id", "pos"]}.get(name, ["measure_id"])
    return KeyedTable(spark, f"{store}/{name}", keys, ["payload_id"] if name == "rejects" else _RESPONSE)


def load_measures(payloads: DataFrame, store: str) -> None:
    """Merge the measures of a load of responses into the store.

    Of items that repeat a reference within a response the last counts. Responses that don't decode and measures without a
    reference go to ``rejects``.
    """
    spark = payloads.sparkSession
    table = stored_measures(spark, store, "measures")
    listed = current_measures(payloads, *_RESPONSE).withColumnsRenamed({"request_key": "code"}).withColumn("measure_ref", F.col("m")["id"])
    found = latest_by_key(listed.where(F.col("measure_ref").isNotNull()), _MEASURE, ["pos"])
    top = 0
    if table.version().number:
        known = table.read().select(*(F.col(c).alias(f"__{c}") for c in _MEASURE), "measure_id")
        top = known.agg(F.max("measure_id")).head()[0] or 0
        same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in _MEASURE]
        new = found.join(known, same, "left_anti")
        old = found.join(known, same).drop(*(f"__{c}" for c in _MEASURE))
    else:
        new, old = found, None
    numbered = assign_dense_ids(new, ["code", "country", "pos"], id_col="measure_id").withColumn("measure_id", F.col("measure_id") + top)
    rows = numbered if old is None else numbered.unionByName(old)
    # The ids are settled first: a load that fails after this finds them when it is repeated.
    table.merge(rows.select("measure_id", *_MEASURE, *(F.col("m")[source].alias(name) for name, source in _FIELDS.items()), *_RESPONSE))
    others = {name: rows.select("measure_id", F.col("m")[name].alias("items"), *_RESPONSE) for name in ("footnotes", "conditions")}
    others["responses"] = current_responses(payloads).select(F.col("request_key").alias("code"), "country", *_RESPONSE)
    undecoded = payload_rejects(payloads).where(F.col("source") == "measures")
    rejects = listed.where(F.col("measure_ref").isNull()).select("payload_id", "pos", F.lit("no_reference").alias("error"))
    others["rejects"] = rejects.unionByName(undecoded.select("payload_id", F.lit(None).cast("int").alias("pos"), "error"))
    # These tables don't depend on each other, so Spark works on several at once.
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda name: stored_measures(spark, store, name).merge(others[name]), others))


def measures_in_store(spark: SparkSession, store: str) -> DataFrame:
    """All measures ever stored; ``is_current`` tells whether the latest response for the code and country lists it."""
    measures, responses = (stored_measures(spark, store, name).read() for name in ("measures", "responses"))
    last = responses.select(
        F.col("code").alias("__code"), F.col("country").alias("__country"), F.struct(*_RESPONSE).alias("__last")
    )
    joined = measures.join(last, (F.col("code") == F.col("__code")) & F.col("country").eqNullSafe(F.col("__country")), "left")
    return joined.select("measure_id", *_MEASURE, *_FIELDS, (F.struct(*_RESPONSE) == F.col("__last")).alias("is_current"))


def tariff_measure_store_job(spark: SparkSession, base: str, since: str = "2024-01-01 00:00:00") -> DataFrame:
    """Store the measures of all responses fetched before ``since``, then load the others."""
    payloads, store = read_table(spark, base, "api_payloads"), scratch_dir(spark, "measure-store")
    early = F.coalesce(F.col("fetched_at") < F.lit(since).cast("timestamp_ntz"), F.lit(False))
    load_measures(payloads.where(early), store)
    load_measures(payloads.where(~early), store)
    return measures_in_store(spark, store)
