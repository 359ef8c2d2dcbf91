"""Structured Streaming versions of the incremental jobs.

Every stream runs from a checkpoint, so a stopped or failed run resumes with only the input it has not processed.
Each batch is merged into stored tables by key (``sources/keyed_table.py``) under the batch's number, and only the
buckets that it changes are written. A batch that is replayed after a failure is skipped where it was merged already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelake.operators.attempts import attempt_aggregates, outcome_from_aggregates
from tradelake.plans import trade_store
from tradelake.plans.payloads import ruling_id_items
from tradelake.session import scratch_dir
from tradelake.sources.keyed_table import KeyedTable


def landing_stream(spark: SparkSession, source_dir: str, file_glob: str) -> DataFrame:
    """Stream the Parquet tables of a landing folder whose names match ``file_glob``: single files or folders of parts.

    The schema is taken from the files already landed, so nothing is inferred per batch.
    """
    path = f"{source_dir.rstrip('/')}/{file_glob}"
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)


# --- certificate readings -------------------------------------------------------------------

def start_certificate_upsert(
    spark: SparkSession, source_dir: str, file_glob: str, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge landing certificate readings into the certificate tables at ``table_path`` as they arrive.

    A greater ``seq`` always wins, so late readings never replace a newer one, and children absent from later
    readings stay.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        trade_store.load_certificates(batch, table_path, f"batch {batch_id}")

    stream = landing_stream(spark, source_dir, file_glob)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def certificate_tables(spark: SparkSession, table_path: str) -> dict[str, DataFrame]:
    """The stored certificate header and child tables: ``headers``, ``transport``, ``parties``, ``declarations``, ..."""
    return {
        name.removeprefix("certificate_"): trade_store.stored_table(spark, table_path, name).read().drop("read")
        for name in trade_store.CERTIFICATE_TABLES
    }


# --- attempt log ------------------------------------------------------------------------------

def _outcomes(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(spark, table_path, ["key"], ["batch"])


def start_attempt_status(
    spark: SparkSession, source_dir: str, file_glob: str, table_path: str, checkpoint: str, limit: int = 5,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each key's fetch outcome current as attempt lines arrive.

    The streaming aggregation holds each key's mergeable aggregates in the state
    store; every batch merges the keys it changed into the table.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("batch", F.lit(batch_id).cast("long"))
        _outcomes(batch.sparkSession, table_path).merge(changed, f"batch {batch_id}")

    lines = landing_stream(spark, source_dir, file_glob)
    agg = lines.groupBy("key").agg(*attempt_aggregates(limit))
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def attempt_status_table(spark: SparkSession, table_path: str, limit: int = 5) -> DataFrame:
    """The stored outcome of each key."""
    return outcome_from_aggregates(_outcomes(spark, table_path).read(), limit)


# --- ruling ids -------------------------------------------------------------------------------

def start_new_ruling_ids(
    spark: SparkSession, source_dir: str, file_glob: str, sink_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Emit each listed ruling id once, the first time it arrives; ids never expire.

    De-duplication state holds every id seen, by design. The Parquet sink is
    exactly-once with the checkpoint, so a restart neither repeats nor loses an id.
    """
    payloads = landing_stream(spark, source_dir, file_glob)
    ids = ruling_id_items(payloads).where(F.col("ruling_id").isNotNull()).select("ruling_id")
    first_seen = ids.dropDuplicates(["ruling_id"])
    writer = first_seen.writeStream.format("parquet").option("path", sink_path).option(
        "checkpointLocation", checkpoint
    ).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- runs over a landed corpus folder -------------------------------------------------------

def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_certificate_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    work = scratch_dir(spark, "stream-certificates")
    _run_to_end(start_certificate_upsert(spark, base, "co_records*.parquet", f"{work}/table", f"{work}/checkpoint"))
    return certificate_tables(spark, f"{work}/table")["headers"]


def stream_attempt_status_job(spark: SparkSession, base: str) -> DataFrame:
    work = scratch_dir(spark, "stream-attempts")
    _run_to_end(start_attempt_status(spark, base, "attempt_log*.parquet", f"{work}/table", f"{work}/checkpoint"))
    return attempt_status_table(spark, f"{work}/table")


def stream_new_ruling_ids_job(spark: SparkSession, base: str) -> DataFrame:
    work = scratch_dir(spark, "stream-ruling-ids")
    _run_to_end(start_new_ruling_ids(spark, base, "api_payloads*.parquet", f"{work}/ids", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/ids")
