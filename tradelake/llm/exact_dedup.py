"""Exact deduplication of documents by a stream whose keyed state never expires.

The stream keeps, for each digest of a normalised text, how often it was seen and the greatest document
id with the place its text is stored at. The state lives on disk (RocksDB) and in the stream's
checkpoint, so later runs over the same folder only read new files and still know every earlier text.
Digests alone don't decide: the full bytes of all texts behind a repeated digest are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.common import lower_ascii, stored
from tradelake.operators.small import broadcast_if_small
from tradelake.session import scratch_dir
from tradelake.sources.tables import stream_table, table_path

#: State on disk, in bounded memory, without files that are allocated ahead in every partition.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: Up to so many repeated digests are sent to every executor; beyond, Spark shuffles.
BROADCAST_ROWS = 200_000


def normalised(text: Column) -> Column:
    """The text that is compared: A-Z in lower case, null as empty."""
    return lower_ascii(F.coalesce(text, F.lit("")))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def update_groups(spark: SparkSession, path: str, work: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Take in the files under ``path`` that earlier calls with the same ``work`` folder haven't seen.

    Returns the state after it: ``digest``, ``group_size``, ``keep`` (``doc_id``, and ``file`` and ``row`` where its
    text is).
    """
    rows = stream_table(spark, path, ["doc_id", "text"])
    place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    groups = (
        rows.select(digest(normalised(F.col("text"))).alias("digest"), place.alias("place"))
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.max("place").alias("keep"))
    )

    def save(batch: DataFrame, number: int) -> None:
        # A batch that runs again after a failure writes the same folder anew.
        batch.write.mode("overwrite").parquet(f"{work}/groups/batch={number}")

    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    try:
        for key, value in _STATE_CONF.items():
            spark.conf.set(key, value)
        query = (
            groups.writeStream.outputMode("update")
            .option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(save)
            .start()
        )
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    saved = spark.read.schema(groups.schema).parquet(f"{work}/groups")
    # Each batch writes the digests it met with their totals so far, so the greatest count is the current one.
    return saved.groupBy("digest").agg(
        F.max("group_size").alias("group_size"), F.max_by("keep", "group_size").alias("keep")
    )


def exact_groups(
    spark: SparkSession, path: str, work: str, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Per row of the table at ``path``: ``doc_id``, ``digest``, ``keep_id``, ``group_size``, ``keep_file``, ``keep_row``.

    Texts are equal when they are the same but for the case of A-Z; null equals the empty text. Of equal texts,
    the row with the greatest ``doc_id`` stays; a null ``doc_id`` is the least. Rows that repeat both id and text
    all name that id.
    """
    groups = stored(update_groups(spark, path, work, digest), "dedup-groups")
    docs = spark.read.parquet(path).select("doc_id", normalised(F.col("text")).alias("text"))
    docs = docs.withColumn("digest", digest(F.col("text")))
    repeated = groups.where("group_size > 1").select("digest")
    hits = docs.join(broadcast_if_small(repeated, BROADCAST_ROWS), "digest", "left_semi")
    # Grouping by the text compares all its bytes, and leaves one row for each text and task to shuffle.
    texts = hits.groupBy("digest", "text").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    collided = stored(texts.groupBy("digest").count().where("count > 1").select("digest"), "dedup-collisions")

    found = groups.select(
        "digest", "group_size", F.col("keep.doc_id").alias("keep_id"),
        F.col("keep.file").alias("keep_file"), F.col("keep.row").alias("keep_row"),
    )
    result = docs.select("doc_id", "digest").join(found, "digest")
    if collided.isEmpty():
        return result
    apart = hits.join(collided, "digest", "left_semi")
    own = stored(texts.join(collided, "digest", "left_semi"), "dedup-texts")
    nowhere = {"keep_file": F.lit(None).cast("string"), "keep_row": F.lit(None).cast("long")}
    return result.join(collided, "digest", "left_anti").unionByName(
        apart.join(own, ["digest", "text"]).drop("text").withColumns(nowhere)
    )


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every row of ``documents``, the copy of its text that stays."""
    groups = exact_groups(spark, table_path(base, "documents"), scratch_dir(spark, "dedup-stream"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
        "keep_file",
        "keep_row",
    )
