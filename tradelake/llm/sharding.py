"""Split a corpus into shards of near equal bytes through a fixed number of virtual slots.

A record's slot follows from its id alone. A small table maps slots to shards; it is the only thing
that changes when shards are balanced again or added, and each version of it is kept. The number of
slots is fixed, so the table stays small however large the corpus grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.common import stored
from tradelake.session import scratch_dir
from tradelake.sources.tables import read_table

SLOTS = 4096


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record: a hash of its id. Null is an id like any other."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_map(slot_sizes: DataFrame, shards: int, previous: DataFrame | None = None, slack: float = 0.01) -> DataFrame:
    """Assign each slot to a shard: ``slot``, ``bytes``, ``shard``.

    ``slot_sizes`` has a row (``slot``, ``bytes``) for each slot in use. Slots are placed by falling size,
    each on the shard with the fewest bytes so far. With a ``previous`` map, a slot keeps its shard as
    long as that shard stays within ``slack`` of the mean; only the rest is placed anew.
    """
    known = (
        slot_sizes.select("slot", "bytes", F.lit(None).cast("int").alias("shard"))
        if previous is None
        else slot_sizes.select("slot", "bytes").join(previous.select("slot", "shard"), "slot", "left")
    )
    limit = F.sum("bytes").over(Window.partitionBy()) * ((1 + slack) / shards)
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot"))
    kept = known.withColumn("stays", (F.col("shard") < shards) & (filled <= limit)).withColumn(
        "shard", F.when(F.col("stays"), F.col("shard"))
    )
    # One row for each slot, so the whole map is a single small array.
    place = F.aggregate(
        F.array_sort(
            F.collect_list(F.struct(F.col("shard").isNull().alias("new"), (-F.col("bytes")).alias("minus"), "slot", "shard"))
        ),
        F.struct(
            F.array_repeat(F.lit(0).cast("long"), shards).alias("load"),
            F.array().cast("array<struct<slot:int,bytes:bigint,shard:int>>").alias("map"),
        ),
        lambda done, x: _placed(done, x),
        lambda done: done["map"],
    )
    return kept.agg(place.alias("map")).select(F.inline("map"))


def _placed(done: Column, x: Column) -> Column:
    load = done["load"]
    lightest = (F.array_position(load, F.array_min(load)) - 1).cast("int")
    shard = F.coalesce(x["shard"], lightest)
    return F.struct(
        F.transform(load, lambda bytes_, i: F.when(i == shard, bytes_ - x["minus"]).otherwise(bytes_)).alias("load"),
        F.concat(
            done["map"], F.array(F.struct(x["slot"].alias("slot"), (-x["minus"]).alias("bytes"), shard.alias("shard")))
        ).alias("map"),
    )


def save_map(slots: DataFrame, path: str, version: int) -> DataFrame:
    """Store a map as ``version`` under ``path`` beside earlier ones, and return what was stored."""
    target = f"{path.rstrip('/')}/version={version}"
    slots.write.parquet(target)
    return slots.sparkSession.read.schema(slots.schema).parquet(target)


def shard_documents(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """Per row: ``doc_id``, ``size`` (bytes of the text and 8 more), ``text_crc32``, ``shard``, and ``place``,
    its number within the shard from 0 without gaps.

    Writes version 1 of the slot map under ``map_path``. Null texts have no bytes. Rows that repeat a ``doc_id``
    share its shard and get a place each.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            virtual_slot(F.col("doc_id"), slots).alias("slot"),
        ),
        "shard-sizes",
    )
    totals = stored(sized.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "shard-slots")
    where = save_map(slot_map(totals, shards), map_path, 1)
    # A shard's places run through its slots, so each task numbers single slots only.
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        where.join(totals.select("slot", "rows"), "slot")
        .select("slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    )
    within = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "text_crc32")) - 1
    return (
        sized.withColumn("place", within)
        .join(offsets, "slot")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).cast("long").alias("place"))
    )


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Put every row of ``documents`` into one of 24 shards of near equal bytes."""
    sharded = shard_documents(read_table(spark, base, "documents"), 24, scratch_dir(spark, "slot-map"))
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
