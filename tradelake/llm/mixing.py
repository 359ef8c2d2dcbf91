"""Mix a corpus from its sources in given proportions by weighted fair queueing.

Each source sends its documents in shuffled order. A document's virtual finish time is the number of
words its source has sent by then, divided by the source's target; the mix takes documents in order
of finish time until the budget is used up. All sources therefore advance together, and each reaches
its target at virtual time 1. A source whose target exceeds its size sends its documents again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.common import join_on_id, stored
from tradelake.sources.tables import read_table

_SEED = 20240

#: Parts into which each source's shuffled order is cut, so that no task sums a whole source.
SLICES = 1024


def mixing_words(text: Column) -> Column:
    """Words of a text by white space. A null text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row for each source. Sources in code-point order, null last, get ``weights`` in
    turn and share the sum of all sizes by them. No target exceeds ``max_repeats`` times its source;
    what a source can't take goes to the others by weight.
    """
    cap = F.col("source_size") * max_repeats
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    # In this order the sources that reach their cap come first.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.select("source", "source_size", cap.alias("cap"), weight.alias("weight"))
        .withColumn("place", F.row_number().over(fill))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
            / F.sum("weight").over(rest),
        )
        .withColumn("open", F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("place", "level")))
        .withColumn("level", F.min("open").over(everything)["level"])
        .select(
            "source",
            "source_size",
            F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """What the mix takes of each row: its columns ``doc_id`` and ``source``, ``size``, ``source_size``,
    ``target`` and ``finish``, the virtual finish times of the copies it takes (none: an empty array).

    The shuffle follows from ``doc_id`` alone, so reruns agree. A source misses its target by less than one
    document. Null and empty texts have size 0 and are never taken; null is a source of its own. Rows
    that repeat a ``doc_id`` count one by one.
    """
    order = F.xxhash64(F.lit(_SEED), "doc_id")
    sized = stored(
        docs.select("doc_id", "source", mixing_words(F.col("text")).alias("size"), order.alias("order")), "mix-sizes"
    ).withColumn("slice", F.shiftrightunsigned("order", 54) % SLICES)
    slices = stored(sized.groupBy("source", "slice").agg(F.sum("size").alias("words")), "mix-slices")
    sources = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)

    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    offsets = join_on_id(offsets, sources, "source").withColumnsRenamed({"source": "_source", "slice": "_slice"})
    within = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size")
    sent = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = (
        sized.withColumn("sent", sent)
        .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
        .withColumn("sent", F.col("sent") + F.col("offset"))
        .drop("_source", "_slice", "slice", "offset")
    )
    # Copies whose transmission begins before virtual time 1. All that finish by then fit the budget.
    finish = F.transform(
        F.filter(
            F.sequence(F.lit(0), F.lit(max_repeats - 1)),
            lambda turn: (F.col("size") > 0) & (turn * F.col("source_size") + F.col("sent") - F.col("size") < F.col("target")),
        ),
        lambda turn: (turn * F.col("source_size") + F.col("sent")) / F.col("target"),
    )
    queued = stored(queued.withColumn("finish", finish), "mix-queue")
    # Behind them stands at most one document of each source. These are taken in order while they fit.
    in_time = F.size(F.filter("finish", lambda t: t <= 1))
    budget = queued.agg(
        (F.sum("size") - F.sum(F.col("size") * in_time)).alias("left")
    )
    late = queued.select("size", F.explode("finish").alias("finish")).where("finish > 1")
    running = F.sum("size").over(Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    end = (
        late.select("finish", running.alias("running"))
        .join(F.broadcast(budget), F.col("running") <= F.col("left"))
        .agg(F.coalesce(F.max("finish"), F.lit(1.0)).alias("end"))
    )
    last = end.first()["end"]
    return queued.withColumn("finish", F.filter("finish", lambda t: t <= last)).drop("sent", "order")


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, as often as taken, in order of finish time.

    Every ``doc_id`` must be unique here.
    """
    taken = mix_sources(docs, weights, max_repeats).where(F.size("finish") > 0)
    copies = taken.select("doc_id", F.col("finish").alias("__finish"))
    return (
        join_on_id(docs, copies, how="inner")
        .withColumn("__finish", F.explode("__finish"))
        .orderBy("__finish")
        .drop("__finish")
    )


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix with weights 5, 2, 1 takes from every row of ``documents``, repeats counted."""
    mix = mix_sources(read_table(spark, base, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("finish")).alias("taken"))
