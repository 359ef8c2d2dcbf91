"""Find and remove training documents that contain passages of a benchmark.

The benchmark's word windows become a set of n-grams that every executor holds. Documents are
scanned against it in place, so their texts are never shuffled. To probe less often than once a
word, the scan looks only at every seventh position: a window of 13 words always covers a whole
7-gram that starts at a multiple of seven. Where such a 7-gram is known, the windows around it are
compared word for word with those of the benchmark, so hash collisions never count as hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.common import count_words, join_on_id, words
from tradelake.operators.small import broadcast_if_small
from tradelake.sources.tables import read_table

#: Up to so many rows, the benchmark's n-grams are sent to every executor; beyond, Spark shuffles.
BROADCAST_ROWS = 2_000_000


def _anchor(length: Column | int) -> Column | int:
    """Words of the n-gram that is probed for a window: every window of ``length`` words covers an aligned one."""
    return F.floor((length + 1) / 2).cast("int") if isinstance(length, Column) else (length + 1) // 2


def benchmark_windows(benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Distinct windows of the items: ``window`` (words), ``length``, ``items`` (ids of the items that have it).

    An item of fewer than ``width`` words is one window; an item without words has none.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - width, F.lit(0))
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, width))
    return (
        items.select("item_id", F.explode(windows).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("length", F.size("window"))
    )


def _no_probes() -> Column:
    return F.array().cast("array<struct<length:int,at:int>>")


def _probes(length: int) -> Column:
    """Where the n-grams of ``words`` stand that are looked up for windows of ``length`` words."""
    n, step = F.size("words"), _anchor(length)
    places = F.sequence(F.lit(0), F.greatest(n - step, F.lit(0)), F.lit(step))
    found = F.transform(places, lambda i: F.struct(F.lit(length).alias("length"), i.alias("at")))
    return F.when(n >= length, found).otherwise(_no_probes())


def benchmark_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place where a window occurs in a document: ``doc_id``, ``start`` (word), ``stop``, ``items``."""
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())  # at most ``width`` values
    grams = windows.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col("length") - _anchor(F.col("length"))),
                lambda i: F.xxhash64("length", F.slice("window", i + 1, _anchor(F.col("length")))),
            )
        ).alias("gram")
    ).distinct()
    probes = [_probes(length) for length in lengths] or [_no_probes()]
    length, at = F.col("length"), F.col("at")
    first = F.greatest(at - (length - _anchor(length)), F.lit(0))
    near = (
        docs.select("doc_id", words(F.col("text")).alias("words"))
        .select("doc_id", "words", F.inline(F.concat(*probes)))
        .select(
            "doc_id",
            "length",
            first.alias("first"),
            F.slice("words", first + 1, at + length - first).alias("around"),
            F.xxhash64(length, F.slice("words", at + 1, _anchor(length))).alias("gram"),
        )
        .join(broadcast_if_small(grams, BROADCAST_ROWS), "gram", "left_semi")
    )
    found = near.where(F.size("around") >= length).select(
        "doc_id", "length", "first", "around", F.explode(F.sequence(F.lit(0), F.size("around") - length)).alias("i")
    ).select("doc_id", (F.col("first") + F.col("i")).alias("start"), F.slice("around", F.col("i") + 1, length).alias("window"))
    return found.join(broadcast_if_small(windows, BROADCAST_ROWS), "window").select(
        "doc_id", "start", (F.col("start") + F.col("length")).alias("stop"), "items"
    )


def measure_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, share: float = 0.05) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted ids as text) and ``contaminated``.

    A word is hit when it lies inside any occurrence of a benchmark window. A document is
    contaminated when at least ``share`` of its words, and at least one, are hit. Null and empty
    texts have no words and are clean. Rows that repeat a ``doc_id`` are judged by the hits of all of
    them; a null ``doc_id`` counts as an id. An empty benchmark leaves every document clean.
    """
    windows = benchmark_windows(benchmark, width)
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "stop"))),
        F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["reach"], span["stop"]).alias("reach"),
            (done["n"] + F.greatest(F.lit(0), span["stop"] - F.greatest(done["reach"], span["start"]))).alias("n"),
        ),
        lambda done: done["n"],
    )
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))).cast("array<string>"))
    hits = benchmark_hits(docs, windows).groupBy("doc_id").agg(covered.alias("n_hit"), items.alias("items"))
    sized = docs.select("doc_id", count_words(F.col("text")).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return join_on_id(sized, hits).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(share).cast("decimal(9,6)"))).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13, share: float = 0.05) -> DataFrame:
    """The documents, with all their columns, that ``measure_contamination`` does not call contaminated."""
    bad = measure_contamination(docs, benchmark, width, share).where("contaminated").select("doc_id").distinct()
    return join_on_id(docs, bad, how="left_anti")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Contamination of every row of ``documents`` by ``benchmark``, with a digest of the items found."""
    measured = measure_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return measured.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
