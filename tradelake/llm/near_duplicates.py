"""Near-duplicate documents by a chosen-path similarity join on sets of five-word shingles.

Every text gets a sketch of minimum hashes. A run starts with all texts in one node and splits it by the values at
sampled places of the sketch; similar texts mostly stay together. Nodes that became small are compared text by text
within a task. Larger ones compare each text with a few chosen at random, part with those similar to one of them, and split
the rest again. The number of sampled places is such that a pair at the threshold is expected to follow
one path on, whatever the depth; independent runs bring recall to the target.

Sketches only gather texts into regions, by a looser measure than the threshold. Then the whole shingle sets of every two texts of
a region are compared, in tiles of bounded size, so each link within a region is found and counted. A tile returns one
row for each of its texts, not one for each link: in a large group of similar texts links grow with its square.

A text that parted with a chosen one may be the only near duplicate of a text that stayed. Shares of differing places obey
the triangle inequality, so the one that stayed is still so similar to the chosen text that it is put in the same region.

Texts with the same words are joined first and take part once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import md5
from itertools import chain
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.common import join_on_id, stored
from tradelake.llm.text_arrays import Words, text_slices
from tradelake.operators.small import broadcast_if_small
from tradelake.sources.tables import read_table

SHINGLE = 5
PLACES = 64

#: Nodes of up to so many texts are compared pair by pair.
SMALL_NODE = 500

#: Texts of a larger node that all others are compared with.
CHOSEN = 4

#: Sketches of two texts at the threshold agree less than it by up to this, four times the standard error.
MARGIN = 0.2

#: A tile compares up to about so many texts with as many others, and so many shingles with as many others.
TILE_TEXTS = 500
TILE_SHINGLES = 1_000_000

#: Up to so many rows of a few numbers are sent to every executor; beyond, Spark shuffles.
BROADCAST_ROWS = 500_000

_draw = np.random.default_rng(17)
_STEPS = _draw.integers(0, 1 << 62, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _draw.integers(0, 1 << 62, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and how many each text has. A text of fewer than five words is one shingle."""
    counts = np.where(words.counts > 0, np.maximum(words.counts - SHINGLE + 1, 1), 0)
    first = np.repeat(np.cumsum(words.counts) - words.counts, counts)
    at = first + np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
    end = np.repeat(np.cumsum(words.counts), counts)
    value = np.zeros(len(at), np.uint64)
    for i, step in enumerate(_STEPS):
        inside = at + i < end
        value += np.where(inside, words.hashes[np.minimum(at + i, len(words.hashes) - 1)], np.uint64(0)) * step
    value ^= value >> np.uint64(31)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(30)), counts


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text with words: a digest of them in order, the sketch (2 bytes a place) and the number of shingles."""
    for batch in batches:
        for at, texts in text_slices(batch.column("text"), 1 << 20):
            words = Words(texts, distinct=False, digits=True)
            some = np.flatnonzero(words.counts)
            if not len(some):
                continue
            shingles, counts = _shingles(words)
            first = (np.cumsum(counts) - counts)[some]
            sketch = np.empty((len(some), PLACES), "<u2")
            for i, factor in enumerate(_FACTORS):
                least = np.minimum.reduceat((shingles * factor) >> np.uint64(16), first)
                sketch[:, i] = (least * _FACTORS[0]) >> np.uint64(48)
            ends = np.cumsum(words.counts)
            keys = [md5(words.hashes[b - n : b].tobytes()).digest() for b, n in zip(ends[some].tolist(), words.counts[some].tolist())]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").slice(at, len(texts)).take(pa.array(some)),
                    "words": pa.array(keys, pa.binary()),
                    "sketch": pa.array([row.tobytes() for row in sketch], pa.binary()),
                    "size": pa.array(counts[some].astype(np.int64)),
                }
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text, ascending, 4 bytes each."""
    for batch in batches:
        for at, texts in text_slices(batch.column("text"), 1 << 20):
            shingles, counts = _shingles(Words(texts, distinct=False, digits=True))
            short = (shingles >> np.uint64(32)).astype("<u4")
            ends = np.cumsum(counts)
            own = [np.unique(short[b - n : b]).tobytes() for b, n in zip(ends.tolist(), counts.tolist())]
            rest = batch.slice(at, len(texts))
            yield pa.RecordBatch.from_pydict({name: rest.column(name) for name in ("doc_id", "root", "parts")} | {"shingles": pa.array(own, pa.binary())})


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each ``key`` with more than one row, from rows sorted by it."""
    rest: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            rest.append(batch)
        if not rest:
            return
        rows = pa.Table.from_batches(rest).combine_chunks().to_batches()
        if not rows:
            continue
        keys = rows[0].column(key).to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        if batch is not None:  # the last group may go on
            rest, bounds = [rows[0].slice(bounds[-2])], bounds[:-1]
        sizes = np.diff(bounds)
        for i in np.flatnonzero(sizes > 1).tolist():
            yield rows[0].slice(bounds[i], sizes[i])


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, PLACES)


def _least_reached(near: np.ndarray) -> np.ndarray:
    """The least number that each row of a symmetric matrix reaches over its true cells."""
    least = np.arange(len(near))
    while True:
        after = np.minimum(least, np.where(near, least, len(near)).min(axis=1))
        after = after[after]
        if (after == least).all():
            return least
        least = after


def _near_in_nodes(agree: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the texts of each node whose sketches agree at so many places, by at most one row for each text."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _groups(batches, "path"):
            ids, sketch = node.column("doc_id").to_numpy(), _sketches(node.column("sketch"))
            same = np.zeros((len(ids), len(ids)), np.uint8)
            if len(ids) <= 40:
                same = (sketch[:, None] == sketch).sum(axis=2)
            else:
                for place in np.ascontiguousarray(sketch.T):
                    same += place[:, None] == place
            first, hub = _least_reached(same >= agree), node.column("hub").to_numpy()
            own = hub[first] != hub
            if own.any():
                yield pa.RecordBatch.from_pydict({"one": ids[own], "two": ids[first[own]]})

    return compare


def _near_chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """At how many places each text's sketch agrees with each chosen one."""
    for batch in batches:
        if not batch.num_rows:
            continue
        others = batch.column("others")
        many = pc.list_value_length(others).to_numpy()
        sketch = np.repeat(_sketches(batch.column("sketch")), many, axis=0)
        same = (sketch == _sketches(pc.struct_field(others.flatten(), "sketch"))).sum(axis=1)
        ends = pa.array(np.concatenate([[0], np.cumsum(many)]).astype(np.int32))
        chosen = [*(pc.struct_field(others.flatten(), name) for name in ("doc_id", "hub")), pa.array(same.astype(np.int32))]
        chosen = pa.StructArray.from_arrays(chosen, ["other", "hub", "same"])
        columns = {name: batch.column(name) for name in ("path", "doc_id", "hub", "sketch")}
        yield pa.RecordBatch.from_pydict(columns | {"held": pa.ListArray.from_arrays(ends, chosen)})


def _split(nodes: DataFrame, threshold: float) -> DataFrame:
    """The nodes in which a text goes on from a node: one for each sampled place, 1 / threshold of them on average."""

    def child(number: int) -> Column:
        place = F.pmod(F.xxhash64("path", F.lit(number)), F.lit(PLACES)).cast("int")
        return F.xxhash64("path", place, F.substring("sketch", 2 * place + 1, F.lit(2)))

    more = F.pmod(F.xxhash64("path", F.lit("more")), F.lit(1000)) < F.lit(1000 * (1 / threshold - 1))
    paths = F.when(more, F.array_distinct(F.array(child(1), child(2)))).otherwise(F.array(child(1)))
    return nodes.select("doc_id", "hub", "sketch", F.explode(paths).alias("path"))


def _near_pairs(texts: DataFrame, threshold: float, runs: int) -> DataFrame:
    """Pairs (``one``, ``two``) of ``texts`` (``doc_id``, ``sketch``) that lead from each text to all its near duplicates.

    A text keeps the chosen text that it was last put together with as its ``hub``. Texts of one hub need no further pair, so that
    pairs grow with the number of texts also in large groups.
    """
    starts = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long"))).alias("path")
    nodes = _split(texts.select("doc_id", F.col("doc_id").alias("hub"), "sketch", starts), threshold)
    turns = [F.xxhash64("doc_id", F.lit(i)) for i in range(CHOSEN)]  # the same in each node: runs then repeat each other's pairs
    found: list[DataFrame] = []
    while True:
        sizes = nodes.groupBy("path").agg(F.count("*").alias("n"), *[F.min(turn).alias(f"turn{i}") for i, turn in enumerate(turns)])
        sizes = broadcast_if_small(stored(sizes.where(F.col("n") > SMALL_NODE).drop("n"), "near-large"), BROADCAST_ROWS)
        small = nodes.join(sizes, "path", "left_anti").select("path", "doc_id", "hub", "sketch")
        small = small.repartition("path").sortWithinPartitions("path", "doc_id")
        found.append(stored(small.mapInArrow(_near_in_nodes((threshold - MARGIN) * PLACES), "one long, two long"), "near-small"))
        if sizes.isEmpty():
            return reduce(DataFrame.unionByName, found)
        large = nodes.join(sizes, "path")
        chosen = large.where(reduce(or_, [F.col(f"turn{i}") == turn for i, turn in enumerate(turns)])).groupBy("path")
        chosen = chosen.agg(F.array_sort(F.collect_list(F.struct(turns[0].alias("turn"), "doc_id", "hub", "sketch"))).alias("others"))
        large = large.select("path", "doc_id", "hub", "sketch").join(chosen, "path")
        held = "path long, doc_id long, hub long, sketch binary, held array<struct<other: long, hub: long, same: int>>"
        held = stored(large.mapInArrow(_near_chosen, held), "near-held")
        near = F.filter("held", lambda x: x["same"] >= (2 * threshold - 1 - MARGIN) * PLACES)
        first = F.get(near, 0)
        found.append(held.where(first["hub"] != F.col("hub")).select(F.col("doc_id").alias("one"), first["other"].alias("two")))
        # Chosen texts that one text is near to belong together.
        together = held.select(near["other"].alias("near")).where(F.size("near") > 1).distinct()
        found.append(together.select(F.col("near")[0].alias("one"), F.explode(F.slice("near", 2, CHOSEN)).alias("two")))
        nodes = held.where(~F.exists("held", lambda x: x["same"] >= threshold * PLACES))
        nodes = nodes.withColumn("hub", F.coalesce(first["other"], "hub"))
        for _ in range(2):  # nodes that stayed large part slowly
            nodes = _split(nodes, threshold)


def _common(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many members the sets numbered ``rows`` share with those numbered ``columns``."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.concatenate([[True], values[1:] != values[:-1]])
    shared = ~(first & np.append(first[1:], True))
    place, owner = np.cumsum(first & shared)[shared] - 1, owner[shared]
    common = np.zeros((len(rows), len(columns)), np.float32)
    width = 4096
    for start in range(0, place[-1] + 1 if len(place) else 0, width):
        a, b = np.searchsorted(place, [start, start + width])
        holds = np.zeros((len(sets), min(width, place[-1] + 1 - start)), np.float32)
        holds[owner[a:b], place[a:b] - start] = 1
        common += holds[rows] @ holds[columns].T
    return common


def _links_in_tiles(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text of a tile that has links there: their number, and the first text that they lead to.

    Texts of a tile are of one part of a region, or of two; then only texts of different parts are compared.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _groups(batches, "tile"):
            ids, kept = np.unique(tile.column("doc_id").to_numpy(), return_index=True)
            part = tile.column("part").to_numpy()[kept]
            sets = [np.frombuffer(own, "<u4") for own in tile.column("shingles").take(pa.array(kept)).to_pylist()]
            size, every = np.array([len(own) for own in sets], np.float64), np.arange(len(ids))
            one = part == part[0]
            rows, columns = (every, every) if one.all() else (every[one], every[~one])
            common = _common(sets, rows, columns).astype(np.float64)
            linked = np.zeros((len(ids), len(ids)), bool)
            linked[np.ix_(rows, columns)] = common >= threshold * (size[rows][:, None] + size[columns] - common)
            linked |= linked.T
            linked[every, every] = False
            many = linked.sum(axis=1)
            own = many > 0
            if own.any():
                yield pa.RecordBatch.from_pydict({"one": ids[own], "two": ids[_least_reached(linked)][own], "links": many[own]})

    return compare


def connected(links: DataFrame) -> DataFrame:
    """The least document id (``root``) that each linked document reaches over ``links`` (``one``, ``two``).

    Every round joins each document to its least neighbour and contracts the graph, which at least halves it.
    """
    roots = stored(links.select(F.explode(F.array("one", "two")).alias("doc_id")).distinct().withColumn("root", F.col("doc_id")), "roots")
    while not links.isEmpty():
        ends = F.explode(F.array(F.struct(F.col("one").alias("old"), F.col("two").alias("new")), F.struct(F.col("two").alias("old"), F.col("one").alias("new"))))
        moves = links.select(ends.alias("end")).select("end.*").groupBy("old").agg(F.min("new").alias("new"))
        moves = stored(moves.where("new < old"), "moves")
        roots = stored(roots.join(moves, roots["root"] == moves["old"], "left").select("doc_id", F.coalesce("new", "root").alias("root")), "roots")
        first = links.join(moves, links["one"] == moves["old"], "left").select(F.coalesce("new", "one").alias("one"), "two")
        both = first.join(moves, first["two"] == moves["old"], "left").select("one", F.coalesce("new", "two").alias("two"))
        links = stored(both.where("one <> two").distinct(), "links")
    return roots


def near_duplicate_links(docs: DataFrame, texts: DataFrame, threshold: float, runs: int) -> DataFrame:
    """Of each document in ``texts`` (``doc_id``, ``sketch``, ``size``) with near duplicates there: how many (``links``), and its class ``root``."""
    regions = connected(stored(_near_pairs(texts, threshold, runs).distinct(), "near-pairs")).join(texts.select("doc_id", "size"), "doc_id")
    regions = stored(regions, "near-regions")
    parts = F.ceil(F.greatest(F.count("*") / TILE_TEXTS, F.sum("size") / TILE_SHINGLES)).cast("int")
    members = regions.join(regions.groupBy("root").agg(parts.alias("parts")), "root").select("doc_id", "root", "parts")
    sets = docs.join(broadcast_if_small(stored(members, "near-members"), BROADCAST_ROWS), "doc_id")
    sets = sets.mapInArrow(_sets, "doc_id long, root long, parts int, shingles binary")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part")
    tiles = sets.select("doc_id", "root", "shingles", part, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    tiles = tiles.select(F.xxhash64("root", F.least("part", "other"), F.greatest("part", "other")).alias("tile"), "doc_id", "part", "shingles")
    # Of rows that repeat an id, every tile takes the same one.
    tiles = tiles.repartition("tile").sortWithinPartitions("tile", "doc_id", "shingles")
    found = stored(tiles.mapInArrow(_links_in_tiles(threshold), "one long, two long, links long"), "near-links")
    many = found.groupBy(F.col("one").alias("doc_id")).agg(F.sum("links").alias("links"))
    return many.join(connected(found.select("one", "two").where("one <> two")), "doc_id")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, runs: int = 8) -> DataFrame:
    """Per document: ``doc_id``, ``class_id`` (the least id of its class) and ``n_links``.

    Documents are in one class if links lead from one to the other. ``n_links`` counts the other documents with the same
    words and the different texts that the document's text is linked to. Words are runs of letters and digits in lower case. Texts without words are alone in their class, and so are rows without a ``doc_id``. Rows that repeat
    a ``doc_id`` are one document.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    sketches = stored(texts.mapInArrow(_sketch, "doc_id bigint, words binary, sketch binary, size bigint"), "near-sketches")
    same = sketches.groupBy("words").agg(F.min("doc_id").alias("first"), F.countDistinct("doc_id").alias("copies"))
    same = stored(same, "near-same")
    firsts = sketches.join(same, "words").where("doc_id = first").select("doc_id", "sketch", "size").dropDuplicates(["doc_id"])
    linked = near_duplicate_links(texts, stored(firsts, "near-texts"), threshold, runs).withColumnRenamed("doc_id", "first")
    groups = stored(same.join(linked, "first", "left"), "near-groups")
    found = (
        sketches.select("doc_id", "words")
        .join(groups, "words")
        .groupBy("doc_id")
        .agg(
            F.min(F.coalesce("root", "first")).alias("class_id"),
            F.max(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    return join_on_id(docs.select("doc_id"), found).select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, runs: int = 8) -> DataFrame:
    """The documents, with all columns, that have the least id of their class."""
    others = near_duplicate_classes(docs, threshold, runs).where("class_id <> doc_id").select("doc_id").distinct()
    return join_on_id(docs, others, how="left_anti")


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class and number of links of every row of ``documents``."""
    return near_duplicate_classes(read_table(spark, base, "documents"))
