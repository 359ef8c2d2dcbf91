"""Compress vectors to a few bytes each: one codebook entry for each part of a vector.

Vectors are made whole numbers, so that every run gives the same codebooks. Codebooks are learned in rounds: each
task assigns its parts to their nearest entries and sends only the sums per entry, so the driver holds the codebooks
and never a vector. The nearest entry is found by equal-average search. For a part and an entry whose component sums
differ by g, the squared distance is at least g²/dimension, so entries are visited outward from the part's own sum
until that bound exceeds the best distance found. Parts of about equal sum are searched together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tradelake.llm.common import join_on_id, stored
from tradelake.operators.small import broadcast_if_small
from tradelake.sources.tables import read_table

#: Whole numbers of a vector are held within this bound, so that every squared distance fits 64 bits.
LIMIT = 1 << 28
#: Parts searched together, and codebook entries visited at a time on either side.
GROUP, REACH = 1024, 32
#: Up to so many labels, their totals are sent to every executor; beyond, Spark shuffles.
BROADCAST_ROWS = 100_000


@dataclass
class Codebooks:
    """``entries[part, entry]`` is a vector of whole numbers; vectors are multiplied by ``scale`` and rounded down."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down, and held within ``LIMIT``."""
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LIMIT, LIMIT).astype(np.int64)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, the nearest entry (ties: the lower index) and its squared distance, by equal-average search."""
    n, (count, size) = len(parts), entries.shape
    sums = entries.sum(axis=1)
    by_sum = np.argsort(sums, kind="stable")
    sums = sums[by_sum]
    # Distance and index are compared as one number, distance * count + index. Floating point is exact below 2^53.
    top = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    exact = np.float64 if 4 * int(top) ** 2 * size * count < 1 << 53 else None
    best_distance, best_entry = np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64)
    own_sum = parts.sum(axis=1)
    order = np.argsort(own_sum, kind="stable")

    def visit(own: np.ndarray, chosen: np.ndarray) -> None:
        some = entries[chosen]
        if exact:
            key = parts[own].astype(exact) @ (-2 * count * some.T).astype(exact)
            key += (count * (some * some).sum(axis=1) + chosen).astype(exact)
            found = key.min(axis=1).astype(np.int64)
            distance, entry = found // count + (parts[own] ** 2).sum(axis=1), found % count
        else:
            gap = np.stack([((parts[own] - e) ** 2).sum(axis=1) for e in some[np.argsort(chosen)]], axis=1)
            distance, entry = gap.min(axis=1), np.sort(chosen)[gap.argmin(axis=1)]
        better = (distance < best_distance[own]) | ((distance == best_distance[own]) & (entry < best_entry[own]))
        best_distance[own[better]], best_entry[own[better]] = distance[better], entry[better]

    def within(own: np.ndarray, entry: int) -> np.ndarray:
        """Parts for which the bound of an entry, and so of all beyond it, does not exceed the best distance."""
        gap = np.abs(own_sum[own] - sums[entry]).astype(np.float64)
        return own[gap * gap / size <= best_distance[own] * (1 + 1e-9)]

    for at in range(0, n, GROUP):
        group = order[at : at + GROUP]
        low, high = np.searchsorted(sums, own_sum[group[[0, -1]]])
        low, high = max(low - REACH // 2, 0), min(high + REACH // 2, count)
        visit(group, by_sum[low:high])
        below = above = group
        while len(below) or len(above):
            below = within(below, low - 1) if low else below[:0]
            if len(below):
                visit(below, by_sum[max(low - REACH, 0) : low])
                low = max(low - REACH, 0)
            above = within(above, high) if high < count else above[:0]
            if len(above):
                visit(above, by_sum[high : high + REACH])
                high = min(high + REACH, count)
    return best_entry, best_distance


def _matrix(column: pa.Array, scale: int, parts: int) -> np.ndarray:
    """An array of equally long vectors as ``[vector, part, position]``."""
    return whole_numbers(column.flatten().to_numpy(zero_copy_only=False), scale).reshape(len(column), parts, -1)


def _sum_parts(books: Codebooks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, count, size = books.entries.shape
        sums, seen = np.zeros((parts * count, size), np.int64), np.zeros(parts * count, np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), books.scale, parts)
            for part in range(parts):
                slot = part * count + nearest(vectors[:, part], books.entries[part])[0]
                seen += np.bincount(slot, minlength=len(seen))
                np.add.at(sums, slot, vectors[:, part])
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(seen[used]), *(pa.array(sums[used, i]) for i in range(size))],
            names=["slot", "n", *(f"s{i}" for i in range(size))],
        )

    return assign


def readable_vectors(vectors: DataFrame, parts: int = 4) -> DataFrame:
    """Rows whose ``embedding`` is whole: neither null nor with null or non-finite components.

    All have one length, the one that most of these rows have (ties: the longer) among those that divide into
    ``parts``. Rows of another length can't share a codebook with them and are left out.
    """
    whole = vectors.where(
        F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    )
    length = F.size("embedding")
    sizes = whole.where((length > 0) & (length % parts == 0)).groupBy(length.alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).head()
    return whole.where(length == (usual["size"] if usual else 0))


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> Codebooks:
    """Learn one codebook for each part position from all rows of ``readable_vectors``.

    Codebooks start as the parts of the smallest ids (null ids last; rows that repeat an id by their components).
    Each round assigns all parts and replaces each entry by the mean of its parts, rounded down; unused entries stay.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    size = len(first[0].embedding) // parts if first else 0
    start = np.array([row.embedding for row in first], np.float64).reshape(len(first), parts, size)
    books = Codebooks(whole_numbers(start, scale).transpose(1, 0, 2).copy(), scale)
    count = len(first)
    fields = [StructField(name, LongType()) for name in ("slot", "n", *(f"s{i}" for i in range(size)))]
    for _ in range(rounds if len(first) else 0):
        sums = vectors.select("embedding").mapInArrow(_sum_parts(books), StructType(fields))
        found = sums.groupBy("slot").agg(*(F.sum(f.name).alias(f.name) for f in fields[1:])).collect()  # one row an entry
        renewed = books.entries.copy()
        for slot, n, *total in found:
            renewed[slot // count, slot % count] = np.array(total) // n
        books = Codebooks(renewed, scale)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """All columns but ``embedding``, then ``entries`` (one index for each part) and ``error`` (squared distance)."""
    parts = len(books.entries)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _matrix(batch.column(batch.num_columns - 1), books.scale, parts)
            found = [nearest(numbers[:, part], books.entries[part]) for part in range(parts)]
            codes = np.stack([entry for entry, _ in found], axis=1)
            ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(sum(d for _, d in found))],
                names=[*batch.schema.names[:-1], "entries", "error"],
            )

    kept = vectors.drop("embedding", "entries", "error")
    schema = StructType([*kept.schema, StructField("entries", ArrayType(LongType())), StructField("error", LongType())])
    return vectors.select(*kept.columns, F.col("embedding").cast(ArrayType(DoubleType()))).mapInArrow(encode, schema)


def decode_vectors(codes: DataFrame, books: Codebooks) -> DataFrame:
    """Add ``embedding``, the vector that ``entries`` stands for: each component within the cell that was rounded down."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column("entries").flatten().to_numpy().reshape(batch.num_rows, -1)
            numbers = np.concatenate([books.entries[p][entries[:, p]] for p in range(entries.shape[1])], axis=1)
            ends = pa.array(np.arange(len(numbers) + 1, dtype=np.int32) * books.dimension)
            vectors = pa.ListArray.from_arrays(ends, pa.array((numbers.ravel() + 0.5) / books.scale))
            yield pa.RecordBatch.from_arrays([*batch.columns, vectors], names=[*batch.schema.names, "embedding"])

    codes = codes.drop("embedding")
    return codes.mapInArrow(decode, StructType([*codes.schema, StructField("embedding", ArrayType(DoubleType()))]))


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes of all readable rows of ``embeddings``, with the error of each and of all rows of its label."""
    vectors = readable_vectors(read_table(spark, base, "embeddings"))
    books = fit_codebooks(vectors)
    coded = stored(encode_vectors(vectors.select("vec_id", "label", "embedding"), books), "vector-codes")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, books.entries.ravel().tolist()))
    return join_on_id(coded, broadcast_if_small(totals, BROADCAST_ROWS), "label").select(
        "vec_id",
        F.concat_ws("", F.transform("entries", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0"))).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"),
    )
