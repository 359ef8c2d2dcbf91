"""Token ids of a corpus in compact binary files, in ascending order of document id.

Ids are cut into blocks. A block stores its least id and the differences to it, packed at the bit width
that a given share of them fits; the rest are patched from an exception list (patched frame of
reference). Each stored segment carries an index of its block starts and its documents' lengths, so a
reader can open any document without decoding what stands before it.

A segment is one row of a Parquet table, which gives the files Spark's commit protocol. Block layout,
little-endian: least id (4 bytes), bit width (1), number of exceptions (2), packed differences,
positions of exceptions (2 each), their differences (4 each).
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import ascii_letters, punctuation
from typing import Any
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.text_arrays import text_slices
from tradelake.session import scratch_dir
from tradelake.sources.tables import read_table

BLOCK = 1024
_HEAD = 7
SEGMENT_COLUMNS = "part int, segment int, doc_ids array<bigint>, lengths array<int>, n_ids bigint, block_starts array<int>, blocks binary"


def _spread(starts: np.ndarray, size: int) -> np.ndarray:
    return starts[:, None] + np.arange(size)


def pack(ids: np.ndarray, fits: float = 0.9) -> tuple[np.ndarray, bytes]:
    """Blocks of ``ids`` and the byte each starts at; ``fits`` is the share of a block that its width must hold."""
    if not len(ids):
        return np.zeros(0, np.int32), b""
    n = -(-len(ids) // BLOCK)
    block = np.full(n * BLOCK, ids[-1], np.uint32)
    block[: len(ids)] = ids
    block = block.reshape(n, BLOCK)
    least = block.min(axis=1)
    block = block - least[:, None]
    at = min(BLOCK - 1, int(fits * BLOCK))
    width = np.frexp(np.partition(block, at, axis=1)[:, at].astype(np.float64))[1].astype(np.uint8)
    which, place = np.nonzero(block > ((1 << width.astype(np.int64)) - 1).astype(np.uint32)[:, None])
    patched = np.bincount(which, minlength=n)
    packed = width.astype(np.int64) * (BLOCK // 8)
    ends = np.cumsum(_HEAD + packed + 6 * patched)
    starts = np.concatenate([[0], ends[:-1]])
    out = np.zeros(ends[-1], np.uint8)
    out[_spread(starts, 4)] = least.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[starts + 4] = width
    out[_spread(starts + 5, 2)] = patched.astype("<u2").view(np.uint8).reshape(-1, 2)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        kind = "<u2" if w <= 16 else "<u4"
        each = block[own].astype(kind).view(np.uint8).reshape(len(own), BLOCK, -1)
        ones = np.unpackbits(each, axis=2, count=int(w), bitorder="little")
        out[_spread(starts[own] + _HEAD, int(w) * BLOCK // 8)] = np.packbits(ones.reshape(len(own), -1), axis=1, bitorder="little")
    if len(which):
        nth = np.arange(len(which)) - (np.cumsum(patched) - patched)[which]
        at = (starts + _HEAD + packed)[which]
        out[_spread(at + 2 * nth, 2)] = place.astype("<u2").view(np.uint8).reshape(-1, 2)
        out[_spread(at + 2 * patched[which] + 4 * nth, 4)] = block[which, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return starts.astype(np.int32), out.tobytes()


def unpack(starts: np.ndarray, blocks: bytes, n_ids: int) -> np.ndarray:
    """The first ``n_ids`` ids of the blocks that start at ``starts``."""
    data, starts = np.frombuffer(blocks, np.uint8), starts.astype(np.int64)
    if not len(starts):
        return np.zeros(0, np.uint32)
    least = data[_spread(starts, 4)].copy().view("<u4")[:, 0]
    width = data[starts + 4].astype(np.int64)
    patched = data[_spread(starts + 5, 2)].copy().view("<u2")[:, 0].astype(np.int64)
    out = np.zeros((len(starts), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        ones = np.unpackbits(data[_spread(starts[own] + _HEAD, int(w) * BLOCK // 8)], axis=1, bitorder="little")
        room = np.zeros((len(own), BLOCK, 16 if w <= 16 else 32), np.uint8)
        room[:, :, :w] = ones.reshape(len(own), BLOCK, w)
        out[own] = np.packbits(room, axis=2, bitorder="little").view("<u2" if w <= 16 else "<u4")[:, :, 0]
    which = np.repeat(np.arange(len(starts)), patched)
    if len(which):
        nth = np.arange(len(which)) - (np.cumsum(patched) - patched)[which]
        at = (starts + _HEAD + width * (BLOCK // 8))[which]
        place = data[_spread(at + 2 * nth, 2)].copy().view("<u2")[:, 0]
        out[which, place] = data[_spread(at + 2 * patched[which] + 4 * nth, 4)].copy().view("<u4")[:, 0]
    return (out + least[:, None]).reshape(-1)[:n_ids]


def _runs(ids: np.ndarray, size: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of ``ids``, which are runs of the lengths ``size``, the runs numbered ``order`` one after another, and their lengths."""
    first, sizes = (np.cumsum(size) - size)[order], size[order]
    ends = np.cumsum(sizes)
    return ids[np.repeat(first - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes


_PLAIN = r"^(?P<stem>[A-Za-z]+)(?P<tail>[!-/:-@\[-`{-~]*)$"


def _parts_plain_words(tokenizer: Any) -> bool:
    """Whether letters A-Z reach the tokenizer's model in lower case and apart from punctuation behind them."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    small = ascii_letters[:26]
    pieces = ([piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(small + mark)] for mark in punctuation)
    added = (token.content for token in tokenizer.get_added_tokens_decoder().values())
    return (
        tokenizer.normalizer.normalize_str(ascii_letters) == small * 2
        and all(found == [small, mark] for found, mark in zip(pieces, punctuation))
        and not any(re.search(r"^[A-Za-z]*[!-/:-@\[-`{-~]*$", content) for content in added)
    )


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Such a tokenizer gives a text the ids of its words one after another, so each distinct word is encoded
    once and then looked up. Where the tokenizer lower-cases words and parts them from punctuation, so does the table,
    which makes it smaller. When it exceeds ``max_words``, only those of the current texts stay.
    """

    def __init__(self, path: str, max_words: int = 300_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.max_words = Tokenizer.from_file(path), max_words
        self.model, self.plain = self.tokenizer.model, _parts_plain_words(self.tokenizer)
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: list[str]) -> None:
        others = []
        for word in words:
            if self.plain and word.isascii() and word.isalpha():  # nothing is left to do before the model
                self.known[word] = array("I", [token.id for token in self.model.tokenize(word)]).tobytes()
            else:
                others.append(word)
        for i in range(0, len(others), 20_000):
            part = others[i : i + 20_000]
            for word, done in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = array("I", done.ids).tobytes()

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words in a row, and the number of ids of each."""
        parts = [words]
        if self.plain:
            found = pc.extract_regex(words, _PLAIN)
            parts = [pc.coalesce(pc.ascii_lower(pc.struct_field(found, "stem")), words), pc.coalesce(pc.struct_field(found, "tail"), "")]
        coded = pa.concat_arrays(parts).dictionary_encode()
        units = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.max_words:
            self.known = {"": b""} | {w: self.known[w] for w in units if w in self.known}
        self._learn([w for w in units if w not in self.known])
        own = [self.known[w] for w in units]
        size = np.fromiter(map(len, own), np.int64, len(own)) // 4
        order = coded.indices.to_numpy(zero_copy_only=False).reshape(len(parts), -1)
        ids, sizes = _runs(np.frombuffer(b"".join(own), "<u4"), size, order.T.reshape(-1))
        return ids, sizes.reshape(-1, len(parts)).sum(axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        flat, sizes = _runs(*self._distinct(coded.dictionary), coded.indices.to_numpy(zero_copy_only=False))
        words = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        bounds = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], words])]
        return flat, np.diff(bounds)


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _segments(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, texts in text_slices(batch.column("text"), 4 << 20):
                ids, lengths = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                starts, blocks = pack(ids)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part], pa.int32()),
                        "segment": pa.array([segment], pa.int32()),
                        "doc_ids": pa.array([batch.column("doc_id").slice(at, len(texts)).to_pylist()], pa.list_(pa.int64())),
                        "lengths": pa.array([lengths + 1], pa.list_(pa.int32())),
                        "n_ids": pa.array([len(ids)], pa.int64()),
                        "block_starts": pa.array([starts], pa.list_(pa.int32())),
                        "blocks": pa.array([blocks], pa.binary()),
                    }
                )
                segment += 1

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text with the tokenizer file, end each document with ``end_id``, and write the files to ``path``.

    Documents are stored in ascending ``doc_id``, null first; rows that repeat an id stand next to each other. A null
    or empty text is its end id alone. Executors must see ``tokenizer`` under the same path.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(n, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_segments(tokenizer, end_id), SEGMENT_COLUMNS)
        .write.parquet(path)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, segment, doc_ids, lengths, n_ids, starts, blocks = (batch.column(i).slice(row, 1) for i in range(7))
            lengths = lengths.flatten().to_numpy()
            ids = unpack(starts.flatten().to_numpy(), blocks[0].as_py(), n_ids[0].as_py()).astype("<u4")
            data, ends = memoryview(ids.tobytes()), np.cumsum(lengths, dtype=np.int64)
            first = ends - lengths
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array(np.full(len(lengths), part[0].as_py(), np.int32)),
                    "segment": pa.array(np.full(len(lengths), segment[0].as_py(), np.int32)),
                    "doc_id": doc_ids.flatten(),
                    "first": pa.array(first),
                    "n_tokens": pa.array(lengths.astype(np.int64)),
                    "ids_crc32": pa.array([crc32(data[4 * a : 4 * b]) for a, b in zip(first.tolist(), ends.tolist())], pa.int64()),
                }
            )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files at ``path``: per document ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 4-byte integers)."""
    files = spark.read.schema(SEGMENT_COLUMNS).parquet(path)
    sizes = files.select("part", "segment", "n_ids")
    before = (Window.unboundedPreceding, -1)
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment").rowsBetween(*before))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row for each partition written
    parts = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("base"))
    offsets = sizes.select("part", "segment", F.coalesce(within, F.lit(0)).alias("offset")).join(parts, "part")
    documents = files.mapInArrow(
        _documents, "part int, segment int, doc_id bigint, first bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return documents.join(offsets, ["part", "segment"]).select(
        "doc_id", (F.col("base") + F.col("offset") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_tokens(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` and return each document's place and checksum as read back.

    The tokenizer file is by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = scratch_dir(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(read_table(spark, base, "documents"), path, tokenizer, end_id=2)
    return read_token_index(spark, path)
