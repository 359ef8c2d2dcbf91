"""Align the tokens that two tokenizers give the same text, and count which token ids meet across a corpus.

One tokenizer is a byte-level BPE file of the ``tokenizers`` library (A), the other a sentencepiece model with byte
fallback (B), which puts a space before each text; A gets the same space. Neither joins characters across a single
space between two words, so each distinct word of a block of texts is encoded and aligned once. A word starts with its
space here.

The alignment works on Arrow tables: flattened token lists with parent indices, running sums of token bytes within a
word, and a hash join on (word, end byte). Ends that both sides have cut a word into groups; between two
neighbouring ends of either side exactly one A token meets one B token. Each block of texts is stored with its
distinct id pairs and the number of its documents that hold each. Spark adds these counts up, and every block gets the totals of
its own pairs back, so a pair that every document holds costs one row for each block and not one for each document.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.common import stored
from tradelake.llm.text_arrays import text_slices
from tradelake.sources.tables import read_table

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

#: Blocks that a file holds, and about as many that a task gets when they meet their counts, however large the corpus is.
BLOCKS_TOGETHER = 8

#: A block: its documents, the words of each (numbers of ``word_links``), the links of each word (numbers of the
#: pairs ``a``, ``b``), and how many of its documents hold each pair. Long lists that only Python reads are 4-byte integers.
BLOCK_COLUMNS = (
    "part int, block int, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, groups array<string>, "
    "words binary, n_words binary, word_links binary, n_links binary, a array<int>, b array<int>, n_docs array<int>"
)
ALIGNED_COLUMNS = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"
)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` with ``counts`` members each."""
    ends = np.cumsum(counts)
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[ends - counts]


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each run, one run after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def _lists(ids: list[list[int]]) -> pa.ListArray:
    ends = np.cumsum(np.fromiter(map(len, ids), np.int32, len(ids)), dtype=np.int32)
    flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1] if len(ends) else 0)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(flat))


class TokenizerPair:
    """Both tokenizers with the bytes of each of their tokens.

    Tokenizer A runs in ``tiktoken``, which applies the merges of the file about twice as fast. It merges by token id,
    so the file must number its tokens in the order of its merges; this is checked.
    """

    def __init__(self, byte_bpe: str, piece_bpe: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.b = SentencePieceProcessor(model_file=piece_bpe)
        with open(byte_bpe, encoding="utf-8") as file:
            stored_file = json.load(file)
        entries, special = stored_file["model"]["vocab"], {added["content"] for added in stored_file["added_tokens"]}
        # Byte-level BPE writes printable bytes as themselves and the others, in order, as characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        own = {chr(byte): byte for byte in printable}
        own |= {chr(256 + i): byte for i, byte in enumerate(sorted(set(range(256)) - printable))}
        ranks = {bytes(own[c] for c in token): i for token, i in entries.items() if token not in special}
        made = [entries["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in stored_file["model"]["merges"]]
        if made != sorted(set(made)) or len(made) + 256 != len(ranks):
            raise ValueError(f"{byte_bpe} doesn't number its tokens in the order of its merges.")
        self.a = Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"{piece_bpe} has pieces that go on after a space; its texts can't be encoded word by word.")
        self.bytes_a = pa.array(tokens, pa.binary())
        self.bytes_b = pa.array(
            [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
            pa.binary(),
        )

    def encode(self, words: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of both tokenizers for words that start with a space."""
        ids_a, ids_b = [_lists([])], [_lists([])]
        for at in range(0, len(words), 5000):  # few small lists alive at a time
            texts = words.slice(at, 5000).to_pylist()
            ids_a.append(_lists(list(map(self.a.encode_ordinary, texts))))
            ids_b.append(_lists(self.b.encode([text[1:] for text in texts], num_threads=1)))
        return pa.concat_arrays(ids_a), pa.concat_arrays(ids_b)


@lru_cache(maxsize=2)
def _tokenizers(byte_bpe: str, piece_bpe: str) -> TokenizerPair:
    return TokenizerPair(byte_bpe, piece_bpe)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each single space between two words; also how many words each text has.

    A space next to another white space or control character isn't cut, nor one between two characters beyond ASCII,
    which may be white space too. The first word of a text gets the space that stands before the text.
    """
    spaced = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
    ends = np.frombuffer(spaced.buffers()[1], np.int32)[: len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2], np.uint8)[: ends[-1]]
    before, at, after = data[:-2], data[1:-1], data[2:]
    cut = np.zeros(len(data) + 1, bool)
    cut[1 : len(data) - 1] = (at == 32) & (before > 32) & (after > 32) & ((before < 128) | (after < 128))
    cut[ends] = True
    bounds = np.flatnonzero(cut)
    words = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), spaced.buffers()[2])
    return words, np.diff(np.searchsorted(bounds, ends))


def _tokens(ids: pa.ListArray, sizes: pa.Array, side: str) -> pa.Table:
    """One row for each token: its word, the byte where it ends within the word, its id and its place among all."""
    word, flat = pc.list_parent_indices(ids), ids.flatten()
    reach = pc.cumulative_sum(pc.take(sizes, flat).cast(pa.int64()))
    before = pa.concat_arrays([pa.array([0], pa.int64()), reach]).take(ids.offsets.slice(0, len(ids)))
    end = pc.subtract(reach, pc.take(before, word))
    return pa.table({"word": word.cast(pa.int64()), "end": end, side: flat, f"at_{side}": pa.array(np.arange(len(flat)))})


def align_words(words: pa.Array, both: TokenizerPair) -> dict[str, np.ndarray | pa.Array]:
    """Alignment of distinct words. Per word: ``same`` (both token lists spell it), ``n_a``, ``n_b``, ``n_groups``,
    ``n_links`` and ``groups`` as text (``a1,a2|b1;`` for each group); and the ``links`` of all words, as ids
    ``link_a``, ``link_b``."""
    lists = both.encode(words)
    same = np.ones(len(words), bool)
    for ids, spelled in zip(lists, (both.bytes_a, both.bytes_b)):
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, spelled.take(ids.flatten())), b"")
        same &= pc.equal(joined, words.cast(pa.binary())).to_numpy(zero_copy_only=False)
    mask = pa.array(same)
    lists = [pc.if_else(mask, ids, pa.scalar([], ids.type)) for ids in lists]
    side_a, side_b = (_tokens(ids, pc.binary_length(spelled), side) for ids, spelled, side in zip(lists, (both.bytes_a, both.bytes_b), "ab"))
    ends = side_a.join(side_b, ["word", "end"], join_type="full outer", use_threads=False).sort_by([("word", "ascending"), ("end", "ascending")])
    ends = ends.combine_chunks()
    word = ends["word"].to_numpy()
    shared = pc.and_(pc.is_valid(ends["a"]), pc.is_valid(ends["b"])).to_numpy()
    # A token without an end here is the one that ends next; both sides end with the word, so none is taken from another word.
    link_a, link_b = (pc.fill_null_backward(ends[side]).to_numpy() for side in "ab")
    n = len(words)
    found = {"same": same, "link_a": link_a, "link_b": link_b}
    found |= {"n_a": np.diff(lists[0].offsets.to_numpy()), "n_b": np.diff(lists[1].offsets.to_numpy())}
    found |= {"n_links": np.bincount(word, minlength=n), "n_groups": np.bincount(word[shared], minlength=n)}
    # Text of the groups: the A tokens of a group, then its B tokens, each followed by its separator.
    group = np.cumsum(shared) - shared
    own_a, own_b = (pc.is_valid(ends[side]).to_numpy() for side in "ab")
    place = np.concatenate([2 * group[own_a], 2 * group[own_b] + 1])
    order = np.argsort(place, kind="stable")
    place = place[order]
    ids = np.concatenate([link_a[own_a], link_b[own_b]])[order]
    last = np.append(place[1:] != place[:-1], True)[: len(place)]
    marks = pa.array([",", "|", ";"]).take(pa.array(np.where(last, 1 + place % 2, 0)))
    texts = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), marks, "")
    bounds = np.concatenate([[0], np.cumsum(found["n_a"] + found["n_b"])]).astype(np.int32)
    found["groups"] = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), texts), "")
    return found


def _align(byte_bpe: str, piece_bpe: str, shown: Callable[[bytes], str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def block(doc_ids: pa.Array, texts: pa.Array) -> dict[str, pa.Array]:
        words, n_words = split_words(texts)
        coded = words.dictionary_encode()
        found = align_words(coded.dictionary, _tokenizers(byte_bpe, piece_bpe))
        order = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        doc = np.repeat(np.arange(len(texts)), n_words)
        # A text that one side spells otherwise, and an empty one, has no tokens.
        good = np.bincount(doc, ~found["same"][order], len(texts)) == 0
        good &= pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
        order, doc = order[good[doc]], doc[good[doc]]
        n_words = np.where(good, n_words, 0)
        out = {name: _sums(found[name][order], n_words) for name in ("n_a", "n_b", "n_groups")}
        ends = pa.array(np.concatenate([[0], np.cumsum(n_words)]).astype(np.int64))
        parts = found["groups"].cast(pa.large_binary()).take(pa.array(order))
        groups = pc.binary_join(pa.LargeListArray.from_arrays(ends, parts), pa.scalar(b"", pa.large_binary()))
        pairs = found["link_a"].astype(np.int64) << 32 | found["link_b"].astype(np.int64)
        pairs, link = np.unique(pairs, return_inverse=True)
        # Documents that hold a pair: distinct words of each document, then distinct pairs.
        held = pa.table({"doc": doc, "word": order}).group_by(["doc", "word"], use_threads=False).aggregate([])
        own_doc, own_word = held["doc"].to_numpy(), held["word"].to_numpy()
        first = np.cumsum(found["n_links"]) - found["n_links"]
        many = found["n_links"][own_word]
        held = pa.table({"doc": np.repeat(own_doc, many), "pair": link[_runs(first[own_word], many)]})
        counts = held.group_by(["doc", "pair"], use_threads=False).aggregate([]).group_by("pair", use_threads=False).aggregate([([], "count_all")])
        n_docs = np.zeros(len(pairs), np.int64)
        n_docs[counts["pair"].to_numpy()] = counts["count_all"].to_numpy()
        return out | {
            "doc_id": doc_ids,
            "groups": [shown(text.as_py()[:-1]) if n else "" for text, n in zip(groups, n_words.tolist())],
            "words": order, "n_words": n_words, "word_links": link, "n_links": found["n_links"],
            "a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "n_docs": n_docs,
        }

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        kinds = {"array<bigint>": pa.int64(), "array<int>": pa.int32(), "array<string>": pa.string(), "binary": None}
        for batch in batches:
            for at, texts in text_slices(batch.column("text"), BLOCK_BYTES):
                found = block(batch.column("doc_id").slice(at, len(texts)), texts)
                columns = {"part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32())}
                for name, kind in (column.split() for column in BLOCK_COLUMNS.split(", ")[2:]):
                    if kind == "binary":
                        columns[name] = pa.array([found[name].astype("<i4").tobytes()])
                    else:
                        values = found[name] if isinstance(found[name], pa.Array) else pa.array(found[name], kinds[kind])
                        columns[name] = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.RecordBatch.from_pydict(columns)
                number += 1

    return align


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            packed = ("words", "n_words", "word_links", "n_links")
            number = {name: np.frombuffer(batch.column(name)[row].as_buffer(), "<i4") for name in packed}
            own = {name: batch.column(name).slice(row, 1).flatten() for name in batch.schema.names if name not in packed}
            at, n, best = (pc.struct_field(own["found"], i).to_numpy(zero_copy_only=False) for i in range(3))
            count, top = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            count[at], top[at] = n, best
            out = {name: own[name] for name in ("doc_id", "n_a", "n_b", "n_groups")}
            by_word = {
                "n_links": number["n_links"].astype(np.int64),
                "n_best": _sums(top[number["word_links"]], number["n_links"]),
                "count_sum": _sums(count[number["word_links"]], number["n_links"]),
            }
            out |= {name: pa.array(_sums(values[number["words"]], number["n_words"])) for name, values in by_word.items()}
            yield pa.RecordBatch.from_pydict(out | {"groups": own["groups"]})


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``a``, ``b``, ``n`` (documents of all blocks that hold the pair) and ``best`` (no pair of ``a`` has more)."""
    pairs = blocks.select(F.inline(F.arrays_zip("a", "b", "n_docs"))).groupBy("a", "b").agg(F.sum("n_docs").alias("n"))
    top = F.max("n").over(Window.partitionBy("a"))  # as many rows as tokenizer B has ids, at most
    return pairs.select("a", "b", "n", (F.col("n") == top).alias("best"))


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str, shown: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """Per row: ``doc_id``, tokens (``n_a``, ``n_b``), ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups``.

    ``groups`` is ``a1,a2|b1;a3|b2,b3``, passed through ``shown`` in the task, so that a caller who wants a digest
    never stores the text. The count of a link is the number of rows in which its two ids meet; ``count_sum`` adds it
    over all links, ``n_best`` counts links whose count is the highest of their A id. Null and empty texts, and texts that the
    tokens of one side don't spell, have zeros and an empty ``groups``. Each row counts on its own, whether its id is
    null or repeated. Executors must see both tokenizer files under the same paths.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = stored(texts.mapInArrow(_align(byte_bpe, piece_bpe, shown), BLOCK_COLUMNS), "token-blocks", BLOCKS_TOGETHER)
    key = ["part", "block"]
    tasks = max(blocks.count() // BLOCKS_TOGETHER, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    asked = blocks.select(*key, F.posexplode(F.arrays_zip("a", "b")).alias("at", "pair")).select(*key, "at", "pair.a", "pair.b")
    found = asked.join(pair_counts(blocks), ["a", "b"]).repartition(tasks, *key).groupBy(*key).agg(F.collect_list(F.struct("at", "n", "best")).alias("found"))
    whole = blocks.drop("a", "b", "n_docs").repartition(tasks, *key).join(found, key, "left")
    none = F.array().cast("array<struct<at:int,n:bigint,best:boolean>>")
    return whole.withColumn("found", F.coalesce("found", none)).drop(*key).mapInArrow(_add_counts, ALIGNED_COLUMNS)


def _digest(groups: bytes) -> str:
    from hashlib import sha256

    return sha256(groups).hexdigest()


def document_alignment(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Alignment of every row of ``documents``, with a digest of its groups.

    Tokenizers are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``folder``, by default the one that
    TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, base, "documents"), *files, shown=_digest).withColumnRenamed("groups", "groups_sha256")
