"""Language identification with a linear-chain conditional random field over words.

The field labels every word of a text, so it follows texts that switch language. A word's features are the
whole word (the lexicon), its beginnings and ends (affixes) and its letter n-grams; learned transitions link
neighbouring words. Forward-backward gives each word's probability for each language, and a document's
language is the one with the greatest mean.

Training passages come from a bounded sample of labelled documents. Half of the training sequences are spliced
from two of them, which is where the field learns how languages switch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.common import join_on_id
from tradelake.llm.text_arrays import Words, text_slices
from tradelake.sources.tables import read_table

BUCKETS = 1 << 16
UNKNOWN = "und"


@dataclass
class Field:
    languages: list[str]
    weights: np.ndarray  # bucket x language
    steps: np.ndarray  # language x language, log


def _features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of distinct words and feature buckets."""
    found = [(np.arange(len(words.starts)), words.whole(BUCKETS))]
    found += [words.affix(n, BUCKETS) for n in (1, 2, 3)] + [words.affix(n, BUCKETS, end=True) for n in (1, 2, 3)]
    return [*found, words.grams(3, BUCKETS)]


def _scores(features: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n: int) -> np.ndarray:
    total = np.zeros((n, weights.shape[1]), np.float32)
    for own, bucket in features[:-1]:
        total[own] += weights[bucket]
    own, bucket = features[-1]  # several for a word
    if len(own):
        first = np.flatnonzero(np.diff(own, prepend=-1))
        total[own[first]] += np.add.reduceat(weights[bucket], first, axis=0)
    return total


def marginals(scores: np.ndarray, counts: np.ndarray, steps: np.ndarray, moves: np.ndarray | None = None) -> np.ndarray:
    """Each word's label probabilities by forward-backward, for sequences of ``counts`` words that follow one another.

    All sequences advance together, one word at a time, the longest first. The expected number of each transition
    is added to ``moves``, if given.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    lengths = counts[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    local = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) if len(scores) else scores
    move, back = np.exp(steps).astype(np.float32), np.exp(steps.T).astype(np.float32)
    out = np.empty_like(local)
    state = np.ones((len(lengths), local.shape[1]), np.float32)
    for t, k in enumerate(alive.tolist()):
        at = first[:k] + t
        state = (state[:k] @ move if t else state[:k]) * local[at]
        state /= state.sum(axis=1, keepdims=True)
        out[at] = state
    state = np.zeros((0, local.shape[1]), np.float32)
    for t in range(len(alive) - 1, -1, -1):
        k = int(alive[t])
        at = first[:k] + t
        after = np.ones((k, local.shape[1]), np.float32)  # sequences that end here
        after[: len(state)] = state
        out[at] *= after
        ahead = after * local[at]
        state = ahead @ back
        if moves is not None and t:
            before = out[at - 1]
            moves += move * (before.T @ (ahead / (before * state).sum(axis=1, keepdims=True)))
        state /= state.sum(axis=1, keepdims=True)
    return out / out.sum(axis=1, keepdims=True)


def train_field(texts: list[str], labels: list[str], length: int = 40, sequences: int = 4000, rounds: int = 30) -> Field:
    """Fit a field to monolingual passages by gradient ascent on the likelihood of word sequences made from them."""
    languages = sorted(set(labels))
    words = Words(pa.array([t.lower() for t in texts]))
    features, n = _features(words), len(words.starts)
    draw = np.random.default_rng(7)
    start = np.cumsum(words.counts) - words.counts
    label = np.array([languages.index(x) for x in labels])
    weights = np.zeros((BUCKETS, len(languages)), np.float32)
    steps = np.zeros((len(languages), len(languages)), np.float32)
    groups = [own for i in range(len(languages)) if len(own := np.flatnonzero((label == i) & (words.counts > 0)))]
    if not groups:
        return Field(languages, weights, steps)

    def passages(size: int) -> np.ndarray:
        group = draw.integers(len(groups), size=size)
        return np.array([groups[g][int(u * len(groups[g]))] for g, u in zip(group, draw.random(size))])

    one, two = passages(sequences), passages(sequences)
    switch = np.where(draw.random(sequences) < 0.5, draw.integers(1, length, sequences), length)
    t = np.arange(length)
    doc = np.where(t < switch[:, None], one[:, None], two[:, None])
    offset = (draw.random((sequences, 1)) * words.counts[doc]).astype(int)
    word = words.order[start[doc] + (offset + t) % words.counts[doc]].reshape(-1)
    truth = label[doc].reshape(-1)
    counts = np.full(sequences, length)

    sums = [np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)]
    hit = np.eye(len(languages), dtype=np.float32)[truth]
    pairs = np.flatnonzero(np.arange(len(truth)) % length)  # words with one before them
    seen = hit[pairs - 1].T @ hit[pairs]
    for _ in range(rounds):
        scores = _scores(features, weights, n)[word]
        moved = np.zeros_like(steps)
        chance = marginals(scores, counts, steps, moved)
        wrong = hit - chance
        by_word = np.stack([np.bincount(word, wrong[:, i], n) for i in range(len(languages))], axis=1)
        slope = np.zeros_like(weights)
        for own, bucket in features:
            for i in range(len(languages)):
                slope[:, i] += np.bincount(bucket, by_word[own, i], BUCKETS)
        for value, change, total in ((weights, slope - 0.01 * weights, sums[0]), (steps, seen - moved, sums[1])):
            total += change**2
            value += 0.3 * change / np.sqrt(total)
    return Field(languages, weights, steps)


def _labeller(field: Field) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text"), 2 << 20):
                words = Words(texts)
                scores = _scores(_features(words), field.weights, len(words.starts))[words.order]
                each = marginals(scores, words.counts, field.steps)
                some = np.flatnonzero(words.counts)
                mean, sure = np.zeros((len(texts), len(field.languages))), np.zeros(len(texts))
                if len(some):
                    first = (np.cumsum(words.counts) - words.counts)[some]
                    mean[some] = np.add.reduceat(each, first, axis=0, dtype=float)
                    mean[some] /= words.counts[some, None]
                    sure[some] = np.add.reduceat(each.max(axis=1), first, dtype=float) / words.counts[some]
                best = mean.argmax(axis=1)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(at, len(texts)),
                        "language": pa.array([field.languages[i] for i in best]),
                        "score": pa.array(np.minimum(mean[np.arange(len(best)), best], 1.0)),
                        "sureness": pa.array(np.minimum(sure, 1.0)),
                    }
                )

    return label


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which no model learns from. A null id is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_languages(docs: DataFrame, max_documents: int = 4000, max_chars: int = 800) -> Field:
    """Train on at most ``max_documents`` labelled documents, chosen by a hash of their ids, and ``max_chars`` of each."""
    room = F.greatest(F.char_length("text") - max_chars, F.lit(0)) + 1
    rows = (
        docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select("lang", F.substr("text", 1 + F.pmod(F.xxhash64("doc_id"), room).cast("int"), F.lit(max_chars)).alias("text"), F.xxhash64(F.lit(3), "doc_id").alias("turn"))
        .orderBy("turn", "text", "lang")
        .limit(max_documents)
        .collect()
    )
    return train_field([r.text for r in rows], [r.lang for r in rows])


def identify_languages(docs: DataFrame, field: Field) -> DataFrame:
    """Per row: ``doc_id``, ``language`` and ``score``, the mean probability of that language over all words.

    ``sureness`` is the mean probability of each word's own best language, so a text of several languages has a high one.
    A text that is null or has no letter is ``und`` with score 0; so is every text if no language was learned.
    """
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not field.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(0.0).alias("sureness"))
    texts = docs.select("doc_id", F.when(readable, F.lower("text")).otherwise("").alias("text"))
    found = texts.mapInArrow(_labeller(field), "doc_id bigint, language string, score double, sureness double")
    return found.withColumn("language", F.when(F.col("score") > 0, F.col("language")).otherwise(UNKNOWN))


def keep_identified(docs: DataFrame, field: Field, min_score: float = 0.5) -> DataFrame:
    """The rows, with all columns, whose words are in known languages, one or several, with a mean probability of ``min_score``."""
    rejected = identify_languages(docs, field).where((F.col("language") == UNKNOWN) | (F.col("sureness") < min_score))
    return join_on_id(docs, rejected.select("doc_id").distinct(), how="left_anti")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every row of ``documents``, learned from three quarters of them."""
    docs = read_table(spark, base, "documents")
    return identify_languages(docs, fit_languages(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )
