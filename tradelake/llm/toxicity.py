"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads overlapping windows of words, and a document scores as its worst window. A word enters as
what the training labels say of the word itself and of its letters: smoothed log-odds of the whole word, and
of its beginnings, ends and n-grams, so that unseen forms of a known stem still count. The recurrent layers,
the attention and the output are trained in numpy on a bounded sample of labelled documents. Labels hold for
whole documents, so each round trains on the window of every document that scored highest before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.language_id import held_out
from tradelake.llm.text_arrays import Words, text_slices
from tradelake.sources.tables import read_table

BUCKETS = 1 << 20
WIDTH, STRIDE = 32, 16
HIDDEN = 6
INPUTS = 3


def _features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    found = [(np.arange(len(words.starts)), words.whole(BUCKETS))]
    found += [words.affix(n, BUCKETS) for n in (4, 5, 6)] + [words.affix(n, BUCKETS, end=True) for n in (4, 5)]
    return [*found, words.grams(5, BUCKETS)]


def _inputs(words: Words, odds: np.ndarray) -> np.ndarray:
    """Per distinct word: log-odds of the word, the greatest of its parts, and their mean."""
    (_, whole), *parts = _features(words)
    n = len(whole)
    most, total, many = np.zeros(n, np.float32), np.zeros(n, np.float32), np.ones(n, np.float32)
    for own, bucket in parts[:-1]:
        value = odds[bucket]
        most[own] = np.maximum(most[own], value)
        total[own] += value
        many[own] += 1
    own, bucket = parts[-1]
    if len(own):
        first = np.flatnonzero(np.diff(own, prepend=-1))
        most[own[first]] = np.maximum(most[own[first]], np.maximum.reduceat(odds[bucket], first))
    return np.stack([odds[whole], most, total / many], axis=1)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and document of each window; the windows of a document overlap by half and cover it."""
    many = np.where(counts > 0, 1 + -(-np.maximum(counts - WIDTH, 0) // STRIDE), 0)
    doc = np.repeat(np.arange(len(counts)), many)
    at = (np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)) * STRIDE
    return (np.cumsum(counts) - counts)[doc] + at, np.minimum(counts[doc] - at, WIDTH), doc


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """Weights: for each direction inputs (``x``), recurrence (``h``) and bias (``b``) of three gates; attention; output."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 5) -> Network:
        draw = np.random.default_rng(seed)
        shapes = {"attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        for way in "fb":
            shapes |= {f"x{way}": (INPUTS, 3 * HIDDEN), f"h{way}": (HIDDEN, 3 * HIDDEN), f"b{way}": (3 * HIDDEN,)}
        return cls({k: (draw.normal(0, 0.3, s) * (k[0] != "b")).astype(np.float32) for k, s in shapes.items()})

    def _run(self, way: str, x: np.ndarray, keep: list | None) -> np.ndarray:
        """Hidden states, time first. ``x``: time x window x input."""
        w, h = self.weights, np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.empty((len(x), *h.shape), np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            a, b = x[t] @ w[f"x{way}"] + w[f"b{way}"], h @ w[f"h{way}"]
            gates = _sigmoid(a[:, : 2 * HIDDEN] + b[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            n = np.tanh(a[:, 2 * HIDDEN :] + r * b[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, n, b[:, 2 * HIDDEN :]))
            h = n + z * (h - n)
            out[t] = h
        return out

    def score(self, x: np.ndarray, lengths: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The logit of each window. Words beyond a window's length get no attention."""
        steps = {way: [] for way in "fb"}
        h = np.concatenate([self._run(way, x, steps[way] if keep is not None else None) for way in "fb"], axis=2)
        attention = np.where(np.arange(len(x))[:, None] < lengths, h @ self.weights["attend"], -np.inf)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", attention, h)
        if keep is not None:
            keep.update(steps=steps, h=h, attention=attention, pooled=pooled)
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def gradient(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, by back-propagation through time."""
        w, keep = self.weights, {}
        wrong = (_sigmoid(self.score(x, lengths, keep)) - labels) / len(labels)
        h, attention, pooled = keep["h"], keep["attention"], keep["pooled"]
        found = {"out": pooled.T @ wrong, "bias": wrong.sum(keepdims=True)}
        d_pooled = wrong[:, None] * w["out"]
        d_score = attention * np.einsum("tbh,bh->tb", h - pooled, d_pooled)
        found["attend"] = np.einsum("tb,tbh->h", d_score, h)
        d_h = attention[:, :, None] * d_pooled + d_score[:, :, None] * w["attend"]
        for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            found |= {f"{k}{way}": np.zeros_like(w[f"{k}{way}"]) for k in "xhb"}
            back = np.zeros_like(pooled[:, part])
            for t, before, z, r, n, gate in reversed(keep["steps"][way]):
                d = d_h[t][:, part] + back
                d_n = d * (1 - z) * (1 - n * n)
                d_z, d_r = d * (before - n) * z * (1 - z), d_n * gate * r * (1 - r)
                d_x, d_b = np.concatenate([d_z, d_r, d_n], axis=1), np.concatenate([d_z, d_r, d_n * r], axis=1)
                found[f"x{way}"] += x[t].T @ d_x
                found[f"b{way}"] += d_x.sum(axis=0)
                found[f"h{way}"] += before.T @ d_b
                back = d * z + d_b @ w[f"h{way}"].T
        return found


@dataclass
class Model:
    odds: np.ndarray
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability for each text; one without words scores 0."""
        words = Words(texts)
        inputs = _inputs(words, self.odds)[words.order]
        start, lengths, doc = windows(words.counts)
        worst = np.full(len(texts), -np.inf, np.float32)
        for i in range(0, len(start), 8192):
            logits = self.network.score(_gather(inputs, start[i : i + 8192], lengths[i : i + 8192]), lengths[i : i + 8192])
            np.maximum.at(worst, doc[i : i + 8192], logits)
        return _sigmoid(worst.astype(float))


def _gather(inputs: np.ndarray, start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Inputs of the windows, time first, with zeros beyond their lengths."""
    t = np.arange(WIDTH)[:, None]
    found = inputs[np.minimum(start + t, len(inputs) - 1)]
    found[t >= lengths] = 0
    return found


def log_odds(words: Words, labels: np.ndarray) -> np.ndarray:
    """Per feature bucket: how much likelier it is in a toxic document than in another, drawn to 0 where it is rare."""
    doc = np.repeat(np.arange(len(words.counts)), words.counts)
    pairs = np.unique(doc * len(words.starts) + words.order)  # distinct words of each document
    doc, word = pairs // max(len(words.starts), 1), pairs % max(len(words.starts), 1)
    by_word = [np.bincount(word, labels[doc] == y, len(words.starts)) for y in (0, 1)]
    seen = np.zeros((2, BUCKETS))
    for own, bucket in _features(words):
        for y in (0, 1):
            seen[y] += np.bincount(bucket, by_word[y][own], BUCKETS)
    rate = [(seen[y] + 0.5) / (np.sum(labels == y) + 1) for y in (0, 1)]
    many = seen.sum(axis=0)
    return (np.log(rate[1] / rate[0]) * many / (many + 4)).astype(np.float32)


def train(texts: list[str], labels: list[int], rounds: int = 5, updates: int = 150, batch: int = 256) -> Model:
    """Fit the word statistics, then the network, in ``rounds`` of about ``updates`` gradient steps each."""
    truth, words = np.array(labels, np.int64), Words(pa.array([t.lower() for t in texts]))
    # A document's own label must not speak for its rare words, so the network learns on one half of the
    # documents with the statistics of the other.
    half = np.zeros(len(truth), np.int64)
    for label in (0, 1):
        half[truth == label] = np.arange(np.sum(truth == label)) % 2
    whole = log_odds(words, truth)
    network, draw = Network.new(), np.random.default_rng(11)
    start, lengths, doc = windows(words.counts)
    if not len(start) or truth.min() == truth.max():
        return Model(whole, Network({k: v * 0 - 3 * (k == "bias") for k, v in network.weights.items()}))
    inputs = np.zeros((len(words.order), INPUTS), np.float32)
    side = np.repeat(half, words.counts)
    for part in (0, 1):
        own = np.flatnonzero(half != part)
        other = Words(pa.array([texts[i].lower() for i in own]))
        inputs[side == part] = _inputs(words, log_odds(other, truth[own]))[words.order][side == part]
    first = np.add.reduceat(np.clip(inputs[:, 0] + inputs[:, 1], 0, None), start)  # a first guess at the worst windows
    mean, square = ({k: np.zeros_like(v) for k, v in network.weights.items()} for _ in "ab")
    step = 0
    for turn in range(rounds):
        logits = first if not turn else np.concatenate(
            [network.score(_gather(inputs, start[i : i + 8192], lengths[i : i + 8192]), lengths[i : i + 8192]) for i in range(0, len(start), 8192)]
        )
        order = np.lexsort((logits, doc))
        worst = order[np.append(np.flatnonzero(np.diff(doc[order])), len(order) - 1)]
        clean = np.flatnonzero(truth[doc] == 0)
        chosen = np.concatenate([worst, draw.choice(clean, min(len(clean), len(worst)), replace=False)])
        for _ in range(-(-updates * batch // len(chosen))):
            draw.shuffle(chosen)
            for i in range(0, len(chosen), batch):
                own, step = chosen[i : i + batch], step + 1
                slope = network.gradient(_gather(inputs, start[own], lengths[own]), lengths[own], truth[doc[own]])
                for k, g in slope.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    network.weights[k] -= (0.02 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return Model(whole, network)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 1500) -> Model:
    """Train on at most ``max_documents`` of either label, chosen by a hash of their ids, outside the held-out quarter.

    The ids are chosen from ``labels`` alone, so only the texts of the chosen documents leave their place. An id with both
    labels counts as toxic; of rows that repeat an id, one is taken. Labels of one kind only give every text the same score.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = None
    for label in (0, 1):
        ids = known.where(F.col("toxic") == label).orderBy(F.xxhash64(F.lit(9), "doc_id"), "doc_id").limit(max_documents)
        chosen = ids if chosen is None else chosen.unionByName(ids)
    found = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = found.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: (hash(r.doc_id * 2654435761 % 2**32), r.doc_id))
    return train([r.text for r in rows], [r.toxic for r in rows])


def _scorer(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text"), 2 << 20):
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id").slice(at, len(texts)), "score": pa.array(model.scores(texts))}
                )

    return score


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Per row: ``doc_id`` and ``score``, the probability that its worst window is toxic. Texts without words score 0."""
    texts = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    return texts.mapInArrow(_scorer(model), "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the labels of three quarters of them."""
    docs = read_table(spark, base, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, base, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
