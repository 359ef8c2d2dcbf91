"""Find licence phrases and licence passages in files of any length.

Short phrases are looked for word by word. Passages of known licences go through a positional index of rare words:
each passage is indexed by those of its words that the fewest documents hold, with their places in the passage. A
file's occurrences of these words each propose where a passage would start; a start that most rare words of a
passage agree on is then compared word for word, and the phrases that make the passage a licence must stand whole.
Common words are never looked up, and no file is compared with a passage that its rare words don't point to.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.common import WORD
from tradelake.llm.text_arrays import Words, text_slices
from tradelake.sources.tables import read_table

#: Phrases that name a licence by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Passage:
    """A passage of a licence, or of the notice that names it. Every phrase of ``keys`` must stand in its place."""

    label: str
    text: str
    keys: tuple[str, ...]


PASSAGES = (
    Passage(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted free of charge", "deal in the software without restriction"),
    ),
    Passage("mit", "under the terms of the MIT License", ("mit license",)),
    Passage("mit", "licensed under the MIT License", ("mit license",)),
    Passage("mit", "released under the MIT License", ("mit license",)),
    Passage("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Passage(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        ("free software", "gnu general public license"),
    ),
    Passage("gpl-2.0", "licensed under the GNU General Public License, version 2", ("general public license version 2",)),
    Passage("gpl-3.0", "licensed under the GNU General Public License, version 3", ("general public license version 3",)),
    Passage("lgpl", "under the terms of the GNU Lesser General Public License", ("lesser general public license",)),
    Passage(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Passage(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ("for any purpose with or without fee",),
    ),
    Passage(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license v 2 0",),
    ),
    Passage(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered software",),
    ),
    Passage("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution 4 0",)),
    Passage("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    Passage("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
)


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _hashes(words: list[str]) -> np.ndarray:
    return Words(pa.array([" ".join(words)]), distinct=False, digits=True).hashes


def _places(text: list[str], phrase: list[str]) -> list[int]:
    return [i for i in range(len(text) - len(phrase) + 1) if text[i : i + len(phrase)] == phrase]


def licence_words(passages: tuple[Passage, ...] = PASSAGES) -> list[str]:
    """The distinct words of all passages."""
    return sorted({word for passage in passages for word in _words(passage.text)})


def document_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many texts each of some words stands. Each task counts its own texts; Spark adds the counts up."""
    hashes = _hashes(words)
    order = np.argsort(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column("text"), 2 << 20):
                found = Words(pc.ascii_lower(texts), distinct=False, digits=True)
                doc, word = np.repeat(np.arange(len(texts)), found.counts), _number(found.hashes, hashes, order)
                held = np.unique(doc[word >= 0] * len(words) + word[word >= 0])
                total += np.bincount(held % len(words), minlength=len(words))
        yield pa.RecordBatch.from_pydict({"word": pa.array(words), "n": pa.array(total)})

    counts = _texts(docs).select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {word: 0 for word in words} | {row.word: row.n for row in counts.collect()}  # one row for each licence word


def _number(hashes: np.ndarray, known: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The place in ``known`` of each hash, or -1."""
    at = order[np.minimum(np.searchsorted(known, hashes, sorter=order), len(known) - 1)]
    return np.where(known[at] == hashes, at, -1)


@dataclass
class _Entry:
    """A passage as indexed: its hashes, the word numbers and places of its rare words, and the places of its keys."""

    label: str
    hashes: np.ndarray
    rare: list[tuple[int, int]]
    keys: np.ndarray


class LicenceIndex:
    """The phrases, and the passages by their ``n_rare`` words that the fewest documents hold (ties: alphabetically).

    A passage is found where at least ``share`` of its rare words and then of all its words stand in place.
    """

    def __init__(
        self,
        frequencies: dict[str, int],
        passages: tuple[Passage, ...] = PASSAGES,
        phrases: dict[str, str] = PHRASES,
        n_rare: int = 8,
        share: float = 0.8,
    ):
        self.share = share
        self.phrases = [(label, _words(phrase)) for phrase, label in phrases.items()]
        texts = [_words(passage.text) for passage in passages]
        rare = [sorted(set(text), key=lambda w: (frequencies.get(w, 0), w))[:n_rare] for text in texts]
        looked_up = sorted({w for words in rare for w in words} | {w for _, words in self.phrases for w in words})
        number = {word: i for i, word in enumerate(looked_up)}
        self.hashes = _hashes(looked_up)
        self.order = np.argsort(self.hashes)
        self.phrases = [(label, [number[w] for w in words]) for label, words in self.phrases]
        self.entries = []
        for passage, text, words in zip(passages, texts, rare):
            keys = [place + i for key in passage.keys for place in _places(text, _words(key)) for i in range(len(_words(key)))]
            places = [(number[w], i) for i, w in enumerate(text) if w in words]
            self.entries.append(_Entry(passage.label, _hashes(text), places, np.array(keys, np.int64)))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, list[tuple[int, int, str, float | None]]]:
        """The number of words of each text; and (text, first word, label, share of words in place) of all that is found.

        The share is null for a phrase.
        """
        found = Words(pc.ascii_lower(texts), distinct=False, digits=True)
        doc = np.repeat(np.arange(len(texts)), found.counts)
        first = np.cumsum(found.counts) - found.counts
        number = _number(found.hashes, self.hashes, self.order)
        known = np.flatnonzero(number >= 0)
        by_word = known[np.argsort(number[known], kind="stable")]
        bounds = np.searchsorted(number[by_word], np.arange(len(self.hashes) + 1))
        where = [by_word[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        out = []
        for label, words in self.phrases:
            at = where[words[0]]
            at = at[at + len(words) <= len(number)]
            for i, word in enumerate(words):
                at = at[(number[at + i] == word) & (doc[at + i] == doc[at])]
            out += [(d, w, label, None) for d, w in zip(doc[at].tolist(), (at - first[doc[at]]).tolist())]
        for entry in self.entries:
            length = len(entry.hashes)
            # Starts may lie before a text whose beginning is cut off; the text of the word that proposed it goes along.
            proposed = [(where[word] - place) * len(texts) + doc[where[word]] for word, place in entry.rare]
            start, votes = np.unique(np.concatenate(proposed), return_counts=True)
            start = start[votes >= self.share * len(entry.rare)]
            own, start = start % max(len(texts), 1), start // max(len(texts), 1)
            at = start[:, None] + np.arange(length)
            inside = (at >= first[own][:, None]) & (at < (first + found.counts)[own][:, None])
            same = inside & (found.hashes[np.clip(at, 0, len(doc) - 1)] == entry.hashes) if len(start) else inside
            share = same.mean(axis=1)
            good = (share >= self.share) & same[:, entry.keys].all(axis=1)
            begins = np.maximum(start - first[own], 0)
            out += [(d, w, entry.label, s) for d, w, s in zip(own[good].tolist(), begins[good].tolist(), share[good].tolist())]
        return found.counts, out


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def _scan(index: LicenceIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text"), 2 << 20):
                counts, found = index.find(texts)
                places: list[list[tuple]] = [[] for _ in range(len(texts))]
                for doc, *place in sorted(found, key=lambda f: f[:3]):
                    places[doc].append(tuple(place[i] for i in (1, 0, 2)))
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id").slice(at, len(texts)), "n_words": pa.array(counts, pa.int64()), "found": pa.array(places, kind)}
                )

    return scan


def scan_licences(docs: DataFrame, index: LicenceIndex) -> DataFrame:
    """Per row: ``doc_id``, ``n_words`` and ``found``, an array of ``label``, ``word`` (where it starts) and ``share``.

    ``share`` is the share of a passage's words that stand in place, and null for a phrase. Null and empty texts have no
    words and nothing found. Each row is scanned on its own, whether its id is null or repeated.
    """
    return _texts(docs).mapInArrow(_scan(index), "doc_id bigint, n_words bigint, found array<struct<label:string,word:bigint,share:double>>")


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licences of every row of ``documents``: phrases with their places, all labels, and the surest finding as score."""
    docs = read_table(spark, base, "documents")
    found = scan_licences(docs, LicenceIndex(document_frequencies(docs, licence_words())))
    phrases = F.filter("found", lambda f: f["share"].isNull())
    places = F.transform(phrases, lambda f: f["word"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda f: f["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: F.coalesce(f["share"], F.lit(1.0)))), F.lit(0.0)).alias("score"),
    )
