"""Licence scans against a plain comparison of every place with every passage. Files are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from tradelake.llm import licences

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, frequencies, share=0.8):
    """Every finding, by trying every start of every passage and phrase."""
    own, found = words(text), set()
    for phrase, label in licences.PHRASES.items():
        n = len(words(phrase))
        found |= {(i, label, None) for i in range(len(own)) if own[i : i + n] == words(phrase)}
    for passage in licences.PASSAGES:
        want = words(passage.text)
        rare = sorted(set(want), key=lambda w: (frequencies[w], w))[:8]
        for start in range(1 - len(want), len(own)):
            same = [0 <= start + i < len(own) and own[start + i] == w for i, w in enumerate(want)]
            looked_up = [hit for hit, w in zip(same, want) if w in rare]
            keys = [
                all(same[i : i + len(words(key))])
                for key in passage.keys
                for i in range(len(want))
                if want[i : i + len(words(key))] == words(key)
            ]
            if sum(looked_up) >= share * len(looked_up) and sum(same) >= share * len(same) and all(keys):
                found.add((max(start, 0), passage.label, sum(same) / len(same)))
    return len(own), found


@pytest.fixture(scope="module")
def files():
    draw = random.Random(5)
    vocabulary = licences.licence_words()
    texts = [None, "", "!?", "CC-BY", "cc", "by", "All\nrights, reserved", "general public licenses"]
    for passage in licences.PASSAGES:
        text = passage.text.split()
        texts.append(" ".join(text).upper())
        for _ in range(3):  # changed, cut off and surrounded by other words of licences
            changed = [draw.choice(vocabulary) if draw.random() < 0.1 else word for word in text]
            texts.append(" ".join(draw.choices(vocabulary, k=9) + changed[draw.randrange(3) :] + draw.choices(vocabulary, k=9)))
    return [*texts, "the licence of " * 150 + licences.PASSAGES[0].text, licences.PASSAGES[0].text * 2]


def test_findings_equal_a_comparison_of_every_place(spark, files):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(files)], "doc_id long, text string, n_words int, found string")
    frequencies = licences.document_frequencies(docs.repartition(4), licences.licence_words())
    held = [set(words(text)) for text in files]
    assert frequencies == {w: sum(w in own for own in held) for w in licences.licence_words()}
    for row in licences.scan_licences(docs.repartition(3), licences.LicenceIndex(frequencies)).collect():
        n_words, found = by_hand(files[row.doc_id], frequencies)
        assert row.n_words == n_words
        assert {(f.word, f.label, f.share and round(f.share, 9)) for f in row.found} == {(w, l, s and round(s, 9)) for w, l, s in found}


def test_rows_without_own_ids_and_without_rows(spark):
    docs = spark.createDataFrame([(None, "cc by"), (None, None), (1, "x"), (1, "cc by")], "doc_id long, text string")
    index = licences.LicenceIndex(licences.document_frequencies(docs.limit(0), licences.licence_words()))
    rows = licences.scan_licences(docs, index).collect()
    assert sorted((r.doc_id or 0, len(r.found)) for r in rows) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert licences.scan_licences(docs.limit(0), index).count() == 0
