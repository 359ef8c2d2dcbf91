"""Toxicity learned and scored through Spark. All texts and labels are made up for the test."""

from __future__ import annotations

import random

import pytest

from tradelake.llm import toxicity

DOCUMENTS = "doc_id long, text string, toxic string, score string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    plain, rude = (["".join(draw.choices(letters, k=6)) for _ in range(200)] for letters in ("abcdefghij", "qrstuvwxyz"))
    found = []
    for i in range(800):
        words = draw.choices(plain, k=draw.randint(20, 150))
        if i % 2:
            at = draw.randrange(len(words))
            words[at:at] = draw.choices(rude, k=6)
        found.append((i, " ".join(words), i % 2))
    return found


def test_held_out_accuracy_and_odd_rows(spark, rows):
    odd = [(None, "no id"), (3, None), (9000, ""), (9001, None), (9002, "!?"), (5, rows[5][1])]
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text, _ in rows] + [(*r, "x", "y") for r in odd], DOCUMENTS)
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(None, 1), (7, None), (8000, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model).withColumn("held_out", toxicity.held_out(toxicity.F.col("doc_id"))).collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scored)
    assert all(r.score == 0 for r in scored if r.doc_id in (9000, 9001, 9002))
    unseen = [(r.score >= 0.3) == r.doc_id % 2 for r in scored if r.held_out and r.doc_id < 800 and r.score > 0]
    assert len(unseen) > 100 and sum(unseen) >= 0.95 * len(unseen)


def test_no_documents_and_no_labels(spark, rows):
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text, _ in rows[:20]], DOCUMENTS)
    one_sided = spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int")
    scores = {r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, one_sided)).collect()}
    assert len(scores) == 1 and max(scores) < 0.3
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(docs, one_sided)).count() == 0
