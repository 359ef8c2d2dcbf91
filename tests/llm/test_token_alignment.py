"""Token alignment against a plain walk over both token lists of whole texts. All texts are made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tradelake.llm import token_alignment
from tradelake.llm.common import stored
from tradelake.llm.token_alignment import align_tokens

TEXTS = [
    None, "", " ", "hi  there", "  lead", "trail ", "tab\tx\n\ny", " \n a", "a   b    c  d", "x   　 y", "﻿z", "a\x00b",
    "don't we'll 12 34 5.6", "<s> <unk> <0x41> <|endoftext|> x", "é é ﬁ ́ x", "中 文 ok 中   文", "🙂 🙂🙂 x", "\r\n x\r y",
    "a ▁ b", "ab " * 400 + "ab", "ab " * 400 + "ab", "x" * 3000, "Zulassung der Ware unter Position 8471",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walk(text, a, b):
    """Groups of ids and the id pairs that meet, or nothing where the tokens don't spell the text."""
    if not text:
        return [], []
    left, right = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    pieces = [b.id_to_piece(i) for i in right]
    right_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(right, pieces)]
    if b"".join(right_bytes) != (" " + text).encode():
        return [], []
    left_bytes = [len(token) for token in left.tokens]  # byte-level tokens have one character for each byte
    owner_a = [i for i, n in enumerate(left_bytes) for _ in range(n)]
    owner_b = [i for i, token in enumerate(right_bytes) for _ in token]
    met = list(dict.fromkeys(zip(owner_a, owner_b)))
    groups = [([], [])]
    for at, (i, j) in enumerate(zip(owner_a, owner_b)):
        fresh = at and owner_a[at - 1] != i, at and owner_b[at - 1] != j
        if all(fresh):
            groups.append(([], []))
        if not at or fresh[0]:
            groups[-1][0].append(left.ids[i])
        if not at or fresh[1]:
            groups[-1][1].append(right[j])
    return groups, [(left.ids[i], right[j]) for i, j in met]


def test_alignment_equals_a_walk_over_the_tokens(spark, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    walked = [walk(text, a, b) for text in TEXTS]
    count = Counter(pair for _, links in walked for pair in set(links))
    best = {i: max(n for (k, _), n in count.items() if k == i) for i, _ in count}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, words string")
    found = {row.doc_id: tuple(row)[1:] for row in align_tokens(docs.repartition(3), *files).collect()}
    for i, (groups, links) in enumerate(walked):
        text = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(count[link] == best[link[0]] for link in links)
        assert found[i] == (n_a, n_b, len(groups), len(links), n_best, sum(count[link] for link in links), text), TEXTS[i]


def test_rows_without_own_ids_and_without_rows(spark, files):
    docs = spark.createDataFrame([(None, "same text"), (None, "same text"), (1, "same text")], "doc_id long, text string")
    rows = align_tokens(docs, *files).collect()
    assert len(rows) == 3 and {(r.n_a, r.count_sum) for r in rows} == {(2, 6)}
    assert align_tokens(docs.limit(0), *files).count() == 0


def test_files_hold_few_blocks(spark, files, monkeypatch):
    made = []
    monkeypatch.setattr(token_alignment, "BLOCKS_TOGETHER", 2)
    monkeypatch.setattr(token_alignment, "stored", lambda *args: made.append(stored(*args)) or made[-1])
    docs = spark.range(7).selectExpr("id AS doc_id", "repeat('ab ', 400000) AS text")  # two such texts don't fit one block
    assert align_tokens(docs.coalesce(1), *files, shown=lambda groups: str(len(groups))).count() == 7
    assert made[0].groupBy("_metadata.file_path").count().where("count > 2").isEmpty() and made[0].count() == 7
