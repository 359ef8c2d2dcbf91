"""Explanatory-note outlines against a plain-Python walk over the same note lines."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tradelake.plans import notes

SECTION, CHAPTER, HEADING = r"PHẦN ([IVXLCDM]+)", r"Chương (\d{1,2})", r"\d{2}\.\d{2} - "


def kind(t):
    if re.fullmatch(SECTION, t):
        return "section"
    if re.fullmatch(CHAPTER, t):
        return "chapter"
    if re.match(HEADING, t):
        return "heading"
    if t.startswith("Phân Chương I"):
        return "subchapter"
    return None


def documents(folder):
    rows = pq.read_table(os.path.join(data_root(), folder, "note_lines.parquet")).to_pylist()
    docs = {}
    for r in rows:
        t = r["text"].strip()
        if t == "" or re.fullmatch(r"(?:_x000D_)+", t):
            continue
        docs.setdefault(r["doc_id"], []).append((r["pos"], t))
    return {d: sorted(set(v)) for d, v in docs.items()}


def last_index(items, cond):
    hits = [i for i, t in enumerate(items) if cond(t)]
    return hits[-1] if hits else -1


def walk(docs):
    sections, chapters, headings = Counter(), Counter(), Counter()
    for doc, lines in docs.items():
        doc_end = lines[-1][0] + 1
        markers = [(p, t, kind(t)) for p, t in lines if kind(t)]

        def span(p, end):
            return [t for q, t in lines if p <= q < end]

        def next_pos(p, kinds):
            later = [q for q, _, k in markers if q > p and k in kinds]
            return later[0] if later else None

        for p, t, k in markers:
            if k == "section":
                end = next_pos(p, {"chapter"})
                if end is None:
                    continue
                items = span(p, end)
                rest = items[2:]
                size = len(rest)
                ni = last_index(rest, lambda x: x.startswith("Chú giải"))
                gi = last_index(rest, lambda x: x in ("TỔNG QUÁT", "KHÁI QUÁT CHUNG"))
                first_open = min(ni if ni >= 0 else size, gi if gi >= 0 else size)
                notes_end = gi if gi > ni else size
                general_end = ni if ni > gi else size
                sections[(doc, p, re.fullmatch(SECTION, t).group(1), items[1] if len(items) > 1 else None,
                          tuple(rest[:first_open]), tuple(rest[ni:notes_end]) if ni >= 0 else (),
                          tuple(rest[gi:general_end]) if gi >= 0 else ())] += 1
            elif k == "chapter":
                end = next_pos(p, {"section", "chapter", "heading", "subchapter"}) or doc_end
                items = span(p, end)
                rest = items[2:]
                ti = last_index(rest, lambda x: x == "TỔNG QUÁT")
                chapters[(doc, p, re.fullmatch(CHAPTER, t).group(1).zfill(2), items[1] if len(items) > 1 else None,
                          tuple(rest[:ti]) if ti >= 0 else tuple(rest), tuple(rest[ti:]) if ti >= 0 else ())] += 1
            elif k == "heading":
                end = next_pos(p, {"section", "chapter", "heading"}) or doc_end
                items = span(p, end)
                earlier = [re.fullmatch(CHAPTER, x).group(1) for q, x, kk in markers if q < p and kk == "chapter"]
                parent = earlier[-1].zfill(2) if earlier else None
                headings[(doc, p, t[:5], t[t.find(" - ") + 3:], tuple(items[1:]), parent)] += 1
    return sections, chapters, headings


def collected(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outlines_match_line_walk(spark, folder):
    lines = spark.read.parquet(os.path.join(data_root(), folder, "note_lines.parquet"))
    sections, chapters, headings = walk(documents(folder))
    assert collected(notes.explanatory_note_sections(lines)) == sections
    assert collected(notes.explanatory_note_chapters(lines)) == chapters
    assert collected(notes.explanatory_note_headings(lines)) == headings
