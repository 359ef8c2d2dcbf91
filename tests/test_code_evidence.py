"""Use of HS subheadings over all sources, and rulings numbered with legacy ones, from rows made up for the test."""

from __future__ import annotations

from tradelake.plans.code_evidence import hs_code_evidence
from tradelake.plans.rulings import ruling_corpus_with_legacy


def test_each_source_counts_a_subheading_once(spark):
    head = ["header"] * 7
    co = spark.createDataFrame(
        [
            ("a", 1, [head, ["1", "", "", "9999.99"]]),
            ("a", 2, [head, ["1", "", "", "0101.21.10"], ["2", "", "", "010121"], ["3", "", "", None], ["4"]]),
            ("b", 1, [head, ["1", "", "", "01012199"]]),
            ("c", 1, None),
        ],
        "doc_id string, seq bigint, goods array<array<string>>",
    )
    sheets = spark.createDataFrame([(1, "0101 21"), (1, "0101 21"), (2, "01012"), (3, None)], "stt bigint, hs_code_eng string")
    notices = spark.createDataFrame([("u", "0101.21.00"), ("u", "0101.21.00"), ("v", "2204.10")], "link string, hs string")
    measures = spark.createDataFrame([("0101210000",), ("0101210000",)], "code string")
    found = hs_code_evidence(co, sheets, notices, notices.where("link = 'v'"), measures)
    assert sorted(tuple(r) for r in found.collect()) == [("010121", 2, 1, 1, 0, 2), ("220410", 0, 0, 1, 1, 0)]


def test_legacy_rulings_are_numbered_after_new_ones(spark, tmp_path):
    columns = ["doc_no", "doc_date", "agency", "hs", "product", "description", "reason", "images", "nation"]

    def rows(*keys):
        texts = ", ".join(f"{c} string" for c in columns)
        values = [(batch, 1, lang, no, "", "", "", "one<br/>two", "", "", "", "") for batch, lang, no in keys]
        return spark.createDataFrame(values, f"batch_no int, stt bigint, lang string, {texts}")

    found = ruling_corpus_with_legacy(
        rows((4, "eng", "new2"), (2, "eng", "new1"), (2, "org", "x")), rows((1, "eng", "old"), (1, "kor", "old")), str(tmp_path / "out")
    )
    assert sorted((r.lang, r.id, r.doc_no) for r in found.collect()) == [
        ("eng", 1, "new1"), ("eng", 2, "new2"), ("eng", 3, "old"), ("kor", 1, "old"),
    ]
    assert found.first()["product_name"] == ["one", "two"]
