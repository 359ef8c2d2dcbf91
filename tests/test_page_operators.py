"""Page operators on small pages written by the tests (made-up content, shaped like the real pages)."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradelake.functions.html_elements import page_elements
from tradelake.functions.literals import restore_literal
from tradelake.operators import elements
from tradelake.plans.listings import CERTIFICATE_ID, listing_ids
from tradelake.plans.nomenclature import fix_anchors, heading_code, note_blocks, roman
from tradelake.plans.schedules import origin_rules, spanned_schedule_table


def pages(spark, *docs):
    return spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "page_id long, html string")


def test_inner_html_is_reserialized_from_the_tree():
    recs = page_elements('<td> a <a href="/x">b</a><br>c &amp; d<p>x</td>', tags=("td",), html_tags=("td",))
    assert recs[0]["inner_html"] == ' a <a href="/x">b</a><br/>c &amp; d<p>x</p>'


def test_spanned_headers_and_colspan_cells(spark):
    doc = ('<div id="dataflame"><table id="datatable">'
           '<tr><th rowspan="2">Code</th><th colspan="2">Rate</th><th>Unit</th></tr>'
           '<tr><th>General</th><th>WTO</th><th></th></tr>'
           '<tr><td>0101</td><td colspan="2">Free</td><td>kg</td></tr>'
           '<tr><td>0102</td><td>5%</td><td>3%</td><td>kg</td><td>extra</td></tr></table></div>')
    out = spanned_schedule_table(pages(spark, doc)).orderBy("row_no", "col_no").collect()
    got = [(r.row_no, r.column, r.value) for r in out]
    assert got == [
        (1, "Code - Code", "0101"), (1, "Rate - General", "Free"), (1, "Rate - WTO", "Free"), (1, "Unit", "kg"),
        (2, "Code - Code", "0102"), (2, "Rate - General", "5%"), (2, "Rate - WTO", "3%"), (2, "Unit", "kg"),
        (2, None, "extra"),
    ]


def test_origin_rules_drop_surplus_header_and_repair_codes(spark):
    doc = ('<table id="psrtable"><thead><tr><th>Code</th><th>Description</th><th>Note</th><th>Rule</th></tr>'
           '</thead><tbody><tr><td>3907.21\r\n3907.29</td><td>Resins</td><td>CTH</td></tr>'
           '<tr><td> 0101 </td><td>Horses</td><td>WO</td></tr></tbody></table>')
    out = origin_rules(pages(spark, doc)).orderBy("row_no").collect()
    assert [(r.code, r.code_length, [tuple(f) for f in r.fields]) for r in out] == [
        ("3907.21", 7, [("Code", "3907.21"), ("Description", "Resins"), ("Rule", "CTH")]),
        ("0101", 4, [("Code", "0101"), ("Description", "Horses"), ("Rule", "WO")]),
    ]


def test_listing_ids_take_whole_hidden_cells_only(spark):
    doc = ('<table><tr><td style="display:none;"> 12345678 </td><td>87654321</td>'
           '<td style="display: none">123456789</td><td style="DISPLAY:NONE">22223333</td></tr></table>')
    assert sorted(r.id for r in listing_ids(pages(spark, doc), CERTIFICATE_ID).collect()) == ["12345678", "22223333"]


def test_python_literals(spark):
    df = spark.createDataFrame([("[{'label': \"it's None\", 'checked': True}, {'label': 'a\\xa0b', 'checked': None}]",)],
                               "v string")
    out = df.select(restore_literal("v", "array<struct<label:string,checked:boolean>>").alias("r")).first().r
    assert [tuple(x) for x in out] == [("it's None", True), ("a\xa0b", None)]


def test_note_blocks_headings_and_numerals(spark):
    text = "Section II\nVegetable products\n \nNotes.\n1. x\n\n\nGENERAL\ng"
    df = spark.createDataFrame([(text, "210", 17)], "t string, h string, n int")
    r = df.select(note_blocks("t").alias("b"), heading_code("h").alias("hs"), roman(F.col("n")).alias("r")).first()
    assert r.b.name == "Section II" and r.b.description == ["Vegetable products"]
    assert r.b.notes == ["Notes.", "1. x"] and r.b.general == ["GENERAL", "g"]
    assert r.hs == "02.10" and r.r == "XVII"


def test_fix_anchors_keeps_image_anchors(spark):
    line = 'See <a href="/clip/n.do">n</a> and <a href="/clip/i" rel="x" title="t"><img src="/clip/i.png" alt="p"></a>.'
    df = spark.createDataFrame([(line,)], "v string")
    got = df.select(fix_anchors("v", "https://h.test").alias("v")).first().v
    assert got == 'See n and <a><img src="https://h.test/clip/i.png"></a>.'


def test_rich_text_modes(spark):
    from tradelake.plans.rulings import clean_rich_text

    text = '<a href="/x">A</a> <a onclick="go(1)" href="#">B</a><br/>\r\n<img src="/i.png">'
    df = spark.createDataFrame([(text,)], "v string")
    r = df.select(clean_rich_text("v", "https://h.test").alias("all"),
                  clean_rich_text("v", "https://h.test", only_onclick=True).alias("onclick"),
                  clean_rich_text("v", "https://h.test", strip_breaks=True).alias("flat")).first()
    assert r["all"] == 'A B<br/>\r\n<img src="https://h.test/i.png">'
    assert r.onclick == '<a href="https://h.test/x">A</a> B<br/>\r\n<img src="https://h.test/i.png">'
    assert r.flat == 'A B<br/><img src="https://h.test/i.png">'


def test_extract_links_scopes(spark):
    from tradelake.operators.elements import element_table
    from tradelake.operators.html_tables import extract_links, has_class

    doc = ('<a href="/top">top</a><div id="results">'
           '<div class="item"><a href="/r1">one</a><a href="/r1b">more</a></div>'
           '<div class="item"><span><a href="/r2"> two </a></span></div><a name="x">no href</a></div>'
           '<div id="foot"><a href="/f">foot</a></div>')
    el = element_table(pages(spark, doc), tags=("a", "div", "span"), text_tags=("a",))
    def urls(df):
        return [r.url for r in df.orderBy("link_no").collect()]

    assert urls(extract_links(el)) == ["/top", "/r1", "/r1b", "/r2", "/f"]
    box = (F.col("tag") == "div") & (F.col("attrs")["id"] == "results")
    assert urls(extract_links(el, container=box)) == ["/r1", "/r1b", "/r2"]
    item = (F.col("tag") == "div") & has_class(F.col("attrs"), "item")
    out = extract_links(el, block=item).orderBy("link_no").collect()
    assert [(r.url, r.text) for r in out] == [("/r1", "one"), ("/r2", "two")]


def test_image_file_names(spark):
    from tradelake.plans.rulings import image_file_name

    urls = ["https://img.test/a/b/fedcc75a.jpg", "https://img.test/dl.do?attchFileId=F00123&x=1", "https://img.test/p.png"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r.n for r in df.select(image_file_name(F.col("u")).alias("n")).collect()] == [
        "fedcc75a.jpg", "F00123.jpg", "p.png"]


def test_accents_in_tags_of_their_own_are_composed():
    from tradelake.functions.html_elements import page_elements

    def nodes(html):
        return page_elements(f"<p>{html}</p>", tags=("p",), text_tags=("p",))[0]["text_nodes"]

    assert nodes("e<b>&#x301;</b>") == ["é", ""]
    assert nodes("Đie<b>&#x302;</b><i>&#x300;</i>u") == ["Điề", "", "", "u"]
    assert nodes("<b>&#x301;</b>a") == ["́", "a"]
    assert nodes("plain <b>text</b>") == ["plain ", "text"]


def test_anchors_around_images_lose_their_attributes(spark):
    from tradelake.plans.nomenclature import fix_anchors

    cases = {
        '<a href="x" rel="r" title="t" title="u" class="c"><img alt="1" src="/clip/1"><img src="2" alt="2"></a> <a href="y">text</a>':
            '<a class="c"><img src="https://o.test/clip/1"><img src="2"></a> text',
        'before <A HREF="x"><b>bold</b></A > after <img alt="kept">': 'before <b>bold</b> after <img alt="kept">',
        "no anchors": "no anchors",
        '<a href="x">never closed': '<a href="x">never closed',
        "": "",
    }
    rows = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    found = {r.s: r.fixed for r in rows.select("s", fix_anchors("s", "https://o.test").alias("fixed")).collect()}
    assert found == cases | {None: None}


def test_more_elements_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(elements, "ELEMENTS_PER_TASK", 10)
    pages = spark.range(100).selectExpr("id AS page_id", "concat('<p>a</p><p>', id, '</p>') AS html")
    stored = elements.stored_once(elements.element_table(pages, text_tags=("p",)))
    assert stored.count() == 200 and stored.rdd.getNumPartitions() == 20
