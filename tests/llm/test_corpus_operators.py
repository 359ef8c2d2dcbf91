"""Corpus operators against brute force, round trips and held-out accuracy on small made-up rows.

The rows include null and empty texts, repeated texts, very long texts, and columns whose names clash with the
operators' own.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradelake.llm import (
    common, decontamination, exact_dedup, language_id, line_dedup, mixing, near_duplicates, page_text, sharding, token_files, toxicity,
)
from tradelake.session import scratch_dir

DRAW = random.Random(3)
WORDS = ["".join(DRAW.choices("abcdefghijklmnoprstuvwz", k=DRAW.randint(2, 8))) for _ in range(3000)]
SCHEMA = "doc_id long, text string, lang string, source string, n_words int, size string, items string, path string"


def prose(n):
    return " ".join(DRAW.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    base = [prose(DRAW.randint(30, 120)) for _ in range(40)]
    changed = [re.sub(r"^\w+", "other", t) for t in base[:10]]
    return [None, "", " \n\t", "Straße ÉCOLE", *base, *changed, base[0].upper(), base[0], base[1], prose(20_000), "a" * 50_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, None, [None, "b", "a"][i % 3], 1, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_every_character_belongs_to_a_word_or_stands_between_words(spark):
    codes = [*range(0x300), 0x2028, 0x3000, 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x1F600, 0x10FFFF]
    texts = [f"x{chr(code)}Y" for code in codes] + ["", " ", None]
    table = spark.createDataFrame([*enumerate(texts)], "id int, text string")
    found = {r.id: (r.words, r.n) for r in table.select("id", common.words(F.col("text")).alias("words"), common.count_words(F.col("text")).alias("n")).collect()}
    assert found == {i: (words(text), len(words(text))) for i, text in enumerate(texts)}
    # Ranges would be compared one by one for each character of a text.
    assert "-" not in common.WORD


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.char_length(text).cast("string")])
def test_exact_groups_even_if_digests_collide(spark, docs, texts, tmp_path, digest):
    docs.write.parquet(f"{tmp_path}/docs.parquet")
    found = exact_dedup.exact_groups(spark, f"{tmp_path}/docs.parquet", scratch_dir(spark, "t"), digest)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(ascii_lower(text), []).append(i * 3)
    want = {i: (max(ids), len(ids)) for ids in groups.values() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found.collect()} == want


def test_exact_state_outlives_a_run(spark, tmp_path):
    path, work = f"{tmp_path}/docs.parquet", scratch_dir(spark, "t")
    for i in (1, 2):
        spark.createDataFrame([(i, "Same"), (i + 10, f"own {i}")], "doc_id long, text string").write.mode("append").parquet(path)
        found = {r.digest: (r.group_size, r.keep.doc_id) for r in exact_dedup.update_groups(spark, path, work, lambda t: t).collect()}
    assert found == {"same": (2, 2), "own 1": (1, 11), "own 2": (1, 12)}


def test_contamination_matches_brute_force(spark, docs, texts, empty):
    items = [(1, " ".join(texts[5].split()[:20])), (2, "Straße école"), (2, None), (3, " ".join(texts[-2].split()[500:540])), (4, "!")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.measure_contamination(docs, bench).collect()}
    windows = {}
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(i))
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        assert got[i * 3] == (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    assert decontamination.measure_contamination(docs, bench.limit(0)).where("contaminated").isEmpty()
    assert decontamination.remove_contaminated(empty, bench).columns == docs.columns


def test_mix_reaches_its_targets(spark, docs, empty):
    rows = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert {r.doc_id: r.finish for r in rows} == {r.doc_id: r.finish for r in again}
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        taken = sum(r["size"] * len(r.finish) for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own) and max(len(r.finish) for r in own) <= 3
    assert Counter(r.doc_id for r in mixing.mixed_documents(docs).collect()) == Counter({r.doc_id: len(r.finish) for r in rows if r.finish})
    assert mixing.mix_sources(empty).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 490)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30, "b": 970 * 2 / 3, None: 970 / 3})


def test_shards_are_even_and_rebalancing_moves_little(spark, empty):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"))
    got = sharding.shard_documents(rows, 6, scratch_dir(spark, "map"), slots=256).collect()
    load = Counter()
    for r in got:
        load[r.shard] += r["size"]
    assert max(load.values()) < 1.02 * min(load.values())
    for shard in range(6):
        assert sorted(r.place for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    sizes = spark.range(256).select(F.col("id").cast("int").alias("slot"), F.lit(100).cast("long").alias("bytes"))
    first = sharding.slot_map(sizes, 6)
    after = {r.slot: r.shard for r in sharding.slot_map(sizes, 7, first).collect()}
    moved = [r.slot for r in first.collect() if after[r.slot] != r.shard]
    assert set(Counter(after.values()).values()) <= {36, 37} and len(moved) <= 256 / 7 + 6
    assert sharding.shard_documents(empty, 6, scratch_dir(spark, "map")).count() == 0


def test_repeated_lines(spark, empty):
    line = "one two three four five six seven eight nine ten"
    rows = [
        (1, f"{line}\n\nshort"), (2, f"Short\n{line.replace('five', '5')}\n{line} more words"), (3, f"{line} eleven\n{line}"), (4, None), (5, ""),
        (6, line.replace("two", "2").replace("nine", "9")),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.repeats) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {1: (2, []), 2: (3, [0, 1]), 3: (2, [0, 1]), 4: (0, []), 5: (0, []), 6: (1, [])}
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept[1] == rows[0][1] and kept[2] == f"{line} more words" and kept[3] == "" and kept[4] is None
    assert line_dedup.repeated_lines(empty).count() == 0


def test_near_duplicates_find_all_links_also_in_large_groups(spark, docs, texts, empty):
    base = prose(300).split()
    group = []
    for i in range(80):
        group.append(" ".join([*base[: i * 3], f"new{i}", *base[i * 3 + 1 :]]))
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(group)], "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs.select("doc_id", "text").unionByName(more)).collect()}
    every = {i * 3: t for i, t in enumerate(texts)} | {1000 + i: t for i, t in enumerate(group)}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in every.items() if (w := words((t or "").lower()))}
    for i in sets:
        for j in sets:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                assert got[i].class_id == got[j].class_id and got[i].n_links and got[j].n_links
    assert len({got[i].class_id for i in range(1000, 1080)}) == 1 and got[0].class_id == 0 and got[0].n_links == 0
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_near_duplicates_at_the_edge_of_a_large_group(spark):
    def changed(words, n):
        places = set(DRAW.sample(range(len(words)), n))
        return [f"new{DRAW.randrange(10**9)}" if i in places else w for i, w in enumerate(words)]

    # 600 made-up texts that are about 0.83 similar, and copies of 60 of them that are about 0.72 similar to the others
    base = prose(400).split()
    group = [changed(base, 4) for _ in range(600)]
    every = group + [changed(text, 6) for text in group[:60]]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in every]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(every)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    links = [(i, j) for j in range(600, 660) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert len(links) >= 50 and [x for x in links if got[x[0]] != got[x[1]]] == []


@pytest.mark.parametrize("top", [0, 1, 40_000, 2**32 - 1])
def test_packed_blocks_round_trip(top):
    draw = np.random.default_rng(top)
    ids = draw.integers(0, top + 1, 5000).astype(np.uint32)
    ids[::97] = top
    for n in (0, 1, 1024, 5000):
        starts, blocks = token_files.pack(ids[:n])
        assert (token_files.unpack(starts, blocks, n) == ids[:n]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, texts):
    from tokenizers import Tokenizer

    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["a b <|endoftext|> İx é it's 12.5", "x\x0by\x85z"]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(-1, odd[0]), (999, odd[1])], "doc_id long, text string"))
    path = scratch_dir(spark, "tokens")
    token_files.write_tokens(rows, path, name, end_id=2)
    got, start, plain = {r.doc_id: r for r in token_files.read_token_index(spark, path).collect()}, 0, Tokenizer.from_file(name)
    for i, text in [(-1, odd[0]), *((i * 3, t) for i, t in enumerate(texts)), (999, odd[1])]:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        want = token_files.crc32(np.array(ids, "<u4").tobytes())
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), want)
        start += len(ids)


def test_word_table_holds_one_entry_for_a_word_in_any_case_and_before_any_mark():
    from tokenizers import Tokenizer

    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, plain = token_files.WordEncoder(name), Tokenizer.from_file(name)
    texts = ["The house, THE HOUSE... the 'house'", "", "House<|endoftext|> house<| J\u030c, don't ISN'T"]
    ids, lengths = encoder.encode(pa.array(texts))
    want = [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (sum(want, []), [len(x) for x in want])
    assert {word for word in encoder.known if word.lower().strip(",.") == "house"} == {"house"}


def test_field_follows_a_switch_and_matches_enumeration():
    lexicon = {"en": "the house was very old and cold".split(), "de": "das haus war sehr alt und kalt".split()}
    texts = [" ".join(DRAW.choices(lexicon[lang], k=30)) for lang in ("en", "de") * 20]
    field = language_id.train_field(texts, ["en", "de"] * 20, sequences=300)
    seen = language_id.Words(pa.array(["the house was old das haus war kalt", ""]))
    scores = language_id._scores(language_id._features(seen), field.weights, len(seen.starts))[seen.order]
    got = language_id.marginals(scores, seen.counts, field.steps)
    assert [field.languages[i] for i in got.argmax(axis=1)] == ["en"] * 4 + ["de"] * 4
    total, want = 0.0, np.zeros_like(got, dtype=float)
    for path in np.ndindex(*[2] * 8):
        weight = np.exp(sum(scores[t, y] for t, y in enumerate(path)) + sum(field.steps[a, b] for a, b in zip(path, path[1:])))
        total += weight
        want[range(8), path] += weight
    assert np.allclose(got, want / total, atol=1e-4)


def test_languages_of_odd_texts(spark, docs, empty):
    field = language_id.train_field(["the old house"] * 5 + ["das alte haus"] * 5, ["en"] * 5 + ["de"] * 5, sequences=50)
    got = {r.doc_id: r.language for r in language_id.identify_languages(docs, field).collect()}
    assert len(got) == docs.count() and [got[0], got[3], got[6]] == ["und"] * 3 and got[9] != "und"
    assert language_id.keep_identified(docs, field, 0).columns == docs.columns
    assert language_id.fit_languages(empty).languages == []


def test_network_gradient_and_accuracy():
    network, draw = toxicity.Network.new(), np.random.default_rng(1)
    x, lengths, labels = draw.normal(size=(5, 4, toxicity.INPUTS)), np.array([5, 3, 1, 4]), np.array([1, 0, 1, 0])
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}

    def loss():
        p = toxicity._sigmoid(network.score(x, lengths))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in network.gradient(x, lengths, labels).items():
        value = network.weights[name].reshape(-1)
        before, value[0] = value[0], value[0] + 1e-3
        high, value[0] = loss(), before - 1e-3
        low, value[0] = loss(), before
        assert slope.reshape(-1)[0] == pytest.approx((high - low) / 2e-3, abs=1e-3)

    # made-up insult stems with endings that training hasn't seen
    def text(bad, ends):
        return " ".join([prose(60), *([DRAW.choice(["grobbl", "snorzz"]) + DRAW.choice(ends)] * bad), prose(60)])

    model = toxicity.train([text(i % 2, ["ig", "um", "er"]) for i in range(400)], [i % 2 for i in range(400)], rounds=3)
    scores = model.scores(pa.array([text(i % 2, ["os", "el"]) for i in range(100)] + [""]))
    assert np.mean((scores[:-1] >= 0.3) == np.arange(100) % 2) > 0.95 and scores[-1] == 0


def test_main_text_of_pages(spark):
    def page(i, body):
        return i, f"http://h.example.test/{i}", f"<html><head><title>t</title></head><body><div>Our site</div><nav>m{i}</nav>{body}<footer>f</footer></body></html>"

    rows = [page(i, f"<div><p>Text &amp; more {i}<p>a<b>b{i}</b>  c<br>d<p>Call <i>us</i></div>") for i in range(8)]
    rows += [page(8, "<article><h1>T</h1><div class='ad'>buy</div><p>x</article><div>side</div>"), (9, None, None), (10, "", "<b>" * 5000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.page_texts(pages).collect()}
    assert got == {i: f"Text & more {i} ab{i} c d" for i in range(8)} | {8: "T x", 9: "", 10: "deep"}


@pytest.mark.parametrize("page", [
    "<body class='sidebar'><p>text</body>", "<body class='nav-open'><p>text</body>", "<article class='post comments'>text</article>",
    "<div class='sidebar'><article>text</article></div>", "<h2 id='search'>text</h2>", "<p id='search-methods'>text</p><p class='wide search'>find</p>",
])
def test_names_of_content_do_not_drop_it(page):
    assert page_text.main_text(page_text.parse(page), set()) == "text"


def test_fixed_text_inside_articles_is_dropped(spark):
    rows = [(i, f"http://a.test/{i}", f"<article><p>Get our letter</p><p>story {i}</p></article>") for i in range(6)]
    rows += [(i, f"http://copies.test/{i}", "<article><p>one story</p></article>") for i in range(6, 12)]
    got = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"story {i}" if i < 6 else "one story" for i in range(12)}


def test_empty_and_stub_pages_do_not_hide_the_template(spark):
    rows = [(i, f"http://a.test/{i}", f"<div>Our site</div><p>story {i}</p>") for i in range(6)]
    rows += [(6, "http://a.test/6", None), (7, "http://a.test/7", " "), (8, "http://a.test/8", "<b>gone</b>"), (9, "http://void.test", None)]
    got = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"story {i}" for i in range(6)} | {6: "", 7: "", 8: "gone", 9: ""}


def test_texts_of_several_known_languages_are_kept(spark):
    # made-up texts: one in three languages, and one without any
    lexicon = {"en": "the house was very old and cold", "de": "das haus ist sehr alt und kalt", "fr": "cette maison est vieille et froide"}
    texts = [" ".join(DRAW.choices(lexicon[lang].split(), k=30)) for lang in list(lexicon) * 20]
    field = language_id.train_field(texts, list(lexicon) * 20, sequences=300)
    docs = spark.createDataFrame([(1, " ".join(lexicon.values())), (2, "12 34")], "doc_id long, text string")
    assert language_id.identify_languages(docs, field).where("doc_id = 1 and score < 0.5").count() == 1
    assert [r.doc_id for r in language_id.keep_identified(docs, field).collect()] == [1]


def test_text_after_a_self_closing_svg_is_kept():
    page = "<p>one <svg class='a/b' /> two <svg><path d='M0'/>title</svg> three</p>"
    assert page_text.main_text(page_text.parse(page), set()) == "one two three"


def test_near_duplicates_count_every_link_of_a_large_group(spark, monkeypatch):
    # 90 made-up texts, about half of whose pairs are near duplicates, in several tiles and nodes
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 25)
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 30)
    base = prose(200).split()
    every = []
    for i in range(90):
        places = set(DRAW.sample(range(200), i % 8))
        every.append([f"new{i}x{k}" if k in places else w for k, w in enumerate(base)])
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in every]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(every)], "doc_id long, text string")
    got = {r.doc_id: r.n_links for r in near_duplicates.near_duplicate_classes(docs).collect()}
    same = [Counter(map(tuple, every))[tuple(w)] - 1 for w in every]
    texts = {tuple(w): own for w, own in zip(every, sets)}
    near = [sum(len(own & other) >= 0.8 * len(own | other) for w2, other in texts.items() if w2 != tuple(w)) for w, own in zip(every, sets)]
    assert got == {i: same[i] + near[i] for i in range(90)} and max(near) > 40
