"""Corpus operators against brute force, exact round trips and held-out accuracy.

The texts are made up for these tests.
"""

from __future__ import annotations

import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelscope.llm import cover_tree, fixity, html_text, language, packing, quotations, set_join, sharding, vector_search, word_bpe

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge marsh notch oasis plain quarry ridge shoal tarn".split()
#: Words too long for the token memory, white space of all kinds, signs that are no letters.
ODD = ["y" * 70 + " " + "z" * 90, "a\x85\u3000b \r\n\n c", "½ ²", None, "", " \n\t", "one", "A b", "\x1c x", "é ́ 漢字 🙂", "a  b\n\n c ", "<|endoftext|> x", "it's 's", "a #1\n\na #1\n b\na #1 \n", "<|>\n<|>\n<|>"]


@pytest.fixture(scope="module")
def docs(spark):
    """Near and exact copies, odd texts, one very long text; a column with a clashing name."""
    rng = np.random.default_rng(7)
    texts = list(ODD)
    for _ in range(60):
        words = list(rng.choice(WORDS, rng.integers(4, 120)))
        texts.append(" ".join(words))
        for _ in range(rng.integers(0, 4)):
            words[rng.integers(len(words))] = str(rng.choice(WORDS))
            texts.append(" ".join(words).capitalize())
    texts += [texts[20]] * 5 + [" ".join(rng.choice(WORDS, 30_000))]
    rows = [(i, t, None if i % 9 == 0 else "en", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string").repartition(5)


def _texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_linked_groups_equal_brute_force(docs, width, percent):
    sets = {}
    for doc, text in _texts(docs).items():
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.link_documents(docs, width, percent).collect()}
    assert got == {d: (len(s), group[d]) for d, s in sets.items()}


def test_sequences_rebuild_every_document(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {}
    for r in packing.pack(docs).collect():
        assert r.length == len(r.ids) == 1 << r.bucket <= 1024
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
    texts = _texts(docs)
    assert set(pieces) == set(texts)
    for doc, parts in pieces.items():
        ids = [i for _, p in sorted(parts) for i in p]
        assert ids == tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [0]


def test_word_table_encodes_like_the_library(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = _texts(docs)
    got = word_bpe.encode(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def test_language_accuracy_on_held_out_documents(spark, sf001):
    found = language.identified_documents(spark, sf001).filter("held_out")
    known = found.join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    by_language = language.compressors({"en": ["one"], "de": ["eins"]})
    assert {language.classify(t, by_language) for t in (None, "", "123 !", "½ ²", "Ⅻ")} == {("und", 0.0)}


@pytest.mark.parametrize("rows", [0, 1, 3, 8, 1003])
def test_shards_are_even_and_gapless(spark, rows):
    got = sharding.shuffle_into_shards(spark.range(rows).withColumnRenamed("id", "key"), "key", 8).collect()
    sizes = Counter(r.shard for r in got)
    assert sum(sizes.values()) == rows and max(sizes.values(), default=0) - min((sizes[s] for s in range(8)), default=0) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_best_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.integers(-9, 9, (150, 4)), np.repeat(rng.integers(-9, 9, (1, 4)), 60, 0)])
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_inner_products(data.filter("id % 7 = 0"), data, 5).collect()}
    for q in range(0, len(vectors), 7):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


@pytest.mark.parametrize("kind", ["spread", "grouped", "copies"])
def test_tree_search_equals_brute_force(kind):
    draw = np.random.default_rng(5)
    points = draw.integers(-300, 300, (3000, 12))
    if kind == "grouped":
        points = draw.integers(-5000, 5000, (6, 12))[draw.integers(0, 6, 3000)] + points // 30
    if kind == "copies":
        points[draw.random(3000) < 0.4] = 200
    ids = draw.permutation(3000)
    queries = ids % 9 == 0
    tree, data = cover_tree.CoverTree.build(ids[queries], points[queries]), cover_tree.CoverTree.build(ids, points)
    assert (len(data.start) > 1) == (kind != "spread")
    found, best = cover_tree.search(tree, data, 5)
    scores = tree.points @ points.T
    for i, query in enumerate(tree.ids):
        expected = [(-s, n) for s, n in sorted(zip(-scores[i], ids)) if n != query][:5]
        assert list(zip(best[i], found[i])) == expected


def test_fixity_audit_finds_each_damaged_record(spark):
    schema = "file long, offset long, record_id long, payload string"
    rows = [(f, o * 1000, f * 100 + o, f"record {o}") for f in range(3) for o in range(100)]
    copy = [(f, o, i, "damaged" if i == 205 else p) for f, o, i, p in rows if i != 17] + [(1, 5, 999, "new")]
    one, two = (spark.createDataFrame(x, schema) for x in (rows, copy))
    got = {(r.record_id, r.problem) for r in fixity.audit(one, two, range_bytes=4096, fan_out=4).collect()}
    assert got == {(205, "changed"), (17, "missing"), (999, "extra")}
    assert fixity.audit(one, one).count() == 0


def test_page_layout():
    page = """<title>no</title><h1>Head</h1>x<p>One <b>two</b><p>Four<br>five<ul><li>a<li>b<ol><li>c</ol></ul>
    <table><tr><th>Name<th>N<tr><td>long name<td>1</table><div style="display:none">no</div><p hidden>no<p>3 < 4 &amp; 5<!-- no"""
    assert html_text.page_text(page) == "Head\n\nx\n\nOne two\n\nFour\nfive\n\n- a\n- b\n  1. c\n\nName       N\nlong name  1\n\n3 < 4 & 5"
    assert html_text.page_text(None) == html_text.page_text("") == ""
    assert html_text.page_text("<b>" * 5000 + "deep") == "deep"


def test_end_tags_close_the_innermost_element():
    assert html_text.page_text('<div style="display:none"><div>x</div>secret</div>seen') == "seen"
    assert html_text.page_text("<ol><li>a<ol><li>b</li></ol></li><li>c</li></ol>") == "1. a\n   1. b\n2. c"
    assert html_text.page_text("<div><p>a</div>b") == "a\n\nb"


def test_time_of_a_page_grows_with_its_length():
    def seconds(n):
        page = "<b>" * n + "<i>y</i>" * n
        began = time.process_time()
        assert html_text.page_text(page) == "y" * n
        return time.process_time() - began

    seconds(1000)
    assert seconds(40_000) < 40 * max(seconds(4000), 0.01)


def test_repeated_pages_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (1, "<p>a"), (None, None)], "page_id long, html string")
    assert sorted((r.page_id or 0, r.text) for r in html_text.extract(pages).collect()) == [(0, ""), (1, "a"), (1, "a")]
    assert html_text.extract(pages.filter("false")).count() == 0


def test_quotes_link_replies(spark):
    first, second = "The harbour bridge opens at nine tomorrow.", "Then we should take the northern road instead."
    rows = [(1, first), (2, f"Ann wrote:\n> {first}\n\n{second}"), (3, f"> > {first}\n> {second}\nAgreed."), (4, "An unrelated note about gardening."), (5, None)]
    got = {r.message_id: (r.conversation_id, r.parent_id, r.text) for r in quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: (1, None, first), 2: (1, 1, second), 3: (1, 2, "Agreed."), 4: (4, None, rows[3][1]), 5: (5, None, "")}


def _linked(spark, rows):
    found = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string"))
    return {r.message_id: (r.conversation_id, r.parent_id) for r in found.collect()}


def test_replies_stay_in_their_copy_of_a_conversation(spark):
    """The messages are made up; all conversations open alike, and the passage spans several ranges."""
    opening = "Please translate the following text into French."
    rows = [r for i in range(0, 4000, 10) for r in ((i, opening), (i + 1, f"> {opening}\nWhich text?"))]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = _linked(spark, rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {i + k: (i, i if k else None) for i in range(0, 4000, 10) for k in (0, 1)}


def test_short_quotes_link_replies(spark):
    """The messages are made up. The longer of two quoted lines decides."""
    rows = [(1, "Tea?"), (2, "> Tea?\nYes."), (3, "> > Tea?\n> Yes.\n你好"), (4, "> 你好\n👍"), (5, "> 👍\nBye"), (6, "Yes."), (7, "Yes.\nWith milk"), (8, "Yes."), (9, "> Yes.\n> With milk\nFine")]
    assert _linked(spark, rows) == {1: (1, None), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (1, 4), 6: (6, None), 7: (7, None), 8: (8, None), 9: (7, 7)}


def test_copies_of_a_text_are_sampled_once(spark):
    texts = [f"text {i}" for i in range(6)]
    rows = spark.createDataFrame([(t, "en") for t in texts for _ in range(300)], "text string, lang string")
    assert sorted(language.sample_texts(rows)["en"]) == texts
