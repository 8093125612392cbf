"""Fingerprints and prefix hashes against plain string comparison. The texts are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from labelscope.llm import fingerprints
from labelscope.llm.prefix_hashes import Fingerprint, PrefixHashes

SCHEMA = "doc_id long, text string, next_text string"


def _likeness(one, two):
    return PrefixHashes(one).fingerprint.likeness(PrefixHashes(two).fingerprint)


def test_spans_and_extensions_equal_string_comparison():
    draw = random.Random(3)
    for _ in range(60):
        one, two = ("".join(draw.choice("ab🙂") for _ in range(draw.randrange(1, 60))) for _ in range(2))
        a, b = PrefixHashes(one), PrefixHashes(two)
        i, j = draw.randrange(len(one)), draw.randrange(len(two))
        same = next((k for k, (x, y) in enumerate(zip(one[i:], two[j:])) if x != y), min(len(one) - i, len(two) - j))
        assert a.agree_from(i, b, j) == same
        for n in range(min(len(one) - i, len(two) - j) + 1):
            assert (a.spans(i, n) == b.spans(j, n)) == (one[i : i + n] == two[j : j + n])


def test_likeness_is_the_common_beginning_and_end():
    text = "".join(random.Random(1).choices("abcdefgh ", k=4000))
    assert _likeness(text, text) == _likeness("", "") == 1 and _likeness(text, "") == 0
    assert _likeness("abcde", "abXde") == 0.8 and _likeness("aaaa", "aa") == 0.5
    assert 0.9 < _likeness(text, text[:2000] + "new words" + text[2000:]) < 1
    assert _likeness(text, "".join(random.Random(2).choices("abcdefgh ", k=3000))) == 0
    for size in (0, 1, 31, 32, 33, 4000):
        found = PrefixHashes(text[:size]).fingerprint
        assert Fingerprint.parse(str(found)) == found and len(str(found)) < 540


@pytest.mark.parametrize("parts", [1, 7])
def test_each_document_meets_the_next(spark, parts):
    """Repeated and missing ids, a missing text, a very long one; the last document meets the first."""
    texts = [(None, "no id"), (3, "b"), (3, "a"), (5, None), (8, "long " * 100_000)] + [(i, f"text {i}") for i in range(10, 300)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, guest string").repartition(parts)
    got = fingerprints.with_following_text(rows).collect()
    ordered = [texts[0], texts[2], texts[1], *texts[3:]]
    expected = [(i, t, ordered[(k + 1) % len(ordered)][1]) for k, (i, t) in enumerate(ordered)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert fingerprints.with_following_text(rows.filter("false")).count() == 0
    assert [tuple(r) for r in fingerprints.with_following_text(rows.filter("doc_id = 10")).collect()] == [(10, "text 10", "text 10")]


def test_clashing_names_and_other_columns(spark):
    rows = spark.createDataFrame([(1, "same", "same"), (2, None, "")], "near string, text string, other string")
    got = fingerprints.fingerprint(rows, "text", ["other"]).orderBy("near").collect()
    assert [(r.near, r.near_other, r.shared_other) for r in got] == [("1", 1.0, 4), ("2", 1.0, 0)]
    with pytest.raises(ValueError, match="near_other"):
        fingerprints.fingerprint(rows.withColumnRenamed("near", "near_other"), "text", ["other"])


def test_edited_documents(spark, odd):
    texts = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").orderBy("doc_id").collect()]
    got = {r.doc_id: r for r in fingerprints.fingerprinted_documents(spark, odd).collect()}
    assert len(got) == len(texts)
    whole = {}
    for k, (doc, text) in enumerate(texts):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + texts[(k + 1) % len(texts)][1][:cut]
        row = got[doc]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited >= 0.65 and row.shared_edited >= len(text) - cut
        assert whole.setdefault(row.fingerprint, text) == text
    assert len(whole) == len({t for _, t in texts})
