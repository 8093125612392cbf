"""Importance resampling against a plain version over small texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from labelscope.llm import importance

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty".split()
ODD = [None, "", "...", "One-word", "é漢 A1_b", "x" * 50, " tail "]


def _features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _expected(docs, target):
    s, t = (Counter(b for text in texts for b in _features(text)[1]) for texts in ([d[1] for d in docs], target))
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    out = []
    for doc, text in docs:
        words, found = _features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        out.append((doc, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[: len(able) * 25 // 100])}
    return {r[0]: (*r[1:], rank.get(r[0])) for r in out}


def test_draw_equals_a_plain_version(spark):
    rng = np.random.default_rng(2)
    texts = ODD + [" ".join(rng.choice(WORDS, rng.integers(1, 60))).title() for _ in range(150)] + [" ".join(rng.choice(WORDS, 250_000))]
    docs = list(enumerate(texts + texts[20:25] * 3))
    target = ["Amber basin, amber basin!", "cedar", None]
    rows = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(4)
    got = importance.resample(rows, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in got} == _expected(docs, target)


def test_empty_tables_missing_and_repeated_ids(spark):
    text = " ".join(WORDS * 3)
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    none = rows.filter("false")
    assert importance.resample(none, rows).count() == 0
    got = importance.resample(rows, none, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4]


def test_runs_continue_between_pieces_of_a_long_text(monkeypatch):
    text = b"one two  three four five six seven"
    whole = [Counter(), Counter()]
    for counters, size in ((whole[0], 1 << 20), (whole[1], 4)):
        monkeypatch.setattr(importance, "PIECE_BYTES", size)
        for length, hashes in importance.feature_hashes(text, 3):
            counters.update((length, h) for h in hashes)
    assert whole[0] == whole[1] and whole[0].total() == 7 + 6 + 5
    assert whole[0][3, zlib.crc32(b"three four five")] == 1
