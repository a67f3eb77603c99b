"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from barlytics.llm import search as module
from barlytics.llm.search import search
from barlytics.llm.tokens import CHUNK

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, k=20):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n, total = len(held), sum(size for _, _, size in held)
    df = Counter(t for _, c, _ in held for t in c)
    rows = set()
    for item, text in items:
        scored = []
        for i, c, size in held:
            m = 100 - 25 + (25 * size * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)}
    return rows


def test_ties_long_queries_and_long_texts(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vocabulary = [f"t{k}" for k in range(200)]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 60))) for _ in range(150)]
    texts += [texts[0]] * 40 + [None, "", "É é", "T1 T1-t2", "t5 " + "pad! " * (CHUNK // 2) + " t6", "x" * (CHUNK + 10) + " t7"]
    docs = list(enumerate(texts))
    items = [(1, " ".join(vocabulary[:150])), (2, "t1 t1 T2"), (3, None), (4, "é"), (5, "t5 t6 t7"), (6, texts[0]), (7, "unseen")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = [tuple(r) for r in search(frame, asked).select("item_id", "rank", "doc_id", "score").collect()]
    assert len(found) == len(set(found)) and set(found) == expected(docs, items)
    monkeypatch.setattr(module, "QUERY_TERMS", 40)
    assert {tuple(r) for r in search(frame, asked).select("item_id", "rank", "doc_id", "score").collect()} == set(found)
