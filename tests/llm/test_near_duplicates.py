"""Near-duplicate classes against comparing every pair, and unbiased signatures."""

from __future__ import annotations

from collections import Counter

import numpy as np

from barlytics.llm.near_duplicates import may_link, near_duplicate_classes, shingles, signatures, similarities, sketches


def overlap(a, b):
    def bag(text):
        w = "".join(c.lower() if c.isascii() else c for c in text)
        w = "".join(c if c.isalnum() or not c.isascii() else " " for c in w).split(" ")
        w = [x for x in w if x]
        return Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))) if w else Counter()

    x, y = bag(a), bag(b)
    return sum((x & y).values()) / max(sum((x | y).values()), 1)


def words(rng, n):
    return [f"w{k}" for k in rng.integers(0, 400, n)]


def test_signatures_agree_as_often_as_texts_overlap():
    rng = np.random.default_rng(5)
    errors = []
    for n in (3, 20, 60, 300):
        for _ in range(25):
            a = words(rng, n) + ["same"] * int(rng.integers(0, 40))
            b = a[: int(len(a) * 0.8)] + words(rng, n // 5) + ["same"] * 9
            pair = [" ".join(a), " ".join(b)]
            times = signatures(*shingles([t.encode() for t in pair]), 2)
            exact = overlap(*pair)
            assert np.isclose(similarities(pair[:1], pair[1:])[0], exact)
            errors.append((times[0] == times[1]).mean() - exact)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.06


def test_sketches_keep_every_link_and_tell_others_apart():
    rng = np.random.default_rng(7)
    links = others = kept = 0
    for n in (1, 12, 60, 300, 3000):
        for _ in range(60):
            a = words(rng, n) + ["same"] * int(rng.integers(0, 20))
            b = list(a)
            for at in rng.integers(0, len(b), rng.integers(0, max(len(b) // 8, 2))):
                b[at] = "edit"
            pair = [" ".join(a), " ".join(b)]
            left, right = sketches(*shingles([t.encode() for t in pair]), 2)
            near, exact = may_link(left[None], right[None])[0, 0], overlap(*pair)
            links += exact >= 0.8
            assert near or exact < 0.8
            others += exact < 0.6
            kept += near and exact < 0.6
    assert links > 50 and others > 50 and kept < others / 10


def test_classes(spark):
    rng = np.random.default_rng(6)
    texts = []
    for _ in range(30):
        base = words(rng, 100)
        for k in range(int(rng.integers(1, 12))):
            copy = list(base)
            for at in rng.choice(100, k % 3, replace=False):
                copy[at] = "edit"
            texts.append(" ".join(copy))
    texts += ["", None, "short one", "short one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if (a or "") == (b or "") or overlap(a or "", b or "") >= 0.8:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == {i: find(i) for i in range(len(texts))}


def test_large_group_of_varied_copies(spark):
    """Many copies lie near the limit, some of them similar only to other copies."""
    rng = np.random.default_rng(9)
    base = words(rng, 120)
    copies = [base]
    for k in range(500):
        copy = list(base if k % 5 else copies[int(rng.integers(0, len(copies)))])
        for at in rng.choice(120, int(rng.integers(1, 6)), replace=False):
            copy[at] = f"edit{k}"
        copies.append(copy)
    texts = [" ".join(c) for c in copies]
    bags = [Counter(tuple(c[i:i + 5]) for i in range(116)) for c in copies]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if find(i) != find(j) and sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values()):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    expected = [find(i) for i in range(len(texts))]
    assert len(set(expected)) > 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert sum(found[i] == expected[i] for i in range(len(texts))) >= 0.99 * len(texts)
