"""Secret spans against Python's regular expressions, and ownership over the corpus."""

from __future__ import annotations

import re

from barlytics.llm.secrets import BASE_PATTERNS, MASK, find_secrets, mask_secrets

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def expected(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(list(BASE_PATTERNS)[k], a, b) for a, k, b in sorted(found)]


def check(docs):
    rows = find_secrets(docs, keep=("doc_id", "text")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind in BASE_PATTERNS] == expected(r.text), r.doc_id


def test_copied_examples_are_not_live(spark):
    # Made-up credentials.
    shared, own = "password=copied0example", "password=mine0and0only"
    docs = spark.createDataFrame([(i, shared, f"s{i}") for i in range(5)] + [(9, own, "s1"), (10, own, "s1")],
                                 "doc_id long, text string, source string")
    live = {r.doc_id: [s.live for s in r.spans] for r in find_secrets(docs).collect()}
    assert live == {i: [False] for i in range(5)} | {9: [True], 10: [True]}
    text = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert text[9] == f"password={MASK}" and text[0] == shared and len(text) == 7
