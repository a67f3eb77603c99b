"""Ranked lexical search: the best documents for each of many queries.

One pass over the texts keeps, per document, how often it holds each term of the
queries.  Documents are then grouped, query by query, by the mask of the terms they
hold.  A mask's highest possible score follows from its terms alone, so masks are taken
by that score, highest first, until none left could reach the best documents found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.common import stored
from barlytics.llm.tokens import Words, distinct_pairs, joined, pieces

#: Different terms of queries that are searched for in one pass; more queries take more passes.
QUERY_TERMS = 500_000
#: Documents scored at least before the stopping rule is tried again.
STEP = 64


def term_counts(texts: list[str | None], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, and text, term and count of every distinct one.

    A term is a run of ASCII letters and digits, capitals as small letters, and any
    non-ASCII characters; it is given as its hash, or as its place in ``known``, which
    leaves out all others.
    """
    size = np.zeros(len(texts), np.int64)
    found = []
    for owners, group in pieces(texts):
        words = Words(*joined(group))
        text, term = owners[words.text], words.hashes()
        size += np.bincount(text, minlength=len(texts))
        if known is not None:
            at = np.minimum(np.searchsorted(known, term), len(known) - 1)
            hit = known[at] == term
            text, term = text[hit], at[hit]
        found.append(distinct_pairs(text, term))
    if not found:
        return size, *distinct_pairs(np.zeros(0, np.int64), np.zeros(0, np.int64))
    return size, *distinct_pairs(*(np.concatenate(parts) for parts in zip(*found)))


def _query_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        _, text, term, count = term_counts(batch["text"].tolist())
        yield pd.DataFrame({"query": batch["query"].to_numpy()[text], "term": term.view(np.int64), "repeats": count})


class Query:
    """Terms of one query, their weights with repeats, and the best documents found so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, k: int):
        self.terms, self.weights, self.k = terms, weights, k
        self.best: list[tuple] = []

    def least(self) -> int:
        """The lowest score that can still enter; a tie may."""
        return -self.best[-1][0] if len(self.best) == self.k else 1

    def add(self, ids: np.ndarray, place: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least()
        docs, scores = docs[good], scores[good]
        top = np.lexsort((place[docs], -scores))[:self.k]
        new = [(-int(s), pd.isna(ids[d]), ids[d]) for d, s in zip(docs[top], scores[top])]
        self.best = sorted(self.best + new, key=lambda x: (x[0], x[1], 0 if x[1] else x[2]))[:self.k]


class Postings:
    """Documents of a batch by term, with what each occurrence adds per unit of weight."""

    def __init__(self, batch: pd.DataFrame, n_terms: int, total_docs: int, total_terms: int):
        counts = batch["terms"].map(len).to_numpy()
        doc = np.repeat(np.arange(len(batch)), counts)
        term, tf = np.concatenate(batch["terms"].tolist()).astype(np.int64), np.concatenate(batch["counts"].tolist()).astype(np.int64)
        length = 100 - 25 + (25 * batch["size"].to_numpy(np.int64) * total_docs) // total_terms
        impact = (1_000_000_000 * tf) // (1000 * tf + 12 * length[doc])
        order = np.argsort(term, kind="stable")
        self.doc, self.impact = doc[order], impact[order]
        self.begin = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.n_docs = len(batch)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.begin[term], self.begin[term + 1])
        return self.doc[at], self.impact[at]

    def masks(self, query: Query) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with a term of the query, ordered by mask; where each mask begins; its highest possible score."""
        bits = np.zeros((self.n_docs, -(-len(query.terms) // 64)), np.uint64)
        highest = np.zeros(len(query.terms), np.int64)
        for j, term in enumerate(query.terms):
            doc, impact = self.of(term)
            if len(doc):
                bits[doc, j // 64] |= np.uint64(1 << j % 64)
                highest[j] = impact.max() * query.weights[j]
        docs = np.flatnonzero(bits.any(axis=1))
        docs = docs[np.lexsort(bits[docs].T)]
        bits = bits[docs]
        first = np.flatnonzero(np.concatenate([[True], (bits[1:] != bits[:-1]).any(axis=1)])[:len(docs)])
        bound = np.zeros(len(first), np.int64)
        for j, value in enumerate(highest):
            bound += value * (bits[first, j // 64] >> np.uint64(j % 64) & np.uint64(1)).astype(np.int64)
        return docs, np.append(first, len(docs)), bound

    def scores(self, query: Query, docs: np.ndarray) -> np.ndarray:
        """Exact scores of ``docs``, which ascend."""
        total = np.zeros(len(docs), np.int64)
        for term, weight in zip(query.terms, query.weights):
            doc, impact = self.of(term)
            if len(doc):
                at = np.minimum(np.searchsorted(doc, docs), len(doc) - 1)
                total += np.where(doc[at] == docs, impact[at], 0) * weight
        return total


def rank_batch(batch: pd.DataFrame, queries: list[Query], n_terms: int, total_docs: int, total_terms: int) -> None:
    """Bring the best documents of every query up to date with those of ``batch``."""
    held = Postings(batch, n_terms, total_docs, total_terms)
    ids = batch["id"].to_numpy(object)
    place = batch["id"].rank(method="first", na_option="bottom").to_numpy()
    for query in queries:
        docs, begin, bound = held.masks(query)
        order = np.argsort(-bound, kind="stable")
        sizes = np.cumsum(np.diff(begin)[order])
        at = 0
        while at < len(order) and bound[order[at]] >= query.least():
            done = sizes[at - 1] if at else 0
            to = int(np.searchsorted(sizes, done + STEP)) + 1
            chosen = np.sort(np.concatenate([docs[begin[m]:begin[m + 1]] for m in order[at:to]]))
            query.add(ids, place, chosen, held.scores(query, chosen))
            at = to


def _search(docs: DataFrame, asked: pd.DataFrame, k: int) -> DataFrame:
    """Best documents for the queries whose terms are ``asked`` (query, term, repeats)."""
    known = np.unique(asked["term"].to_numpy(np.int64).view(np.uint64))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size, text, term, times = term_counts(batch["text"].tolist(), known)
            cut = np.searchsorted(text, np.arange(1, len(batch)))
            rows = pd.DataFrame({"id": batch["id"], "size": size, "terms": np.split(term.astype(np.int32), cut),
                                 "counts": np.split(times.astype(np.int32), cut)})
            yield rows[rows["size"] > 0]

    id_type = docs.schema["id"].dataType.simpleString()
    counted = stored(docs.mapInPandas(count, f"id {id_type}, size long, terms array<int>, counts array<int>"), "term-counts")
    totals = counted.agg(F.count("*").alias("docs"), F.sum("size").alias("terms")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toPandas()
    frequency = np.zeros(len(known), np.int64)
    frequency[holding["term"].to_numpy(np.int64)] = holding["n"]
    weights = np.array([math.floor(1000 * math.log((2 * totals.docs + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
    places = np.searchsorted(known, asked["term"].to_numpy(np.int64).view(np.uint64))
    parts = {q: (places[at], weights[places[at]] * asked["repeats"].to_numpy(np.int64)[at]) for q, at in asked.groupby("query").indices.items()}

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = {q: Query(*part, k) for q, part in parts.items()}
        for batch in batches:
            if len(batch):
                rank_batch(batch, list(queries.values()), len(known), totals.docs, totals.terms)
        rows = [(q, doc, -score) for q, query in queries.items() for score, _, doc in query.best]
        yield pd.DataFrame(rows, columns=["query", "id", "score"])

    return counted.mapInPandas(rank, f"query long, id {id_type}, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: ``query_col``, rank (from 1), ``id_col`` and score.

    A score adds up the terms that document and query share, repeats in the query
    included: the rarer the term and the more of the document it makes up, the more it
    adds.  Equal scores are ranked by id, null ids last.  Scores are above 0, so null,
    empty and unrelated texts have no rows.  Equal rows of ``queries`` count once;
    different texts that share an id are ranked each on its own.  Repeated documents are
    ranked each.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = queries.select(F.col(query_col).alias("_name"), F.col(query_text).alias("text")).distinct()
    named = stored(named.withColumn("query", F.monotonically_increasing_id()), "queries")
    terms = stored(named.select("query", "text").mapInPandas(_query_terms, "query long, term long, repeats long"), "query-terms")
    passes = max(1, -(-terms.count() // QUERY_TERMS))
    found = None
    for turn in range(passes):
        asked = terms.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == turn).toPandas()
        if len(asked):
            best = _search(texts, asked, k)
            found = best if found is None else found.union(best)
    if found is None:
        found = texts.sparkSession.createDataFrame([], f"query long, id {texts.schema['id'].dataType.simpleString()}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(named.select("query", "_name"), "query").select(
        F.col("_name").alias(query_col), "rank", F.col("id").alias(id_col), "score")
