"""Languages of documents as mixtures, found by expectation-maximisation.

Byte trigrams of the labelled texts give each language a likelihood for every piece of
a text.  For each document the shares of the languages are then estimated, and the
set of languages is the one with the greatest likelihood after a penalty per language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.tokens import chunks, joined, mix

BUCKETS = 1 << 16
#: Trigrams of one piece of text, which is taken to be in one language.
PIECE = 64
ROUNDS = 12
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each trigram with a letter, and the text that it belongs to.

    Everything but letters counts as a blank.
    """
    data, begins = joined(texts)
    letter = _LETTER[data]
    codes = np.where(letter, data, 32).astype(np.uint64)
    codes = np.concatenate([[np.uint64(32)], codes, [np.uint64(32)]])
    packed = (codes[:-2] << np.uint64(16)) | (codes[1:-1] << np.uint64(8)) | codes[2:]
    at = np.flatnonzero(letter)
    return (mix(packed[at]) % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(begins, at, "right") - 1


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigrams of each language in one task, as one row per language and bucket."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for _, texts in chunks(rows["text"].tolist()):
                total += np.bincount(trigrams(texts)[0], minlength=BUCKETS)
    for lang, total in totals.items():
        at = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": at, "n": total[at]})


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the logarithm of each one's trigram shares, from all labelled rows.

    The model has ``BUCKETS`` numbers per language whatever the size of the table.
    Rows without text or language teach nothing.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    counts = (rows.mapInPandas(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    model = np.full((len(langs), BUCKETS), 0.5)
    model[np.searchsorted(langs, counts["lang"].to_numpy(str)) if langs else [], counts["bucket"].to_numpy(np.int64)] += counts["n"].to_numpy(float)
    return langs, np.log(model / model.sum(axis=1, keepdims=True)).astype(np.float32)


def mixture(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages per text, and the text's log-likelihood.

    ``likelihood`` has a row of logarithms for each piece; ``first`` is each text's first piece.
    """
    sizes = np.diff(np.append(first, len(likelihood)))
    text = np.repeat(np.arange(len(first)), sizes)
    inside = np.where(allowed[text], likelihood, -np.inf)
    top = inside.max(axis=1, keepdims=True)
    weight = np.exp(inside - top)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = weight * share[text]
        share = np.add.reduceat(joint / joint.sum(axis=1, keepdims=True), first) / sizes[:, None]
        share = np.maximum(share, 1e-9) * allowed
        share /= share.sum(axis=1, keepdims=True)
    return share, np.add.reduceat(np.log((weight * share[text]).sum(axis=1)) + top[:, 0], first)


def shares(texts: list[str | None], model: np.ndarray) -> np.ndarray:
    """Share of every language in each text; zeros for a text without letters."""
    result = np.zeros((len(texts), len(model)))
    for offset, group in chunks(texts):
        bucket, text = trigrams(group)
        if not len(bucket):
            continue
        begin = np.flatnonzero(np.diff(text, prepend=-1))
        rank = np.arange(len(text)) - np.repeat(begin, np.diff(np.append(begin, len(text))))
        pieces = np.flatnonzero(rank % PIECE == 0)
        likelihood = np.stack([np.add.reduceat(row[bucket], pieces) for row in model], axis=1).astype(float)
        first = np.flatnonzero(np.diff(text[pieces], prepend=-1))
        whole, _ = mixture(likelihood, first, np.ones((len(first), len(model)), bool))
        order = np.argsort(np.argsort(-whole, axis=1, kind="stable"), axis=1)
        # A language costs as much as its share takes to state, and some pieces' worth of chance.
        penalty = 4 + 0.5 * np.log(np.diff(np.append(first, len(likelihood))) + 1)
        best, chosen = np.full(len(first), -np.inf), np.zeros_like(whole)
        for n in range(1, len(model) + 1):
            share, total = mixture(likelihood, first, order < n)
            total = total - n * penalty
            chosen[total > best] = share[total > best]
            best = np.maximum(best, total)
        result[offset + text[begin]] = chosen
    return result


def detect_languages(docs: DataFrame, langs: list[str], model: np.ndarray, text_col: str = "text",
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, lang_pred, score (that language's share) and langs (all found, greatest first).

    Null texts and texts without a letter have the language ``UNKNOWN`` and score 0, and
    so has every text if nothing was learned.  Repeated rows are judged each.
    """

    @F.pandas_udf("lang_pred string, score double, langs array<string>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            share = shares(batch.tolist(), model) if langs else np.zeros((len(batch), 1))
            known = share.max(axis=1) > 0
            order = np.argsort(-share, axis=1, kind="stable")
            names = np.array(langs or [UNKNOWN], object)
            yield pd.DataFrame({
                "lang_pred": np.where(known, names[order[:, 0]], UNKNOWN), "score": np.where(known, share.max(axis=1), 0.0),
                "langs": [[names[k] for k in o if s[k] > 0.01] for o, s in zip(order, share)]})

    # Texts without a letter are passed as null, which has no language.
    text = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    return docs.select(*keep, judge(text).alias("_found")).select(*keep, "_found.*")
