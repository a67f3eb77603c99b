"""Quality scores by a regularised quadratic discriminant over document statistics.

Each class is a normal distribution of the statistics of its texts.  Its covariance is
shrunk towards the spread that all classes share and towards a diagonal, so that it stays
invertible when a class has few texts.  A text's score follows from the difference of its
log-densities, which need one product with the kept inverse Cholesky factor of each class.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.tokens import Words, distinct_pairs, joined, pieces

#: Kinds of bytes whose shares are statistics: capitals, small letters, digits, letters beyond ASCII, blanks, marks of sentences, other signs.
KINDS = 7
KIND = np.full(256, 6, np.int64)
KIND[65:91], KIND[97:123], KIND[48:58], KIND[128:], KIND[[9, 10, 11, 12, 13, 32]] = 0, 1, 2, 3, 4
KIND[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 5
STATISTICS = KINDS + 7
#: Weight of the covariance that all classes share, and of its diagonal.
SHRINK, DIAGONAL = 0.1, 0.02


def statistics(texts: list[str | None]) -> np.ndarray:
    """A row of transformed statistics per text; null counts as the empty text.

    Shares are spread by the arcsine of their root, counts by their logarithm.
    """
    n = len(texts)
    kinds, words, length, square = np.zeros((n, KINDS)), np.zeros(n), np.zeros(n), np.zeros(n)
    lines, marked, seen = np.zeros(n), np.zeros(n), []
    for owners, group in pieces(texts):
        raw = np.frombuffer(b"\n".join(group) + b"\n", np.uint8)
        data, begins = joined(group)
        owner = np.repeat(owners, np.diff(begins))
        kinds += np.bincount(owner * KINDS + KIND[raw], minlength=n * KINDS).reshape(n, KINDS)
        lines += np.bincount(owner[raw == 10], minlength=n)
        for counted in (kinds[:, 4], lines):
            np.subtract.at(counted, owners, 1)  # the line feeds that join the pieces
        found = Words(data, begins)
        text, width = owners[found.text], found.end - found.begin
        words += np.bincount(text, minlength=n)
        length += np.bincount(text, width, n)
        square += np.bincount(text, width.astype(float) ** 2, n)
        # Words that a sign follows, sentence marks left out.
        marked += np.bincount(text[KIND[raw[np.minimum(found.end, len(raw) - 1)]] == 6], minlength=n)
        seen.append(distinct_pairs(text, found.hashes())[:2])
    text = distinct_pairs(*(np.concatenate(parts) for parts in zip(*seen)))[0] if seen else np.zeros(0, np.int64)
    different = np.bincount(text, minlength=n)
    size = kinds.sum(axis=1)
    some, spoken = np.maximum(size, 1), np.maximum(words, 1)
    mean = length / spoken
    shares = np.concatenate([kinds / some[:, None], (marked / spoken)[:, None]], axis=1)
    return np.concatenate([
        np.arcsin(np.sqrt(np.clip(shares, 0, 1))),
        np.stack([np.log1p(words), mean, np.sqrt(np.maximum(square / spoken - mean**2, 0)),
                  # Texts repeat more words the longer they are: the exponent of their growth hardly depends on length.
                  np.log1p(different) / np.log1p(spoken), np.log1p(lines) - np.log1p(words), np.log1p(size - length) - np.log1p(words)], axis=1)], axis=1)


class Density(NamedTuple):
    """Normal density of a class: mean, inverse Cholesky factor of the covariance, log of the share over its volume."""

    mean: np.ndarray
    factor: np.ndarray
    level: float

    def log(self, rows: np.ndarray) -> np.ndarray:
        return self.level - 0.5 * (((rows - self.mean) @ self.factor.T) ** 2).sum(axis=1)


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        rows = np.concatenate([np.ones((len(batch), 1)), statistics(batch["text"].tolist())], axis=1)
        for label in (0, 1):
            of = rows[batch["label"].to_numpy() == label]
            totals[label] = totals.get(label, 0) + of.T @ of
    yield pd.DataFrame({"label": list(totals), "sums": [t.ravel() for t in totals.values()]})


def learn_classes(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> tuple[Density, Density] | None:
    """Densities of the texts labelled 0 and 1, from sums that every task adds up over its rows.

    Rows without a label teach nothing.  None if either class has no text.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    parts = rows.mapInPandas(_sums, "label int, sums array<double>")
    each = F.transform(F.sequence(F.lit(0), F.lit((STATISTICS + 1) ** 2 - 1)), lambda i: F.get("sums", i))
    total = parts.select("label", F.posexplode(each).alias("at", "x")).groupBy("label", "at").agg(F.sum("x").alias("x")).toPandas()
    counts, means, spreads = [], [], []
    for label in (0, 1):
        of = total[total["label"] == label].sort_values("at")["x"].to_numpy()
        if not len(of) or not of[0]:
            return None
        of = of.reshape(STATISTICS + 1, STATISTICS + 1)
        counts.append(of[0, 0])
        means.append(of[0, 1:] / of[0, 0])
        spreads.append(of[1:, 1:] / of[0, 0] - np.outer(means[-1], means[-1]))
    shares = np.array(counts) / sum(counts)
    pooled = shares[0] * spreads[0] + shares[1] * spreads[1]
    classes = []
    for share, mean, spread in zip(shares, means, spreads):
        shrunk = (1 - SHRINK - DIAGONAL) * spread + SHRINK * pooled + DIAGONAL * np.diag(np.diag(pooled)) + 1e-6 * np.eye(STATISTICS)
        lower = np.linalg.cholesky(shrunk)
        classes.append(Density(mean, np.linalg.inv(lower), float(np.log(share) - np.log(np.diag(lower)).sum())))
    return classes[0], classes[1]


def quality_score(text: Column, classes: tuple[Density, Density] | None) -> Column:
    """Chance that a text belongs to class 1, from 0 to 1; 0 if it has no word or nothing was learned."""

    @F.pandas_udf("double")
    def score_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            if classes is None or not texts:
                yield pd.Series(np.zeros(len(texts)))
                continue
            rows = statistics(texts)
            ahead = classes[1].log(rows) - classes[0].log(rows)
            spoken = rows[:, KINDS + 1] > 0
            yield pd.Series(np.where(spoken, 1 / (1 + np.exp(-np.clip(ahead, -500, 500))), 0.0))

    return score_texts(text)
