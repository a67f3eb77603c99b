"""Toxicity scores that see through disguised words.

Words may be disguised by digits and signs for letters, by letters set apart, or by
letters repeated.  Such places are read as lattices of possible letters and word
boundaries, and the likeliest readings under a character model of the corpus are
restored.  A text is then scored by its words and word beginnings, restored ones
included: each has a weight from labelled texts, and the weights of a text add up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.common import stored
from barlytics.llm.tokens import Words, chunks, joined

#: Letters that a sign may stand for.
STAND_INS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SIGNS = re.escape("".join(STAND_INS))
ANY = f"[a-z{SIGNS}]"
GAP = r"[ .\-_*]"
THRICE = r"(?P<same>[a-z])(?P=same){2}"
#: Letters set apart; or a word with a sign beside a letter, or with a letter three times in a row.
DISGUISED = re.compile(rf"(?<![^\W_]){ANY}(?:{GAP}{ANY}){{2,}}(?![^\W_])|{ANY}*(?:[a-z][{SIGNS}]|[{SIGNS}][a-z]|{THRICE}){ANY}*")
#: What any disguise has, found faster than the whole of it.
HINT = re.compile(rf"[a-z][{SIGNS}]|[{SIGNS}][a-z]|{THRICE}|(?<![^\W_]){ANY}{GAP}{ANY}{GAP}{ANY}(?![^\W_])")

#: A gap, or a run of one letter or sign with or without gaps.
RUN = re.compile(rf"([^ .\-_*])(?:{GAP}?\1)*|{GAP}")
#: Readings of a disguised place that count; the character model alone can't tell "a loser" from "a los er".
READINGS = 8

#: Codes of the character model: 0 for all but a to z.
CODES = np.zeros(256, np.int64)
CODES[97:123] = np.arange(1, 27)
SIZE = 27
#: Bytes of the word beginnings that count as features, besides whole words.
BEGINNINGS = (4, 5, 6)
BUCKETS = 1 << 24
#: Least log-likelihood ratio between toxic and clean texts for a feature to count: chance alone gives one feature in 16,000 as much.
TELLING = 8.0


class Marks(NamedTuple):
    """Features that tell toxic from clean texts, ascending, each with its log ratio of shares.

    The log-odds that a text is toxic are ``start`` and ``slope`` times the sum of its ratios.
    """

    features: np.ndarray
    weights: np.ndarray
    slope: float
    start: float
    #: Share of toxic texts among the labelled ones.
    base: float


def _letters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(SIZE**3, np.int64)
    for batch in batches:
        for _, texts in chunks(batch["text"].tolist()):
            code = CODES[joined(texts)[0]]
            total += np.bincount((code[:-2] * SIZE + code[1:-1]) * SIZE + code[2:], minlength=SIZE**3)
    at = np.flatnonzero(total)
    yield pd.DataFrame({"gram": at, "n": total[at]})


def learn_letters(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probability of each letter after each two, counted over all texts."""
    counts = (docs.select(F.col(text_col).alias("text")).mapInPandas(_letters, "gram long, n long")
              .groupBy("gram").agg(F.sum("n").alias("n")).toPandas())
    total = np.full(SIZE**3, 0.5)
    total[counts["gram"].to_numpy(np.int64)] += counts["n"].to_numpy(float)
    total = total.reshape(SIZE, SIZE, SIZE)
    return np.log(total / total.sum(axis=2, keepdims=True))


def _options(run: re.Match) -> list[str]:
    """What a gap, or a run of one letter or sign, may stand for; a blank is a word boundary."""
    if run[1] is None:
        return ["", " "]
    count, signs = run[0].count(run[1]), STAND_INS.get(run[1])
    options = [letter * n for letter in signs or run[1] for n in ((1, 2) if count > 1 else (1,))]
    if len(run[0]) > count:
        options += [f"{letter} {letter}" for letter in signs or run[1]]
    return options + [" "] if signs else options


def restore(word: str, model: np.ndarray) -> list[str]:
    """The ``READINGS`` likeliest readings of a disguised place, best first (Viterbi over its lattice).

    Runs of one letter are read as one or two of it, signs as one of their letters or as
    a word boundary, and gaps as nothing or as a word boundary.
    """
    best = {(0, 0): [(0.0, "")]}
    for run in RUN.finditer(word):
        following: dict[tuple[int, int], list[tuple[float, str]]] = {}
        for (a, b), held in best.items():
            for option in _options(run):
                x, y, value = a, b, 0.0
                option = "" if option == " " and b == 0 else option
                for letter in option:
                    c = ord(letter) - 96 if "a" <= letter <= "z" else 0
                    value += model[x, y, c]
                    x, y = y, c
                following.setdefault((x, y), []).extend((score + value, text + option) for score, text in held)
        best = {state: sorted(set(held), reverse=True)[:READINGS] for state, held in following.items()}
    ended: dict[str, float] = {}
    for (a, b), held in best.items():
        for score, text in held:
            ended[text.strip()] = max(ended.get(text.strip(), -np.inf), score + (model[a, b, 0] if b else 0.0))
    return sorted(ended, key=lambda text: -ended[text])[:READINGS]


def features(texts: list[str | None], model: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index of the text and feature bucket, each pair once, for consecutive texts."""
    read = lru_cache(100_000)(lambda word: " ".join(restore(word, model)))

    def restored(text: str | None) -> str:
        small = text.lower() if isinstance(text, str) else ""
        if not HINT.search(small):
            return ""
        return " ".join(read(m[0]) for m in DISGUISED.finditer(small))

    for offset, group in chunks(f"{t or ''}\n{restored(t)}" for t in texts):
        words = Words(*joined(group))
        found = [words.hashes() >> np.uint64(40)]
        for n in BEGINNINGS:
            found.append((words.hashes(n) + np.uint64(n << 50)) >> np.uint64(40))
        pairs = np.unique(np.concatenate([(words.text.astype(np.int64) << 24) | f.astype(np.int64) for f in found]))
        yield offset + (pairs >> 24), pairs & (BUCKETS - 1)


def found_among(known: np.ndarray, text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those pairs of text and feature whose feature is ``known``, the feature as its place there."""
    at = np.searchsorted(known, feature)
    hit = np.append(known, -1)[at] == feature
    return text[hit], at[hit]


def log_share(count: np.ndarray, total: int) -> np.ndarray:
    return np.log((np.maximum(count, 0) + 0.5) / (total + 1))


def calibrate(total: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and start of the log-odds of ``toxic`` along ``total`` (logistic regression by Newton's method)."""
    rows = np.stack([total, np.ones_like(total)], axis=1)
    line = np.array([0.0, np.log(toxic.mean() / (1 - toxic.mean()))])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(rows @ line, -500, 500)))
        bend = rows.T @ (rows * (chance * (1 - chance))[:, None]) + 0.001 * np.eye(2)
        step = np.linalg.solve(bend, rows.T @ (toxic - chance) - 0.001 * line)
        line = line + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return max(float(line[0]), 0.0), float(line[1])


def learn_toxicity(labelled: DataFrame, letters: np.ndarray, text_col: str = "text", label_col: str = "toxic") -> Marks:
    """Weights of all features whose share of toxic texts chance would hardly give, for either class.

    What a sum of weights means is learned from the labelled texts, each summed as if it
    had not been counted itself.  Rows without a label or a word teach nothing.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(letters)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy(bool)
            for text, feature in features(batch["text"].tolist(), shared.value):
                first = np.flatnonzero(np.diff(text, prepend=-1))
                if len(first):
                    yield pd.DataFrame({"toxic": toxic[text[first]], "features": np.split(feature.astype(np.int32), first[1:])})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            feature, place = np.unique(np.concatenate(batch["features"].tolist()), return_inverse=True)
            toxic = np.repeat(batch["toxic"].to_numpy(bool), batch["features"].map(len))
            yield pd.DataFrame({"feature": feature.astype(np.int64), "toxic": np.bincount(place[toxic], minlength=len(feature)), "n": np.bincount(place)})

    rows = labelled.select(F.col(text_col).alias("text"), (F.col(label_col) == 1).alias("toxic")).where("toxic is not null")
    found = stored(rows.mapInPandas(find, "toxic boolean, features array<int>"), "toxic-features")
    totals = found.agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("n")).first()
    none = Marks(np.zeros(0, np.int64), np.zeros(0), 0.0, 0.0, 0.0)
    if not totals.toxic or totals.toxic == totals.n:
        return none
    base = totals.toxic / totals.n
    counts = (found.mapInPandas(count, "feature long, toxic long, n long").groupBy("feature")
              .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    share = F.col("toxic") / F.col("n")
    ratio = (F.when(share > 0, F.col("toxic") * F.log(share / base)).otherwise(0.0)
             + F.when(share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - base))).otherwise(0.0))
    told = counts.where(ratio > TELLING).toPandas().sort_values("feature")
    if told.empty:
        return none
    known, dirty, clean = told["feature"].to_numpy(np.int64), told["toxic"].to_numpy(np.int64), (told["n"] - told["toxic"]).to_numpy(np.int64)
    n_dirty, n_clean = totals.toxic, totals.n - totals.toxic
    weights = log_share(dirty, n_dirty) - log_share(clean, n_clean)
    # The same without one toxic text that has the feature, and without one clean text.
    others = np.stack([log_share(dirty, n_dirty) - log_share(clean - 1, n_clean - 1), log_share(dirty - 1, n_dirty - 1) - log_share(clean, n_clean)])

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = [others[int(toxic), found_among(known, f, f)[1]].sum() for toxic, f in zip(batch["toxic"], batch["features"])]
            yield pd.DataFrame({"toxic": batch["toxic"].astype(float), "total": sums})

    sums = found.mapInPandas(add_up, "toxic double, total double").toPandas()
    return Marks(known, weights, *calibrate(sums["total"].to_numpy(), sums["toxic"].to_numpy()), base)


def toxicity_score(text: Column, letters: np.ndarray, marks: Marks) -> Column:
    """Score of a text, 0 to 1: how far its features raise the chance that it is toxic above that of any labelled text.

    Texts without such features score 0, and so do null and empty texts.
    """

    @F.pandas_udf("double")
    def score_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            total = np.zeros(len(batch))
            for text, feature in features(batch.tolist(), letters) if len(marks.features) else ():
                text, mark = found_among(marks.features, text, feature)
                total += np.bincount(text, marks.weights[mark], len(batch))
            chance = 1 / (1 + np.exp(-marks.slope * np.maximum(total, 0) - marks.start))
            yield pd.Series(np.where(total > 0, np.maximum(0.0, (chance - marks.base) / (1 - marks.base)), 0.0))

    return score_texts(text)
