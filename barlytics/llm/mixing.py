"""Sampling rates that bring a corpus to target weights of its domains.

A classifier learned from a labelled table gives each document a share of every
domain.  Projected-gradient least squares then finds a rate for each document, never
negative, such that the expected tokens of all domains meet their targets.  A step
needs one small sum over all documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.common import ascii_lower, let, split_words, stored

#: Everything but letters parts words.
NOT_LETTERS = r"[^\p{L}]+"
#: Words that the classifier looks at: the most frequent ones of the labelled texts.
VOCABULARY = 512
#: Words that a text's evidence counts for at most.
EVIDENCE = 20.0
#: Bounds of the fit: steps, and the relative miss of any domain that ends it.
STEPS = 40
TOLERANCE = 1e-3


def learn_domains(labelled: DataFrame, text_col: str, domain_col: str) -> tuple[list[str], dict[str, list[float]], list[float]]:
    """Naive Bayes over the ``VOCABULARY`` most frequent words of the labelled texts.

    Returns the domains, each word's log-probability by domain, and the priors.
    """
    rows = labelled.select(F.col(domain_col).cast("string").alias("domain"), F.col(text_col).alias("text")).where("domain is not null")
    priors = {r.domain: r.n for r in rows.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    domains = sorted(priors)
    counts = rows.select("domain", F.explode(split_words(ascii_lower(F.col("text")), NOT_LETTERS)).alias("word")).groupBy("word").pivot(
        "domain", domains).count().fillna(0) if domains else None
    top = counts.orderBy(F.desc(sum(F.col(f"`{d}`") for d in domains)), "word").limit(VOCABULARY).collect() if domains else []
    totals = [sum(r[d] for r in top) + len(top) * 0.5 for d in domains]
    words = {r.word: [math.log((r[d] + 0.5) / t) for d, t in zip(domains, totals)] for r in top}
    return domains, words, [math.log(priors[d] / sum(priors.values())) for d in domains]


def domain_shares(docs: DataFrame, domains: list[str], words: dict[str, list[float]], priors: list[float],
                  text_col: str, id_col: str) -> DataFrame:
    """id_col, n_tokens and shares, the posterior of each domain, for every row of ``docs``.

    Words of one text depend on each other, so a text weighs no more than ``EVIDENCE`` words.
    """
    spark = docs.sparkSession
    # Bounded by VOCABULARY, hence small enough to send to every task.
    known = F.broadcast(spark.createDataFrame([(w, v) for w, v in words.items()], "word string, logs array<double>"))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.monotonically_increasing_id().alias("_row"))
    each = rows.select("_id", "_row", F.explode_outer(split_words(ascii_lower(F.col("_text")), NOT_LETTERS)).alias("word")).join(known, "word", "left")
    # The id is part of the key, as rows that carry a composite id along would be sorted by Spark.
    sums = each.groupBy("_row", "_id").agg(
        F.count("word").alias("n_tokens"), F.count("logs").alias("_known"),
        *[F.coalesce(F.sum(F.get("logs", F.lit(k))), F.lit(0.0)).alias(f"_log{k}") for k in range(len(domains))])
    trust = F.least(F.lit(1.0), EVIDENCE / F.greatest("_known", F.lit(1)))
    logs = F.array(*[F.lit(p) + F.col(f"_log{k}") * trust for k, p in enumerate(priors)])
    odds = let(logs, lambda x: let(F.array_max(x), lambda top: F.transform(x, lambda v: F.exp(v - top))))
    shares = let(odds, lambda x: let(F.aggregate(x, F.lit(0.0), lambda a, v: a + v), lambda total: F.transform(x, lambda v: v / total)))
    return sums.select(F.col("_id").alias(id_col), "n_tokens", shares.alias("shares"))


def fit_rates(shared: DataFrame, weights: list[float], total: float | None = None) -> DataFrame:
    """Add ``rate`` to rows with n_tokens and shares, so that domain tokens have the ratio ``weights``.

    Minimises the squared misses of the domains' targets, each relative to the
    domain's size.  Without ``total``, the expected tokens are as many as it takes for
    no domain to shrink.  Domains without tokens can't be met and are left out.
    """
    def tokens(df: DataFrame, rate: Column) -> list[float]:
        row = df.select(*[F.sum(F.col("n_tokens") * rate * F.get("shares", F.lit(k))).alias(f"k{k}") for k in range(len(weights))]).first()
        return [x or 0.0 for x in row]

    have = tokens(shared, F.lit(1.0))
    met = [w if n >= 1 else 0.0 for w, n in zip(weights, have)]
    if not sum(met):
        return shared.withColumn("rate", F.lit(1.0))
    met = [w / sum(met) for w in met]
    total = max(n / w for n, w in zip(have, met) if w) if total is None else total
    steps: list[list[float]] = []
    rate = F.lit(1.0)
    for _ in range(STEPS):
        miss = [(now - w * total) / n if w else 0.0 for now, w, n in zip(tokens(shared, rate) if steps else have, met, have)]
        if max(map(abs, miss)) < TOLERANCE:
            break
        steps.append(miss)
        # With misses relative to the domains' sizes, a step of one never overshoots.
        rate = F.aggregate(F.array(*[F.array(*map(F.lit, step)) for step in steps]), F.lit(1.0), lambda r, step: F.greatest(
            F.lit(0.0), r - F.aggregate(F.zip_with("shares", step, lambda p, e: p * e), F.lit(0.0), lambda a, x: a + x)))
    return shared.withColumn("rate", rate)


def mix_to_weights(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], text_col: str = "text",
                   id_col: str = "doc_id", domain_col: str = "domain") -> DataFrame:
    """One row per document: id_col, n_tokens, domain (likeliest), shares, rate and copies.

    ``labelled`` has texts with their domain.  copies is ``rate`` rounded up or down by a
    hash of the id, so that its mean is the rate.  Domains missing in ``weights`` have no
    target; null and empty texts have no tokens and the priors' shares.  Repeated rows count
    each.  Without labels, every rate is one.
    """
    domains, words, priors = learn_domains(labelled, text_col, domain_col)
    if not domains:
        domains, words, priors = ["unknown"], {}, [0.0]
    shared = stored(domain_shares(docs, domains, words, priors, text_col, id_col), "domain-shares")
    rated = fit_rates(shared, [weights.get(d, 0.0) for d in domains])
    likeliest = F.get(F.array(*map(F.lit, domains)), F.array_position("shares", F.array_max("shares")).cast("int") - 1)
    chance = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    return rated.select(id_col, "n_tokens", likeliest.alias("domain"), "shares", "rate", F.floor(F.col("rate") + chance).alias("copies"))
