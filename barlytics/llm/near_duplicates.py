"""Near-duplicates by weighted MinHash.

A text is the multiset of its five-word shingles.  For each shingle, Poisson processes
over its weight produce marked points in time; the range of weights is split in halves
of doubling width, so that a heavy shingle adds only the points of its own intervals.
The earliest point in each register is the signature: two texts agree in a register
with the probability of their weighted Jaccard similarity.  Texts that agree in a band
of registers are compared in full.

Within a band, each text is first compared with a representative, and what stays apart
from it with further ones: that joins most of a class at a cost that grows with its size
alone.  What is left apart is then settled in full.  Of a text, the shingles that no other
text near it has bound how similar it can be to any of them; most texts are ruled out by
that bound, others by sketches, and the rest is compared with every text of another class
in its band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.common import stored
from barlytics.llm.components import connected_components
from barlytics.llm.tokens import Words, chunks, joined, mix

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 20, 5
REGISTERS = BANDS * ROWS
#: Bins of a sketch, and texts of a band whose sketches are compared at once.
BINS = BLOCK = 256
#: Shingles from which on a text counts for more than one in a block.
LONG = 4_096
#: Representatives that the texts of a band are compared with, one after the other.
REPRESENTATIVES = 3
#: Part of the shingles of two texts together that similar ones share.
SHARED = SIMILAR / (1 + SIMILAR)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of every distinct shingle, by text and hash.

    A text of fewer than ``SHINGLE`` words has one shingle of all its words.
    """
    words = Words(*joined(texts))
    h, text = words.hashes(), words.text
    if not len(h):
        return text, h, np.zeros(0, np.int64)
    steps = np.arange(len(h)) - np.searchsorted(text, text)
    sizes = np.searchsorted(text, text, "right") - np.searchsorted(text, text)
    total = np.zeros(len(h), np.uint64)
    for k in range(SHINGLE):
        inside = np.flatnonzero(steps + k < sizes)
        total[inside] += h[inside + k] * np.uint64(2 * k * 0x5851F42D4C957F2D + 1 & (1 << 64) - 1)
    starts = (steps + SHINGLE <= sizes) | (steps == 0)
    text, total = text[starts], mix(total[starts])
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (total[1:] != total[:-1])]))
    return text[first], total[first], np.diff(np.append(first, len(text)))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(float) + 0.5) / 2.0**53


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int) -> np.ndarray:
    """Time of the earliest point in each register of each text; infinity for texts without shingles."""
    times = np.full((n_texts, REGISTERS), np.inf)
    weight = np.bincount(text, count, n_texts)
    # By this time a register has stayed empty with a chance of one in 100,000.
    until = (np.log(1e5) + 2) * REGISTERS / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        level, low = 0, 0
        while len(at := np.flatnonzero((count > low) & todo[text])):
            high = 2**level  # weights in (low, high]
            now = np.zeros(len(at))
            state = mix(shingle[at] + np.uint64(level * 0x632BE59BD9B4E019 & (1 << 64) - 1))
            while len(at):
                state = mix(state + np.uint64(0x9E3779B97F4A7C15))
                now = now - np.log(_uniform(state)) / (high - low)
                alive = now < until[text[at]]
                at, now, state = at[alive], now[alive], state[alive]
                mark = mix(state ^ np.uint64(0xD1342543DE82EF95))
                counted = low + _uniform(mark) * (high - low) <= count[at]
                register = (mix(mark) % np.uint64(REGISTERS)).astype(np.int64)
                np.minimum.at(times, (text[at[counted]], register[counted]), now[counted])
            low, level = high, level + 1
        todo &= np.isinf(times).any(axis=1)
        until[todo] *= 4
    return times


def elements(shingle: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A hash for every copy of each shingle, so that multisets compare as sets."""
    copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return mix(mix(np.repeat(shingle, count)) + copy.astype(np.uint64))


def sketches(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int) -> np.ndarray:
    """A byte for the smallest hash in each of ``BINS`` bins of each text, 0 for an empty bin."""
    h = elements(shingle, count)
    least = np.full(n_texts * BINS, 2**64 - 1, np.uint64)
    np.minimum.at(least, np.repeat(text, count) * BINS + (h % np.uint64(BINS)).astype(np.int64), h)
    codes = np.where(least < 2**64 - 1, mix(least) % np.uint64(255) + np.uint64(1), np.uint64(0))
    return codes.astype(np.uint8).reshape(n_texts, BINS)


def may_link(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which sketches of ``a`` differ from which of ``b`` by no more than similar texts do.

    Of the bins that either text fills, the share that differs estimates 1 - similarity;
    the limit lies four standard deviations above.  Hashes that have a bin of their own
    add no chance, so short texts are told apart almost exactly.
    """
    differ = (a[:, None] != b[None]).sum(axis=2)
    filled = ((a[:, None] | b[None]) != 0).sum(axis=2)
    hashes = -BINS * np.log1p(-np.minimum(filled, BINS - 0.5) / BINS)
    chance = SIMILAR * (1 - SIMILAR) * filled * (1 - filled / np.maximum(hashes, filled + 1e-9))
    return differ <= (1 - SIMILAR) * filled + 4 * np.sqrt(chance) + 1


def _meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of classes that a link joins, from blocks of texts that share a band."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            a, b = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, BINS) for s in (row.sketch_a, row.sketch_b))
            needed = SHARED * (row.size_a[:, None] + row.size_b[None]) - 1e-6
            able = (row.known_a[:, None] >= needed) & (row.known_b[None] >= needed) & (row.root_a[:, None] != row.root_b[None])
            at, to = np.flatnonzero(able.any(axis=1)), np.flatnonzero(able.any(axis=0))
            near = np.nonzero(may_link(a[at], b[to]) & able[np.ix_(at, to)])
            links = set()
            for i, j in zip(at[near[0]], to[near[1]]):
                roots = min(row.root_a[i], row.root_b[j]), max(row.root_a[i], row.root_b[j])
                if roots not in links:
                    shared = len(np.intersect1d(np.frombuffer(row.elements_a[i], np.uint64), np.frombuffer(row.elements_b[j], np.uint64), assume_unique=True))
                    if shared >= SIMILAR * (row.size_a[i] + row.size_b[j] - shared):
                        links.add(roots)
            yield pd.DataFrame(sorted(links), columns=["a", "b"])


def _details(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in chunks(batch["text"].tolist()):
            text, shingle, count = shingles(texts)
            each, owner = elements(shingle, count), np.repeat(text, count)
            yield pd.DataFrame({"node": batch["node"].to_numpy()[first:first + len(texts)],
                                "sketch": [s.tobytes() for s in sketches(text, shingle, count, len(texts))],
                                "elements": [e.tobytes() for e in np.split(each, np.searchsorted(owner, np.arange(1, len(texts))))]})


def _shingle_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in chunks(batch["text"].tolist()):
            text, shingle, count = shingles(texts)
            yield pd.DataFrame({"node": batch["node"].to_numpy()[first + text], "shingle": shingle.view(np.int64), "n": count})


def known_shingles(texts: DataFrame) -> DataFrame:
    """node, size (shingles of its text) and known: those of them that another text of ``texts`` has as well."""
    holders = texts.mapInPandas(_shingle_rows, "node long, shingle long, n long").groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("_other"), F.sum("n").alias("n"))
    alone = holders.where(F.col("node") == F.col("_other")).groupBy("node").agg(F.sum("n").alias("_alone"))
    return texts.select("node", "size").join(alone, "node", "left").select(
        "node", "size", (F.col("size") - F.coalesce("_alone", F.lit(0))).alias("known"))


def _blocks(placed: DataFrame, details: DataFrame, side: str) -> DataFrame:
    """Texts of each band, dealt to groups of about ``BLOCK``, or fewer where texts are long."""
    columns = ["node", "root", "size", "known", "sketch", "elements"]
    weight = F.sum(F.greatest("size", F.lit(LONG))) / (BLOCK * LONG)
    placed = placed.join(placed.groupBy("band").agg(F.ceil(weight).alias("_n")), "band").join(details, "node")
    blocks = placed.groupBy("band", F.pmod(F.xxhash64("node", F.lit(5)), F.col("_n")).alias(f"block_{side}")).agg(
        F.collect_list(F.struct(*columns)).alias("_texts"))
    return blocks.select("band", f"block_{side}", *[F.col(f"_texts.{c}").alias(f"{c}_{side}") for c in columns])


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in chunks(batch["text"].tolist()):
            counted = shingles(texts)
            times = signatures(*counted, len(texts))
            codes = times.view(np.uint64).reshape(len(texts), BANDS, ROWS)
            band = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(texts), 0)
            for k in range(ROWS):
                band = mix(band + codes[:, :, k])
            some = np.isfinite(times[:, 0])
            yield pd.DataFrame({"node": batch["node"].to_numpy()[first:first + len(texts)],
                                "bands": [list(b) if ok else [] for b, ok in zip(band.view(np.int64), some)],
                                "size": np.bincount(counted[0], counted[2], len(texts)).astype(np.int64)})


def similarities(left: list[str], right: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    result = np.zeros(len(left))
    for first, pairs in chunks([f"{a}\x00{b}" for a, b in zip(left, right)]):
        n = len(pairs)
        texts = [t for a, b in zip(left[first:first + n], right[first:first + n]) for t in (a.encode("utf-8", "surrogatepass"), b.encode("utf-8", "surrogatepass"))]
        text, shingle, count = shingles(texts)
        order = np.lexsort((shingle, text // 2))
        pair, shingle, count = (text // 2)[order], shingle[order], count[order]
        same = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
        shared = np.bincount(pair[same], np.minimum(count[same], count[same + 1]), n)
        result[first:first + n] = shared / np.maximum(np.bincount(pair, count, n) - shared, 1)
    return result


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        near = similarities(batch["text_a"].tolist(), batch["text_b"].tolist()) >= SIMILAR
        yield batch.loc[near, ["a", "b"]]


def _similar(pairs: DataFrame, texts: DataFrame, labels: DataFrame) -> DataFrame:
    """The classes of those ``pairs`` whose texts are similar."""
    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    links = both.mapInPandas(_compare, "a long, b long")
    return (links.join(labels.select(F.col("node").alias("a"), F.col("root").alias("_a")), "a")
            .join(labels.select(F.col("node").alias("b"), F.col("root").alias("_b")), "b")
            .where("_a <> _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")))


def _joined(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``labels`` (node, root) after joining the classes that ``links`` connect."""
    links = stored(links, "links")
    if links.isEmpty():
        return labels
    merged = connected_components(links).select(F.col("node").alias("root"), F.col("root").alias("_to"))
    return stored(labels.join(merged, "root", "left").select("node", F.coalesce("_to", "root").alias("root")), "labels")


def near_duplicate_classes(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``id_col``, class_id and n_texts.

    Documents are in one class if a chain of links joins their texts; a link is a
    similarity of ``SIMILAR`` or more.  Equal texts are always in one class, and null
    counts as the empty text.  class_id is the class's smallest id, n_texts its number of
    different texts.  Repeated rows stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("text"), F.xxhash64(text).alias("node"))
    banded = stored(rows.select("node", "text").mapInPandas(_bands, "node long, bands array<long>, size long")
                    .dropDuplicates(["node"]), "bands")
    members = banded.select("node", F.explode("bands").alias("band")).distinct()
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "band"), "shared-bands")
    # A text that many others vary has the most company, so it makes the best representative.
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    members = stored(members.select("band", "node").join(company, "node"), "band-members")
    # Stored first, so that Spark knows their size and needn't move all texts to meet few nodes.
    nodes = stored(members.select("node").distinct(), "nodes")
    texts = rows.join(nodes, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    texts = stored(texts.join(banded.select("node", "size"), "node"), "texts")
    labels = nodes.withColumn("root", F.col("node"))

    apart = members
    for _ in range(REPRESENTATIVES):
        first = stored(apart.groupBy("band").agg(F.max_by("node", F.struct("company", "node")).alias("_first")), "representatives")
        met = apart.join(first, "band")
        pairs = met.where("node <> _first").select(F.least("node", "_first").alias("a"), F.greatest("node", "_first").alias("b")).distinct()
        labels = _joined(_similar(pairs, texts, labels), labels)
        of_first = labels.select(F.col("node").alias("_first"), F.col("root").alias("_root"))
        met = met.join(of_first, "_first").join(labels, "node")
        apart = stored(met.where("root <> _root").select("band", "node", "company"), "apart")
    # What lies apart from the last representatives, or from any before, may still belong to another class of its band.
    classes = members.join(labels, "node")
    mixed = classes.groupBy("band").agg(F.mode("root").alias("_main"), F.min("root").alias("_low"), F.max("root").alias("_high")).where("_low < _high")
    mixed = stored(classes.join(mixed.select("band", "_main"), "band").select("band", "node", "root", "_main"), "mixed-bands")
    known = known_shingles(texts.join(mixed.select("node").distinct(), "node", "left_semi"))
    smallest = mixed.join(known, "node").groupBy("band").agg(F.min("size").alias("_smallest"))
    needed = SHARED * (F.col("size") + F.greatest(F.col("_smallest"), SIMILAR * F.col("size"))) - 1e-6
    able = stored(mixed.join(known, "node").join(smallest, "band").where(F.col("known") >= needed).drop("_smallest"), "able")
    others = able.where("root <> _main")
    able = able.join(others.select("band").distinct(), "band", "left_semi")
    details = stored(texts.join(able.select("node").distinct(), "node", "left_semi").select("node", "text")
                     .mapInPandas(_details, "node long, sketch binary, elements binary"), "details")
    right = stored(_blocks(others, details, "b"), "blocks")
    # Every block of a band meets each block of texts outside its main class.
    left = _blocks(able, details, "a").join(right.select("band", "block_b"), "band")
    labels = _joined(left.join(right, ["band", "block_b"]).mapInPandas(_meet, "a long, b long").distinct(), labels)
    placed = rows.select("_id", "node").join(labels, "node", "left").select("_id", "node", F.coalesce("root", "node").alias("root"))
    placed = stored(placed, "classes")
    classes = placed.groupBy("root", "node").agg(F.min("_id").alias("_id")).groupBy("root").agg(
        F.min("_id").alias("class_id"), F.count("*").alias("n_texts"))
    return placed.join(classes, "root").select(F.col("_id").alias(id_col), "class_id", "n_texts")
