"""Hard negatives for contrastive training, from an inverted multi-index.

Each half of a vector has a codebook of its own; a pair of codes is a cell.  For an
anchor, the product with a half of any row is at most that with its centre plus the
anchor's length times the centre's radius.  A heap gives the cells by the sum of these
bounds, highest first, and the search of an anchor ends once no further cell could change
what was found.  Results are those of comparing every row.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.common import stored

#: Codes of each half, and rows at most that the codebooks are fitted on.
CODES, FIT_ROWS = 8, 10_000
#: Rows and anchors at most, by expectation, that meet in one task.
BLOCK_ROWS, BLOCK_ANCHORS = 65_536, 8_192
#: Blocks that smaller tables are dealt to, so that they use more than one task.
LEAST_BLOCKS, LEAST_ROWS = 16, 4_096
#: Anchors whose products with a block are held at once.
TOGETHER = 128


def fit_codebook(rows: np.ndarray, codes: int = CODES, steps: int = 10) -> np.ndarray:
    """Centres of ``rows`` by k-means, started from evenly spaced ones."""
    centres = rows[np.linspace(0, len(rows) - 1, min(codes, len(rows))).astype(int)]
    for _ in range(steps):
        nearest = nearest_centre(rows, centres)
        centres = np.stack([rows[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
    return centres


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
    """Cells by the sum of their halves' bounds, highest first (multi-sequence heap)."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-first[a[0]] - second[b[0]], 0, 0)]
    while heap:
        low, i, j = heapq.heappop(heap)
        yield -low, int(a[i] * len(second) + b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-first[a[i]] - second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-first[a[i + 1]] - second[b[0]], i + 1, 0))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of ``width``; what a shorter one lacks is zero."""
    rows = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        rows[i, :len(v)] = v
    return rows


class Block:
    """Rows of one block by cell, with the radius of each half's codes."""

    def __init__(self, rows: pd.DataFrame, centres: tuple[np.ndarray, np.ndarray], width: int):
        vectors = as_matrix(rows["vector"], width)
        self.split, self.centres = centres[0].shape[1], centres
        halves = vectors[:, :self.split], vectors[:, self.split:]
        codes = [nearest_centre(half, c) for half, c in zip(halves, centres)]
        self.radii = []
        for half, code, centre in zip(halves, codes, centres):
            radius = np.zeros(len(centre))
            np.maximum.at(radius, code, np.linalg.norm(half - centre[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(centres[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.begin = np.searchsorted(cell[order], np.arange(len(centres[0]) * len(centres[1]) + 1))
        self.ids, self.labels, self.vectors = rows["id"].to_numpy()[order], rows["label"].to_numpy()[order], vectors[order]

    def bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """For each half, the highest product of each anchor with a row of each code."""
        halves = anchors[:, :self.split], anchors[:, self.split:]
        return [h @ c.T + np.linalg.norm(h, axis=1)[:, None] * r + 1.0 for h, c, r in zip(halves, self.centres, self.radii)]

    def search(self, anchors: np.ndarray, choose: Callable[[int, np.ndarray], tuple[np.ndarray, float]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Anchor, chosen rows and their scores.

        ``choose`` gets an anchor's scores, -inf where its cells weren't visited, and says
        which rows it takes and what score another one would need to change that.
        """
        # Products of whole numbers are exact in single precision up to 2**24.
        longest = np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(self.vectors, axis=1).max()
        kind = np.float32 if longest < 2**24 else np.float64
        vectors, exact = self.vectors.astype(kind), anchors.astype(kind)
        for low in range(0, len(anchors), TOGETHER):
            part = exact[low:low + TOGETHER]
            cells = [cells_by_bound(*b) for b in zip(*self.bounds(anchors[low:low + TOGETHER]))]
            ahead = [next(c) for c in cells]
            scores = np.full((len(part), len(vectors)), -np.inf, kind)
            searching, share = range(len(part)), len(vectors) // 8
            while searching:
                wanted: dict[int, list[int]] = {}
                for i in searching:
                    visited = 0
                    while ahead[i] and visited <= share:
                        cell = ahead[i][1]
                        if size := self.begin[cell + 1] - self.begin[cell]:
                            wanted.setdefault(cell, []).append(i)
                            visited += size
                        ahead[i] = next(cells[i], None)
                for cell, who in wanted.items():
                    at = slice(self.begin[cell], self.begin[cell + 1])
                    scores[who, at] = part[who] @ vectors[at].T
                going = []
                for i in searching:
                    chosen, least = choose(low + i, scores[i])
                    if ahead[i] and ahead[i][0] >= least:
                        going.append(i)
                    else:
                        yield low + i, chosen, scores[i, chosen].astype(np.int64)
                searching, share = going, share * 8


def best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the highest scores, equal ones by id."""
    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
    return rows[np.lexsort((ids[rows], -scores[rows]))][:k]


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10, scale: int = 256,
                        window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring negatives within a window.

    Components become whole numbers, ``floor(scale * x)``, so that a score, the inner
    product with the anchor, is exact (below 2**53).  Positives are the best other rows of the anchor's
    label; negatives have another label and score from ``window[0]`` to ``window[1]``
    percent of the positive.  Equal scores are ranked by id.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.  Rows with a null
    id or label, or with a null, missing or non-finite component, take no part; what a shorter
    vector lacks counts as zero.  Ids are whole numbers and should be unique: rows that share one aren't told apart.
    """
    spark = vectors.sparkSession
    x = F.col(vector_col)
    sound = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.coalesce(sound, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = stored(rows, "vectors")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    found = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not size.anchors:
        return spark.createDataFrame([], found)
    share = min(1.0, FIT_ROWS / size.rows)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= int(share * 1_000_000)).select("vector").limit(FIT_ROWS).toPandas()
    sample = as_matrix(sample["vector"], size.width) if len(sample) else np.zeros((1, size.width))
    middle = -(-size.width // 2)
    centres = fit_codebook(sample[:, :middle]), fit_codebook(sample[:, middle:])

    blocks = max(-(-size.rows // BLOCK_ROWS), min(LEAST_BLOCKS, -(-size.rows // LEAST_ROWS)))
    parts = -(-size.anchors // BLOCK_ANCHORS)
    seed = F.lit(17)  # apart from the hash that Spark deals rows by

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id", seed), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def meet(anchors: DataFrame, find: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        """``find`` of every block of rows and part of the anchors."""
        left = rows.select("id", "label", "vector", dealt(blocks).alias("block"), every(parts).alias("part"))
        right = anchors.select("*", dealt(parts).alias("part"), every(blocks).alias("block")).toDF(*anchors.columns, "part", "block")
        return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(find, schema)

    def find_positives(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            block, ids, labels = Block(left, centres, size.width), right["id"].to_numpy(), right["label"].to_numpy()

            def choose(i: int, scores: np.ndarray) -> tuple[np.ndarray, float]:
                rows = best(scores, block.ids, np.flatnonzero((block.labels == labels[i]) & (block.ids != ids[i]) & (scores > -np.inf)), positives)
                return rows, scores[rows[-1]] if len(rows) == positives else -np.inf

            for i, chosen, scores in block.search(as_matrix(right["vector"], size.width), choose):
                out.append(pd.DataFrame({"id": ids[i], "positive": block.ids[chosen], "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "positive": [], "score": []}, dtype="int64")

    def find_negatives(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            block, ids, labels = Block(left, centres, size.width), right["id"].to_numpy(), right["label"].to_numpy()
            limits = [[(-(-window[0] * s // 100), window[1] * s // 100) for s in of.tolist()] for of in right["scores"]]

            def choose(i: int, scores: np.ndarray) -> tuple[np.ndarray, float]:
                other = np.flatnonzero((block.labels != labels[i]) & (scores >= min(low for low, _ in limits[i])))
                chosen, least = [], np.inf
                for low, high in set(limits[i]):
                    rows = best(scores, block.ids, other[(scores[other] >= low) & (scores[other] <= high)], negatives)
                    chosen.append(rows)
                    least = min(least, scores[rows[-1]] if len(rows) == negatives else low)
                return np.unique(np.concatenate(chosen)), least

            for i, chosen, scores in block.search(as_matrix(right["vector"], size.width), choose):
                out.append(pd.DataFrame({"id": ids[i], "negative": block.ids[chosen], "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "negative": [], "score": []}, dtype="int64")

    anchors = rows.where("asks").select("id", "label", "vector").toDF("id", "label", "vector")
    order = Window.partitionBy("id").orderBy(F.desc("score"), "positive")
    near = meet(anchors, find_positives, "id long, positive long, score long").withColumn("_rank", F.row_number().over(order))
    near = stored(near.where(F.col("_rank") <= positives).select("id", "positive", "score"), "positives")
    asked = anchors.join(near.groupBy("id").agg(F.collect_list("score").alias("scores")), "id")
    far = meet(asked, find_negatives, "id long, negative long, score long")
    pairs = near.join(far.withColumnRenamed("score", "_score"), "id").where(
        (F.col("score") * window[0] <= F.col("_score") * 100) & (F.col("_score") * 100 <= F.col("score") * window[1]))
    order = Window.partitionBy("id", "positive").orderBy(F.desc("_score"), "negative")
    pairs = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return pairs.select(F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"),
                        F.col("score").alias("positive_score"), F.col("_score").alias("negative_score"))
