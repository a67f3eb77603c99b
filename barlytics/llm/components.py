"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node of ``edges`` (columns a and b).

    Every node takes the smallest label around it and then that label's own label, until
    none changes.  Steps stay as tables on shared storage; only the count of changes
    comes to the driver.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    labels = stored(labels.select("node", F.least("node", "root").alias("root")), "labels")
    while True:
        around = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("_near")))
        nearer = labels.join(around, labels["node"] == around["a"]).select("node", "root", F.least("root", "_near").alias("_next"))
        jump = labels.select(F.col("node").alias("_at"), F.col("root").alias("_beyond"))
        moved = nearer.join(jump, F.col("_next") == F.col("_at"), "left").select(
            "node", F.least("_next", F.coalesce("_beyond", "_next")).alias("root"), F.col("root").alias("_before"))
        moved = stored(moved, "labels")
        labels = moved.select("node", "root")
        if moved.where("root <> _before").isEmpty():
            return labels
