"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.session import stored


def connected_components(links: DataFrame, work: str) -> DataFrame:
    """``node`` and ``label`` (the smallest node that it reaches) of every node in
    ``links`` (columns ``a`` and ``b``).

    Each round a node takes the smallest label around it and then that label's
    own label, so long chains shorten quickly.  The labels of every round are
    written to the new folder ``work`` and read from there.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), f"{work}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    labels, rounds = stored(labels, f"{work}/labels-0"), 0
    while True:
        rounds += 1
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        closer = labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        moved = stored(closer.join(jump, "label", "left").select(
            "node", "old", F.least("label", "further").alias("label")), f"{work}/labels-{rounds}")
        labels = moved.select("node", "label")
        if moved.where("old <> label").isEmpty():
            return labels
