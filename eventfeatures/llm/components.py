"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeatures.llm.files import stored


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, label`` for every node of ``edges(a, b)``; the label is the smallest node of its
    component.

    Each pass moves every node to the smallest neighbour of its smallest neighbour and
    redraws the edges between the places reached, until none are left.  Nodes should be
    hashes or other values without order along paths; the number of passes then grows
    with the logarithm of the longest path.  Each pass is stored under ``folder``.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), f"{folder}/edges-0")
    labels, step = None, 0
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b"))
        next_ = near.select(F.col("a").alias("b"), F.col("b").alias("c"))
        moved = stored(near.join(next_, "b").select("a", F.col("c").alias("to")), f"{folder}/moves-{step}")
        at = lambda c: moved.select(F.col("a").alias(c), F.col("to").alias(f"{c}_to"))
        if labels is None:
            labels = moved.select(F.col("a").alias("node"), F.col("to").alias("label"))
        else:
            labels = (labels.join(at("label"), "label", "left")
                      .select("node", F.coalesce("label_to", "label").alias("label")))
        step += 1
        edges = stored(edges.join(at("a"), "a").join(at("b"), "b").where("a_to != b_to")
                       .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                       .distinct(), f"{folder}/edges-{step}")
    return stored(labels, f"{folder}/labels")
