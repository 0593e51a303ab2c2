"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.session import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """node, smallest: the smallest neighbour of each node of edges (node, other)."""
    return edges.groupBy("node").agg(F.min("other").alias("smallest"))


def components(edges: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable from each node of ``edges`` (a, b).

    Each round first ties every node's larger neighbours to its smallest one,
    then its smaller neighbours; nodes end up tied straight to the smallest of
    their component, after about as many rounds as the longest path has binary
    digits.  Edges from a node to itself and repeated edges have no effect; a
    node without other edges is left out.
    """
    stars = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    stars = materialize(stars.where("node <> other").distinct())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or not state[0]:
            return stars.select("node", F.col("other").alias("component")).unionByName(
                stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = _smallest(both).withColumn("smallest", F.least("node", "smallest"))
        large = both.join(least, "node").where("other > node").select(
            F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()
        least = _smallest(large)
        small = large.join(least, "node").where("other <> smallest").select(
            F.col("other").alias("node"), F.col("smallest").alias("other"))
        stars = materialize(small.unionByName(least.withColumnRenamed("smallest", "other")).distinct())
