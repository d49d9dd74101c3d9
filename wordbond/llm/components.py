"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.session import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root``: one root for all nodes that the links ``a, b`` connect.

    Each round every node joins the neighbour (or itself) that a fresh hash puts
    first, and the links between the merged nodes go on to the next round. The
    number of nodes shrinks by a constant share each time, whatever the shape of
    the graph, so it ends after about log(n) rounds. Every round is saved, and
    a lost executor costs no more than the round at work.
    """
    spark = links.sparkSession
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    rounds = []
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(rounds))).alias("h"), F.col(c).alias("to"))
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.least(F.min(order("b")), order("a")).alias("first"))
        merged = materialize(first.select(F.col("a").alias("node"), F.col("first.to").alias("root")), "merged-nodes")
        rounds.append(merged)
        left, right = merged.toDF("a", "_a"), merged.toDF("b", "_b")
        moved = links.join(left, "a").join(right, "b").where("_a <> _b")
        links = materialize(moved.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "links")
    if not rounds:
        return spark.createDataFrame([], "node long, root long")
    roots = rounds.pop()
    while rounds:
        later = roots.toDF("root", "_root")
        roots = rounds.pop().join(later, "root", "left").select("node", F.coalesce("_root", "root").alias("root"))
    return roots
