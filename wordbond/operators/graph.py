"""Connected components of the word graph that a decade's top pairs form."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.session import checkpoint_dir


CLUSTER_SCHEMA = "decade int, word string, cluster string, size int"


def _components_fn():
    """The per-decade union-find, built as a closure so it travels to the Python workers by value."""

    def components(edges: pd.DataFrame) -> pd.DataFrame:
        """Union-find over one decade's edges; a component's label is its smallest word by UTF-8 bytes."""
        parent: dict[str, str] = {}

        def find(x: str) -> str:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for a, b in zip(edges["w1"], edges["w2"]):
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                lo, hi = sorted((ra, rb), key=lambda w: w.encode("utf-8"))
                parent[hi] = lo
        roots = {w: find(w) for w in parent}
        sizes: dict[str, int] = {}
        for r in roots.values():
            sizes[r] = sizes.get(r, 0) + 1
        decade = int(edges["decade"].iloc[0])
        return pd.DataFrame(
            {
                "decade": [decade] * len(roots),
                "word": list(roots),
                "cluster": list(roots.values()),
                "size": [sizes[r] for r in roots.values()],
            }
        )

    return components


def small_graph_clusters(top_pairs: DataFrame, group: str = "decade") -> DataFrame:
    """Connected components per group when each group's edge list is small by construction.

    For a top-k list each decade holds at most k edges, so the grouped
    function gets at most k rows whatever the corpus size; one shuffle and a
    union-find per group replace the rounds of label propagation.
    """
    edges = top_pairs.select(F.col(group).cast("int").alias("decade"), "w1", "w2")
    out = edges.groupBy("decade").applyInPandas(_components_fn(), CLUSTER_SCHEMA)
    return out.withColumnRenamed("decade", group) if group != "decade" else out


def word_clusters(top_pairs: DataFrame, group: str = "decade") -> DataFrame:
    """``decade, word, cluster, size`` for every word of the pairs of each decade.

    Nodes are the two words of each pair, edges join them. ``cluster`` is the
    smallest word (by UTF-8 bytes) of the node's connected component and
    ``size`` the component's word count. Labels spread by min-label
    propagation with pointer jumping: each round every node takes the
    smallest label among itself and its neighbours, then the label of that
    label (a word of the same component, never larger), until no label
    changes. Jumping halves the distance a label still has to travel, so the
    number of rounds grows with the logarithm of the component diameter.
    Each round's labels are checkpointed to keep the plan short.
    """
    ends = top_pairs.select(group, F.col("w1").alias("a"), F.col("w2").alias("b"))
    edges = ends.unionByName(ends.select(group, F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    labels = edges.select(group, F.col("a").alias("word")).distinct().withColumn("cluster", F.col("word"))
    checkpoint_dir(top_pairs.sparkSession)
    labels = labels.checkpoint(eager=True)
    changed = 1
    while changed:
        offered = edges.join(labels.withColumnRenamed("word", "a"), [group, "a"]).select(
            group, F.col("b").alias("word"), "cluster"
        )
        spread = labels.unionByName(offered).groupBy(group, "word").agg(F.min("cluster").alias("cluster"))
        hop = spread.select(group, F.col("word").alias("cluster"), F.col("cluster").alias("_via"))
        updated = (
            spread.join(hop, [group, "cluster"], "left")
            .select(group, "word", F.least("cluster", F.coalesce("_via", "cluster")).alias("cluster"))
        ).checkpoint(eager=True)
        changed = (
            updated.join(labels.withColumnRenamed("cluster", "_old"), [group, "word"])
            .where(F.col("cluster") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = updated
    sizes = labels.groupBy(group, "cluster").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return labels.join(sizes, [group, "cluster"]).select(group, "word", "cluster", "size")
