"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelstats.llm.groups import cut_lineage, with_plain_totals


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every round hangs the larger neighbours of each node on its smallest one, then does the same
    among smaller neighbours, so that chains shorten until each node hangs on its component's
    smallest. The number of rounds grows with the logarithm of the longest chain. Loops and repeated
    links do no harm; without links the result is empty.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(ordered.distinct())
    least = {"least": F.min("b")}
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = with_plain_totals(both, "a", least).where("b > a")
        large = larger.select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        small = with_plain_totals(large, "a", least)
        hung = small.select("a", F.col("least").alias("b")).union(
            small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        seen = Observation()  # filled while the edges are written
        marks = F.xxhash64("a", "b").cast("decimal(38,0)")
        edges = cut_lineage(hung.distinct().observe(seen, F.count(F.lit(1)).alias("edges"), F.sum(marks).alias("marks")))
        if seen.get == state:
            break
        state = seen.get
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
