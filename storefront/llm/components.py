"""Connected components of an edge table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.staging import staged


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: hang each node's larger (or smaller) neighbours on its smallest neighbour."""
    if larger:
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    else:
        both = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    hung = both.join(least, "src")
    if larger:
        hung = hung.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        hung = hung.select(F.col("dst").alias("src"), F.col("low").alias("dst")).unionByName(
            least.select("src", F.col("low").alias("dst")))
    return hung.where("src != dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); the component is its smallest node.

    Alternates two star steps until the edges no longer change, which takes about the
    logarithm of the longest chain in rounds.  Each round starts from a written table.
    Hubs are only aggregated and joined, never gathered.  Loops and null ends are ignored.
    """
    edges = staged(edges.where("src != dst").select("src", "dst").distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, edges = state, staged(_stars(_stars(edges, True), False), "edges")
    low = edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(low)
