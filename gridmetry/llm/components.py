"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetry.session import cut_lineage


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the least of u and u's neighbours as ``m``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").withColumn("m", F.least("u", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node: (node, component).

    ``edges`` has two columns of one orderable type; direction, repeats and
    self-loops don't matter, and edges with a null end are left out.  Nodes
    without an edge to another node don't appear.  Every round links larger
    neighbours, then smaller ones, to the least neighbour, until each node
    points at its component's least node; chains shrink exponentially, so a
    few rounds suffice.  Each round's edges go to the checkpoint folder, and a
    node with many neighbours is never gathered into one row.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    links = cut_lineage(links)
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_least_neighbour(large)
        links = small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        links = cut_lineage(links.select("e.*").where("u > v").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
