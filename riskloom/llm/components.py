"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its least neighbour, then its smaller ones. The number of
    rounds grows with the logarithm of the longest path. A node with very many
    links is only ever aggregated with partial minima or joined, so no task
    needs all of its links at once.
    """
    path = scratch.write(_downward(links))
    edges, state = scratch.read(path, _downward(links)), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        wide = wide.distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        narrow = wide.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge")).select("edge.*")
        new_path = scratch.write(_downward(narrow))
        new = scratch.read(new_path, edges)
        seen = new.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        scratch.delete(path)
        path, edges = new_path, new
        if seen == state:
            break
        state = seen
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def merge_clusters(clusters: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """``clusters`` (id, cluster) after joining the clusters that ``links`` (a, b) connect."""
    merged = connected_components(links, scratch)
    return scratch.save(clusters.join(merged, clusters["cluster"] == merged["node"], "left")
                        .select("id", F.coalesce("component", "cluster").alias("cluster")))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
