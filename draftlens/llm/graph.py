"""Connected components with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.session import discard, scratch_path


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of the undirected ``edges``; a component is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until each component is a star around its smallest node.  An edge list
    never grows, minima are pre-aggregated, and each round is written to the
    shared scratch folder, so a lost executor costs no earlier round.
    Edges with a null end, loops and repeated edges have no effect.
    """
    spark = edges.sparkSession
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    now = edges.where(F.col(a) != F.col(b)).select(high, low).distinct()
    path, state = None, None
    while True:
        fresh = scratch_path(spark, "components")
        now.write.parquet(fresh)
        if path:
            discard(spark, path)
        path, now = fresh, spark.read.parquet(fresh)
        found = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1000003)).first()
        if found == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct())
        state, now = found, _small_star(_large_star(now))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()
