"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import discard, materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node
    of ``links``.

    Alternates large and small stars: first each node's larger neighbours, then
    its smaller ones move to its smallest neighbour, until all links point to
    their component's smallest node. The number of links never grows, and each
    step is an aggregate and a join; the links are stored after every round."""

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        # Links are (u, v) with v < u; large stars look at both directions.
        seen = edges if not larger else edges.union(edges.select("v", "u"))
        least = seen.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
        moved = seen.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"), F.col("u").alias("from"))
        if larger:
            moved = moved.filter(F.col("u") > F.col("from"))
        else:
            moved = moved.unionByName(least.select("u", F.col("least").alias("v"), F.lit(None).alias("from")))
        return moved.filter("v < u").select("u", "v").distinct()

    edges = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("v < u").distinct())
    before = None
    while True:
        # Hashes of the links tell whether a round changed them.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        after = materialize(star(star(edges, True), False))
        discard(edges)
        edges, before = after, state
    roots = edges.select("v").distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("v", "v"))
