"""Connected components of large graphs by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each step hangs a node's neighbours on the smallest one: first the larger
    neighbours, then the others.  Minima are taken before any join, so a node
    with very many neighbours needs no task of its own.  Few steps suffice, as
    every one about halves the distances.  No edges give an empty result.
    """
    links = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = (both.join(written(least, "least"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = written(larger.where("a != b").distinct(), "links")
        # The links now lead from larger to smaller nodes.
        least = written(links.groupBy("a").agg(F.min("b").alias("least")), "least")
        links = written(links.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
            .select("l.*").where("a != b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
