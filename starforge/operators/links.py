"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import checkpoint_root


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group_id) for every id in ``links`` (a, b); group_id is the smallest id reachable.

    Each pass first links every larger neighbour of an id, then every smaller
    one, to the smallest neighbour, until all links lead to a group's smallest
    id.  Ids that are linked only with themselves are left out.  Passes are
    checkpointed, so the plan stays short and a lost executor costs one pass.
    """
    checkpoint_root(links.sparkSession)
    now = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        before = now
        both = now.union(now.select("b", "a"))
        centres = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        now = (both.join(centres, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
               .distinct().checkpoint())
        centres = now.groupBy("a").agg(F.min("b").alias("least"))
        now = (now.join(centres, "a")
               .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                         F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
               .select("link.*").where("a != b").distinct().checkpoint())
        if now.count() == before.count() and now.join(before, ["a", "b"], "left_anti").isEmpty():
            break
    return (now.select(F.col("a").alias("id"), F.col("b").alias("group_id"))
            .union(now.select("b", "b").distinct()))
