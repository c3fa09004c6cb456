"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.llm.shared import checkpointed, spread

SALTS = 8


def _to_least(links: DataFrame) -> DataFrame:
    """Point every ``v`` linked from ``u`` at the least of ``u`` and its ``v``; ``u`` too.

    A node with very many links is split over several tasks by a salt on the other end.
    """
    least = (links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    return links.withColumn("salt", spread(F.col("v"), SALTS)).join(least, ["u", "salt"]).select("u", "v", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(u, v)``; the root is the component's least node.

    Null ends and self links are ignored; an empty table gives an empty result. Each round ends in a
    checkpoint, so a lost executor costs one round at most.
    """
    down = F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    now = checkpointed(links.where("u <> v").select(*down).distinct())
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        seen = mark
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_least(large)
        now = checkpointed(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                           .unionByName(small.select("u", F.col("m").alias("v"))).distinct())
