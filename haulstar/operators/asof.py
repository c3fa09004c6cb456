"""As-of joins: for each question, the latest known value at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def latest_before(asked: DataFrame, known: DataFrame, key: str, width: int = HOUR_US) -> DataFrame:
    """``(key, ask, value)`` for every row of ``asked (key, at, ask)``.

    ``known`` holds ``(key, at, value)``; ``value`` is a struct that starts with ``at``, so the greatest value is the
    latest one and its further fields break ties. Times are whole numbers. Value is null where nothing is that old.

    Keys are cut into time slices, so one busy key is spread over tasks. Within a slice a running maximum finds
    the value; what earlier slices left is one row per key and slice.
    """
    slice_ = F.floor(F.col("at") / width).alias("slice")
    known = known.select(key, slice_, "at", "value")
    asked = asked.select(key, slice_, "at", "ask")
    ends = known.groupBy(key, "slice").agg(F.max("value").alias("last")).unionByName(
        asked.select(key, "slice").distinct(), allowMissingColumns=True).groupBy(key, "slice").agg(F.max("last").alias("last"))
    before = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ends.select(key, "slice", F.max("last").over(before).alias("earlier"))
    so_far = Window.partitionBy(key, "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = known.unionByName(asked, allowMissingColumns=True).withColumn("value", F.max("value").over(so_far))
    return rows.where(F.col("ask").isNotNull()).join(earlier, [key, "slice"]).select(
        key, "ask", F.coalesce("value", "earlier").alias("value"))
