"""Queries over a loaded installation: the same operators on the stored gold tables.

After the nightly load has written gold, reports read the compact, date-clustered fact instead of
re-typing landed text: month and day filters prune files by their statistics and scans read only
the columns a query uses. ``GoldStar`` exposes the stored tables in the shape the operators take.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from haulstar import schemas
from haulstar.operators.star import LANE_ATTRIBUTES
from haulstar.plans.load import Lake
from haulstar.sources import tables


class GoldStar:
    """The stored star schema of one installation."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake

    @cached_property
    def fact(self) -> DataFrame:
        return tables.read_partition_versions(self.spark, self.lake.gold("fact_shipments"), schemas.FACT)

    @cached_property
    def carriers(self) -> DataFrame:
        return tables.read_table(self.spark, self.lake.gold("dim_carriers"), schemas.CARRIERS)

    @cached_property
    def lanes(self) -> DataFrame:
        return tables.read_table(self.spark, self.lake.gold("dim_lanes"), schemas.LANES)

    @cached_property
    def dates(self) -> DataFrame:
        return tables.read_table(self.spark, self.lake.gold("dim_date"), schemas.DIM_DATE)

    @cached_property
    def enriched_fact(self) -> DataFrame:
        """The fact with lane attributes from the lane dimension (one row per lane id there; the
        lane dimension is small and is broadcast)."""
        lane_side = self.lanes.select("lane_id", *LANE_ATTRIBUTES)
        return self.fact.join(lane_side, "lane_id", "inner").select(*self.fact.columns, *LANE_ATTRIBUTES)

    @cached_property
    def scorecard(self) -> DataFrame:
        return tables.read_partitioned(self.spark, self.lake.scorecard, schemas.SCORECARD)
