"""The refinement chain over a folder of landed freight extracts.

``Freight`` reads the landed tables (one Parquet extract per table, every field as text) with
declared schemas and exposes each refinement step lazily: typed shipments, one row per
shipment, accepted and quarantined rows, and the enriched shipment fact. Nothing runs until a
query asks for rows, and each query is one Catalyst plan from scan to result.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from haulstar import schemas
from haulstar.session import ensure_utc
from haulstar.operators.conform import conform_carriers, conform_fuel, conform_lanes, conform_shipments
from haulstar.operators.refine import accepted_rows, dedupe_by_key, quarantine_rows, tag_quarantine
from haulstar.operators.star import fact_columns, fact_with_lanes

# Quarantine time stamped on rejected rows when a query does not pass one.
DEFAULT_AS_OF = datetime(2026, 7, 1, 2, 0, 0)

LANDED_SCHEMAS = {
    "landing_carriers": schemas.LANDING_CARRIERS,
    "landing_lanes": schemas.LANDING_LANES,
    "landing_fuel": schemas.LANDING_FUEL,
    "landing_shipments": schemas.LANDING_SHIPMENTS,
    "city_points": schemas.CITY_POINTS,
    "ingestion_control": schemas.CONTROL,
    "region_grants": schemas.REGION_GRANTS,
    "ping_messages": schemas.PING_MESSAGES,
    "delivery_confirmations": schemas.DELIVERY_CONFIRMATIONS,
}


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table from ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Freight:
    """Lazy refinement steps over the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF):
        self.spark = ensure_utc(spark)
        self.folder = folder
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.folder, name)

    @cached_property
    def carriers(self) -> DataFrame:
        return conform_carriers(self.raw("landing_carriers"))

    @cached_property
    def lanes(self) -> DataFrame:
        return conform_lanes(self.raw("landing_lanes"))

    @cached_property
    def fuel(self) -> DataFrame:
        return conform_fuel(self.raw("landing_fuel"))

    @cached_property
    def typed_shipments(self) -> DataFrame:
        return conform_shipments(self.raw("landing_shipments"))

    @cached_property
    def deduped(self) -> DataFrame:
        return dedupe_by_key(self.typed_shipments)

    @cached_property
    def tagged(self) -> DataFrame:
        return tag_quarantine(self.deduped, self.carriers, self.as_of)

    @cached_property
    def accepted(self) -> DataFrame:
        return accepted_rows(self.tagged)

    @cached_property
    def quarantine(self) -> DataFrame:
        return quarantine_rows(self.tagged)

    @cached_property
    def enriched_fact(self) -> DataFrame:
        return fact_with_lanes(self.accepted, self.lanes)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_columns(self.enriched_fact)
