"""Typing landed rows into silver shape.

Master files and fuel purchases drop whole-row repeats on the landed text first and are typed
afterwards, so two rows that differ only in white space around a number stay two rows. Shipments
are typed row by row with every repeat kept; choosing one row per shipment happens later.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulstar.functions.time import instant, on_day
from haulstar.functions.text import (
    parse_date,
    parse_double,
    parse_int,
    parse_trimmed_bool,
    parse_trimmed_date,
    parse_trimmed_double,
    parse_trimmed_int,
    parse_trimmed_timestamp,
    strip,
)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns, nulls equal to nulls.

    ``distinct`` aggregates partially on each partition before the shuffle, so repeated rows
    collapse map-side and a hot repeated row never lands whole on one task.
    """
    return df.distinct()


def conform_carriers(raw: DataFrame) -> DataFrame:
    """Carrier master: distinct landed rows, then fleet size, rating and rate typed."""
    return dedupe_rows(raw).select(
        "carrier_id",
        "carrier_name",
        "home_country",
        parse_int("fleet_size").alias("fleet_size"),
        parse_double("safety_rating").alias("safety_rating"),
        parse_double("contracted_rate_per_km_eur").alias("contracted_rate_per_km_eur"),
    )


def conform_lanes(raw: DataFrame) -> DataFrame:
    """Lane master: distinct landed rows, then distance and standard transit time typed."""
    return dedupe_rows(raw).select(
        "lane_id",
        "origin_city",
        "dest_city",
        parse_int("distance_km").alias("distance_km"),
        parse_double("std_transit_hours").alias("std_transit_hours"),
    )


def conform_fuel(raw: DataFrame) -> DataFrame:
    """Fuel purchases: distinct landed rows, then date, litres and price typed."""
    return dedupe_rows(raw).select(
        "purchase_id",
        "carrier_id",
        parse_date("purchase_date").alias("purchase_date"),
        parse_int("litres").alias("litres"),
        parse_double("price_per_litre_eur").alias("price_per_litre_eur"),
        "country",
    )


def transit_hours(pickup: Column, delivery: Column) -> Column:
    """Hours between two instants from their whole epoch seconds, unrounded."""
    return (F.unix_seconds(delivery) - F.unix_seconds(pickup)).cast(T.DoubleType()) / F.lit(3600.0)


def conform_shipments(raw: DataFrame) -> DataFrame:
    """Type every landed shipment row and derive transit hours; repeats are kept.

    Identifiers, service type and status stay exactly as landed. ``landing_date`` may arrive as
    text (landing extract) or as a date (bronze table). Typed fields are trimmed once in their own
    projection, so each value is trimmed a single time however often the rules look at it.
    """
    typed_text = ["pickup_ts", "delivery_ts", "weight_kg", "linehaul_cost_eur", "fuel_surcharge_pct",
                  "customer_revenue_eur", "on_time_flag"]
    date_is_typed = isinstance(raw.schema["landing_date"].dataType, T.DateType)
    trimmed = raw.select(
        "shipment_id", "lane_id", "carrier_id", "service_type", "status",
        *[strip(c).alias(c) for c in typed_text],
        F.col("landing_date") if date_is_typed else strip("landing_date").alias("landing_date"),
    )
    typed = trimmed.select(
        "shipment_id",
        "lane_id",
        "carrier_id",
        "service_type",
        parse_trimmed_timestamp("pickup_ts").alias("pickup_ts"),
        parse_trimmed_timestamp("delivery_ts").alias("delivery_ts"),
        parse_trimmed_int("weight_kg").alias("weight_kg"),
        parse_trimmed_double("linehaul_cost_eur").alias("linehaul_cost_eur"),
        parse_trimmed_double("fuel_surcharge_pct").alias("fuel_surcharge_pct"),
        parse_trimmed_double("customer_revenue_eur").alias("customer_revenue_eur"),
        parse_trimmed_bool("on_time_flag").alias("on_time_flag"),
        "status",
        F.col("landing_date") if date_is_typed else parse_trimmed_date("landing_date").alias("landing_date"),
    )
    return typed.withColumn("transit_hours", transit_hours(F.col("pickup_ts"), F.col("delivery_ts")))


def load_date_slice(shipments: DataFrame, load_date: date, full: bool = False) -> DataFrame:
    """Rows of the load day's folder whose pickup falls on that day; everything when ``full``.

    Late-file rows (pickup on another day) and rows with an unreadable pickup drop out.
    """
    if full:
        return shipments
    return shipments.filter((F.col("landing_date") == F.lit(load_date)) & on_day("pickup_ts", load_date))


def high_water_filter(df: DataFrame, column: str, mark: datetime | None) -> DataFrame:
    """Rows strictly after the stored mark; null values drop; a null mark keeps every value."""
    if mark is None:
        return df.filter(F.col(column).isNotNull())
    return df.filter(F.col(column) > instant(mark))


def read_mark(text: str | None) -> datetime | None:
    """A stored high-water mark ``yyyy-MM-ddTHH:mm:ss`` as a UTC instant."""
    if text is None or not str(text).strip():
        return None
    return datetime.strptime(str(text).strip(), "%Y-%m-%dT%H:%M:%S")
