"""The gold star schema: shipment fact, date dimension and star slices.

The fact keeps one row per accepted delivered leg per matching lane row. Lane attributes that
later measures need (origin, destination, standard transit time) are carried from that same lane
row, so no query joins the lane file a second time and fans rows out again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulstar.functions.money import exact_ratio, money, rate, round_half_up
from haulstar.schemas import FACT

DELIVERED = "Delivered"
# Lane attributes carried beside the fact columns for measures and report groupings.
LANE_ATTRIBUTES = ("origin_city", "dest_city", "std_transit_hours")

# Default calendar of the date dimension (inclusive bounds).
CALENDAR_START = date(2025, 1, 1)
CALENDAR_END = date(2027, 6, 30)


def date_key(ts: Column) -> Column:
    """UTC date of an instant as integer yyyyMMdd."""
    d = F.to_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType())


def fact_with_lanes(accepted: DataFrame, lanes: DataFrame) -> DataFrame:
    """Fact rows plus the lane attributes of the lane row each was built from.

    The lane file is a small dimension: the join is planned as a broadcast hash join while its
    measured size is under the broadcast threshold, and as a shuffle join beyond it.
    """
    lane_side = lanes.select("lane_id", "distance_km", *LANE_ATTRIBUTES)
    joined = accepted.filter(F.col("status") == F.lit(DELIVERED)).join(lane_side, "lane_id", "inner")
    cost = round_half_up(money("linehaul_cost_eur") * (F.lit(1) + rate("fuel_surcharge_pct")), 2)
    margin = round_half_up(money("customer_revenue_eur") - cost, 2)
    per_km = round_half_up(exact_ratio(cost, F.col("distance_km")), 3)
    return joined.select(
        "shipment_id",
        date_key(F.col("pickup_ts")).alias("date_key"),
        "lane_id",
        "carrier_id",
        "service_type",
        "pickup_ts",
        "delivery_ts",
        "transit_hours",
        "weight_kg",
        "distance_km",
        cost.cast(T.DoubleType()).alias("total_cost_eur"),
        "customer_revenue_eur",
        margin.cast(T.DoubleType()).alias("margin_eur"),
        per_km.cast(T.DoubleType()).alias("cost_per_km_eur"),
        "on_time_flag",
        *LANE_ATTRIBUTES,
    )


def fact_columns(enriched: DataFrame) -> DataFrame:
    """The fifteen published fact columns."""
    return enriched.select(*FACT.fieldNames())


def fact_shipments(accepted: DataFrame, lanes: DataFrame) -> DataFrame:
    """Gold fact: delivered accepted legs on a known lane with staged rounded cost, margin and
    cost per km (cost is rounded first; margin and cost per km use the rounded cost)."""
    return fact_columns(fact_with_lanes(accepted, lanes))


def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Inclusive calendar with key, year, month number and name, quarter, ISO week, day name and a
    weekend flag. Generated with ``range`` so it is split across tasks like any other scan."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast(T.IntegerType()))
    base = spark.range(0, max(days, 0)).select(d.alias("date"))
    return base.select(
        "date",
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast(T.IntegerType()).alias("date_key"),
        F.year("date").alias("year"),
        F.month("date").alias("month_num"),
        F.date_format("date", "MMM").alias("month"),
        F.concat(F.lit("Q"), F.quarter("date").cast(T.StringType())).alias("quarter"),
        F.weekofyear("date").alias("week_of_year"),
        F.date_format("date", "EEE").alias("day_name"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )


def carrier_names(carriers: DataFrame) -> DataFrame:
    """Distinct (carrier_id, carrier_name) pairs of the carrier dimension."""
    return carriers.select("carrier_id", "carrier_name").distinct()


def slice_star(
    enriched_fact: DataFrame,
    by: list[str | Column],
    measures: list[str],
    carriers: DataFrame | None = None,
    carrier_filter: Column | None = None,
    lanes: DataFrame | None = None,
    lane_filter: Column | None = None,
    fact_filter: Column | None = None,
) -> DataFrame:
    """Named measures over the star, grouped by any fact or lane attribute.

    Dimension filters flow to the fact through semi joins on the dimension keys, so a member with
    several dimension rows still counts each fact row once; fact filters (dates, service types)
    apply directly and reach the scan of a stored fact.
    """
    from haulstar.operators.measures import measures_by

    rows = enriched_fact if fact_filter is None else enriched_fact.filter(fact_filter)
    if carrier_filter is not None:
        if carriers is None:
            raise ValueError("a carrier filter needs the carrier dimension")
        rows = rows.join(carriers.filter(carrier_filter).select("carrier_id"), "carrier_id", "left_semi")
    if lane_filter is not None:
        if lanes is None:
            raise ValueError("a lane filter needs the lane dimension")
        rows = rows.join(lanes.filter(lane_filter).select("lane_id"), "lane_id", "left_semi")
    return measures_by(rows, by, measures)


def star_slice(enriched_fact: DataFrame, carriers: DataFrame, home_country: str = "DE") -> DataFrame:
    """Measures over fact rows whose carrier has a dimension row with the home country, grouped
    by the lane's origin city and pickup year."""
    out = slice_star(
        enriched_fact,
        by=["origin_city", F.year("pickup_ts").alias("year")],
        measures=["shipments", "total_revenue_eur", "total_cost_eur", "margin_eur", "margin_pct"],
        carriers=carriers,
        carrier_filter=F.col("home_country") == F.lit(home_country),
    )
    return out
