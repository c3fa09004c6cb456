"""Planning carrier capacity: the next load for an emptied truck, and the shipments to expect per lane."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.operators.asof import latest_before

NEXT_LOAD_WITHIN = timedelta(hours=24)
HOUR_US = 3_600_000_000


def backhaul_matches(enriched_fact: DataFrame, within: timedelta = NEXT_LOAD_WITHIN) -> DataFrame:
    """For every delivered leg, the carrier's next load from the city where the truck was emptied.

    This is an as-of join with time running backwards: the latest pickup before the delivery in that direction is
    the first one after it. Every pickup time of a carrier and city keeps its two smallest shipment ids, because a
    leg within one city may find itself there. Such a leg asks a second time, from just after its own pickup.
    """
    place = lambda city: F.struct("carrier_id", F.col(city).alias("city")).alias("place")
    legs = enriched_fact.where(F.col("carrier_id").isNotNull())
    loads = legs.where(F.col("origin_city").isNotNull() & F.col("pickup_ts").isNotNull()).select(
        place("origin_city"), (-F.unix_micros("pickup_ts")).alias("at"), "shipment_id")
    # smallest id, and the smallest of the others, without gathering all ids of an instant
    first = loads.groupBy("place", "at", "shipment_id").agg(F.lit(1).alias("_one")).groupBy("place", "at").agg(
        F.min("shipment_id").alias("first"), F.max("shipment_id").alias("last"), F.count("_one").alias("n"))
    second = loads.join(first.where("n > 2"), ["place", "at"]).where("shipment_id > first").groupBy("place", "at").agg(
        F.min("shipment_id").alias("second"))
    known = first.join(second, ["place", "at"], "left").select("place", "at", F.struct(
        "at", "first", F.coalesce("second", F.when(F.col("n") > 1, F.col("last"))).alias("second")).alias("value"))

    delivered, picked_up = F.unix_micros("delivery_ts"), F.unix_micros("pickup_ts")
    moments = F.when(picked_up >= delivered, F.array(-delivered, -(picked_up + 1))).otherwise(F.array(-delivered))
    asked = legs.where(F.col("delivery_ts").isNotNull() & F.col("dest_city").isNotNull()).select(
        place("dest_city"), F.explode(moments).alias("at"), F.struct("shipment_id", "delivery_ts").alias("ask"))
    other = F.when(F.col("value.first") != F.col("ask.shipment_id"), F.col("value.first")).otherwise(F.col("value.second"))
    wait = -F.col("value.at") - F.unix_micros("ask.delivery_ts")
    found = latest_before(asked, known, "place").withColumn("load", F.when(
        other.isNotNull() & (wait < within // timedelta(microseconds=1)), F.struct(wait.alias("wait"), other.alias("shipment_id"))))
    return found.groupBy("ask.shipment_id", "place", "ask.delivery_ts").agg(F.min("load").alias("load")).select(
        "shipment_id", F.col("place.city").alias("dest_city"), "place.carrier_id", "delivery_ts",
        F.col("load.shipment_id").alias("next_shipment_id"), (F.col("load.wait") / F.lit(float(HOUR_US))).alias("wait_hours"))


def lane_demand_forecast(shipments: DataFrame, first_month: date, months: int = 3) -> DataFrame:
    """Expected shipments per lane for the months from ``first_month`` on.

    A single lane and month is too small a number to repeat itself, so each lane gets its share of the last twelve
    months, and the season comes from the whole network: the same month a year earlier, grown as the last quarter grew
    against its own year before. A month that the history does not reach counts as an average one. ``shipments`` holds
    one row per shipment, as known when the forecast is made; pickups from ``first_month`` on are not learnt from.
    """
    start = F.lit(first_month)
    age = F.months_between(start, F.trunc("pickup_ts", "month")).cast("int")
    monthly = shipments.where(F.col("lane_id").isNotNull() & F.col("pickup_ts").isNotNull()).groupBy(
        "lane_id", age.alias("age")).agg(F.count("*").alias("n"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    total = lambda low, high: F.coalesce(F.sum(F.when(F.col("age").between(low, high), F.col("n"))), F.lit(0))
    network = monthly.groupBy("age").agg(F.sum("n").alias("n")).select("age", "n", ahead).groupBy("ahead").agg(
        total(1, 12).alias("year"), total(12 - F.col("ahead"), 12 - F.col("ahead")).alias("same_month"),
        total(1, 3).alias("quarter"), total(13, 15).alias("quarter_before"))
    grown = F.when((F.col("same_month") > 0) & (F.col("quarter_before") > 0), F.col("same_month") * F.col("quarter") / F.col("quarter_before"))
    season = network.select("ahead", (F.coalesce(grown, F.col("year") / 12) / F.nullif("year", F.lit(0))).alias("season"))
    lanes = monthly.groupBy("lane_id").agg(total(1, 12).alias("year")).select("lane_id", "year", ahead)
    return lanes.join(season, "ahead").select(
        "lane_id", F.date_format(F.add_months(start, F.col("ahead")), "yyyy-MM").alias("year_month"),
        F.coalesce(F.col("year") * F.col("season"), F.lit(0.0)).alias("expected_shipments"))


def forecast_beside_actual(forecast: DataFrame, shipments: DataFrame) -> DataFrame:
    """A forecast with the shipments that were picked up in the end."""
    actual = shipments.groupBy("lane_id", F.date_format("pickup_ts", "yyyy-MM").alias("year_month")).agg(F.count("*").alias("actual_shipments"))
    return forecast.join(actual, ["lane_id", "year_month"], "left").withColumn(
        "actual_shipments", F.coalesce("actual_shipments", F.lit(0)))
