"""The fleet against its deliveries and shipments: positions at a moment, exposure to alerts, trucks in trouble."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstar.functions.geo import haversine_km
from haulstar.operators.asof import HOUR_US, latest_before
from haulstar.operators.star import DELIVERED

FAR_KM = 5.0
# Entries of a distinct-count sketch, as a power of two: estimates are off by about one percent.
SKETCH_BITS = 13


def delivery_positions(confirmations: DataFrame, pings: DataFrame, far_km: float = FAR_KM) -> DataFrame:
    """For every confirmation, the truck's last position by then and its distance from the site."""
    at = F.unix_micros("ts")
    known = pings.dropna(subset=["truck_id", "ts", "lat", "lon"]).select(
        "truck_id", at.alias("at"), F.struct(at.alias("at"), "lat", "lon").alias("value"))
    asked = confirmations.select("truck_id", F.unix_micros("confirmed_at").alias("at"), F.struct("*").alias("ask"))
    found = latest_before(asked, known, "truck_id").select("ask.*", "value")
    km = haversine_km(F.col("value.lat"), F.col("value.lon"), F.col("site_lat"), F.col("site_lon"))
    return found.withColumn("distance_km", km).select(
        "confirmation_id", "truck_id", "confirmed_at", F.timestamp_micros("value.at").alias("ping_ts"), "distance_km",
        (F.col("distance_km") > far_km).alias("far"))


def _alerts_so_far(alerts: DataFrame) -> DataFrame:
    """Per carrier and instant with alerts, how many there were up to then: running sums per hour on top of
    the sums of all earlier hours."""
    different = alerts.dropna(subset=["carrier_id", "ts"]).drop("seq").distinct()
    instants = different.groupBy("carrier_id", F.unix_micros("ts").alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("severity") == "critical").alias("critical"))
    instants = instants.withColumn("slice", F.floor(F.col("at") / HOUR_US))
    earlier = Window.partitionBy("carrier_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("carrier_id", "slice").agg(F.sum("n").alias("n"), F.sum("critical").alias("critical")).select(
        "carrier_id", "slice", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "critical")])
    within = Window.partitionBy("carrier_id", "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return instants.join(hours, ["carrier_id", "slice"]).select(
        "carrier_id", "at", *[(F.sum(c).over(within) + F.col(f"{c}_before")).alias(c) for c in ("n", "critical")])


def shipments_under_alert(alerts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Delivered shipments that were under way during alerts of their carrier, redelivered messages counted once.

    The alerts between pickup and delivery are those up to the delivery less those before the pickup, so no
    shipment meets single alerts and a long trip costs no more than a short one.
    """
    totals = _alerts_so_far(alerts)
    trips = accepted.where((F.col("status") == DELIVERED) & (F.col("pickup_ts") <= F.col("delivery_ts")) & F.col("carrier_id").isNotNull())
    start, end = F.unix_micros("pickup_ts"), F.unix_micros("delivery_ts")
    moments = F.array(F.struct((start - 1).alias("at"), F.lit(-1).alias("sign")), F.struct(end.alias("at"), F.lit(1).alias("sign")))
    asked = trips.select("carrier_id", F.explode(moments).alias("m"), "shipment_id", start.alias("start"), "customer_revenue_eur").select(
        "carrier_id", "m.at", F.struct("m.sign", "shipment_id", "start", "customer_revenue_eur").alias("ask"))
    counted = latest_before(asked, totals.select("carrier_id", "at", F.struct("at", "n", "critical").alias("value")), "carrier_id")
    share = lambda c: F.sum(F.col("ask.sign") * F.coalesce(F.col(f"value.{c}"), F.lit(0)))
    concerned = counted.groupBy("carrier_id", "ask.shipment_id", "ask.start", "ask.customer_revenue_eur").agg(
        share("n").alias("alerts"), share("critical").alias("critical_alerts")).where("alerts > 0")
    # the first alert from the pickup on is the latest one before it when time runs backwards
    backwards = totals.select("carrier_id", (-F.col("at")).alias("at"), F.struct((-F.col("at")).alias("at")).alias("value"))
    asked = concerned.select("carrier_id", (-F.col("start")).alias("at"), F.struct("*").alias("ask"))
    return latest_before(asked, backwards, "carrier_id").select(
        "ask.shipment_id", "carrier_id", "ask.alerts", "ask.critical_alerts", F.timestamp_micros(-F.col("value.at")).alias("first_alert_ts"),
        "ask.customer_revenue_eur")


def truck_summaries(alerts: DataFrame) -> DataFrame:
    """A set sketch of the trucks with alerts per carrier and hour. Sketches of any hours can be united and intersected."""
    return alerts.dropna(subset=["truck_id", "carrier_id", "ts"]).groupBy("carrier_id", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.theta_sketch_agg("truck_id", SKETCH_BITS).alias("seen"))


def trucks_in(hours: DataFrame, *keys: str) -> DataFrame:
    """Number of different trucks over any choice of stored hours, per value of ``keys``."""
    return hours.groupBy(*keys).agg(F.theta_sketch_estimate(F.theta_union_agg("seen", SKETCH_BITS)).alias("trucks"))


def alerting_trucks(hours: DataFrame) -> DataFrame:
    """Trucks with alerts per carrier and hour, those that had one in the hour before too, and those since midnight."""
    before = hours.select("carrier_id", (F.col("hour_start") + F.expr("interval 1 hour")).alias("hour_start"), F.col("seen").alias("seen_before"))
    day = F.date_trunc("day", "hour_start")
    later = hours.select("carrier_id", "hour_start", day.alias("day"))
    since_midnight = later.join(hours.select("carrier_id", day.alias("day"), F.col("hour_start").alias("earlier"), "seen"), ["carrier_id", "day"]).where(
        "earlier <= hour_start")
    so_far = trucks_in(since_midnight, "carrier_id", "hour_start").withColumnRenamed("trucks", "trucks_so_far")
    again = F.theta_sketch_estimate(F.theta_intersection("seen", "seen_before"))
    return hours.join(before, ["carrier_id", "hour_start"], "left").join(so_far, ["carrier_id", "hour_start"]).select(
        "carrier_id", "hour_start", F.theta_sketch_estimate("seen").alias("trucks"),
        F.when(F.col("seen_before").isNull(), 0).otherwise(again).alias("repeat_trucks"), "trucks_so_far")
