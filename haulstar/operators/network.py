"""The lane network: candidate lanes between cities and the busiest lanes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Great-circle distance parameters: mean earth radius in km; road distance is the great-circle
# distance times the road factor, and pairs closer than the minimum are not lanes.
EARTH_RADIUS_KM = 6371.0
ROAD_FACTOR = 1.28
MIN_LANE_KM = 60.0


def lane_network(cities: DataFrame, road_factor: float = ROAD_FACTOR, min_km: float = MIN_LANE_KM,
                 radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Every ordered pair of different cities with its haversine road distance.

    The candidate set is by definition every ordered pair of the city master file, so this is
    the one place where a pairwise join is the feature; it runs on the small city table (planned
    as a broadcast nested-loop join) and never on shipments. Pairs below ``min_km`` are dropped
    before rounding; lane ids number the kept pairs in (origin, destination) text order.
    """
    a = cities.select(F.col("city").alias("origin_city"), F.radians("lat").alias("_lat1"), F.radians("lon").alias("_lon1"))
    b = cities.select(F.col("city").alias("dest_city"), F.radians("lat").alias("_lat2"), F.radians("lon").alias("_lon2"))
    pairs = a.join(b, F.col("origin_city") != F.col("dest_city"), "inner")
    h = (
        F.pow(F.sin((F.col("_lat2") - F.col("_lat1")) / 2), 2)
        + F.cos("_lat1") * F.cos("_lat2") * F.pow(F.sin((F.col("_lon2") - F.col("_lon1")) / 2), 2)
    )
    road = F.lit(2 * radius_km) * F.asin(F.sqrt(h)) * F.lit(float(road_factor))
    kept = pairs.select("origin_city", "dest_city", road.alias("_road_km")).filter(F.col("_road_km") >= F.lit(float(min_km)))
    w = Window.orderBy("origin_city", "dest_city")
    return kept.select(
        F.format_string("LN%04d", F.row_number().over(w)).alias("lane_id"),
        "origin_city",
        "dest_city",
        F.round("_road_km").cast(T.IntegerType()).alias("distance_km"),
    )


def top_lanes(deduped: DataFrame, lanes: DataFrame, k: int = 20) -> DataFrame:
    """The k listed lanes with the most deduplicated shipments (ties by lane id).

    Shipments are counted per lane with partial aggregation, the counts meet one row per listed
    lane, and ``orderBy().limit(k)`` runs as a per-partition top-k merged once.
    """
    per_lane = deduped.groupBy("lane_id").agg(F.count(F.lit(1)).alias("_n"))
    named = lanes.groupBy("lane_id").agg(
        F.min_by(
            F.struct("origin_city", "dest_city"),
            F.struct(F.col("origin_city").isNull(), F.col("origin_city"), F.col("dest_city").isNull(), F.col("dest_city")),
        ).alias("_names")
    )
    counted = named.join(per_lane, "lane_id", "left").select(
        "lane_id", "_names.origin_city", "_names.dest_city",
        F.coalesce(F.col("_n"), F.lit(0)).cast(T.LongType()).alias("shipments"),
    )
    top = counted.orderBy(F.col("shipments").desc(), F.col("lane_id").asc()).limit(k)
    w = Window.orderBy(F.col("shipments").desc(), F.col("lane_id").asc())
    return top.select(
        F.row_number().over(w).cast(T.IntegerType()).alias("position"), "lane_id", "origin_city", "dest_city", "shipments"
    )
