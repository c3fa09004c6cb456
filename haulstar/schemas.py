"""Declared schemas of every table the package reads or writes. No schema is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# Landed master and transaction files: every field is text exactly as written.
LANDING_CARRIERS = _text(
    "carrier_id", "carrier_name", "home_country", "fleet_size", "safety_rating", "contracted_rate_per_km_eur"
)
LANDING_LANES = _text("lane_id", "origin_city", "dest_city", "distance_km", "std_transit_hours")
LANDING_FUEL = _text("purchase_id", "carrier_id", "purchase_date", "litres", "price_per_litre_eur", "country")
SHIPMENT_FILE_COLUMNS = (
    "shipment_id", "lane_id", "carrier_id", "service_type", "pickup_ts", "delivery_ts", "weight_kg",
    "linehaul_cost_eur", "fuel_surcharge_pct", "customer_revenue_eur", "on_time_flag", "status",
)
# The CSV files of one landing day carry the twelve shipment fields; the day comes from the folder.
SHIPMENT_FILE = _text(*SHIPMENT_FILE_COLUMNS)
LANDING_SHIPMENTS = _text(*SHIPMENT_FILE_COLUMNS, "landing_date")
# Bronze keeps the landed text and the date of the folder it was read from.
BRONZE_SHIPMENTS = T.StructType(SHIPMENT_FILE.fields + [T.StructField("landing_date", T.DateType(), True)])

CARRIERS = T.StructType([
    T.StructField("carrier_id", T.StringType()),
    T.StructField("carrier_name", T.StringType()),
    T.StructField("home_country", T.StringType()),
    T.StructField("fleet_size", T.IntegerType()),
    T.StructField("safety_rating", T.DoubleType()),
    T.StructField("contracted_rate_per_km_eur", T.DoubleType()),
])
LANES = T.StructType([
    T.StructField("lane_id", T.StringType()),
    T.StructField("origin_city", T.StringType()),
    T.StructField("dest_city", T.StringType()),
    T.StructField("distance_km", T.IntegerType()),
    T.StructField("std_transit_hours", T.DoubleType()),
])
FUEL = T.StructType([
    T.StructField("purchase_id", T.StringType()),
    T.StructField("carrier_id", T.StringType()),
    T.StructField("purchase_date", T.DateType()),
    T.StructField("litres", T.IntegerType()),
    T.StructField("price_per_litre_eur", T.DoubleType()),
    T.StructField("country", T.StringType()),
])
SHIPMENTS = T.StructType([
    T.StructField("shipment_id", T.StringType()),
    T.StructField("lane_id", T.StringType()),
    T.StructField("carrier_id", T.StringType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("pickup_ts", T.TimestampType()),
    T.StructField("delivery_ts", T.TimestampType()),
    T.StructField("weight_kg", T.IntegerType()),
    T.StructField("linehaul_cost_eur", T.DoubleType()),
    T.StructField("fuel_surcharge_pct", T.DoubleType()),
    T.StructField("customer_revenue_eur", T.DoubleType()),
    T.StructField("on_time_flag", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("landing_date", T.DateType()),
    T.StructField("transit_hours", T.DoubleType()),
])
QUARANTINE = T.StructType(SHIPMENTS.fields + [
    T.StructField("quarantine_reason", T.StringType()),
    T.StructField("quarantined_at", T.TimestampType()),
])
FACT = T.StructType([
    T.StructField("shipment_id", T.StringType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("lane_id", T.StringType()),
    T.StructField("carrier_id", T.StringType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("pickup_ts", T.TimestampType()),
    T.StructField("delivery_ts", T.TimestampType()),
    T.StructField("transit_hours", T.DoubleType()),
    T.StructField("weight_kg", T.IntegerType()),
    T.StructField("distance_km", T.IntegerType()),
    T.StructField("total_cost_eur", T.DoubleType()),
    T.StructField("customer_revenue_eur", T.DoubleType()),
    T.StructField("margin_eur", T.DoubleType()),
    T.StructField("cost_per_km_eur", T.DoubleType()),
    T.StructField("on_time_flag", T.BooleanType()),
])
DIM_DATE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month_num", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("week_of_year", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
])
SCORECARD = T.StructType([
    T.StructField("year_month", T.StringType()),
    T.StructField("carrier_id", T.StringType()),
    T.StructField("carrier_name", T.StringType()),
    T.StructField("shipments", T.IntegerType()),
    T.StructField("total_km", T.LongType()),
    T.StructField("total_cost_eur", T.DecimalType(14, 2)),
    T.StructField("total_revenue_eur", T.DecimalType(14, 2)),
    T.StructField("margin_eur", T.DecimalType(14, 2)),
    T.StructField("margin_pct", T.DecimalType(6, 3)),
    T.StructField("cost_per_km_eur", T.DecimalType(8, 3)),
    T.StructField("otd_pct", T.DecimalType(6, 3)),
    T.StructField("snapshot_utc", T.TimestampType()),
])
CONTROL = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("source_folder", T.StringType()),
    T.StructField("source_format", T.StringType()),
    T.StructField("load_type", T.StringType()),
    T.StructField("watermark_column", T.StringType()),
    T.StructField("watermark_value", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("notebook_name", T.StringType()),
])
RUN_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("rows_loaded", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_utc", T.TimestampType()),
    T.StructField("ended_utc", T.TimestampType()),
    T.StructField("error_message", T.StringType()),
])
CHECK_RESULT = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])
GATE_RESULT = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("gate_passed", T.BooleanType()),
])
REGION_GRANTS = T.StructType([
    T.StructField("upn", T.StringType()),
    T.StructField("origin_city", T.StringType()),
])
CITY_POINTS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# Telemetry: the message-hub capture envelope and the ten-field ping body.
PING_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("hub_partition", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
DELIVERY_CONFIRMATIONS = T.StructType([
    T.StructField("confirmation_id", T.LongType()),
    T.StructField("truck_id", T.StringType()),
    T.StructField("confirmed_at", T.TimestampType()),
    T.StructField("site_lat", T.DoubleType()),
    T.StructField("site_lon", T.DoubleType()),
])
PING_BODY = T.StructType([
    T.StructField("truck_id", T.StringType()),
    T.StructField("carrier_id", T.StringType()),
    T.StructField("shipment_id", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("speed_kph", T.DoubleType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("fuel_pct", T.DoubleType()),
    T.StructField("event_type", T.StringType()),
])
PINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("truck_id", T.StringType()),
    T.StructField("carrier_id", T.StringType()),
    T.StructField("shipment_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("speed_kph", T.DoubleType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("fuel_pct", T.DoubleType()),
    T.StructField("event_type", T.StringType()),
])
ALERTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("truck_id", T.StringType()),
    T.StructField("carrier_id", T.StringType()),
    T.StructField("shipment_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("severity", T.StringType()),
])
LATEST_POSITION = T.StructType([
    T.StructField("truck_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("speed_kph", T.DoubleType()),
    T.StructField("fuel_pct", T.DoubleType()),
    T.StructField("temp_c", T.DoubleType()),
])
BURST_WINDOWS = T.StructType([
    T.StructField("carrier_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("alerts", T.LongType()),
])
