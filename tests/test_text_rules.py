"""Typing rules for landed text: each field converts only when the whole text is a valid literal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from haulstar.functions import parse_bool, parse_date, parse_double, parse_int, parse_timestamp
from haulstar.operators.conform import conform_carriers, conform_lanes, conform_shipments, transit_hours


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_integers(spark):
    got = one_column(spark, [" 12 ", "12,500", "+5", "-1", "1.5", "n/a", None, "1 204", "99999999999"], parse_int)
    assert got == [12, None, 5, -1, None, None, None, None, None]


def test_decimals(spark):
    got = one_column(spark, ["4,1", "4.1", " 0.122 ", "n/a", "1e5", "240", None], parse_double)
    assert got == [None, 4.1, 0.122, None, None, 240.0, None]


def test_booleans_and_dates(spark):
    assert one_column(spark, ["True", "false", "FALSE ", "yes", None], parse_bool) == [True, False, False, None, None]
    assert one_column(spark, ["2026-03-16", "12-03-2026", "2026-02-30", " 2025-01-01"], parse_date) == [
        dt.date(2026, 3, 16), None, None, dt.date(2025, 1, 1)]


def test_timestamps_are_utc_instants(spark):
    values = ["2025-03-03 14:50:22", "2025-03-03T14:50:22.475785Z", "2025-03-03 14:50:22+02:00",
              "09/01/2025 13:00:00", "2025-03-03 14:50", "2025-02-30 10:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(F.date_format(parse_timestamp(F.col("s")), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    assert got == ["2025-03-03 14:50:22.000000", "2025-03-03 14:50:22.475785", "2025-03-03 12:50:22.000000",
                   None, None, None]


def test_transit_hours_use_whole_seconds(spark):
    df = spark.createDataFrame([("2025-01-01 08:00:00.9", "2025-01-01 09:30:00.1")], "p string, d string")
    got = df.select(transit_hours(parse_timestamp(F.col("p")), parse_timestamp(F.col("d")))).first()[0]
    assert got == 1.5


def test_conform_shipments_keeps_text_and_repeats(spark):
    row = ("SHP1", "LN1", "CAR001", "FTL", "2026-03-16 08:00:00", None, "9,420", "100", "0.1", "150",
           "True", "Delivered ", "2026-03-16")
    raw = spark.createDataFrame([row, row], ",".join(f"c{i} string" for i in range(13))).toDF(
        "shipment_id", "lane_id", "carrier_id", "service_type", "pickup_ts", "delivery_ts", "weight_kg",
        "linehaul_cost_eur", "fuel_surcharge_pct", "customer_revenue_eur", "on_time_flag", "status", "landing_date")
    out = conform_shipments(raw).collect()
    assert len(out) == 2
    assert out[0]["status"] == "Delivered " and out[0]["weight_kg"] is None and out[0]["transit_hours"] is None
    assert out[0]["landing_date"] == dt.date(2026, 3, 16)


def test_masters_drop_whole_row_repeats_before_typing(spark):
    carriers = spark.createDataFrame(
        [("CAR001", "A ", "NL", "10", "4.1", "1.2"), ("CAR001", "A ", "NL", "10", "4.1", "1.2"),
         ("CAR001", "A ", "NL", " 10", "4.1", "1.2"), ("CAR002", "B", None, "n/a", "4,1", None)],
        "carrier_id string, carrier_name string, home_country string, fleet_size string, safety_rating string, "
        "contracted_rate_per_km_eur string")
    rows = sorted(conform_carriers(carriers).collect(), key=lambda r: (r[0], str(r[3])))
    assert len(rows) == 3
    assert rows[-1]["fleet_size"] is None and rows[-1]["safety_rating"] is None
    lanes = spark.createDataFrame([("LN1", "A", "B", "1 204", "3.1"), ("LN2", "A", "C", "0", None)],
                                  "lane_id string, origin_city string, dest_city string, distance_km string, std_transit_hours string")
    got = {r["lane_id"]: r["distance_km"] for r in conform_lanes(lanes).collect()}
    assert got == {"LN1": None, "LN2": 0}
