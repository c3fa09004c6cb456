"""Small hand-built inputs for tests. Every identifier and value here is made up for the test."""

from __future__ import annotations

import datetime as dt

from haulstar import schemas

BASE = dict(
    shipment_id="SHP1", lane_id="LN1", carrier_id="CAR001", service_type="FTL",
    pickup_ts=dt.datetime(2026, 3, 16, 8, 0, 0), delivery_ts=dt.datetime(2026, 3, 16, 12, 0, 0),
    weight_kg=1000, linehaul_cost_eur=100.0, fuel_surcharge_pct=0.1, customer_revenue_eur=150.0,
    on_time_flag=True, status="Delivered", landing_date=dt.date(2026, 3, 16), transit_hours=4.0,
)


def shipment(**overrides) -> tuple:
    row = dict(BASE, **overrides)
    return tuple(row[c] for c in schemas.SHIPMENTS.fieldNames())


def shipments(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.SHIPMENTS)


def carriers(spark, ids: list[str], country: str = "NL"):
    return spark.createDataFrame([(i, f"Name {i}", country, 10, 4.0, 1.2) for i in ids], schemas.CARRIERS)


def lanes(spark, rows: list[tuple]):
    """rows of (lane_id, origin_city, dest_city, distance_km, std_transit_hours)."""
    return spark.createDataFrame(rows, schemas.LANES)
