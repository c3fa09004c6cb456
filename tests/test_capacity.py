"""Shipment history, next loads and demand forecasts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_rows
from haulstar.operators import capacity, history
from haulstar.operators.refine import dedupe_by_key
from haulstar.plans import catalog, shipment_sql
from haulstar.plans.freight import Freight


@pytest.mark.parametrize("query,sql", [
    (catalog.shipment_history, shipment_sql.SHIPMENT_HISTORY_SQL),
    (catalog.backhaul_matches, shipment_sql.BACKHAUL_MATCHES_SQL),
    (catalog.margin_places, shipment_sql.MARGIN_PLACES_SQL),
])
def test_query_equals_sql(spark, odd, query, sql):
    columns, rows = duckdb_rows(odd, sql)
    assert rows
    assert_same_rows(query(spark, odd), columns, rows)


@pytest.mark.parametrize("day", [dt.date(2025, 6, 1), dt.date(2026, 3, 16), dt.date(2026, 12, 31)])
def test_history_gives_back_any_day(spark, odd, day):
    typed = Freight(spark, odd).typed_shipments
    known = dedupe_by_key(typed.where(F.col("landing_date") <= F.lit(day))).select("shipment_id", *history.DETAILS)
    then = history.shipments_on(history.shipment_history(typed), day)
    assert_same_rows(then, known.columns, [tuple(r) for r in known.collect()])


def test_next_load_equals_a_search(spark):
    rng = random.Random(7)
    day = dt.datetime(2026, 3, 1)
    at = lambda hours: day + dt.timedelta(hours=hours)
    legs = []
    for n in range(400):
        start = rng.randrange(80)
        legs.append((f"S{n:03}", rng.choice(["A", "A", "A", "B", None]), rng.choice(["X", "Y", None]), rng.choice(["X", "Y", "Z", None]),
                     None if n % 23 == 0 else at(start), None if n % 19 == 0 else at(start + rng.choice([-30, -1, 0, 2, 9, 300]))))
    legs += legs[:40]  # lanes listed twice
    legs += [("T1", "C", "X", "X", at(5), at(5)), ("T2", "D", "X", "X", at(5), at(4)), ("T3", "D", "X", "Y", at(9), at(9)), ("T4", "D", "X", "Y", at(28), at(28))]
    got = capacity.backhaul_matches(spark.createDataFrame(
        legs, "shipment_id string, carrier_id string, origin_city string, dest_city string, pickup_ts timestamp, delivery_ts timestamp")).collect()
    want = {}
    for shipment, carrier, _, city, _, end in legs:
        if carrier and city and end:
            loads = [(s[4], s[0]) for s in legs if s[0] != shipment and s[1] == carrier and s[2] == city and s[4] and dt.timedelta(0) <= s[4] - end < dt.timedelta(days=1)]
            want[shipment, city] = min(loads, default=(None, None))[::-1]
    assert {(r.shipment_id, r.dest_city): (r.next_shipment_id, r.wait_hours is not None and r.delivery_ts + dt.timedelta(hours=r.wait_hours) or None)
            for r in got} == want
    assert len(got) == len(want) and want["T2", "X"][0] == "T3" and want["T1", "X"] == (None, None)


def test_forecast_beats_repeating_the_last_month(spark, medium):
    rows = catalog.lane_demand_forecast(spark, medium).collect()
    typed = Freight(spark, medium).typed_shipments.where("landing_date < '2026-04-01'")
    march = {r.lane_id: r["count"] for r in dedupe_by_key(typed).where("date_format(pickup_ts, 'yyyy-MM') = '2026-03'").groupBy("lane_id").count().collect()}
    ours = sum(abs(r.expected_shipments - r.actual_shipments) for r in rows)
    repeated = sum(abs(march.get(r.lane_id, 0) - r.actual_shipments) for r in rows)
    assert len(rows) == len({(r.lane_id, r.year_month) for r in rows}) and ours <= 0.95 * repeated


def test_forecast_without_history(spark):
    schema = "lane_id string, pickup_ts timestamp"
    first = dt.date(2026, 4, 1)
    assert capacity.lane_demand_forecast(spark.createDataFrame([], schema), first).count() == 0
    new = [("N", dt.datetime(2026, 3, 5))] * 12 + [("OLD", dt.datetime(2020, 1, 1)), (None, dt.datetime(2026, 3, 5)), ("NEVER", None), ("SOON", dt.datetime(2026, 4, 2))]
    got = {(r.lane_id, r.year_month): r.expected_shipments for r in capacity.lane_demand_forecast(spark.createDataFrame(new, schema), first).collect()}
    assert got == {(lane, month): value for lane, value in (("N", 1.0), ("OLD", 0.0), ("SOON", 0.0)) for month in ("2026-04", "2026-05", "2026-06")}
