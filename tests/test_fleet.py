"""Fleet queries against plain SQL on the landed tables, and their building blocks against direct counting."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_rows
from haulstar.operators import fleet, marts
from haulstar.operators.asof import latest_before
from haulstar.plans import catalog, fleet_sql


@pytest.mark.parametrize("query,sql", [
    (catalog.delivery_positions, fleet_sql.DELIVERY_POSITIONS_SQL),
    (catalog.shipments_under_alert, fleet_sql.SHIPMENTS_UNDER_ALERT_SQL),
    (catalog.worst_lanes_by_carrier, fleet_sql.WORST_LANES_BY_CARRIER_SQL),
])
def test_query_equals_sql(spark, odd, query, sql):
    columns, rows = duckdb_rows(odd, sql)
    assert rows
    assert_same_rows(query(spark, odd), columns, rows)


@pytest.mark.parametrize("width", [1, 10, 1000])
def test_latest_before_equals_a_search(spark, width):
    rng = random.Random(3)
    known = [(rng.choice("aaab"), rng.randrange(-50, 150), rng.randrange(5)) for _ in range(150)]
    asked = [(rng.choice("aabc"), rng.randrange(-60, 160), n) for n in range(200)]
    got = latest_before(spark.createDataFrame(asked, "k string, at long, n int").select("k", "at", F.struct("n").alias("ask")),
                        spark.createDataFrame(known, "k string, at long, v int").select("k", "at", F.struct("at", "v").alias("value")), "k", width)
    want = {n: max(((t, v) for key, t, v in known if key == k and t <= at), default=None) for k, at, n in asked}
    assert {r.ask.n: r.value and tuple(r.value) for r in got.collect()} == want


def test_exposure_equals_every_pair(spark):
    rng = random.Random(4)
    day = dt.datetime(2026, 6, 29)
    at = lambda minutes: day + dt.timedelta(minutes=minutes)
    alerts = [(n, f"T{rng.randrange(3)}", rng.choice(["A", "A", "B", None]), None, rng.choice([None, at(rng.randrange(600))]) if n % 9 == 0 else at(rng.randrange(600)),
               "harsh_brake", "speed=70.0kph", rng.choice(["critical", "warning"])) for n in range(400)]
    alerts += [(1000 + a[0], *a[1:]) for a in alerts[:50]]  # redelivered
    trips = [(f"S{n}", rng.choice("ABC"), at(start := rng.randrange(-100, 600)), at(start + rng.choice([-5, 0, 1, 30, 400])), rng.choice(["Delivered"] * 5 + ["Cancelled"]),
              rng.choice([None, 10.5])) for n in range(150)]
    got = fleet.shipments_under_alert(
        spark.createDataFrame(alerts, "seq long, truck_id string, carrier_id string, shipment_id string, ts timestamp, alert_type string, detail string, severity string"),
        spark.createDataFrame(trips, "shipment_id string, carrier_id string, pickup_ts timestamp, delivery_ts timestamp, status string, customer_revenue_eur double"))
    different, want = {a[1:] for a in alerts}, {}
    for shipment, carrier, start, end, status, revenue in trips:
        hits = [a for a in different if a[1] == carrier and a[3] and start <= a[3] <= end]
        if hits and status == "Delivered":
            want[shipment] = (carrier, len(hits), sum(a[6] == "critical" for a in hits), min(a[3] for a in hits), revenue)
    assert {r.shipment_id: tuple(r)[1:] for r in got.collect()} == want and want


def test_transit_norms_stay_within_one_percent_of_the_ranks(spark):
    rng = random.Random(5)
    legs = [(rng.choice(["L1", "L1", "L1", "L2"]), dt.datetime(2025, 1 + n % 12, 3), rng.choice([None, -1.0, rng.expovariate(0.1), float(rng.randrange(9))]))
            for n in range(30_000)] + [("L3", dt.datetime(2026, 2, 1), 7.25)]
    months = marts.transit_summaries(spark.createDataFrame(legs, "lane_id string, pickup_ts timestamp, transit_hours double")).checkpoint()
    held = defaultdict(list)
    for lane, picked_up, hours in legs:
        if hours is not None:
            held[lane, f"{picked_up:%Y-%m}"].append(hours)
            held[lane, f"{picked_up:%Y}"].append(hours)
    got = {(r.lane_id, r.period): r for r in marts.transit_time_norms(months).collect()}
    assert got.keys() == held.keys()
    for key, hours in held.items():
        hours.sort()
        assert got[key].legs == len(hours)
        for share, value in ((0.5, got[key].median_hours), (0.95, got[key].p95_hours)):
            assert bisect.bisect_left(hours, value) <= (share + 0.01) * len(hours)
            assert bisect.bisect_right(hours, value) >= (share - 0.01) * len(hours)
    assert got["L3", "2026"].median_hours == got["L3", "2026-02"].p95_hours == 7.25


def test_truck_counts_stay_within_five_percent(spark):
    rng = random.Random(6)
    day = dt.datetime(2026, 6, 28)
    alerts = [(f"T{rng.randrange(30_000)}", "A", day + dt.timedelta(hours=22, seconds=rng.randrange(4 * 3600))) for _ in range(60_000)]
    alerts += [("T1", "B", day), ("T1", "B", day), ("T2", "B", day + dt.timedelta(hours=2)), (None, "B", day), ("T3", None, day)]
    hours = fleet.truck_summaries(spark.createDataFrame(alerts, "truck_id string, carrier_id string, ts timestamp")).checkpoint()
    seen = defaultdict(set)
    for truck, carrier, ts in alerts:
        if truck and carrier:
            seen[carrier, ts.replace(minute=0, second=0)].add(truck)
    got = {(r.carrier_id, r.hour_start): r for r in fleet.alerting_trucks(hours).collect()}
    assert got.keys() == seen.keys()
    for (carrier, hour), trucks in seen.items():
        before = seen.get((carrier, hour - dt.timedelta(hours=1)), set())
        so_far = set().union(*(s for (c, h), s in seen.items() if c == carrier and h <= hour and h.date() == hour.date()))
        r = got[carrier, hour]
        assert abs(r.trucks - len(trucks)) <= max(1, 0.05 * len(trucks))
        assert abs(r.repeat_trucks - len(trucks & before)) <= max(1, 0.05 * len(trucks | before))
        assert abs(r.trucks_so_far - len(so_far)) <= max(1, 0.05 * len(so_far))
    everything = fleet.trucks_in(hours, "carrier_id").where("carrier_id = 'B'").first()
    assert everything.trucks == 2
