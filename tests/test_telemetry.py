"""Ping parsing, alert rules, latest positions and the burst rules against brute force."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from haulstar import schemas
from haulstar.operators import telemetry

AS_OF = dt.datetime(2026, 6, 30, 0, 0, 0)


def messages(spark, bodies):
    rows = [(i, dt.datetime(2026, 6, 29, 0, 0, 0), 0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.PING_MESSAGES)


def body(**kw):
    base = dict(truck_id="TRK1", carrier_id="CAR001", shipment_id="SHP1", ts="2026-06-29T23:50:00Z", lat=51.0,
                lon=4.0, speed_kph=80.0, temp_c=None, fuel_pct=50.0, event_type="ping")
    base.update(kw)
    return json.dumps(base)


def test_parse_skips_broken_bodies_and_converts_offsets(spark):
    bodies = [body(ts="2026-06-29T12:00:00+02:00"), body()[:-5], "not json", body(fuel_pct=None),
              body() + " trailing", "null", "{}"]
    out = telemetry.parse_pings(messages(spark, bodies)).orderBy("seq").collect()
    assert [r["seq"] for r in out] == [0, 3, 6]
    assert out[0]["ts"] == dt.datetime(2026, 6, 29, 10, 0, 0)
    assert out[1]["fuel_pct"] is None


def test_missing_field_is_null(spark):
    doc = json.loads(body())
    del doc["fuel_pct"]
    out = telemetry.parse_pings(messages(spark, [json.dumps(doc)])).first()
    assert out["fuel_pct"] is None and out["truck_id"] == "TRK1"


def test_alert_thresholds_and_priority(spark):
    bodies = [body(temp_c=8.0), body(temp_c=8.01), body(temp_c=10.0), body(temp_c=10.01),
              body(temp_c=9.0, event_type="harsh_brake"), body(event_type="route_deviation", speed_kph=12.0),
              body(event_type="harsh_brake", speed_kph=None)]
    pings = telemetry.parse_pings(messages(spark, bodies))
    alerts = {r["seq"]: (r["alert_type"], r["detail"], r["severity"]) for r in telemetry.extract_alerts(pings).collect()}
    assert alerts == {
        1: ("reefer_temp_excursion", "temp=8.01C", "warning"),
        2: ("reefer_temp_excursion", "temp=10.0C", "warning"),
        3: ("reefer_temp_excursion", "temp=10.01C", "critical"),
        4: ("reefer_temp_excursion", "temp=9.0C", "warning"),
        5: ("route_deviation", "speed=12.0kph", "warning"),
        6: ("harsh_brake", "speed=kph", "warning"),
    }
    braking = telemetry.speed_vs_braking(pings, AS_OF).first()
    assert braking["harsh_brakes"] == 2


def test_latest_position_ignores_arrival_order(spark):
    bodies = [body(ts="2026-06-29T10:00:00Z", lat=1.0), body(ts="2026-06-29T10:00:00Z", lat=2.0),
              body(ts="2026-06-29T09:00:00Z", lat=9.0)]
    out = telemetry.latest_position(telemetry.parse_pings(messages(spark, bodies))).first()
    assert (out["ts"], out["lat"]) == (dt.datetime(2026, 6, 29, 10, 0), 2.0)


def test_fifteen_minute_window_excludes_its_boundary(spark):
    bodies = [body(temp_c=9.5, ts="2026-06-29T23:45:00Z"), body(temp_c=11.25, ts="2026-06-29T23:45:01Z")]
    alerts = telemetry.extract_alerts(telemetry.parse_pings(messages(spark, bodies)))
    out = telemetry.active_excursions(alerts, AS_OF).first()
    assert (out["excursions"], out["max_temp_c"]) == (1, 11.25)


def alerts_at(spark, minutes):
    bodies = [body(event_type="harsh_brake", ts=(dt.datetime(2026, 6, 29, 10, 0) + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%SZ"))
              for m in minutes]
    return telemetry.extract_alerts(telemetry.parse_pings(messages(spark, bodies)))


def test_burst_needs_more_than_five(spark):
    five, six = alerts_at(spark, [0, 1, 2, 3, 4]), alerts_at(spark, [0, 1, 2, 3, 4, 4.5])
    assert telemetry.alert_burst_windows(five).count() == 0 and telemetry.alert_burst_trailing(five).count() == 0
    assert telemetry.alert_burst_windows(six).count() > 0
    assert [r["trailing_alerts"] for r in telemetry.alert_burst_trailing(six).collect()] == [6]


def brute_force_trailing(rows, limit=5, span=dt.timedelta(minutes=10)):
    by_carrier = defaultdict(list)
    for r in rows:
        if r["carrier_id"] is not None and r["ts"] is not None:
            by_carrier[r["carrier_id"]].append(r)
    out = {}
    for items in by_carrier.values():
        for a in items:
            n = sum(1 for b in items if a["ts"] - span < b["ts"] <= a["ts"])
            if n > limit:
                out[a["seq"]] = n
    return out


def brute_force_windows(rows, limit=5):
    counts = defaultdict(int)
    for r in rows:
        if r["ts"] is None:
            continue
        minute = r["ts"].replace(second=0, microsecond=0)
        for k in range(10):
            counts[(r["carrier_id"], minute - dt.timedelta(minutes=k))] += 1
    return {key: n for key, n in counts.items() if n > limit}


def test_burst_rules_match_brute_force(spark, medium):
    from haulstar.plans import catalog

    alerts = catalog.alerts(spark, medium)
    rows = alerts.collect()
    got = {r["seq"]: r["trailing_alerts"] for r in telemetry.alert_burst_trailing(alerts, partition_width=dt.timedelta(minutes=20)).collect()}
    assert got == brute_force_trailing(rows)
    windows = {(r["carrier_id"], r["window_start"]): r["alerts"] for r in telemetry.alert_burst_windows(alerts).collect()}
    assert windows == brute_force_windows(rows)
    assert len(windows) > 0


def test_alert_rate_bins(spark):
    alerts = alerts_at(spark, [0, 4.9, 5, 11])
    got = sorted((r["bin_start"].minute, r["alerts"]) for r in telemetry.alert_rate(alerts, dt.datetime(2026, 6, 29, 10, 30)).collect())
    assert got == [(0, 2), (5, 1), (10, 1)]
    assert telemetry.alert_rate(alerts, dt.datetime(2026, 6, 29, 11, 1)).filter(F.col("alerts") > 0).count() == 3


def test_only_whole_json_objects_are_pings(spark):
    fields = '"truck_id":"T1","ts":"2026-06-29T00:00:00Z","lat":1.5'
    bodies = {"{" + fields + "}": 1.5, " {" + fields + "}\n": 1.5, "{" + fields + ',"lat":9}': 9.0, "{" + fields.replace("1.5", '"abc"') + "}": None}
    broken = ["{" + fields, "{" + fields + "},{" + fields + "}", "{" + fields + "} {}", "[{" + fields + "}]", "{" + fields + ",}", "{" + fields.replace('"', "'") + "}",
              "{" + fields.replace("1.5", "NaN") + "}", "{" + fields + ',"x":{"y":[1,{}}}', "null", "", None]
    rows = list(enumerate([*bodies, *broken]))
    got = {r.seq: (r.truck_id, r.lat) for r in telemetry.parse_pings(spark.createDataFrame(rows, "seq long, body string")).collect()}
    assert got == {n: ("T1", lat) for n, lat in enumerate(bodies.values())}
