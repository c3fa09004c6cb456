"""Streams with final results against one statement over all messages, with late, early and repeated ones among them."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

import duckdb
import pytest

from frames import assert_same_rows
from haulstar import schemas
from haulstar.plans import fleet_sql
from haulstar.streaming import fleet, jobs
from haulstar.streaming.jobs import read_messages
from haulstar.streaming.settled import end_messages

DAY = dt.datetime(2026, 6, 29)


def made_up_messages(seed: int) -> list[tuple]:
    """Readings of ten hours that arrive at once, within two hours, or too late; sorted by arrival."""
    rng = random.Random(seed)
    rows = []
    for truck in range(7):
        at, temp = rng.randrange(3000), 6.0
        while at < 36_000:
            at += rng.choice([0, 20, 60, 60, 200, 300, 301, 900, 1200]) if truck else 25
            temp = rng.choice([temp, temp, 5.0, 8.0, 8.1, 9.5, 12.0])
            body = {"truck_id": f"T{truck}", "carrier_id": rng.choice(["A", "A", "A", "B", None]), "ts": f"{DAY + dt.timedelta(seconds=at):%Y-%m-%dT%H:%M:%S}Z",
                    "lat": rng.choice([None, 50.0, 50 + rng.random()]), "lon": 5 + rng.random(), "speed_kph": 70.0, "temp_c": rng.choice([temp, temp, None]),
                    "event_type": rng.choice(["ping", "ping", "harsh_brake"])}
            delay = rng.choice([0.5, 1, 2, 3, 600, 5000, 7200, 7200.001, 9000, 20_000, -30]) if rng.random() < 0.3 else 1
            rows += [(DAY + dt.timedelta(seconds=at + delay), json.dumps(body))] * rng.choice([1, 1, 1, 1, 2])
    rows += [(DAY + dt.timedelta(hours=5), text) for text in ("{", "{}", '{"truck_id": "T1"}', '{"truck_id": null, "ts": "2026-06-29T05:00:00Z", "temp_c": 9}')]
    return [(seq, arrived, 0, body) for seq, (arrived, body) in enumerate(sorted(rows))]


@pytest.fixture(scope="module")
def messages():
    return made_up_messages(21)


@pytest.mark.parametrize("cuts", [[], [900, 1000, 2100, 2110]])
@pytest.mark.parametrize("job,table,schema,sql", [
    (fleet.trailing_bursts, "bursts", fleet.BURSTS, fleet_sql.TRAILING_BURSTS_SQL),
    (fleet.hourly_alerts, None, None, fleet_sql.HOURLY_ALERTS_SQL),
    (fleet.truck_trips, "trips", fleet.TRIPS, fleet_sql.TRUCK_TRIPS_SQL),
    (fleet.uncleared_excursions, "excursions", fleet.EXCURSIONS, fleet_sql.UNCLEARED_EXCURSIONS_SQL),
])
def test_stream_equals_statement(spark, messages, job, table, schema, sql, cuts):
    root = tempfile.mkdtemp(prefix="haulstar-fleet-")
    bounds = [0, *cuts, len(messages)]
    for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
        spark.createDataFrame(messages[a:b], schemas.PING_MESSAGES).coalesce(1).write.mode("append").parquet(f"{root}/in")
        if n % 2 == 0 or b == len(messages):  # the job stops and starts again in between
            if b == len(messages):
                end_messages(spark, f"{root}/in")
            for query in job(read_messages(spark, f"{root}/in", max_files_per_trigger=1), f"{root}/out", f"{root}/state"):
                query.awaitTermination()
    got = spark.read.schema(schema).parquet(f"{root}/out/{table}") if table else fleet.hourly_report(spark, f"{root}/out")
    spark.createDataFrame(messages, schemas.PING_MESSAGES).coalesce(1).write.parquet(f"{root}/all")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW ping_messages AS SELECT * FROM read_parquet('{root}/all/*.parquet')")
    cursor = con.execute(sql)
    columns, rows = [d[0] for d in cursor.description], cursor.fetchall()
    assert len(rows) > 20
    assert_same_rows(got, columns, rows)
    if job is fleet.trailing_bursts:
        late = spark.read.schema(schemas.ALERTS).parquet(f"{root}/out/late_alerts")
        want = con.execute(fleet_sql.ARRIVALS_CTES + "SELECT seq FROM alerts JOIN arrivals USING (seq) WHERE carrier_id IS NOT NULL "
                           "AND arrived > epoch_us(ts) + 7200000000").fetchall()
        assert sorted(r.seq for r in late.collect()) == sorted(r[0] for r in want) and want


def test_burst_rule_and_late_alerts_share_all_alerts(spark):
    """Made-up messages: seven alerts within ten minutes, one of which arrives three hours late."""
    root = tempfile.mkdtemp(prefix="haulstar-late-")
    start = dt.datetime(2026, 6, 29, 8)
    rows = [(n, start + dt.timedelta(minutes=n, hours=3 if n == 6 else 0), 0, json.dumps(
        {"truck_id": "T", "carrier_id": "C", "ts": f"2026-06-29T08:{n:02}:00Z", "event_type": "harsh_brake"})) for n in range(7)]
    spark.createDataFrame(rows, schemas.PING_MESSAGES).coalesce(1).write.parquet(f"{root}/captures")
    for begin, name in ((jobs.burst_rule_stream, "bursts"), (jobs.late_alert_stream, "late")):
        begin(jobs.read_messages(spark, f"{root}/captures"), f"{root}/{name}", f"{root}/{name}_checkpoint").awaitTermination()
    assert {r.alerts for r in jobs.read_burst_table(spark, f"{root}/bursts").collect()} == {6}
    assert [r.seq for r in spark.read.parquet(f"{root}/late").collect()] == [6]
