"""Fleet jobs on live telemetry whose rows are final and exact when they are published.

Each job reads hub messages in order of arrival and appends to Parquet tables with a checkpoint, so it can
be stopped at any time and goes on without loss or repeats, and how the stream is cut into batches changes
nothing. A reading counts when its message arrived within an allowed time after it; see
``haulstar.streaming.settled`` for how rows are held until they are due. Alerts that arrive later go to a
side table of their own.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstar import schemas
from haulstar.functions.geo import EARTH_RADIUS_KM
from haulstar.operators import telemetry
from haulstar.streaming.settled import END_US, Columns, is_end, settle

ALLOWED = dt.timedelta(hours=2)
ARRIVED = "enqueued_at"
BURSTS = "seq long, carrier_id string, ts timestamp, trailing_alerts long"
HOURS = "carrier_id string, hour_start timestamp, alerts_reported long"
TRIPS = "truck_id string, started_at timestamp, ended_at timestamp, readings long, km double, stop_minutes double"
EXCURSIONS = "truck_id string, excursion_ts timestamp, temp_c double, silent boolean"


def micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def append_stream(rows: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append rows to a Parquet table until everything there has been read."""
    writer = rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(availableNow=True).start()


def _alerts(messages: DataFrame) -> DataFrame:
    return telemetry.extract_alerts(telemetry.parse_pings(messages, ARRIVED), ARRIVED)


def _late(alerts: DataFrame, due: Column, table: str, checkpoint: str) -> StreamingQuery:
    return append_stream(alerts.where((F.unix_micros(ARRIVED) > due) & ~is_end()), table, checkpoint)


# Bursts --------------------------------------------------------------------------------------

def count_trailing(limit: int, span: dt.timedelta):
    """Alerts of one carrier and time slice with more than ``limit`` alerts in the span that ends with them."""

    def fold(key: tuple, ready: Columns, carried: None, clock: int):
        at = ready["at"]
        counts = np.searchsorted(at, at, side="right") - np.searchsorted(at, at - micros(span), side="right")
        over = ready["own"] & (counts > limit)
        if not over.any():
            return None, None, None
        return {"seq": ready["seq"][over], "carrier_id": key[0], "ts": at[over], "trailing_alerts": counts[over]}, None, None

    return fold


def trailing_bursts(messages: DataFrame, out: str, checkpoint: str, limit: int = telemetry.BURST_LIMIT,
                    span: dt.timedelta = telemetry.BURST_SPAN, allowed: dt.timedelta = ALLOWED) -> list[StreamingQuery]:
    """Alerts at which their carrier had more than ``limit`` alerts within ``span``, in ``<out>/bursts``; alerts
    that arrive later than ``allowed`` take no part and go to ``<out>/late_alerts``.

    State is kept per carrier and slice of one span, so a busy carrier is spread over tasks. An alert also goes
    to the next slice, whose first alerts look back on it.
    """
    alerts = _alerts(messages)
    at, width = F.unix_micros("ts"), micros(span)
    known = F.col("carrier_id").isNotNull() & F.col("ts").isNotNull()
    in_time = alerts.where(known & (F.unix_micros(ARRIVED) <= at + micros(allowed)) | is_end())
    rows = in_time.select("seq", "carrier_id", ARRIVED, at.alias("at"), F.explode(F.array(F.lit(True), F.lit(False))).alias("own"))
    rows = rows.withColumn("slice", F.floor(F.col("at") / width) + F.when(F.col("own"), 0).otherwise(1))
    rows = rows.withColumn("due", (F.col("slice") + 1) * width + micros(allowed))
    return [append_stream(settle(rows, ["carrier_id", "slice"], count_trailing(limit, span), BURSTS), f"{out}/bursts", f"{checkpoint}/bursts"),
            _late(alerts.where(known), at + micros(allowed), f"{out}/late_alerts", f"{checkpoint}/late_alerts")]


# Hourly report -------------------------------------------------------------------------------

def hourly_alerts(messages: DataFrame, out: str, checkpoint: str, closes_after: dt.timedelta = dt.timedelta(minutes=10)) -> list[StreamingQuery]:
    """Alerts per carrier and hour, published in ``<out>/hours`` when the hour has closed and never changed; alerts
    that arrive after that go to ``<out>/late_alerts``."""
    hour = micros(dt.timedelta(hours=1))
    alerts = _alerts(messages)
    at = F.unix_micros("ts")
    start = at - F.pmod(at, F.lit(hour))
    closes = start + hour + micros(closes_after)
    in_time = alerts.where(F.col("ts").isNotNull() & (F.unix_micros(ARRIVED) <= closes) | is_end())

    def count(key: tuple, ready: Columns, carried: None, clock: int):
        return {"carrier_id": [key[0]], "hour_start": [key[1]], "alerts_reported": [len(ready["at"])]}, None, None

    rows = in_time.select("carrier_id", start.alias("hour"), ARRIVED, at.alias("at"), closes.alias("due"))
    return [append_stream(settle(rows, ["carrier_id", "hour"], count, HOURS), f"{out}/hours", f"{checkpoint}/hours"),
            _late(alerts.where("ts is not null"), closes, f"{out}/late_alerts", f"{checkpoint}/late_alerts")]


def hourly_report(spark: SparkSession, out: str) -> DataFrame:
    """Published counts beside the alerts that came too late for them."""
    hours = spark.read.schema(HOURS).parquet(f"{out}/hours").withColumn("alerts_late", F.lit(0))
    late = spark.read.schema(schemas.ALERTS).parquet(f"{out}/late_alerts").select(
        "carrier_id", F.date_trunc("hour", "ts").alias("hour_start"), F.lit(0).alias("alerts_reported"), F.lit(1).alias("alerts_late"))
    return hours.unionByName(late).groupBy("carrier_id", "hour_start").agg(
        F.sum("alerts_reported").alias("alerts_reported"), F.sum("alerts_late").alias("alerts_late"))


# Trips ---------------------------------------------------------------------------------------

def _readings(messages: DataFrame, allowed: dt.timedelta, *values: str) -> DataFrame:
    """Readings of trucks that arrived in time, with the given measures, none of them null."""
    at = F.unix_micros("ts")
    known = F.col("truck_id").isNotNull() & (F.unix_micros(ARRIVED) <= at + micros(allowed))
    for value in values:
        known &= F.col(value).isNotNull()
    return telemetry.parse_pings(messages, ARRIVED).where(known | is_end()).select(
        "truck_id", ARRIVED, at.alias("at"), (at + micros(allowed)).alias("due"), *values)


def follow_trips(longest_gap: dt.timedelta):
    """Trips of one truck; the open one is carried on until the next begins, which ends its stop."""

    def fold(key: tuple, ready: Columns, trip: dict | None, clock: int):
        if trip and not len(ready["at"]) and clock < END_US:
            return None, trip, END_US
        order = np.lexsort((ready["lon"], ready["lat"], ready["at"]))
        at = ready["at"][order]
        order = order[np.append(at[1:] != at[:-1], True)[:len(at)]]  # the last of the readings at one time
        at, lat, lon = ([*([trip[name]] if trip else []), *ready[column][order]] for name, column in
                        (("ended_at", "at"), ("lat", "lat"), ("lon", "lon")))
        at, y, x = np.array(at, np.int64), np.radians(np.array(lat, float)), np.radians(np.array(lon, float))
        h = np.sin(np.diff(y) / 2) ** 2 + np.cos(y[:-1]) * np.cos(y[1:]) * np.sin(np.diff(x) / 2) ** 2
        km = np.append(0.0, 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(h))))
        first = np.flatnonzero(np.append(True, np.diff(at) > micros(longest_gap)))
        km[first] = 0.0
        ends = np.append(first[1:], len(at)) - 1
        started, ended, readings, driven = at[first], at[ends], ends - first + 1, np.add.reduceat(km, first)
        if trip:
            started[0] = trip["started_at"]
            readings[0] += trip["readings"] - 1
            driven[0] += trip["km"]
        stops = np.append((started[1:] - ended[:-1]) / 60e6, np.nan)
        done = len(first) if clock >= END_US else len(first) - 1
        out = {"truck_id": key[0], "started_at": started[:done], "ended_at": ended[:done], "readings": readings[:done],
               "km": driven[:done], "stop_minutes": stops[:done]} if done else None
        if clock >= END_US:
            return out, None, None
        trip = {"started_at": int(started[-1]), "ended_at": int(ended[-1]), "readings": int(readings[-1]),
                "km": float(driven[-1]), "lat": float(lat[-1]), "lon": float(lon[-1])}
        return out, trip, END_US

    return fold


def truck_trips(messages: DataFrame, out: str, checkpoint: str, longest_gap: dt.timedelta = dt.timedelta(minutes=5),
                allowed: dt.timedelta = ALLOWED) -> list[StreamingQuery]:
    """Trips of every truck in ``<out>/trips``: runs of readings at most ``longest_gap`` apart, with the distance
    driven and the stop after each. A trip is published when the truck's next one has begun."""
    rows = _readings(messages, allowed, "lat", "lon")
    return [append_stream(settle(rows, ["truck_id"], follow_trips(longest_gap), TRIPS), f"{out}/trips", f"{checkpoint}/trips")]


# Excursions ----------------------------------------------------------------------------------

def watch_excursions(above_c: float, wait: dt.timedelta, allowed: dt.timedelta):
    """Excursions of one truck that no normal reading ended in time.

    Carried on are the last reading or, while an excursion is open, all from the one before it.
    """

    def fold(key: tuple, ready: Columns, carried: list | None, clock: int):
        first = np.flatnonzero(np.append(True, np.diff(ready["at"]) != 0)[:len(ready["at"])])
        highest = np.maximum.reduceat(ready["temp_c"], first) if len(first) else ready["temp_c"]
        before = carried or [[-2**62], [above_c]]  # as if a normal reading had come before the first one
        at = np.append(np.array(before[0], np.int64), ready["at"][first])
        temp = np.append(np.array(before[1], float), highest)
        hot = temp > above_c
        starts = np.flatnonzero(hot[1:] & ~hot[:-1]) + 1
        until = at[starts] + micros(wait)
        never = np.iinfo(np.int64).max
        normal = np.append(at[~hot], never)
        cleared = normal[np.searchsorted(normal, at[starts])] <= until
        is_open = ~cleared & (until + micros(allowed) > clock)
        over = starts[~cleared & ~is_open]
        silent = np.append(at, never)[over + 1] > at[over] + micros(wait)
        out = {"truck_id": key[0], "excursion_ts": at[over], "temp_c": temp[over], "silent": silent} if len(over) else None
        if clock >= END_US:
            return out, None, None
        keep = starts[is_open][0] - 1 if is_open.any() else len(at) - 1
        wake = int(until[is_open][0]) + micros(allowed) if is_open.any() else None
        return out, [at[keep:].tolist(), temp[keep:].tolist()], wake

    return fold


def uncleared_excursions(messages: DataFrame, out: str, checkpoint: str, above_c: float = telemetry.EXCURSION_ABOVE_C,
                         wait: dt.timedelta = dt.timedelta(minutes=15), allowed: dt.timedelta = ALLOWED) -> list[StreamingQuery]:
    """Temperature excursions without a normal reading of the truck within ``wait``, in ``<out>/excursions``, each
    once, and whether the truck fell silent."""
    rows = _readings(messages, allowed, "temp_c")
    return [append_stream(settle(rows, ["truck_id"], watch_excursions(above_c, wait, allowed), EXCURSIONS),
                          f"{out}/excursions", f"{checkpoint}/excursions")]
