"""Vehicle telemetry: typed pings, alerts, latest positions and trailing-window views.

Every transform is written once and accepts a batch or a streaming DataFrame. Time windows are
trailing and open-ended (``ts > as_of - span``, no upper bound).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulstar.functions.text import parse_timestamp, shortest_number_text
from haulstar.functions.time import instant
from haulstar.schemas import PING_BODY

EXCURSION = "reefer_temp_excursion"
HARSH_BRAKE = "harsh_brake"
ROUTE_DEVIATION = "route_deviation"
# Temperature thresholds in degrees C (strict): above the first is an excursion, above the
# second is critical.
EXCURSION_ABOVE_C = 8.0
CRITICAL_ABOVE_C = 10.0
# JSON as the standard has it, without the reader's usual leniency.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_pings(messages: DataFrame, *also: str) -> DataFrame:
    """Typed pings from raw hub messages by the ten-field JSON mapping.

    A body that is not one complete JSON object yields no row; in one that is, a field of another
    type is null, and of a repeated field the last value counts. ``ts`` is an ISO-8601 instant; an offset is
    converted to UTC. Redelivered messages stay separate rows with their own seq. ``also`` names further message columns to keep.
    """
    # Readers stop after the first value. As the only element of a list, a body has nothing after it. The list is
    # bound once and unpacked by a generator, which no filter is moved across, so every body is parsed a single time.
    trimmed = F.btrim(F.col("body"), F.lit(" \t\r\n"))
    listed = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), T.ArrayType(PING_BODY), STRICT_JSON)
    alone = F.flatten(F.transform(F.array(listed), lambda found: F.when(F.size(found) == 1, found)))
    ok = messages.filter(trimmed.startswith("{") & trimmed.endswith("}")).select("seq", *also, F.inline(alone))
    return ok.select(
        "seq",
        "truck_id",
        "carrier_id",
        "shipment_id",
        parse_timestamp(F.col("ts")).alias("ts"),
        "lat",
        "lon",
        "speed_kph",
        "temp_c",
        "fuel_pct",
        "event_type",
        *also,
    )


def extract_alerts(pings: DataFrame, *also: str) -> DataFrame:
    """At most one alert per ping: a temperature excursion wins over a harsh brake or a route
    deviation. Stateless, so it runs unchanged on a stream and emits on ingest. ``also`` names further
    columns to keep."""
    hot = F.col("temp_c") > F.lit(EXCURSION_ABOVE_C)
    keep = hot | F.col("event_type").isin(HARSH_BRAKE, ROUTE_DEVIATION)
    alert_type = F.when(hot, F.lit(EXCURSION)).otherwise(F.col("event_type"))
    detail = F.when(hot, F.concat(F.lit("temp="), shortest_number_text("temp_c"), F.lit("C"))).otherwise(
        F.concat(F.lit("speed="), shortest_number_text("speed_kph"), F.lit("kph"))
    )
    severity = F.when(F.col("temp_c") > F.lit(CRITICAL_ABOVE_C), F.lit("critical")).otherwise(F.lit("warning"))
    return pings.filter(F.coalesce(keep, F.lit(False))).select(
        "seq", "truck_id", "carrier_id", "shipment_id", "ts",
        alert_type.alias("alert_type"), detail.alias("detail"), severity.alias("severity"), *also,
    )


POSITION_ORDER = ("ts", "lat", "lon", "speed_kph", "fuel_pct", "temp_c")


def latest_position(pings: DataFrame) -> DataFrame:
    """Per truck, every field of its greatest ping by (ts, lat, lon, speed, fuel, temp), nulls
    lowest. ``max`` over a struct is an ordinary aggregate: partial per partition, and usable as
    a streaming aggregate whose state is one row per truck."""
    rows = pings.filter(F.col("truck_id").isNotNull() & F.col("ts").isNotNull())
    best = rows.groupBy("truck_id").agg(F.max(F.struct(*POSITION_ORDER)).alias("_p"))
    return best.select("truck_id", *[F.col(f"_p.{c}").alias(c) for c in POSITION_ORDER]).select(
        "truck_id", "ts", "lat", "lon", "speed_kph", "fuel_pct", "temp_c"
    )


def since(as_of: datetime, span: timedelta) -> Column:
    """Trailing filter ``ts > as_of - span`` with no upper bound."""
    return F.col("ts") > instant(as_of - span)


def active_excursions(alerts: DataFrame, as_of: datetime, span: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Per carrier: temperature excursion alerts of the trailing span and the highest temperature
    read back from their detail text."""
    rows = alerts.filter((F.col("alert_type") == F.lit(EXCURSION)) & since(as_of, span))
    temp = F.regexp_extract("detail", r"^temp=(.*)C$", 1).try_cast(T.DoubleType())
    return rows.groupBy("carrier_id").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("excursions"), F.max(temp).alias("max_temp_c")
    )


def floor_time(ts: Column, width: timedelta) -> Column:
    """An instant rounded down to a multiple of ``width`` since the epoch."""
    us = int(width.total_seconds() * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(us)))


def alert_rate(alerts: DataFrame, as_of: datetime, span: timedelta = timedelta(hours=1),
               bin_width: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Alerts per carrier per fixed bin over the trailing span; empty bins are absent."""
    rows = alerts.filter(since(as_of, span))
    return rows.groupBy("carrier_id", floor_time(F.col("ts"), bin_width).alias("bin_start")).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("alerts")
    )


def speed_vs_braking(pings: DataFrame, as_of: datetime, span: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per truck over the trailing span: mean speed and harsh brakes reported in pings."""
    rows = pings.filter(since(as_of, span))
    return rows.groupBy("truck_id").agg(
        F.avg("speed_kph").alias("avg_speed_kph"),
        F.count_if(F.col("event_type") == F.lit(HARSH_BRAKE)).cast(T.LongType()).alias("harsh_brakes"),
    )


def critical_alert_feed(alerts: DataFrame) -> DataFrame:
    """Critical alerts with truck, shipment and detail, for notification."""
    return alerts.filter(F.col("severity") == F.lit("critical")).select(
        "seq", "truck_id", "carrier_id", "shipment_id", "ts", "detail"
    )


BURST_LIMIT = 5
BURST_SPAN = timedelta(minutes=10)
BURST_SLIDE = timedelta(minutes=1)


def alert_burst_windows(alerts: DataFrame, limit: int = BURST_LIMIT, span: timedelta = BURST_SPAN,
                        slide: timedelta = BURST_SLIDE) -> DataFrame:
    """Carrier windows [start, start + span), start on every multiple of ``slide``, holding more
    than ``limit`` alerts.

    Alerts are first counted per carrier and slide bucket (partial aggregation absorbs a hot
    carrier); each bucket count is then added to the span/slide windows that contain it. The
    expansion is per bucket, not per alert.
    """
    steps = int(span / slide)
    if steps * slide != span:
        raise ValueError("span must be a whole number of slides")
    slide_us = int(slide.total_seconds() * 1_000_000)
    rows = alerts.filter(F.col("ts").isNotNull())
    buckets = rows.groupBy("carrier_id", floor_time(F.col("ts"), slide).alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    starts = F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_k")
    expanded = buckets.select("carrier_id", "_bucket", "_n", starts).select(
        "carrier_id",
        F.timestamp_micros(F.unix_micros("_bucket") - F.col("_k") * F.lit(slide_us)).alias("window_start"),
        "_n",
    )
    counts = expanded.groupBy("carrier_id", "window_start").agg(F.sum("_n").cast(T.LongType()).alias("alerts"))
    span_us = int(span.total_seconds() * 1_000_000)
    return counts.filter(F.col("alerts") > limit).select(
        "carrier_id", "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(span_us)).alias("window_end"),
        "alerts",
    )


def alert_burst_trailing(alerts: DataFrame, limit: int = BURST_LIMIT, span: timedelta = BURST_SPAN,
                         partition_width: timedelta = timedelta(hours=1)) -> DataFrame:
    """Alerts at which their carrier has more than ``limit`` alerts in (ts - span, ts].

    Exact and without window alignment: a range frame over epoch microseconds counts every alert
    of the carrier in the trailing span, ties at the same instant included. To keep a hot carrier
    from landing on one task, rows are partitioned by (carrier, time slice of
    ``partition_width``); each alert is copied as context into the next slice when it lies within
    ``span`` of that slice's start, so every frame is still complete.
    """
    if partition_width < span:
        raise ValueError("partition_width must be at least the span")
    width_us = int(partition_width.total_seconds() * 1_000_000)
    span_us = int(span.total_seconds() * 1_000_000)
    rows = alerts.filter(F.col("carrier_id").isNotNull() & F.col("ts").isNotNull()).select(
        "seq", "carrier_id", "ts", F.unix_micros("ts").alias("_us")
    )
    rows = rows.withColumn("_slice", F.floor(F.col("_us") / F.lit(width_us)).cast(T.LongType()))
    own = rows.withColumn("_context", F.lit(False))
    spill = rows.filter(F.col("_us") > (F.col("_slice") + 1) * F.lit(width_us) - F.lit(span_us)).select(
        "seq", "carrier_id", "ts", "_us", (F.col("_slice") + 1).alias("_slice"), F.lit(True).alias("_context")
    )
    w = Window.partitionBy("carrier_id", "_slice").orderBy("_us").rangeBetween(-(span_us - 1), 0)
    counted = own.unionByName(spill).withColumn("trailing_alerts", F.count(F.lit(1)).over(w).cast(T.LongType()))
    return counted.filter(~F.col("_context") & (F.col("trailing_alerts") > limit)).select(
        "seq", "carrier_id", "ts", "trailing_alerts"
    )


def cold_chain_claims(pings: DataFrame, accepted: DataFrame) -> DataFrame:
    """Shipments that got too warm, per truck: how often, for how long, how badly, and their revenue.

    Readings of one instant are one reading, the warmest. A spell is an unbroken run of readings
    above the excursion threshold and lasts from its first to its last reading. The window runs over
    the readings of one shipment on one truck.
    """
    readings = pings.dropna(subset=["shipment_id", "truck_id", "ts", "temp_c"]).groupBy(
        "shipment_id", "truck_id", "ts").agg(F.max("temp_c").alias("temp_c"))
    hot = F.col("temp_c") > F.lit(EXCURSION_ABOVE_C)
    so_far = Window.partitionBy("shipment_id", "truck_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spells = (readings.withColumn("spell", F.count_if(~hot).over(so_far)).where(hot)
              .groupBy("shipment_id", "truck_id", "spell")
              .agg(((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1_000_000).alias("seconds"),
                   F.max("temp_c").alias("temp_c")))
    claims = spells.groupBy("shipment_id", "truck_id").agg(
        F.count("*").alias("spells"), F.sum("seconds").alias("seconds_above"), F.max("seconds").alias("longest_spell_s"),
        F.max("temp_c").alias("max_temp_c"))
    revenue = accepted.select("shipment_id", "customer_revenue_eur")
    return claims.withColumn("critical", F.col("max_temp_c") > F.lit(CRITICAL_ABOVE_C)).join(revenue, "shipment_id", "left")
