"""Continuous telemetry jobs on Structured Streaming.

The message source is any folder of hub captures (``seq, enqueued_at, hub_partition, body``)
that grows over time. Each job keeps a checkpoint, so a stopped job resumes where it left off
without losing or repeating output:

* ``alert_stream``: stateless parse and alert rules; the file sink's commit log makes each alert
  appear exactly once, as soon as its message is read, however late its reading is.
* ``latest_position_stream``: a streaming aggregate whose state is one row per truck; every batch
  merges the trucks it changed into a state table by truck id.
* ``burst_rule_stream``: alert counts per carrier and sliding window with an event-time
  watermark wide enough for the latest arrivals; every batch appends the windows over the limit that
  it changed. Counts only grow, so the greatest reported count of a window is its final count.
* ``late_alert_stream``: the alerts that arrive too late for the burst rule, so that none is lost.

Jobs whose results must be final and exact are in ``haulstar.streaming.fleet``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstar import schemas
from haulstar.session import ensure_utc
from haulstar.operators import telemetry
from haulstar.sources import tables
from haulstar.streaming.settled import SLACK

# Readings may reach the hub up to about 95 minutes after they were taken; the watermark keeps
# window state longer than that so late alerts still count.
DEFAULT_LATENESS = timedelta(hours=2)


def read_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hub captures as a stream, with a declared schema, oldest files first."""
    reader = ensure_utc(spark).readStream.schema(schemas.PING_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def alert_stream(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                 interval: str = "5 seconds") -> StreamingQuery:
    """Append derived alerts to a Parquet alert table; malformed messages are skipped."""
    alerts = telemetry.extract_alerts(telemetry.parse_pings(messages))
    writer = alerts.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start()


def read_alert_table(spark: SparkSession, sink: str) -> DataFrame:
    """Committed content of the alert sink (files listed in the sink's commit log only)."""
    return spark.read.schema(schemas.ALERTS).parquet(sink)


def latest_position_stream(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                           interval: str = "5 seconds") -> StreamingQuery:
    """Keep the latest position of every truck in a state table, updated every batch."""
    updates = telemetry.latest_position(telemetry.parse_pings(messages))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Re-running a batch after a failure merges the same rows again: the result is unchanged.
        tables.upsert_by_key(batch.sparkSession, table, batch, ["truck_id"], schemas.LATEST_POSITION)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now, interval).start()


def read_position_table(spark: SparkSession, table: str) -> DataFrame:
    return tables.read_table(spark, table, schemas.LATEST_POSITION)


def burst_rule_stream(messages: DataFrame, table: str, checkpoint: str, limit: int = telemetry.BURST_LIMIT,
                      span: timedelta = telemetry.BURST_SPAN, slide: timedelta = telemetry.BURST_SLIDE,
                      lateness: timedelta = DEFAULT_LATENESS, available_now: bool = True,
                      interval: str = "5 seconds") -> StreamingQuery:
    """Report carrier windows over the alert limit while alerts stream in. An alert counts if its message arrives
    within ``lateness`` of its reading; ``late_alert_stream`` keeps the others."""
    alerts = _timed_alerts(messages).where(~_is_late(lateness))
    watermark = f"{int((lateness + SLACK).total_seconds())} seconds"
    counts = (
        alerts.withWatermark("ts", watermark)
        .groupBy("carrier_id", F.window("ts", f"{int(span.total_seconds())} seconds", f"{int(slide.total_seconds())} seconds"))
        .agg(F.count(F.lit(1)).alias("alerts"))
        .select("carrier_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "alerts")
    )

    def report(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a failure reports the same counts again: the greatest stays the same.
        over = batch.filter(F.col("alerts") > limit).withColumn("day", F.to_date("window_start"))
        over.repartition("day").write.mode("append").partitionBy("day").parquet(table)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(report)
    return _trigger(writer, available_now, interval).start()


def late_alert_stream(messages: DataFrame, table: str, checkpoint: str, lateness: timedelta = DEFAULT_LATENESS,
                      available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Append the alerts that ``burst_rule_stream`` leaves out because they came too late, with their arrival time."""
    late = _timed_alerts(messages).where(_is_late(lateness))
    writer = late.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start()


def _timed_alerts(messages: DataFrame) -> DataFrame:
    return telemetry.extract_alerts(telemetry.parse_pings(messages, "enqueued_at"), "enqueued_at").where("ts is not null")


def _is_late(lateness: timedelta) -> Column:
    return F.coalesce(F.unix_micros("enqueued_at") - F.unix_micros("ts") > lateness // timedelta(microseconds=1), F.lit(False))


def read_burst_table(spark: SparkSession, table: str) -> DataFrame:
    """Every reported window once, with its last count."""
    reported = tables.read_appended(spark, table, schemas.BURST_WINDOWS)
    return reported.groupBy("carrier_id", "window_start", "window_end").agg(F.max("alerts").alias("alerts"))
