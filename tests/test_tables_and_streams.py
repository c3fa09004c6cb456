"""Stored tables (commits, merges, partitions, compaction) and streams against their batch form."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from builders import shipment, shipments
from frames import assert_same_rows
from haulstar import schemas
from haulstar.operators import telemetry
from haulstar.plans import catalog
from haulstar.plans.freight import read_extract
from haulstar.sources import landing, tables
from haulstar.streaming import jobs as streams


def fresh() -> str:
    return tempfile.mkdtemp(prefix="haulstar-table-")


def test_replace_keeps_only_the_new_content(spark):
    root = fresh()
    tables.replace_table(shipments(spark, [shipment(shipment_id="A")]), f"{root}/t")
    tables.replace_table(shipments(spark, [shipment(shipment_id="B")]), f"{root}/t")
    assert [r["shipment_id"] for r in tables.read_table(spark, f"{root}/t", schemas.SHIPMENTS).collect()] == ["B"]


def test_uncommitted_version_is_invisible(spark):
    root = fresh()
    tables.replace_table(shipments(spark, [shipment(shipment_id="A")]), f"{root}/t")
    # A version folder without its commit marker, as a failed write leaves it.
    shipments(spark, [shipment(shipment_id="X")]).write.parquet(f"{root}/t/{tables.VERSION_PREFIX}99999999999999999999-x")
    os.remove(f"{root}/t/{tables.VERSION_PREFIX}99999999999999999999-x/_SUCCESS")
    assert [r["shipment_id"] for r in tables.read_table(spark, f"{root}/t", schemas.SHIPMENTS).collect()] == ["A"]


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    root = fresh()
    t = f"{root}/silver"
    tables.replace_table(shipments(spark, [shipment(shipment_id="A"), shipment(shipment_id="B")]), t)
    batch = shipments(spark, [shipment(shipment_id="B", pickup_ts=dt.datetime(2026, 4, 2, 8)), shipment(shipment_id="C")])
    once = tables.upsert_by_key(spark, t, batch, ["shipment_id"], schemas.SHIPMENTS).collect()
    twice = tables.upsert_by_key(spark, t, batch, ["shipment_id"], schemas.SHIPMENTS).collect()
    assert sorted(once) == sorted(twice)
    got = {r["shipment_id"]: r["pickup_ts"] for r in twice}
    assert got == {"A": dt.datetime(2026, 3, 16, 8), "B": dt.datetime(2026, 4, 2, 8), "C": dt.datetime(2026, 3, 16, 8)}


def test_partition_replace_clears_an_emptied_month(spark):
    root = fresh()
    card = spark.createDataFrame([("2026-01", "CAR001", "N", 1, 1, None, None, None, None, None, None, None)], schemas.SCORECARD)
    tables.replace_partition(card, f"{root}/card", "year_month", "2026-01")
    tables.replace_partition(card.withColumn("year_month", F.lit("2026-02")), f"{root}/card", "year_month", "2026-02")
    tables.replace_partition(card.limit(0), f"{root}/card", "year_month", "2026-01")
    assert [r["year_month"] for r in tables.read_partitioned(spark, f"{root}/card", schemas.SCORECARD).collect()] == ["2026-02"]


def test_compaction_keeps_rows_in_few_files(spark, small):
    root = fresh()
    fact = catalog.shipment_fact(spark, small)
    fact.repartition(30).write.parquet(f"{root}/fact/{tables.VERSION_PREFIX}00000000000000000001-small")
    tables.compact_table(spark, f"{root}/fact", schemas.FACT, 4, cluster_by=["date_key", "shipment_id"])
    assert tables.data_file_count(spark, f"{root}/fact") <= 4
    assert sorted(tables.read_table(spark, f"{root}/fact", schemas.FACT).collect()) == sorted(fact.collect())


def test_csv_round_trip_keeps_text(spark, small):
    root = fresh()
    raw = read_extract(spark, small, "landing_fuel")
    landing.write_csv(raw, f"{root}/fuel")
    back = landing.landing_scan_format(spark, f"{root}/fuel", "csv", schemas.LANDING_FUEL)
    assert sorted(back.collect()) == sorted(raw.collect())


def test_day_scan_reads_both_layouts_and_missing_days(spark, small):
    root = fresh()
    rows = read_extract(spark, small, "landing_shipments").filter(F.col("landing_date") == "2025-03-03").drop("landing_date")
    landing.write_csv(rows, f"{root}/plain/2025/03/03")
    landing.write_csv(rows, f"{root}/keyed/year=2025/month=03/day=03")
    plain = landing.landing_scan_day(spark, f"{root}/plain", dt.date(2025, 3, 3))
    keyed = landing.landing_scan_day(spark, f"{root}/keyed", dt.date(2025, 3, 3))
    assert sorted(plain.collect()) == sorted(keyed.collect())
    assert plain.count() == rows.count() > 0
    assert landing.landing_scan_day(spark, f"{root}/plain", dt.date(2025, 3, 4)).count() == 0
    full = landing.landing_scan_full(spark, f"{root}/plain")
    assert {r["landing_date"] for r in full.collect()} == {dt.date(2025, 3, 3)}


def test_streams_equal_batch_across_a_restart(spark, small):
    root = fresh()
    messages = read_extract(spark, small, "ping_messages")
    lo, hi = messages.agg(F.min("seq"), F.max("seq")).first()
    mid = (lo + hi) // 2
    source = f"{root}/captures"
    messages.filter(F.col("seq") <= mid).coalesce(1).write.parquet(f"{source}/a")
    for start, read in ((streams.alert_stream, streams.read_alert_table),
                        (streams.latest_position_stream, streams.read_position_table),
                        (streams.burst_rule_stream, streams.read_burst_table)):
        name = start.__name__
        q = start(spark.readStream.schema(schemas.PING_MESSAGES).parquet(f"{source}/*"), f"{root}/{name}", f"{root}/{name}_ckpt")
        q.awaitTermination()
    messages.filter(F.col("seq") > mid).coalesce(1).write.parquet(f"{source}/b")
    results = {}
    for start, read in ((streams.alert_stream, streams.read_alert_table),
                        (streams.latest_position_stream, streams.read_position_table),
                        (streams.burst_rule_stream, streams.read_burst_table)):
        name = start.__name__
        q = start(spark.readStream.schema(schemas.PING_MESSAGES).parquet(f"{source}/*"), f"{root}/{name}", f"{root}/{name}_ckpt")
        q.awaitTermination()
        results[name] = read(spark, f"{root}/{name}")
    pings = telemetry.parse_pings(messages)
    alerts = telemetry.extract_alerts(pings)
    for name, batch in (("alert_stream", alerts), ("latest_position_stream", telemetry.latest_position(pings)),
                        ("burst_rule_stream", telemetry.alert_burst_windows(alerts))):
        cols, rows = batch.columns, [tuple(r) for r in batch.collect()]
        assert_same_rows(results[name], cols, rows)


def test_export_by_day_round_trip(spark, small):
    from haulstar.plans.freight import Freight

    root = fresh()
    deduped = Freight(spark, small).deduped
    landing.landing_export_by_day(deduped, "pickup_ts", f"{root}/export")
    text = T.StructType([T.StructField(c, T.StringType()) for c in deduped.columns if c != "pickup_ts"])
    back = landing.read_export_by_day(spark, f"{root}/export", text).select("shipment_id", "folder_date")
    expected = deduped.filter(F.col("pickup_ts").isNotNull()).select("shipment_id", F.to_date("pickup_ts").alias("folder_date"))
    assert sorted(back.collect()) == sorted(expected.collect())


def test_full_landing_scan_round_trip(spark, small):
    root = fresh()
    raw = read_extract(spark, small, "landing_shipments")
    d = F.to_date("landing_date")
    (raw.select(*schemas.SHIPMENT_FILE_COLUMNS, F.date_format(d, "yyyy").alias("year"),
                F.date_format(d, "MM").alias("month"), F.date_format(d, "dd").alias("day"))
        .write.options(**landing.CSV_OPTIONS).partitionBy("year", "month", "day").csv(f"{root}/shipments"))
    back = landing.landing_scan_full(spark, f"{root}/shipments")
    expected = raw.withColumn("landing_date", F.to_date("landing_date"))
    assert sorted(back.collect()) == sorted(expected.collect())


def test_merge_of_new_keys_keeps_the_files_of_their_month(spark, monkeypatch):
    from haulstar.plans import load

    monkeypatch.setattr(tables, "MOST_FOLDERS", 3)
    lake = load.Lake(fresh())
    table = lake.silver("shipments")
    folders = []
    for day, key in enumerate(["A", "B", None, None, "C", "D", "E", "B"], 1):
        load.merge_silver(spark, lake, shipments(spark, [shipment(shipment_id=key, pickup_ts=dt.datetime(2026, 3, day, 8))]))
        folders.append(tables.partition_folders(spark, table)["2026-03"])
    assert [len(f) for f in folders] == [1, 2, 3, 1, 2, 3, 1, 1]
    assert folders[2][:2] == folders[1] and folders[5][:2] == folders[4]
    got = sorted((r.shipment_id or "", r.pickup_ts.day) for r in load.silver_shipments(spark, lake).collect())
    assert got == [("", 4), ("A", 1), ("B", 8), ("C", 5), ("D", 6), ("E", 7)]


def test_partitioned_merge_rewrites_only_touched_months(spark):
    from haulstar.plans import load

    lake = load.Lake(fresh())
    table = lake.silver("shipments")
    march, april, may = dt.datetime(2026, 3, 5, 8), dt.datetime(2026, 4, 5, 8), dt.datetime(2026, 5, 5, 8)
    base = shipments(spark, [shipment(shipment_id="A", pickup_ts=march), shipment(shipment_id="B", pickup_ts=april),
                             shipment(shipment_id="C", pickup_ts=may), shipment(shipment_id="N", pickup_ts=None)])
    tables.write_partitions(spark, base, table, load.pickup_month())
    before = tables.partition_versions(spark, table)
    # B moves from April to March; D is new in March.
    batch = shipments(spark, [shipment(shipment_id="B", pickup_ts=march), shipment(shipment_id="D", pickup_ts=march)])
    touched = load.merge_silver(spark, lake, batch)
    after = tables.partition_versions(spark, table)
    assert touched == ["2026-03", "2026-04"]
    assert after["2026-05"] == before["2026-05"] and after[tables.NULL_PARTITION] == before[tables.NULL_PARTITION]
    got = {r["shipment_id"]: r["pickup_ts"] for r in load.silver_shipments(spark, lake).collect()}
    assert got == {"A": march, "B": march, "C": may, "D": march, "N": None}
    again = load.merge_silver(spark, lake, batch)
    assert again == ["2026-03"]
    assert sorted(load.silver_shipments(spark, lake).collect()) == sorted(
        tables.read_partition_versions(spark, table, schemas.SHIPMENTS).collect())
    assert load.silver_shipments(spark, lake).count() == 5
