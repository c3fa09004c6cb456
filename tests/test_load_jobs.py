"""Nightly loads end to end on a small installation, with gate limits scaled to its size."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from haulstar import schemas
from haulstar.operators import marts, quality
from haulstar.plans import catalog, load
from haulstar.plans.freight import read_extract
from haulstar.plans.gold import GoldStar
from haulstar.sources import landing, tables

SMALL_LIMITS = quality.GateLimits(daily_lo=1, daily_hi=10_000, total_lo=1, total_hi=10_000_000, quarantine_rate=0.5)


def write_landing(spark, folder: str, lake: load.Lake) -> None:
    """The small extracts as landing files: shipments in year=/month=/day= folders of their
    landing date, the other sources as plain CSV folders."""
    raw = read_extract(spark, folder, "landing_shipments")
    d = F.to_date("landing_date")
    (raw.select(*schemas.SHIPMENT_FILE_COLUMNS, F.date_format(d, "yyyy").alias("year"),
                F.date_format(d, "MM").alias("month"), F.date_format(d, "dd").alias("day"))
        .write.options(**landing.CSV_OPTIONS).partitionBy("year", "month", "day").csv(lake.landing("landing/shipments")))
    for table, sub in (("landing_carriers", "dim_carriers"), ("landing_lanes", "dim_lanes"), ("landing_fuel", "fuel_purchases")):
        landing.write_csv(read_extract(spark, folder, table), lake.landing(f"landing/{sub}"))
    load.seed_control(spark, lake, read_extract(spark, folder, "ingestion_control"))


@pytest.fixture(scope="module")
def clean(spark, small) -> str:
    """The small extracts without the planted faults that fail the gate by design (null
    carriers, non-positive measures, delivery not after pickup), as a new extract folder."""
    from haulstar.functions import parse_double, parse_int, parse_timestamp

    out = tempfile.mkdtemp(prefix="haulstar-clean-")
    raw = read_extract(spark, small, "landing_shipments")
    ok = (F.col("carrier_id").isNotNull() & (parse_int("weight_kg") > 0) & (parse_double("linehaul_cost_eur") > 0)
          & (parse_timestamp("delivery_ts") > parse_timestamp("pickup_ts")))
    raw.filter(ok).coalesce(1).write.parquet(f"{out}/landing_shipments.parquet")
    for table in ("landing_carriers", "landing_lanes", "landing_fuel", "ingestion_control", "city_points",
                  "region_grants", "ping_messages"):
        read_extract(spark, small, table).coalesce(1).write.parquet(f"{out}/{table}.parquet")
    return out


@pytest.fixture(scope="module")
def lake(spark, clean):
    lake = load.Lake(tempfile.mkdtemp(prefix="haulstar-lake-"))
    write_landing(spark, clean, lake)
    return lake


def test_full_reload_builds_gold_equal_to_the_extract_queries(spark, clean, lake):
    result = load.config_driven_load(spark, lake, dt.date(2026, 3, 16), full=True, limits=SMALL_LIMITS)
    assert result.gate_passed
    assert {r["status"] for r in result.log_rows} == {"Succeeded"}
    silver = load.silver_shipments(spark, lake)
    expected = catalog.silver_shipments(spark, clean)
    assert_same_rows(silver, expected.columns, [tuple(r) for r in expected.collect()])
    gold = GoldStar(spark, lake)
    view = marts.lane_reprice_report(gold.enriched_fact)
    expected = catalog.reprice_lanes(spark, clean)
    assert_same_rows(view, expected.columns, [tuple(r) for r in expected.collect()])
    versions = tables.partition_versions(spark, lake.gold("fact_shipments"))
    assert all(len(tables.fs.data_files(spark, path)) <= 2 for path in versions.values())
    card = gold.scorecard.filter(F.col("year_month") == "2026-03")
    assert card.count() == catalog.carrier_scorecard(spark, clean).count()


def test_daily_load_advances_the_mark_and_reruns_cleanly(spark, lake):
    day = dt.date(2026, 3, 17)
    first = load.config_driven_load(spark, lake, day, limits=SMALL_LIMITS)
    mark = load.control_rows(spark, lake).filter(F.col("table_name") == "shipments").first()["watermark_value"]
    gold_after_first = tables.partition_versions(spark, lake.gold("fact_shipments"))
    silver_once = sorted(load.silver_shipments(spark, lake).collect())
    quarantine_once = load.quarantine_table(spark, lake).count()
    second = load.config_driven_load(spark, lake, day, limits=SMALL_LIMITS)
    assert first.gate_passed and second.gate_passed
    assert mark.startswith("2026-03-17T")
    # The rerun touched only March, and unchanged lanes let gold rebuild March only.
    gold_after_second = tables.partition_versions(spark, lake.gold("fact_shipments"))
    changed = {m for m in gold_after_second if gold_after_second[m] != gold_after_first.get(m)}
    assert changed == {"2026-03"}
    assert sorted(load.silver_shipments(spark, lake).collect()) == silver_once
    assert load.quarantine_table(spark, lake).count() == quarantine_once
    backfill = load.config_driven_load(spark, lake, dt.date(2026, 2, 1), limits=SMALL_LIMITS)
    assert backfill.gate_passed is not None
    after = load.control_rows(spark, lake).filter(F.col("table_name") == "shipments").first()["watermark_value"]
    assert after == mark
    log = load.run_log(spark, lake)
    assert log.select("run_id").distinct().count() == 4  # the full reload above plus three daily runs


def test_failed_gate_leaves_gold_untouched(spark, lake):
    dimensions = [lake.gold(d) for d in ("dim_carriers", "dim_lanes", "dim_date")]
    versions = [tables.current_version(spark, d) for d in dimensions]
    before = tables.partition_versions(spark, lake.gold("fact_shipments"))
    result = load.config_driven_load(spark, lake, dt.date(2026, 3, 18))
    assert [tables.current_version(spark, d) for d in dimensions] == versions
    assert result.gate_passed is False
    shipments_row = [r for r in result.log_rows if r["table_name"] == "shipments"][0]
    assert shipments_row["status"] == "DQFailed"
    assert tables.partition_versions(spark, lake.gold("fact_shipments")) == before


def test_gold_catches_up_after_a_failed_gate_and_new_lane_distances(spark, clean):
    lake = load.Lake(tempfile.mkdtemp(prefix="haulstar-behind-"))
    write_landing(spark, clean, lake)
    assert load.config_driven_load(spark, lake, dt.date(2026, 2, 10)).gate_passed is False
    assert load.config_driven_load(spark, lake, dt.date(2026, 3, 16), limits=SMALL_LIMITS).gate_passed
    assert load.gold_fact(spark, lake).count() == load.silver_shipments(spark, lake).count()
    lanes = read_extract(spark, clean, "landing_lanes").withColumn("distance_km", F.lit("999"))
    landing.write_csv(lanes, lake.landing("landing/new_lanes"))
    control = read_extract(spark, clean, "ingestion_control").withColumn("source_folder", F.when(
        F.col("table_name") == "lanes", "landing/new_lanes").otherwise(F.col("source_folder")))
    tables.replace_table(control.select(*schemas.CONTROL.fieldNames()), lake.control)
    assert load.config_driven_load(spark, lake, dt.date(2026, 3, 17), limits=SMALL_LIMITS).gate_passed
    assert {r.distance_km for r in load.gold_fact(spark, lake).select("distance_km").distinct().collect()} <= {999, None}
    # A refresh of the dimensions alone publishes lanes before the fact is built; the fact still follows.
    landing.write_csv(lanes.withColumn("distance_km", F.lit("777")), lake.landing("landing/newest_lanes"))
    load.dimension_refresh(spark, lake, lanes_folder="landing/newest_lanes")
    assert {r.distance_km for r in load.build_gold(spark, lake, gate_passed=False).select("distance_km").distinct().collect()} <= {999, None}
    assert {r.distance_km for r in load.build_gold(spark, lake).select("distance_km").distinct().collect()} <= {777, None}


def test_no_gold_comes_into_being_after_a_failed_gate(spark):
    lake = load.Lake(tempfile.mkdtemp(prefix="haulstar-no-gold-"))
    assert load.build_gold(spark, lake, gate_passed=False).count() == 0
    assert not os.path.exists(lake.path("gold"))


def test_a_failing_step_after_the_loads_is_logged(spark, lake, monkeypatch):
    message = "scorecard " + "x" * 5000

    def fail(*_):
        raise RuntimeError(message)

    monkeypatch.setattr(load, "rebuild_scorecard_month", fail)
    result = load.config_driven_load(spark, lake, dt.date(2026, 3, 17), limits=SMALL_LIMITS)
    logged = load.run_log(spark, lake).where((F.col("run_id") == result.run_id) & (F.col("table_name") == "shipments")).first()
    assert logged.status == "Failed" and logged.error_message.endswith(message)


def test_daily_loads_add_up_to_a_full_load(spark, clean):
    """Loading landing days one by one gives the silver rows a full load of the same days gives,
    when no shipment id crosses days."""
    days = [dt.date(2026, 3, 10), dt.date(2026, 3, 11), dt.date(2026, 3, 12)]
    raw = read_extract(spark, clean, "landing_shipments").filter(F.col("landing_date").isin([d.isoformat() for d in days]))
    # Keep ids that land on one day only and are picked up that day, so daily slices lose nothing.
    single = raw.groupBy("shipment_id").agg(F.countDistinct("landing_date").alias("n")).filter("n = 1").select("shipment_id")
    rows = raw.join(single, "shipment_id", "left_semi").filter(F.substring("pickup_ts", 1, 10) == F.col("landing_date"))
    root = tempfile.mkdtemp(prefix="haulstar-days-")
    rows.coalesce(1).write.parquet(f"{root}/landing_shipments.parquet")
    for table in ("landing_carriers", "landing_lanes", "landing_fuel", "ingestion_control"):
        read_extract(spark, clean, table).coalesce(1).write.parquet(f"{root}/{table}.parquet")
    daily, full = load.Lake(f"{root}/daily"), load.Lake(f"{root}/full")
    for lake in (daily, full):
        write_landing(spark, root, lake)
        load.dimension_refresh(spark, lake)
    for day in days:
        load.load_shipments(spark, daily, day)
    load.load_shipments(spark, full, days[-1], full=True)
    once = load.silver_shipments(spark, full)
    assert once.count() > 0
    assert_same_rows(load.silver_shipments(spark, daily), once.columns, [tuple(r) for r in once.collect()])


def test_bronze_keeps_one_layout_across_full_and_daily_loads(spark, lake):
    day = dt.date(2026, 3, 16)
    landed = landing.landing_scan_full(spark, lake.landing("landing/shipments"))
    whole, one_day = landed.count(), landed.where(F.col("landing_date") == F.lit(day)).count()
    for full, expected in ((True, whole), (False, whole + one_day), (True, whole)):
        load.load_shipments(spark, lake, day, full)
        for read in (tables.read_table, tables.read_appended):
            assert read(spark, lake.bronze("shipments"), schemas.BRONZE_SHIPMENTS).count() == expected


@pytest.mark.parametrize("kind", ["csv", "json", "parquet"])
def test_a_control_row_brings_a_new_source_to_bronze(spark, tmp_path, kind):
    lake = load.Lake(str(tmp_path))
    day, other = dt.date(2026, 3, 16), dt.date(2026, 3, 17)
    for d, rows in ((day, [("a", "1"), ("b", None)]), (other, [("c", "3")])):
        df = spark.createDataFrame(rows, "name string, amount string").coalesce(1)
        df.write.options(**(landing.CSV_OPTIONS if kind == "csv" else {})).format(kind).save(lake.landing(f"landing/tolls/{d:%Y/%m/%d}"))
    for load_type, full, expected in (("incremental", False, {"a", "b"}), ("incremental", False, {"a", "b"}), ("full", False, {"a", "b", "c"})):
        control = spark.createDataFrame([("tolls", "landing/tolls", kind, load_type, None, None, True, 50, "tolls")], schemas.CONTROL)
        tables.replace_table(control, lake.control)
        result = load.config_driven_load(spark, lake, day, full, "tolls")
        assert [(r["status"], r["rows_loaded"]) for r in result.log_rows] == [("Succeeded", len(expected))]
        assert sorted(r.name for r in load.raw_source(spark, lake, "tolls").collect()) == sorted(expected)


def test_catching_up_twice_from_one_mark_changes_nothing(spark, clean):
    lake = load.Lake(tempfile.mkdtemp(prefix="haulstar-missed-"))
    write_landing(spark, clean, lake)
    load.dimension_refresh(spark, lake)
    control = load.control_rows(spark, lake).collect()
    seen = []
    for _ in range(2):
        tables.replace_table(spark.createDataFrame(control, schemas.CONTROL), lake.control)
        load.catch_up_shipments(spark, lake, dt.date(2026, 3, 16))
        seen.append((sorted(load.silver_shipments(spark, lake).collect()), load.quarantine_table(spark, lake).count()))
    assert seen[0] == seen[1] and seen[0][0]
