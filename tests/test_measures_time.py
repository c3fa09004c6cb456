"""Measures as ratios of sums, idle members, and time calculations over a dense calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import carriers, lanes, shipment, shipments
from haulstar.operators import measures, star, timecalc


def enriched(spark, rows, lane_rows=(("LN1", "X", "Y", 80, 4.0),)):
    return star.fact_with_lanes(shipments(spark, rows), lanes(spark, list(lane_rows)))


def test_on_time_against_standard_plus_slack(spark):
    rows = [shipment(shipment_id="A", transit_hours=10.0), shipment(shipment_id="B", transit_hours=10.01)]
    out = measures.kpi_otd_sla(enriched(spark, rows), carriers(spark, ["CAR001", "CAR002"])).collect()
    got = {r["carrier_id"]: (r["shipments"], r["otd_sla"]) for r in out}
    assert got == {"CAR001": (2, 0.5), "CAR002": (0, None)}


def test_carriers_below_target_count_idle_ones(spark):
    otd = spark.createDataFrame([("A", 0.85), ("B", 0.84), ("C", None)], "carrier_id string, otd_sla double")
    assert measures.kpi_carriers_below_sla(otd).first().asDict() == {"carriers": 3, "carriers_below_sla": 2}


def test_weak_lanes_include_idle_lanes(spark):
    # Lane margins 100, 100, 10 and one idle lane: average 52.5, threshold 26.25, two weak lanes.
    rows = [shipment(shipment_id="A", lane_id="L1", linehaul_cost_eur=100.0, fuel_surcharge_pct=0.0, customer_revenue_eur=200.0),
            shipment(shipment_id="B", lane_id="L2", linehaul_cost_eur=100.0, fuel_surcharge_pct=0.0, customer_revenue_eur=200.0),
            shipment(shipment_id="C", lane_id="L3", linehaul_cost_eur=100.0, fuel_surcharge_pct=0.0, customer_revenue_eur=110.0)]
    lane_rows = [(f"L{i}", "X", "Y", 80, 4.0) for i in range(1, 5)]
    out = measures.kpi_weak_lanes(enriched(spark, rows, lane_rows), lanes(spark, lane_rows)).first()
    assert (out["lanes"], out["avg_lane_margin"], out["weak_lanes"]) == (4, 52.5, 2)


def test_panel_ratios_are_ratios_of_sums(spark):
    rows = [shipment(shipment_id="A", customer_revenue_eur=1000.0, weight_kg=2000),
            shipment(shipment_id="B", customer_revenue_eur=120.0, on_time_flag=None, transit_hours=None)]
    out = measures.kpi_panel(enriched(spark, rows)).first()
    assert out["margin_pct"] == (1120.0 - 220.0) / 1120.0
    assert out["otd_flag_pct"] == 0.5 and out["avg_transit_hours"] == 4.0
    assert out["revenue_per_tonne_eur"] == 1120.0 / 3.0


def test_month_to_date_accumulates_sums_not_ratios(spark):
    # Day 1: margin 10 of revenue 100; day 2: margin 90 of 300 -> 0.25 on day 2, not the mean 0.2.
    rows = [shipment(shipment_id="A", pickup_ts=dt.datetime(2026, 3, 1, 9), linehaul_cost_eur=90.0,
                     fuel_surcharge_pct=0.0, customer_revenue_eur=100.0),
            shipment(shipment_id="B", pickup_ts=dt.datetime(2026, 3, 2, 9), linehaul_cost_eur=210.0,
                     fuel_surcharge_pct=0.0, customer_revenue_eur=300.0)]
    cal = star.dim_date(spark, dt.date(2026, 2, 27), dt.date(2026, 3, 3))
    out = {r["date"]: r for r in timecalc.running(enriched(spark, rows), cal, "month", ["shipments", "margin_pct"], "mtd").collect()}
    assert out[dt.date(2026, 3, 2)]["margin_pct_mtd"] == 0.25
    assert out[dt.date(2026, 3, 3)]["shipments_mtd"] == 2
    assert out[dt.date(2026, 2, 28)]["shipments_mtd"] is None


def test_year_to_date_on_31_december_equals_the_year(spark, medium):
    from haulstar.plans import catalog

    ytd = catalog.time_ytd(spark, medium).filter(F.col("date") == F.lit(dt.date(2025, 12, 31))).first()
    f = catalog.Freight(spark, medium).enriched_fact.filter(F.year("pickup_ts") == 2025)
    assert ytd["shipments_ytd"] == f.count()


def test_prior_year_and_relative_change(spark):
    rows = [shipment(shipment_id="A", pickup_ts=dt.datetime(2025, 3, 5, 9)),
            shipment(shipment_id="B", pickup_ts=dt.datetime(2025, 3, 6, 9)),
            shipment(shipment_id="C", pickup_ts=dt.datetime(2026, 3, 5, 9)),
            shipment(shipment_id="D", pickup_ts=dt.datetime(2025, 4, 5, 9))]
    cal = star.dim_date(spark, dt.date(2026, 3, 1), dt.date(2026, 4, 30))
    table = timecalc.prior_year(enriched(spark, rows), cal, ["shipments"])
    yoy = {r["year_month"]: r["shipments_yoy"] for r in timecalc.year_on_year(table, ["shipments"]).collect()}
    assert yoy == {"2026-03": -0.5, "2026-04": -1.0}


def test_relative_change_edge_cases(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, 0.0), (None, 4.0), (6.0, 4.0), (None, None)], "cur double, py double")
    got = [r[0] for r in df.select(timecalc.relative_change(F.col("cur"), F.col("py"))).collect()]
    assert got == [None, None, -1.0, 0.5, None]
