"""Fact arithmetic, the date dimension and the lane ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import carriers, lanes, shipment, shipments
from haulstar.operators import marts, star


def test_staged_rounding_and_null_cost_per_km(spark):
    rows = [shipment(shipment_id="A"), shipment(shipment_id="B", lane_id="LN0"),
            shipment(shipment_id="C", status="DELIVERED"), shipment(shipment_id="D", lane_id="LN404")]
    fact = star.fact_shipments(shipments(spark, rows), lanes(spark, [("LN1", "X", "Y", 80, 4.0), ("LN0", "X", "Z", 0, 4.0)]))
    got = {r["shipment_id"]: (r["total_cost_eur"], r["margin_eur"], r["cost_per_km_eur"], r["date_key"]) for r in fact.collect()}
    assert got == {"A": (110.0, 40.0, 1.375, 20260316), "B": (110.0, 40.0, None, 20260316)}


def test_half_cent_rounds_away_from_zero(spark):
    # 100.05 * 1.05 = 105.0525 -> 105.05; 10.01 * 1.05 = 10.5105 -> 10.51; 289.71 / 148 = 1.9575 -> 1.958
    rows = [shipment(shipment_id="A", linehaul_cost_eur=100.05, fuel_surcharge_pct=0.05),
            shipment(shipment_id="B", linehaul_cost_eur=289.71, fuel_surcharge_pct=0.0, customer_revenue_eur=300.0)]
    fact = star.fact_shipments(shipments(spark, rows), lanes(spark, [("LN1", "X", "Y", 148, 4.0)]))
    got = {r["shipment_id"]: (r["total_cost_eur"], r["cost_per_km_eur"]) for r in fact.collect()}
    assert got["A"][0] == 105.05
    assert got["B"] == (289.71, 1.958)


def test_date_dimension(spark):
    cal = star.dim_date(spark)
    assert cal.count() == 911
    row = cal.filter(F.col("date") == F.lit(dt.date(2027, 1, 1))).first()
    assert (row["year"], row["week_of_year"], row["quarter"], row["day_name"], row["month"], row["is_weekend"]) == (
        2027, 53, "Q1", "Fri", "Jan", False)


def test_rank_has_gaps_and_deciles_break_ties(spark):
    lanes_df = spark.createDataFrame([("L1", 0.3), ("L2", 0.3), ("L3", 0.1), ("L4", None)], "lane_id string, margin_pct double")
    ranks = {r["lane_id"]: r["margin_rank"] for r in marts.lane_margin_rank(lanes_df).collect()}
    assert ranks == {"L1": 1, "L2": 1, "L3": 3, "L4": 4}


def deciles(spark, n):
    df = spark.createDataFrame([(f"L{i:02d}", float(i), "A", "B") for i in range(n)],
                               "lane_id string, margin_pct double, origin_city string, dest_city string")
    return sorted(marts.lane_reprice_deciles(df).collect(), key=lambda r: r["lane_id"])


def test_deciles_larger_groups_first_and_flag(spark):
    twelve = deciles(spark, 12)
    sizes = [sum(1 for r in twelve if r["margin_decile"] == d) for d in range(1, 11)]
    assert sizes == [2, 2, 1, 1, 1, 1, 1, 1, 1, 1]
    assert [r["lane_id"] for r in twelve if r["reprice_flag"] == 1] == ["L00"]
    assert all(r["reprice_flag"] == 0 for r in deciles(spark, 9))


def test_scorecard_rounds_and_skips_idle_carriers(spark):
    rows = [shipment(shipment_id="A", on_time_flag=True), shipment(shipment_id="B", on_time_flag=False),
            shipment(shipment_id="C", on_time_flag=None),
            shipment(shipment_id="D", pickup_ts=dt.datetime(2026, 4, 1, 0, 0))]
    enriched = star.fact_with_lanes(shipments(spark, rows), lanes(spark, [("LN1", "X", "Y", 80, 4.0)]))
    card = marts.carrier_scorecard(enriched, carriers(spark, ["CAR001", "CAR002"]), "2026-03", dt.datetime(2026, 4, 1, 2))
    out = card.collect()
    assert len(out) == 1
    r = out[0]
    assert (r["shipments"], r["total_km"], str(r["total_cost_eur"]), str(r["margin_pct"]), str(r["otd_pct"])) == (
        3, 240, "330.00", "0.267", "0.500")


def test_absurd_amounts_do_not_stop_a_query(spark):
    rows = [shipment(shipment_id="tiny", carrier_id="CAR002", customer_revenue_eur=0.01, linehaul_cost_eur=5000.0),
            shipment(shipment_id="large", customer_revenue_eur=9_999_999_999_999.0), shipment(shipment_id="endless", linehaul_cost_eur=1e200),
            shipment(shipment_id="usual", carrier_id="CAR003")]
    enriched = star.fact_with_lanes(shipments(spark, rows), lanes(spark, [("LN1", "A", "B", 80, 5.0)]))
    margins = {r["shipment_id"]: r["margin_eur"] for r in enriched.collect()}
    assert margins == {"tiny": -5499.99, "large": 9_999_999_999_889.0, "endless": None, "usual": 40.0}
    cards = marts.carrier_scorecard(enriched, carriers(spark, ["CAR001", "CAR002", "CAR003"]), "2026-03", dt.datetime(2026, 4, 1))
    shares = {r["carrier_id"]: r["margin_pct"] for r in cards.collect()}
    assert shares["CAR002"] is None and float(shares["CAR003"]) == 0.267 and len(shares) == 3
