"""Data-quality checks: band edges, repeated keys, nulls and the gate."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import carriers, shipment, shipments
from haulstar.operators import quality

DAY = dt.date(2026, 3, 16)


def rows_of(spark, n, **overrides):
    return shipments(spark, [shipment(shipment_id=f"S{i}", **overrides) for i in range(n)])


@pytest.mark.parametrize("n,passed", [(4, False), (5, True), (7, True), (8, False)])
def test_daily_band_is_inclusive(spark, n, passed):
    assert quality.dq_daily_volume(rows_of(spark, n), DAY, lo=5, hi=7).first()["passed"] is passed


def test_repeated_key_counts_once(spark):
    rows = shipments(spark, [shipment(shipment_id="K")] * 3 + [shipment(shipment_id="L"), shipment(shipment_id=None)])
    assert quality.dq_unique_key(rows, DAY).first()["observed"] == 1


def test_null_keys_positive_and_time_order(spark):
    rows = shipments(spark, [
        shipment(shipment_id="A", carrier_id=None, weight_kg=0, linehaul_cost_eur=0.0),
        shipment(shipment_id="B", weight_kg=None, delivery_ts=dt.datetime(2026, 3, 16, 8, 0)),
        shipment(shipment_id="C", delivery_ts=None),
    ])
    assert quality.dq_null_keys(rows, DAY).first()["observed"] == 1
    assert quality.dq_positive_measures(rows, DAY).first()["observed"] == 1
    assert quality.dq_time_order(rows, DAY).first()["observed"] == 1
    fk = quality.dq_foreign_key(rows, carriers(spark, ["CAR001"]), DAY).first()
    assert (fk["observed"], fk["passed"]) == (1, False)


@pytest.mark.parametrize("q,passed", [(10, True), (11, False)])
def test_quarantine_rate(spark, q, passed):
    accepted = rows_of(spark, 1000)
    rejected = rows_of(spark, q)
    assert quality.dq_quarantine_rate(accepted, rejected, DAY).first()["passed"] is passed


def test_gate_reports_every_check(spark):
    accepted = rows_of(spark, 3)
    gate = quality.quality_gate(accepted, rows_of(spark, 0), carriers(spark, ["CAR001"]), DAY).collect()
    assert len(gate) == 7
    failed = {r["check_name"] for r in gate if not r["passed"]}
    assert failed == {quality.DAILY_VOLUME}
    assert all(r["gate_passed"] is False for r in gate)
    with pytest.raises(quality.GateFailed):
        quality.enforce(gate)
    full = quality.quality_gate(accepted, rows_of(spark, 0), carriers(spark, ["CAR001"]), None, full=True,
                                limits=quality.GateLimits(total_lo=1, total_hi=3)).collect()
    assert {r["check_name"] for r in full} >= {quality.TOTAL_VOLUME} and all(r["gate_passed"] for r in full)
    assert all(r["load_date"] is None for r in full)


def test_history_matches_single_day_gates(spark, medium):
    from haulstar.plans.freight import Freight

    f = Freight(spark, medium)
    hist = quality.dq_history(f.accepted, f.quarantine, f.carriers, dt.date(2026, 3, 15), dt.date(2026, 3, 16)).collect()
    assert len(hist) == 14
    single = {r["check_name"]: r["observed"] for r in quality.quality_gate(f.accepted, f.quarantine, f.carriers, DAY).collect()}
    assert {r["check_name"]: r["observed"] for r in hist if r["load_date"] == DAY} == single
