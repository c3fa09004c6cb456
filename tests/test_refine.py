"""One row per shipment before validation, and the quarantine split."""

from __future__ import annotations

import datetime as dt

from builders import carriers, shipment, shipments
from haulstar.operators.refine import accepted_rows, dedupe_by_key, quarantine_rows, tag_quarantine

AS_OF = dt.datetime(2026, 7, 1, 2, 0, 0)


def test_survivor_is_latest_landing_then_latest_pickup(spark):
    rows = [
        shipment(landing_date=dt.date(2026, 3, 16), weight_kg=5),
        shipment(landing_date=dt.date(2026, 3, 18), weight_kg=-1, pickup_ts=dt.datetime(2026, 3, 16, 7, 0)),
        shipment(landing_date=dt.date(2026, 3, 18), weight_kg=7, pickup_ts=None),
    ]
    out = dedupe_by_key(shipments(spark, rows)).collect()
    assert len(out) == 1
    # The invalid row wins: validation comes after deduplication.
    assert out[0]["weight_kg"] == -1


def test_remaining_ties_take_smallest_columns_nulls_last(spark):
    rows = [shipment(lane_id=None), shipment(lane_id="LN9"), shipment(lane_id="LN2"), shipment(lane_id="LN2")]
    assert dedupe_by_key(shipments(spark, rows)).first()["lane_id"] == "LN2"


def test_dedupe_takes_every_column_from_one_row(spark):
    rows = [shipment(weight_kg=None, status="Delivered"), shipment(weight_kg=5, status="Cancelled")]
    out = dedupe_by_key(shipments(spark, rows)).first()
    assert (out["weight_kg"], out["status"]) in {(None, "Delivered"), (5, "Cancelled")}
    assert out["weight_kg"] == 5  # 5 sorts before null


def test_quarantine_rules(spark):
    rows = [
        shipment(shipment_id="A", weight_kg=0),
        shipment(shipment_id="B", weight_kg=-1, carrier_id="CAR999"),
        shipment(shipment_id="C", weight_kg=None, carrier_id="CAR999"),
        shipment(shipment_id="D", weight_kg=None),
        shipment(shipment_id="E", weight_kg=5, carrier_id=None),
        shipment(shipment_id="F", carrier_id="car001"),
    ]
    tagged = tag_quarantine(shipments(spark, rows), carriers(spark, ["CAR001"]), AS_OF)
    reasons = {r["shipment_id"]: r["quarantine_reason"] for r in quarantine_rows(tagged).collect()}
    assert reasons == {"A": "invalid_weight", "B": "invalid_weight", "C": "unknown_carrier", "F": "unknown_carrier"}
    assert sorted(r["shipment_id"] for r in accepted_rows(tagged).collect()) == ["D", "E"]
    assert {r["quarantined_at"] for r in quarantine_rows(tagged).collect()} == {AS_OF}


def test_empty_carrier_list_rejects_every_listed_carrier(spark):
    rows = [shipment(shipment_id="A"), shipment(shipment_id="B", carrier_id=None)]
    tagged = tag_quarantine(shipments(spark, rows), carriers(spark, []), AS_OF)
    assert [r["shipment_id"] for r in accepted_rows(tagged).collect()] == ["B"]


def test_accepted_and_rejected_partition_the_deduplicated_rows(spark, medium):
    from haulstar.plans.freight import Freight

    f = Freight(spark, medium)
    deduped, acc, rej = f.deduped.count(), f.accepted.count(), f.quarantine.count()
    assert acc + rej == deduped
    assert f.accepted.join(f.quarantine, "shipment_id", "left_semi").count() == 0
