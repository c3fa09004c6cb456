"""Restated scorecards, lateness and input rules that no single SQL statement states."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import shipment, shipments
from haulstar import schemas
from haulstar.operators import lateness, marts, star, telemetry
from haulstar.operators.refine import accepted_rows, dedupe_by_key, tag_quarantine
from haulstar.plans import catalog
from haulstar.plans.freight import DEFAULT_AS_OF, Freight


def test_restated_scorecards_equal_one_run_per_month(spark, small):
    f = Freight(spark, small)
    got = {(r.year_month, r.carrier_id, r.carrier_name): r for r in catalog.scorecard_restatement(spark, small).collect()}
    for month, after in (("2025-06", dt.date(2025, 7, 1)), ("2026-03", dt.date(2026, 4, 1))):
        for side, rows in (("frozen", f.typed_shipments.where(F.col("landing_date") < F.lit(after))), ("current", f.typed_shipments)):
            fact = star.fact_with_lanes(accepted_rows(tag_quarantine(dedupe_by_key(rows), f.carriers, DEFAULT_AS_OF)), f.lanes)
            card = marts.carrier_scorecard(fact, f.carriers, month, DEFAULT_AS_OF).collect()
            found = {k: v for k, v in got.items() if k[0] == month and v[f"shipments_{side}"]}
            assert len(card) == len(found) > 0
            for r in card:
                v = found[month, r.carrier_id, r.carrier_name]
                assert (v[f"shipments_{side}"], v[f"margin_eur_{side}"], v[f"otd_pct_{side}"]) == (r.shipments, r.margin_eur, r.otd_pct)


def test_late_probability_beats_the_mean_and_ignores_outcomes(spark, medium):
    accepted = Freight(spark, medium).accepted
    since = dt.datetime(2026, 4, 1)
    scores = {r.shipment_id: r for r in lateness.late_delivery_risk(accepted, since).collect()}
    judged = [(r.late_probability, r.late) for r in scores.values() if r.late is not None]
    past = accepted.where("status = 'Delivered' and pickup_ts < timestamp'2026-04-01 00:00:00Z'").agg(
        F.avg((~F.col("on_time_flag")).cast("int"))).first()[0]
    assert sum((p - late) ** 2 for p, late in judged) <= 0.9 * sum((past - late) ** 2 for _, late in judged)
    flipped = accepted.withColumn("on_time_flag", F.when(F.col("pickup_ts") < F.lit("2026-04-01T00:00:00Z").cast("timestamp"), F.col("on_time_flag")))
    again = {r.shipment_id: r.late_probability for r in lateness.late_delivery_risk(flipped, since).collect()}
    assert all(abs(again[k] - r.late_probability) < 1e-9 for k, r in scores.items())


def test_lateness_without_history_and_with_nulls(spark):
    leg = shipment(pickup_ts=dt.datetime(2026, 5, 1), carrier_id=None, service_type=None)
    assert [r.late_probability for r in lateness.late_delivery_risk(shipments(spark, [leg]), dt.datetime(2026, 4, 1)).collect()] == [0.5]
    past = [shipment(shipment_id="P", on_time_flag=False), shipment(shipment_id="Q")]
    rows = lateness.late_delivery_risk(shipments(spark, [leg, *past]), dt.datetime(2026, 4, 1)).collect()
    assert len(rows) == 1 and 0 <= rows[0].late_probability <= 1


def test_learning_reads_the_shipments_once(spark):
    """However often the fit goes over its counts, shipments are read for them once, and once more to be scored."""
    read = spark.sparkContext.accumulator(0)
    legs = [shipment(shipment_id=f"P{n}", carrier_id=f"C{n % 3}", on_time_flag=n % 4 > 0) for n in range(12)]
    legs.append(shipment(pickup_ts=dt.datetime(2026, 5, 1)))
    rows = shipments(spark, legs)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert lateness.late_delivery_risk(rows.mapInArrow(counted, rows.schema), dt.datetime(2026, 4, 1)).count() == 1
    assert 0 < read.value <= 2 * len(legs)


def test_only_one_complete_json_object_is_a_ping(spark):
    # Message bodies made up for the test.
    bodies = ['{"truck_id": "T", "speed_kph": 5}\n', '{"truck_id": "T", "speed_kph": "fast"}', '{"truck_id": "T"} {"truck_id": "U"}',
              "{'truck_id': 'T'}", '{"truck_id": "T"} text }', '{"truck_id": "T"}, {"truck_id": "U"}', '["T"]', "", None, '{"truck_id"']
    messages = spark.createDataFrame([(n, None, 0, b) for n, b in enumerate(bodies)], schemas.PING_MESSAGES)
    assert [(r.seq, r.truck_id, r.speed_kph) for r in telemetry.parse_pings(messages).orderBy("seq").collect()] == [(0, "T", 5.0), (1, "T", None)]


def test_cost_uses_every_landed_decimal(spark):
    rows = shipments(spark, [shipment(linehaul_cost_eur=100000.0, fuel_surcharge_pct=0.12345678)])
    lanes = spark.createDataFrame([("LN1", "A", "B", 100, 2.0)], schemas.LANES)
    assert star.fact_shipments(rows, lanes).first().total_cost_eur == 112345.68
