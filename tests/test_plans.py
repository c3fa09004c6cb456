"""Physical plans: dimensions are broadcast, month and day filters reach the scan, and no
Python function runs in the batch queries."""

from __future__ import annotations

from haulstar.plans import catalog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_joins_are_broadcast(spark, small):
    text = plan(catalog.reprice_lanes(spark, small))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "SortMergeJoin" not in text


def test_no_python_functions_in_batch_queries(spark, small):
    for q in (catalog.reprice_lanes, catalog.kpi_panel, catalog.carrier_scorecard, catalog.alerts, catalog.time_mtd):
        text = plan(q(spark, small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(catalog.lane_network(spark, small))
    assert "ReadSchema: struct<city:string,lat:double,lon:double>" in text


def test_month_filter_reaches_the_stored_fact_scan(spark, small, tmp_path):
    import datetime as dt

    from haulstar import schemas
    from haulstar.operators import marts
    from haulstar.plans.freight import Freight
    from haulstar.sources import tables

    f = Freight(spark, small)
    tables.replace_table(f.fact, str(tmp_path / "fact"))
    stored = tables.read_table(spark, str(tmp_path / "fact"), schemas.FACT)
    text = plan(marts.carrier_scorecard(stored, f.carriers, "2026-03", dt.datetime(2026, 4, 1, 2)))
    assert "GreaterThanOrEqual(pickup_ts" in text and "LessThan(pickup_ts" in text
    assert "customer_revenue_eur" in text and "service_type" not in text.split("ReadSchema")[1].split("\n")[0]


def test_one_row_per_shipment_aggregates_before_the_first_shuffle(spark, small):
    text = plan(catalog.shipments_by_key(spark, small))
    partial = text.index("partial_min_by")
    # The partial aggregate sits below (after, in the printed tree) the only shuffle.
    assert text.count("Exchange") == 1 and text.index("Exchange hashpartitioning(shipment_id") < partial


def test_results_do_not_depend_on_partition_count(spark, small):
    from frames import assert_same_rows

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {q: getattr(catalog, q)(spark, small).collect() for q in ("reprice_lanes", "kpi_panel", "time_prior_year")}
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        for q, rows in one.items():
            df = getattr(catalog, q)(spark, small)
            assert_same_rows(df, df.columns, [tuple(r) for r in rows], rel=0.0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_daily_gate_reads_a_range_of_the_stored_rows(spark, small, tmp_path):
    import datetime as dt

    from haulstar import schemas
    from haulstar.operators import quality
    from haulstar.plans.freight import Freight
    from haulstar.sources import tables

    f = Freight(spark, small)
    tables.replace_table(f.accepted, str(tmp_path / "silver"))
    stored = tables.read_table(spark, str(tmp_path / "silver"), schemas.SHIPMENTS)
    text = plan(quality.quality_gate(stored, f.quarantine, f.carriers, dt.date(2026, 3, 16)))
    assert "GreaterThanOrEqual(pickup_ts" in text and "LessThan(pickup_ts" in text
