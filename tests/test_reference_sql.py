"""Core queries against independently written SQL run in DuckDB over the same landed tables."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duckdb_rows
from haulstar.plans import catalog, reference_sql

CASES = [
    ("silver_shipments", reference_sql.SILVER_SHIPMENTS_SQL),
    ("rejected_shipments", reference_sql.REJECTED_SHIPMENTS_SQL),
    ("shipment_fact", reference_sql.SHIPMENT_FACT_SQL),
    ("reprice_lanes", reference_sql.REPRICE_LANES_SQL),
    ("kpi_panel", reference_sql.KPI_PANEL_SQL),
    ("carrier_scorecard", reference_sql.CARRIER_SCORECARD_SQL),
    ("kpi_otd_sla", reference_sql.KPI_OTD_SLA_SQL),
    ("kpi_weak_lanes", reference_sql.KPI_WEAK_LANES_SQL),
    ("lane_volumes", reference_sql.LANE_VOLUMES_SQL),
    ("star_slice", reference_sql.STAR_SLICE_SQL),
    ("monthly_trend", reference_sql.MONTHLY_TREND_SQL),
    ("time_mtd", reference_sql.TIME_MTD_SQL),
    ("time_prior_year", reference_sql.TIME_PRIOR_YEAR_SQL),
    ("margin_decomposition", reference_sql.MARGIN_DECOMPOSITION_SQL),
    ("top_lanes", reference_sql.TOP_LANES_SQL),
    ("latest_position", reference_sql.LATEST_POSITION_SQL),
    ("speed_vs_braking", reference_sql.SPEED_VS_BRAKING_SQL),
    ("alert_rate", reference_sql.ALERT_RATE_SQL),
    ("active_excursions", reference_sql.ACTIVE_EXCURSIONS_SQL),
    ("analyze_by", reference_sql.ANALYZE_BY_SQL),
    ("network_kpi_band", reference_sql.NETWORK_KPI_BAND_SQL),
    ("quarantine_trend", reference_sql.QUARANTINE_TREND_SQL),
    ("access_region", reference_sql.ACCESS_REGION_SQL),
    ("access_user_bridge", reference_sql.ACCESS_USER_BRIDGE_SQL),
    ("alerts", reference_sql.EXTRACT_ALERTS_SQL),
    ("critical_alert_feed", reference_sql.CRITICAL_ALERT_FEED_SQL),
    ("conform_shipments", reference_sql.CONFORM_SHIPMENTS_SQL),
    ("shipments_by_key", reference_sql.DEDUPE_BY_KEY_SQL),
    ("landed_shipment_rows", reference_sql.DEDUPE_ROWS_SQL),
    ("day_slice", reference_sql.LOAD_DATE_SLICE_SQL),
    ("after_high_water_mark", reference_sql.HIGH_WATER_FILTER_SQL),
    ("conform_carriers", reference_sql.CONFORM_CARRIERS_SQL),
    ("conform_lanes", reference_sql.CONFORM_LANES_SQL),
    ("conform_fuel", reference_sql.CONFORM_FUEL_SQL),
    ("lane_profitability", reference_sql.LANE_PROFITABILITY_SQL),
    ("lane_margin_rank", reference_sql.LANE_MARGIN_RANK_SQL),
    ("lane_reprice_deciles", reference_sql.LANE_REPRICE_DECILES_SQL),
    ("time_ytd", reference_sql.TIME_YTD_SQL),
    ("time_yoy", reference_sql.TIME_YOY_SQL),
    ("access_carrier", reference_sql.ACCESS_CARRIER_SQL),
    ("shipment_drillthrough", reference_sql.SHIPMENT_DRILLTHROUGH_SQL),
    ("kpi_carriers_below_sla", reference_sql.KPI_CARRIERS_BELOW_SLA_SQL),
    ("quality_gate", reference_sql.QUALITY_GATE_SQL),
    ("lane_network", reference_sql.LANE_NETWORK_SQL),
    ("scorecard_matrix", reference_sql.SCORECARD_MATRIX_SQL),
    ("regional_otd_yoy", reference_sql.REGIONAL_OTD_YOY_SQL),
    ("carrier_portal_trend", reference_sql.CARRIER_PORTAL_TREND_SQL),
    ("metric_selector", reference_sql.METRIC_SELECTOR_SQL),
    ("access_hide_margin", reference_sql.ACCESS_HIDE_MARGIN_SQL),
    ("lane_margin_vs_volume", reference_sql.LANE_MARGIN_VS_VOLUME_SQL),
    ("dq_daily_volume", reference_sql.DQ_DAILY_VOLUME_SQL),
    ("dq_null_keys", reference_sql.DQ_NULL_KEYS_SQL),
    ("dq_unique_key", reference_sql.DQ_UNIQUE_KEY_SQL),
    ("dq_positive_measures", reference_sql.DQ_POSITIVE_MEASURES_SQL),
    ("dq_time_order", reference_sql.DQ_TIME_ORDER_SQL),
    ("dq_foreign_key", reference_sql.DQ_FOREIGN_KEY_SQL),
    ("dq_quarantine_rate", reference_sql.DQ_QUARANTINE_RATE_SQL),
    ("dq_total_volume", reference_sql.DQ_TOTAL_VOLUME_SQL),
    ("dq_history", reference_sql.DQ_HISTORY_SQL),
    ("control_after_load", reference_sql.HIGH_WATER_ADVANCE_SQL),
    ("pings", reference_sql.PARSE_PINGS_SQL),
    ("alert_burst_windows", reference_sql.ALERT_BURST_WINDOWS_SQL),
    ("alert_burst_trailing", reference_sql.ALERT_BURST_TRAILING_SQL),
    ("exceptions_by_month", reference_sql.EXCEPTIONS_BY_MONTH_SQL),
    ("time_calc_by_carrier", reference_sql.TIME_CALC_BY_CARRIER_SQL),
    ("fuel_recovery", reference_sql.FUEL_RECOVERY_SQL),
    ("load_reconciliation", reference_sql.LOAD_RECONCILIATION_SQL),
    ("cold_chain_claims", reference_sql.COLD_CHAIN_CLAIMS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium, query, sql):
    cols, rows = duckdb_rows(medium, sql)
    assert_same_rows(getattr(catalog, query)(spark, medium), cols, rows)


ODD_CASES = CASES[:6] + [c for c in CASES if c[0] in (
    "kpi_otd_sla", "top_lanes", "latest_position", "time_calc_by_carrier", "load_reconciliation", "cold_chain_claims")]


@pytest.mark.parametrize("query,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    cols, rows = duckdb_rows(odd, sql)
    assert_same_rows(getattr(catalog, query)(spark, odd), cols, rows)


def test_flagship_lane_view_is_complete(spark, small):
    out = catalog.reprice_lanes(spark, small).collect()
    assert len(out) == len({r["lane_id"] for r in out})
    assert sum(r["reprice_flag"] for r in out) == sum(1 for r in out if r["margin_decile"] == 10)
