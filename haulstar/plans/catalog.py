"""Ready-made queries over a folder of landed extracts.

Each function takes a session and the folder holding the landed tables (plus parameters with
production defaults) and returns a lazy DataFrame. They are the entry points a scheduler or a
notebook calls; the logic lives in ``haulstar.operators``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstar.functions import parse_date
from haulstar.operators import access, capacity, fleet, history, lateness, marts, measures, network, quality, ranking, reports, star, telemetry, timecalc
from haulstar.operators.conform import dedupe_rows, high_water_filter, load_date_slice, read_mark
from haulstar.operators.refine import dedupe_by_key
from haulstar.operators.refine import load_reconciliation as reconciled
from haulstar.plans.freight import DEFAULT_AS_OF, Freight, read_extract
from haulstar.session import ensure_utc, work_root

LOAD_DATE = date(2026, 3, 16)
MONTH = "2026-03"
SCORECARD_AS_OF = datetime(2026, 4, 1, 2, 0, 0)
TELEMETRY_AS_OF = datetime(2026, 6, 30, 0, 0, 0)


# Refinement -----------------------------------------------------------------------------------

def conform_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed shipment row typed, with transit hours; repeats kept."""
    return Freight(spark, folder).typed_shipments


def conform_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier master: distinct landed rows, typed."""
    return Freight(spark, folder).carriers


def conform_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Lane master: distinct landed rows, typed."""
    return Freight(spark, folder).lanes


def conform_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel purchases: distinct landed rows, typed."""
    return Freight(spark, folder).fuel


def landed_shipment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed shipment rows, compared as text in every column."""
    return dedupe_rows(read_extract(spark, folder, "landing_shipments"))


def shipments_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per shipment id, chosen before validation."""
    return Freight(spark, folder).deduped


def shipment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed version of a shipment with the days on which it was current."""
    return history.shipment_history(Freight(spark, folder).typed_shipments)


def rejected_shipments(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Shipments failing the weight or carrier rule, with reason and quarantine time."""
    return Freight(spark, folder, as_of).quarantine


def silver_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments passing both rules: the silver rows."""
    return Freight(spark, folder).accepted


def day_slice(spark: SparkSession, folder: str, load_date: date = LOAD_DATE, full: bool = False) -> DataFrame:
    """Typed rows of one landing day picked up that day (everything when full)."""
    return load_date_slice(Freight(spark, folder).typed_shipments, load_date, full)


def after_high_water_mark(spark: SparkSession, folder: str, table_name: str = "shipments") -> DataFrame:
    """Typed shipments strictly after the mark stored in the control row of the source."""
    f = Freight(spark, folder)
    control = f.raw("ingestion_control").filter(F.col("table_name") == F.lit(table_name)).select(
        "watermark_column", "watermark_value"
    ).collect()
    column = (control[0]["watermark_column"] if control else None) or "pickup_ts"
    mark = read_mark(control[0]["watermark_value"]) if control else None
    return high_water_filter(f.typed_shipments, column, mark)


def control_after_load(spark: SparkSession, folder: str, load_date: date = LOAD_DATE,
                       table_name: str = "shipments") -> DataFrame:
    """Control rows with the source's high-water mark moved to the newest accepted pickup of the
    load day; never backwards, unchanged for an empty day. A load calls this only after its
    quality gate has passed."""
    from haulstar.plans.load import advanced_control, newest_pickup

    f = Freight(spark, folder)
    return advanced_control(f.raw("ingestion_control"), table_name, newest_pickup(f.accepted, load_date))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every landed shipment row, per landing date."""
    f = Freight(spark, folder)
    raw = f.raw("landing_shipments")
    copies = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    landed = copies.select(parse_date("landing_date").alias("landing_date"), "copies")
    return reconciled(landed, f.tagged, f.lanes)


# Star schema and marts -----------------------------------------------------------------------

def shipment_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The gold shipment fact."""
    return Freight(spark, folder).fact


def lane_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Per-lane volume, margin, margin share and mean cost per km."""
    return marts.lane_profitability(Freight(spark, folder).enriched_fact)


def lane_margin_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Lanes ranked by margin share, ties sharing a rank."""
    lanes = marts.lane_profitability(Freight(spark, folder).enriched_fact)
    return marts.lane_margin_rank(lanes).select("lane_id", "margin_pct", "margin_rank")


def lane_reprice_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Margin-share deciles of the lanes and the reprice flag of the bottom one."""
    lanes = marts.lane_profitability(Freight(spark, folder).enriched_fact)
    return marts.lane_reprice_deciles(lanes).select("lane_id", "margin_pct", "margin_decile", "reprice_flag")


def reprice_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """From raw landed shipments to the lane view: which lanes should be repriced."""
    return marts.lane_reprice_report(Freight(spark, folder).enriched_fact)


def carrier_scorecard(spark: SparkSession, folder: str, year_month: str = MONTH,
                      as_of: datetime = SCORECARD_AS_OF) -> DataFrame:
    """Scorecard of one pickup month per carrier."""
    f = Freight(spark, folder)
    return marts.carrier_scorecard(f.enriched_fact, f.carriers, year_month, as_of)


def scorecard_restatement(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """What late files and corrections changed in each month's carrier scorecard."""
    f = Freight(spark, folder)
    return marts.scorecard_restatement(f.typed_shipments, f.carriers, f.lanes, as_of)


def fuel_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel surcharge paid against fuel card spending per carrier and month."""
    f = Freight(spark, folder)
    return marts.fuel_recovery(f.fuel, f.accepted)


def late_delivery_risk(spark: SparkSession, folder: str, since: datetime = datetime(2026, 4, 1)) -> DataFrame:
    """Probability of a late arrival for every leg picked up since a date, learnt from earlier ones."""
    return lateness.late_delivery_risk(Freight(spark, folder).accepted, since)


def worst_lanes_by_carrier(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The lanes with the lowest margin share of every carrier."""
    return marts.worst_lanes_by_carrier(Freight(spark, folder).fact, k)


def transit_time_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Usual and slow transit time of every lane per month and year, from a stored summary per month."""
    table = f"{work_root(spark, 'transit_time_norms')}/transit_summaries"
    marts.transit_summaries(Freight(spark, folder).fact).write.parquet(table)
    return marts.transit_time_norms(spark.read.parquet(table))


def star_slice(spark: SparkSession, folder: str, home_country: str = "DE") -> DataFrame:
    """Measures of German carriers' shipments by origin city and pickup year."""
    f = Freight(spark, folder)
    return star.star_slice(f.enriched_fact, f.carriers, home_country)


def top_lanes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k lanes with the most shipments."""
    f = Freight(spark, folder)
    return network.top_lanes(f.deduped, f.lanes, k)


def lane_network(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate lanes between every ordered pair of cities."""
    return network.lane_network(read_extract(ensure_utc(spark), folder, "city_points"))


# Measures ------------------------------------------------------------------------------------

def kpi_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The additive measures and their ratios per carrier."""
    return measures.kpi_panel(Freight(spark, folder).enriched_fact)


def kpi_otd_sla(spark: SparkSession, folder: str) -> DataFrame:
    """On-time share against lane standard plus slack per listed carrier."""
    f = Freight(spark, folder)
    return measures.kpi_otd_sla(f.enriched_fact, f.carriers)


def kpi_weak_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Lanes whose margin is below half the average lane margin."""
    f = Freight(spark, folder)
    return measures.kpi_weak_lanes(f.enriched_fact, f.lanes)


def kpi_carriers_below_sla(spark: SparkSession, folder: str, target: float = measures.SLA_TARGET) -> DataFrame:
    """Listed carriers below the on-time target."""
    f = Freight(spark, folder)
    return measures.kpi_carriers_below_sla(measures.kpi_otd_sla(f.enriched_fact, f.carriers), target)


def exceptions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Weak lanes and carriers below the on-time target, month by month."""
    f = Freight(spark, folder)
    return measures.exceptions_by_month(f.enriched_fact, f.lanes, f.carriers)


# Time calculations ---------------------------------------------------------------------------

_TIME_NAMES = ["shipments", "total_revenue_eur", "margin_pct"]
_TIME_OUT = {"shipments": "shipments", "total_revenue_eur": "revenue", "margin_pct": "margin_pct"}


def _time_running(spark: SparkSession, folder: str, grain: str, suffix: str) -> DataFrame:
    f = Freight(spark, folder)
    out = timecalc.running(f.enriched_fact, star.dim_date(spark), grain, _TIME_NAMES, suffix)
    return out.select("date", *[F.col(f"{n}_{suffix}").alias(f"{_TIME_OUT[n]}_{suffix}") for n in _TIME_NAMES])


def time_mtd(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-date shipments, revenue and margin share for every calendar day."""
    return _time_running(spark, folder, "month", "mtd")


def time_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date shipments, revenue and margin share for every calendar day."""
    return _time_running(spark, folder, "year", "ytd")


def _prior_year_table(spark: SparkSession, folder: str) -> DataFrame:
    f = Freight(spark, folder)
    out = timecalc.prior_year(f.enriched_fact, star.dim_date(spark), _TIME_NAMES)
    cols = [F.col("year_month")]
    cols += [F.col(n).alias(_TIME_OUT[n]) for n in _TIME_NAMES]
    cols += [F.col(f"py_{n}").alias(f"py_{_TIME_OUT[n]}") for n in _TIME_NAMES]
    return out.select(*cols)


def time_prior_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each calendar month beside the same month a year earlier."""
    return _prior_year_table(spark, folder)


def time_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year change of each calendar month."""
    names = [_TIME_OUT[n] for n in _TIME_NAMES]
    table = _prior_year_table(spark, folder)
    return table.select(
        "year_month", *[timecalc.relative_change(F.col(n), F.col(f"py_{n}")).alias(f"{n}_yoy") for n in names]
    )


CALCULATED = ["shipments", "total_revenue_eur", "total_cost_eur", "margin_eur", "margin_pct", "total_km", "cost_per_km_eur",
              "avg_transit_hours", "otd_sla"]


def time_calc_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures per carrier and month with year to date, prior year and yearly change."""
    fact = Freight(spark, folder).enriched_fact
    return timecalc.calculations_by(fact, ["carrier_id"], star.CALENDAR_START, star.CALENDAR_END, CALCULATED)


# Access filters ------------------------------------------------------------------------------

def access_carrier(spark: SparkSession, folder: str, carrier_id: str = "CAR001") -> DataFrame:
    """Fact rows the carrier portal of one carrier may see."""
    f = Freight(spark, folder)
    return access.access_carrier(f.fact, f.carriers, carrier_id)


def access_region(spark: SparkSession, folder: str, cities=access.REGION_CITIES) -> DataFrame:
    """Fact rows on lanes from the regional manager's cities."""
    f = Freight(spark, folder)
    return access.access_region(f.fact, f.lanes, cities)


def access_user_bridge(spark: SparkSession, folder: str, upn: str = "planner012@ops.example.invalid") -> DataFrame:
    """Fact rows on lanes from the cities a user is granted."""
    f = Freight(spark, folder)
    return access.access_user_bridge(f.fact, f.lanes, f.raw("region_grants"), upn)


def access_hide_margin(spark: SparkSession, folder: str, carrier_id: str = "CAR001",
                       role: str = access.CARRIER_ROLE) -> DataFrame:
    """One carrier's fact rows without margin and cost columns."""
    f = Freight(spark, folder)
    return access.access_hide_margin(access.access_carrier(f.fact, f.carriers, carrier_id), role)


def regional_otd_yoy(spark: SparkSession, folder: str, cities=access.REGION_CITIES) -> DataFrame:
    """On-time share by month as the regional manager sees it, beside the prior year."""
    f = Freight(spark, folder)
    visible = access.access_region(f.enriched_fact, f.lanes, cities)
    months = timecalc.calendar_months(star.dim_date(spark))
    return reports.monthly_share_with_prior(visible, months, "otd_sla")


def carrier_portal_trend(spark: SparkSession, folder: str, carrier_id: str = "CAR001") -> DataFrame:
    """One carrier's monthly view with margin and cost withheld."""
    f = Freight(spark, folder)
    visible = access.access_hide_margin(access.access_carrier(f.enriched_fact, f.carriers, carrier_id))
    return reports.carrier_portal_trend(visible)


# Reports -------------------------------------------------------------------------------------

def analyze_by(spark: SparkSession, folder: str) -> DataFrame:
    """Measures by carrier name, origin, destination and service type in one result."""
    f = Freight(spark, folder)
    return reports.analyze_by(f.enriched_fact, f.carriers)


def metric_selector(spark: SparkSession, folder: str, metrics=reports.SELECTABLE_METRICS) -> DataFrame:
    """Chosen headline metrics per carrier in long form."""
    f = Freight(spark, folder)
    return reports.metric_selector(f.enriched_fact, f.carriers, metrics)


def network_kpi_band(spark: SparkSession, folder: str, year_month: str = MONTH) -> DataFrame:
    """Headline measures of one month with their year-on-year change."""
    return reports.network_kpi_band(Freight(spark, folder).enriched_fact, year_month)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures per pickup month in calendar order."""
    return reports.monthly_trend(Freight(spark, folder).enriched_fact)


def lane_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments per origin and destination city pair."""
    return reports.lane_volumes(Freight(spark, folder).enriched_fact)


def scorecard_matrix(spark: SparkSession, folder: str, first_month: str = "2025-01", last_month: str = "2026-06",
                     as_of: datetime = datetime(2026, 7, 1, 2, 0, 0)) -> DataFrame:
    """Carrier-by-month on-time share and margin-share decile."""
    f = Freight(spark, folder)
    cards = marts.carrier_scorecard_months(f.enriched_fact, f.carriers, first_month, last_month, as_of)
    return reports.scorecard_matrix(cards)


def shipment_drillthrough(spark: SparkSession, folder: str, carrier_id: str = "CAR007", year_month: str = MONTH) -> DataFrame:
    """The fact rows behind one scorecard cell."""
    f = Freight(spark, folder)
    return reports.shipment_drillthrough(f.enriched_fact, f.carriers, carrier_id, year_month)


def lane_margin_vs_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Margin share against volume per lane, with the reprice flag."""
    return reports.lane_margin_vs_volume(reprice_lanes(spark, folder))


def margin_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Margin by origin, destination and carrier with subtotals and a total."""
    return reports.margin_decomposition(Freight(spark, folder).enriched_fact)


def quarantine_trend(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rejected rows per pickup day and reason."""
    return reports.quarantine_trend(Freight(spark, folder, as_of).quarantine)


# Data-quality checks -------------------------------------------------------------------------

def dq_daily_volume(spark: SparkSession, folder: str, load_date: date = LOAD_DATE, lo: int = 500, hi: int = 10_000) -> DataFrame:
    """Gate check: the day's silver count lies in the daily band."""
    return quality.dq_daily_volume(Freight(spark, folder).accepted, load_date, lo, hi)


def dq_total_volume(spark: SparkSession, folder: str, lo: int = 800_000, hi: int = 1_200_000) -> DataFrame:
    """Gate check: the whole silver count lies in the total band."""
    return quality.dq_total_volume(Freight(spark, folder).accepted, lo, hi)


def dq_null_keys(spark: SparkSession, folder: str, load_date: date = LOAD_DATE, full: bool = False) -> DataFrame:
    """Gate check: no shipment or carrier id is missing."""
    return quality.dq_null_keys(Freight(spark, folder).accepted, load_date, full)


def dq_unique_key(spark: SparkSession, folder: str, load_date: date = LOAD_DATE, full: bool = False) -> DataFrame:
    """Gate check: shipment ids do not repeat."""
    return quality.dq_unique_key(Freight(spark, folder).accepted, load_date, full)


def dq_positive_measures(spark: SparkSession, folder: str, load_date: date = LOAD_DATE, full: bool = False) -> DataFrame:
    """Gate check: no non-positive weight or linehaul cost."""
    return quality.dq_positive_measures(Freight(spark, folder).accepted, load_date, full)


def dq_time_order(spark: SparkSession, folder: str, load_date: date = LOAD_DATE, full: bool = False) -> DataFrame:
    """Gate check: delivery after pickup."""
    return quality.dq_time_order(Freight(spark, folder).accepted, load_date, full)


def dq_foreign_key(spark: SparkSession, folder: str, load_date: date = LOAD_DATE, full: bool = False,
                   tolerance: int = 0) -> DataFrame:
    """Gate check: every carrier id is listed."""
    f = Freight(spark, folder)
    return quality.dq_foreign_key(f.accepted, f.carriers, load_date, full, tolerance)


def dq_quarantine_rate(spark: SparkSession, folder: str, load_date: date = LOAD_DATE, full: bool = False,
                       rate: float = 0.01) -> DataFrame:
    """Gate check: quarantined rows stay within the rate of accepted rows."""
    f = Freight(spark, folder)
    return quality.dq_quarantine_rate(f.accepted, f.quarantine, load_date, full, rate)


def quality_gate(spark: SparkSession, folder: str, load_date: date = LOAD_DATE, full: bool = False) -> DataFrame:
    """All seven checks of one load and whether the gate passes."""
    f = Freight(spark, folder)
    return quality.quality_gate(f.accepted, f.quarantine, f.carriers, None if full else load_date, full)


def dq_history(spark: SparkSession, folder: str, start: date = date(2026, 3, 1), end: date = date(2026, 3, 31)) -> DataFrame:
    """Daily gate results over a range of load dates with days passed per check."""
    f = Freight(spark, folder)
    return quality.dq_history(f.accepted, f.quarantine, f.carriers, start, end)


# Capacity ------------------------------------------------------------------------------------

def backhaul_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The next load of the same carrier from the city where a truck was emptied."""
    return capacity.backhaul_matches(Freight(spark, folder).enriched_fact)


def lane_demand_forecast(spark: SparkSession, folder: str, first_month: date = date(2026, 4, 1)) -> DataFrame:
    """Shipments expected per lane in the coming quarter, from what had landed before it, beside those that came."""
    f = Freight(spark, folder)
    known = dedupe_by_key(f.typed_shipments.where(F.col("landing_date") < F.lit(first_month)))
    return capacity.forecast_beside_actual(capacity.lane_demand_forecast(known, first_month), f.deduped)


def margin_places(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every delivered leg among all by its margin, the greatest loss first."""
    return ranking.margin_places(Freight(spark, folder).fact)


# Telemetry -----------------------------------------------------------------------------------

def pings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed pings from the hub capture."""
    return telemetry.parse_pings(read_extract(ensure_utc(spark), folder, "ping_messages"))


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    """At most one alert per ping."""
    return telemetry.extract_alerts(pings(spark, folder))


def latest_position(spark: SparkSession, folder: str) -> DataFrame:
    """Newest position of every truck."""
    return telemetry.latest_position(pings(spark, folder))


def active_excursions(spark: SparkSession, folder: str, as_of: datetime = TELEMETRY_AS_OF,
                      span: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Temperature excursions per carrier in the trailing span."""
    return telemetry.active_excursions(alerts(spark, folder), as_of, span)


def alert_rate(spark: SparkSession, folder: str, as_of: datetime = TELEMETRY_AS_OF) -> DataFrame:
    """Alerts per carrier per five-minute bin in the trailing hour."""
    return telemetry.alert_rate(alerts(spark, folder), as_of)


def speed_vs_braking(spark: SparkSession, folder: str, as_of: datetime = TELEMETRY_AS_OF) -> DataFrame:
    """Mean speed and harsh brakes per truck in the trailing hour."""
    return telemetry.speed_vs_braking(pings(spark, folder), as_of)


def critical_alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Critical alerts for notification."""
    return telemetry.critical_alert_feed(alerts(spark, folder))


def alert_burst_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier windows of ten minutes on whole minutes with more than five alerts."""
    return telemetry.alert_burst_windows(alerts(spark, folder))


def alert_burst_trailing(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts whose carrier had more than five alerts in the trailing ten minutes."""
    return telemetry.alert_burst_trailing(alerts(spark, folder))


def cold_chain_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments whose cold chain broke, with the revenue at stake."""
    return telemetry.cold_chain_claims(pings(spark, folder), Freight(spark, folder).accepted)


def delivery_positions(spark: SparkSession, folder: str) -> DataFrame:
    """How far from its address the truck was when a delivery was confirmed."""
    return fleet.delivery_positions(read_extract(spark, folder, "delivery_confirmations"), pings(spark, folder))


def shipments_under_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments under way while their carrier had alerts."""
    return fleet.shipments_under_alert(alerts(spark, folder), Freight(spark, folder).accepted)


def alerting_trucks(spark: SparkSession, folder: str) -> DataFrame:
    """Different trucks with alerts per carrier and hour, from a stored summary per hour."""
    table = f"{work_root(spark, 'alerting_trucks')}/truck_summaries"
    fleet.truck_summaries(alerts(spark, folder)).write.parquet(table)
    return fleet.alerting_trucks(spark.read.parquet(table))
