"""The tables behind report visuals: breakdowns, trends, matrices and operational summaries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulstar.functions.money import exact_sum, ratio
from haulstar.functions.time import in_month
from haulstar.operators.marts import PCT
from haulstar.operators.measures import COMPONENT_NAMES, MEASURES, aggregate_components, finish, kpi_otd_sla, kpi_panel
from haulstar.operators.timecalc import relative_change

ANALYZE_DIMENSIONS = ("carrier_name", "origin_city", "dest_city", "service_type")
SELECTABLE_METRICS = ("margin_pct", "otd_sla", "cost_per_km_eur")


def with_carrier_name(enriched_fact: DataFrame, carriers: DataFrame) -> DataFrame:
    """Fact rows, each once, with the carrier's name; null when unlisted. Of several names of one
    carrier the first in order counts."""
    names = carriers.groupBy("carrier_id").agg(F.min("carrier_name").alias("carrier_name"))
    return enriched_fact.join(names, "carrier_id", "left")


def analyze_by(enriched_fact: DataFrame, carriers: DataFrame, dimensions: Iterable[str] = ANALYZE_DIMENSIONS) -> DataFrame:
    """Measures by each of several attributes in one pass.

    Every row is expanded into one (dimension, value) pair per attribute and aggregated once; a
    null value is a group of its own. Partial aggregation runs before the shuffle.
    """
    dims = list(dimensions)
    rows = with_carrier_name(enriched_fact, carriers)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast(T.StringType()).alias("value")) for d in dims
    ])).alias("_pair")
    expanded = rows.select(pairs, "customer_revenue_eur", "total_cost_eur", "distance_km")
    agg = expanded.groupBy(F.col("_pair.dimension").alias("dimension"), F.col("_pair.value").alias("value")).agg(
        F.count(F.lit(1)).alias("shipments"),
        exact_sum("customer_revenue_eur").alias("_rev"),
        exact_sum("total_cost_eur").alias("_cost"),
        F.sum(F.col("distance_km").cast(T.LongType())).alias("_km"),
    )
    return agg.select(
        "dimension",
        "value",
        F.col("shipments").cast(T.LongType()).alias("shipments"),
        F.col("_rev").cast(T.DoubleType()).alias("total_revenue_eur"),
        ratio(F.col("_rev") - F.col("_cost"), F.col("_rev")).alias("margin_pct"),
        ratio(F.col("_cost"), F.col("_km")).alias("cost_per_km_eur"),
    )


def metric_selector(enriched_fact: DataFrame, carriers: DataFrame, metrics: Iterable[str] = SELECTABLE_METRICS) -> DataFrame:
    """Chosen headline metrics per listed carrier in long form; idle carriers get nulls."""
    chosen = list(dict.fromkeys(metrics))
    unknown = [m for m in chosen if m not in SELECTABLE_METRICS]
    if unknown:
        raise ValueError(f"unknown metric(s) {unknown}; choose from {list(SELECTABLE_METRICS)}")
    panel = kpi_panel(enriched_fact).select("carrier_id", "margin_pct", "cost_per_km_eur")
    otd = kpi_otd_sla(enriched_fact, carriers).select("carrier_id", "otd_sla")
    wide = carriers.select("carrier_id").distinct().join(panel, "carrier_id", "left").join(otd, "carrier_id", "left")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast(T.DoubleType()).alias("value")) for m in chosen
    ])).alias("_m")
    return wide.select("carrier_id", stacked).select("carrier_id", "_m.metric", "_m.value")


BAND_MEASURES = ("total_revenue_eur", "margin_pct", "otd_sla", "cost_per_km_eur")
BAND_NAMES = {"total_revenue_eur": "revenue", "margin_pct": "margin_pct", "otd_sla": "otd_sla", "cost_per_km_eur": "cost_per_km_eur"}


def prior_month(year_month: str) -> str:
    year, month = (int(p) for p in year_month.split("-"))
    return f"{year - 1:04d}-{month:02d}"


def network_kpi_band(enriched_fact: DataFrame, year_month: str) -> DataFrame:
    """Headline measures of one month with their year-on-year change, in one aggregation pass
    over the two months' rows (both month ranges are pushed to the scan)."""
    prior = prior_month(year_month)
    rows = enriched_fact.filter(in_month("pickup_ts", year_month) | in_month("pickup_ts", prior))
    period = F.when(in_month("pickup_ts", year_month), F.lit("cur")).otherwise(F.lit("py"))
    comps = aggregate_components(rows, [period.alias("_period")])
    pivoted = comps.groupBy().pivot("_period", ["cur", "py"]).agg(
        *[F.first(c).alias(c) for c in COMPONENT_NAMES]
    )
    cols = [F.lit(year_month).alias("year_month")]
    for m in BAND_MEASURES:
        out = BAND_NAMES[m]
        cur = MEASURES[m].finish(lambda c: F.col(f"cur_{c}"))
        py = MEASURES[m].finish(lambda c: F.col(f"py_{c}"))
        cols.append(cur.alias(out))
        cols.append(relative_change(cur, py).alias(f"{out}_yoy"))
    return pivoted.select(*cols)


def monthly_trend(enriched_fact: DataFrame) -> DataFrame:
    """Shipments, revenue, margin share, on-time share and cost per km per pickup month, in
    calendar order."""
    rows = enriched_fact.filter(F.col("pickup_ts").isNotNull())
    comps = aggregate_components(rows, [F.year("pickup_ts").alias("year"), F.month("pickup_ts").alias("month_num")])
    return comps.select(
        "year",
        "month_num",
        F.date_format(F.make_date(F.col("year"), F.col("month_num"), F.lit(1)), "MMM").alias("month"),
        finish("shipments"),
        finish("total_revenue_eur").alias("revenue"),
        finish("margin_pct"),
        finish("otd_sla"),
        finish("cost_per_km_eur"),
    ).orderBy("year", "month_num")


def lane_volumes(enriched_fact: DataFrame) -> DataFrame:
    """Fact rows per origin and destination city pair (exact text)."""
    return enriched_fact.groupBy("origin_city", "dest_city").agg(F.count(F.lit(1)).cast(T.LongType()).alias("shipments"))


def scorecard_matrix(scorecards: DataFrame) -> DataFrame:
    """Carrier-by-month rows with on-time share and the margin-share decile within each month."""
    w = Window.partitionBy("year_month").orderBy(
        F.col("margin_pct").desc_nulls_last(), F.col("carrier_id").asc_nulls_last(), F.col("carrier_name").asc_nulls_last()
    )
    return scorecards.select(
        "year_month", "carrier_id", "carrier_name", F.col("otd_pct").cast(PCT).alias("otd_pct"),
        F.ntile(10).over(w).cast(T.LongType()).alias("margin_decile"),
    )


def scorecard_matrix_wide(matrix: DataFrame, months: list[str], value: str = "otd_pct") -> DataFrame:
    """The carrier matrix with one column per listed month (pivot values are given, so no extra
    pass discovers them)."""
    return matrix.groupBy("carrier_id", "carrier_name").pivot("year_month", months).agg(F.first(value))


def shipment_drillthrough(enriched_fact: DataFrame, carriers: DataFrame, carrier_id: str, year_month: str) -> DataFrame:
    """The fact rows behind one scorecard cell, with carrier and lane names."""
    rows = enriched_fact.filter((F.col("carrier_id") == F.lit(carrier_id)) & in_month("pickup_ts", year_month))
    named = with_carrier_name(rows, carriers)
    return named.select(
        "shipment_id", "carrier_name", "origin_city", "dest_city", "pickup_ts", "delivery_ts", "service_type",
        "weight_kg", "total_cost_eur", "customer_revenue_eur", "margin_eur", "on_time_flag",
    )


def lane_margin_vs_volume(reprice: DataFrame) -> DataFrame:
    """Margin share against volume per lane, with the reprice flag."""
    return reprice.select("lane_id", "origin_city", "dest_city", "shipments", "margin_pct", "reprice_flag")


MARGIN_PATH = ("origin_city", "dest_city", "carrier_id")


def margin_decomposition(enriched_fact: DataFrame, path: Iterable[str] = MARGIN_PATH) -> DataFrame:
    """Revenue and margin level by level along a path, with subtotals and a grand total.

    ``rollup`` computes every level in one aggregation; ``grouping_id`` tells a subtotal from a
    null value in the data. Level k groups by the first k path columns.
    """
    cols = list(path)
    agg = enriched_fact.rollup(*cols).agg(
        exact_sum("customer_revenue_eur").alias("_rev"),
        exact_sum("total_cost_eur").alias("_cost"),
        F.grouping_id().alias("_gid"),
    )
    level = F.lit(len(cols)) - F.bit_count(F.col("_gid"))
    return agg.select(
        level.cast(T.IntegerType()).alias("level"),
        *cols,
        F.col("_rev").cast(T.DoubleType()).alias("revenue"),
        (F.col("_rev") - F.col("_cost")).cast(T.DoubleType()).alias("margin_eur"),
    )


def quarantine_trend(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per UTC pickup day and reason; a null pickup forms its own day group."""
    return quarantine.groupBy(F.to_date("pickup_ts").alias("day"), "quarantine_reason").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("rejected")
    )


def run_log_status(run_log: DataFrame) -> DataFrame:
    """One row per run: tables loaded, rows, failed tables and whether the run succeeded."""
    failed = F.count_if(F.coalesce(F.col("status") != F.lit("Succeeded"), F.lit(True)))
    agg = run_log.groupBy("run_id").agg(
        F.min("load_date").alias("load_date"),
        F.count(F.lit(1)).cast(T.LongType()).alias("tables"),
        F.sum(F.col("rows_loaded").cast(T.LongType())).cast(T.LongType()).alias("rows_loaded"),
        failed.cast(T.LongType()).alias("failed_tables"),
    )
    return agg.withColumn("run_succeeded", F.col("failed_tables") == 0)


def monthly_share_with_prior(rows: DataFrame, months: DataFrame, measure: str = "otd_sla") -> DataFrame:
    """A measure per calendar month beside the same month a year earlier and its relative change."""
    monthly = aggregate_components(
        rows.filter(F.col("pickup_ts").isNotNull()), [F.date_format("pickup_ts", "yyyy-MM").alias("_month")]
    )
    comps = [c for c in monthly.columns if c != "_month"]
    cur = monthly.select(F.col("_month").alias("year_month"), *[F.col(c).alias(f"cur_{c}") for c in comps])
    prev = monthly.select(F.col("_month").alias("_prior_month"), *[F.col(c).alias(f"py_{c}") for c in comps])
    joined = months.join(cur, "year_month", "left").join(prev, "_prior_month", "left")
    current = F.when(F.col("cur_n").isNotNull(), MEASURES[measure].finish(lambda c: F.col(f"cur_{c}")))
    prior = F.when(F.col("py_n").isNotNull(), MEASURES[measure].finish(lambda c: F.col(f"py_{c}")))
    return joined.select(
        "year_month",
        current.alias(measure),
        prior.alias(f"py_{measure}"),
        relative_change(current, prior).alias(f"{measure}_yoy"),
    )


def carrier_portal_trend(visible_rows: DataFrame) -> DataFrame:
    """One carrier's monthly volume, revenue, on-time share and transit time; margin and cost
    are not part of the output."""
    rows = visible_rows.filter(F.col("pickup_ts").isNotNull())
    comps = rows.groupBy(F.year("pickup_ts").alias("year"), F.month("pickup_ts").alias("month_num")).agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum("customer_revenue_eur").alias("revenue"),
        F.count_if(
            F.coalesce(F.col("transit_hours"), F.lit(0.0)) <= F.coalesce(F.col("std_transit_hours"), F.lit(0.0)) + F.lit(6.0)
        ).alias("sla_on_time"),
        F.sum("transit_hours").alias("transit_sum"),
        F.count("transit_hours").alias("transit_n"),
    )
    return comps.select(
        "year",
        "month_num",
        F.col("n").cast(T.LongType()).alias("shipments"),
        F.col("revenue").cast(T.DoubleType()).alias("revenue"),
        ratio(F.col("sla_on_time"), F.col("n")).alias("otd_sla"),
        ratio(F.col("transit_sum"), F.col("transit_n")).alias("avg_transit_hours"),
    )
