"""Business measures over the shipment fact.

A measure is a set of additive components (counts and exact sums) plus a finishing expression, so
any grouping, filter or time window aggregates the components first and divides last: ratios are
always ratios of sums at the requested grain, never averages of finer ratios.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulstar.functions.money import exact_sum, ratio

SLA_SLACK_HOURS = 6.0
SLA_TARGET = 0.85


def sla_on_time(slack_hours: float = SLA_SLACK_HOURS) -> Column:
    """On time against the lane standard: transit <= standard + slack, a null counting as 0."""
    return F.coalesce(F.col("transit_hours"), F.lit(0.0)) <= (
        F.coalesce(F.col("std_transit_hours"), F.lit(0.0)) + F.lit(float(slack_hours))
    )


COMPONENT_NAMES = ("n", "revenue", "cost", "km", "weight", "flag_on_time", "sla_on_time", "transit_sum", "transit_n")


def components(slack_hours: float = SLA_SLACK_HOURS) -> dict[str, Column]:
    """Additive components every measure is finished from."""
    return {
        "n": F.count(F.lit(1)),
        "revenue": exact_sum("customer_revenue_eur"),
        "cost": exact_sum("total_cost_eur"),
        "km": F.sum(F.col("distance_km").cast(T.LongType())),
        "weight": F.sum(F.col("weight_kg").cast(T.LongType())),
        "flag_on_time": F.count_if(F.coalesce(F.col("on_time_flag"), F.lit(False))),
        "sla_on_time": F.count_if(sla_on_time(slack_hours)),
        "transit_sum": F.sum("transit_hours"),
        "transit_n": F.count("transit_hours"),
    }


def aggregate_components(df: DataFrame, by: list[str | Column], slack_hours: float = SLA_SLACK_HOURS) -> DataFrame:
    comps = components(slack_hours)
    return df.groupBy(*by).agg(*[expr.alias(name) for name, expr in comps.items()])


@dataclass(frozen=True)
class Measure:
    name: str
    finish: Callable[[Callable[[str], Column]], Column]


def _c(prefix: str = "") -> Callable[[str], Column]:
    return lambda name: F.col(f"{prefix}{name}")


MEASURES: dict[str, Measure] = {
    m.name: m
    for m in [
        Measure("shipments", lambda c: c("n").cast(T.LongType())),
        Measure("total_revenue_eur", lambda c: c("revenue").cast(T.DoubleType())),
        Measure("total_cost_eur", lambda c: c("cost").cast(T.DoubleType())),
        Measure("margin_eur", lambda c: (c("revenue") - c("cost")).cast(T.DoubleType())),
        Measure("margin_pct", lambda c: ratio(c("revenue") - c("cost"), c("revenue"))),
        Measure("total_km", lambda c: c("km").cast(T.LongType())),
        Measure("cost_per_km_eur", lambda c: ratio(c("cost"), c("km"))),
        Measure("margin_per_km_eur", lambda c: ratio(c("revenue") - c("cost"), c("km"))),
        Measure("otd_sla", lambda c: ratio(c("sla_on_time"), c("n"))),
        Measure("otd_flag_pct", lambda c: ratio(c("flag_on_time"), c("n"))),
        Measure("avg_transit_hours", lambda c: ratio(c("transit_sum"), c("transit_n"))),
        Measure("revenue_per_tonne_eur", lambda c: ratio(c("revenue"), c("weight").cast(T.DecimalType(24, 0)) / F.lit(1000))),
    ]
}

# Measures that reveal margin, directly or as revenue minus cost.
MARGIN_MEASURES = frozenset({"total_cost_eur", "margin_eur", "margin_pct", "cost_per_km_eur", "margin_per_km_eur"})


def finish(name: str, prefix: str = "") -> Column:
    """The finished value of a named measure from components (optionally prefixed columns)."""
    if name not in MEASURES:
        raise ValueError(f"unknown measure {name!r}; known: {sorted(MEASURES)}")
    return MEASURES[name].finish(_c(prefix)).alias(name)


def measures_by(df: DataFrame, by: list[str | Column], names: list[str], slack_hours: float = SLA_SLACK_HOURS) -> DataFrame:
    """Named measures grouped by columns or expressions; an empty ``by`` gives one row."""
    agg = aggregate_components(df, by, slack_hours)
    keys = [c for c in agg.columns if c not in COMPONENT_NAMES]
    return agg.select(*keys, *[finish(n) for n in names])


KPI_PANEL_MEASURES = [
    "shipments", "total_revenue_eur", "total_cost_eur", "margin_eur", "margin_pct", "total_km",
    "cost_per_km_eur", "margin_per_km_eur", "otd_flag_pct", "avg_transit_hours", "revenue_per_tonne_eur",
]


def kpi_panel(enriched_fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The additive measures and their ratios per carrier (or another grouping)."""
    return measures_by(enriched_fact, by or ["carrier_id"], KPI_PANEL_MEASURES)


def listed_carriers(carriers: DataFrame) -> DataFrame:
    return carriers.select("carrier_id").distinct()


def kpi_otd_sla(enriched_fact: DataFrame, carriers: DataFrame, slack_hours: float = SLA_SLACK_HOURS) -> DataFrame:
    """On-time share against lane standard + slack for every listed carrier, idle ones included.

    The fact is aggregated per carrier before it meets the carrier list, so a hot carrier is
    reduced map-side and the join sees one row per carrier.
    """
    per_carrier = enriched_fact.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(sla_on_time(slack_hours)).alias("on_time")
    )
    joined = listed_carriers(carriers).join(per_carrier, "carrier_id", "left")
    return joined.select(
        "carrier_id",
        F.coalesce(F.col("n"), F.lit(0)).cast(T.LongType()).alias("shipments"),
        ratio(F.col("on_time"), F.col("n")).alias("otd_sla"),
    )


def kpi_carriers_below_sla(otd: DataFrame, target: float = SLA_TARGET) -> DataFrame:
    """Listed carriers and how many of them are below the on-time target (idle ones count)."""
    return otd.agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("carriers"),
        F.count_if(F.coalesce(F.col("otd_sla"), F.lit(0.0)) < F.lit(float(target))).cast(T.LongType()).alias("carriers_below_sla"),
    )


def kpi_weak_lanes(enriched_fact: DataFrame, lanes: DataFrame) -> DataFrame:
    """Listed lanes whose margin is below half of the average margin per listed lane.

    Idle lanes have margin 0. The comparison ``m < 0.5 * total / lanes`` is made exactly as
    ``2 * m * lanes < total`` on decimal sums. The final window spans the listed lanes only, one
    row per lane of the lane master file.
    """
    per_lane = enriched_fact.groupBy("lane_id").agg(
        (exact_sum("customer_revenue_eur") - exact_sum("total_cost_eur")).alias("m")
    )
    listed = lanes.select("lane_id").distinct().join(per_lane, "lane_id", "left")
    listed = listed.withColumn("m", F.coalesce(F.col("m"), F.lit(0)).cast(T.DecimalType(30, 6)))
    whole = Window.partitionBy()
    with_total = listed.select(
        "m",
        F.sum("m").over(whole).alias("total"),
        F.count(F.lit(1)).over(whole).alias("lanes"),
    )
    weak = (F.lit(2) * F.col("m") * F.col("lanes").cast(T.DecimalType(20, 0))) < F.col("total")
    return with_total.agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("lanes"),
        ratio(F.first("total"), F.count(F.lit(1))).alias("avg_lane_margin"),
        F.count_if(weak).cast(T.LongType()).alias("weak_lanes"),
    )


def exceptions_by_month(enriched_fact: DataFrame, lanes: DataFrame, carriers: DataFrame, target: float = SLA_TARGET) -> DataFrame:
    """Per pickup month: average margin per listed lane, lanes below half of it, and listed carriers
    below the on-time target.

    Lanes and carriers idle in a month have no fact rows there; they are counted by their number, as
    listed ones less active ones, instead of being paired with every month.
    """
    rows = enriched_fact.filter(F.col("pickup_ts").isNotNull()).withColumn("year_month", F.date_format("pickup_ts", "yyyy-MM"))
    listed = lanes.select("lane_id").distinct().select(F.count(F.lit(1)).cast(T.DecimalType(20, 0))).scalar()
    margin = exact_sum("customer_revenue_eur") - exact_sum("total_cost_eur")
    per_lane = rows.groupBy("year_month", "lane_id").agg(F.coalesce(margin, F.lit(0)).cast(T.DecimalType(30, 6)).alias("m"))
    total = F.sum("m").over(Window.partitionBy("year_month"))
    lane_side = (per_lane.withColumn("total", total).withColumn("listed", listed).groupBy("year_month", "total", "listed")
                 .agg(F.count_if(F.lit(2) * F.col("m") * F.col("listed") < F.col("total")).alias("weak"),
                      F.count(F.lit(1)).alias("active")))
    idle = F.when(F.col("total") > 0, F.col("listed").cast(T.LongType()) - F.col("active")).otherwise(0)

    on_target = ratio(F.count_if(sla_on_time()), F.count(F.lit(1))) >= F.lit(float(target))
    punctual = (rows.groupBy("year_month", "carrier_id").agg(on_target.alias("ok")).where("ok")
                .join(listed_carriers(carriers), "carrier_id", "left_semi").groupBy("year_month").agg(F.count(F.lit(1)).alias("punctual")))
    carrier_number = listed_carriers(carriers).select(F.count(F.lit(1))).scalar()
    return lane_side.join(punctual, "year_month", "left").select(
        "year_month", ratio(F.col("total"), F.col("listed")).alias("avg_lane_margin"),
        (F.col("weak") + idle).cast(T.LongType()).alias("weak_lanes"),
        (carrier_number - F.coalesce("punctual", F.lit(0))).cast(T.LongType()).alias("carriers_below_sla"))
