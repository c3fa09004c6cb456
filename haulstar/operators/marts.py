"""Finance marts: the monthly carrier scorecard and the lane profitability ranking."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulstar.functions.money import exact_ratio, exact_sum, money, rate, ratio, round_half_up
from haulstar.functions.time import in_month, instant, month_bounds
from haulstar.operators.refine import accepted_rows, dedupe_by_key, tag_quarantine
from haulstar.operators.star import DELIVERED, carrier_names, fact_with_lanes

MONEY = T.DecimalType(14, 2)
PCT = T.DecimalType(6, 3)
PER_KM = T.DecimalType(8, 3)


def _scorecard(rows: DataFrame, month: Column, carriers: DataFrame, as_of: datetime) -> DataFrame:
    per_carrier = rows.groupBy(month.alias("year_month"), "carrier_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum(F.col("distance_km").cast(T.LongType())).alias("total_km"),
        exact_sum("total_cost_eur", 2).alias("_cost"),
        exact_sum("customer_revenue_eur", 2).alias("_rev"),
        exact_sum("margin_eur", 2).alias("_margin"),
        F.count_if(F.col("on_time_flag")).alias("_on_time"),
        F.count("on_time_flag").alias("_flagged"),
    )
    joined = per_carrier.join(carrier_names(carriers), "carrier_id", "inner")
    cost = F.col("_cost").try_cast(MONEY)
    rev = F.col("_rev").try_cast(MONEY)
    margin = F.col("_margin").try_cast(MONEY)
    count = T.DecimalType(20, 0)
    return joined.select(
        "year_month",
        "carrier_id",
        "carrier_name",
        F.col("shipments").cast(T.IntegerType()).alias("shipments"),
        F.col("total_km").cast(T.LongType()).alias("total_km"),
        cost.alias("total_cost_eur"),
        rev.alias("total_revenue_eur"),
        margin.alias("margin_eur"),
        round_half_up(exact_ratio(margin, rev), 3).try_cast(PCT).alias("margin_pct"),
        round_half_up(exact_ratio(cost, F.col("total_km").cast(count)), 3).try_cast(PER_KM).alias("cost_per_km_eur"),
        round_half_up(exact_ratio(F.col("_on_time").cast(count), F.col("_flagged").cast(count)), 3).try_cast(PCT).alias("otd_pct"),
        instant(as_of).alias("snapshot_utc"),
    )


def carrier_scorecard(enriched_fact: DataFrame, carriers: DataFrame, year_month: str, as_of: datetime) -> DataFrame:
    """One pickup month per carrier: volume, distance, exact money sums, margin share, cost per km
    and on-time share (flag), ratios rounded half away from zero to 3 places, null on a zero
    divisor and where a column cannot hold the value. Carriers idle that month and unknown carriers get no row.

    The month filter is a half-open timestamp range, so it reaches the scan as a pushed filter.
    The fact is aggregated per carrier first (partial aggregation absorbs a hot carrier) and only
    the per-carrier rows meet the carrier names.
    """
    rows = enriched_fact.filter(in_month("pickup_ts", year_month))
    return _scorecard(rows, F.lit(year_month), carriers, as_of)


def carrier_scorecard_months(
    enriched_fact: DataFrame, carriers: DataFrame, first_month: str, last_month: str, as_of: datetime
) -> DataFrame:
    """Scorecards of every month from ``first_month`` to ``last_month`` in one aggregation."""
    lo, _ = month_bounds(first_month)
    _, hi = month_bounds(last_month)
    rows = enriched_fact.filter((F.col("pickup_ts") >= lo) & (F.col("pickup_ts") < hi))
    return _scorecard(rows, F.date_format("pickup_ts", "yyyy-MM"), carriers, as_of)


def lane_profitability(enriched_fact: DataFrame) -> DataFrame:
    """Per lane over all time: count, margin, margin share (unrounded) and the mean of per-row
    cost per km. Lanes without fact rows are absent."""
    agg = enriched_fact.groupBy("lane_id", "origin_city", "dest_city").agg(
        F.count(F.lit(1)).alias("shipments"),
        exact_sum("margin_eur").alias("_margin"),
        exact_sum("customer_revenue_eur").alias("_rev"),
        exact_sum("cost_per_km_eur").alias("_cpk_sum"),
        F.count("cost_per_km_eur").alias("_cpk_n"),
    )
    return agg.select(
        "lane_id",
        "origin_city",
        "dest_city",
        F.col("shipments").cast(T.IntegerType()).alias("shipments"),
        F.col("_margin").cast(T.DoubleType()).alias("margin_eur"),
        ratio(F.col("_margin"), F.col("_rev")).alias("margin_pct"),
        ratio(F.col("_cpk_sum"), F.col("_cpk_n")).alias("avg_cost_per_km"),
    )


def worst_lanes_by_carrier(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lanes with the lowest margin share of each carrier, ties by lane id, nulls last.

    Only one row per carrier and lane is ranked, and each task keeps its ``k`` first before the shuffle.
    """
    lanes = fact.where(F.col("carrier_id").isNotNull()).groupBy("carrier_id", "lane_id").agg(
        F.count(F.lit(1)).alias("shipments"), exact_sum("margin_eur", 2, 18).alias("_margin"),
        exact_sum("customer_revenue_eur", 4, 18).alias("_rev"))
    share = round_half_up(exact_ratio(F.col("_margin").try_cast(T.DecimalType(18, 2)), F.col("_rev").try_cast(T.DecimalType(18, 4))), 4)
    order = Window.partitionBy("carrier_id").orderBy(F.asc_nulls_last("margin_pct"), "lane_id")
    ranked = lanes.withColumn("margin_pct", share.cast(T.DoubleType())).withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= k).select(
        "carrier_id", "position", "lane_id", "shipments", F.col("_margin").cast(T.DoubleType()).alias("margin_eur"), "margin_pct")


# Quantile sketch size: ranks are off by less than half a percent of the rows.
SKETCH_SIZE = 1000


def transit_summaries(fact: DataFrame) -> DataFrame:
    """One mergeable summary of transit times per lane and pickup month, small whatever the volume."""
    timed = fact.where(F.col("transit_hours").isNotNull())
    return timed.groupBy("lane_id", F.date_format("pickup_ts", "yyyy-MM").alias("period")).agg(
        F.count(F.lit(1)).alias("legs"), F.kll_sketch_agg_double("transit_hours", SKETCH_SIZE).alias("times"))


def transit_time_norms(months: DataFrame) -> DataFrame:
    """Usual and slow transit time per lane, month and year, from the stored monthly summaries alone."""
    years = months.groupBy("lane_id", F.substring("period", 1, 4).alias("period")).agg(
        F.sum("legs").alias("legs"), F.kll_merge_agg_double("times", SKETCH_SIZE).alias("times"))
    at = lambda share: F.kll_sketch_get_quantile_double("times", F.lit(share))
    return months.select("lane_id", "period", "legs", "times").unionByName(years).select(
        "lane_id", "period", "legs", at(0.5).alias("median_hours"), at(0.95).alias("p95_hours"))


def lane_margin_rank(lanes: DataFrame) -> DataFrame:
    """Rank by margin share, best first, ties sharing a rank with gaps after them; nulls last.

    The input holds one row per lane, so the unpartitioned window runs on a table bounded by the
    lane master file, not by the shipment volume.
    """
    w = Window.orderBy(F.col("margin_pct").desc_nulls_last())
    return lanes.withColumn("margin_rank", F.rank().over(w).cast(T.LongType()))


def lane_reprice_deciles(lanes: DataFrame) -> DataFrame:
    """Ten margin-share groups, best first (ties by lane id), larger groups first; decile 10 is
    flagged for repricing, so fewer than ten lanes flag none."""
    # Origin and destination only order lanes whose id repeats in the lane file.
    w = Window.orderBy(
        F.col("margin_pct").desc_nulls_last(), F.col("lane_id").asc_nulls_last(),
        F.col("origin_city").asc_nulls_last(), F.col("dest_city").asc_nulls_last(),
    )
    decile = F.ntile(10).over(w).cast(T.LongType())
    return lanes.withColumn("margin_decile", decile).withColumn(
        "reprice_flag", F.when(F.col("margin_decile") == 10, 1).otherwise(0).cast(T.IntegerType())
    )


def lane_reprice_report(enriched_fact: DataFrame) -> DataFrame:
    """Lane profitability with margin rank, margin decile and the reprice flag."""
    ranked = lane_reprice_deciles(lane_margin_rank(lane_profitability(enriched_fact)))
    return ranked.select(
        "lane_id", "origin_city", "dest_city", "shipments", "margin_eur", "margin_pct",
        "avg_cost_per_km", "margin_rank", "margin_decile", "reprice_flag",
    )


def fuel_recovery(fuel: DataFrame, accepted: DataFrame) -> DataFrame:
    """Fuel surcharge paid to each carrier beside its fuel card spending, per month.

    Both sides are stacked and added up in one aggregate, so a carrier or month on one side only keeps
    its row. Purchases without a volume or price are counted apart; rows without a month stay out.
    """
    spend = F.col("litres") * money("price_per_litre_eur")
    bought = fuel.select("carrier_id", F.date_format("purchase_date", "yyyy-MM").alias("year_month"),
                         F.lit(None).cast("decimal(38,18)").alias("surcharge"), spend.alias("spend"),
                         spend.isNull().cast("long").alias("unpriced"))
    paid = accepted.where(F.col("status") == DELIVERED).select(
        "carrier_id", F.date_format("pickup_ts", "yyyy-MM").alias("year_month"),
        (money("linehaul_cost_eur") * rate("fuel_surcharge_pct")).alias("surcharge"),
        F.lit(None).cast("decimal(38,8)").alias("spend"), F.lit(0).cast("long").alias("unpriced"))
    sums = bought.unionByName(paid).where("year_month is not null").groupBy("carrier_id", "year_month").agg(
        F.coalesce(F.sum("surcharge").cast("double"), F.lit(0.0)).alias("surcharge_eur"),
        F.coalesce(F.sum("spend").cast("double"), F.lit(0.0)).alias("fuel_spend_eur"),
        F.sum("unpriced").alias("unpriced_purchases"))
    return sums.withColumn("coverage", ratio(F.col("surcharge_eur"), F.col("fuel_spend_eur")))


def scorecard_restatement(shipments: DataFrame, carriers: DataFrame, lanes: DataFrame, as_of: datetime) -> DataFrame:
    """Each month's carrier scorecard as it stood at the month's end beside the one of today.

    ``shipments`` holds every typed landed row. The best row per shipment and landing month decides
    what was known from that month until the next one in which the shipment landed again. A version
    counts for the frozen scorecard of its pickup month if it was the known one at that month's end,
    so no month is worked out on its own.
    """
    landed = F.trunc("landing_date", "month")
    versions = dedupe_by_key(shipments.withColumn("_landed", landed), ["shipment_id", "_landed"])
    following = F.lead("_landed").over(Window.partitionBy("shipment_id").orderBy(F.col("_landed").asc_nulls_first()))
    versions = versions.withColumn("_next", following).where("pickup_ts is not null")
    month = F.trunc(F.to_date("pickup_ts"), "month")
    frozen = versions.where((F.col("_landed") <= month) & (F.col("_next").isNull() | (F.col("_next") > month)))

    def card(rows: DataFrame, side: str, other: str) -> DataFrame:
        fact = fact_with_lanes(accepted_rows(tag_quarantine(rows.drop("_landed", "_next"), carriers, as_of)), lanes)
        out = _scorecard(fact, F.date_format("pickup_ts", "yyyy-MM"), carriers, as_of)
        values = ["shipments", "margin_eur", "otd_pct"]
        return out.select("year_month", "carrier_id", "carrier_name", *[F.col(c).alias(f"{c}_{side}") for c in values],
                          *[F.lit(None).cast(out.schema[c].dataType).alias(f"{c}_{other}") for c in values])

    both = card(frozen, "frozen", "current").unionByName(card(versions.where("_next is null"), "current", "frozen"))

    def side_value(name: str, default: int | None = None) -> Column:
        value = F.max(name)
        kind = both.schema[name].dataType
        return (value if default is None else F.coalesce(value, F.lit(default)).cast(kind)).alias(name)

    rows = both.groupBy("year_month", "carrier_id", "carrier_name").agg(
        side_value("shipments_frozen", 0), side_value("shipments_current", 0),
        side_value("margin_eur_frozen", 0), side_value("margin_eur_current", 0),
        side_value("otd_pct_frozen"), side_value("otd_pct_current"))
    change = (F.col("margin_eur_current") - F.col("margin_eur_frozen")).try_cast(MONEY).alias("margin_change_eur")
    return rows.select("year_month", "carrier_id", "carrier_name", "shipments_frozen", "shipments_current", "margin_eur_frozen",
                       "margin_eur_current", change, "otd_pct_frozen", "otd_pct_current")
