"""Places of amounts among all rows of a table of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstar.functions.money import money

BAND_CENTS = 100_000


def amount_places(rows: DataFrame, amount: str, band: int = BAND_CENTS) -> DataFrame:
    """``(amount, place, total)`` for every different amount: its place from the smallest on, with gaps after ties.

    A window over all rows would sort them in one task. Here equal amounts (whole cents) are counted first, then
    placed within their band of amounts, on top of all that lies in lower bands. A band holds at most ``band``
    different amounts, however many rows there are. Null amounts have no place.
    """
    cents = (money(amount) * 100).cast("long")
    counted = rows.where(cents.isNotNull()).groupBy(F.col(amount).alias("amount")).agg(F.count("*").alias("n"))
    counted = counted.withColumn("band", F.floor((money("amount") * 100).cast("long") / band))
    lower = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = counted.groupBy("band").agg(F.sum("n").alias("in_band")).select(
        "band", F.coalesce(F.sum("in_band").over(lower), F.lit(0)).alias("below"),
        F.sum("in_band").over(Window.partitionBy()).alias("total"))
    smaller = Window.partitionBy("band").orderBy("amount").rowsBetween(Window.unboundedPreceding, -1)
    within = counted.withColumn("smaller", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
    return within.join(bands, "band").select("amount", (F.col("below") + F.col("smaller") + 1).alias("place"), "total")


def percentile(place: Column, total: Column) -> Column:
    """The hundredth of all rows a place lies in, from 1 to 100."""
    return (F.floor((place - 1) * 100 / total) + 1).cast("int")


def margin_places(fact: DataFrame) -> DataFrame:
    """Every delivered leg with the place of its margin in the whole network, the greatest loss first."""
    places = amount_places(fact, "margin_eur")
    return fact.join(places, fact["margin_eur"] == places["amount"], "left").select(
        "shipment_id", "lane_id", "carrier_id", "margin_eur", F.col("place").alias("margin_place"),
        percentile(F.col("place"), F.col("total")).alias("percentile"))
