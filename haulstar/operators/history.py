"""Every landed version of a shipment with the days on which it was current."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstar.operators.refine import dedupe_by_key
from haulstar.schemas import SHIPMENT_FILE_COLUMNS

DETAILS = SHIPMENT_FILE_COLUMNS[1:]


def shipment_history(shipments: DataFrame) -> DataFrame:
    """One row per shipment and landing day, current from ``valid_from`` until the day before ``valid_to``.

    ``changed`` names the details that differ from the version before. Rows without a landing day are left out.
    A shipment has at most one version per landing day once repeats are gone, so its window stays short however
    often it was landed.
    """
    versions = dedupe_by_key(shipments.where(F.col("landing_date").isNotNull()), ["shipment_id", "landing_date"])
    in_order = Window.partitionBy("shipment_id").orderBy("landing_date")
    placed = versions.select(
        "*", F.lead("landing_date").over(in_order).alias("valid_to"), F.row_number().over(in_order).alias("version"),
        F.lag(F.struct(*DETAILS)).over(in_order).alias("before"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in DETAILS]
    changed = F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return placed.select("shipment_id", F.col("landing_date").alias("valid_from"), "valid_to", "version", changed.alias("changed"), *DETAILS)


def shipments_on(history: DataFrame, day: date) -> DataFrame:
    """The shipments as they were known at the end of a day."""
    current = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return history.where(current).select("shipment_id", *DETAILS)
