"""How likely a delivery is to arrive late, learnt from past deliveries.

The model knows only what is known at pickup: the carrier and the service. Past legs are counted per
carrier, service and outcome first, so the regression is fitted on a table bounded by the carrier
file, whatever the number of shipments.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.functions.time import instant
from haulstar.operators.star import DELIVERED

KNOWN_AT_PICKUP = ["carrier_id", "service_type"]


def late_delivery_risk(accepted: DataFrame, since: datetime, regularisation: float = 0.001) -> DataFrame:
    """``late_probability`` of every delivered leg picked up at ``since`` or later, learnt from the
    earlier ones. Null and unseen carriers and services count as a group of their own; without
    earlier legs of known outcome every probability is one half."""
    legs = accepted.where((F.col("status") == DELIVERED) & F.col("pickup_ts").isNotNull()).withColumn(
        "late", ~F.col("on_time_flag"))
    scored = legs.where(F.col("pickup_ts") >= instant(since)).select("shipment_id", "pickup_ts", "late", *KNOWN_AT_PICKUP)
    past = legs.where((F.col("pickup_ts") < instant(since)) & F.col("late").isNotNull()).groupBy(
        *KNOWN_AT_PICKUP, F.col("late").cast("double").alias("label")).agg(F.count("*").cast("double").alias("legs"))
    past = past.persist()  # fitting reads the counts many times, the shipments behind them only once
    if past.isEmpty():
        past.unpersist()
        return scored.select("shipment_id", "pickup_ts", "late", F.lit(0.5).alias("late_probability"))
    codes = [f"{c}_code" for c in KNOWN_AT_PICKUP]
    flags = [f"{c}_flags" for c in KNOWN_AT_PICKUP]
    steps = [StringIndexer(inputCols=KNOWN_AT_PICKUP, outputCols=codes, handleInvalid="keep"),
             OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False),
             VectorAssembler(inputCols=flags, outputCol="features"),
             LogisticRegression(weightCol="legs", regParam=regularisation)]
    judged = Pipeline(stages=steps).fit(past).transform(scored)
    past.unpersist()
    return judged.select("shipment_id", "pickup_ts", "late", vector_to_array("probability")[1].alias("late_probability"))
