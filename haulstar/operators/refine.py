"""Choosing one row per shipment and splitting it into accepted and quarantined rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.functions.time import instant
from haulstar.schemas import SHIPMENTS

REASON_INVALID_WEIGHT = "invalid_weight"
REASON_UNKNOWN_CARRIER = "unknown_carrier"

# Columns compared, in schema order, once landing date and pickup have tied.
_TIE_BREAK = [c for c in SHIPMENTS.fieldNames() if c not in ("shipment_id", "landing_date", "pickup_ts")]


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def survivor_order_key() -> Column:
    """Ascending order key of the row to keep: latest landing date, then latest pickup (a null
    pickup lowest), then smallest remaining columns in schema order with nulls last."""
    parts: list[Column] = [
        F.col("landing_date").isNull(),
        F.negative(F.unix_date("landing_date")),
        F.col("pickup_ts").isNull(),
        F.negative(F.unix_micros("pickup_ts")),
    ]
    for c in _TIE_BREAK:
        parts.extend(_nulls_last(c))
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def dedupe_by_key(shipments: DataFrame, key: str | list[str] = "shipment_id") -> DataFrame:
    """One typed row per key, taken whole from a single input row, before any validation.

    Written as ``min_by`` over an aggregate: each partition keeps its best candidate per key
    before the shuffle, so a key repeated on a third of all rows still leaves one row per
    partition, and the final merge per key is small.
    """
    cols = shipments.columns
    best = (
        shipments.groupBy(*([key] if isinstance(key, str) else key))
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), survivor_order_key()).alias("_row"))
    )
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def tag_quarantine(deduped: DataFrame, carriers: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``quarantine_reason`` (null when accepted) and ``quarantined_at``.

    The carrier rule compares with the distinct non-null carrier ids by exact text; it is a left
    join to that small key set, so the membership list never passes through the driver. A null
    weight or a null carrier never triggers its rule.
    """
    known = (
        carriers.select(F.col("carrier_id").alias("_known_carrier"))
        .filter(F.col("_known_carrier").isNotNull())
        .distinct()
    )
    tagged = deduped.join(known, deduped["carrier_id"] == known["_known_carrier"], "left")
    reason = (
        F.when(F.col("weight_kg").isNotNull() & (F.col("weight_kg") <= 0), F.lit(REASON_INVALID_WEIGHT))
        .when(F.col("carrier_id").isNotNull() & F.col("_known_carrier").isNull(), F.lit(REASON_UNKNOWN_CARRIER))
    )
    return tagged.select(
        *[deduped[c] for c in deduped.columns],
        reason.alias("quarantine_reason"),
        instant(as_of).alias("quarantined_at"),
    )


def quarantine_rows(tagged: DataFrame) -> DataFrame:
    """Rejected rows with their reason and quarantine time."""
    return tagged.filter(F.col("quarantine_reason").isNotNull())


def accepted_rows(tagged: DataFrame) -> DataFrame:
    """Rows that pass both rules, in silver shape."""
    return tagged.filter(F.col("quarantine_reason").isNull()).select(*SHIPMENTS.fieldNames())


def load_reconciliation(landed: DataFrame, tagged: DataFrame, lanes: DataFrame) -> DataFrame:
    """Landed shipment rows per landing date and what became of them.

    ``landed`` holds the typed rows with ``copies``, how often each was landed letter by letter;
    ``tagged`` the one row per shipment with its quarantine reason. No row is matched with another:
    every row first counts as superseded and its further copies as repeats, then every surviving row
    is moved from superseded to its own outcome, and the counts are added up.
    """
    known = lanes.select(F.col("lane_id").alias("_known_lane")).where("_known_lane is not null").distinct()
    outcome = (F.when(F.col("quarantine_reason").isNotNull(), F.col("quarantine_reason"))
               .when(~F.col("status").eqNullSafe(F.lit("Delivered")), "not_delivered")
               .when(F.col("_known_lane").isNull(), "unknown_lane").otherwise("in_gold"))
    survivors = (tagged.join(known, tagged["lane_id"] == known["_known_lane"], "left")
                 .groupBy("landing_date", outcome.alias("outcome")).agg(F.count("*").alias("n")))
    days = landed.groupBy("landing_date").agg(F.count("*").alias("rows"), F.sum("copies").alias("copies"))

    def moves(*pairs):
        return F.inline(F.array(*[F.struct(F.lit(name).alias("outcome") if isinstance(name, str) else name.alias("outcome"),
                                           n.cast("long").alias("landed_rows")) for name, n in pairs]))

    first = days.select("landing_date", moves(("superseded", F.col("rows")), ("repeat", F.col("copies") - F.col("rows"))))
    then = survivors.select("landing_date", moves(("superseded", -F.col("n")), (F.col("outcome"), F.col("n"))))
    return first.unionByName(then).groupBy("landing_date", "outcome").agg(
        F.sum("landed_rows").alias("landed_rows")).where("landed_rows > 0")
