"""Data-quality checks on silver shipments and the gate that stops a bad load.

Each check yields ``(check_name, observed, passed)``. The scope is the accepted rows whose UTC
pickup date is the load date, or all accepted rows in full mode. The gate evaluates every check
before deciding, computes the row-level checks in one fused aggregate per load day, and can run
over a whole range of load days in the same plan (for the pass history).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulstar.functions.time import day_bounds, on_day

DAILY_VOLUME = "daily_volume_in_band"
TOTAL_VOLUME = "total_volume_in_band"
NULL_KEYS = "no_null_keys"
UNIQUE_KEY = "shipment_id_unique"
POSITIVE = "no_nonpositive_measures"
TIME_ORDER = "delivery_after_pickup"
FOREIGN_KEY = "carrier_fk_integrity"
QUARANTINE_RATE = "quarantine_rate_below_1pct"


@dataclass(frozen=True)
class GateLimits:
    """Limits of the checks; the defaults are the production bands. With ``rows_per_fault`` the checks
    on single rows allow one fault in that many rows of the load instead of none."""

    daily_lo: int = 500
    daily_hi: int = 10_000
    total_lo: int = 800_000
    total_hi: int = 1_200_000
    orphan_tolerance: int = 0
    quarantine_rate: float = 0.01
    rows_per_fault: int | None = None


class GateFailed(RuntimeError):
    """Raised after reporting when any check of a load fails."""

    def __init__(self, failed: list[str]):
        super().__init__(f"data-quality gate failed: {', '.join(failed)}")
        self.failed = failed


def scope(accepted: DataFrame, load_date: date | None, full: bool) -> DataFrame:
    """Accepted rows of the load day by UTC pickup date, or all of them in full mode."""
    if full or load_date is None:
        return accepted
    return accepted.filter(on_day("pickup_ts", load_date))


def _one(df: DataFrame, name: str, observed: Column, passed) -> DataFrame:
    agg = df.agg(observed.cast(T.LongType()).alias("observed"))
    return agg.select(F.lit(name).alias("check_name"), "observed", passed(F.col("observed")).alias("passed"))


def dq_daily_volume(accepted: DataFrame, load_date: date, lo: int = 500, hi: int = 10_000) -> DataFrame:
    return _one(scope(accepted, load_date, False), DAILY_VOLUME, F.count(F.lit(1)), lambda n: n.between(lo, hi))


def dq_total_volume(accepted: DataFrame, lo: int = 800_000, hi: int = 1_200_000) -> DataFrame:
    return _one(accepted, TOTAL_VOLUME, F.count(F.lit(1)), lambda n: n.between(lo, hi))


def _null_keys() -> Column:
    return F.count_if(F.col("shipment_id").isNull() | F.col("carrier_id").isNull())


def _nonpositive() -> Column:
    return F.count_if((F.col("weight_kg") <= 0) | (F.col("linehaul_cost_eur") <= 0))


def _time_order() -> Column:
    return F.count_if(F.col("delivery_ts") <= F.col("pickup_ts"))


def dq_null_keys(accepted: DataFrame, load_date: date | None = None, full: bool = False) -> DataFrame:
    return _one(scope(accepted, load_date, full), NULL_KEYS, _null_keys(), lambda o: o == 0)


def dq_positive_measures(accepted: DataFrame, load_date: date | None = None, full: bool = False) -> DataFrame:
    return _one(scope(accepted, load_date, full), POSITIVE, _nonpositive(), lambda o: o == 0)


def dq_time_order(accepted: DataFrame, load_date: date | None = None, full: bool = False) -> DataFrame:
    return _one(scope(accepted, load_date, full), TIME_ORDER, _time_order(), lambda o: o == 0)


def dq_unique_key(accepted: DataFrame, load_date: date | None = None, full: bool = False) -> DataFrame:
    """Number of shipment ids on more than one scope row (a key on three rows counts once)."""
    per_key = scope(accepted, load_date, full).filter(F.col("shipment_id").isNotNull()).groupBy("shipment_id").count()
    return _one(per_key, UNIQUE_KEY, F.count_if(F.col("count") > 1), lambda o: o == 0)


def _with_listed_flag(rows: DataFrame, carriers: DataFrame) -> DataFrame:
    known = carriers.select(F.col("carrier_id").alias("_listed")).filter(F.col("_listed").isNotNull()).distinct()
    return rows.join(known, rows["carrier_id"] == known["_listed"], "left")


def _orphans() -> Column:
    return F.count_if(F.col("_listed").isNull())


def dq_foreign_key(accepted: DataFrame, carriers: DataFrame, load_date: date | None = None, full: bool = False,
                   tolerance: int = 0) -> DataFrame:
    """Scope rows whose carrier id is not a listed carrier (a null id is an orphan)."""
    rows = _with_listed_flag(scope(accepted, load_date, full), carriers)
    return _one(rows, FOREIGN_KEY, _orphans(), lambda o: o <= tolerance)


def _rate_passes(q: Column, n: Column, rate: float) -> Column:
    return q.cast(T.DecimalType(30, 6)) <= F.lit(Decimal(str(rate))) * F.greatest(n, F.lit(1)).cast(T.DecimalType(24, 0))


def dq_quarantine_rate(accepted: DataFrame, quarantine: DataFrame, load_date: date | None = None, full: bool = False,
                       rate: float = 0.01) -> DataFrame:
    """Rows quarantined in scope against the accepted rows in scope: q <= rate * max(n, 1)."""
    q = scope(quarantine, load_date, full).select(F.lit(1).alias("_q"), F.lit(0).alias("_n"))
    n = scope(accepted, load_date, full).select(F.lit(0).alias("_q"), F.lit(1).alias("_n"))
    agg = q.unionByName(n).agg(F.sum("_q").alias("q"), F.sum("_n").alias("n"))
    return agg.select(
        F.lit(QUARANTINE_RATE).alias("check_name"),
        F.coalesce(F.col("q"), F.lit(0)).cast(T.LongType()).alias("observed"),
        _rate_passes(F.coalesce(F.col("q"), F.lit(0)), F.coalesce(F.col("n"), F.lit(0)), rate).alias("passed"),
    )


def gate_checks(
    accepted: DataFrame,
    quarantine: DataFrame,
    carriers: DataFrame,
    load_dates: DataFrame | None,
    limits: GateLimits = GateLimits(),
) -> DataFrame:
    """Seven check rows per load day (daily mode) or one set for the whole table (full mode,
    ``load_dates`` None). Columns: load_date, check_name, observed, passed.

    Row-level checks are one aggregate over the scope joined to the carrier key set; duplicate
    keys and quarantined rows are two more aggregates, all keyed by load day and joined on it.
    """
    full = load_dates is None
    day = F.lit(None).cast(T.DateType()) if full else F.to_date("pickup_ts")
    key = F.lit(0) if full else day

    def keyed(df: DataFrame) -> DataFrame:
        out = df.withColumn("_key", key)
        if not full:
            out = out.join(load_dates.select(F.col("load_date").alias("_key")), "_key", "left_semi")
        return out

    rows = _with_listed_flag(keyed(accepted), carriers)
    main = rows.groupBy("_key").agg(
        F.count(F.lit(1)).alias("n"),
        _null_keys().alias("null_keys"),
        _nonpositive().alias("nonpositive"),
        _time_order().alias("time_order"),
        _orphans().alias("orphans"),
    )
    dups = (
        keyed(accepted).filter(F.col("shipment_id").isNotNull())
        .groupBy("_key", "shipment_id").count()
        .groupBy("_key").agg(F.count_if(F.col("count") > 1).alias("dup_keys"))
    )
    rejected = keyed(quarantine).groupBy("_key").agg(F.count(F.lit(1)).alias("q"))
    if full:
        base = accepted.sparkSession.range(1).select(F.lit(0).alias("_key"), F.lit(None).cast(T.DateType()).alias("load_date"))
    else:
        base = load_dates.select(F.col("load_date").alias("_key"), F.col("load_date"))
    wide = base.join(main, "_key", "left").join(dups, "_key", "left").join(rejected, "_key", "left")
    wide = wide.select("load_date", *[F.coalesce(F.col(c), F.lit(0)).cast(T.LongType()).alias(c)
                                       for c in ["n", "null_keys", "nonpositive", "time_order", "orphans", "dup_keys", "q"]])
    n = F.col("n")
    volume = (
        F.struct(F.lit(TOTAL_VOLUME).alias("check_name"), n.alias("observed"), n.between(limits.total_lo, limits.total_hi).alias("passed"))
        if full else
        F.struct(F.lit(DAILY_VOLUME).alias("check_name"), n.alias("observed"), n.between(limits.daily_lo, limits.daily_hi).alias("passed"))
    )

    def check(name: str, col: str, passed: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), F.col(col).alias("observed"), passed.alias("passed"))

    def few(name: str, col: str, tolerance: int = 0) -> Column:
        allowed = F.col(col) <= tolerance if limits.rows_per_fault is None else F.col(col) * limits.rows_per_fault <= n
        return check(name, col, allowed)

    checks = F.array(
        volume,
        few(NULL_KEYS, "null_keys"),
        few(UNIQUE_KEY, "dup_keys"),
        few(POSITIVE, "nonpositive"),
        few(TIME_ORDER, "time_order"),
        few(FOREIGN_KEY, "orphans", limits.orphan_tolerance),
        check(QUARANTINE_RATE, "q", _rate_passes(F.col("q"), n, limits.quarantine_rate)),
    )
    return wide.select("load_date", F.explode(checks).alias("_c")).select(
        "load_date", "_c.check_name", "_c.observed", "_c.passed"
    )


def quality_gate(
    accepted: DataFrame,
    quarantine: DataFrame,
    carriers: DataFrame,
    load_date: date | None,
    full: bool = False,
    limits: GateLimits = GateLimits(),
) -> DataFrame:
    """All seven applicable checks of one load with ``gate_passed`` on every row."""
    days = None if full else load_days(accepted.sparkSession, load_date, load_date)
    # The range on the pickup reaches the scan of a stored table.
    rows = gate_checks(scope(accepted, load_date, full), scope(quarantine, load_date, full), carriers, days, limits)
    # Seven rows: the window over them decides the gate without another pass over the data.
    return rows.withColumn("gate_passed", F.bool_and("passed").over(Window.partitionBy()))


def load_days(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Every date from start to end inclusive as ``load_date``."""
    n = (end - start).days + 1
    return spark.range(0, max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast(T.IntegerType())).alias("load_date"))


def dq_history(accepted: DataFrame, quarantine: DataFrame, carriers: DataFrame, start: date, end: date,
               limits: GateLimits = GateLimits()) -> DataFrame:
    """Daily-mode gate rows for every load date in the range, with the days each check passed."""
    within = (F.col("pickup_ts") >= day_bounds(start)[0]) & (F.col("pickup_ts") < day_bounds(end)[1])
    rows = gate_checks(accepted.where(within), quarantine.where(within), carriers,
                       load_days(accepted.sparkSession, start, end), limits)
    return rows.withColumn(
        "days_passed", F.count_if(F.col("passed")).over(Window.partitionBy("check_name")).cast(T.LongType())
    )


def enforce(gate_rows: list) -> None:
    """Raise ``GateFailed`` naming every failed check, after the rows have been reported."""
    failed = [r["check_name"] for r in gate_rows if not r["passed"]]
    if failed:
        raise GateFailed(failed)
