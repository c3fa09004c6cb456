"""Batch loading: landing files to bronze, silver, the quality gate, gold and the scorecard.

All tables of one installation live below a lake root folder (``Lake``). Jobs are plain
functions: a scheduler calls ``config_driven_load`` nightly with the load date, or a single job
for a backfill or rerun. Loads are idempotent: silver is merged by key, quarantine rows and gate
results are replaced per load date, the high-water mark never moves backwards, and gold and the
scorecard are rebuilt only after the gate passes.
"""

from __future__ import annotations

import traceback
import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulstar import schemas
from haulstar.session import ensure_utc
from haulstar.functions.time import instant, on_day
from haulstar.operators import marts, quality, star
from haulstar.operators.conform import (
    conform_carriers,
    conform_fuel,
    conform_lanes,
    conform_shipments,
    high_water_filter,
    load_date_slice,
    read_mark,
)
from haulstar.operators.refine import accepted_rows, dedupe_by_key, quarantine_rows, tag_quarantine
from haulstar.sources import fs, landing, tables

PIPELINE_NAME = "nightly_freight_load"
SUCCEEDED, FAILED, DQ_FAILED = "Succeeded", "Failed", "DQFailed"

# How the control table writes high-water marks.
MARK_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


@dataclass(frozen=True)
class Lake:
    """Folder layout of one installation below ``root``."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def landing(self, source_folder: str) -> str:
        return self.path(source_folder)

    def bronze(self, name: str) -> str:
        return self.path("bronze", name)

    def silver(self, name: str) -> str:
        return self.path("silver", name)

    def gold(self, name: str) -> str:
        return self.path("gold", name)

    @property
    def quarantine(self) -> str:
        return self.path("silver", "shipments_quarantine")

    @property
    def scorecard(self) -> str:
        return self.path("mart", "carrier_scorecard_monthly")

    @property
    def control(self) -> str:
        return self.path("etl", "ingestion_control")

    @property
    def run_log(self) -> str:
        return self.path("etl", "pipeline_run_log")

    @property
    def dq_results(self) -> str:
        return self.path("etl", "dq_results")


def default_as_of(load_date: date) -> datetime:
    """Run time of a nightly load: 02:00 UTC the day after the load date."""
    return datetime(load_date.year, load_date.month, load_date.day, 2, 0, 0) + timedelta(days=1)


# Dimensions and fuel -------------------------------------------------------------------------

DIMENSIONS = {
    "carriers": (schemas.LANDING_CARRIERS, conform_carriers, schemas.CARRIERS, "dim_carriers"),
    "lanes": (schemas.LANDING_LANES, conform_lanes, schemas.LANES, "dim_lanes"),
    "fuel_purchases": (schemas.LANDING_FUEL, conform_fuel, schemas.FUEL, None),
}


def refresh_full_source(spark: SparkSession, lake: Lake, table_name: str, source_folder: str,
                        source_format: str = "csv", bronze_mode: str = "replace", publish: bool = True) -> int:
    """Full load of a master or fuel source: read all its files, replace bronze (or append, the
    legacy behaviour), conform, replace silver and, with ``publish``, copy dimensions to gold
    unchanged. Returns the number of landed rows read."""
    landed_schema, conform, silver_schema, gold_name = DIMENSIONS[table_name]
    observed = Observation(f"landed_{table_name}")
    raw = landing.landing_scan_format(spark, lake.landing(source_folder), source_format, landed_schema)
    raw = raw.observe(observed, F.count(F.lit(1)).alias("rows"))
    if bronze_mode == "append":
        tables.append_table(raw, lake.bronze(table_name))
        bronze = tables.read_appended(spark, lake.bronze(table_name), landed_schema)
    else:
        tables.replace_table(raw, lake.bronze(table_name))
        bronze = tables.read_table(spark, lake.bronze(table_name), landed_schema)
    rows = int(observed.get.get("rows", 0))
    tables.replace_table(conform(bronze), lake.silver(table_name))
    if publish and gold_name:
        silver = tables.read_table(spark, lake.silver(table_name), silver_schema)
        tables.replace_table(silver, lake.gold(gold_name))
    return rows


def dimension_refresh(spark: SparkSession, lake: Lake, carriers_folder: str = "landing/dim_carriers",
                      lanes_folder: str = "landing/dim_lanes") -> DataFrame:
    """Full load of the carrier and lane masters; returns the gold carrier dimension."""
    refresh_full_source(spark, lake, "carriers", carriers_folder)
    refresh_full_source(spark, lake, "lanes", lanes_folder)
    return tables.read_table(spark, lake.gold("dim_carriers"), schemas.CARRIERS)


def fuel_refresh(spark: SparkSession, lake: Lake, folder: str = "landing/fuel_purchases") -> DataFrame:
    """Full load of fuel purchases; returns the silver fuel table."""
    refresh_full_source(spark, lake, "fuel_purchases", folder)
    return tables.read_table(spark, lake.silver("fuel_purchases"), schemas.FUEL)


# Shipments -----------------------------------------------------------------------------------

@dataclass
class ShipmentLoad:
    rows_landed: int
    accepted: int
    rejected: int


def silver_carriers(spark: SparkSession, lake: Lake) -> DataFrame:
    return tables.read_table(spark, lake.silver("carriers"), schemas.CARRIERS)


def load_shipments(spark: SparkSession, lake: Lake, load_date: date, full: bool = False,
                   as_of: datetime | None = None, source_folder: str = "landing/shipments") -> ShipmentLoad:
    """Load one landing day (or everything when ``full``) of shipments into silver.

    Daily: append the day's raw rows to bronze, keep the rows picked up that day, type them,
    keep one row per shipment, split by the quarantine rules, merge the accepted rows into silver
    by shipment id and replace this load date's quarantine rows. Full: replace bronze, silver and
    the quarantine table from all landing files.
    """
    ensure_utc(spark)
    folder, bronze = lake.landing(source_folder), lake.bronze("shipments")
    observed = Observation(f"landed_shipments_{uuid.uuid4().hex[:6]}")
    count = F.count(F.lit(1)).alias("rows")
    if full:
        tables.replace_table(landing.landing_scan_full(spark, folder).observe(observed, count), bronze)
        batch = tables.read_table(spark, bronze, schemas.BRONZE_SHIPMENTS)
    else:
        tables.append_table(landing.landing_scan_day(spark, folder, load_date).observe(observed, count), bronze)
        # Only the files just landed feed the batch: bronze may hold earlier reruns of this day.
        batch = landing.landing_scan_day(spark, folder, load_date)
    typed = load_date_slice(conform_shipments(batch), load_date, full)
    accepted, rejected = refine_batch(spark, lake, typed, as_of or default_as_of(load_date),
                                      None if full else on_day("pickup_ts", load_date))
    return ShipmentLoad(int(observed.get.get("rows", 0)), accepted, rejected)


def catch_up_shipments(spark: SparkSession, lake: Lake, load_date: date, as_of: datetime | None = None,
                       source_folder: str = "landing/shipments") -> ShipmentLoad:
    """Load everything picked up since the stored high-water mark from all folders up to the load
    date, after nights on which no load ran, and advance the mark.

    Bronze gets the folders that landed after the mark's day. Rows picked up on or before the mark
    stay out, also corrected ones. Running again from the same mark gives the same silver.
    """
    ensure_utc(spark)
    source = control_rows(spark, lake).where("table_name = 'shipments'").first()
    mark = read_mark(source["watermark_value"]) if source else None
    landed = landing.landing_scan_full(spark, lake.landing(source_folder)).where(F.col("landing_date") <= F.lit(load_date))
    observed = Observation(f"missed_shipments_{uuid.uuid4().hex[:6]}")
    missed = landed if mark is None else landed.where(F.col("landing_date") > F.lit(mark.date()))
    tables.append_table(missed.observe(observed, F.count(F.lit(1)).alias("rows")), lake.bronze("shipments"))
    since = F.col("pickup_ts").isNotNull() if mark is None else F.col("pickup_ts") > instant(mark)
    accepted, rejected = refine_batch(spark, lake, high_water_filter(conform_shipments(landed), "pickup_ts", mark),
                                      as_of or default_as_of(load_date), since)
    advance_high_water_mark(spark, lake, "shipments", load_date)
    return ShipmentLoad(int(observed.get.get("rows", 0)), accepted, rejected)


def refine_batch(spark: SparkSession, lake: Lake, typed: DataFrame, as_of: datetime, scope: Column | None) -> tuple[int, int]:
    """Keep one row per shipment of a typed batch and split it by the quarantine rules.

    With a ``scope`` accepted rows are merged into silver and rejected rows replace the quarantine
    rows in that scope, so a rerun never duplicates them; without one both tables are replaced. The
    split batch is persisted once and feeds both writes. Returns how many rows went each way.
    """
    tagged = tag_quarantine(dedupe_by_key(typed), silver_carriers(spark, lake), as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted, rejected = accepted_rows(tagged), quarantine_rows(tagged)
        if scope is None:
            tables.write_partitions(spark, accepted, lake.silver("shipments"), pickup_month())
            tables.write_partitions(spark, rejected, lake.quarantine, pickup_month())
        else:
            merge_silver(spark, lake, accepted)
            replace_quarantine(spark, lake, rejected, scope)
        counts = tagged.agg(F.count_if(F.col("quarantine_reason").isNull()).alias("a"),
                            F.count_if(F.col("quarantine_reason").isNotNull()).alias("r")).first()
    finally:
        tagged.unpersist()
    return int(counts["a"]), int(counts["r"])


def replace_quarantine(spark: SparkSession, lake: Lake, rejected: DataFrame, scope: Column) -> None:
    """Replace the quarantine rows in the scope, rewriting only the months that hold such rows."""
    stored = quarantine_table(spark, lake)
    touched = stored.where(scope).unionByName(rejected).select(pickup_month()).distinct()
    months = sorted(r[0] for r in touched.collect())
    if months:
        kept = quarantine_table(spark, lake, months).where(~F.coalesce(scope, F.lit(False)))
        tables.write_partitions(spark, kept.unionByName(rejected), lake.quarantine, pickup_month(), months)


def pickup_month() -> Column:
    """Partition of a shipment: its UTC pickup month, or a partition for null pickups."""
    return F.coalesce(F.date_format(F.col("pickup_ts"), "yyyy-MM"), F.lit(tables.NULL_PARTITION))


def merge_silver(spark: SparkSession, lake: Lake, accepted: DataFrame) -> list[str]:
    """Merge accepted rows into silver by shipment id, rewriting only the pickup months the batch
    touches (including the month a corrected row moves away from)."""
    return tables.merge_partitioned(spark, lake.silver("shipments"), accepted, ["shipment_id"], schemas.SHIPMENTS, pickup_month())


def bronze_shipments(spark: SparkSession, lake: Lake) -> DataFrame:
    """Raw shipment rows with every column that any of their files had."""
    table = lake.bronze("shipments")
    return spark.read.option("mergeSchema", "true").parquet(tables.current_version(spark, table) or table)


def silver_shipments(spark: SparkSession, lake: Lake, months: list[str] | None = None) -> DataFrame:
    return tables.read_partition_versions(spark, lake.silver("shipments"), schemas.SHIPMENTS, months)


def quarantine_table(spark: SparkSession, lake: Lake, months: list[str] | None = None) -> DataFrame:
    return tables.read_partition_versions(spark, lake.quarantine, schemas.QUARANTINE, months)


# Sources that only the control table describes -----------------------------------------------

def load_raw_source(spark: SparkSession, lake: Lake, source: Row, load_date: date, full: bool = False) -> int:
    """Bring a source without a conform step to bronze, as its control row says; its columns come
    from the files.

    An incremental source reads the load date's folder and replaces that day in bronze, so a rerun
    holds every row once; a full one reads every file below its folder and replaces the table.
    Returns the number of landed rows; a day without a folder has none.
    """
    folder = lake.landing(source["source_folder"])
    daily = source["load_type"] == "incremental" and not full
    paths = [p for p in landing.day_folders(folder, load_date) if fs.exists(spark, p)] if daily else [folder]
    if not paths:
        return 0
    observed = Observation(f"landed_{uuid.uuid4().hex[:6]}")
    rows = landing.landing_scan_format(spark, paths, source["source_format"]).observe(observed, F.count(F.lit(1)).alias("rows"))
    part = load_date.isoformat() if daily else "all"
    tables.write_partitions(spark, rows, lake.bronze(source["table_name"]), F.lit(part), [part] if daily else None)
    return int(observed.get.get("rows", 0))


def raw_source(spark: SparkSession, lake: Lake, table_name: str) -> DataFrame:
    """Bronze rows of a source loaded by ``load_raw_source``."""
    return tables.read_partition_versions(spark, lake.bronze(table_name))


# Gate and high-water mark --------------------------------------------------------------------

def run_gate(spark: SparkSession, lake: Lake, load_date: date, full: bool = False,
             limits: quality.GateLimits = quality.GateLimits()) -> list:
    """Evaluate all checks of a load on silver, store them with the load date and return them.

    A daily gate reads only the month of the load date. Seven small rows reach the driver, which
    decides the gate; ``quality.enforce`` raises after the rows are stored.
    """
    months = None if full else [f"{load_date:%Y-%m}"]
    accepted, rejected = silver_shipments(ensure_utc(spark), lake, months), quarantine_table(spark, lake, months)
    gate = quality.quality_gate(accepted, rejected, silver_carriers(spark, lake), None if full else load_date, full, limits)
    rows = gate.collect()
    stored = spark.createDataFrame(rows, schemas.GATE_RESULT) if rows else spark.createDataFrame([], schemas.GATE_RESULT)
    current = tables.read_table(spark, lake.dq_results, schemas.GATE_RESULT)
    key = None if full else load_date
    kept = current.filter(~F.col("load_date").eqNullSafe(F.lit(key).cast(T.DateType())))
    tables.replace_table(kept.unionByName(stored), lake.dq_results)
    return rows


def seed_control(spark: SparkSession, lake: Lake, control: DataFrame) -> None:
    """Install the source list of an installation (first run only)."""
    if tables.current_version(spark, lake.control) is None:
        tables.replace_table(control.select(*schemas.CONTROL.fieldNames()), lake.control)


def control_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    return tables.read_table(spark, lake.control, schemas.CONTROL)


def advanced_control(control: DataFrame, table_name: str, newest: str | None) -> DataFrame:
    """Control rows with the source's mark moved to ``newest`` when that is later than the stored
    mark; an empty batch (None) or an earlier batch leaves it unchanged."""
    if newest is None:
        return control
    old = F.to_timestamp(F.col("watermark_value"), MARK_FORMAT)
    move = (F.col("table_name") == F.lit(table_name)) & (F.col("load_type") == F.lit("incremental")) & (
        old.isNull() | (F.to_timestamp(F.lit(newest), MARK_FORMAT) > old)
    )
    return control.withColumn("watermark_value", F.when(move, F.lit(newest)).otherwise(F.col("watermark_value")))


def newest_pickup(accepted: DataFrame, load_date: date) -> str | None:
    """Greatest pickup of the accepted rows picked up on the load date, as a high-water mark. Spark
    formats it, so the time zone of the Python process does not matter."""
    newest = F.date_format(F.max("pickup_ts"), MARK_FORMAT)
    return accepted.filter(on_day("pickup_ts", load_date)).agg(newest).first()[0]


def advance_high_water_mark(spark: SparkSession, lake: Lake, table_name: str, load_date: date) -> DataFrame:
    """Commit the new mark of an incremental source after a passed gate; returns control rows."""
    control = control_rows(spark, lake)
    newest = newest_pickup(silver_shipments(spark, lake, [f"{load_date:%Y-%m}"]), load_date)
    tables.replace_table(advanced_control(control, table_name, newest), lake.control)
    return control_rows(spark, lake)


# Gold and the scorecard ----------------------------------------------------------------------

def build_gold(spark: SparkSession, lake: Lake, calendar_start: date = star.CALENDAR_START,
               calendar_end: date = star.CALENDAR_END, gate_passed: bool = True) -> DataFrame:
    """Bring the star schema up to date with silver and return the gold fact.

    ``gate_passed`` is the outcome of the gate that ran before: when it failed, no gold table changes or
    comes into being. The fact is stored per pickup month, clustered by date in few files. Every month
    records the silver version and the lanes it was built from: months that differ are rebuilt, whatever
    loads, refreshes or failed gates lie between. The date dimension and the carrier and lane dimensions
    are published after the fact.
    """
    if not gate_passed:
        return gold_fact(ensure_utc(spark), lake)
    lanes = tables.read_table(ensure_utc(spark), lake.silver("lanes"), schemas.LANES)
    table = lake.gold("fact_shipments")
    content = content_mark(lanes)
    silver = {month: f"{version} {content}" for month, version in tables.partition_versions(spark, lake.silver("shipments")).items()}
    built = tables.partition_sources(spark, table)
    stale = sorted(m for m in {*silver, *built} if silver.get(m) != built.get(m))
    if stale:
        fact = star.fact_shipments(silver_shipments(spark, lake, stale), lanes)
        tables.write_partitions(spark, fact, table, pickup_month(), stale, silver, ["date_key", "shipment_id"])
    tables.replace_table(star.dim_date(spark, calendar_start, calendar_end).coalesce(1), lake.gold("dim_date"))
    tables.replace_table(silver_carriers(spark, lake), lake.gold("dim_carriers"))
    tables.replace_table(lanes, lake.gold("dim_lanes"))
    return gold_fact(spark, lake)


def content_mark(rows: DataFrame) -> str:
    """A mark that tells two contents of a table apart, in whatever order and files the rows are."""
    count, total = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{count}:{total}"


def gold_fact(spark: SparkSession, lake: Lake, months: list[str] | None = None) -> DataFrame:
    return tables.read_partition_versions(spark, lake.gold("fact_shipments"), schemas.FACT, months)


def rebuild_scorecard_month(spark: SparkSession, lake: Lake, year_month: str, as_of: datetime) -> DataFrame:
    """Replace one month of the scorecard snapshot from gold; other months stay frozen."""
    carriers = tables.read_table(ensure_utc(spark), lake.gold("dim_carriers"), schemas.CARRIERS)
    card = marts.carrier_scorecard(gold_fact(spark, lake, [year_month]), carriers, year_month, as_of)
    tables.replace_partition(card.coalesce(1), lake.scorecard, "year_month", year_month)
    return scorecard_table(spark, lake)


def scorecard_table(spark: SparkSession, lake: Lake) -> DataFrame:
    return tables.read_partitioned(spark, lake.scorecard, schemas.SCORECARD)


# The nightly run -----------------------------------------------------------------------------

@dataclass
class RunResult:
    run_id: str
    log_rows: list = field(default_factory=list)
    gate_rows: list = field(default_factory=list)
    gate_passed: bool | None = None


def _now() -> datetime:
    return datetime.now(timezone.utc)


def config_driven_load(spark: SparkSession, lake: Lake, load_date: date, full: bool = False, table_filter: str = "*",
                       limits: quality.GateLimits = quality.GateLimits(), as_of: datetime | None = None,
                       bronze_mode: str = "replace") -> RunResult:
    """Load every active source matching the filter in priority order, gate the shipments load,
    then advance the mark, rebuild gold and the scorecard month only when the gate passed. A source
    without a conform step of its own goes to bronze as its control row says.
    One run-log row per loaded source is appended; a failing source does not stop the others."""
    ensure_utc(spark)
    as_of = as_of or default_as_of(load_date)
    run_id = uuid.uuid4().hex
    sources = (
        control_rows(spark, lake)
        .filter(F.col("is_active") & ((F.lit(table_filter) == F.lit("*")) | (F.col("table_name") == F.lit(table_filter))))
        .orderBy("priority", "table_name")
        .collect()
    )
    result = RunResult(run_id)
    shipments_row = None
    for src in sources:
        started = _now()
        status, error, rows = SUCCEEDED, None, 0
        try:
            if src["notebook_name"] == "silver_shipments" or src["table_name"] == "shipments":
                incremental = src["load_type"] == "incremental" and not full
                rows = load_shipments(spark, lake, load_date, not incremental, as_of, src["source_folder"]).rows_landed
            elif src["table_name"] not in DIMENSIONS:
                rows = load_raw_source(spark, lake, src, load_date, full)
            else:
                rows = refresh_full_source(spark, lake, src["table_name"], src["source_folder"], src["source_format"], bronze_mode,
                                           publish=False)
        except Exception as exc:  # a failed source is logged and the loop goes on
            status, error = FAILED, f"{type(exc).__name__}: {exc}"
            traceback.print_exc()
        entry = {
            "run_id": run_id, "pipeline_name": PIPELINE_NAME, "table_name": src["table_name"], "load_date": load_date,
            "rows_loaded": int(rows), "status": status, "started_utc": started, "ended_utc": _now(),
            "error_message": error,
        }
        result.log_rows.append(entry)
        if src["table_name"] == "shipments":
            shipments_row = entry
    if shipments_row is not None and shipments_row["status"] == SUCCEEDED:
        is_full = full or _source_is_full(sources, "shipments")
        try:
            result.gate_rows = run_gate(spark, lake, load_date, is_full, limits)
            result.gate_passed = all(r["passed"] for r in result.gate_rows)
            build_gold(spark, lake, gate_passed=result.gate_passed)
            if not result.gate_passed:
                # The failed checks are stored with the load date in the gate results table.
                shipments_row["status"] = DQ_FAILED
            else:
                rebuild_scorecard_month(spark, lake, f"{load_date:%Y-%m}", as_of)
                if not is_full:
                    advance_high_water_mark(spark, lake, "shipments", load_date)
        except Exception as exc:  # the run is logged whatever happens after the loads
            shipments_row["status"], shipments_row["error_message"] = FAILED, f"{type(exc).__name__}: {exc}"
            traceback.print_exc()
        shipments_row["ended_utc"] = _now()
    log = spark.createDataFrame([tuple(r[c] for c in schemas.RUN_LOG.fieldNames()) for r in result.log_rows], schemas.RUN_LOG)
    tables.append_table(log.coalesce(1), lake.run_log)
    return result


def _source_is_full(sources: list, table_name: str) -> bool:
    return any(s["table_name"] == table_name and s["load_type"] != "incremental" for s in sources)


def run_log(spark: SparkSession, lake: Lake) -> DataFrame:
    return tables.read_appended(spark, lake.run_log, schemas.RUN_LOG)
