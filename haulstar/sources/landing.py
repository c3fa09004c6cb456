"""Reading landed files and writing files in the landing layout.

Landing folders hold header CSV files. Shipments land in one folder per day, written either as
``yyyy/MM/dd`` or as ``year=yyyy/month=MM/day=dd``; both forms are read the same way. Folder
names never become columns: the day of a row is taken from the path of its file.

A shipment value belongs to the column that the header of its own file names, so the source may reorder,
add or drop columns from one file to the next.
"""

from __future__ import annotations

import csv
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulstar import schemas
from haulstar.sources import fs

# CSV dialect of the landing zone: header row, comma, double quote, backslash escape; white
# space around values is part of the value both when reading and when writing.
CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": "\\", "encoding": "UTF-8", "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
SUPPORTED_FORMATS = ("csv", "parquet", "json")
HEADER_READERS = 16

# Day of a file from its folder, in either layout.
_PLAIN_DAY = r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$"
_KEYED_DAY = r"/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/[^/]*$"


def _folder_day():
    path = F.col("_metadata.file_path")
    plain = F.regexp_extract(path, _PLAIN_DAY, 0) != F.lit("")

    def part(i: int):
        return F.when(plain, F.regexp_extract(path, _PLAIN_DAY, i)).otherwise(F.regexp_extract(path, _KEYED_DAY, i)).cast(T.IntegerType())

    return F.make_date(part(1), part(2), part(3))


def read_csv_files(spark: SparkSession, path: str | list[str], schema: T.StructType | None, recursive: bool = True) -> DataFrame:
    """Every ``*.csv`` file below a path with a declared all-text schema, or text columns named by the
    header; other files are ignored."""
    reader = spark.read.options(**CSV_OPTIONS).option("pathGlobFilter", "*.csv")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return (reader if schema is None else reader.schema(schema)).csv(path)


def header_columns(line: str, expected: tuple[str, ...]) -> tuple[str, ...]:
    """Column names of a header line. Expected names match in any case; a name that is blank, repeated or taken by
    the landing day gets its position appended."""
    known, names, taken = {c.lower(): c for c in expected}, [], {"landing_date"}
    for place, text in enumerate(next(csv.reader([line.removeprefix("\ufeff")], escapechar="\\"))):
        name = known.get(text.strip().lower(), text.strip())
        if not name or name.lower() in taken:
            name = f"{name or 'column'}_{place}"
        taken.add(name.lower())
        names.append(name)
    return tuple(names)


def _shipment_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Shipment files below a path with the landing day of their folders: the expected columns, null where a file lacks
    one, then any further ones.

    Only the first line of each file is looked at beforehand. Files of one layout are read together, so there is one
    scan per layout.
    """
    expected = schemas.SHIPMENT_FILE_COLUMNS
    files = [unquote(f) for f in read_csv_files(spark, path, schemas.SHIPMENT_FILE).inputFiles()]
    layouts = defaultdict(list)
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for file, line in zip(files, pool.map(lambda f: fs.first_line(spark, f), files)):
            if line is not None:
                layouts[header_columns(line, expected)].append(file)
    rows = spark.createDataFrame([], schemas.BRONZE_SHIPMENTS) if not layouts else None
    for names, members in sorted(layouts.items()):
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        scan = read_csv_files(spark, path if len(layouts) == 1 else members, schema)
        part = scan.select(*[F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in expected],
                           _folder_day().alias("landing_date"), *[F.col(f"`{n}`") for n in names if n not in expected])
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows


def landing_scan_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed shipment file below the folder, with the landing day of its folder."""
    return _shipment_files(spark, folder)


def day_folders(folder: str, day: date) -> list[str]:
    base = folder.rstrip("/")
    return [f"{base}/{day:%Y/%m/%d}", f"{base}/year={day:%Y}/month={day:%m}/day={day:%d}"]


def yesterday_utc() -> date:
    return (datetime.now(timezone.utc) - timedelta(days=1)).date()


def landing_scan_day(spark: SparkSession, folder: str, load_date: date | None = None) -> DataFrame:
    """Only the files of one landing day (yesterday in UTC when no date is given; an explicit
    date is a backfill). A day without a folder gives no rows."""
    day = load_date or yesterday_utc()
    present = [p for p in day_folders(folder, day) if fs.exists(spark, p)]
    if not present:
        return spark.createDataFrame([], schemas.BRONZE_SHIPMENTS)
    return _shipment_files(spark, present)


def landing_scan_format(spark: SparkSession, path: str | list[str], fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a source in the format its control row names, with a declared text schema. Without one the
    columns are those of the files."""
    fmt = (fmt or "").strip().lower()
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported source format {fmt!r}; expected one of {SUPPORTED_FORMATS}")
    if fmt == "csv":
        return read_csv_files(spark, path, schema)
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*.{fmt}")
    return (reader if schema is None else reader.schema(schema)).format(fmt).load(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Header CSV in the landing dialect."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def landing_export_by_day(df: DataFrame, ts_column: str, folder: str) -> None:
    """Write rows as header CSV, one ``yyyy/MM/dd`` folder per UTC date of ``ts_column``.

    Rows are rebalanced by day before the write: each day's rows go to few tasks (so each day's
    folder gets few files), and adaptive execution splits a day that is much larger than the rest
    over several tasks instead of writing it from one. The finished days are then moved to their
    places; a day that is already there is an error. Rows with a null time are not written.
    """
    spark, base = df.sparkSession, folder.rstrip("/")
    staging = f"{base}/_export-{uuid.uuid4().hex}"
    days = df.filter(F.col(ts_column).isNotNull()).withColumn("_day", F.date_format(ts_column, "yyyy-MM-dd"))
    days.hint("rebalance", "_day").write.options(**CSV_OPTIONS).partitionBy("_day").csv(staging)
    for name in fs.list_names(spark, staging):
        if name.startswith("_day="):
            fs.move(spark, f"{staging}/{name}", f"{base}/{name.removeprefix('_day=').replace('-', '/')}")


def read_export_by_day(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Files written by ``landing_export_by_day`` with ``folder_date`` taken from each file's folder."""
    rows = read_csv_files(spark, folder, schema)
    return rows.select("*", _folder_day().alias("folder_date"))
