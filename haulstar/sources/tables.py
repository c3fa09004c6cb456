"""Storing tables as Parquet with whole-table commits.

Plain Parquet has no transaction log, so a table that is replaced as a whole (silver, gold,
dimensions, control rows) is kept as a folder of committed versions: every write goes to a new
hidden version folder, and the folder becomes the table's content only once Spark has written its
``_SUCCESS`` marker at job commit. Readers pick the newest committed version, so they see the old
or the new content, never a mix, and a failed write leaves the previous version readable. Older
versions are kept for audit and time travel; removing them is a retention decision for the
platform, not for a load.

Tables that only grow (bronze, run log) are ordinary Parquet folders written in append mode. A table
replaced one key at a time (the monthly scorecard snapshot) keeps one folder per key value, each
holding committed versions like a whole table. A large table partitioned by month has a listing of
the folders that hold its partitions; the listing is such a versioned table itself, so any number of
partitions change in one step. Nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulstar.sources import fs

VERSION_PREFIX = "_version-"
SUCCESS_MARKER = "_SUCCESS"


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    names = [n for n in fs.list_names(spark, table) if n.startswith(VERSION_PREFIX)]
    return [n for n in names if fs.exists(spark, f"{table.rstrip('/')}/{n}/{SUCCESS_MARKER}")]


def current_version(spark: SparkSession, table: str) -> str | None:
    """Newest committed version folder; markers are checked newest first, so the cost does not
    grow with the number of versions kept."""
    base = table.rstrip("/")
    names = [n for n in fs.list_names(spark, table) if n.startswith(VERSION_PREFIX)]
    for name in sorted(names, reverse=True):
        if fs.exists(spark, f"{base}/{name}/{SUCCESS_MARKER}"):
            return f"{base}/{name}"
    return None


def read_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest committed content of a table, or no rows if it was never written."""
    path = current_version(spark, table)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, table: str) -> str:
    """Write ``df`` as the table's new content in one commit; returns the version folder.

    The data is fully written before the version becomes visible, so a table may be replaced by
    content computed from its own current version.
    """
    name = f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{table.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def append_table(df: DataFrame, table: str) -> None:
    """Add rows to a table; rows already there are never changed. A table that was replaced as a
    whole before grows inside its newest version."""
    df.write.mode("append").parquet(current_version(df.sparkSession, table) or table)


def read_appended(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of a table that ``append_table`` adds to, or no rows if it was never written."""
    path = current_version(spark, table) or table
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_partition(df: DataFrame, table: str, column: str, value: str) -> str:
    """Replace one partition of a table partitioned by ``column`` as a new committed version of
    that partition; other partitions are not touched.

    The partition is replaced even when ``df`` is empty, so a rebuilt month never keeps rows of
    its earlier build. Returns the version folder.
    """
    return replace_table(df.drop(column), f"{table.rstrip('/')}/{column}={value}")


def read_partitioned(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Newest committed version of every partition of a table written by ``replace_partition``,
    with the partition value as a column of its declared type."""
    part_names = [n for n in fs.list_names(spark, table) if "=" in n and not n.startswith(("_", "."))]
    column = part_names[0].split("=", 1)[0] if part_names else None
    data_schema = T.StructType([f for f in schema.fields if f.name != column])
    frames = []
    for name in part_names:
        path = current_version(spark, f"{table.rstrip('/')}/{name}")
        if path is None:
            continue
        value = name.split("=", 1)[1]
        frames.append(spark.read.schema(data_schema).parquet(path).withColumn(column, F.lit(value)))
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def upsert_by_key(spark: SparkSession, table: str, batch: DataFrame, keys: list[str], schema: T.StructType) -> DataFrame:
    """Merge a batch into a table by key: matched rows are replaced whole, new rows inserted,
    nothing deleted; a missing table behaves as an empty one. Committed as a new version.

    The batch keys meet the table in an anti join (broadcast when the batch is small, shuffled
    otherwise) and the union is written in one commit. Returns the merged content as read back.
    """
    current = read_table(spark, table, schema)
    batch_rows = batch.select(*schema.fieldNames())
    batch_keys = batch_rows.select(*[F.col(k).alias(f"_key_{k}") for k in keys]).distinct()
    # Keys match null-safely, so a null key is replaced like any other value.
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(batch_keys[f"_key_{k}"])
        cond = c if cond is None else cond & c
    kept = current.join(batch_keys, cond, "left_anti").select(*schema.fieldNames())
    replace_table(kept.unionByName(batch_rows), table)
    return read_table(spark, table, schema)


def compact_table(spark: SparkSession, table: str, schema: T.StructType, files: int = 8,
                  cluster_by: list[str] | None = None) -> str:
    """Rewrite a table into at most ``files`` data files with the same rows, as one commit.

    Rows are range-partitioned on ``cluster_by`` (when given) so each file covers a narrow key
    range and scans can skip files by their statistics.
    """
    current = read_table(spark, table, schema)
    if cluster_by:
        out = current.repartitionByRange(files, *[F.col(c) for c in cluster_by]).sortWithinPartitions(*cluster_by)
    else:
        out = current.repartition(files)
    return replace_table(out, table)


def data_file_count(spark: SparkSession, table: str) -> int:
    path = current_version(spark, table)
    return len(fs.data_files(spark, path)) if path else 0


# Tables kept per partition -----------------------------------------------------------------------

NULL_PARTITION = "__null__"
MOST_FOLDERS = 32  # that hold one partition; the next merge joins them into one
LISTING = T.StructType([
    T.StructField("part", T.StringType()),
    T.StructField("folder", T.StringType()),  # one row per folder that holds the partition; null without rows
    T.StructField("source", T.StringType()),  # what the partition was built from, if the writer said so
])


def _listing(spark: SparkSession, table: str) -> dict[str, tuple[list[str], str | None]]:
    entries: dict[str, tuple[list[str], str | None]] = {}
    for r in read_table(spark, f"{table.rstrip('/')}/_listing", LISTING).collect():
        folders, _ = entries.setdefault(r["part"], ([], r["source"]))
        if r["folder"]:
            folders.append(r["folder"])
    return entries


def partition_folders(spark: SparkSession, table: str) -> dict[str, list[str]]:
    """Folders with the current rows of every partition that has any, oldest first."""
    return {part: [f"{table.rstrip('/')}/{f}" for f in sorted(folders)] for part, (folders, _) in _listing(spark, table).items() if folders}


def partition_versions(spark: SparkSession, table: str) -> dict[str, str]:
    """What tells the current rows of every partition from its earlier ones: the folder, or folders, that hold them."""
    return {part: " ".join(folders) for part, folders in partition_folders(spark, table).items()}


def partition_sources(spark: SparkSession, table: str) -> dict[str, str | None]:
    """What every partition was built from, as given to ``write_partitions``."""
    return {part: source for part, (_, source) in _listing(spark, table).items()}


def read_partition_versions(spark: SparkSession, table: str, schema: T.StructType | None = None,
                            values: list[str] | None = None) -> DataFrame:
    """Current rows of all (or the listed) partitions, in one scan. Without a schema the columns come
    from the files."""
    paths = [p for v, folders in sorted(partition_folders(spark, table).items()) if values is None or v in values for p in folders]
    if not paths:
        return spark.createDataFrame([], schema or T.StructType([]))
    reader = spark.read.option("mergeSchema", "true") if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def write_partitions(spark: SparkSession, rows: DataFrame, table: str, part: Column, replaced: list[str] | None = None,
                     sources: dict[str, str] | None = None, order: list[str] | None = None) -> None:
    """Replace the partitions ``replaced`` (all of them by default) by ``rows``, in one step. Rows of other partitions
    are added to what these hold.

    One Spark job writes the rows into a new folder; a small listing that says which folder holds each
    partition is written last. Readers follow the newest listing, so they see all old or all new rows,
    also of a key that moves between partitions. Partitions that are not replaced keep their files.
    """
    version = f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = f"{table.rstrip('/')}/{version}"
    # Rebalance keeps each partition's rows together and lets adaptive execution split a large one.
    out = rows.withColumn("_part", part).hint("rebalance", "_part")
    if order:
        out = out.sortWithinPartitions("_part", *order)
    out.write.partitionBy("_part").parquet(folder)
    written = {n.split("=", 1)[1]: f"{version}/{n}" for n in fs.list_names(spark, folder) if n.startswith("_part=")}
    entries = {} if replaced is None else _listing(spark, table)
    for value in {*written, *(replaced or [])}:
        stay = [] if replaced is None or value in replaced else entries.get(value, ([], None))[0]
        entries[value] = stay + ([written[value]] if value in written else []), (sources or {}).get(value)
    listing = spark.createDataFrame([(value, folder, source) for value, (folders, source) in sorted(entries.items())
                                     for folder in folders or [None]], LISTING)
    replace_table(listing.coalesce(1), f"{table.rstrip('/')}/_listing")


def merge_partitioned(spark: SparkSession, table: str, batch: DataFrame, keys: list[str], schema: T.StructType,
                      part: Column) -> list[str]:
    """Merge a batch by key, rewriting only the partitions that hold its keys, in one commit.

    A corrected row can move its key to another partition, so the keys are looked up in the whole table, which reads
    only the key and partition columns. Partitions that get new keys only keep their files, and the new rows stand in
    a folder beside them. The lists of partitions are small and decided on the driver. Returns the partitions that
    the batch changed.
    """
    batch_rows = batch.select(*schema.fieldNames())
    renamed = batch_rows.select(*[F.col(k).alias(f"_key_{k}") for k in keys]).distinct()

    def match(rows: DataFrame) -> Column:
        return reduce(and_, [rows[k].eqNullSafe(renamed[f"_key_{k}"]) for k in keys])

    no_key = reduce(or_, [F.col(k).isNull() for k in keys])
    current = read_partition_versions(spark, table, schema)
    where_now = current.join(renamed, match(current), "left_semi").select(part.alias("p"), F.when(no_key, "no key").otherwise("old").alias("has"))
    found = where_now.unionByName(batch_rows.select(part.alias("p"), F.lit("new").alias("has"))).distinct().collect()
    new, old, without = ({r["p"] for r in found if r["has"] == kind} for kind in ("new", "old", "no key"))
    if not new | old:
        return []
    # rows without a key give way only in the partitions that get rows
    scattered = {p for p, folders in partition_folders(spark, table).items() if len(folders) >= MOST_FOLDERS}
    rewritten = sorted(old | new & (without | scattered))
    if rewritten:
        stored = read_partition_versions(spark, table, schema, rewritten)
        batch_rows = stored.join(renamed, match(stored), "left_anti").select(*schema.fieldNames()).unionByName(batch_rows)
    write_partitions(spark, batch_rows, table, part, rewritten)
    return sorted(new | old)
