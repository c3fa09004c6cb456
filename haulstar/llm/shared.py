"""Small helpers the corpus operators share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which all executors share. Only a local session
    without that setting gets a temporary folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="haulstar-checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result that later steps read more than once. The rows go to the shared
    folder, so they outlive executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new place in the shared folder and read it back."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(key: Column, salts: int) -> Column:
    """A salt below ``salts`` that follows from the key, so retried tasks deal rows out alike."""
    return F.pmod(F.xxhash64(key), F.lit(salts)).cast("int")


def with_row_key(docs: DataFrame, id_col: str = "doc_id", key_col: str = "row_key") -> DataFrame:
    """Documents with a key that no two of them share, whatever their ids.

    The key is the id where that is set and occurs once. Other rows get a number made from their content, which
    is greater than usual ids; rows that repeat in every column count as one.
    """
    unclear = checkpointed(docs.groupBy(id_col).count().where(F.col(id_col).isNull() | (F.col("count") > 1)).select(F.col(id_col).alias("unclear")))
    keyed = docs.withColumn(key_col, F.col(id_col).cast("long"))
    if unclear.isEmpty():
        return keyed
    match = F.col(id_col).eqNullSafe(F.col("unclear"))
    content = F.shiftrightunsigned(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]), 2) + F.lit(2**62)
    return keyed.join(unclear, match, "left_anti").unionByName(docs.join(unclear, match, "left_semi").distinct().withColumn(key_col, content))
