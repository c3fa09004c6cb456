"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, passages that other documents
already hold are cut, small sources are repeated to balance the mixture, and what results is packed.
Each stage reads what the one before it wrote.

Documents without an id, and different ones that share an id, are documents like any other. Rows that repeat
in every column count as one from the second stage on. Null and empty texts are copies of each other, so one
of them is kept. Further columns go through all stages but the last. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstar.llm import mixing, packing, simhash, suffix_dedup, toxicity
from haulstar.llm.shared import stored, table, with_row_key

KEY = "_pipeline_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model learnt from ``labels`` does not find toxic."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.verdict(model, F.col("text"))["predicted"] == 0)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of least id from each near-duplicate group."""
    keyed = with_row_key(docs, key_col=KEY)
    groups = simhash.near_duplicates(keyed, id_col=KEY, shingle=3, radius=3)
    return keyed.join(groups.where(f"{KEY} <> component_id").select(KEY), KEY, "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; those with nothing of their own go."""
    keyed = with_row_key(docs, key_col=KEY)
    cut = suffix_dedup.remove_repeats(keyed, id_col=KEY, length=100).where("n_removed < n_bytes or n_bytes = 0").select(KEY, "text")
    rest = keyed.drop("text", "n_chars").join(cut, KEY)
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice."""
    return mixing.mix(docs, max_epochs=2.0, draw_col=KEY).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their place in sequences of 1024 tokens."""
    return packing.pack(docs, size=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mixture", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; the result is the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
