"""Corpus queries over a folder of Parquet tables, each one operator with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstar.llm import (mixing, packing, periodic_runs, quality, ranked_search, sentence_pieces, simhash, suffix_dedup, tokens,
                          toxicity, vector_dedup)
from haulstar.llm.shared import table


def held_out(doc_id: Column) -> Column:
    """One document in five is kept from training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of four fifths of them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.fit(docs, labels)
    judged = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.verdict(model, F.col("text")).alias("v"))
    return judged.select("doc_id", "held_out", "v.score", "v.predicted", "v.offending")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: SimHash over 3-word shingles, at most 3 bits apart."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle=3, radius=3)


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document once each 100-byte string is kept at its first place only."""
    return suffix_dedup.remove_repeats(table(spark, sf_dir, "documents"), length=100).drop("text")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds 512."""
    counted = table(spark, sf_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.token_count(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into training sequences of 1024 tokens."""
    return packing.pack(table(spark, sf_dir, "documents"), size=1024, end_id=2)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A training order over all documents in which small sources repeat, at most twice."""
    drawn = mixing.mix(table(spark, sf_dir, "documents"), max_epochs=2.0)
    return drawn.select("doc_id", "source", "draw.*")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it survives the quality rules."""
    return quality.apply_rules(table(spark, sf_dir, "documents"))


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate vectors of one label: links, component, and the one that represents it."""
    linked = vector_dedup.link_vectors(table(spark, sf_dir, "embeddings"), threshold=0.98)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.collapse_runs(docs).withColumn("top", longest)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"),
                        (-F.col("top.col1")).alias("length"), F.col("top.period").alias("period"),
                        F.expr("-1000 * top.col1 div top.period").alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that come closest to each benchmark item by their words."""
    return ranked_search.search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), k=50)


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as SentencePiece ids and decoded again: number of ids, and digests of the ids and the text."""
    encoded = sentence_pieces.encode(table(spark, sf_dir, "documents"), back=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
