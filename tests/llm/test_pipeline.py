"""The pipeline over small tables: every stage keeps the columns, and its decisions take effect."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def docs(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet").checkpoint()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_columns(spark, docs, small, name, stage):
    out = stage(spark, docs, small)
    assert out.schema.names == docs.schema.names
    assert 0.5 * docs.count() < out.count()
    assert stage(spark, docs.where("false"), small).count() == 0


def test_run_packs_what_is_left(spark, small):
    packed = corpus_pipeline.run(spark, small)
    assert 0 < packed.count()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 1024").isEmpty()


def test_unclear_ids_neither_lose_nor_multiply_documents(spark, docs, small):
    clear = docs.where("text is not null").dropDuplicates(["text"]).withColumn("draw", docs.n_chars % 7).checkpoint()
    stages = dict(corpus_pipeline.STAGES)
    for name in ("near_duplicates", "repeated_passages", "source_mixture"):
        apply = lambda rows: stages[name](spark, rows, small)
        kept = apply(clear)
        assert kept.columns == clear.columns
        texts = sorted(r.text for r in kept.select("text").collect())
        without_ids = clear.selectExpr("if(doc_id % 2 = 0, null, if(doc_id % 3 = 0, 1, doc_id)) as doc_id", *clear.columns[1:])
        twice = clear.unionByName(clear)
        if name == "source_mixture":  # rows are drawn one by one, by id
            assert apply(without_ids).select("text").distinct().count() == kept.select("text").distinct().count()
            continue
        assert abs(apply(without_ids).count() - len(texts)) <= 2  # which copy of a passage stays depends on the ids
        assert apply(twice).count() == len(texts)
