"""SentencePiece ids of whole texts against the library, and the way back."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from haulstar.llm import sentence_pieces
from haulstar.llm.sentence_pieces import decode, default_model, encode

ODD = [None, "", " ", "  ", "    ", " a", "a ", "▁", "▁▁a ▁", "\n a\n", "a\x00b", " 　 x", "<s> </s> <unk> <0x41>", "ﬁ é é", "\t",
       "\U0001f600 日本  日本", "x" * 5000, "word " * 30_000]


@pytest.mark.parametrize("table", [1_000_000, 40])
def test_ids_equal_the_library(spark, monkeypatch, table):
    monkeypatch.setattr(sentence_pieces, "TABLE", table)
    rng = random.Random(12)
    words = ["vracht", "Straße,", "l'été", "12.5%", "(late)", "über\nmorgen", "_x▁y"]
    texts = ODD + [rng.choice([" ", "  "]).join(rng.choice(words) + rng.choice(["", str(rng.randrange(99))]) for _ in range(rng.randrange(80)))
                   for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(5, texts[5])], "doc_id long, text string").selectExpr("*", "1 as ids", "2 as word")
    got = encode(docs, back=True).select("doc_id", "ids", "decoded", decode(F.col("ids")).alias("back")).collect()
    library = SentencePieceProcessor(model_file=default_model())
    assert len(got) == len(texts) + 1
    for r in got:
        ids = library.encode(texts[r.doc_id] or "")
        assert r.ids == ids and r.back == r.decoded == library.decode(ids)
    assert encode(docs.where("false")).count() == 0
