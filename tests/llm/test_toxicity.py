"""Held-out accuracy on made-up documents whose toxic sentence is known."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from haulstar.llm.toxicity import SentenceModel, fit, verdict


def made_up(n: int) -> list[tuple]:
    rng = random.Random(9)
    plain = [f"woord{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(200)]
    rude = ["grobblesnark", "flimwitted", "snorgface"]  # stand-ins for insults
    rows = []
    for k in range(n):
        sentences = [" ".join(rng.choices(plain, k=8)) for _ in range(rng.randrange(1, 12))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            sentences[rng.randrange(len(sentences))] += " " + rng.choice(rude)
        rows.append((k, ". ".join(sentences) + ".", toxic))
    return rows


def test_learns_which_sentence_offends(spark):
    rows = made_up(1500)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9000, None), (9001, "")], "doc_id long, text string").withColumn("y", F.lit(3))
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(9000, 0), (5, None), (7, 4)], "doc_id long, toxic int")
    model = fit(docs, labels.where("doc_id % 5 <> 0"))
    got = {r.doc_id: r.v for r in docs.select("doc_id", verdict(model, F.col("text")).alias("v")).collect()}
    held_out = [r for r in rows if r[0] % 5 == 0]
    assert sum(got[k].predicted == y for k, _, y in held_out) >= 0.98 * len(held_out)
    for k, text, y in held_out:
        if y and got[k].predicted:
            assert any(w in text[s.start:s.end] for s in got[k].offending for w in ("grobblesnark", "flimwitted", "snorgface"))
    assert got[9000].score == got[9001].score == 0.0 and all(0 <= v.score <= 1 for v in got.values())


def test_repeated_words_count_once(spark):
    model = SentenceModel({"woo": 0.01, "rus": -0.01, "grobblesnark$": 12.0}, bias=-6.0)  # made-up weights and words
    texts = ["woord woorden", "woord woorden " * 3000, "grobblesnark rustig", "grobblesnark " + "rustig ruster " * 3000]
    got = [r.v for r in spark.createDataFrame([(t,) for t in texts], "text string").select(verdict(model, F.col("text")).alias("v")).collect()]
    assert [v.predicted for v in got] == [0, 0, 1, 1]
    assert got[0].score == got[1].score and got[2].score == got[3].score


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(verdict(model, F.col("text"))["predicted"]).first()[0] == 0
