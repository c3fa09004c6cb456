"""Ranked search against scores worked out for every document and item."""

from __future__ import annotations

import math
import random
import re

from haulstar.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    held = [(doc, terms(text)) for doc, text in docs]
    n_docs, n_terms = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    df = {}
    for _, t in held:
        for term in set(t):
            df[term] = df.get(term, 0) + 1
    found = set()
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        scored = []
        for doc, t in held:
            m = 50 + 50 * len(t) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[x] + 1))) * (10**9 * t.count(x) // (1000 * t.count(x) + 20 * m))
                        for x in asked & set(t))
            scored.append((-score, doc is None, doc))
        found |= {(item, n, doc, -score) for n, (score, _, doc) in enumerate(sorted(s for s in scored if s[0] < 0)[:k], 1)}
    return found


def test_ranks_equal_scoring_every_document(spark):
    rng = random.Random(13)
    words = [f"w{k}" for k in range(60)] + ["Ärger", "ärger", "日本", "é"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(words[int(len(words) * rng.random() ** 3)] for _ in range(n))
    docs = [(k, text(rng.randrange(1, 80))) for k in range(600)]
    docs += [(1000 + k, docs[7][1]) for k in range(90)]  # more equal scores than places
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, "W1 w1_W1"), (None, docs[7][1]), (2004, "w2 " * 20_000), docs[9]]
    items = [(k, text(rng.randrange(1, 30))) for k in range(12)] + [(12, None), (13, "nowhere found"), (14, docs[7][1]), (3, "w5 w6"), (3, "w5 w6"),
                                                                    (None, "w9 w10")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(7).selectExpr("*", "1 as id", "2 as n", "3 as score")
    asked = spark.createDataFrame(items, "item_id int, text string").withColumnRenamed("text", "question")
    got = [tuple(r) for r in search(table, asked, k=50, item_text_col="question").collect()]
    assert len(got) == len(set(got)) and set(got) == expected(docs, items, 50)
    assert search(table.where("false"), asked, item_text_col="question").count() == 0
    assert search(table, asked.where("false"), item_text_col="question").count() == 0
