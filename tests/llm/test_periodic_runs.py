"""Periodic runs against a direct search for every start and period."""

from __future__ import annotations

import random
import re

from haulstar.llm.periodic_runs import collapse_runs


def expected(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        k = 0
        while k + q < n:
            end = k
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - k >= max(6, 4 * q):
                found.setdefault((k, end + q - k), q)  # periods grow, so the smallest stays
            k = end + 1
    runs = sorted((start, length, q) for (start, length), q in found.items())
    gone = {k for start, length, q in runs for k in range(start + q, start + length)}
    return n, runs, " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up(rng: random.Random) -> str:
    words = [rng.choice("abc") for _ in range(rng.randrange(40))]
    for _ in range(rng.randrange(4)):
        unit = [rng.choice("abcd") for _ in range(rng.randrange(1, 14))]
        words += (unit * 9)[:rng.randrange(1, 9 * len(unit))] + [rng.choice("abxy") for _ in range(rng.randrange(5))]
    return rng.choice([" ", "\n", " \t"]).join(words)


def test_runs_equal_direct_search(spark):
    rng = random.Random(11)
    texts = [None, "", " \n", "a", "a " * 6, "a " * 5, "x\x85y " * 9, "ja nee " * 3 + "ja", "é " * 700, "a b " * 200 + "c " + "a b " * 300]
    texts += [made_up(rng) for _ in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(4, texts[4])], "doc_id long, text string").selectExpr("*", "1 as runs", "2 as found")
    got = collapse_runs(docs).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got} == {k: expected(t) for k, t in enumerate(texts)}
    assert collapse_runs(docs.where("false")).count() == 0
