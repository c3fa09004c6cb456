"""Removal of repeated passages against a plain scan of every window."""

from __future__ import annotations

import hashlib
import random

import pytest

from haulstar.llm.suffix_dedup import merge_runs, remove_repeats


def expected(rows: list[tuple], length: int) -> dict:
    """By id: bytes, removed bytes, runs and digest, from a dictionary of every window's first place."""
    first, found = {}, {}
    for doc, text in sorted(set(rows), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if first.setdefault(data[k:k + length], (doc, k)) != (doc, k):
                gone[k:k + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        found[doc] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return found


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["kade", "über", "vracht", "日本", "lading", "x", "spoor", "naar", "de", "haven"]
    sentence = lambda n: " ".join(rng.choice(words) + str(rng.randrange(900)) for _ in range(n))
    passages = [sentence(rng.randrange(4, 60)) for _ in range(6)]
    rows = [(k, sentence(rng.randrange(0, 40)) + rng.choice(["", " "]).join(rng.sample(passages, rng.randrange(4)))
             + sentence(5)) for k in range(10, 70)]
    rows += [(100 + k, rows[k % 3][1]) for k in range(12)] + [(3, rows[5][1]), rows[7]]
    return rows + [(200, None), (201, ""), (202, "a" * 700), (203, "ab" * 300), (204, "a" * 99), (205, passages[0] * 4)]


@pytest.mark.parametrize("length", [32, 100])
def test_equals_plain_scan(spark, length):
    rows = corpus(length)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "1 as id", "2 as a", "3 as spots")
    got = remove_repeats(docs, length=length).collect()
    assert len(got) == len(rows)
    want = expected(rows, length)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_merge_keeps_order_and_shared_prefixes():
    rng = random.Random(4)
    width = 12
    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(width)) for _ in range(rng.randrange(1, 30))) for _ in range(5)]
    common = lambda a, b: next((k for k in range(width) if a[k] != b[k]), width)
    shared = [[0] + [common(a, b) for a, b in zip(r, r[1:])] for r in runs]
    run, place, kept = merge_runs(runs, shared, width)
    merged = [runs[r][p] for r, p in zip(run, place)]
    assert merged == sorted(x for r in runs for x in r)
    assert kept[1:] == [common(a, b) for a, b in zip(merged, merged[1:])]
