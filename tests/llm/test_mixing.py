"""Mixtures meet their target, and budgets draw whole epochs before repeating."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from haulstar.llm.mixing import mix

SOURCES = {"web": 600, "books": 60, None: 25, "code": 150}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, s, "word " * (1 + n % 7)) for s, many in SOURCES.items() for n in range(many)]
    rows = [(k, s, t) for k, (_, s, t) in enumerate(rows)] + [(9000, "web", None), (9001, "blank", ""), (0, "web", "word ")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as size", "2 as block")


def test_every_document_is_drawn_and_small_sources_twice_at_most(docs):
    drawn = mix(docs, max_epochs=2.0).collect()
    times = Counter((r.source, r.doc_id) for r in drawn)
    assert set(times) == {(r.source, r.doc_id) for r in docs.collect()}
    assert max(n for (source, doc), n in times.items() if doc) == 2
    most = defaultdict(int)
    for r in drawn:
        most[r.source] = max(most[r.source], r.draw.epoch)
    assert most["web"] == 1 and most[None] == 2
    assert all(0 <= r.draw.position <= 1 for r in drawn)


def test_entropy_target(docs):
    weights = {r.source: r.draw.weight for r in mix(docs, max_epochs=None, entropy=1.2).collect()}
    entropy = -sum(w * math.log(w) for w in weights.values() if w > 0)
    assert entropy == pytest.approx(1.2, abs=1e-3)


def test_budget_is_met_within_a_document_per_source(docs):
    drawn = mix(docs, budget=1000).collect()
    assert 1000 - 7 * 5 <= sum(r.draw.size for r in drawn) <= 1000


def test_empty_table(docs):
    assert mix(docs.where("false")).count() == 0
