"""Places of amounts against a sort of all rows."""

from __future__ import annotations

import random

import pytest

from haulstar.operators import ranking


@pytest.mark.parametrize("band", [1, 7, 100_000])
def test_places_equal_a_sort(spark, band):
    rng = random.Random(3)
    amounts = [round(rng.uniform(-30, 30), 2) for _ in range(500)] + [0.0] * 300 + [-0.01, 0.01, 1e9, None, None]
    got = ranking.amount_places(spark.createDataFrame([(a,) for a in amounts], "margin double"), "margin", band).collect()
    known = sorted(a for a in amounts if a is not None)
    assert sorted(map(tuple, got)) == [(a, known.index(a) + 1, len(known)) for a in sorted(set(known))]


def test_no_amounts(spark):
    assert ranking.amount_places(spark.createDataFrame([(None,)], "margin double"), "margin").count() == 0
