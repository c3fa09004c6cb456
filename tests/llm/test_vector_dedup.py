"""Linked vectors against the cosine of all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from haulstar.llm.vector_dedup import least_joined, link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((25, 32))
    rows = [(k, (centres[k % 25] + rng.standard_normal(32) * rng.choice([0.0, 0.12, 0.5])).astype("float32").tolist(), k % 2)
            for k in range(200)]
    rows += [(200 + k, (centres[0] * (k + 1)).astype("float32").tolist(), 1) for k in range(90)]  # more copies than a window
    odd = [(400, None, 1), (401, [0.0] * 32, 1), (402, [None] + [1.0] * 31, 1), (403, [float("nan")] * 32, 1),
           (404, rows[0][1], None), (405, [float("inf")] + [1.0] * 31, 1), (406, [], 1), (407, rows[1][1][:8], 1)]
    units = np.array([r[1] for r in rows], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (units @ units.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    ids, root = np.array([r[0] for r in rows]), np.array([r[0] for r in rows])
    for _ in rows:
        root = np.array([min([root[k], *root[near[k]]]) for k in range(len(rows))])
    want = {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), root)} | {k: (0, k) for k, _, _ in odd}

    got = link_vectors(spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 as id", "2 as root")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want


def test_pairs_are_found_in_a_large_label_with_a_common_direction(spark):
    rng = np.random.default_rng(5)
    n, dims = 20_000, 32
    own = rng.standard_normal((n, dims)) / dims**0.5
    own[1::2] = 0.93 * own[::2] + (1 - 0.93**2) ** 0.5 * own[1::2]  # every other vector resembles the one before it
    vectors = own * 0.1**0.5
    vectors[:, 0] += 0.9**0.5
    rows = spark.createDataFrame(pd.DataFrame({"vec_id": range(n), "embedding": vectors.tolist(), "label": 1}), SCHEMA)
    links = {r.vec_id: r.n_links for r in link_vectors(rows).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = np.arange(0, n, 20)
    want = (units[asked] @ units.T >= 0.98).sum(axis=1) - 1
    found = sum(links[k] for k in asked.tolist())
    assert 0.98 * want.sum() <= found <= want.sum()


def test_least_joined_reaches_over_any_chain():
    rng = np.random.default_rng(3)
    for _ in range(200):
        pairs = [(left, left + step) for step in (1, 2, 5) if len(left := np.flatnonzero(rng.random(30 - step) < 0.25))]
        least = list(range(30))
        for _ in range(30):
            for a, b in [(a, b) for left, right in pairs for a, b in zip(left, right)]:
                least[a] = least[b] = min(least[a], least[b])
        assert least_joined(30, pairs).tolist() == least


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
