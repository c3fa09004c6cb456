"""SimHash fingerprints and groups against a direct computation over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from haulstar.llm.simhash import covering_masks, fingerprint_links, near_duplicates


def fingerprint_of(text: str | None) -> int:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], radius: int) -> dict[int, int]:
    root = {k: k for k in prints}
    for _ in prints:
        before = dict(root)
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius:
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    base = [[f"Woord{rng.randrange(5000)}" for _ in range(120)] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE\t"), (4, "É é\x85x  y"), (5, "one two")]
    for k in range(6, 60):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "anders"
        rows.append((k, " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as fp")).collect()
    prints = {k: fingerprint_of(t) for k, t in rows}
    assert {r.doc_id: r.fingerprint for r in got} == {k: f"{p:016x}" for k, p in prints.items()}
    want = components(prints, 3)
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < 50


def test_no_pair_within_the_radius_is_missed():
    rng = random.Random(2)
    masks = covering_masks(3)
    for _ in range(3000):
        differ = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not differ & m for m in masks)


def test_large_buckets_keep_their_links(spark):
    rng = random.Random(3)
    prints = {0: 0}
    for k in range(1, 60):  # a chain of small steps from zero
        prints[k] = prints[rng.randrange(k)] ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 4)))
    prints = {k: v for v, k in {v: k for k, v in prints.items()}.items()}
    points = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v, k) for k, v in prints.items()], "fp long, id long")
    links = {(r.u, r.v) for r in fingerprint_links(points, 3, large=2).collect()}
    root = {k: k for k in prints}
    for _ in prints:
        for u, v in links:
            root[u] = root[v] = min(root[u], root[v])
    assert all((prints[u] ^ prints[v]).bit_count() <= 3 for u, v in links)
    assert root == components(prints, 3)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
