"""SimHash near-duplicates found by covering locality-sensitive hashing.

A document's fingerprint holds, per bit, the majority over the hashes of its word shingles. For a
radius r, each of the 64 bits gets a non-zero vector of r + 1 bits. For every non-zero vector v one
table keys a fingerprint by the bits whose vector has an odd product with v. Any r differing bits
leave some v that is even with all of them, so two fingerprints within the radius always share a key
in some table: no pair is missed, whatever the data.

Null and empty texts get the fingerprint zero and link like any other. Copies collapse into one
fingerprint before the search. Each document keeps its row, repeated ids included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.llm.components import connected_components
from haulstar.llm.shared import checkpointed, spread

HASH_SEED = 42
SALTS = 32
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def shingle_hashes(text: str | None, shingle: int) -> list[int]:
    """XXH64 of each run of ``shingle`` words. A-Z count as a-z; only ASCII white space separates."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return []
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    return [digest(line[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())]


def fingerprints_of(texts: pd.Series, shingle: int) -> np.ndarray:
    """64-bit fingerprints: a bit is set where more than half of a text's shingle hashes set it."""
    hashes = [shingle_hashes(t, shingle) for t in texts]
    sizes = np.array([len(h) for h in hashes], dtype=np.int64)
    flat = np.fromiter((h for row in hashes for h in row), dtype="<u8", count=int(sizes.sum()))
    lanes = flat.view(np.uint8).reshape(-1, 8)
    doc = np.repeat(np.arange(len(hashes)) * 256, sizes)
    bits = [np.bincount(doc + lanes[:, k], minlength=256 * len(hashes)).reshape(-1, 256) @ BITS_OF_BYTE
            for k in range(8)]
    return np.packbits(2 * np.hstack(bits) > sizes[:, None], axis=1, bitorder="little").view("<i8").ravel()


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [fingerprints_of(texts[i:i + 256], shingle) for i in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0, dtype=np.int64))

    return digest(text)


def covering_masks(radius: int, among: int = 2**64 - 1) -> list[int]:
    """One mask per table. Bits outside ``among`` are known to agree and are left out."""
    bits = [i for i in range(64) if among >> i & 1]
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << b for n, b in enumerate(bits) if ((n % vectors + 1) & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _keyed(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
    """A row per table: ``tab`` numbers the table, ``key`` holds the fingerprint's bits under its mask.
    ``masks`` lists the tables that refine each present ``tab``."""
    tables = F.create_map(*[x for tab, of in masks.items() for x in (F.lit(tab), F.array(
        *[F.struct(F.lit(tab * 100 + n).alias("tab"), F.lit(_signed(m)).cast("long").alias("mask"))
          for n, m in enumerate(of, 1)]))])
    return (rows.withColumn("t", F.explode(tables[F.col("tab")]))
            .select("fp", "id", F.col("t.tab").alias("tab"), F.col("fp").bitwiseAND(F.col("t.mask")).alias("key")))


def spanning_links(fps: np.ndarray, ids: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join each group of fingerprints connected by steps within the radius: one less than
    the group has members, not all its pairs."""
    links, left, names = [], fps[1:], ids[1:]
    stack = [(fps[0], ids[0])]
    while len(left):
        if not stack:
            stack, left, names = [(left[0], names[0])], left[1:], names[1:]
            continue
        at, name = stack.pop()
        near = np.bitwise_count(left ^ at) <= radius
        if near.any():
            links += [(int(name), int(n)) for n in names[near]]
            stack += list(zip(left[near], names[near]))
            left, names = left[~near], names[~near]
    return links


def _bucket_links(keyed: DataFrame, radius: int) -> DataFrame:
    """Links inside each (tab, key) bucket; buckets arrive sorted, one is held at a time."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            tab, key = rows["tab"].to_numpy(), rows["key"].to_numpy()
            cuts = np.flatnonzero((tab[1:] != tab[:-1]) | (key[1:] != key[:-1])) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            yield _links_between(rows.iloc[:last], np.append(0, cuts), radius)
            held = rows.iloc[last:]
        if held is not None and len(held):
            yield _links_between(held, np.array([0, len(held)]), radius)

    ordered = keyed.repartition("tab", "key").sortWithinPartitions("tab", "key", "fp")
    return ordered.mapInPandas(scan, "u long, v long")


def _links_between(rows: pd.DataFrame, cuts: np.ndarray, radius: int) -> pd.DataFrame:
    fps, ids = rows["fp"].to_numpy().view(np.uint64), rows["id"].to_numpy()
    found = [x for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1 for x in spanning_links(fps[a:b], ids[a:b], radius)]
    return pd.DataFrame(found, columns=["u", "v"], dtype="int64")


def fingerprint_links(points: DataFrame, radius: int = 3, large: int = 2048) -> DataFrame:
    """Links ``(u, v)`` that connect all fingerprints reachable by steps of at most ``radius`` bits.

    ``points`` holds distinct fingerprints ``fp`` with a number ``id`` each. A bucket of more than
    ``large`` fingerprints is keyed again by masks over the bits that its table left free, which
    again miss nothing and leave so few free bits that a bucket's size is bounded.
    """
    first = covering_masks(radius)
    keyed = _keyed(points.withColumn("tab", F.lit(0)), {0: first})
    sizes = keyed.groupBy("tab", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = checkpointed(keyed.join(sizes, ["tab", "key"]))
    links = _bucket_links(shared.where(F.col("n") <= large), radius)
    if shared.where(F.col("n") > large).isEmpty():
        return links
    finer = {n: [m | first[n - 1] for m in covering_masks(radius, (2**64 - 1) & ~first[n - 1])]
             for n in range(1, len(first) + 1)}
    return links.unionByName(_bucket_links(_keyed(shared.where(F.col("n") > large), finer), radius))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every document.

    ``component_id`` is the least id reachable over links of at most ``radius`` differing bits, the
    document's own id included.
    """
    prints = checkpointed(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")))
    classes = checkpointed(prints.groupBy("fp").agg(F.min("id").alias("first"), F.count("*").alias("n")))
    roots = connected_components(fingerprint_links(classes.select("fp", F.col("first").alias("id")), radius))
    # only classes with copies or links need looking up; a class of very many copies is split by a salt
    known = (classes.join(roots, F.col("first") == F.col("node"), "left").where("n > 1 or root is not null")
             .select("fp", F.coalesce("root", "first").alias("root"),
                     F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return (prints.withColumn("salt", spread(F.col("id"), SALTS)).join(known, ["fp", "salt"], "left")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    F.coalesce("root", "id").alias("component_id")))
