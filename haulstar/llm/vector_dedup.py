"""Near-duplicate vectors by sorted projection passes.

Each pass hashes a vector to the signs of its products with random directions and orders all vectors
by the concatenated signs. Vectors at a small angle share long prefixes, so they sort close together;
each is compared with a bounded number of neighbours. Directions start at the label's mean vector, as
what all its vectors share tells none apart, and larger or denser labels get more passes. Verified pairs of all passes are united into
components. Inside a component every pair is then counted, in tiles, so that groups larger than the
window keep all their links. Exact copies take part once, with their number as weight.

Vectors are compared only within one label. Null labels, and vectors that are null, zero or hold null
or non-finite components, link with nothing. Vectors of different lengths never link. Copies link
with each other and share their other links. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.llm.components import connected_components
from haulstar.llm.shared import checkpointed, spread

TILE = 1024
MISSED = 0.01


def usable(vector) -> bool:
    """Whether a vector has a direction."""
    if vector is None or not len(vector) or any(x is None for x in vector):
        return False
    v = np.asarray(vector, np.float64)
    return bool(np.isfinite(v).all() and v.any())


def unit_rows(vectors: pd.Series) -> np.ndarray:
    v = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def sign_keys(units: np.ndarray, number: int) -> np.ndarray:
    """64 signs per vector as a number whose order is that of the signs read from the first on."""
    directions = np.random.default_rng([number, units.shape[1]]).standard_normal((units.shape[1], 64))
    bits = np.packbits(units @ directions > 0, axis=1).view(">u8").ravel()
    return (bits ^ np.uint64(2**63)).astype(np.uint64).view(np.int64)


def unit_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number and sum of the unit vectors of each label in a batch."""
    for batch in batches:
        for (label, dims), rows in batch.groupby(["label", "dims"]):
            yield pd.DataFrame({"label": [label], "dims": [dims], "n": [len(rows)], "total": [unit_rows(rows["vector"]).sum(axis=0)]})


def passes_needed(n: Column, centre: Column, threshold: float, window: int, least: int, most: int) -> Column:
    """Passes after which a pair at the threshold is missed with a probability of about ``MISSED``.

    Two vectors come within a window of each other when they share the first ``log2(n / window)``
    signs; each sign is shared with a probability that follows from their angle as seen from the mean.
    """
    common = F.aggregate(centre, F.lit(0.0), lambda total, x: total + x * x)
    cosine = F.greatest(F.lit(0.0), (threshold - common) / F.greatest(1 - common, F.lit(1e-9)))
    met = F.pow(1 - F.acos(cosine) / np.pi, F.log2(F.greatest(n / window, F.lit(2.0))))
    return F.greatest(F.lit(least), F.ceil(F.least(F.lit(float(most)), float(np.log(MISSED)) / F.log1p(-met)))).cast("int")


def keyed_passes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, rows in batch.groupby("dims"):
            away, passes = unit_rows(rows["vector"]) - np.stack(rows["centre"]), rows["passes"].to_numpy()
            rows = rows[["id", "label", "dims", "vector"]]
            for n in range(passes.max()):
                yield rows[passes > n].assign(number=n, key=sign_keys(away[passes > n], n))


def least_joined(count: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Least row that each of ``count`` rows reaches over the pairs; no row occurs twice on one side of
    an entry of ``pairs``."""
    least = np.arange(count)
    while True:
        before = least.copy()
        for left, right in pairs:
            least[left] = np.minimum(least[left], least[right])
            least[right] = np.minimum(least[left], least[right])
        least = least[least]
        if (least == before).all():
            return least


def neighbour_links(threshold: float, window: int):
    """Compare each vector with the next ``window`` in sorted order, a batch at a time. Vectors that the
    verified pairs of a batch join are each tied to one of them, so dense groups send few rows on."""

    def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, group in rows.groupby(["number", "label", "dims"], sort=False):
            units, ids, pairs = unit_rows(group["vector"]), group["id"].to_numpy(), []
            for step in range(1, min(window, len(ids) - 1) + 1):
                near = np.flatnonzero(np.einsum("ij,ij->i", units[:-step], units[step:]) >= threshold)
                if len(near):
                    pairs.append((near, near + step))
            if pairs:
                least = least_joined(len(ids), pairs)
                tied = least < np.arange(len(ids))
                yield pd.DataFrame({"u": ids[least[tied]], "v": ids[tied]})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
            yield from compare(rows)
            tail = rows.iloc[-window:]

    return scan


def tile_counts(threshold: float):
    """Links of each vector to the other tile of its group, or within its own tile, copies included."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby("root", sort=False):
            units, tile, copies = unit_rows(group["vector"]), group["tile"].to_numpy(), group["copies"].to_numpy()
            left, right = tile == tile.min(), tile == tile.max()
            near = units[left] @ units[right].T >= threshold
            if tile.min() == tile.max():
                found.append(pd.DataFrame({"id": group["id"], "n": near @ copies - near.diagonal()}))
            else:
                found += [pd.DataFrame({"id": group["id"][left], "n": near @ copies[right]}),
                          pd.DataFrame({"id": group["id"][right], "n": copies[left] @ near})]
        return pd.concat(found)

    return count


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 threshold: float = 0.98, passes: int = 12, window: int = 32, most_passes: int = 96) -> DataFrame:
    """``(id, n_links, component_id)`` for every vector: how many others it links with, and the least
    id it reaches over links, its own included.

    A label gets at least ``passes`` and at most ``most_passes`` passes, by its size and density.
    """
    value = F.col(vector_col)

    @F.pandas_udf("binary")
    def as_bytes(column: pd.Series) -> pd.Series:
        return column.map(lambda v: np.asarray(v, np.float64).tobytes() if usable(v) else None)

    every = checkpointed(vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), F.size(value).alias("dims"),
        as_bytes(value).alias("vector")))
    rows = checkpointed(every.where("label is not null and vector is not null").groupBy("label", "dims", "vector")
                        .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    most = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = rows.select("label", "dims", "vector").mapInPandas(unit_sums, "label string, dims int, n long, total array<double>")
    centres = checkpointed(
        sums.select("label", "dims", "n", F.posexplode("total").alias("at", "x")).groupBy("label", "dims", "at")
        .agg(F.sum("n").alias("n"), (F.sum("x") / F.sum("n")).alias("x")).groupBy("label", "dims")
        .agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "x")))["x"].alias("centre"))
        .withColumn("passes", passes_needed(F.col("n"), F.col("centre"), threshold, window, passes, most_passes)))
    keys = centres.agg(F.sum(F.col("n") * F.col("passes"))).first()[0] or 0
    parts = max(1, min(most, keys // (64 * window)))  # few windows end at a partition's edge
    ordered = ["number", "label", "dims", "key", "id"]
    centred = (rows.drop("copies").withColumn("salt", spread(F.col("id"), 16))
               .join(centres.drop("n").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(15)))), ["label", "dims", "salt"]))
    keyed = centred.mapInPandas(keyed_passes, "id long, label string, dims int, vector binary, number int, key long")
    links = (keyed.repartitionByRange(parts, *ordered).sortWithinPartitions(*ordered)
             .mapInPandas(neighbour_links(threshold, window), "u long, v long"))
    roots = checkpointed(connected_components(links))

    tiles = F.ceil(F.col("members") / TILE).cast("int")
    groups = roots.groupBy("root").agg(F.count("*").alias("members"))
    members = (rows.join(roots.withColumnRenamed("node", "id"), "id")
               .withColumn("salt", spread(F.col("id"), 16))
               .join(groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(15)))), ["root", "salt"])
               .withColumn("tile", F.pmod(F.xxhash64("id"), tiles).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1))))
    # small groups share a call; a large one gets a call per pair of tiles
    place = F.array(F.when(tiles == 1, F.pmod(F.xxhash64("root"), F.lit(most))).otherwise(F.col("root")),
                    *(F.when(tiles == 1, -1).otherwise(f("tile", "other")).cast("long") for f in (F.least, F.greatest)))
    counts = (members.select(place.alias("place"), "root", "id", "tile", "copies", "vector").groupBy("place")
              .applyInPandas(tile_counts(threshold), "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links")))
    found = roots.join(counts, roots["node"] == counts["id"]).select("id", "n_links", F.col("root").alias("component_id"))

    # copies take the result of the vector that stood for them; a salt splits a large group of copies
    content = F.sha2("vector", 256).alias("content")
    copied = (rows.where("copies > 1").join(found, "id", "left")
              .select("label", content, F.coalesce("n_links", F.col("copies") - 1).alias("n_copied"),
                      F.coalesce("component_id", "id").alias("copy_of"), F.explode(F.sequence(F.lit(0), F.lit(15))).alias("salt")))
    return (every.select("id", "label", content, spread(F.col("id"), 16).alias("salt"))
            .join(copied, ["label", "content", "salt"], "left").join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_copied", "n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("copy_of", "component_id", "id").alias("component_id")))
