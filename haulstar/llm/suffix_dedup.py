"""Removal of passages that occur earlier in the corpus, found in a distributed sparse suffix order.

A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a document of
smaller id, or earlier in the same document. Sorting every suffix would move a hundred times the
corpus, so suffixes start at anchors only. Each window of ``length`` bytes picks as its anchor the
24-byte gram with the least hash; equal windows pick equal anchors at equal offsets.

1. Exact copies of a whole text are resolved by their digest.
2. Anchor grams are exchanged as blocks of hashes; only grams met twice can lie in a repeat.
3. Every task sorts the suffixes at its repeated anchors, each followed by its left context, and
   sends the run front-coded: per suffix the length of the prefix shared with the one before, and
   the rest. Equal entries of a run travel once.
4. The runs of a hash range meet in a loser tree that knows how much each contender shares with the
   last output and compares bytes from there on only. The merged order and its common prefix lengths
   tell which windows are equal; all but the earliest are repeats.

Null texts count as empty. Rows with a null id share one id below all others. Repeated rows with one
id and one text are the same place: both get that document's result. An empty table gives an empty
result. Texts are compared whole; nothing is sampled or capped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 24
NO_ID = -(2**63)
CHUNK = 1 << 20
FLUSH_GRAMS = 1_000_000
FLUSH_SUFFIXES = 150_000

GRAM_BLOCK = "bucket int, settled boolean, grams binary, docs binary, spots binary"
RUN_BLOCK = "bucket int, settled boolean, shared binary, sizes binary, tails binary, docs binary, spots binary"
SPAN = "id long, a long, b long"


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """UTF-8 bytes of each text, without copying."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bytes_ = np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else [0]
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for k in range(len(column)):
        yield bytes_[at[k]:at[k + 1]] if valid[k] else bytes_[:0]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 24 bytes at every position."""
    words = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,))
    n = len(data) - GRAM + 1
    h = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += words[8:8 + n]
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h += words[16:16 + n]
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, position, first window, last window)`` of each anchor of a text, in text order."""
    found = []
    for start in range(0, len(data) - length + 1, CHUNK):
        h = gram_hashes(data[start:start + CHUNK + length - 1])
        least = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
        width, reach = length - GRAM + 1, 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[:reach - width], least[width - reach:])
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.append(0, np.flatnonzero(at[1:] != at[:-1]) + 1)
        last = np.append(first[1:], len(at)) - 1
        found.append((h[at[first]], at[first] + start, first + start, last + start))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 3


def pack_spot(at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Position, and how far before it its first and last windows start, in one number."""
    return at << 16 | (at - first) << 8 | (at - last)


def unpack_spot(spot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return spot >> 16, spot >> 8 & 255, spot & 255


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    names, types = zip(*(f.split() for f in schema.split(", ")))
    columns = list(zip(*rows)) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names)


def _blocks(bucket: np.ndarray) -> list[tuple[int, int, int]]:
    """``(bucket, from, to)`` of each run of equal buckets."""
    cuts = np.append(0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1) if len(bucket) else np.empty(0, int)
    return [(int(bucket[a]), int(a), int(b)) for a, b in zip(cuts, np.append(cuts[1:], len(bucket)))]


def gram_blocks(length: int, buckets: int):
    """Texts to sorted blocks of anchor grams. Grams met twice within the task are settled: their
    places travel in evenly dealt blocks, and the gram itself once, as two equal entries."""

    def flush(parts: list[tuple]) -> pa.RecordBatch:
        gram, doc, spot = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(gram, kind="stable")
        gram, doc, spot = gram[order], doc[order], spot[order]
        same = gram[1:] == gram[:-1]
        twice = np.append(same, False) | np.append(False, same)
        lead = twice & np.append(True, ~same)
        bucket = (gram >> np.uint64(32)).astype(np.int64) * buckets >> 32
        rows = []
        known, alone = np.flatnonzero(twice), np.flatnonzero(~twice | lead)
        for n, k in enumerate(range(0, len(known), 4096)):
            part = known[k:k + 4096]
            rows.append((int(doc[part[0]] + n) % buckets, True, b"", doc[part].tobytes(), spot[part].tobytes()))
        spot = np.where(lead, -1, spot)  # only tells others that the gram repeats
        for b, i, j in _blocks(bucket[alone]):
            part = alone[i:j]
            rows.append((b, False, gram[part].tobytes(), doc[part].tobytes(), spot[part].tobytes()))
        return _batch(rows, GRAM_BLOCK)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for doc, data in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                if len(data) < length:
                    continue
                gram, at, first, last = anchors(data, length)
                parts.append((gram, np.full(len(gram), doc), pack_spot(at, first, last)))
                size += len(gram)
                if size >= FLUSH_GRAMS:
                    yield flush(parts)
                    parts, size = [], 0
        if parts:
            yield flush(parts)

    return scan


def repeated_spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the grams that occur at least twice among all blocks of a partition."""
    grams, docs, spots = [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            doc, spot = np.frombuffer(row["docs"], np.int64), np.frombuffer(row["spots"], np.int64)
            if row["settled"]:
                yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(spot)], ["id", "spot"])
            else:
                grams.append(np.frombuffer(row["grams"], np.uint64)), docs.append(doc), spots.append(spot)
    if grams:
        gram, doc, spot = map(np.concatenate, (grams, docs, spots))
        order = np.argsort(gram)
        gram, doc, spot = gram[order], doc[order], spot[order]
        start = np.append(0, np.flatnonzero(gram[1:] != gram[:-1]) + 1)
        size = np.diff(np.append(start, len(gram)))
        hit = np.repeat((size > 1) | np.logical_or.reduceat(spot < 0, start), size) & (spot >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(doc[hit]), pa.array(spot[hit])], ["id", "spot"])


def suffix_rows(data: np.ndarray, spot: np.ndarray, length: int) -> np.ndarray:
    """Fixed-width sort keys: gram hash, suffix from the anchor, then the text before it, backwards.

    Bytes are stored plus one (UTF-8 never uses 255), so zero ends a part and no text is ambiguous.
    """
    at, before, after = unpack_spot(spot)
    plus = np.append(data, np.uint8(255)) + np.uint8(1)  # the last entry is zero: beyond the part
    right, left = np.arange(length), np.arange(length - GRAM)
    end = np.where(right < (length - after)[:, None], at[:, None] + right, len(data))
    back = np.where(left < before[:, None], at[:, None] - 1 - left, len(data))
    grams = np.lib.stride_tricks.sliding_window_view(data, GRAM)[at]
    words = np.ascontiguousarray(grams).view("<u8")
    mix = np.zeros(len(at), np.uint64)
    for k in range(GRAM // 8):
        mix = (mix ^ words[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        mix ^= mix >> np.uint64(31)
    return np.hstack([mix.astype(">u8").view(np.uint8).reshape(-1, 8), plus[end], plus[back]])


def shared_prefixes(rows: np.ndarray) -> np.ndarray:
    """Bytes each row shares with the one before; 0 for the first."""
    differ = rows[1:] != rows[:-1]
    return np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])) if len(rows) else np.empty(0, int)


def _sorted_order(rows: np.ndarray) -> np.ndarray:
    return np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")


def suffix_runs(length: int, buckets: int):
    """Texts and their repeated anchors to sorted, front-coded runs, cut at hash ranges."""

    def flush(parts: list[tuple]) -> pa.RecordBatch:
        rows, doc, spot = (np.concatenate(x) for x in zip(*parts))
        early = np.lexsort((spot, doc))
        order = early[_sorted_order(rows[early])]
        rows, doc, spot = rows[order], doc[order], spot[order]
        shared = shared_prefixes(rows)
        copy = shared == rows.shape[1]
        lead = np.maximum.accumulate(np.where(copy, 0, np.arange(len(rows))))
        later = copy & ((doc != doc[lead]) | (spot != spot[lead]))
        out = []
        known = np.flatnonzero(later)
        for n, k in enumerate(range(0, len(known), 4096)):
            part = known[k:k + 4096]
            out.append((int(doc[part[0]] + n) % buckets, True, b"", b"", b"", doc[part].tobytes(), spot[part].tobytes()))
        rows, doc, spot = rows[~copy], doc[~copy], spot[~copy]
        shared = shared_prefixes(rows)
        width = rows.shape[1]
        size = np.where(rows[:, ::-1].any(axis=1), width - (rows[:, ::-1] != 0).argmax(axis=1), 0)
        top = rows[:, :4].astype(np.int64) @ np.array([1 << 24, 1 << 16, 1 << 8, 1])
        place = np.arange(width)
        for b, i, j in _blocks(top * buckets >> 32):
            shared[i] = 0
            tail = (place >= shared[i:j, None]) & (place < size[i:j, None])
            out.append((b, False, shared[i:j].astype(np.uint8).tobytes(), size[i:j].astype(np.uint8).tobytes(),
                        rows[i:j][tail].tobytes(), doc[i:j].tobytes(), spot[i:j].tobytes()))
        return _batch(out, RUN_BLOCK)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            spots = batch.column(2)
            for doc, data, spot in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), spots):
                spot = spot.values.to_numpy()
                at, before, after = unpack_spot(spot)
                spot = spot[at - after + length <= len(data)]
                for k in range(0, len(spot), 20_000):
                    piece = spot[k:k + 20_000]
                    parts.append((suffix_rows(data, piece, length), np.full(len(piece), doc), piece))
                    size += len(piece)
                    if size >= FLUSH_SUFFIXES:
                        yield flush(parts)
                        parts, size = [], 0
        if size:
            yield flush(parts)

    return scan


def decode_run(shared: np.ndarray, size: np.ndarray, tails: bytes, width: int) -> list[bytes]:
    """The sorted rows of a front-coded run, zero-filled to ``width``."""
    rows, last, at = [], b"", 0
    for keep, full in zip(shared.tolist(), size.tolist()):
        more = max(full - keep, 0)
        last = (last[:keep] + tails[at:at + more]).ljust(width, b"\0")
        at += more
        rows.append(last)
    return rows


def first_difference(a: bytes, b: bytes, start: int, width: int) -> int:
    """Where two rows first differ, looking from ``start`` on; ``width`` if nowhere."""
    while start < width:
        x, y = a[start:start + 32], b[start:start + 32]
        if x != y:
            bits = int.from_bytes(x) ^ int.from_bytes(y)
            return start + len(x) - (bits.bit_length() + 7) // 8
        start += 32
    return width


def merge_runs(runs: list[list[bytes]], shared: list[list[int]], width: int) -> tuple[list[int], list[int], list[int]]:
    """Merge sorted runs: ``(run, place in it, prefix shared with the output before)`` in merged order.

    A loser tree whose nodes keep, besides the losing run, the prefix it shares with the winner it
    lost to. Of two contenders the one that shares more with the last output is smaller; only when
    both share equally much are bytes compared, and then from that length on.
    """
    leaves = 1 << max(0, (len(runs) - 1).bit_length())
    places = [0] * leaves
    heads: list[bytes | None] = [r[0] if r else None for r in runs] + [None] * (leaves - len(runs))
    loser, held = [0] * leaves, [0] * leaves
    left = sum(map(len, runs))

    def play(a: int, ha: int, b: int, hb: int) -> tuple[int, int, int, int]:
        """Winner and its shared prefix, loser and the prefix it shares with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, hb, a, 0) if x is None else (a, ha, b, 0)
        if ha != hb:
            return (a, ha, b, hb) if ha > hb else (b, hb, a, ha)
        at = first_difference(x, y, ha, width)
        return (a, ha, b, at) if at == width or x[at] < y[at] else (b, hb, a, at)

    level = [(r, 0) for r in range(leaves)]
    while len(level) > 1:
        base, up = len(level) // 2, []
        for k in range(0, len(level), 2):
            a, ha, b, hb = play(*level[k], *level[k + 1])
            loser[base + k // 2], held[base + k // 2] = b, hb
            up.append((a, ha))
        level = up
    run, keep = level[0]
    out_run, out_place, out_shared = [], [], []
    for _ in range(left):
        place = places[run]
        out_run.append(run), out_place.append(place), out_shared.append(keep)
        places[run] = place = place + 1
        mine = runs[run]
        heads[run], keep = (mine[place], shared[run][place]) if place < len(mine) else (None, 0)
        node = (leaves + run) >> 1
        while node:
            run, keep, loser[node], held[node] = play(run, keep, loser[node], held[node])
            node >>= 1
    return out_run, out_place, out_shared


def repeated_windows(shared: np.ndarray, left: np.ndarray, doc: np.ndarray, spot: np.ndarray, length: int) -> np.ndarray:
    """``[suffix, d]``: whether the window ``d`` bytes before the anchor also starts earlier.

    Suffixes come in merged order. Windows at offset d are equal if the suffixes share their first
    ``length - d`` bytes and the texts before them their last d.
    """
    at, before, after = unpack_spot(spot)
    early = np.lexsort((at, doc))
    back = _sorted_order(left)
    back_shared = shared_prefixes(left[back])
    repeated = np.zeros((len(doc), length - GRAM + 1), bool)
    for d in range(length - GRAM + 1):
        joined = shared >= 8 + length - d
        near = joined | np.append(joined[1:], False)
        mine = early[(near & (after <= d) & (d <= before))[early]]
        if len(mine) < 2:
            continue
        lefts = np.empty(len(doc), np.int64)
        lefts[back] = np.cumsum(back_shared < d)
        key = np.cumsum(~joined)[mine] * (len(doc) + 1) + lefts[mine]
        _, first, group = np.unique(key, return_index=True, return_inverse=True)
        source = mine[first[group]]
        repeated[mine, d] = (doc[source] != doc[mine]) | (at[source] != at[mine])
    return repeated


def merged_spans(length: int):
    """Front-coded runs to the byte spans of repeated windows."""
    width = 8 + 2 * length - GRAM

    def resolve(blocks: list[dict]) -> pa.RecordBatch:
        shared = [np.frombuffer(r["shared"], np.uint8) for r in blocks]
        runs = [decode_run(s, np.frombuffer(r["sizes"], np.uint8), r["tails"], width) for s, r in zip(shared, blocks)]
        run, place, common = map(np.array, merge_runs(runs, [s.tolist() for s in shared], width))
        start = np.append(0, np.cumsum([len(r) for r in runs]))[run] + place
        doc = np.frombuffer(b"".join(r["docs"] for r in blocks), np.int64)[start]
        spot = np.frombuffer(b"".join(r["spots"] for r in blocks), np.int64)[start]
        rows = np.frombuffer(b"".join(b"".join(r) for r in runs), np.uint8).reshape(-1, width)
        return spans(doc, spot, repeated_windows(common, rows[start, 8 + length:], doc, spot, length))

    def spans(doc: np.ndarray, spot: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
        edge = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(edge == 1)
        _, high = np.nonzero(edge == -1)
        at = spot[row] >> 16
        return pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(at - high + 1), pa.array(at - low + length)], ["id", "a", "b"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["settled"]:
                    spot = np.frombuffer(row["spots"], np.int64)
                    at, before, after = unpack_spot(spot)
                    yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["docs"], np.int64)), pa.array(at - before),
                                                      pa.array(at - after + length)], ["id", "a", "b"])
                    continue
                if held and held[0]["bucket"] != row["bucket"]:
                    yield resolve(held)
                    held = []
                held.append(row)
        if held:
            yield resolve(held)

    return scan


def cut(data: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of maximal runs removed."""
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, np.clip(a, 0, len(data)), 1)
    np.add.at(edge, np.clip(b, 0, len(data)), -1)
    gone = np.cumsum(edge[:-1]) > 0
    return data[~gone].tobytes(), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """``(id, text, n_bytes, n_removed, n_spans, kept_sha256)`` for every document.

    ``kept_sha256`` is the digest of the bytes that stay, joined. ``text`` holds them as text; where a
    cut falls inside a character, its remaining bytes are left out. ``length`` lies between 32 and 127.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * parts
    # an id that can't be null keeps the three uses of this exchange alike, so Spark runs it once
    base = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    first = (base.where(F.octet_length("text") >= length).groupBy(F.sha2("text", 256).alias("h"))
             .agg(F.min("id").alias("id")).select(F.coalesce("id", F.lit(NO_ID)).alias("id")).distinct())

    grams = base.join(first, "id", "left_semi").mapInArrow(gram_blocks(length, buckets), GRAM_BLOCK)
    spots = (grams.repartition(parts, "bucket").mapInArrow(repeated_spots, "id long, spot long")
             .groupBy(F.coalesce("id", F.lit(NO_ID)).alias("id")).agg(F.array_sort(F.collect_set("spot")).alias("spots")))
    runs = base.join(spots, "id").select("id", "text", "spots").mapInArrow(suffix_runs(length, buckets), RUN_BLOCK)
    spans = (runs.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(merged_spans(length), SPAN)
             .groupBy(F.coalesce("id", F.lit(NO_ID)).alias("id"))
             .agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, rows = [], []
            for data, original, a, b in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist(), batch.column(3), batch.column(4)):
                if not original and len(data) >= length:
                    rest, runs_ = b"", 1
                elif a.is_valid:
                    rest, runs_ = cut(data, a.values.to_numpy(), b.values.to_numpy())
                else:
                    rest, runs_ = data.tobytes(), 0
                kept.append(rest.decode("utf-8", "ignore"))
                rows.append((len(data), len(data) - len(rest), runs_, hashlib.sha256(rest).hexdigest()))
            numbers = list(zip(*rows)) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.string()), *(pa.array(x, pa.int64()) for x in numbers[:3]), pa.array(numbers[3], pa.string())],
                ["id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    marked = (base.join(first.withColumn("original", F.lit(True)), "id", "left").join(spans, "id", "left")
              .select("id", "text", F.coalesce("original", F.lit(False)).alias("original"), "a", "b"))
    done = marked.mapInArrow(finish, "id long, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return done.select(F.nullif(F.col("id"), F.lit(NO_ID)).alias(id_col), F.col("text").alias(text_col), "n_bytes", "n_removed", "n_spans", "kept_sha256")
