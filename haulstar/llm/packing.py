"""Bulk-synchronous best-fit packing of documents into sequences of a fixed number of tokens.

Documents are cut into pieces of at most one sequence, then packed longest first. One superstep
places all pieces of one length: sorted by size, pieces and gaps form runs of equal entries, and a
sweep gives each piece its successor, the smallest gap that still holds it. Which piece of a run
takes which gap follows from its rank, so there are no conflicts to retry; gaps are then updated for
the next superstep. The sweep needs only how many pieces each length has (never more numbers than a
sequence has tokens); ranks and places are worked out on the pieces where they lie.

Null and empty texts count as the end mark alone. Repeated rows are packed like any other. An empty
table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.llm.byte_pairs import text_encoder
from haulstar.llm.shared import checkpointed, spread
from haulstar.llm.tokens import default_tokenizer

PIECES = "array<struct<piece:int, start:long, length:long, ids_crc32:long>>"


def cut_pieces(ids: bytes, size: int) -> list[dict]:
    """Pieces of at most ``size`` ids (four bytes each); only the first may be shorter."""
    total = len(ids) // 4
    first = total % size or size
    bounds = [0, *range(first, total + 1, size)]
    return [{"piece": n, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def document_pieces(docs: DataFrame, id_col: str, text_col: str, size: int, end_id: int, tokenizer_file: str | None) -> DataFrame:
    tokenizer_json = Path(tokenizer_file or default_tokenizer()).read_text(encoding="utf-8")
    end = np.uint32(end_id).tobytes()

    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids_of = text_encoder(tokenizer_json)
        for texts in batches:
            yield pd.Series([cut_pieces(ids_of(t).tobytes() + end if t else end, size) for t in texts])

    return docs.select(F.col(id_col).alias("id"), F.inline(pieces(F.col(text_col))))


def sweep(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest pieces first, over runs of equal pieces and equal gaps.

    Returns placements ``(length, first rank, end rank, first sequence, pieces per sequence, offset)``:
    the pieces of a length with ranks in that range fill consecutive sequences from that offset on.
    """
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, number of sequences), sorted
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            k = bisect_left(gaps, (length,))
            if k < len(gaps):
                gap, first, many = gaps.pop(k)
            else:
                gap, first, many = size, opened, -(-(end - rank) // (size // length))
                opened += many
            each = gap // length
            full = min(many, (end - rank) // each)
            groups = [(full, each)] if full else []
            if full < many and (rest := end - rank - full * each):
                groups.append((1, rest))
            for sequences, here in groups:
                placed.append((length, rank, rank + sequences * here, first, here, size - gap))
                if gap > here * length:
                    insort(gaps, (gap - here * length, first, sequences))
                rank, first, many = rank + sequences * here, first + sequences, many - sequences
            if many:
                insort(gaps, (gap, first, many))
    return placed


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 1024, end_id: int = 2,
         tokenizer_file: str | None = None) -> DataFrame:
    """``(id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of every document."""
    pieces = checkpointed(document_pieces(docs, id_col, text_col, size, end_id, tokenizer_file))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placed = docs.sparkSession.createDataFrame(
        sweep(counts, size), "length long, low long, high long, first long, each long, base long")

    # rank of a piece among those of its length: a salt splits common lengths over tasks
    salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("salt", spread(F.struct("id", "piece"), salts))
    before = salted.groupBy("length", "salt").count().selectExpr(
        "length", "salt", "sum(count) over (partition by length order by salt) - count as skipped")
    ranked = salted.join(before, ["length", "salt"]).selectExpr(
        "*", "skipped + row_number() over (partition by length, salt order by id, piece, ids_crc32) - 1 as rank")
    # at most a few placements per length, whatever the number of documents
    found = ranked.join(F.broadcast(placed), "length").where("rank >= low and rank < high")
    return found.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                        F.expr("first + (rank - low) div each").alias("sequence_id"),
                        F.expr("base + (rank - low) % each * length").alias("offset"))
