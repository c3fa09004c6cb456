"""Ranked lexical search of whole documents, best-first over intervals bounded by range maxima.

One pass over the texts keeps, for every document, how often it holds each term that some query asks
for; corpus counts follow from that. Documents are then searched in blocks where they lie. A block has
one posting list per term, and over all lists a sparse table that gives the greatest impact between any
two places. For a query, the maxima of its terms over an interval of documents add up to a bound for
every document in it. The intervals with the greatest bounds come first; each is split at the document
of greatest impact, which is scored exactly, and intervals that cannot reach the best found so far are
dropped. Tasks return at most the k best per query, and these are merged by score.

Terms are the longest stretches of ASCII letters and digits and of all characters beyond ASCII; only A-Z
are lowered. A query's terms count once each. Null and empty texts have no terms: such documents do not
count and such queries find nothing. Query rows with the same id are one query with the terms of all its texts.
Repeated documents are ranked each; ones without an id come last among equal scores. An empty table gives an
empty result. Queries are taken in blocks of bounded text, each against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstar.llm.shared import checkpointed, spread

TERM_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
BLOCK_DOCS = 4096
QUERY_CHARS = 4_000_000
INTERVALS = 64
SALTS = 32


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def count_terms(number: dict[bytes, int]):
    """Rows ``(id, text)`` to ``(id, n, term, tf)``: all terms of a text, and the asked ones with their frequency."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, term, tf = [], [0], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                held = Counter(map(number.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                term += held.keys()
                tf += held.values()
                ends.append(len(term))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (term, tf)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "n", "term", "tf"])

    return count


class PostingLists:
    """Posting lists of one block of documents, end to end, with a sparse table of range maxima.

    A posting is one number, its impact times the number of documents plus its document, so a maximum also
    tells where it lies.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, docs: int, terms: int):
        self.docs = docs
        key = term * docs + doc
        order = np.argsort(key)
        self.key = np.append(key[order], -1)
        self.first = np.searchsorted(key[order], np.arange(terms + 1) * docs)
        rows = [(impact * docs + doc)[order]]
        for k in range(int(np.diff(self.first).max(initial=1)).bit_length() - 1):
            row = rows[-1].copy()
            np.maximum(row[:-1 << k], rows[-1][1 << k:], out=row[:-1 << k])
            rows.append(row)
        self.best = np.stack(rows)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Greatest posting at places from ``low`` up to before ``high``."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        return np.maximum(self.best[level, low], self.best[level, high - (1 << level)])

    def search(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them the ``k`` best with all that equal the last; none below ``least``."""
        low, high = self.first[terms], self.first[terms + 1]
        low, high = low[low < high], high[low < high]
        interval = np.zeros(len(low), np.int64)  # the interval to which each stretch of a posting list belongs
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while len(low):
            starts = np.flatnonzero(np.append(True, interval[1:] != interval[:-1]))
            size = np.diff(np.append(starts, len(low)))
            peak = self.greatest(low, high)
            bound = np.add.reduceat(peak // self.docs, starts)
            at = np.maximum.reduceat(peak, starts) % self.docs
            if len(scores) >= k:
                least = max(least, np.partition(scores, -k)[-k])
            hopeful = bound >= least
            chosen = hopeful.copy()
            if hopeful.sum() > INTERVALS:
                chosen &= bound >= np.partition(bound, -INTERVALS)[-INTERVALS]
            waits = np.repeat(hopeful & ~chosen, size)
            now = np.repeat(chosen, size)
            a, b, name, split = low[now], high[now], interval[now], np.repeat(at, size)[now]
            goal = self.key[a] // self.docs * self.docs + split
            place = np.clip(np.searchsorted(self.key[:-1], goal), a, b)
            hit = self.key[place] == goal
            impact = np.where(hit, self.best[0][np.minimum(place, len(self.key) - 2)] // self.docs, 0)
            if len(a):
                docs = np.append(docs, at[chosen])
                scores = np.append(scores, np.add.reduceat(impact, np.flatnonzero(np.append(True, name[1:] != name[:-1]))))
            low = np.concatenate([low[waits], a, place + hit])
            high = np.concatenate([high[waits], place, b])
            interval = np.concatenate([3 * interval[waits], 3 * name + 1, 3 * name + 2])
            some = low < high
            order = np.argsort(interval[some], kind="stable")
            low, high = low[some][order], high[some][order]
            interval = np.cumsum(np.append(0, np.diff(interval[some][order]) != 0))
        good = scores >= least
        return docs[good], scores[good]


def search_blocks(queries: list[np.ndarray], weight: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Rows ``(id, n, term, tf)`` to ``(query, id, score)``: the task's ``k`` best documents per query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                ids, n, term, tf = (c for c in batch.slice(start, BLOCK_DOCS).columns)
                held = np.diff(term.offsets.to_numpy())
                term, tf = term.flatten().to_numpy().astype(np.int64), tf.flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(ids)), held)
                longer = 50 + 50 * n.to_numpy() * n_docs // max(n_terms, 1)
                impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * longer[doc]))
                counts = impact > 0
                lists = PostingLists(term[counts], doc[counts], impact[counts], len(ids), len(weight))
                for q, terms in enumerate(queries):
                    docs, scores = lists.search(terms, k, best[q][-1][0] if len(best[q]) == k else 1)
                    if len(docs):
                        found = best[q] + list(zip(scores.tolist(), ids.take(pa.array(docs)).to_pylist()))
                        best[q] = sorted(found, key=lambda r: (-r[0], r[1] is None, r[1]))[:k]
        rows = [(q, doc, score) for q, found in enumerate(best) for score, doc in found]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), pa.array(columns[1], id_type), pa.array(columns[2], pa.int64())], ["query", "id", "score"])

    return search


def _first(rows: DataFrame, k: int, *group: str) -> DataFrame:
    best_first = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return rows.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """One block of queries, whose texts fit the driver and every task."""
    spark = docs.sparkSession
    asked = items.groupBy("item").agg(F.array_join(F.collect_set("text"), " ").alias("text")).collect()
    number: dict[bytes, int] = {}
    queries = [np.unique([number.setdefault(t, len(number)) for t in terms_of(r.text)]).astype(np.int64) for r in asked]
    id_type = docs.schema["id"].dataType.simpleString()
    counted = checkpointed(docs.select("id", "text").mapInArrow(
        count_terms(number), f"id {id_type}, n long, term array<int>, tf array<int>"))
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(number), np.int64)
    for term, df in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    found = counted.mapInArrow(search_blocks(queries, weight, n_docs, n_terms, k), f"query int, id {id_type}, score long")
    best = _first(_first(found.withColumn("salt", spread(F.col("id"), SALTS)), k, "query", "salt"), k, "query")
    names = spark.createDataFrame([(q, r["item"]) for q, r in enumerate(asked)], f"query int, item {items.schema['item'].dataType.simpleString()}")
    return best.join(F.broadcast(names), "query").select("item", "rank", "id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item, rank, id, score)``: the ``k`` best documents with a score above 0 for each query item.

    A term weighs floor(1000 ln((2N + 2) / (2df + 1))). In a document of n terms that holds it tf times, it
    counts tf / (tf + m / 50) of that, where m = 50 + 50n / (mean n); scores are whole numbers.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    found = None
    for block in range(blocks):
        part = _search(docs, items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), k)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
