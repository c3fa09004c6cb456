"""Quality rules for documents: within-text repetition and cross-document line frequency.

The base rules look at one text: too few words, or too many words inside repeated 8-word windows.
The corpus rule looks at lines. A line that occurs in many documents of one host is boilerplate; a
document that is mostly such lines has nothing of its own and is rejected. What is kept can be had without
those lines (``clean``). Copies of one page must
not make each other's lines look like boilerplate, so documents of a host with the same text count once.

Null and empty texts have no words and fail the base rules. A null host is a host of its own.
Repeated rows are judged alike and count once. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.llm.shared import checkpointed, spread, with_row_key

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
WINDOW = 8
SALTS = 16
ROW, GONE = "_quality_row", "_quality_lines"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "digest binary, lines array<struct<line:long, words:int>>")


def repeated_words(words: list[bytes]) -> int:
    """Words inside 8-word windows that occur twice or more in the text, first occurrences included."""
    if len(words) <= WINDOW:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for step in (1, 2, 4):
        h = (h[:-step] * np.uint64(0x9E3779B97F4A7C15) ^ h[:-step] >> np.uint64(31)) + h[step:]
    order = np.argsort(h, kind="stable")
    same = h[order][1:] == h[order][:-1]
    if not same.any():
        return 0
    twice = order[np.append(same, False) | np.append(False, same)]
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + WINDOW, -1)
    return int((np.cumsum(edge) > 0).sum())


def line_words(text: str) -> list[list[bytes]]:
    return [line.split() for line in text.lower().encode("utf-8", "surrogatepass").split(b"\n")]


def line_hash(words: list[bytes]) -> int:
    """Hash of a line in lower case with single blanks."""
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - 2**63


def line_hashes(text: str) -> dict[int, int]:
    """Words per distinct line."""
    return {line_hash(words): len(words) for words in line_words(text) if words}


def without_lines(text: str, hashes: set[int]) -> str:
    """A text without the lines of given hashes. Blank lines stay."""
    return "\n".join(line for line, words in zip(text.split("\n"), line_words(text)) if not words or line_hash(words) not in hashes)


def measure(text: str | None) -> tuple:
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            xxhash.xxh3_128_digest(data), [{"line": h, "words": n} for h, n in line_hashes(text).items()])


def measures(text: Column) -> Column:
    names = [f.split()[0] for f in MEASURES.split(", lines")[0].split(", ")] + ["lines"]

    @F.pandas_udf(MEASURES)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=names)

    return judge(text)


def _judge(docs: DataFrame, id_col: str, text_col: str, host_col: str, min_words: int, max_repeated: int, max_line_docs: int,
           max_lost: float) -> tuple[DataFrame, DataFrame]:
    """Verdicts by ``id``, and the boilerplate lines ``(id, line, words)`` they rest on."""
    rows = checkpointed(docs.select(F.col(id_col).alias("id"), F.struct(F.col(host_col).alias("name")).alias("host"),
                                    measures(F.col(text_col)).alias("m")).select("id", "host", "m.*"))
    lines = rows.select("id", "host", F.inline("lines"))
    common = (rows.select("host", "digest", "lines").dropDuplicates(["host", "digest"]).select("host", F.inline("lines"))
              .groupBy("host", "line").count()
              .where(F.col("count") > max_line_docs)
              .select("host", "line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    boilerplate = (lines.withColumn("salt", spread(F.col("id"), SALTS)).join(common, ["host", "line", "salt"])
                   .select("id", "line", "words").distinct())
    lost = boilerplate.groupBy("id").agg(F.sum("words").alias("boilerplate_words"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    held = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    judged = (rows.withColumn("held", held).drop("lines", "host", "digest").join(lost, "id", "left")
              .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
              .withColumn("base_failed", failed))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("boilerplate_words") <= max_lost * F.col("held"))), boilerplate


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                min_words: int = 20, max_repeated: int = 30, max_line_docs: int = 20, max_lost: float = 0.5) -> DataFrame:
    """``(id, measures, base_failed, boilerplate_words, kept)`` for every document.

    ``max_repeated`` is a percentage of the words. A line is boilerplate on a host when more
    than ``max_line_docs`` documents with different texts hold it; a document whose boilerplate lines hold
    more than the share ``max_lost`` of its distinct lines' words is depleted.
    """
    judged, _ = _judge(docs, id_col, text_col, host_col, min_words, max_repeated, max_line_docs, max_lost)
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "boilerplate_words")


def clean(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          min_words: int = 20, max_repeated: int = 30, max_line_docs: int = 20, max_lost: float = 0.5) -> DataFrame:
    """The documents that pass the rules of ``apply_rules``, without their boilerplate lines.

    Columns stay as they are. Documents without an id and different ones that share an id are told apart; of
    rows that repeat such an id in every column, one is left.
    """
    keyed = with_row_key(docs, id_col, ROW)
    judged, boilerplate = _judge(keyed, ROW, text_col, host_col, min_words, max_repeated, max_line_docs, max_lost)
    found = boilerplate.groupBy(F.col("id").alias(ROW)).agg(F.collect_set("line").alias(GONE))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([t if lines is None else without_lines(t, set(lines)) for t, lines in zip(texts, gone)], dtype=object)

    return (keyed.join(judged.where("kept").select(F.col("id").alias(ROW)), ROW).join(found, ROW, "left")
            .withColumn(text_col, cut(F.col(text_col), F.col(GONE))).select(*[F.col(f"`{c}`") for c in docs.columns]))
