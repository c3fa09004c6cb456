"""SentencePiece ids of whole texts, each distinct marked word segmented once, and back to text.

SentencePiece turns blanks into markers and puts one more before the text. Where no piece has a marker
after another character, none crosses from one word into the next, so a text is the sequence of its marked
words. Spark counts the distinct words of the corpus; those that make up a fair share of it are segmented
once, as a table that goes to all tasks, and every document joins their ids back by position. Most other
words occur once: the task that meets them segments them and remembers them while it runs.

The table is small by construction: at most ``TABLE`` words can each make up one part in ``TABLE`` of the
counted words, and long words stay out. Null and empty texts have no ids. Repeated rows are encoded each;
an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.llm.shared import checkpointed
from haulstar.llm.tokens import UnitTable

MARK = "▁"  # how the model writes a blank; in a text it counts as one
TABLE = 1_000_000
LONGEST = 64
WORD = re.compile(" ( *[^ ]*)")


def default_model() -> str:
    """The model file used unless another is named: byte-pair pieces below TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@cache
def processor(model: bytes):
    """The library's processor. It must keep blanks and characters as they are, and no piece may cross words."""
    from sentencepiece import SentencePieceProcessor

    read = SentencePieceProcessor(model_proto=model)
    crossing = any(MARK in p.lstrip(MARK) for p in map(read.id_to_piece, range(read.get_piece_size())))
    if crossing or read.normalize("ﬁ  é ") != f"{MARK}ﬁ{MARK}{MARK}é{MARK}":
        raise ValueError("the model normalises texts or has pieces that cross words; its texts cannot be encoded by word")
    return read


def marked_words(text: str) -> list[str]:
    """The words of a text, each without its first marker; further blanks before a word belong to it."""
    text = text.replace(MARK, " ")
    return WORD.findall(" " + text) if "  " in text or text[:1] == " " or text[-1:] == " " else text.split(" ")


def segment(model: bytes, words: list[str]) -> list[bytes]:
    """Ids of marked words, four bytes each. The library adds the first marker, but not to an empty text."""
    read = processor(model)
    lone = [read.piece_to_id(MARK)]
    return [array("i", ids if w else lone).tobytes() for w, ids in zip(words, read.encode(words, num_threads=1))]


class WordTable(UnitTable):
    """Words one task has segmented. Few of the rare ones come back, so it stays small beside the given table."""

    LIMIT = 150_000


def frequent_words(text: DataFrame, model: bytes) -> dict[str, bytes]:
    """The table of words that occur often in a column ``text``, with their ids."""
    blanks = F.concat(F.lit(" "), F.translate("text", MARK, " "))
    words = text.where("text <> ''").select(F.explode(F.regexp_extract_all(blanks, F.lit(WORD.pattern), F.lit(1))).alias("word"))
    counted = checkpointed(words.groupBy("word").count().where((F.col("count") > 1) & (F.octet_length("word") <= LONGEST)))
    total = counted.agg(F.sum("count")).first()[0] or 0

    @F.pandas_udf("binary")
    def ids(words: pd.Series) -> pd.Series:
        return pd.Series(segment(model, words.tolist()), dtype=object)

    return dict(counted.where(F.col("count") * TABLE >= total).select("word", ids("word")).toLocalIterator())


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_file: str | None = None,
           back: bool = False) -> DataFrame:
    """``(id, ids)`` for every document, as the library encodes its whole text without begin and end ids.

    With ``back`` a column ``decoded`` holds what the library makes of the ids again, to see what a model would
    learn from. It is made where the ids are, so they do not travel to a second Python process.
    """
    with open(model_file or default_model(), "rb") as file:
        model = file.read()
    known = frequent_words(docs.select(F.col(text_col).alias("text")), model)

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(lambda words: segment(model, words))
        table.LIMIT += 2 * len(known)  # when it is thinned out, half stays, the given words first
        table.update(known)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                words = [marked_words(t) if t else [] for t in part.column(1).to_pylist()]
                table.learn(words)
                found = [b"".join(map(table.__getitem__, w)) for w in words]
                ends = np.cumsum([0] + [len(f) // 4 for f in found])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                texts = [pa.array([as_text(model, np.frombuffer(f, np.int32)) for f in found], pa.string())] if back else []
                yield pa.RecordBatch.from_arrays([part.column(0), ids, *texts], [id_col, "ids", "decoded"][:2 + back])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(join_ids, f"`{id_col}` {id_type}, ids array<int>" + ", decoded string" * back)


def as_text(model: bytes, ids: np.ndarray | None) -> str:
    return "" if ids is None or not len(ids) else processor(model).decode(ids.tolist())


def decode(ids: Column, model_file: str | None = None) -> Column:
    """The text of an array of ids, as the library decodes it; null and empty arrays give an empty text."""
    with open(model_file or default_model(), "rb") as file:
        model = file.read()

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda ids: as_text(model, ids))

    return text(ids)
