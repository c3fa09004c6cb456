"""Token counts and token ids of texts, worked out once per distinct pre-token.

A byte-level BPE never merges across pre-tokens, and a text falls into units that hold whole
pre-tokens: white space with the word after it. Each task counts the pieces of every distinct unit
once, then looks the units of its documents up and adds. Most of a corpus are repeated words, so the
tokenizer sees a small part of it, and no document moves between machines.

Null and empty texts have no tokens. Texts are read whole; special strings inside texts are treated
as the tokenizer library does by default.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import islice
from pathlib import Path

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the tokenizer's split pattern sees it (Unicode property White_Space).
BLANK = " \t\n\r\f\v\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNIT = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
WIDE_BLANK = re.compile(f" (?:[{BLANK}]|$)")


def units(text: str) -> list[str]:
    """Pieces of a text that the tokenizer treats independently; joined they give the text."""
    if WIDE_BLANK.search(text):
        return UNIT.findall(text)
    first, *rest = text.split(" ")
    return [first, *(" " + w for w in rest)] if first else [" " + w for w in rest]


class UnitTable(dict):
    """What one worker knows about distinct units. Beyond its bound only the units met first stay, as
    common words turn up early."""

    LIMIT = 500_000

    def __init__(self, encode_units: Callable[[list[str]], list]):
        super().__init__()
        self.encode_units = encode_units

    def learn(self, texts: list[list[str]]) -> None:
        if len(self) > self.LIMIT:
            early = dict(islice(self.items(), self.LIMIT // 2))
            self.clear()
            self.update(early)
        new = [unit for unit in set().union(*texts) if unit not in self]
        self.update(zip(new, self.encode_units(new)))


_tables: dict[tuple, UnitTable] = {}


def unit_table(kind: str, tokenizer_json: str, value: Callable[[list[int]], object]) -> UnitTable:
    """The worker's table for a tokenizer, kept from task to task."""
    key = kind, hash(tokenizer_json)
    if key not in _tables:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _tables[key] = UnitTable(lambda new: [value(e.ids) for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)])
    return _tables[key]


def default_tokenizer() -> str:
    """The tokenizer file used unless another is named: a byte-level BPE below TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_parts(texts: pd.Series, size: int = 256) -> Iterator[list[list[str]]]:
    for k in range(0, len(texts), size):
        yield [units(t) if t else [] for t in texts.iloc[k:k + size]]


def token_count(text: Column, tokenizer_file: str | None = None) -> Column:
    """Number of tokens of a text, without special tokens added."""
    tokenizer_json = Path(tokenizer_file or default_tokenizer()).read_text(encoding="utf-8")

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = unit_table("count", tokenizer_json, len)
        for texts in batches:
            totals = []
            for part in in_parts(texts):
                pieces.learn(part)
                totals += [sum(map(pieces.__getitem__, t)) for t in part]
            yield pd.Series(totals, dtype="int64")

    return count(text)
