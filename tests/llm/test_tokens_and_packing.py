"""Token counts against the tokenizer itself; packing as an exact round trip."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulstar.llm.byte_pairs import TextEncoder
from haulstar.llm.packing import pack
from haulstar.llm.tokens import default_tokenizer, token_count

ODD = [None, "", " ", "  \n ", "a  b", "it's ok...  <|endoftext|>x", "　 x\x85 y ", "a\x1cb \x1d c", "café naïve 日本語 \U0001f600",
       "x" * 3000, "tab\tand\r\nbreak", " leading and trailing "]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["cargo", "Rotterdam,", "lane-7", "12.5%", "(late)", "d'accord"]
    texts = ODD + [" ".join(rng.choice(words) for _ in range(rng.choice([3, 40, 300, 2500]))) for _ in range(60)]
    return list(enumerate(texts)) + [(12, texts[12])]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_tokenizer(spark, rows, ids_of):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = docs.select("text", token_count(F.col("text")).alias("n")).collect()
    assert [r.n for r in got] == [len(ids_of(r.text)) for r in got]


def test_both_libraries_give_the_same_ids(ids_of):
    encode = TextEncoder(Path(default_tokenizer()).read_text(encoding="utf-8"))
    rng = random.Random(8)
    letters = "aab é日\u00a0\x85\u3000 \t\n.,'s12|<>\U0001f600\u0301"
    texts = [t for t in ODD if t is not None] + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)]
    texts += ["日本" * 30_000, " " * 50_000 + "x", "\n" * 50_000, "<|endoftext|>" * 3 + " <|endoftext|"]
    assert all(encode(t).tolist() == ids_of(t) for t in texts)


def best_fit(lengths: list[int], size: int) -> int:
    gaps = []
    for n in sorted(lengths, reverse=True):
        fit = min((g for g in gaps if g >= n), default=None)
        if fit is not None:
            gaps.remove(fit)
        gaps.append((size if fit is None else fit) - n)
    return len(gaps)


def test_packing_is_whole_and_tight(spark, rows, ids_of):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as length", "3 as rank")
    packed = pack(docs).collect()
    pieces, places = defaultdict(set), defaultdict(list)
    for r in packed:
        pieces[r.doc_id].add((r.piece, r.start, r.length, r.ids_crc32))
        places[r.sequence_id].append((r.offset, r.length))
    for doc, text in rows:
        ids = np.array(ids_of(text) + [2], "<u4")
        mine = sorted(pieces[doc])
        assert [p[0] for p in mine] == list(range(len(mine))) and sum(p[2] for p in mine) == len(ids)
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == crc for _, s, n, crc in mine)
        assert all(n == 1024 for _, _, n, _ in mine[1:])
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(places) == best_fit([r.length for r in packed], 1024)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
