"""Quality measures against direct counting; boilerplate lines decide what is depleted."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from haulstar.llm.quality import apply_rules, clean

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside),
            len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_measures_equal_direct_counts(spark):
    rng = random.Random(6)
    texts = [None, "", "\n\n", "a\x85b　c", "x " * 50, "line\nline\n line\n", "<b>#1</b> | 5% & more"]
    texts += [rng.choice([" ", "\n"]).join(f"w{rng.randrange(3 + 40 * (k % 3))}" for _ in range(rng.randrange(60))) for k in range(60)]
    docs = spark.createDataFrame([(k, t, "h", 1) for k, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    got = {r.doc_id: tuple(r)[1:7] for r in apply_rules(docs).collect()}
    assert got == {k: base(t) for k, t in enumerate(texts)}


def test_documents_of_boilerplate_go(spark):
    rng = random.Random(7)
    own = lambda n: " ".join(f"own{rng.randrange(10**9)}" for _ in range(n))
    notice = " ".join(f"notice{k}" for k in range(30))
    rows = [(k, f"{notice}\n{own(60)}", "a") for k in range(40)]
    rows += [(100 + k, f"{notice}\n{own(5)}", "a") for k in range(5)]    # little of their own
    rows += [(200 + k, f"{notice}\n{own(5)}", None) for k in range(5)]   # same line, rare on that host
    copy = own(40)
    rows += [(300 + k, f"{copy}\nand the rest of it", "b") for k in range(60)]  # copies are no boilerplate
    kept = {r.doc_id: r.kept for r in apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {k: not 100 <= k < 200 for k, _, _ in rows}


def test_every_document_with_a_line_counts(spark):
    frame = "\n".join(f"menu entry {k}" for k in range(40))  # documents that share many lines are still different documents
    rows = [(k, f"{frame}\nown{k} text{k}", "a") for k in range(21)] + [(100 + k, f"{frame}\nown{k} text{k}", "b") for k in range(20)]
    kept = {r.doc_id: r.kept for r in apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {k: k >= 100 for k, _, _ in rows}


def test_clean_texts_equal_direct_counts(spark):
    rng = random.Random(8)
    shared = [" ".join(f"Shared{k}x{j}" for j in range(1 + 3 * k)) for k in range(8)]
    texts = [None, ""] + ["\n".join(rng.choice([rng.choice(shared), rng.choice(shared).upper() + " ", " ".join(f"own{rng.random()}" for _ in range(9)), ""])
                                    for _ in range(rng.randrange(12))) for _ in range(150)]
    rows = [(None if k % 7 == 0 else k // 2 if k % 5 == 0 else k + 1000, t, rng.choice(["a", "a", "b", None]), k) for k, t in enumerate(texts + texts[:40])]
    normal = lambda line: " ".join(line.lower().split())
    holders = defaultdict(set)
    for _, text, host, _ in rows:
        for line in (text or "").split("\n"):
            holders[host, normal(line)].add(text)
    want = {}
    for _, text, host, row in rows:
        lines = {normal(x) for x in (text or "").split("\n")} - {""}
        common = {x for x in lines if len(holders[host, x]) > 10}
        words = lambda some: sum(len(x.split()) for x in some)
        if not base(text)[5] and words(common) <= 0.6 * words(lines):
            want[row] = "\n".join(x for x in text.split("\n") if normal(x) not in common)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line int")
    got = clean(docs, max_line_docs=10, max_lost=0.6)
    assert got.columns == docs.columns and {r.line: r.text for r in got.collect()} == want
    assert want and any(want[row] != text for _, text, _, row in rows if row in want)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert apply_rules(empty).count() == clean(empty).count() == 0
