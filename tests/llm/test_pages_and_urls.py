"""Main text of made-up pages, and block lists as they stood at fetch time."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from haulstar.llm.url_lists import judge_captures

PAGES = "page_id long, url string, html string"


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    entries = spark.createDataFrame(
        [("bad.example", day(10), True, "adult"), ("bad.example", day(20), False, "adult"), ("bad.example", day(30), True, "adult"),
         ("ok.example/spam/", day(5), True, "phishing"), (None, day(0), True, "adult"), ("ok.example", None, True, "adult"),
         ("tie.example", day(1), False, "adult"), ("tie.example", day(1), True, "adult")],
        "pattern string, changed_at timestamp, listed boolean, category string")
    cases = [("https://bad.example/a", 9, []), ("http://WWW.bad.example:80/a", 10, ["adult"]), ("https://bad.example", 20, []),
             ("https://bad.example/", 99, ["adult"]), ("https://notbad.example/", 99, []), ("https://ok.example/spam/x?q", 6, ["phishing"]),
             ("https://ok.example/spamming", 6, []), ("https://tie.example/", 2, ["adult"]), (None, 6, [])]
    captures = spark.createDataFrame([(k, u, day(n)) for k, (u, n, _) in enumerate(cases)] + [(99, "https://bad.example/", None)],
                                     "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: (r.categories, r.kept) for r in judge_captures(captures, entries).collect()}
    assert got == {k: (c, not c) for k, (_, _, c) in enumerate(cases)} | {99: ([], True)}
    assert judge_captures(captures.where("false"), entries).count() == 0
    assert judge_captures(captures, entries.where("false")).where("kept").count() == len(cases) + 1
