"""Periodic runs of words: stretches in which the same few words come again and again.

The dictionary of basic factors names every factor (stretch of words) whose length is a power of two:
equal factors get equal names, built from the names of their halves. In a run of period q, some factor
of the largest such length below q occurs once a period, so its successor occurrences lie q words apart,
within twice its length, and form an arithmetic progression. Each progression proposes its step as a
period; comparing names then extends it to the whole run, and equal runs are kept once.

Words are what ASCII white space separates. Null and empty texts have no words and no runs. Repeated
rows are judged alike; an empty table gives an empty result. One text is held in memory whole, with a
few bytes for every word and factor length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_TIMES = 4
RUNS = "n_words long, runs array<struct<start:long, length:long, period:long>>, collapsed string"


def progressions(at: np.ndarray, gap: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First places and steps of progressions among factors of ``size`` words.

    ``at`` holds places that have a successor and ``gap`` the distance to the next occurrence for every place.
    """
    step = gap[at]
    near = (step <= 2 * size) & ((step > size) | (size == 1))
    at, step = at[near], step[near]
    goes_on = (gap[at + step] == step) & ((at < step) | (gap[at - step] != step))
    return at[goes_on], step[goes_on]


def name_factors(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Names per factor length (1, 2, 4, ...), and all proposed runs as places and periods.

    Factors that occur once get a negative name of their own, so only repeated ones are sorted again
    for the next length. The last entry of each list of names stands for the end of the words.
    """
    n, size = len(words), 1
    alone = -1 - np.arange(n + 1, dtype=np.int32)
    active, key = np.arange(n), words.astype(np.int64)
    levels, places, periods = [], [], []
    while len(active):
        order = np.argsort(key, kind="stable")
        at, key = active[order], key[order]
        same = key[1:] == key[:-1]
        again = np.append(same, False) | np.append(False, same)
        names = alone.copy()
        names[at[again]] = np.cumsum(np.append(True, ~same))[again]
        gap = np.zeros(n, np.int64)
        gap[at[:-1][same]] = np.diff(at)[same]
        levels.append(names)
        found = progressions(np.flatnonzero(gap), gap, size)
        places.append(found[0])
        periods.append(found[1])
        active = np.flatnonzero(names[:max(0, n - size)] >= 0)
        active = active[names[active + size] >= 0]
        key = names[active].astype(np.int64) * (n + 1) + names[active + size]
        size *= 2
    return levels, np.concatenate([np.empty(0, np.int64), *places]), np.concatenate([np.empty(0, np.int64), *periods])


def find_runs(words: np.ndarray, least_length: int = 6, times: int = LEAST_TIMES) -> np.ndarray:
    """Rows ``(start, length, period)``, sorted, of all maximal runs that last ``times`` periods and ``least_length`` words."""
    levels, start, period = name_factors(words)
    end = start.copy()
    for k, names in reversed(list(enumerate(levels))):
        end += (names[end] == names[end + period]) << k
        left = np.maximum(start - (1 << k), 0)
        start = np.where((start >= 1 << k) & (names[left] == names[left + period]), left, start)
    length = end + period - start
    long = length >= np.maximum(least_length, times * period)
    return np.unique(np.column_stack([start, length, period])[long], axis=0)


def runs_of(texts: list[str | None], least_length: int, times: int) -> list[tuple]:
    """``(words, runs, text without the repeats)`` per text. The texts are searched together, with a mark
    that occurs nowhere else after each."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    number = {w: k for k, w in enumerate(set().union(*split))}
    words = np.concatenate([np.array([*map(number.__getitem__, s), len(number) + k], np.int64) for k, s in enumerate(split)])
    first = np.cumsum([0] + [len(s) + 1 for s in split])
    runs = find_runs(words, least_length, times)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edge[:-1]) == 0
    cuts = np.searchsorted(runs[:, 0], first)
    rows = []
    for k, s in enumerate(split):
        mine = runs[cuts[k]:cuts[k + 1]] - (first[k], 0, 0)
        left = s if not len(mine) else [w for w, stays in zip(s, kept[first[k]:].tolist()) if stays]
        rows.append((len(s), [dict(zip(("start", "length", "period"), r)) for r in mine.tolist()],
                     b" ".join(left).decode("utf-8", "surrogatepass")))
    return rows


def periodic_runs(text: Column, least_length: int = 6, times: int = LEAST_TIMES) -> Column:
    """A struct with ``n_words``, the ``runs`` sorted by start and period, and the text ``collapsed`` to one period of
    each run, its words joined by single blanks. Runs that last fewer than four periods are not looked for."""
    if times < LEAST_TIMES:
        raise ValueError(f"runs must last at least {LEAST_TIMES} periods")

    @F.pandas_udf(RUNS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [r for k in range(0, len(texts), 256) for r in runs_of(texts.iloc[k:k + 256].tolist(), least_length, times)]
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return search(text)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, runs, collapsed)`` for every document."""
    return docs.select(F.col(id_col), periodic_runs(F.col(text_col)).alias("found")).select(id_col, "found.*")
