"""Stateful streams that judge rows in order of event time, once nothing on time can still arrive.

A row has an event time, an arrival time and a due time up to which rows like it are waited for. The clock
of a stream is the latest arrival it has read. When the clock passes the due time of a row, every row that
came in time is there, so the row is settled: it is handed on with the others in event order, exactly once,
and nothing that arrives later can change what follows from it. What arrives too late is never dropped here;
jobs send such rows to a side table first.

Messages may arrive out of order by ``SLACK``. A stream that ends has to say so, or its last rows wait for
ever: ``end_messages`` adds a last message that moves the clock past every due time.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from haulstar import schemas
from haulstar.functions.time import instant

SLACK = dt.timedelta(minutes=1)
END = dt.datetime(2200, 1, 1)
END_US = int(END.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
# The last message reads as an alert of no truck and no carrier, so it passes all filters on the way to the clock.
END_BODY = '{"event_type": "harsh_brake"}'

Columns = dict[str, np.ndarray]
Fold = Callable[[tuple, Columns, object, int], tuple[dict | None, object, int | None]]


def end_messages(spark: SparkSession, folder: str) -> None:
    """Add the message that ends all waiting to a folder of captures. Nothing may follow it."""
    last = spark.range(1).select(F.lit(-1).cast("long").alias("seq"), instant(END + dt.timedelta(days=1)).alias("enqueued_at"),
                                 F.lit(0).alias("hub_partition"), F.lit(END_BODY).alias("body"))
    last.select(*schemas.PING_MESSAGES.fieldNames()).coalesce(1).write.mode("append").parquet(folder)


def is_end(arrived: str = "enqueued_at") -> Column:
    return F.col(arrived) >= instant(END)


def _keeper(fold: Fold, columns: list[str]):
    """The state of a key: its rows that are not due yet, and whatever the fold carries on, as JSON text.

    There are many keys with few rows each, so rows are plain arrays: building data frames would cost more than the work.
    """

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        clock = state.getCurrentWatermarkMs() * 1000
        rows, carried = json.loads(state.get[0]) if state.exists else (None, None)
        parts = [{c: np.array(rows[c]) for c in columns}] if rows else []
        for batch in batches:
            timed = batch["at"].notna().to_numpy()
            if timed.any():
                parts.append({c: batch[c].to_numpy()[timed] for c in columns})
        if not parts and carried is None:
            return
        waiting = {c: np.concatenate([part[c] for part in parts]) if parts else np.empty(0) for c in columns}
        waiting |= {c: waiting[c].astype(np.int64) for c in ("at", "due")}
        due = waiting["due"] <= clock
        out = wake = None
        if due.any() or carried is not None:
            order = np.flatnonzero(due)[np.argsort(waiting["at"][due], kind="stable")]
            out, carried, wake = fold(key, {c: values[order] for c, values in waiting.items()}, carried, clock)
        left = {c: values[~due] for c, values in waiting.items()}
        if len(left["due"]) or carried is not None:
            state.update((json.dumps([{c: v.tolist() for c, v in left.items()} if len(left["due"]) else None, carried]),))
            times = ([int(left["due"].min())] if len(left["due"]) else []) + ([wake] if wake else [])
            if times:
                state.setTimeoutTimestamp(max(min(times), clock) // 1000 + 1)
        elif state.exists:
            state.remove()
        if out is not None:
            yield pd.DataFrame(out)

    return update


def settle(rows: DataFrame, keys: list[str], fold: Fold, result: str, arrived: str = "enqueued_at") -> DataFrame:
    """Hand the settled rows of each key to ``fold(key, rows, carried, clock)``.

    ``rows`` needs the event time ``at`` and the time ``due`` in microseconds, and the arrival time. The fold
    gets the columns of the rows that have become due, in event order, with what it returned last time as
    ``carried`` (None at first), and returns the columns of the output or None, what to carry on, and when to be
    called again without new rows, if it must be. ``carried`` has to fit JSON. Timestamps of the ``result`` are
    given in microseconds. Once the stream has ended the clock is past ``END_US``.
    """
    columns = [c for c in rows.columns if c not in keys and c != arrived]
    timed = rows.withWatermark(arrived, f"{int(SLACK.total_seconds())} seconds")
    fields = T.StructType.fromDDL(result).fields
    instants = {f.name for f in fields if isinstance(f.dataType, T.TimestampType)}
    given = T.StructType([T.StructField(f.name, T.LongType() if f.name in instants else f.dataType) for f in fields])
    settled = timed.groupBy(*keys).applyInPandasWithState(
        _keeper(fold, columns), given, "state string", "append", GroupStateTimeout.EventTimeTimeout)
    return settled.select(*[F.timestamp_micros(f.name).alias(f.name) if f.name in instants else F.col(f.name) for f in fields])
