"""Per-server stateful processors for ``transformWithStateInPandas``.

Spark keeps the state (RocksDB state store) and the timers, checkpoints
both, and calls these processors once per server and micro-batch with
that server's rows as pandas frames.  The per-batch work is vectorised
with NumPy; only a few scalars per server live in state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

ORDER_COLUMNS = ["_ts_us", "kafka_partition", "kafka_offset", "topic"]

RISE_STATE = T.StructType([
    T.StructField("last_ts_us", T.LongType()),
    T.StructField("last_partition", T.IntegerType()),
    T.StructField("last_offset", T.LongType()),
    T.StructField("last_topic", T.StringType()),
    T.StructField("last_count", T.LongType()),
    T.StructField("rise", T.LongType()),
])

KEYED_READING = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("server_id", T.StringType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("alarm_count", T.LongType()),
])

# An alert, or with a NULL rise_count a reading that came too late to count.
RISE_OUTPUT = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("server_id", T.StringType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("alarm_count", T.LongType()),
    T.StructField("rise_count", T.LongType()),
])

PAGE_OUTPUT = T.StructType([*RISE_OUTPUT.fields, T.StructField("held_back", T.LongType())])

TIMER_OUTPUT = T.StructType([
    T.StructField("server_id", T.StringType()),
    T.StructField("fire_ms", T.LongType()),
])


def _micros(ts: pd.Series) -> np.ndarray:
    values = pd.to_datetime(ts, utc=True)
    return values.dt.tz_convert(None).to_numpy(dtype="datetime64[us]").astype("int64")


def _after(pdf: pd.DataFrame, state) -> np.ndarray:
    """Rows whose order key is strictly after the stored one (vectorised)."""
    ts = pdf["_ts_us"].to_numpy()
    part = pdf["kafka_partition"].to_numpy()
    off = pdf["kafka_offset"].to_numpy()
    topic = pdf["topic"].to_numpy(dtype=object)
    l_ts, l_part, l_off, l_topic = state[0], state[1], state[2], state[3]
    return (ts > l_ts) | ((ts == l_ts) & ((part > l_part) | ((part == l_part) & (
        (off > l_off) | ((off == l_off) & (topic > l_topic))))))


def _same_message(pdf: pd.DataFrame, state) -> np.ndarray:
    return ((pdf["kafka_partition"] == state[1]) & (pdf["kafka_offset"] == state[2]) & (pdf["topic"] == state[3])).to_numpy()


def rise_lengths(counts: np.ndarray, prev_count: int | None, carry: int) -> np.ndarray:
    """Run lengths of strict rises for ``counts`` continuing a previous run.

    ``prev_count`` is the count before the first element (None at a
    server's first message) and ``carry`` the rise count it had.
    """
    n = len(counts)
    idx = np.arange(n)
    rises = np.empty(n, dtype=bool)
    rises[0] = prev_count is not None and counts[0] > prev_count
    if n > 1:
        rises[1:] = counts[1:] > counts[:-1]
    last_reset = np.maximum.accumulate(np.where(rises, -1, idx))
    return np.where(last_reset >= 0, idx - last_reset, carry + idx + 1).astype("int64")


class RisingAlarmTracker(StatefulProcessor):
    """Rising-alarm detection with the run carried across micro-batches.

    State per server: the order key of its last message, its count and the
    current rise count.  A copy of that message is skipped, so a restart never
    double-counts.  Older readings cannot join a run that has moved on; they
    come out with a NULL ``rise_count``.  The order needs all of a server's rows
    of a micro-batch at once, so bound micro-batches at the source.  The state
    expires ``forget_after_ms`` after the server's last message, if given.
    """

    def __init__(self, rises: int = 3, forget_after_ms: int | None = None):
        self.rises = int(rises)
        self.forget_after_ms = forget_after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.run = handle.getValueState("run", RISE_STATE, self.forget_after_ms)

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        pdf["_ts_us"] = _micros(pdf["kafka_ts"])
        pdf = pdf.sort_values(ORDER_COLUMNS, kind="mergesort")
        pdf = pdf.drop_duplicates(["topic", "kafka_partition", "kafka_offset"], keep="first")
        state = self.run.get() if self.run.exists() else None
        if state is not None:
            after = _after(pdf, state)
            overtaken = pdf[~after & ~_same_message(pdf, state)].copy()
            if not overtaken.empty:
                overtaken["rise_count"] = pd.array([None] * len(overtaken), dtype="Int64")
                yield overtaken[[f.name for f in RISE_OUTPUT.fields]]
            pdf = pdf[after].copy()
        if pdf.empty:
            return
        counts = pdf["alarm_count"].to_numpy(dtype="int64")
        prev = None if state is None else int(state[4])
        carry = 0 if state is None else int(state[5])
        pdf["rise_count"] = rise_lengths(counts, prev, carry)
        tail = pdf.iloc[-1]
        self.run.update((int(tail["_ts_us"]), int(tail["kafka_partition"]), int(tail["kafka_offset"]),
                         str(tail["topic"]), int(tail["alarm_count"]), int(tail["rise_count"])))
        hits = pdf[pdf["rise_count"] >= self.rises]
        if not hits.empty:
            yield hits[[f.name for f in RISE_OUTPUT.fields]]

    def close(self) -> None:
        pass


class ArrivalTimers(StatefulProcessor):
    """Job 1's processing-time timers: ``delay_ms`` after each arrival.

    ``cancel="none"``: every timer fires.  ``cancel="previous"``: a new
    arrival deletes the server's pending timer first (silence detection),
    so a timer fires only when the server stayed quiet for ``delay_ms``.
    State is released when a timer fires.  Processing time is fixed per
    micro-batch, so a server's arrivals within one batch share one timer.
    """

    def __init__(self, delay_ms: int = 1000, cancel: str = "none"):
        if cancel not in ("none", "previous"):
            raise ValueError("cancel must be 'none' or 'previous'")
        self.delay_ms = int(delay_ms)
        self.cancel = cancel

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getValueState("pending", T.StructType([T.StructField("fire_ms", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        for _ in rows:
            pass
        fire_ms = timerValues.getCurrentProcessingTimeInMs() + self.delay_ms
        if self.cancel == "previous" and self.pending.exists():
            self.handle.deleteTimer(int(self.pending.get()[0]))
        self.handle.registerTimer(fire_ms)
        self.pending.update((fire_ms,))
        return iter([])

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        fired_ms = expiredTimerInfo.getExpiryTimeInMs()
        if self.pending.exists() and int(self.pending.get()[0]) == fired_ms:
            self.pending.clear()
        yield pd.DataFrame({"server_id": [key[0]], "fire_ms": [fired_ms]})

    def close(self) -> None:
        pass
