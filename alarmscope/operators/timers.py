"""Per-server timers of the two consumer jobs, in batch form.

Job 1 sets a processing-time timer one second after each arrival; Job 2
sets an event-time timer three seconds after each payload time.  In a
table every timer is a ``(server_id, fire_ms)`` row: equal rows merge into
one timer, and a timer *fires* when its instant is at or before the cut-off
``as_of_ms`` (the latest clock value seen).  The cut-off is computed as a
scalar subquery over the same timer set, so Spark evaluates it once and
reuses the shuffle that built the set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmscope.functions.stamps import epoch_millis
from alarmscope.operators import sequences

ARRIVAL_DELAY_MS = 1_000
EVENT_DELAY_MS = 3_000
ONE_DAY_MS = 86_400_000

# Notification text appended to a fired timer's instant; the characters
# read "timer fired" and are kept exactly as consumers of the feed expect.
TIMER_FIRED_SUFFIX = "定时器出发"


def arrival_ms(ts: Column) -> Column:
    """Broker arrival time in whole epoch milliseconds."""
    return epoch_millis(ts)


def _keyed(alerts: DataFrame) -> DataFrame:
    return alerts.where(F.col("server_id").isNotNull())


def distinct_timers(alerts: DataFrame, clock_ms: Column, delay_ms: int) -> DataFrame:
    """Distinct ``(server_id, fire_ms)`` timers, one per message clock + delay.

    ``_present`` (always 1) is kept so that the cut-off subquery and the
    main query share one aggregate (see :func:`largest`).  It is a ``max``,
    not a count, so Catalyst may still drop the message deduplication
    below it: copies of a message set the same timer anyway.
    """
    return (
        _keyed(alerts)
        .select("server_id", (clock_ms + F.lit(int(delay_ms))).alias("fire_ms"))
        .where(F.col("fire_ms").isNotNull())
        .groupBy("server_id", "fire_ms")
        .agg(F.max(F.lit(1)).alias("_present"))
    )


def largest(counted: DataFrame, column: str, weight: str = "_present") -> Column:
    """Scalar subquery: the largest ``column`` of an aggregated frame.

    ``weight`` (a per-row marker of that aggregate) is summed
    alongside on purpose: an aggregate made only of ``max`` ignores
    duplicates, and Catalyst would then drop the aggregate below it and
    re-read the whole input.  Keeping it makes the subquery read the very
    shuffle the main query builds, which adaptive execution reuses
    instead of scanning and parsing the input twice.
    """
    stats = counted.agg(F.max(column).alias("_max"), F.sum(weight).alias("_weight"))
    return stats.select(F.when(F.col("_weight") > 0, F.col("_max"))).scalar()


def fired(timers: DataFrame, delay_ms: int, as_of_ms: Column | None = None) -> DataFrame:
    """Timers due at ``as_of_ms`` (default: the latest clock value, i.e. the
    largest ``fire_ms`` minus the delay).

    The predicate also reads ``_present`` so that Catalyst keeps it above
    the aggregate instead of pushing it into the scan.
    """
    if as_of_ms is None:
        as_of_ms = largest(timers, "fire_ms") - F.lit(int(delay_ms))
    due = F.when(F.col("_present") > 0, F.col("fire_ms") <= as_of_ms)
    return timers.where(due).select("server_id", "fire_ms")


def arrival_timer_firings(alerts: DataFrame, delay_ms: int = ARRIVAL_DELAY_MS) -> DataFrame:
    """Job 1's processing-time timers, none cancelled, due by the last arrival."""
    timers = distinct_timers(alerts, arrival_ms(F.col("kafka_ts")), delay_ms)
    return fired(timers, delay_ms)


def event_timer_firings(alerts_with_time: DataFrame, delay_ms: int = EVENT_DELAY_MS) -> DataFrame:
    """Job 2's event-time timers due by the latest event time (needs ``event_time``)."""
    timers = distinct_timers(alerts_with_time, epoch_millis(F.col("event_time")), delay_ms)
    return fired(timers, delay_ms)


def event_timer_totals(alerts_with_time: DataFrame, delay_ms: int = EVENT_DELAY_MS) -> DataFrame:
    """One row: timers set, timers fired, and keyed messages without an event time."""
    timers = distinct_timers(alerts_with_time, epoch_millis(F.col("event_time")), delay_ms)
    as_of = largest(timers, "fire_ms") - F.lit(int(delay_ms))
    no_time = (
        _keyed(alerts_with_time).where(F.col("event_time").isNull())
        .select(F.count(F.lit(1))).scalar()
    )
    return timers.agg(
        F.count(F.lit(1)).alias("timers_set"),
        F.count_if(F.col("fire_ms") <= as_of).alias("timers_fired"),
    ).select("timers_set", "timers_fired", no_time.alias("no_time"))


def timers_set_and_cancelled(alerts: DataFrame, delay_ms: int = ARRIVAL_DELAY_MS) -> DataFrame:
    """Job 1's timers exactly as written: each message registers a timer and
    at once deletes the deadline it stored, which is the same instant.

    Both happen in one step, so each message is settled on its own: what it
    deletes is taken from what it registers, and only timers left over are
    brought together by server.  With one clock read per message none is left,
    but all messages are still read and decoded.  Copies of a message change nothing.
    """
    fire_ms = arrival_ms(F.col("kafka_ts")) + F.lit(int(delay_ms))
    registered, deleted = F.array(fire_ms), F.array(fire_ms)
    return _keyed(alerts).select("server_id", F.explode(F.array_except(registered, deleted)).alias("fire_ms")).distinct()


def latest_deadlines(alerts: DataFrame, delay_ms: int = ARRIVAL_DELAY_MS) -> DataFrame:
    """Job 1's per-server state: last arrival + delay.

    Messages are ordered by ``kafka_ts`` first, so the last message of a
    server has its largest ``kafka_ts``: a plain ``max`` aggregate, which
    Spark combines map-side, so a hot server costs one row per task.
    """
    return (
        _keyed(alerts).groupBy("server_id")
        .agg(F.max("kafka_ts").alias("_last_ts"))
        .select("server_id", (arrival_ms(F.col("_last_ts")) + F.lit(int(delay_ms))).alias("deadline_ms"))
    )


def silent_servers(alerts: DataFrame, delay_ms: int = ARRIVAL_DELAY_MS,
                   rows_per_slice: int = sequences.ROWS_PER_SLICE) -> DataFrame:
    """Deadlines that fire because no newer message arrived in time.

    Each message sets ``arrival_ms + delay_ms``; the server's next message
    cancels it when it arrives at or before that instant.  Messages with the
    same arrival instant cancel each other's deadline except the last, so
    only distinct arrival instants matter; for each, the deadline survives
    when the next distinct instant is later than the deadline or absent.
    """
    arrivals = _keyed(alerts).select("server_id", arrival_ms(F.col("kafka_ts")).alias("arrival_ms"))
    as_of = sequences.largest_in_slices(arrivals, "server_id", "arrival_ms", rows_per_slice)
    nxt = sequences.with_next_value(arrivals, "server_id", "arrival_ms", rows_per_slice)
    deadline = F.col("arrival_ms") + F.lit(int(delay_ms))
    survives = F.col("next_value").isNull() | (F.col("next_value") > deadline)
    return nxt.where(survives & (deadline <= as_of)).select("server_id", deadline.alias("fire_ms"))


def silence_episodes(alerts: DataFrame, delay_ms: int = 3_600_000,
                     rows_per_slice: int = sequences.ROWS_PER_SLICE) -> DataFrame:
    """Stretches in which a server sent nothing for longer than ``delay_ms``.

    One row per gap between a server's consecutive distinct arrival
    instants that exceeds the delay (``silent_until`` is the next
    arrival), plus one open row when the server's last arrival lies more
    than the delay before the end of the log (``silent_until`` NULL,
    ``silent_ms`` measured to the last arrival of any server).
    """
    arrivals = _keyed(alerts).select("server_id", arrival_ms(F.col("kafka_ts")).alias("arrival_ms"))
    as_of = sequences.largest_in_slices(arrivals, "server_id", "arrival_ms", rows_per_slice)
    nxt = sequences.with_next_value(arrivals, "server_id", "arrival_ms", rows_per_slice)
    end = F.coalesce(F.col("next_value"), as_of)
    gap = end - F.col("arrival_ms")
    return nxt.where(gap > F.lit(int(delay_ms))).select(
        "server_id",
        F.timestamp_millis(F.col("arrival_ms")).alias("silent_from"),
        F.timestamp_millis(F.col("next_value")).alias("silent_until"),
        gap.alias("silent_ms"),
    )


def timer_messages(firings: DataFrame, *more: str) -> DataFrame:
    """The notification text for each fired timer: its instant + the suffix, after any ``more`` columns."""
    return firings.select(
        *more, "server_id", "fire_ms",
        F.concat(F.col("fire_ms").cast("string"), F.lit(TIMER_FIRED_SUFFIX)).alias("message"))


def upsert_deadlines(state: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge the newest deadlines into saved per-server state.

    Both sides hold one row per server, so the full outer join on
    ``server_id`` has no hot key.  The stored deadline only moves forward;
    ``changed`` marks servers whose row is new or moved.
    """
    stored = state.select("server_id", F.col("deadline_ms").alias("_stored"))
    fresh = latest.select("server_id", F.col("deadline_ms").alias("_new"))
    merged = stored.join(fresh, "server_id", "full_outer")
    deadline = F.greatest(F.col("_stored"), F.col("_new"))
    return merged.select(
        "server_id",
        deadline.alias("deadline_ms"),
        (F.col("_stored").isNull() | (deadline != F.col("_stored"))).alias("changed"),
    )
