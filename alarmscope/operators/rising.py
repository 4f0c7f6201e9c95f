"""Rising-alarm detection and the reports built on it.

Job 2 was meant to report a server whose alarm count rises three times in
a row.  ``rise_count`` is 0 at a server's first message, then grows by one
whenever the count is strictly above the previous message's and resets to
0 on a tie or fall; an alert is every message with ``rise_count >= rises``.
There is no time limit between readings.  The per-server scan runs on
slices of busy servers (see :mod:`alarmscope.operators.sequences`), so a hot server
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.functions.stamps import utc_date
from alarmscope.operators import sequences
from alarmscope.operators.decode import MESSAGE_ID

DEFAULT_RISES = 3
ALERT_COLUMNS = (*MESSAGE_ID, "server_id", "kafka_ts", "alarm_count", "rise_count")
ORDER_TIEBREAK = ("kafka_partition", "kafka_offset", "topic")


def with_rises(alerts: DataFrame, rows_per_slice: int = sequences.ROWS_PER_SLICE) -> DataFrame:
    """Keyed alerts with ``prev_value``, ``rise_count`` and ``run_start``.

    ``alerts`` may still hold copies of a message; they are dropped inside
    the scan's own shuffle.
    """
    keyed = alerts.where(F.col("server_id").isNotNull()).select(
        *MESSAGE_ID, "server_id", "kafka_ts", "alarm_count")
    return sequences.with_rise_counts(
        keyed, key="server_id", ts="kafka_ts", tiebreak=ORDER_TIEBREAK,
        value="alarm_count", rows_per_slice=rows_per_slice, distinct_rows=True)


def rising_alarm_alerts(alerts: DataFrame, rises: int = DEFAULT_RISES,
                        rows_per_slice: int = sequences.ROWS_PER_SLICE) -> DataFrame:
    """One row per message at which the server's count has risen ``rises`` times in a row."""
    return (
        with_rises(alerts, rows_per_slice)
        .where(F.col("rise_count") >= F.lit(int(rises)))
        .select(*ALERT_COLUMNS)
    )


def rising_alarm_episodes(alerts: DataFrame, rises: int = DEFAULT_RISES,
                          rows_per_slice: int = sequences.ROWS_PER_SLICE) -> DataFrame:
    """One row per uninterrupted run of rises that reached ``rises``.

    Only alert rows are grouped: a run's last message is always an alert,
    and the run's first message is carried in ``run_start``.  Counts rise
    strictly along a run, so its last message holds the largest count and
    the latest time: plain ``max`` aggregates, combined map-side.
    """
    hits = with_rises(alerts, rows_per_slice).where(F.col("rise_count") >= F.lit(int(rises)))
    return (
        hits.groupBy("server_id", "run_start")
        .agg(
            F.max("rise_count").alias("_last_rise"),
            F.max("kafka_ts").alias("last_ts"),
            F.max("alarm_count").alias("last_count"),
        )
        .select(
            "server_id",
            F.col("run_start.kafka_partition").alias("start_partition"),
            F.col("run_start.kafka_offset").alias("start_offset"),
            F.col("run_start.kafka_ts").alias("first_ts"),
            "last_ts",
            (F.col("_last_rise") + 1).alias("readings"),
            F.col("run_start.alarm_count").alias("first_count"),
            "last_count",
        )
    )


def longest_rise_per_server(alerts: DataFrame, rises: int = DEFAULT_RISES,
                            rows_per_slice: int = sequences.ROWS_PER_SLICE) -> DataFrame:
    """Per server: messages, the longest run of rises, and how many alerts it raised."""
    return (
        with_rises(alerts, rows_per_slice)
        .groupBy("server_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.max("rise_count").alias("max_rise"),
            F.count_if(F.col("rise_count") >= F.lit(int(rises))).alias("alerts"),
        )
    )


def alerts_per_server_day(rising: DataFrame) -> DataFrame:
    """Daily rollup of alert rows per server (UTC day of arrival)."""
    return (
        rising.groupBy("server_id", utc_date(F.col("kafka_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("alerts"), F.max("rise_count").alias("max_rise"))
    )


def alarm_transitions(alerts: DataFrame, rows_per_slice: int = sequences.ROWS_PER_SLICE) -> DataFrame:
    """How often each (previous count, next count) pair follows in a server's messages."""
    return (
        with_rises(alerts, rows_per_slice)
        .where(F.col("prev_value").isNotNull())
        .groupBy(F.col("prev_value").alias("prev_count"), F.col("alarm_count").alias("next_count"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def out_of_order_events(alerts_with_time: DataFrame,
                        rows_per_slice: int = sequences.ROWS_PER_SLICE) -> DataFrame:
    """Messages whose event time runs behind the server's earlier maximum.

    These are the rows an event-time stream would treat as late.
    """
    timed = alerts_with_time.where(
        F.col("server_id").isNotNull() & F.col("event_time").isNotNull()
    ).select(*MESSAGE_ID, "server_id", "kafka_ts", "event_time")
    scanned = sequences.with_max_before(
        timed, "server_id", "kafka_ts", ORDER_TIEBREAK, "event_time", rows_per_slice, distinct_rows=True)
    behind = F.unix_seconds(F.col("max_before")) - F.unix_seconds(F.col("event_time"))
    return scanned.where(F.col("event_time") < F.col("max_before")).select(
        *MESSAGE_ID, "server_id", "event_time", behind.alias("behind_s"))
