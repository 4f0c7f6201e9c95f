"""Jobs over the landed topic copy (``payloads``) and its side tables.

Each function takes a SparkSession and the folder holding the tables and
returns the job's result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.config import run_folder
from alarmscope.functions import wire
from alarmscope.functions.stamps import utc_date
from alarmscope.operators import audits, decode, feeds, history, incidents, rising, shifts, timers
from alarmscope.operators.decode import MESSAGE_ID
from alarmscope.sources import runs, sinks
from alarmscope.sources.tables import read_table

KEYED_TOPIC = "etl-by-server"
KEYED_PARTITIONS = 16
REPLAY_START = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payloads")


def _alerts(spark: SparkSession, tables_dir: str, columns=decode.ALERT_COLUMNS) -> DataFrame:
    return decode.accepted_messages(_payloads(spark, tables_dir), columns)


def _rows(spark: SparkSession, tables_dir: str, columns) -> DataFrame:
    """Accepted rows, copies kept: for steps that ignore or remove copies themselves."""
    return decode.accepted_rows(_payloads(spark, tables_dir), columns)


def _timed_alerts(spark: SparkSession, tables_dir: str, columns=decode.ALERT_COLUMNS) -> DataFrame:
    return decode.with_event_time(_alerts(spark, tables_dir, columns))


def _timed_rows(spark: SparkSession, tables_dir: str, columns) -> DataFrame:
    return decode.with_event_time(_rows(spark, tables_dir, columns))


FEED = (*MESSAGE_ID, "server_id", "alarm_count")
SEQUENCE = (*MESSAGE_ID, "server_id", "kafka_ts", "alarm_count")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.distinct_by_message(_payloads(spark, tables_dir))


# Reading and decoding -------------------------------------------------------

def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages as text rows with broker metadata."""
    return decode.distinct_by_message(audits.payload_text(_payloads(spark, tables_dir)))


def distinct_messages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The topic copy compacted to one row per message, written to ``path`` (default: a new run folder)."""
    return sinks.stored(_messages(spark, tables_dir), path or run_folder(spark, "distinct_messages"))


def decode_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed alerts of every accepted message."""
    return decode.decode_alerts(_payloads(spark, tables_dir))


def rejected_payloads(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Quarantine of rejected messages with reason and text, written to ``path`` (default: a new run folder)."""
    return sinks.stored(decode.rejected_payloads(_payloads(spark, tables_dir)), path or run_folder(spark, "rejected_payloads"))


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven wire fields of each JSON-object message as raw text."""
    return decode.extract_fields(_payloads(spark, tables_dir))


def recovered_payloads(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Quarantined CSV-quoted messages that decode once unwrapped.

    Under ``path`` (default: a new run folder), ``recovered`` holds them, ``feed``
    the accepted messages with them and ``quarantine`` the rejected ones without.
    """
    path = path or run_folder(spark, "recovered_payloads")
    payloads = _payloads(spark, tables_dir)
    recovered = sinks.stored(decode.recovered_payloads(payloads), f"{path}/recovered")
    feed = feeds.alarm_count_feed(_alerts(spark, tables_dir, FEED)).unionByName(feeds.alarm_count_feed(recovered))
    sinks.write_table(feed, f"{path}/feed")
    sinks.write_table(decode.rejected_payloads(payloads).join(recovered.select(*MESSAGE_ID), list(MESSAGE_ID), "left_anti"), f"{path}/quarantine")
    return recovered


def fail_fast_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict decoding: the job fails on the first rejected message."""
    return decode.strict_decode_alerts(_payloads(spark, tables_dir))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of each accepted message."""
    return _timed_alerts(spark, tables_dir, (*MESSAGE_ID, "ts_raw")).select(*MESSAGE_ID, "ts_raw", "event_time")


# Feeds ----------------------------------------------------------------------

def alarm_count_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job 1's feed of alarm counts."""
    return feeds.alarm_count_feed(_alerts(spark, tables_dir, FEED))


def alarm_count_text_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job 2's feed of alarm counts as text."""
    return feeds.alarm_text_feed(_alerts(spark, tables_dir, FEED))


def replay_from_time(spark: SparkSession, tables_dir: str, path: str | None = None, start: dt.datetime = REPLAY_START) -> DataFrame:
    """Job 1's feed for every message that arrived at or after ``start``.

    Written with its quarantine under ``path`` (default: a new run folder).
    """
    path = path or run_folder(spark, "replayed_feed")
    payloads = feeds.from_instant(_payloads(spark, tables_dir), start)
    sinks.write_table(decode.rejected_payloads(payloads), f"{path}/quarantine")
    return sinks.stored(feeds.alarm_count_feed(decode.accepted_messages(payloads, FEED)), f"{path}/feed")


def resume_from_committed_offsets(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Job 1's feed from each partition's committed offset; uncommitted partitions start at their end.

    Every call with the same ``path`` (default: a new run folder) goes on where
    the last one committed, so that the feed and the quarantine there hold each
    message once, also after a run that was stopped (see
    :mod:`alarmscope.sources.runs`).  Returns the feed of all runs.
    """
    path = path or run_folder(spark, "resumed_feed")
    runs.run_once(_payloads(spark, tables_dir), read_table(spark, tables_dir, "consumer_offsets"), path, {
        "feed": lambda due: feeds.alarm_count_feed(decode.accepted_messages(due, FEED)),
        "quarantine": decode.rejected_payloads,
    })
    return runs.read_committed(spark, path, "feed")


def telemetry_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every reading of the topic and the landed files, in any of the producer's formats, typed and kept once.

    Under ``path`` (default: a new run folder), ``readings`` is the table and
    ``quarantine`` holds the texts that are no reading.  A rerun replaces both.
    """
    path = path or run_folder(spark, "telemetry_history")
    messages, lines = history.topic_readings(_payloads(spark, tables_dir)), history.file_readings(read_table(spark, tables_dir, "landed_lines"))
    sinks.write_table(history.unread_texts(messages, lines), f"{path}/quarantine")
    return sinks.stored(history.telemetry_history(messages, lines), f"{path}/readings")


# Timers ---------------------------------------------------------------------

def arrival_timer_firings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job 1's one-second arrival timers due by the last arrival."""
    return timers.arrival_timer_firings(_rows(spark, tables_dir, ("server_id", "kafka_ts")))


def arrival_timers_cancel_same(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job 1's timers as written: each is cancelled when set, so none fires."""
    return timers.timers_set_and_cancelled(_rows(spark, tables_dir, ("server_id", "kafka_ts")))


def event_timer_firings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job 2's three-second event-time timers due by the latest event time."""
    return timers.event_timer_firings(_timed_rows(spark, tables_dir, ("server_id", "ts_raw")))


def event_timer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timers set, fired, and keyed messages without event time."""
    return timers.event_timer_totals(_timed_alerts(spark, tables_dir, ("server_id", "ts_raw")))


def timer_messages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Notification text for each fired event-time timer, written to ``path`` (default: a new run folder)."""
    return sinks.stored(timers.timer_messages(event_timer_firings(spark, tables_dir)), path or run_folder(spark, "timer_messages"))


def latest_deadlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each server's deadline: last arrival + one second."""
    return timers.latest_deadlines(_rows(spark, tables_dir, ("server_id", "kafka_ts")))


def silent_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deadlines (one second) not cancelled by a newer message."""
    return timers.silent_servers(_rows(spark, tables_dir, ("server_id", "kafka_ts")), timers.ARRIVAL_DELAY_MS)


def silent_servers_one_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each time a server went a full day without a message."""
    return timers.silent_servers(_rows(spark, tables_dir, ("server_id", "kafka_ts")), timers.ONE_DAY_MS)


def server_silence_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stretch of more than an hour in which a server sent nothing."""
    return timers.silence_episodes(_rows(spark, tables_dir, ("server_id", "kafka_ts")))


def upsert_deadline_state(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Saved deadline state merged with the newest deadlines, written to ``path`` (default: a new run folder).

    The merged table replaces ``path`` as a whole; merging the same messages
    into it again changes nothing.
    """
    path = path or run_folder(spark, "deadline_state")
    merged = timers.upsert_deadlines(read_table(spark, tables_dir, "deadline_state"), latest_deadlines(spark, tables_dir))
    sinks.write_table(merged, path)
    return spark.read.parquet(path)


# Rising alarms ----------------------------------------------------------------

def rising_alarm_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages at which a server's count has risen three times in a row."""
    return rising.rising_alarm_alerts(_rows(spark, tables_dir, SEQUENCE), rises=3)


def rising_alarms_rises2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rising alarms with the shorter rule: two rises in a row."""
    return rising.rising_alarm_alerts(_rows(spark, tables_dir, SEQUENCE), rises=2)


def rising_alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run of rises that reached three."""
    return rising.rising_alarm_episodes(_rows(spark, tables_dir, SEQUENCE))


def longest_rise_per_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-server longest run of rises and its alert count."""
    return rising.longest_rise_per_server(_rows(spark, tables_dir, SEQUENCE))


def rising_alerts_per_server_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rollup of rising-alarm alerts per server."""
    return rising.alerts_per_server_day(rising_alarm_alerts(spark, tables_dir))


def alarm_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (previous, next) alarm-count pairs between consecutive messages."""
    return rising.alarm_transitions(_rows(spark, tables_dir, SEQUENCE))


def out_of_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose event time runs behind the server's earlier maximum."""
    return rising.out_of_order_events(_timed_rows(spark, tables_dir, ("server_id", "kafka_ts", "ts_raw")))


def peak_open_incidents_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most rising-alarm incidents open at one moment of each day."""
    return incidents.peak_open_daily(rising_alarm_episodes(spark, tables_dir))


def server_alarm_time_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each server stood with open alarms, day by day."""
    return incidents.alarm_time_daily(_rows(spark, tables_dir, SEQUENCE))


# Reports ----------------------------------------------------------------------

def current_server_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each server's most recent decoded reading."""
    return audits.current_server_status(_alerts(spark, tables_dir, (*SEQUENCE, "ts_raw", "location")))


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition and day, the busiest server's share of the messages."""
    return audits.partition_skew_report(_alerts(spark, tables_dir, ("server_id", "kafka_ts")))


def server_alarm_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each server's usual alarm level changed most."""
    return shifts.level_shifts(_alerts(spark, tables_dir, SEQUENCE))


def server_alarm_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-server alarm profile over the whole log."""
    return audits.server_alarm_stats(_alerts(spark, tables_dir, SEQUENCE))


def location_alarm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm totals by reported site."""
    return audits.location_alarm_summary(_alerts(spark, tables_dir, ("location", "alarm_count", "server_id")))


def top_talkers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten servers with the most messages."""
    return audits.top_talkers(_alerts(spark, tables_dir, ("server_id",)))


def approx_active_servers_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting servers per hour."""
    return audits.approx_active_servers_hourly(_rows(spark, tables_dir, ("server_id", "kafka_ts")))


def approx_alarm_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily alarm-count percentiles."""
    return audits.approx_alarm_quantiles(_alerts(spark, tables_dir, ("kafka_ts", "alarm_count")))


def event_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of arrival minus event time."""
    return audits.event_lag_histogram(_timed_alerts(spark, tables_dir, ("kafka_ts", "ts_raw")))


def servers_split_across_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Servers whose messages lie in several partitions."""
    return audits.servers_split_across_partitions(_alerts(spark, tables_dir, ("server_id",)))


def server_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server ids spelled in several ways."""
    return audits.server_id_variants(_alerts(spark, tables_dir, ("server_id",)))


def location_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site names spelled in several ways."""
    return audits.location_variants(_alerts(spark, tables_dir, ("location",)))


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed messages whose key differs from the payload's server id."""
    return audits.key_payload_mismatch(_alerts(spark, tables_dir, (*MESSAGE_ID, "msg_key", "server_id")))


def rekey_topic_by_server(spark: SparkSession, tables_dir: str, path: str | None = None, partitions: int = KEYED_PARTITIONS) -> DataFrame:
    """Accepted messages keyed by server id, bytes unchanged.

    ``path`` (default: a new run folder) gets the keyed topic, in the form of a
    landed copy that every job here can read; a rerun replaces it.
    """
    alerts = _alerts(spark, tables_dir, (*MESSAGE_ID, "kafka_ts", "server_id", "msg_value"))
    keyed = feeds.keyed_log(alerts.withColumn("msg_key", F.encode(F.col("server_id"), "UTF-8")), KEYED_TOPIC, partitions)
    return sinks.stored(keyed, path or run_folder(spark, "keyed_topic")).select("source.*", "msg_key", "msg_value")


def duplicate_payload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered as more than one message."""
    payloads = _payloads(spark, tables_dir).where(F.col("msg_value").isNotNull())
    messages = decode.distinct_by_message(payloads.select(*MESSAGE_ID, "kafka_ts", "msg_value"))
    return audits.duplicate_payloads(messages)


def oversized_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with payloads over 1 KiB."""
    return decode.distinct_by_message(audits.oversized_payloads(_payloads(spark, tables_dir)))


def extra_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level field names in the payloads and how often they appear."""
    objects = (
        decode.classify_messages(_payloads(spark, tables_dir))
        .where(F.col("outcome") != wire.MALFORMED_JSON)
        .select(*MESSAGE_ID, "payload")
    )
    return audits.extra_field_report(objects)


def partition_hourly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and bytes per partition and hour."""
    sizes = _payloads(spark, tables_dir).select(
        *MESSAGE_ID, "kafka_ts", F.octet_length("msg_value").cast("bigint").alias("bytes"))
    return audits.partition_hourly_rate(decode.distinct_by_message(sizes))


def partition_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer lag per partition against the committed offsets."""
    messages = decode.distinct_by_message(_payloads(spark, tables_dir).select(*MESSAGE_ID))
    return audits.partition_lag_report(messages, read_table(spark, tables_dir, "consumer_offsets"))


def payload_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily accepted and rejected message shares."""
    outcomes = decode.message_outcomes(_payloads(spark, tables_dir), ["kafka_ts"])
    return audits.payload_error_summary(outcomes)


def event_day_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded alerts with event time and UTC event day."""
    alerts = _timed_alerts(spark, tables_dir, (*MESSAGE_ID, "server_id", "location", "alarm_count", "ts_raw"))
    return alerts.select(*MESSAGE_ID, "server_id", "location", "alarm_count", "event_time",
                         utc_date(F.col("event_time")).alias("event_day"))


def alerts_by_event_day(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the alerts partitioned by event day to ``path`` (default: a new run folder) and read them back.

    A rerun into the same folder replaces only the days that it touches.
    """
    path = path or run_folder(spark, "alerts_by_event_day")
    sinks.write_by_day(event_day_alerts(spark, tables_dir), path, "event_day")
    return spark.read.parquet(path)


# DuckDB statements of the jobs that need no JSON decoding, over views
# ``payloads`` and ``consumer_offsets``.  Copies of a message are identical
# rows, so SELECT DISTINCT keeps one row per message.
DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value FROM payloads
"""

OVERSIZED_PAYLOADS_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, octet_length(msg_value) AS bytes
FROM payloads WHERE octet_length(msg_value) > 1024
"""

PARTITION_HOURLY_RATE_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, msg_value FROM payloads)
SELECT kafka_partition,
       make_timestamp((epoch_us(kafka_ts) // 3600000000) * 3600000000) AS hour,
       count(*) AS messages,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS bytes
FROM m GROUP BY 1, 2
"""

PARTITION_LAG_REPORT_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM payloads),
     c AS (SELECT DISTINCT topic, kafka_partition, next_offset FROM consumer_offsets),
     e AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset FROM m GROUP BY 1, 2),
     parts AS (SELECT topic, kafka_partition FROM e UNION SELECT topic, kafka_partition FROM c)
SELECT p.topic, p.kafka_partition, c.next_offset, e.end_offset,
       CASE WHEN c.next_offset IS NULL THEN NULL
            ELSE (SELECT count(*) FROM m WHERE m.topic = p.topic AND m.kafka_partition = p.kafka_partition
                  AND m.kafka_offset >= c.next_offset) END AS lag
FROM parts p
LEFT JOIN c USING (topic, kafka_partition)
LEFT JOIN e USING (topic, kafka_partition)
"""

PAYLOAD_TEXT_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts,
       try(decode(msg_key)) AS key_text,
       try(decode(msg_value)) AS payload,
       msg_value IS NULL OR try(decode(msg_value)) IS NOT NULL AS valid_utf8
FROM payloads
"""

DUPLICATE_PAYLOAD_REPORT_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, msg_value
           FROM payloads WHERE msg_value IS NOT NULL)
SELECT try(decode(msg_value)) AS payload, count(*) AS messages, min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
FROM m GROUP BY msg_value HAVING count(*) >= 2
"""
