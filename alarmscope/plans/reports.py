"""One run of the daily topic reports: decode once, write every output.

Each job in :mod:`alarmscope.plans.topic_jobs` reads and decodes the topic
on its own.  When several of them run together, this plan parses the
topic once, keeps the decoded messages as a reliable checkpoint in the
cluster's shared checkpoint folder (which also cuts the lineage, so a
lost executor re-reads the checkpoint instead of re-parsing the topic),
and derives every output from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.functions import wire
from alarmscope.operators import audits, decode, feeds, rising, timers
from alarmscope.operators.decode import MESSAGE_ID
from alarmscope.sources import sinks
from alarmscope.sources.tables import read_table

DECODED_COLUMNS = (*MESSAGE_ID, "kafka_ts", "ts_raw", "server_id", "location", "alarm_count", "payload")


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages with outcome and decoded columns, checkpointed once."""
    payloads = read_table(spark, tables_dir, "payloads")
    rows = decode.message_outcomes(payloads, DECODED_COLUMNS)
    return rows.checkpoint(eager=True)


def report_frames(decoded: DataFrame) -> dict[str, DataFrame]:
    """The outputs derived from one decoded, deduplicated message table."""
    accepted = decoded.where(F.col("outcome") == wire.ACCEPTED).drop("outcome", "payload")
    timed = decode.with_event_time(accepted)
    rises = rising.with_rises(accepted)
    return {
        "alarm_count_feed": feeds.alarm_count_feed(accepted),
        "alarm_count_text_feed": feeds.alarm_text_feed(accepted),
        "rejected_payloads": decoded.where(F.col("outcome") != wire.ACCEPTED).select(
            *MESSAGE_ID, F.col("outcome").alias("reason"), "payload"),
        "rising_alarm_alerts": rises.where(F.col("rise_count") >= rising.DEFAULT_RISES).select(*rising.ALERT_COLUMNS),
        "event_timer_firings": timers.event_timer_firings(timed),
        "latest_deadlines": timers.latest_deadlines(accepted),
        "server_alarm_stats": audits.server_alarm_stats(accepted),
        "payload_error_summary": audits.payload_error_summary(decoded),
    }


def publish_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write every report under ``out_dir``; returns report name to folder."""
    decoded = decoded_messages(spark, tables_dir)
    written = {}
    for name, frame in report_frames(decoded).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        sinks.write_table(frame, path)
        written[name] = path
    return written
