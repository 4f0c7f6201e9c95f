"""The two alarm-count feeds (Job 1 and Job 2) and their replay variants.

Job 1 emits every accepted message's alarm count; Job 2 emits the same
count as canonical decimal text.  Both are stateless projections of the
decoded alerts: no shuffle beyond message deduplication.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.operators import sequences
from alarmscope.operators.decode import MESSAGE_ID

FEED_COLUMNS = (*MESSAGE_ID, "server_id", "alarm_count")


def alarm_count_feed(alerts: DataFrame) -> DataFrame:
    """Job 1's feed: identity, server and the decoded 64-bit count."""
    return alerts.select(*FEED_COLUMNS)


def alarm_text_feed(alerts: DataFrame) -> DataFrame:
    """Job 2's feed: the count as decimal text (no plus sign or leading zeros)."""
    return alerts.select(*MESSAGE_ID, "server_id", F.col("alarm_count").cast("string").alias("alarm_text"))


def from_instant(payloads: DataFrame, start: dt.datetime) -> DataFrame:
    """Messages that reached the broker at or after ``start``, in every partition.

    The predicate is on a plain column, so Spark pushes it into the Parquet
    scan (row groups before ``start`` are skipped) or, on Kafka, maps it to
    per-partition starting offsets.
    """
    return payloads.where(F.col("kafka_ts") >= F.lit(start))


def from_committed_offsets(payloads: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages at or after each partition's committed offset.

    Partitions without a commit start at the latest offset (offset reset
    ``latest``), so none of their stored messages is yielded: the inner join
    drops them.  The offsets table has one row per committed partition; the
    join is left to adaptive execution, which broadcasts it once its actual
    size is known to be small.
    """
    commits = offsets.select("topic", "kafka_partition", "next_offset").dropDuplicates()
    return (
        payloads.join(commits, ["topic", "kafka_partition"], "inner")
        .where(F.col("kafka_offset") >= F.col("next_offset"))
        .drop("next_offset")
    )


def advance_offsets(offsets: DataFrame, processed: DataFrame, committed_at: dt.datetime | None = None) -> DataFrame:
    """The consumer group's positions after a run: for each partition, one past
    the largest offset processed, never moving a commit backwards.

    ``processed`` holds the messages the run wrote (accepted or
    quarantined); partitions it did not touch keep their old commit.
    """
    stamp = F.current_timestamp() if committed_at is None else F.lit(committed_at)
    reached = processed.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("_reached"))
    old = offsets.select("topic", "kafka_partition", "next_offset", "committed_at").dropDuplicates()
    merged = old.join(reached, ["topic", "kafka_partition"], "full_outer")
    moved = F.col("_reached").isNotNull() & (F.col("next_offset").isNull() | (F.col("_reached") > F.col("next_offset")))
    return merged.select(
        "topic", "kafka_partition",
        F.when(moved, F.col("_reached")).otherwise(F.col("next_offset")).alias("next_offset"),
        F.when(moved, stamp).otherwise(F.col("committed_at")).alias("committed_at"),
    )


def keyed_log(messages: DataFrame, topic: str, partitions: int, rows_per_slice: int = sequences.ROWS_PER_SLICE) -> DataFrame:
    """``messages`` as a topic of ``partitions`` partitions in which equal ``msg_key`` share one.

    Each partition keeps the order of arrival and numbers its messages from 0
    without gaps, though many tasks number them at the same time.  The columns are
    those of a landed topic copy, and ``source``, the message's old identity.
    Messages without a key are left out.
    """
    rows = messages.where("msg_key is not null").select(
        F.pmod(F.xxhash64("msg_key"), F.lit(int(partitions))).cast("int").alias("to_partition"), "kafka_ts",
        "kafka_partition", "kafka_offset", "topic", "msg_key", "msg_value", F.lit(1).alias("place"))
    placed = sequences.with_sums_before(rows, "to_partition", "kafka_ts", ("kafka_partition", "kafka_offset", "topic"), ["place"], rows_per_slice)
    return placed.select(
        F.lit(topic).alias("topic"), F.col("to_partition").alias("kafka_partition"), F.col("place_before").alias("kafka_offset"),
        "kafka_ts", "msg_key", "msg_value", F.struct(*MESSAGE_ID).alias("source"))
