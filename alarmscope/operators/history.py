"""The lasting telemetry table: every reading from any source and in any format, kept once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.functions import codec, wire
from alarmscope.functions.stamps import event_time
from alarmscope.operators.decode import MESSAGE_ID, distinct_by_message, parse_payload
from alarmscope.operators.landed import LINE_ID, nonblank_lines

VALUES = tuple(column for _, column in wire.WIRE_FIELDS)
_NUMBERS = ("cpu_core", "mem_free", "disk_free", "alarm_count")


def parse_reading(df: DataFrame, text: str) -> DataFrame:
    """``df`` without ``text``, with the seven typed values of the reading in it, ``outcome`` and ``payload`` (the text).

    A text is a reading if it is one JSON object or seven tab-separated fields,
    and its alarm count is valid.  Other numbers that are invalid become NULL.
    """
    others = [c for c in df.columns if c != text]
    parsed = parse_payload(df, F.col(text)).select(
        *others, "payload", "outcome", F.array(*(f"f_{name}" for name in wire.WIRE_NAMES)).alias("_json"))
    fields = F.when(F.col("outcome") != wire.MALFORMED_JSON, F.col("_json")).otherwise(codec.tsv_fields(F.col("payload"), len(VALUES)))
    # Taken out through a generator, so that later filters do not split the text once more.
    rows = parsed.select(*others, "payload", F.explode(F.array(fields)).alias("_fields"))
    value = dict(zip(VALUES, (F.get("_fields", F.lit(i)) for i in range(len(VALUES)))))
    count = value["alarm_count"]
    outcome = F.when(F.col("_fields").isNull(), wire.MALFORMED_JSON).when(count.isNull(), wire.MISSING_COUNT) \
        .when(wire.count_value(count).isNull(), wire.INVALID_COUNT).otherwise(wire.ACCEPTED)
    return rows.select(*others, "payload", outcome.alias("outcome"),
                       *((wire.count_value(v) if name in _NUMBERS else v).alias(name) for name, v in value.items()))


def topic_readings(payloads: DataFrame) -> DataFrame:
    """The reading in each message of the topic, CSV quoting undone."""
    text = codec.unquote_csv(wire.utf8_text(F.col("msg_value")))
    return distinct_by_message(parse_reading(payloads.select(*MESSAGE_ID, text.alias("text")), "text"))


def file_readings(lines: DataFrame) -> DataFrame:
    """The reading in each landed line that is not blank."""
    return parse_reading(nonblank_lines(lines), "text")


def telemetry_history(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per distinct reading, with its event time and how many messages and lines carry it."""
    kept = lambda rows, topic, file: rows.where(F.col("outcome") == wire.ACCEPTED).select(*VALUES, F.lit(topic).alias("_topic"), F.lit(file).alias("_file"))
    both = kept(messages, 1, 0).unionByName(kept(lines, 0, 1))
    counted = both.groupBy(*VALUES).agg(F.sum("_topic").alias("topic_messages"), F.sum("_file").alias("file_lines"))
    return counted.select(*VALUES, event_time(F.col("ts_raw")).alias("event_time"), "topic_messages", "file_lines")


def unread_texts(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Every text that is no valid reading, with the reason and where it came from."""
    found = messages.select(*MESSAGE_ID, "outcome", "payload").unionByName(lines.select(*LINE_ID, "outcome", "payload"), allowMissingColumns=True)
    return found.where(F.col("outcome") != wire.ACCEPTED).withColumnRenamed("outcome", "reason")
