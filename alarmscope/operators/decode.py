"""Decode raw messages into typed alerts and quarantine the rest.

A message is identified by ``(topic, kafka_partition, kafka_offset)``; a
landed copy of the topic can hold the same message several times, and all
operators here count it once.  Deduplication happens *after* decoding,
on the few narrow columns a job needs, so the shuffle never carries the
raw payload bytes unless the job asks for them.  The JSON parse is
evaluated once per row: its fields leave the parsing projection through a
one-element generator, below which Catalyst cannot push (and so copy) a
filter on the outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmscope.functions import codec, wire
from alarmscope.functions.stamps import event_time

MESSAGE_ID = ("topic", "kafka_partition", "kafka_offset")
ALERT_COLUMNS = (*MESSAGE_ID, "kafka_ts", "ts_raw", "server_id", "location", "alarm_count")


def parse_payload(df: DataFrame, text: Column) -> DataFrame:
    """Add the parsed wire fields and the outcome of ``text`` to ``df``.

    Adds ``payload`` (the text), one text column per wire field
    (``f_timestamp`` ... ``f_alarmCount``), ``outcome`` (``accepted`` or a
    rejection reason) and ``alarm_count`` (NULL unless accepted).
    """
    # The parse runs once, in its own projection.  The fields are then
    # taken out through a one-element generator: Catalyst pushes filters
    # through projections by copying the projected expression into the
    # predicate, which would repeat the JSON parse once per predicate, but
    # it cannot push a predicate on generated columns below the generator.
    parsed = (
        df.withColumn("payload", text)
        .withColumn("_text", wire.with_quoted_numbers(F.col("payload")))
        .withColumn("_arr", wire.wrapped_array(F.col("_text")))
        .select(
            *[F.col(c) for c in df.columns], "payload",
            F.explode(F.array(wire.single_object_of(F.col("_arr"), F.col("_text")))).alias("_fields"),
        )
    )
    fields = F.col("_fields")
    raw_fields = [fields.getField(name).alias(f"f_{name}") for name in wire.WIRE_NAMES]
    return parsed.select(
        "*",
        *raw_fields,
        wire.outcome(fields).alias("outcome"),
        wire.count_value(fields.getField("alarmCount")).alias("alarm_count"),
    ).drop("_fields")


def classify_messages(payloads: DataFrame) -> DataFrame:
    """Every delivered row of the topic with its decoded fields and outcome.

    Rows are not deduplicated here; call :func:`distinct_by_message` after
    selecting the columns a job needs.
    """
    parsed = parse_payload(payloads, wire.utf8_text(F.col("msg_value")))
    return parsed.select(
        *payloads.columns,
        "payload",
        F.col("f_timestamp").alias("ts_raw"),
        F.col("f_serverId").alias("server_id"),
        F.col("f_cpuCore").alias("cpu_core_text"),
        F.col("f_memlast").alias("mem_free_text"),
        F.col("f_disklast").alias("disk_free_text"),
        F.col("f_location").alias("location"),
        F.col("f_alarmCount").alias("alarm_count_text"),
        "outcome",
        "alarm_count",
    )


def distinct_by_message(df: DataFrame) -> DataFrame:
    """One row per message.

    Copies of a message share ``(topic, kafka_partition, kafka_offset)``
    and are identical in every column, so deduplicating on all of the
    (already narrowed) columns is the same as deduplicating on the
    identity.  Grouping on plain key columns lets Spark use a hash
    aggregate with map-side combining, where ``first()`` of text columns
    would force a sort-based aggregate.
    """
    return df.dropDuplicates()


def message_outcomes(payloads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct messages with ``columns`` (plus identity and outcome)."""
    wanted = list(dict.fromkeys([*MESSAGE_ID, *columns, "outcome"]))
    return distinct_by_message(classify_messages(payloads).select(*wanted))


def accepted_rows(payloads: DataFrame, columns: Sequence[str] = ALERT_COLUMNS) -> DataFrame:
    """Accepted delivered rows with the requested columns, copies not removed.

    For jobs whose next step is insensitive to copies (a distinct set, a
    ``max``) or removes them itself together with another shuffle.
    """
    wanted = list(dict.fromkeys([*MESSAGE_ID, *columns]))
    classified = classify_messages(payloads).select(*wanted, "outcome")
    return classified.where(F.col("outcome") == wire.ACCEPTED).select(*wanted)


def accepted_messages(payloads: DataFrame, columns: Sequence[str] = ALERT_COLUMNS) -> DataFrame:
    """Distinct accepted messages with the requested decoded columns.

    Copies of a message share its outcome, so rejected rows are dropped
    before the deduplication shuffle.
    """
    return distinct_by_message(accepted_rows(payloads, columns))


def decode_alerts(payloads: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed alerts: one row per distinct message that passes validation.

    ``on_error="drop"`` leaves rejected messages to :func:`rejected_payloads`;
    ``on_error="fail"`` makes the job fail on the first one instead
    (:func:`strict_decode_alerts`).
    """
    if on_error == "fail":
        return strict_decode_alerts(payloads)
    if on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return accepted_messages(payloads, ALERT_COLUMNS)


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """The quarantine: one row per distinct rejected message, with reason and text.

    Only rejected rows, a few per cent of the topic, reach the
    deduplication shuffle with their payload text.
    """
    rejected = classify_messages(payloads).where(F.col("outcome") != wire.ACCEPTED)
    return distinct_by_message(rejected.select(*MESSAGE_ID, F.col("outcome").alias("reason"), "payload"))


def extract_fields(payloads: DataFrame) -> DataFrame:
    """The seven wire fields of every message that is one JSON object, as raw text."""
    objects = classify_messages(payloads).where(F.col("outcome") != wire.MALFORMED_JSON)
    return distinct_by_message(objects.select(
        *MESSAGE_ID, "ts_raw", "server_id",
        F.col("cpu_core_text").alias("cpu_core"),
        F.col("mem_free_text").alias("mem_free"),
        F.col("disk_free_text").alias("disk_free"),
        "location",
        F.col("alarm_count_text").alias("alarm_count"),
    ))


def recovered_payloads(payloads: DataFrame) -> DataFrame:
    """Quarantined messages that were CSV-quoted in transit, unwrapped and decoded.

    Takes messages rejected as ``malformed_json`` with a text, undoes the
    CSV quoting and keeps those whose unwrapped text decodes as a normal
    alert; the result can be appended to the feed and removed from the
    quarantine by identity.
    """
    malformed = distinct_by_message(
        classify_messages(payloads)
        .where((F.col("outcome") == wire.MALFORMED_JSON) & F.col("payload").isNotNull())
        .select(*MESSAGE_ID, codec.unquote_csv(F.col("payload")).alias("repaired"))
    )
    return (
        parse_payload(malformed, F.col("repaired"))
        .where(F.col("outcome") == wire.ACCEPTED)
        .select(*MESSAGE_ID, "repaired", F.col("f_timestamp").alias("ts_raw"),
                F.col("f_serverId").alias("server_id"), F.col("f_location").alias("location"), "alarm_count")
    )


def with_event_time(alerts: DataFrame) -> DataFrame:
    """Add ``event_time`` derived from the payload timestamp text ``ts_raw``."""
    return alerts.withColumn("event_time", event_time(F.col("ts_raw")))


def strict_decode_alerts(payloads: DataFrame) -> DataFrame:
    """Strict decoding: any rejected message fails the whole job.

    The check runs in the pass that decodes, before copies are removed; the
    first rejected message a task meets raises an error naming its reason and
    identity, and no partial result is returned.
    """
    place = F.concat_ws(" ", *(F.concat(F.lit(f"{name}="), F.col(c).cast("string")) for name, c in (
        ("topic", "topic"), ("partition", "kafka_partition"), ("offset", "kafka_offset"))))
    error = F.raise_error(F.concat(F.lit("rejected message ("), F.col("outcome"), F.lit(") at "), place))
    checked = classify_messages(payloads).where(F.when(F.col("outcome") != wire.ACCEPTED, error).otherwise(F.lit(True)))
    return distinct_by_message(checked.select(*ALERT_COLUMNS))
