"""Producer side: encode typed readings into the wire formats and check them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.functions import codec, wire
from alarmscope.functions.stamps import date_text, epoch_text
from alarmscope.operators.decode import parse_payload

TOPIC = "etl"

# Producer domains of the four measurements, inclusive.
DOMAINS = (
    ("cpu_core", 0, 63),
    ("mem_free", 0, 127),
    ("disk_free", 0, 9_999),
    ("alarm_count", 0, 8),
)


def _wire_values(readings: DataFrame):
    return [
        epoch_text(F.col("collected_at")),
        F.col("server_id"),
        F.col("cpu_core"),
        F.col("mem_free"),
        F.col("disk_free"),
        F.col("location"),
        F.col("alarm_count"),
    ]


def wire_json(readings: DataFrame):
    """Column: the seven-field wire JSON of a reading."""
    return codec.json_object(list(zip(wire.WIRE_NAMES, _wire_values(readings))))


def encode_json(readings: DataFrame) -> DataFrame:
    """Each reading as the producer's wire JSON text."""
    return readings.select("reading_id", wire_json(readings).alias("payload"))


def encode_tsv(readings: DataFrame) -> DataFrame:
    """Each reading as one tab-separated line in wire order."""
    return readings.select("reading_id", codec.tsv_line(_wire_values(readings)).alias("line"))


def stamp_epoch(readings: DataFrame) -> DataFrame:
    """Collection time as epoch-seconds text."""
    return readings.select("reading_id", epoch_text(F.col("collected_at")).alias("ts_raw"))


def stamp_date(readings: DataFrame) -> DataFrame:
    """Collection date as yyyy-MM-dd text (UTC)."""
    return readings.select("reading_id", date_text(F.col("collected_at")).alias("ts_date"))


def publish_json(readings: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Kafka-ready rows: topic, key (server id) and wire JSON value."""
    return readings.select(
        "reading_id", F.lit(topic).alias("topic"), F.col("server_id").alias("msg_key"),
        wire_json(readings).alias("payload"))


def json_roundtrip_mismatches(readings: DataFrame) -> DataFrame:
    """Readings whose encoded payload does not decode back to the same values."""
    encoded = readings.select(
        "reading_id",
        F.col("server_id").alias("_server_id"),
        F.col("location").alias("_location"),
        F.col("alarm_count").alias("_alarm_count"),
        epoch_text(F.col("collected_at")).alias("_ts_text"),
        wire_json(readings).alias("_payload"),
    )
    decoded = parse_payload(encoded, F.col("_payload"))
    same = (
        F.col("f_timestamp").eqNullSafe(F.col("_ts_text"))
        & F.col("f_serverId").eqNullSafe(F.col("_server_id"))
        & F.col("f_location").eqNullSafe(F.col("_location"))
        & F.col("alarm_count").eqNullSafe(F.col("_alarm_count"))
    )
    return (
        decoded.select(
            "reading_id",
            F.when(F.col("outcome") != wire.ACCEPTED, F.col("outcome"))
            .when(~same, F.lit("mismatch")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def undelivered_readings(readings: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per wire JSON payload of ``readings`` that no message of ``payloads`` carries.

    A message carries a reading if it is one JSON object with the same text in
    all seven wire fields, whatever their order or further fields.  Both sides
    are reduced to different payloads before they meet, so one that was sent
    very often weighs no more than any other.
    """
    sent = readings.select("reading_id", "server_id", wire_json(readings).alias("message")).groupBy("message", "server_id") \
        .agg(F.min("reading_id").alias("first_id"), F.count(F.lit(1)).alias("readings"))
    names = [f"f_{name}" for name in wire.WIRE_NAMES]
    arrived = parse_payload(payloads.select("msg_value"), wire.utf8_text(F.col("msg_value"))) \
        .where(F.col("outcome") != wire.MALFORMED_JSON).select(*(F.col(name).alias(f"arrived_{name}") for name in names)).distinct()
    same = [F.col(name).eqNullSafe(F.col(f"arrived_{name}")) for name in names]
    return parse_payload(sent, F.col("message")).join(arrived, same, "left_anti") \
        .select("payload", F.col("server_id").alias("msg_key"), "first_id", "readings")


def readings_out_of_domain(readings: DataFrame) -> DataFrame:
    """Readings with a missing or out-of-range measurement, naming the failing columns."""
    checks = [
        F.when(~F.coalesce(F.col(name).between(low, high), F.lit(False)), F.lit(name))
        for name, low, high in DOMAINS
    ]
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return readings.select("reading_id", failed.alias("failed")).where(F.size("failed") > 0)


def readings_double_sent(readings: DataFrame) -> DataFrame:
    """Groups of readings equal in every column but ``reading_id`` (NULLs equal)."""
    others = [c for c in readings.columns if c != "reading_id"]
    return (
        readings.groupBy(*others)
        .agg(F.min("reading_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_id", "copies")
    )
