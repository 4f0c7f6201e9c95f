"""The ``etl`` topic as a DataFrame, from Kafka or from landed files.

Both paths give the columns of the landed topic copy (``topic``,
``kafka_partition``, ``kafka_offset``, ``kafka_ts``, ``msg_key``,
``msg_value``), so every operator works unchanged on either.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.sources.tables import PAYLOADS

TOPIC = "etl"


def kafka_columns(raw: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the landed-copy names."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = TOPIC,
    starting_offsets: str = "latest",
    streaming: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic (needs the spark-sql-kafka connector on the classpath).

    ``starting_offsets`` is ``latest`` (the consumer group's offset reset),
    ``earliest`` or a JSON map of per-partition offsets, for example from
    :func:`committed_offsets_json`.  Extra ``options`` pass through, e.g.
    ``startingTimestamp`` to replay from an instant.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_columns(reader.load())


def committed_offsets_json(offsets: DataFrame, partitions: list[int], topic: str = TOPIC) -> str:
    """Kafka ``startingOffsets`` JSON from a committed-offsets table.

    The table holds one row per committed partition, so it is small by
    construction and is collected.  ``partitions`` lists all that the topic has,
    since Spark wants every one of them named; those without a commit start at
    the latest offset (``-1``), the consumer group's offset reset.
    """
    rows = offsets.where(F.col("topic") == topic).select("kafka_partition", "next_offset").distinct().collect()
    start = {str(p): -1 for p in partitions}
    start.update({str(r["kafka_partition"]): int(r["next_offset"]) for r in rows})
    return json.dumps({topic: start})


def replay_options(start: dt.datetime) -> dict[str, str]:
    """Kafka options that start every partition at its first offset at or
    after ``start`` (the broker looks the offsets up by timestamp)."""
    millis = int(start.timestamp() * 1000)
    return {"startingTimestamp": str(millis), "startingOffsetsByTimestampStrategy": "latest"}


def read_payload_files(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream over Parquet files of topic rows dropped into ``folder``.

    Files are picked up in arrival order, ``max_files_per_trigger`` per
    micro-batch; the schema is fixed, nothing is inferred.
    """
    return (
        spark.readStream.schema(PAYLOADS)
        .option("maxFilesPerTrigger", int(max_files_per_trigger))
        .parquet(folder)
    )
