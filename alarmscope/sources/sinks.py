"""Writers for the jobs' outputs: tables, day-partitioned tables, text
files and Kafka topics.  All of them write through Spark's commit
protocol, so a failed write leaves no partial output behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet table; ``overwrite`` makes a rerun give the same table."""
    df.write.mode(mode).parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path``, in place of what an earlier run wrote there, and read back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_day(df: DataFrame, path: str, day_column: str) -> None:
    """Write a table partitioned by ``day_column``, replacing only the days present.

    Dynamic partition overwrite: a rerun over some days rewrites those day
    folders and leaves all others alone; NULL days go to Spark's
    ``__HIVE_DEFAULT_PARTITION__`` folder.  Rows are rebalanced by day first, so
    each task writes few files and a large day is spread over many tasks.
    """
    (
        df.hint("rebalance", day_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_column)
        .parquet(path)
    )


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one UTF-8 line per row, no header; a rerun replaces the folder."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def kafka_rows(df: DataFrame, key: str | None, value: str) -> DataFrame:
    """The ``key``/``value`` columns Spark's Kafka sink expects."""
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), F.col(value).cast("binary").alias("value"))


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str, key: str | None, value: str,
                checkpoint: str | None = None, acks: str = "1"):
    """Publish rows to a Kafka topic (needs the spark-sql-kafka connector).

    Kafka's default partitioner hashes the key, so rows with equal keys land
    in one partition and keep their order there.  Delivery is at least
    once.  A streaming ``df`` needs a ``checkpoint`` and returns the query.
    """
    rows = kafka_rows(df, key, value)
    if df.isStreaming:
        return (
            rows.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", acks)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    (
        rows.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", acks)
        .option("topic", topic)
        .save()
    )
    return None
