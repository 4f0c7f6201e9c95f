"""Synthetic telemetry: the producer's random records as a parallel job.

Each value is a uniform draw computed from a hash of the seed, the column
name and the row id, so a row's values do not depend on how the rows are
partitioned (``rand(seed)`` would change with the partition count), and
any slice of ids can be regenerated on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Site names the producer draws from, in its order.
LOCATIONS = ("深圳", "大朗", "长安", "北京", "台北", "印度", "孟加拉", "新加坡", "上海", "广州", "杭州", "重庆")

# Upper bounds (exclusive) of the producer's uniform draws.
CPU_CORES = 64
MEMORY = 128
DISK = 10_000
ALARMS = 9


def draw(seed: int, column: str, row_id: Column, bound: int) -> Column:
    """Uniform integer in ``[0, bound)``: the first 8 hex digits of
    md5("<seed>:<column>:<row id>") modulo ``bound``."""
    key = F.concat(F.lit(f"{seed}:{column}:"), row_id.cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint"), F.lit(bound)).cast("int")


def telemetry_columns(row_id: Column, clock: Column, servers: int, seed: int) -> list[Column]:
    """The seven telemetry columns for the given row ids and clock."""
    locations = F.array(*[F.lit(x) for x in LOCATIONS])
    return [
        F.unix_seconds(clock).cast("string").alias("ts_raw"),
        draw(seed, "server_id", row_id, servers).cast("string").alias("server_id"),
        draw(seed, "cpu_core", row_id, CPU_CORES).alias("cpu_core"),
        draw(seed, "mem_free", row_id, MEMORY).alias("mem_free"),
        draw(seed, "disk_free", row_id, DISK).alias("disk_free"),
        F.element_at(locations, draw(seed, "location", row_id, len(LOCATIONS)) + 1).alias("location"),
        draw(seed, "alarm_count", row_id, ALARMS).cast("bigint").alias("alarm_count"),
    ]


def generate_telemetry(spark: SparkSession, rows: int, servers: int = 200, seed: int = 42,
                       clock: Column | None = None, partitions: int | None = None) -> DataFrame:
    """A table of ``rows`` telemetry records with ids ``0 .. rows-1``.

    ``clock`` defaults to the query's current time (one read per query, so
    all rows of a run share it); pass a column of ``id`` for distinct times.
    """
    ids = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    clock = F.current_timestamp() if clock is None else clock
    return ids.select(F.col("id").alias("seq"), *telemetry_columns(F.col("id"), clock, servers, seed))


def telemetry_stream(spark: SparkSession, rows_per_second: int, servers: int = 200, seed: int = 42) -> DataFrame:
    """An endless stream of telemetry records from the ``rate`` source."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", int(rows_per_second)).load()
    return rate.select(F.col("value").alias("seq"),
                       *telemetry_columns(F.col("value"), F.col("timestamp"), servers, seed))
