"""Runs over the topic that deliver each message once, however often they are stopped.

A run first plans the offsets it will read and writes them down, then writes its
outputs to folders of its own number, and last commits that number.  A run that
stopped before its commit is done again with the same offsets and replaces its
own folders; readers see committed runs only.

    <path>/plans/run=N     offsets from and until which run N reads, by partition
    <path>/<output>/run=N  what it wrote
    <path>/commits/run=N   written last
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.sources.sinks import write_table
from alarmscope.sources.tables import read_if_present

PARTITION = ("topic", "kafka_partition")
PLAN = "topic string, kafka_partition int, from_offset long, until_offset long, run int"
COMMIT = "committed_at timestamp, run int"


def last_commit(spark: SparkSession, path: str) -> int:
    """The number of the last committed run; 0 before the first."""
    return read_if_present(spark, f"{path}/commits", COMMIT).agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]


def positions(spark: SparkSession, path: str) -> DataFrame:
    """``topic, kafka_partition, next_offset, committed_at``: where the next run goes on."""
    commits = read_if_present(spark, f"{path}/commits", COMMIT)
    plans = read_if_present(spark, f"{path}/plans", PLAN).where(F.col("run") == last_commit(spark, path))
    return plans.join(commits, "run").select(*PARTITION, F.col("until_offset").alias("next_offset"), "committed_at")


def read_committed(spark: SparkSession, path: str, output: str) -> DataFrame:
    """All rows of one output that committed runs wrote."""
    return spark.read.parquet(f"{path}/{output}").where(F.col("run") <= last_commit(spark, path)).drop("run")


def run_once(payloads: DataFrame, start: DataFrame, path: str, outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> int:
    """Deliver all messages since the last commit to ``outputs`` (name to builder) and commit; returns the run's number.

    ``start`` (``topic, kafka_partition, next_offset``) counts before the first
    commit only.  A partition that nobody has committed yet starts at its end,
    and so does one that appears between two runs at its beginning: whatever
    arrives after a run is read by the next.
    """
    spark = payloads.sparkSession
    done = last_commit(spark, path)
    run = done + 1
    known = read_if_present(spark, f"{path}/plans", PLAN)
    if known.where(F.col("run") == run).isEmpty():
        begun = (positions(spark, path) if done else start).select(*PARTITION, F.col("next_offset").alias("from_offset")).distinct()
        ends = payloads.groupBy(*PARTITION).agg((F.max("kafka_offset") + 1).alias("until_offset"))
        first = F.lit(0) if done else F.col("until_offset")
        plan = ends.join(begun, list(PARTITION), "full_outer").select(
            *PARTITION, F.coalesce("from_offset", first).alias("from_offset"), F.greatest("from_offset", "until_offset").alias("until_offset"))
        write_table(plan, f"{path}/plans/run={run}")
    plan = spark.read.schema(PLAN).parquet(f"{path}/plans").where(F.col("run") == run).drop("run")
    due = payloads.join(plan, list(PARTITION)).where("kafka_offset >= from_offset and kafka_offset < until_offset").select(*payloads.columns)
    for name, build in outputs.items():
        write_table(build(due), f"{path}/{name}/run={run}")
    write_table(spark.range(1).select(F.current_timestamp().alias("committed_at")), f"{path}/commits/run={run}")
    return run
