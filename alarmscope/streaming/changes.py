"""Tables that a stream keeps current without a table format that can update rows.

Every micro-batch writes what changed to a folder of its own.  Now and then all
changes so far are folded into a snapshot with one row per key, so a reader needs
the last snapshot and the few changes after it, however long the stream has run.

    <path>/changes/batch=N    what micro-batch N changed
    <path>/snapshots/upto=N   everything up to micro-batch N, folded
    <path>/complete/upto=N    written once that snapshot is whole

A snapshot that was not finished is never read, and a micro-batch that runs again
replaces its own folder.  Folders that a snapshot has made superfluous stay until
an operator removes them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.sources.tables import read_if_present

SNAPSHOT_EVERY = 20


@dataclass(frozen=True)
class ChangeTable:
    """A table whose rows of one key ``fold`` merges into one; rows and folded rows have the same ``schema``."""

    schema: str
    fold: Callable[[DataFrame], DataFrame]
    snapshot_every: int = SNAPSHOT_EVERY

    def _last_snapshot(self, spark: SparkSession, path: str, before: int | None) -> int:
        done = read_if_present(spark, f"{path}/complete", "changes long, upto int")
        return (done if before is None else done.where(F.col("upto") < before)).agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]

    def read(self, spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
        """One row per key, of all micro-batches or of those ``before`` one."""
        last = self._last_snapshot(spark, path, before)
        rows = read_if_present(spark, f"{path}/changes", f"{self.schema}, batch int").where(F.col("batch") > last)
        rows = (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")
        if last >= 0:
            rows = rows.unionByName(spark.read.schema(self.schema).parquet(f"{path}/snapshots/upto={last}"))
        return self.fold(rows)

    def write(self, changed: DataFrame, path: str, batch_id: int) -> None:
        """Add what a micro-batch changed."""
        spark = changed.sparkSession
        changed.write.mode("overwrite").parquet(f"{path}/changes/batch={batch_id}")
        if (batch_id + 1) % self.snapshot_every == 0 and self._last_snapshot(spark, path, batch_id + 1) < batch_id:
            self.read(spark, path, batch_id + 1).write.mode("overwrite").parquet(f"{path}/snapshots/upto={batch_id}")
            spark.range(1).select(F.lit(self.snapshot_every).cast("long").alias("changes")).coalesce(1) \
                .write.mode("overwrite").parquet(f"{path}/complete/upto={batch_id}")
