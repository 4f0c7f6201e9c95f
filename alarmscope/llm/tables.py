"""Reading corpus tables and cutting lineage in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from alarmscope.config import checkpoint_root, run_folder

# Lets Spark delete a query's shuffle files as soon as the query has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``tables_dir`` with the schema its files carry."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared folder, so that it outlives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


class Rounds:
    """Tables of a job that computes the same table again and again, each from the last.

    Inside ``with Rounds(spark, job) as rounds``, ``rounds.keep(df)`` writes a
    table to the shared folder and removes the one that it replaces, and shuffle
    files go once their query has ended.  So the disk holds no more after many
    rounds than after two.  The last table stays.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.folder, self.written = spark, run_folder(spark, job), 0

    def __enter__(self) -> Rounds:
        self.before = self.spark.conf.get(_CLEANUP)
        self.spark.conf.set(_CLEANUP, "true")
        return self

    def __exit__(self, *error) -> None:
        self.spark.conf.set(_CLEANUP, self.before)

    def keep(self, df: DataFrame, *partitions: str) -> DataFrame:
        """``df`` written, in folders by ``partitions``, and read back."""
        old, self.written = self.written, self.written + 1
        df.write.partitionBy(*partitions).option("compression", "zstd").parquet(f"{self.folder}/{self.written}")
        self._remove(old)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{self.written}")

    def keep_dealt(self, df: DataFrame, key: str, parts: int) -> DataFrame:
        """``df`` written in ``parts`` by ``key`` and read back; grouping it by ``key`` again and again then never shuffles it.

        Spark knows of the parts only through a table's entry in the catalog, which is gone again afterwards.
        """
        old, self.written, name = self.written, self.written + 1, f"dealt_{uuid.uuid4().hex}"
        df.write.bucketBy(parts, key).option("compression", "zstd").option("path", f"{self.folder}/{self.written}").saveAsTable(name)
        self._remove(old)
        table = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")  # the files are outside the warehouse and stay
        return table

    def clear(self) -> None:
        """Remove the last table too."""
        self._remove(self.written)

    def _remove(self, number: int) -> None:
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{number}")
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
