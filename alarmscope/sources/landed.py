"""Landed export files: text files of topic payloads, one per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"


def numbered_lines(parts: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` of the lines that :func:`read_lines` gives.

    Each task counts the lines of its part of a file.  The sums of these counts
    tell where the next part starts, so that only one row a part is exchanged.

    Spark's reader takes a byte-order mark off a file.  It is put back where the
    file is longer than its lines; in compressed files it stays off.  A file
    that holds nothing else has no line.
    """
    placed = parts.withColumn("_at", F.monotonically_increasing_id())  # without gaps within a part
    of_file = Window.partitionBy("file_path")
    before = of_file.orderBy("part_start").rowsBetween(Window.unboundedPreceding, -1)
    # Two more than the ends of all lines, or three if the last line has one too.
    marked = (F.col("file_size") - F.sum("_bytes").over(of_file)).isin(2, 3) & ~F.col("file_path").rlike(COMPRESSED)
    shifts = (
        placed.groupBy("file_path", "part_start", "file_size")
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.sum(F.octet_length("line") + F.lit(1).cast("bigint")).alias("_bytes"))
        .select("file_path", "part_start", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_shift"), marked.alias("_marked"))
    )
    line_no = F.col("_at") + F.col("_shift")
    line = F.when(F.col("_marked") & (line_no == 1), F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
    return placed.join(shifts, ["file_path", "part_start"]).select("file_path", line_no.alias("line_no"), line.alias("line"))


def read_lines(spark: SparkSession, folder: str, streaming: bool = False, max_files_per_trigger: int = 16) -> DataFrame:
    """The lines of all text files under ``folder``, each with its file and the part of it that one task read.

    Lines end at ``\\n`` only, so a Windows line end leaves its carriage return on
    the line.  As a stream, the file source records in its checkpoint which
    files it has processed, so a restart skips them.
    """
    reader = (spark.readStream if streaming else spark.read).option("recursiveFileLookup", "true").option("lineSep", "\n")
    if streaming:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.schema("value string").text(folder).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("part_start"),
        F.col("_metadata.file_size").alias("file_size"), F.col("value").alias("line"))


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed text files as ``file_path``, ``line_no``, ``line``; large files are read by several tasks."""
    return numbered_lines(read_lines(spark, folder))
