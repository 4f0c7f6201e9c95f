"""Ingest of landed export files: text lines carrying topic payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alarmscope.functions import codec, wire
from alarmscope.operators.decode import parse_payload

LINE_ID = ("file_path", "line_no")


def repair_payloads(lines: DataFrame) -> DataFrame:
    """Unwrap CSV-quoted lines back to their JSON text; other lines unchanged."""
    return lines.select(*LINE_ID, codec.unquote_csv(F.col("line")).alias("repaired"))


def prepared_text(line):
    """Drop one leading byte-order mark and one trailing carriage return, then unwrap."""
    no_bom = F.regexp_replace(line, "^\\x{FEFF}", "")
    no_cr = F.regexp_replace(no_bom, "\\r\\z", "")
    return codec.unquote_csv(no_cr)


def nonblank_lines(lines: DataFrame) -> DataFrame:
    """The prepared ``text`` of every line that is not blank."""
    prepared = lines.select(*LINE_ID, prepared_text(F.col("line")).alias("text"))
    return prepared.where(~F.col("text").rlike("^\\s*\\z"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its prepared text, fields and outcome."""
    return parse_payload(nonblank_lines(lines), F.col("text"))


def ingest_landed_lines(lines: DataFrame) -> DataFrame:
    """Typed alerts from accepted landed lines (every path gives its own rows)."""
    return (
        classify_lines(lines)
        .where(F.col("outcome") == wire.ACCEPTED)
        .select(*LINE_ID, F.col("f_timestamp").alias("ts_raw"), F.col("f_serverId").alias("server_id"),
                F.col("f_location").alias("location"), "alarm_count")
    )


def landed_line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine of the file ingestion: rejected lines with reason and prepared text."""
    return (
        classify_lines(lines)
        .where(F.col("outcome") != wire.ACCEPTED)
        .select(*LINE_ID, F.col("outcome").alias("reason"), "text")
    )


def landed_file_duplicates(lines: DataFrame) -> DataFrame:
    """Files delivered again under another path.

    Each file gets a signature (line count and two independent 64-bit
    sums of per-line hashes of ``line_no`` and text).  Files sharing a
    signature are candidates; each is then checked line by line against
    the smallest path of its group, so a hash collision can never report
    a false copy and no all-pairs comparison is made.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.hash(F.col("line"), F.col("line_no"), F.lit("signature")).cast("decimal(38,0)")
    files = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("_s1"), F.sum(h2).alias("_s2"))
    groups = files.groupBy("lines", "_s1", "_s2").agg(
        F.min("file_path").alias("original"), F.count(F.lit(1)).alias("_files"))
    candidates = (
        files.join(groups.where(F.col("_files") >= 2), ["lines", "_s1", "_s2"], "inner")
        .where(F.col("file_path") != F.col("original"))
        .select("file_path", "original", "lines")
    )
    copy_lines = lines.join(candidates.select("file_path", "original"), "file_path", "inner")
    originals = candidates.select(F.col("original").alias("file_path")).distinct()
    orig_lines = lines.join(originals, "file_path", "left_semi").select(
        F.col("file_path").alias("original"), "line_no", F.col("line").alias("_orig_line"))
    matched = (
        copy_lines.join(orig_lines, ["original", "line_no"], "inner")
        .where(F.col("line") == F.col("_orig_line"))
        .groupBy("file_path").agg(F.count(F.lit(1)).alias("_matched"))
    )
    return (
        candidates.join(matched, "file_path", "inner")
        .where(F.col("_matched") == F.col("lines"))
        .select("file_path", "original", F.col("lines").cast(T.LongType()).alias("lines"))
    )
