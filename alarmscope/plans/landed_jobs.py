"""File-ingestion jobs over the landed export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alarmscope.config import run_folder
from alarmscope.operators import landed
from alarmscope.sources import sinks
from alarmscope.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def repair_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with CSV quoting undone."""
    return landed.repair_payloads(_lines(spark, tables_dir))


def ingest_landed_files(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Typed alerts from landed lines, written with their quarantine under ``path`` (default: a new run folder).

    :func:`alarmscope.streaming.jobs.ingest_landed` does the same for new files only.
    """
    path = path or run_folder(spark, "landed_alerts")
    sinks.write_table(landed.landed_line_rejects(_lines(spark, tables_dir)), f"{path}/quarantine")
    return sinks.stored(landed.ingest_landed_lines(_lines(spark, tables_dir)), f"{path}/alerts")


def landed_line_rejects(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Landed lines that cannot be decoded, with reason, written to ``path`` (default: a new run folder)."""
    return sinks.stored(landed.landed_line_rejects(_lines(spark, tables_dir)), path or run_folder(spark, "landed_line_rejects"))


def landed_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once under different paths."""
    return landed.landed_file_duplicates(_lines(spark, tables_dir))


# DuckDB statement of the CSV unwrapping over a view ``landed_lines``.
REPAIR_PAYLOADS_SQL = """
SELECT file_path, line_no,
       CASE WHEN length(line) >= 2 AND starts_with(line, '"') AND ends_with(line, '"')
            THEN replace(substr(line, 2, length(line) - 2), '""', '"')
            ELSE line END AS repaired
FROM landed_lines
"""
