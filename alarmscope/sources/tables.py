"""Fixed schemas of the telemetry tables and a reader that uses them.

Nothing is inferred: each table is read with its declared schema, so a
drifting file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw messages of the topic as landed from Kafka (one row per delivered copy).
PAYLOADS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
])

# Text lines written by the offline exporter.
LANDED_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Typed readings waiting to be published.
READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("server_id", T.StringType()),
    T.StructField("cpu_core", T.IntegerType()),
    T.StructField("mem_free", T.IntegerType()),
    T.StructField("disk_free", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("alarm_count", T.LongType()),
])

# Saved per-server timer state.
DEADLINE_STATE = T.StructType([
    T.StructField("server_id", T.StringType()),
    T.StructField("deadline_ms", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
])

# Committed consumer-group positions.
CONSUMER_OFFSETS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

SCHEMAS = {
    "payloads": PAYLOADS,
    "landed_lines": LANDED_LINES,
    "readings": READINGS,
    "deadline_state": DEADLINE_STATE,
    "consumer_offsets": CONSUMER_OFFSETS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_if_present(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A Parquet table, or no rows if nothing has been written to ``path`` yet; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
