"""Data-quality, throughput and fleet reports over the topic.

All of these are aggregates.  Spark combines them map-side (partial
aggregation), so a hot server, partition or payload contributes one
partial row per task instead of all its rows to one task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alarmscope.functions import wire
from alarmscope.functions.stamps import utc_date, utc_hour
from alarmscope.operators.decode import MESSAGE_ID

OVERSIZED_BYTES = 1_024
TOP_TALKERS = 10

# Lag buckets of arrival minus event time, in seconds: name and lower bound.
LAG_BUCKETS = (
    ("future", None),
    ("under_10s", 0),
    ("under_10m", 10),
    ("under_6h", 600),
    ("under_1d", 21_600),
    ("days", 86_400),
)

# Java's \s with Unicode classes: leading and trailing white space of a name.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def payload_text(messages: DataFrame) -> DataFrame:
    """Messages as text with broker metadata (NULL text for invalid UTF-8)."""
    return messages.select(
        *MESSAGE_ID, "kafka_ts",
        wire.utf8_text(F.col("msg_key")).alias("key_text"),
        wire.utf8_text(F.col("msg_value")).alias("payload"),
        (F.col("msg_value").isNull() | F.is_valid_utf8(F.col("msg_value").cast("string"))).alias("valid_utf8"),
    )


def oversized_payloads(messages: DataFrame, max_bytes: int = OVERSIZED_BYTES) -> DataFrame:
    """Messages whose payload is longer than ``max_bytes`` bytes."""
    size = F.octet_length(F.col("msg_value")).cast("bigint")
    return messages.where(size > F.lit(int(max_bytes))).select(*MESSAGE_ID, "kafka_ts", size.alias("bytes"))


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payload bytes delivered as two or more distinct messages.

    Grouping on the bytes themselves keeps the report exact; the
    aggregate is combined map-side, so one payload repeated across a third
    of the topic still costs one partial row per task.
    """
    return (
        messages.where(F.col("msg_value").isNotNull())
        .groupBy("msg_value")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("kafka_ts").alias("first_ts"),
             F.max("kafka_ts").alias("last_ts"))
        .where(F.col("messages") >= 2)
        .select(wire.utf8_text(F.col("msg_value")).alias("payload"), "messages", "first_ts", "last_ts")
    )


def field_names(objects: DataFrame, text: Column) -> DataFrame:
    """Distinct top-level field names per message, read with the wire options."""
    as_map = F.from_json(text, T.MapType(T.StringType(), T.StringType()), wire.JSON_OPTIONS)
    return objects.select(*MESSAGE_ID, F.explode(F.array_distinct(F.map_keys(as_map))).alias("field_name"))


def extra_field_report(object_messages: DataFrame) -> DataFrame:
    """How many messages carry each top-level field name; ``wire`` marks the seven wire fields.

    ``object_messages`` may hold copies of a message: names are paired with
    the message identity and deduplicated as narrow pairs, so the payload
    text itself is never shuffled.
    """
    names = field_names(object_messages, F.col("payload")).dropDuplicates()
    return (
        names.groupBy("field_name").agg(F.count(F.lit(1)).alias("messages"))
        .select("field_name", "messages", F.col("field_name").isin(*wire.WIRE_NAMES).alias("wire"))
    )


def canonical_server_id(raw: Column) -> Column:
    """A server id without edge white space and, if numeric, without leading zeros."""
    trimmed = F.regexp_replace(raw, _EDGE_SPACE, "")
    unpadded = F.regexp_replace(trimmed, "^0+", "")
    return F.when(trimmed.rlike("^[0-9]+\\z"), F.when(unpadded == "", F.lit("0")).otherwise(unpadded)).otherwise(trimmed)


def nfkc_text(column: Column) -> Column:
    """Unicode NFKC form of each text, as an Arrow-batched pandas UDF.

    Spark has no built-in Unicode normalisation; callers apply this to the
    distinct values of a column only.  The function is built here rather
    than at module level so that it is shipped to the Python workers by
    value and does not require this package on the executors.
    """
    def normalize(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))

    return F.pandas_udf(normalize, T.StringType())(column)


def _variants(counts: DataFrame, raw: str, canonical: Column) -> DataFrame:
    """Raw values whose canonical form is shared with another raw value.

    ``counts`` has one row per distinct raw value, so the window over the
    canonical form runs on a table the size of the distinct-value set.
    """
    with_canon = counts.withColumn("canonical", canonical)
    spread = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (
        with_canon.withColumn("_spellings", spread)
        .where(F.col("_spellings") >= 2)
        .select("canonical", raw, "messages")
    )


def server_id_variants(alerts: DataFrame) -> DataFrame:
    """Server ids spelled several ways (zero or space padding)."""
    counts = alerts.where(F.col("server_id").isNotNull()).groupBy("server_id").agg(
        F.count(F.lit(1)).alias("messages"))
    return _variants(counts, "server_id", canonical_server_id(F.col("server_id")))


def location_variants(alerts: DataFrame) -> DataFrame:
    """Site names reported in several spellings (padding, full-width forms)."""
    counts = alerts.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("messages"))
    canonical = F.regexp_replace(nfkc_text(F.col("location")), _EDGE_SPACE, "")
    return _variants(counts, "location", canonical)


def partition_hourly_rate(sized_messages: DataFrame) -> DataFrame:
    """Messages and payload bytes per partition and UTC hour.

    Expects one row per message with ``kafka_partition``, ``kafka_ts`` and
    ``bytes`` (payload length, NULL for a tombstone, counted as 0).
    """
    return (
        sized_messages.groupBy("kafka_partition", utc_hour(F.col("kafka_ts")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"),
             F.sum(F.coalesce(F.col("bytes"), F.lit(0))).cast("bigint").alias("bytes"))
    )


def partition_lag_report(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Committed position, log end and lag per partition.

    The lag counts distinct messages at or after the commit; partitions in
    either table appear, with NULLs where the other side is missing.
    """
    partition = ["topic", "kafka_partition"]
    commits = offsets.select(*partition, "next_offset").dropDuplicates()
    ends = (
        messages.select(*MESSAGE_ID).join(commits, partition, "left").groupBy(*partition)
        .agg((F.max("kafka_offset") + 1).alias("end_offset"),
             F.count_if(F.col("kafka_offset") >= F.col("next_offset")).alias("_behind"))
    )
    lag = F.when(F.col("next_offset").isNotNull(), F.coalesce(F.col("_behind"), F.lit(0)))
    return ends.join(commits, partition, "full_outer").select(*partition, "next_offset", "end_offset", lag.alias("lag"))


def payload_error_summary(outcomes: DataFrame) -> DataFrame:
    """Accepted messages and each rejection reason per UTC arrival day, with shares."""
    daily = outcomes.groupBy(utc_date(F.col("kafka_ts")).alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("messages"))
    day_total = F.sum("messages").over(Window.partitionBy("day"))
    return daily.select("day", "outcome", "messages", (F.col("messages") / day_total).alias("share"))


def server_alarm_stats(alerts: DataFrame) -> DataFrame:
    """Per-server message count, count range, exact total and mean, first and last arrival."""
    total = F.sum(F.col("alarm_count").cast("decimal(38,0)"))
    return (
        alerts.where(F.col("server_id").isNotNull()).groupBy("server_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("alarm_count").alias("min_count"),
            F.max("alarm_count").alias("max_count"),
            total.alias("sum_count"),
            F.min("kafka_ts").alias("first_ts"),
            F.max("kafka_ts").alias("last_ts"),
        )
        .select("server_id", "messages", "min_count", "max_count", "sum_count",
                (F.col("sum_count").cast("double") / F.col("messages")).alias("mean_count"),
                "first_ts", "last_ts")
    )


def location_alarm_summary(alerts: DataFrame) -> DataFrame:
    """Alarm totals by reported site (exact text; NULL is its own group)."""
    return alerts.groupBy("location").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("alarm_count").cast("decimal(38,0)")).alias("sum_count"),
        F.count_distinct("server_id").alias("servers"),
    )


def top_talkers(alerts: DataFrame, k: int = TOP_TALKERS) -> DataFrame:
    """The ``k`` servers with the most messages, ranked (ties by server id)."""
    counts = alerts.where(F.col("server_id").isNotNull()).groupBy("server_id").agg(
        F.count(F.lit(1)).alias("messages"))
    # orderBy + limit plans as a per-partition top-k, so only k rows per task move.
    top = counts.orderBy(F.col("messages").desc(), F.col("server_id").asc()).limit(int(k))
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("server_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "server_id", "messages")


def approx_active_servers_hourly(alerts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct servers per UTC hour from mergeable HLL sketches.

    The sketch keeps exact coupons for small hours and about 0.8 % standard
    error (``lg_config_k`` 14) for large ones; sketches of the same hour
    from different runs or micro-batches can be unioned.
    """
    return (
        alerts.where(F.col("server_id").isNotNull())
        .groupBy(utc_hour(F.col("kafka_ts")).alias("hour"))
        .agg(F.hll_sketch_agg("server_id", lg_config_k).alias("_sketch"))
        .select("hour", F.hll_sketch_estimate("_sketch").alias("servers"))
    )


def approx_alarm_quantiles(alerts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily approximate p50, p90 and p99 of alarm counts (rank error <= 1/accuracy)."""
    q = F.percentile_approx("alarm_count", [0.5, 0.9, 0.99], accuracy)
    return (
        alerts.groupBy(utc_date(F.col("kafka_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def event_lag_histogram(alerts_with_time: DataFrame) -> DataFrame:
    """Messages and largest lag per bucket of arrival minus event time."""
    lag_us = F.unix_micros("kafka_ts") - F.unix_micros("event_time")
    bucket = None
    for name, low in reversed(LAG_BUCKETS):
        cond = F.col("lag_s") < 0 if low is None else F.col("lag_s") >= low
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return (
        alerts_with_time.where(F.col("event_time").isNotNull())
        .withColumn("_us", lag_us)
        .withColumn("lag_s", F.expr("(_us - pmod(_us, 1000000)) div 1000000"))  # doubles would round large lags
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("messages"), F.max("lag_s").alias("max_lag_s"))
    )


def servers_split_across_partitions(alerts: DataFrame) -> DataFrame:
    """Servers whose messages sit in two or more partitions."""
    return (
        alerts.where(F.col("server_id").isNotNull()).groupBy("server_id")
        .agg(F.count_distinct("kafka_partition").alias("partitions"), F.count(F.lit(1)).alias("messages"))
        .where(F.col("partitions") >= 2)
    )


def key_payload_mismatch(alerts_with_key: DataFrame) -> DataFrame:
    """Keyed messages whose key text differs from the payload's server id."""
    key_text = wire.utf8_text(F.col("msg_key"))
    return (
        alerts_with_key.where(F.col("msg_key").isNotNull())
        .select(*MESSAGE_ID, key_text.alias("key_text"), "server_id")
        .where(~F.col("key_text").eqNullSafe(F.col("server_id")) | F.col("key_text").isNull()
               | F.col("server_id").isNull())
    )


def current_server_status(alerts: DataFrame) -> DataFrame:
    """Each server's latest decoded reading and its number of messages."""
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset", "topic")
    last = F.max_by(F.struct("kafka_ts", "ts_raw", "location", "alarm_count"), order)
    return (
        alerts.where(F.col("server_id").isNotNull()).groupBy("server_id")
        .agg(last.alias("_last"), F.count(F.lit(1)).alias("messages"))
        .select("server_id", "_last.kafka_ts", "_last.ts_raw", "_last.location", "_last.alarm_count", "messages")
    )


def partition_skew_report(alerts: DataFrame) -> DataFrame:
    """Per partition and UTC arrival day: messages, the busiest server and its share.

    Shows how much one hot key dominates a partition, which is what decides
    whether per-server work needs salting.  Counts are combined map-side;
    the ranking window runs over one row per (partition, day, server).
    """
    per_server = (
        alerts.where(F.col("server_id").isNotNull())
        .groupBy("kafka_partition", utc_date(F.col("kafka_ts")).alias("day"), "server_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    group = Window.partitionBy("kafka_partition", "day")
    ranked = group.orderBy(F.col("_n").desc(), F.col("server_id").asc())
    return (
        per_server.withColumn("messages", F.sum("_n").over(group))
        .withColumn("_rank", F.row_number().over(ranked))
        .where(F.col("_rank") == 1)
        .select("kafka_partition", "day", "messages", F.col("server_id").alias("top_server"),
                F.col("_n").alias("top_messages"), (F.col("_n") / F.col("messages")).alias("top_share"))
    )
