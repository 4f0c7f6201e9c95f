"""Runs of rises and pages carried from one micro-batch to the next.

A micro-batch brings messages of very many servers, most of them a few each.
Where the servers stand is therefore a table that is joined to the whole
micro-batch at once; nothing is done server by server.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alarmscope.streaming import processors
from alarmscope.streaming.changes import ChangeTable

_PLACE = ("kafka_ts", "kafka_partition", "kafka_offset", "topic")
_READING = (*_PLACE, "alarm_count")

# The last reading of every server and the rises up to it.
RUNS = ChangeTable(
    "server_id string, last struct<kafka_ts: timestamp, kafka_partition: int, kafka_offset: long, topic: string, alarm_count: long>, rises long",
    lambda rows: rows.groupBy("server_id").agg(F.max("last").alias("last"), F.max_by("rises", "last").alias("rises")))

# The last page of every server and the alerts held back since; both only grow.
PAGED = ChangeTable("server_id string, paged struct<page_us: long, held_back: long>",
                    lambda rows: rows.groupBy("server_id").agg(F.max("paged").alias("paged")))


def continued(rows: DataFrame, place: Sequence[str], *also: str) -> DataFrame:
    """``rows`` with the ``rise_count`` of each, in the order of ``place``, after the ``rises`` that its server had at its ``last`` reading.

    Rows that differ in ``also`` are counted apart.
    """
    in_order = Window.partitionBy("server_id", *also).orderBy(*place)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rises = F.coalesce(F.col("alarm_count") > F.coalesce(F.lag("alarm_count").over(in_order), F.col("last.alarm_count")), F.lit(False))
    return rows.withColumn("_n", F.row_number().over(in_order)).withColumn("_rises", rises) \
        .withColumn("_start", F.max(F.when(~F.col("_rises"), F.col("_n"))).over(so_far)) \
        .withColumn("rise_count", F.coalesce(F.col("_n") - F.col("_start"), F.col("rises") + F.col("_n")).cast("long")).drop("_n", "_rises", "_start")


def counted(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Each new reading once, with its ``rise_count`` after what its server had reached in ``runs``.

    A reading older than its server's last one cannot join a run that has moved
    on, so its ``rise_count`` is NULL.  A copy of the last one is left out.
    """
    own = [f.name for f in processors.KEYED_READING]
    place, last = F.struct(*_PLACE), F.struct(*(F.col(f"last.{c}") for c in _PLACE))
    new = readings.select(*own).dropDuplicates().join(runs, "server_id", "left").where(F.col("last").isNull() | (place != last)) \
        .withColumn("late", F.col("last").isNotNull() & (place < last))
    return continued(new, _PLACE, "late").select(*own, F.when(~F.col("late"), F.col("rise_count")).alias("rise_count"))


def last_readings(rows: DataFrame) -> DataFrame:
    """What :data:`RUNS` gains from counted readings."""
    last = F.struct(*_READING)
    return rows.where("rise_count is not null").groupBy("server_id").agg(F.max(last).alias("last"), F.max_by("rise_count", last).alias("rises"))


def pages(alerts: DataFrame, paged: DataFrame, quiet_s: int) -> DataFrame:
    """``server_id, pages, paged``: the alerts that become a page, each with those held back before it, and how :data:`PAGED` goes on.

    An alert less than ``quiet_s`` seconds after its server's last page is held back.
    """
    page = "array<struct<kafka_ts: timestamp, kafka_partition: int, kafka_offset: long, topic: string, alarm_count: long, rise_count: long, held_back: long>>"
    step = lambda us, held, found: F.struct(us.alias("page_us"), held.alias("held_back"), found.alias("pages"))

    def told(before: Column, alert: Column) -> Column:
        us, held = F.unix_micros(alert["kafka_ts"]), before["held_back"]
        one = F.array(F.struct(*(alert[c].alias(c) for c in (*_READING, "rise_count")), held.alias("held_back")))
        return F.when(us < before["page_us"] + int(quiet_s) * 1_000_000, step(before["page_us"], held + 1, before["pages"])) \
            .otherwise(step(us, F.lit(0).cast("long"), F.concat(before["pages"], one).cast(page)))

    in_order = F.sort_array(F.collect_list(F.struct(*_READING, "rise_count"))).alias("alerts")
    first = step(F.col("paged.page_us"), F.coalesce("paged.held_back", F.lit(0).cast("long")), F.array().cast(page))
    return alerts.groupBy("server_id").agg(in_order).join(paged, "server_id", "left") \
        .select("server_id", F.aggregate("alerts", first, told).alias("now")) \
        .select("server_id", "now.pages", F.struct("now.page_us", "now.held_back").alias("paged"))
