"""Rising alarms in the order readings were taken, on a topic that delivers them in another.

A reading waits until no earlier one of its server can still arrive.  Messages
count only if they arrive within a tolerance of their payload time, and each
partition delivers in order of arrival, so this is certain once every partition
has been read up to the reading's time plus the tolerance.  The slowest
partition sets the pace; one read hours behind the others hides no rise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alarmscope.functions import wire
from alarmscope.operators import decode
from alarmscope.operators.decode import MESSAGE_ID
from alarmscope.sources.tables import read_if_present
from alarmscope.streaming.changes import ChangeTable
from alarmscope.streaming.rises import continued

TOLERANCE = dt.timedelta(hours=1)
_ARRIVAL = ("kafka_ts", "kafka_partition", "kafka_offset", "topic")
_READING = ("server_id", "event_time", *_ARRIVAL, "alarm_count")
_WAITING = ("server_id string, event_time timestamp, kafka_ts timestamp, kafka_partition int, kafka_offset long, topic string, "
            "alarm_count long, content string")
_ALERT = "topic string, kafka_partition int, kafka_offset long, server_id string, event_time timestamp, alarm_count long, rise_count long"
_PLACE = "event_time: timestamp, kafka_ts: timestamp, kafka_partition: int, kafka_offset: long, topic: string, alarm_count: long"

# Where each server's sequence stands: its last reading and the rises up to it.
_LAST = ChangeTable(f"server_id string, last struct<{_PLACE}>, rises long",
                    lambda rows: rows.groupBy("server_id").agg(F.max("last").alias("last"), F.max_by("rises", "last").alias("rises")))


def _counted(readings: DataFrame, last: DataFrame) -> DataFrame:
    """Each reading once, with its ``rise_count`` after what the server's earlier readings had reached."""
    arrival = F.min(F.struct(*_ARRIVAL)).alias("first")
    digest = F.unhex("content")  # half the size of its text in the shuffle
    once = readings.groupBy(digest, "server_id", "event_time", "alarm_count").agg(arrival).select("server_id", "event_time", "first.*", "alarm_count")
    is_new = F.col("last").isNull() | (F.struct(*_READING[1:]) > F.col("last"))
    return continued(once.join(last, "server_id", "left").where(is_new), _READING[1:-1]).select(*_READING, "rise_count")


def rising_alarms(payloads: DataFrame, out_path: str, state_path: str, checkpoint: str, partitions: int, rises: int = 3,
                  tolerance: dt.timedelta = TOLERANCE, trigger: dict | None = None) -> StreamingQuery:
    """Append to ``<out_path>/alerts`` each reading at which a server's count has risen ``rises`` times or more in a row.

    ``partitions`` is how many the topic has; nothing is final before all have
    been read.  Messages further than ``tolerance`` from their payload time go to
    ``<out_path>/late``.  Messages of equal content are one reading, at the
    place of the first.  :func:`read_alerts` also counts what still waits.
    """
    micros = tolerance // dt.timedelta(microseconds=1)
    classified = decode.with_event_time(decode.classify_messages(payloads)).withColumn("content", F.sha2("msg_value", 256))
    stream = classified.select(*_READING, "content", "outcome")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = lambda name, number: f"{state_path}/{name}/batch={number}"
        batch.persist()
        read_to = read_if_present(spark, state("read_to", batch_id - 1), "topic string, kafka_partition int, kafka_ts timestamp") \
            .unionByName(batch.select("topic", "kafka_partition", "kafka_ts")).groupBy("topic", "kafka_partition").agg(F.max("kafka_ts").alias("kafka_ts"))
        read_to.write.mode("overwrite").parquet(state("read_to", batch_id))
        seen, slowest = spark.read.parquet(state("read_to", batch_id)).agg(F.count(F.lit(1)), F.min(F.unix_micros("kafka_ts"))).first()

        readings = batch.where((F.col("outcome") == wire.ACCEPTED) & F.col("server_id").isNotNull() & F.col("event_time").isNotNull())
        in_time = F.abs(F.unix_micros("event_time") - F.unix_micros("kafka_ts")) <= micros
        readings.where(~in_time).select(*MESSAGE_ID, "server_id", "kafka_ts", "event_time", "alarm_count").distinct() \
            .write.mode("overwrite").parquet(f"{out_path}/late/batch={batch_id}")
        waiting = read_if_present(spark, state("waiting", batch_id - 1), _WAITING).unionByName(readings.where(in_time).drop("outcome")).distinct()
        final = F.unix_micros("event_time") < (slowest - micros if seen >= partitions else -(1 << 63))
        waiting.where(~final).write.mode("overwrite").parquet(state("waiting", batch_id))

        counted = _counted(waiting.where(final), _LAST.read(spark, f"{state_path}/last", batch_id)).persist()
        counted.where(F.col("rise_count") >= rises).select(*MESSAGE_ID, "server_id", "event_time", "alarm_count", "rise_count") \
            .write.mode("overwrite").parquet(f"{out_path}/alerts/batch={batch_id}")
        place = F.struct(*_READING[1:])
        _LAST.write(counted.groupBy("server_id").agg(F.max(place).alias("last"), F.max_by("rise_count", place).alias("rises")),
                    f"{state_path}/last", batch_id)
        counted.unpersist()
        batch.unpersist()

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_alerts(spark: SparkSession, out_path: str, state_path: str, rises: int = 3) -> DataFrame:
    """All alerts so far, with those among the readings that still wait as if no more came."""
    told = read_if_present(spark, f"{out_path}/alerts", f"{_ALERT}, batch int").drop("batch")
    waiting = read_if_present(spark, f"{state_path}/waiting", f"{_WAITING}, batch int")
    newest = waiting.where(F.col("batch") == _last_batch(spark, state_path)).drop("batch")
    rest = _counted(newest, _LAST.read(spark, f"{state_path}/last")).where(F.col("rise_count") >= rises)
    return told.unionByName(rest.select(*told.columns))


def _last_batch(spark: SparkSession, state_path: str) -> int | None:
    return read_if_present(spark, f"{state_path}/read_to", "batch int").agg(F.max("batch")).first()[0]
