import hashlib
import json

from pyspark.sql import functions as F

from alarmscope.operators import decode
from alarmscope.operators.readings import wire_json
from alarmscope.sources import synthetic


def _rows(df):
    return sorted(tuple(r) for r in df.drop("ts_raw").collect())


def test_draws_follow_the_md5_rule_and_ignore_partitioning(spark):
    clock = F.timestamp_seconds(F.lit(1772409600))
    one = synthetic.generate_telemetry(spark, 2000, clock=clock, partitions=1)
    many = synthetic.generate_telemetry(spark, 2000, clock=clock, partitions=7)
    assert _rows(one) == _rows(many)
    first = one.where("seq = 0").first()
    assert first.server_id == "6"
    for r in one.limit(50).collect():
        digest = hashlib.md5(f"42:server_id:{r.seq}".encode()).hexdigest()
        assert int(r.server_id) == int(digest[:8], 16) % 200


def test_values_stay_in_the_producer_domains(spark):
    df = synthetic.generate_telemetry(spark, 5000, servers=200)
    stats = df.agg(F.min("cpu_core"), F.max("cpu_core"), F.min("mem_free"), F.max("mem_free"),
                   F.min("disk_free"), F.max("disk_free"), F.min("alarm_count"), F.max("alarm_count"),
                   F.count_distinct("server_id"), F.count_distinct("location")).first()
    assert tuple(stats[:4]) == (0, 63, 0, 127) and tuple(stats[6:]) == (0, 8, 200, 12)
    assert 0 <= stats[4] and stats[5] <= 9999


def test_generated_records_encode_and_decode_back(spark):
    df = synthetic.generate_telemetry(spark, 500, clock=F.timestamp_seconds(F.lit(1772409600)))
    readings = df.select(F.col("seq").alias("reading_id"), F.timestamp_seconds(F.col("ts_raw").cast("bigint")).alias("collected_at"),
                         "server_id", "cpu_core", "mem_free", "disk_free", "location", "alarm_count")
    encoded = readings.select("reading_id", "server_id", "location", F.col("alarm_count").alias("want"),
                              wire_json(readings).alias("t"))
    out = decode.parse_payload(encoded, F.col("t")).collect()
    assert all(r.outcome == "accepted" and r.alarm_count == r.want and r.f_serverId == r.server_id for r in out)
    assert json.loads(out[0].t)["timestamp"] == "1772409600"
