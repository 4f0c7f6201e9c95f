"""Streams whose result must not depend on how messages reach them."""

import datetime as dt
import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from alarmscope.sources.tables import read_table
from alarmscope.sources.topic import read_payload_files
from alarmscope.streaming import event_order
from alarmscope.streaming.changes import ChangeTable
from tests import expected
from tests.oracle_rows import accepted
from tests.stream_files import write_batches


def in_event_order(tables, rises=3):
    first = {}
    for m in accepted(tables):
        t = expected.parse_event_time(m["fields"]["timestamp"])
        if m["fields"]["serverId"] is None or t is None or abs(t - expected.naive(m["kafka_ts"])) > dt.timedelta(hours=1):
            continue
        arrival = expected.order_key(m)
        if m["msg_value"] not in first or arrival < first[m["msg_value"]][1]:
            first[m["msg_value"]] = (t, arrival, m)
    servers, out = defaultdict(list), set()
    for t, arrival, m in first.values():
        servers[m["fields"]["serverId"]].append((t, arrival, m["alarm_count"], expected.ident(m)))
    for server, readings in servers.items():
        count, before = 0, None
        for t, _, alarms, ident in sorted(readings):
            count = count + 1 if before is not None and alarms > before else 0
            before = alarms
            if count >= rises:
                out.add((*ident, server, t, alarms, count))
    return out


def test_copies_of_a_reading_are_found_by_the_bytes_of_their_digest(spark):
    at = lambda minute: dt.datetime(2026, 3, 2, 0, minute)
    digest = {c: hashlib.sha256(c.encode()).hexdigest() for c in "abcd"}
    # Made-up readings: "b" comes three times, one server has no earlier reading, one row comes twice.
    rows = [("s", at(1), at(2), 0, 1, "etl", 5, digest["a"]), ("s", at(2), at(9), 0, 7, "etl", 6, digest["b"]), ("s", at(2), at(3), 1, 4, "etl", 6, digest["b"]),
            ("s", at(2), at(3), 1, 4, "etl", 6, digest["b"]), ("s", at(3), at(4), 0, 2, "etl", 6, digest["c"]), ("t", at(1), at(1), 0, 3, "etl", 1, digest["d"])]
    last = spark.createDataFrame([("s", (at(0), at(0), 0, 0, "etl", 4), 2)], event_order._LAST.schema)
    counted = event_order._counted(spark.createDataFrame(rows, event_order._WAITING), last)
    assert sorted((r.server_id, r.kafka_partition, r.kafka_offset, r.rise_count) for r in counted.collect()) == [
        ("s", 0, 1, 3), ("s", 0, 2, 0), ("s", 1, 4, 4), ("t", 0, 3, 0)]
    assert "unhex(content" in counted._jdf.queryExecution().optimizedPlan().toString()


def test_snapshots_replace_changes_and_an_unfinished_one_is_not_read(spark, tmp_path):
    table = ChangeTable("k string, v long", lambda rows: rows.groupBy("k").agg(F.sum("v").alias("v")), snapshot_every=3)
    path, want, dice = str(tmp_path / "t"), defaultdict(int), random.Random(1)
    for batch in range(8):
        rows = [(dice.choice("abc"), dice.randrange(9)) for _ in range(4)]
        for k, v in rows:
            want[k] += v
        for _ in range(2):  # a batch that is run again changes nothing
            table.write(spark.createDataFrame(rows, "k string, v long"), path, batch)
        assert {r.k: r.v for r in table.read(spark, path).collect()} == dict(want)
    sources = ChangeTable(table.schema, lambda rows: rows.select(F.input_file_name().alias("file")).distinct())
    read = {r.file.split("/t/")[1].rsplit("/", 1)[0].replace("%3D", "=") for r in sources.read(spark, path).collect()}
    assert read == {"snapshots/upto=5", "changes/batch=6", "changes/batch=7"}
    # A made-up snapshot that was stopped before it was whole.
    spark.createDataFrame([("a", 1000)], "k string, v long").write.parquet(f"{path}/snapshots/upto=7")
    assert {r.k: r.v for r in table.read(spark, path).collect()} == dict(want)
