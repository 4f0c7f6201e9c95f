import gzip
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from alarmscope.functions import codec
from alarmscope.operators import landed, timers
from alarmscope.plans import topic_jobs
from alarmscope.sources import runs, sinks
from alarmscope.sources.landed import read_landed_files, read_lines
from alarmscope.sources.tables import read_table
from tests import expected


def test_alerts_by_event_day_round_trip_and_dynamic_overwrite(spark, sf01):
    path = tempfile.mkdtemp(prefix="alarmscope-days-") + "/alerts"
    back = topic_jobs.alerts_by_event_day(spark, sf01, path)
    cols = ["topic", "kafka_partition", "kafka_offset", "server_id", "location", "alarm_count", "event_time", "event_day"]
    got = {tuple(r) for r in back.select(*cols).collect()}
    assert got == expected.alerts_by_event_day(sf01)
    folders = [f for f in os.listdir(path) if f.startswith("event_day=")]
    assert "event_day=__HIVE_DEFAULT_PARTITION__" in folders and len(folders) > 3
    one_day = sorted(f for f in folders if "HIVE" not in f)[0].split("=")[1]
    subset = topic_jobs.event_day_alerts(spark, sf01).where(f"event_day = DATE'{one_day}'")
    sinks.write_by_day(subset, path, "event_day")
    again = {tuple(r) for r in spark.read.parquet(path).select(*cols).collect()}
    assert again == got


def test_landed_files_reader_numbers_lines(spark):
    folder = tempfile.mkdtemp(prefix="alarmscope-landed-")
    # Made-up export files: a byte-order mark, Windows line ends, a CSV-quoted payload, a blank line.
    files = {
        "dt=2026-03-02/export-1.jsonl": '﻿{"serverId":"1","alarmCount":"2"}\n"{""alarmCount"":""3""}"\n\nbroken\n',
        "dt=2026-03-03/export-2.jsonl": '{"alarmCount":"4"}\r\n{"alarmCount":"x"}\r\n',
        "dt=2026-03-03/export-3.jsonl": '{"alarmCount":"5"}',
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    lines = read_landed_files(spark, folder)
    got = sorted((r.file_path.rsplit("/", 1)[1], r.line_no, r.line) for r in lines.collect())
    want = []
    for name, text in files.items():
        parts = text.split("\n")
        if text.endswith("\n"):
            parts = parts[:-1]
        want += [(name.rsplit("/", 1)[1], i + 1, p) for i, p in enumerate(parts)]
    assert got == sorted(want)
    ok = sorted((r.file_path.rsplit("/", 1)[1], r.line_no, r.alarm_count) for r in landed.ingest_landed_lines(lines).collect())
    assert ok == [("export-1.jsonl", 1, 2), ("export-1.jsonl", 2, 3), ("export-2.jsonl", 1, 4), ("export-3.jsonl", 1, 5)]
    bad = sorted((r.line_no, r.reason) for r in landed.landed_line_rejects(lines).collect())
    assert bad == [(2, "invalid_count"), (4, "malformed_json")]


def test_resumed_feed_delivers_each_message_once(spark, sf01, tmp_path, monkeypatch):
    """Two runs, with more messages for the second, which is stopped once before its commit."""
    tables, later, path = str(tmp_path / "tables"), str(tmp_path / "later"), str(tmp_path / "resumed")
    first_partition = read_table(spark, sf01, "payloads")
    # A made-up second partition, which has no commit.
    payloads = first_partition.unionByName(first_partition.where("kafka_offset % 5 = 0").withColumn("kafka_partition", F.lit(1)))
    ends = payloads.groupBy("topic", "kafka_partition").agg(F.max("kafka_offset").alias("last"))
    early = payloads.join(ends, ["topic", "kafka_partition"]).where("kafka_offset <= last - 40").select(*payloads.columns)
    offsets = read_table(spark, sf01, "consumer_offsets")
    for folder in (tables, later):
        offsets.write.parquet(f"{folder}/consumer_offsets.parquet")
    early.write.parquet(f"{tables}/payloads.parquet")
    first = {tuple(r) for r in topic_jobs.resume_from_committed_offsets(spark, tables, path).collect()}
    assert first == expected.resume_from_committed_offsets(tables)
    assert sorted(topic_jobs.resume_from_committed_offsets(spark, tables, path).collect()) == sorted(first)

    payloads.write.parquet(f"{later}/payloads.parquet")
    write = runs.write_table

    def stopped_before_commit(df, folder):
        if "/commits/" in folder:
            raise RuntimeError("stopped")
        write(df, folder)

    monkeypatch.setattr(runs, "write_table", stopped_before_commit)
    with pytest.raises(RuntimeError):
        topic_jobs.resume_from_committed_offsets(spark, later, path)
    monkeypatch.undo()
    assert {tuple(r) for r in runs.read_committed(spark, path, "feed").collect()} == first
    feed = [tuple(r) for r in topic_jobs.resume_from_committed_offsets(spark, later, path).collect()]
    # The first run set the partition without a commit to its end; from there it is read like all others.
    starts = {(r.topic, r.kafka_partition): r.next_offset for r in offsets.collect()}
    starts |= {("etl", 1): early.where("kafka_partition = 1").agg(F.max("kafka_offset") + 1).first()[0]}
    want = {r for r in expected.alarm_count_feed(later) if r[2] >= starts[r[:2]]}
    assert len(feed) == len(set(feed)) and set(feed) == want and {r[1] for r in feed} == {0, 1} and first < want
    after = {(r.topic, r.kafka_partition): r.next_offset for r in runs.positions(spark, path).collect()}
    assert after == {(r.topic, r.kafka_partition): r.last + 1 for r in ends.collect()}


def test_tab_separated_lines_are_read_back_as_written(spark):
    """Made-up values with everything that needs quoting."""
    rows = [("7", 'say "hi"', "a\tb", None, "", "x\r\ny", '"'), (None,) * 7, ("1", "2", "3", "4", "5", " 6 ", '""')]
    written = spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(7))).withColumn("line", codec.tsv_line([F.col(f"c{i}") for i in range(7)]))
    got = [tuple(r.v) for r in written.select(codec.tsv_fields(F.col("line"), 7).alias("v")).collect()]
    assert got == [tuple(v or None for v in r) for r in rows]
    # Too few fields, a quote within a field, text after a quoted one, an open quote; all made up.
    broken = ["a\tb", 'a"b\t2\t3\t4\t5\t6\t7', '"a"b\t2\t3\t4\t5\t6\t7', '"a\t2\t3\t4\t5\t6\t7', "", "1\t2\t3\t4\t5\t6\t7\t8"]
    lines = spark.createDataFrame([(b,) for b in broken], "line string")
    assert lines.where(codec.tsv_fields(F.col("line"), 7).isNotNull()).count() == 0
    long = spark.range(1).select(F.concat(F.lit('"'), F.repeat(F.lit('ab""c\t'), 200_000), F.lit('"\t\t\t\t\t\t1')).alias("line"))
    assert long.select(F.length(codec.tsv_fields(F.col("line"), 7)[0])).first()[0] == 1_000_000


def test_deadline_state_merged_twice_changes_nothing(spark, sf01, tmp_path):
    path = str(tmp_path / "state")
    first = {tuple(r) for r in topic_jobs.upsert_deadline_state(spark, sf01, path).collect()}
    again = timers.upsert_deadlines(spark.read.parquet(path), topic_jobs.latest_deadlines(spark, sf01)).collect()
    assert {r[:2] for r in first} == {tuple(r)[:2] for r in again} and not any(r.changed for r in again)


def test_lines_of_a_file_that_several_tasks_read_keep_their_numbers(spark, tmp_path):
    """Made-up files of many short parts: with and without a byte-order mark or an end of the last line, and empty."""
    dice = random.Random(5)
    some = ["x" * dice.choice([0, 1, 2, 3, 40, 700]) + dice.choice(["", "\r", "é"]) for _ in range(900)]
    files = {"plain.txt": "\n".join(some), "ended.txt": "\n".join(some) + "\n", "marked.txt": "﻿" + "\n".join(some[::-1]),
             "both.txt": "﻿" + "\n".join(some) + "\n\n", "mark.txt": "﻿", "two-bytes-more.txt": "a\nb"}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress("\n".join(some).encode()))
    files["packed.txt.gz"] = files["plain.txt"]
    (tmp_path / "nothing.txt").write_bytes(b"")
    del files["mark.txt"]  # holds no line either
    changed = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        lines = read_landed_files(spark, str(tmp_path))
        got = sorted((r.file_path.rsplit("/", 1)[1], r.line_no, r.line) for r in lines.collect())
        parts = read_lines(spark, str(tmp_path)).select("file_path", "part_start").distinct().groupBy("file_path").count().collect()
    finally:
        for key in changed:
            spark.conf.unset(key)
    assert max(r["count"] for r in parts) > 10
    want = [(name, i + 1, line) for name, text in files.items()
            for i, line in enumerate((text[:-1] if text.endswith("\n") else text).split("\n"))]
    assert got == sorted(want)
