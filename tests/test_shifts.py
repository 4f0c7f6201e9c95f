"""Level shifts and the numbering of keyed topics, on small made-up rows and with very short slices."""

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from alarmscope.operators import feeds, shifts
from alarmscope.sources.tables import PAYLOADS
from tests.expected import best_shift

BASE = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("rows_per_slice", [20, 1_000_000])
def test_shift_is_the_best_of_all_splits(spark, rows_per_slice):
    dice = random.Random(rows_per_slice)
    rows = [("busy", dice.randrange(300), dice.choice([1, 2, 2, 3] if i < 200 else [3, 4, 4])) for i in range(400)]
    rows += [("tied", t, c) for t, c in enumerate([1, 2, 2, 1, 1, 2, 2, 1])]  # two splits are equally good
    rows += [("steady", t, 5) for t in range(9)] + [("once", 1, 3), ("same instant", 1, 3), ("same instant", 1, 4)]
    rows += [("odd", 1, 99), ("odd", 2, 0), ("odd", 3, -1), (None, 1, 2), (None, 2, 5)]
    alerts = spark.createDataFrame([(s, BASE + dt.timedelta(seconds=t), c) for s, t, c in rows], "server_id string, kafka_ts timestamp, alarm_count long")
    want, servers = {}, defaultdict(list)
    for s, t, c in rows:
        if s is not None and 0 <= c <= 8:
            servers[s].append((BASE + dt.timedelta(seconds=t), c))
    for s, seq in servers.items():
        if found := best_shift(seq):
            want[s] = found
    got = {r[0]: tuple(r)[1:] for r in shifts.level_shifts(alerts, rows_per_slice=rows_per_slice).collect()}
    assert set(got) == set(want) == {"busy", "tied"}
    for s in want:
        assert got[s][:2] == want[s][:2] and got[s][2:] == pytest.approx(want[s][2:])


def test_nearly_equal_splits_of_a_huge_server_are_told_apart(spark):
    """Made-up totals of 200 billion messages: the two best splits differ by a single alarm."""
    n, rows = 50_000_000_000, []
    for server, more in (("first", (1, 0)), ("second", (0, 1))):
        sums = [2 * n - more[0], 3 * n, 3 * n, 2 * n - more[1]]
        rows += [(server, BASE + dt.timedelta(seconds=t), n, s, 5 * s) for t, s in enumerate(sums)]
    want = {}
    for server in ("first", "second"):
        sums = [r[3] for r in rows if r[0] == server]
        gain = [Fraction(sum(sums[:k]) ** 2, k * n) + Fraction(sum(sums[k:]) ** 2, (4 - k) * n) for k in (1, 2, 3)]
        assert gain[0] != gain[2] and min(gain[0], gain[2]) > gain[1]
        want[server] = BASE + dt.timedelta(seconds=1 + gain.index(max(gain)))
    instants = spark.createDataFrame(rows, "server_id string, kafka_ts timestamp, n long, s long, q long")
    assert {r.server_id: r.shift_ts for r in shifts.best_splits(instants).collect()} == want
    assert shifts.best_splits(instants.limit(0)).count() == 0


@pytest.mark.parametrize("rows_per_slice", [25, 1_000_000])
def test_keyed_log_numbers_each_partition_without_gaps(spark, rows_per_slice):
    dice = random.Random(3)
    rows = [("etl", i % 3, i // 3, BASE + dt.timedelta(seconds=dice.randrange(200)), dice.choice([b"7"] * 5 + [b"1", b"2", b"3", None]), b"%d" % i)
            for i in range(600)]
    log = feeds.keyed_log(spark.createDataFrame(rows, PAYLOADS), "keyed", 4, rows_per_slice).collect()
    assert {(r.source.topic, r.source.kafka_partition, r.source.kafka_offset, bytes(r.msg_key), bytes(r.msg_value)) for r in log} == {
        (t, p, o, k, v) for t, p, o, _, k, v in rows if k is not None}
    partitions, homes = defaultdict(list), defaultdict(set)
    for r in log:
        partitions[r.kafka_partition].append((r.kafka_offset, r.kafka_ts))
        homes[bytes(r.msg_key)].add(r.kafka_partition)
    assert all(len(p) == 1 for p in homes.values())
    for found in partitions.values():
        found.sort()
        assert [o for o, _ in found] == list(range(len(found)))
        assert [t for _, t in found] == sorted(t for _, t in found)
