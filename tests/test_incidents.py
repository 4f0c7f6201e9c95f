import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from alarmscope.plans import topic_jobs
from tests import expected

DAY = dt.timedelta(days=1)


def days_between(first, last):
    return [first.date() + i * DAY for i in range((last.date() - first.date()).days + 1)]


def midnight(day):
    return dt.datetime.combine(day, dt.time())


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_peak_open_incidents(spark, request, tables):
    folder = request.getfixturevalue(tables)
    spans = [(r[3], r[4]) for r in expected.rising_alarm_episodes(folder)]
    want = set()
    for day in {d for s in spans for d in days_between(*s)}:
        here = [s for s in spans if s[0] < midnight(day + DAY) and s[1] >= midnight(day)]
        instants = {midnight(day), *(s[0] for s in here if s[0].date() == day)}
        open_at = {t: sum(a <= t <= b for a, b in here) for t in instants}
        peak = max(open_at.values())
        want.add((day, sum(s[0].date() == day for s in here), peak, min(t for t, n in open_at.items() if n == peak)))
    assert {tuple(r) for r in topic_jobs.peak_open_incidents_daily(spark, folder).collect()} == want


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_alarm_time(spark, request, tables):
    folder = request.getfixturevalue(tables)
    by_server = defaultdict(list)
    for topic, partition, offset, ts, _, server, _, count in expected.decode_alerts(folder):
        if server is not None:
            by_server[server].append((ts, partition, offset, topic, count))
    observed, alarm = defaultdict(int), defaultdict(int)
    for server, rows in by_server.items():
        rows.sort()
        for a, b in zip(rows, rows[1:]):
            for day in days_between(a[0], b[0]):
                us = (min(b[0], midnight(day + DAY)) - max(a[0], midnight(day))) // dt.timedelta(microseconds=1)
                if us > 0:
                    observed[server, day] += us
                    alarm[server, day] += us * (a[4] > 0)
    got = {(r.server_id, r.day): (r.observed_us, r.alarm_us) for r in topic_jobs.server_alarm_time_daily(spark, folder).collect()}
    assert got == {k: (v, alarm[k]) for k, v in observed.items()}
