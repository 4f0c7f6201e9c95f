"""Every job with an exact definition, compared with the plain-Python result."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from alarmscope.plans import topic_jobs
from tests import expected


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _exp_norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_approx_active_servers_within_bounds(spark, request, tables):
    d = request.getfixturevalue(tables)
    exact = expected.exact_active_servers_hourly(d)
    got = {r.hour: r.servers for r in topic_jobs.approx_active_servers_hourly(spark, d).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        if n < 100:
            assert got[h] == n, h
        else:
            assert abs(got[h] - n) <= 0.05 * n, h


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_approx_quantiles_within_rank_bounds(spark, request, tables):
    d = request.getfixturevalue(tables)
    days = expected.alarm_counts_by_day(d)
    rows = topic_jobs.approx_alarm_quantiles(spark, d).collect()
    assert {r.day for r in rows} == set(days)
    for r in rows:
        values = days[r.day]
        n = len(values)
        assert r.n == n
        for q, got in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.day, q, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r.day, q)
