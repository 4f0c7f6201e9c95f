"""Plan shape: one JSON parse per scan, no Python in batch jobs, pruned scans, pushed filters."""

import re

import pytest

from alarmscope.operators import decode, feeds, landed
from alarmscope.plans import topic_jobs
from alarmscope.sources.tables import read_table


class Unwritten:
    """Jobs that write their result and read it back, up to the writing."""

    def rejected_payloads(spark, tables_dir):
        return decode.rejected_payloads(read_table(spark, tables_dir, "payloads"))

    def ingest_landed_files(spark, tables_dir):
        return landed.ingest_landed_lines(read_table(spark, tables_dir, "landed_lines"))


def _plan(capsys, df):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_replay_filter_reaches_the_scan(spark, sf01, capsys):
    plan = _plan(capsys, decode.accepted_messages(feeds.from_instant(read_table(spark, sf01, "payloads"), topic_jobs.REPLAY_START), topic_jobs.FEED))
    assert re.search(r"PushedFilters: \[[^\]]*kafka_ts", plan)


def test_stateless_feed_has_no_per_server_shuffle(spark, sf01, capsys):
    plan = _plan(capsys, topic_jobs.alarm_count_feed(spark, sf01))
    assert not re.search(r"hashpartitioning\(server_id", plan)


def test_cancelled_timers_are_not_kept_until_the_end(spark, sf001):
    plan = topic_jobs.arrival_timers_cancel_same(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # One read, and nothing is gathered by server before a message's own timer is cancelled.
    assert plan.count("Scan parquet") == 1 and plan.index("array_except") > plan.rindex("Exchange")
