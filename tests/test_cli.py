import tempfile

from alarmscope.__main__ import main
from alarmscope.plans import topic_jobs


def test_cli_runs_a_job_and_writes_parquet(spark, sf001, capsys):
    out = tempfile.mkdtemp(prefix="alarmscope-cli-") + "/feed"
    main(["alarm_count_feed", sf001, out])
    assert capsys.readouterr().out.strip() == out
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in topic_jobs.alarm_count_feed(spark, sf001).collect())
