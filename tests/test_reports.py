import tempfile

from alarmscope.plans import reports, topic_jobs


def test_one_decode_gives_the_same_reports_as_the_single_jobs(spark, sf01):
    out = tempfile.mkdtemp(prefix="alarmscope-reports-")
    written = reports.publish_reports(spark, sf01, out)
    for name, path in written.items():
        got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
        want = sorted(tuple(r) for r in getattr(topic_jobs, name)(spark, sf01).collect())
        assert got == want, name
