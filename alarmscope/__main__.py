"""Command line: run one batch job over a table folder and write its result.

    python -m alarmscope JOB TABLES_DIR OUT_DIR
    python -m alarmscope reports TABLES_DIR OUT_DIR

JOB is the name of a function in ``alarmscope.plans.topic_jobs``,
``reading_jobs`` or ``landed_jobs`` (for example ``rising_alarm_alerts``);
``reports`` runs the decode-once report plan.  Results are written as
Parquet, replacing OUT_DIR; jobs with several outputs write one folder each under it.  Spark settings come from ``spark-submit`` or
the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from alarmscope.config import apply_recommended_conf
from alarmscope.plans import landed_jobs, reading_jobs, reports, topic_jobs


def available_jobs() -> dict:
    jobs = {}
    for module in (topic_jobs, reading_jobs, landed_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m alarmscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted([*jobs, "reports"]))
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"alarmscope-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    if args.job == "reports":
        for name, path in reports.publish_reports(spark, args.tables_dir, args.out_dir).items():
            print(f"{name}\t{path}")
    else:
        job = jobs[args.job]
        if "path" in inspect.signature(job).parameters:
            job(spark, args.tables_dir, path=args.out_dir)
        else:
            job(spark, args.tables_dir).write.mode("overwrite").parquet(args.out_dir)
        print(args.out_dir)


if __name__ == "__main__":
    main()
