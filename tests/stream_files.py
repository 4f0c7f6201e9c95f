"""Write small topic frames as an ordered sequence of Parquet files.

The payloads built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

from alarmscope.sources.tables import PAYLOADS

BASE = dt.datetime(2026, 3, 2)


def payload(server, count, ts=1772409600):
    return ('{"timestamp":"%s","serverId":"%s","alarmCount":"%s"}' % (ts, server, count)).encode()


def write_batches(spark, folder, batches, start=0):
    """Each batch is a list of payload rows; one file per batch, in order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=start):
        tmp = f"{folder}/_tmp{i}"
        spark.createDataFrame(rows, PAYLOADS).coalesce(1).write.parquet(tmp)
        (part,) = glob.glob(f"{tmp}/part-*.parquet")
        os.replace(part, f"{folder}/batch-{i:05d}.parquet")
        time.sleep(0.05)


def row(offset, server, count, ts_s=None, partition=0, key=None, raw=None):
    value = raw if raw is not None else payload(server, count, ts_s if ts_s is not None else 1772409600 + offset)
    return ("etl", partition, offset, BASE + dt.timedelta(seconds=offset), key, bytearray(value))
