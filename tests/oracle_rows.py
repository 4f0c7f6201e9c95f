"""Brute-force expected rows computed in plain Python from the Parquet files."""

from __future__ import annotations

from functools import lru_cache

import pyarrow.parquet as pq

from tests import plain_decoder as P


@lru_cache(maxsize=None)
def messages(tables_dir: str):
    """Distinct messages as dicts with payload text, fields and outcome."""
    seen = {}
    for r in pq.read_table(f"{tables_dir}/payloads.parquet").to_pylist():
        ident = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if ident in seen:
            continue
        text = P.utf8_text(r["msg_value"])
        outcome, _, count = P.classify(text)
        seen[ident] = dict(r, payload=text, outcome=outcome, fields=P.field_texts(text), alarm_count=count)
    return list(seen.values())


def accepted(tables_dir: str):
    return [m for m in messages(tables_dir) if m["outcome"] == "accepted"]
