"""DuckDB statements of the jobs whose results plain SQL states exactly."""

from __future__ import annotations

from alarmscope.plans import landed_jobs, reading_jobs, topic_jobs


def oracle_queries() -> dict[str, str]:
    """Job name to SQL over views named after the tables."""
    return {
        "distinct_messages": topic_jobs.DISTINCT_MESSAGES_SQL,
        "payload_text": topic_jobs.PAYLOAD_TEXT_SQL,
        "duplicate_payload_report": topic_jobs.DUPLICATE_PAYLOAD_REPORT_SQL,
        "oversized_payloads": topic_jobs.OVERSIZED_PAYLOADS_SQL,
        "partition_hourly_rate": topic_jobs.PARTITION_HOURLY_RATE_SQL,
        "partition_lag_report": topic_jobs.PARTITION_LAG_REPORT_SQL,
        "stamp_epoch": reading_jobs.STAMP_EPOCH_SQL,
        "stamp_date": reading_jobs.STAMP_DATE_SQL,
        "encode_tsv": reading_jobs.ENCODE_TSV_SQL,
        "publish_readings_tsv": reading_jobs.ENCODE_TSV_SQL,
        "readings_out_of_domain": reading_jobs.READINGS_OUT_OF_DOMAIN_SQL,
        "readings_double_sent": reading_jobs.READINGS_DOUBLE_SENT_SQL,
        "repair_payloads": landed_jobs.REPAIR_PAYLOADS_SQL,
    }
