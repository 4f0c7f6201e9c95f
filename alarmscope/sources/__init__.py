"""Readers for the telemetry tables, the Kafka topic and landed files."""
