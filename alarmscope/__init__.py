"""Server-telemetry jobs on Apache Spark.

The package reads raw JSON health messages (Kafka-shaped tables, Kafka
topics or landed text files), validates and decodes them into typed
alerts, and derives per-server feeds, timer notifications, rising-alarm
alerts and data-quality reports.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans it and it runs the same on a laptop and on a cluster.

Layout:
    sources/    reading tables, topics and landed files
    functions/  column expressions (JSON fields, time stamps, codecs)
    operators/  DataFrame operators (decode, timers, sequences, audits)
    plans/      end-to-end jobs over a folder of tables
    streaming/  the same jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
