"""daybook: daily-active-device analytics on app event logs, built on Spark.

The package turns raw app-log records (JSON text landed from a message topic,
with topic, partition, offset and ingest time) into typed events, session
entries and a day-partitioned daily-active-device table, in batch and with
Structured Streaming. It also tracks consumer positions, reconciles stored
tables, serves token search over documents and computes the usual activity
metrics (DAU by day, hour, area, channel and version, retention, rolling
active devices).

Layout:

* ``sources``   - declared schemas and readers for the tables and streams
* ``functions`` - column expressions: JSON log parsing, day/hour, tokens,
                  highlighting, JSON documents
* ``operators`` - DataFrame -> DataFrame building blocks (entries, first entry
                  per key, upserts, positions, search, graph, sketches)
* ``plans``     - one function per report or job, taking (spark, tables_dir)
* ``streaming`` - Structured Streaming pipelines with checkpointed state
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
