"""recordflow: keyed record-log analytics on Apache Spark.

Record logs (topics) arrive as tables in the record envelope
``(topic, partition, offset, timestamp, timestampType, key, value)``.
The package turns them into decoded tables, latest-value tables,
aggregates, as-of joins, document indexes and log-health reports, in
batch and with Structured Streaming.
"""

from recordflow.sources.logs import ENVELOPE_SCHEMA, LOG_ORDER

__all__ = ["ENVELOPE_SCHEMA", "LOG_ORDER"]
