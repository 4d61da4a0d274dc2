"""Jobs that read, replay and describe the record logs themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import text
from recordflow.operators import health
from recordflow.sources import logs

# Topics whose record time is the producer's, so it can fall within a partition.
PRODUCER_TIME_TABLES = ["word_lines", "post_records"]
KEYED_TABLES = ["txn_records", "profile_changes", "purchase_records"]


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """All six topics as one log, each record once, envelope unchanged."""
    return logs.read_log(spark, folder)


def replay_log(spark: SparkSession, folder: str, partition: int = 2, start_offset: int = 10,
               count: int = 5, table: str = "txn_records") -> DataFrame:
    """The first ``count`` records of one partition at or after an offset."""
    rows = logs.replay_log(logs.read_log_table(spark, folder, table), partition, start_offset, count)
    return rows.select("partition", "offset", "timestamp", "key", "value")


def replay_from_time(spark: SparkSession, folder: str, start_time: str = "2026-06-20T00:00:00Z",
                     table: str = "post_records") -> DataFrame:
    """Each partition of the feed from its first record at or after ``start_time``."""
    rows = logs.replay_from_time(logs.read_log_table(spark, folder, table), start_time)
    return rows.select("partition", "offset", "timestamp", text.utf8(F.col("value")).alias("value"))


def duplicate_positions(spark: SparkSession, folder: str) -> DataFrame:
    return health.duplicate_positions(logs.read_all_logs(spark, folder))


def observe_log(spark: SparkSession, folder: str) -> DataFrame:
    return health.observe(logs.read_all_logs(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return health.offset_gaps(logs.read_all_logs(spark, folder))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    return health.late_records(logs.read_all_logs(spark, folder, PRODUCER_TIME_TABLES))


def hourly_topic_volume(spark: SparkSession, folder: str) -> DataFrame:
    return health.hourly_volume(logs.read_all_logs(spark, folder))


def hot_keys(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return health.hot_keys(logs.read_all_logs(spark, folder, KEYED_TABLES), n)


def drop_redeliveries(spark: SparkSession, folder: str, table: str = "txn_records") -> DataFrame:
    return health.drop_redeliveries(logs.read_log_table(spark, folder, table)).select(*logs.ENVELOPE_COLUMNS)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return.

ALL_RECORDS_SQL = """
WITH stored AS (
  SELECT * FROM txn_records UNION ALL SELECT * FROM word_lines UNION ALL SELECT * FROM colour_lines
  UNION ALL SELECT * FROM profile_changes UNION ALL SELECT * FROM purchase_records UNION ALL SELECT * FROM post_records)
"""

READ_LOG_SQL = ALL_RECORDS_SQL + """
SELECT DISTINCT topic, partition, "offset", "timestamp", timestampType, "key", "value" FROM stored
"""

REPLAY_LOG_SQL = """
SELECT partition, "offset", "timestamp", "key", "value"
FROM (SELECT DISTINCT * FROM txn_records) WHERE partition = 2 AND "offset" >= 10
ORDER BY "offset" LIMIT 5
"""

DUPLICATE_POSITIONS_SQL = ALL_RECORDS_SQL + """
SELECT topic, partition, "offset", count(*) AS copies FROM stored
GROUP BY topic, partition, "offset" HAVING count(*) > 1
"""

OBSERVE_LOG_SQL = ALL_RECORDS_SQL + """
, per_part AS (
  SELECT topic, partition, count(*) AS stored_rows FROM stored GROUP BY topic, partition)
SELECT d.topic, d.partition, count(*) AS records, CAST(any_value(p.stored_rows) - count(*) AS BIGINT) AS copies,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE "key" IS NULL) AS null_keys, count(*) FILTER (WHERE "value" IS NULL) AS null_values,
       CAST(coalesce(sum(octet_length("value")), 0) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT * FROM stored) d JOIN per_part p ON d.topic = p.topic AND d.partition = p.partition
GROUP BY d.topic, d.partition
"""

OFFSET_GAPS_SQL = ALL_RECORDS_SQL + """
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (SELECT topic, partition, "offset",
             lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, partition, "offset" FROM stored))
WHERE nxt > "offset" + 1
"""

LATE_RECORDS_SQL = """
SELECT topic, partition, "offset", "timestamp", high_time,
       CAST(floor((epoch_us(high_time) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_time
      FROM (SELECT DISTINCT * FROM (SELECT * FROM word_lines UNION ALL SELECT * FROM post_records)))
WHERE "timestamp" < high_time
"""

HOURLY_TOPIC_VOLUME_SQL = ALL_RECORDS_SQL + """
SELECT topic, (date_trunc('hour', "timestamp" AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS hour,
       count(*) AS records, count(*) FILTER (WHERE "value" IS NULL) AS null_values,
       CAST(coalesce(sum(octet_length("value")), 0) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT * FROM stored) GROUP BY ALL
"""

HOT_KEYS_SQL = """
WITH keyed AS (
  SELECT DISTINCT * FROM (SELECT * FROM txn_records UNION ALL SELECT * FROM profile_changes
                          UNION ALL SELECT * FROM purchase_records)),
counts AS (SELECT topic, "key", count(*) AS records FROM keyed WHERE "key" IS NOT NULL GROUP BY topic, "key"),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, "key") AS rnk,
                  sum(records) OVER (PARTITION BY topic) AS total FROM counts)
SELECT topic, CAST(rnk AS INTEGER) AS rank, "key", records, records / total AS share FROM ranked WHERE rnk <= 10
"""

DROP_REDELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM txn_records),
firsts AS (SELECT topic, partition, min("offset") AS "offset" FROM d GROUP BY topic, partition, "key", "value")
SELECT d.* FROM d JOIN firsts USING (topic, partition, "offset")
"""
