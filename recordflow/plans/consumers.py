"""Consumer-group jobs over committed offsets: resume positions, lag,
rewinds and the records a group has yet to process.

A group's position in a partition is the committed offset of its latest
commit (greatest commit time, then greatest offset); it names the next
record to read.  Commit rows stored twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions import utc_day
from recordflow.operators import aggregates, scan
from recordflow.sources import logs

GROUP_PART = ["group_id", "topic", "partition"]
# Offsets of a partition that one task scans together: few enough that tasks get alike many records.
RANGE = 1 << 16


def positions(commits: DataFrame) -> DataFrame:
    """Latest commit per (group, topic, partition); rewinds count."""
    latest = F.max(F.struct("commit_ts", "committed_offset"))
    return commits.groupBy(*GROUP_PART).agg(latest.alias("_l")).select(
        *GROUP_PART, F.col("_l.committed_offset").alias("committed_offset"), F.col("_l.commit_ts").alias("commit_ts"))


def resume_positions(spark: SparkSession, folder: str) -> DataFrame:
    return positions(logs.read_commits(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and partition: position, end offset, unread records, last record time.

    Positions are one row per group partition, so joining them to the
    records multiplies each record by the few groups reading its partition;
    the unread count is then a partial aggregation.
    """
    pos = positions(logs.read_commits(spark, folder))
    records = logs.distinct_records(logs.read_all_logs(spark, folder), "timestamp")
    ends = records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.max("timestamp").alias("last_record_time"))
    # Positions hold one row per group partition, a size set by the consumer
    # groups and partitions, not by the data; broadcasting keeps the records
    # of one large partition from meeting in one task.
    unread = (records.join(F.broadcast(pos.select(*GROUP_PART, "committed_offset")), ["topic", "partition"])
              .filter(F.col("offset") >= F.col("committed_offset"))
              .groupBy(*GROUP_PART).agg(F.count(F.lit(1)).alias("lag")))
    return (pos.join(ends, ["topic", "partition"], "left").join(unread, GROUP_PART, "left")
            .select(*GROUP_PART, "committed_offset", "end_offset",
                    F.coalesce(F.col("lag"), F.lit(0)).cast("bigint").alias("lag"), "last_record_time", "commit_ts"))


def commit_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Commits whose offset is lower than that of the group's previous commit
    in the partition (by commit time, then offset).

    The commit log is metadata, one row per commit, so a window per group
    partition is small.
    """
    commits = logs.read_commits(spark, folder).dropDuplicates()
    w = Window.partitionBy(*GROUP_PART).orderBy("commit_ts", "committed_offset")
    prev = commits.withColumn("previous_offset", F.lag("committed_offset").over(w))
    return prev.filter(F.col("committed_offset") < F.col("previous_offset")).select(
        *GROUP_PART, "commit_ts", "committed_offset", "previous_offset")


def unconsumed_records(records: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records at or after the group's position, per partition; partitions
    without a commit start at the earliest record.  Sorted by partition and
    offset for the resumed job."""
    pos = (positions(commits.filter((F.col("group_id") == group_id) & (F.col("topic") == topic)))
           .select("partition", "committed_offset"))
    unread = (records.filter(F.col("topic") == topic).join(pos, "partition", "left")
              .filter(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))))
    return logs.distinct_records(unread.drop("committed_offset")).orderBy("partition", "offset")


def unconsumed_transactions(spark: SparkSession, folder: str, group_id: str = "balance-app",
                            topic: str = "bank-transactions") -> DataFrame:
    rows = unconsumed_records(logs.read_log_table(spark, folder, "txn_records"), logs.read_commits(spark, folder),
                              group_id, topic)
    return rows.select("partition", "offset", "timestamp", "key", "value")


def offset_commit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Commits beyond the end of their partition, and whether the group would
    resume there: what is left of positions after topics lost their newest records.

    Normal and restored commits count alike, stored copies once.  The end is the
    offset after the last stored record, 0 for a partition without records.
    """
    commits = (logs.read_commits(spark, folder).unionByName(logs.read_commits(spark, folder, "restored_commits"))
               .select(*GROUP_PART, "committed_offset", "commit_ts").distinct())
    ends = (logs.read_all_logs(spark, folder).groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("end_offset")))
    latest = positions(commits).withColumn("_latest", F.lit(True))
    end = F.coalesce("end_offset", F.lit(0))
    return (commits.join(ends, ["topic", "partition"], "left").filter(F.col("committed_offset") > end)
            .join(latest, [*GROUP_PART, "committed_offset", "commit_ts"], "left")
            .select(*GROUP_PART, "committed_offset", "commit_ts", end.alias("end_offset"),
                    (F.col("committed_offset") - end).alias("beyond"),
                    F.coalesce("_latest", F.lit(False)).alias("latest")))


def processed_times(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Every record (topic, partition, offset, timestamp) once per group that commits
    its topic, with ``processed_at``: the earliest commit beyond its offset, or null.

    Walking each partition from its end, the earliest commit time so far applies
    to all lower offsets.  Commits are scanned alone, then carried to the records
    within offset chunks, so a long partition spreads over many tasks.
    """
    per_offset = commits.groupBy(*GROUP_PART, "committed_offset").agg(F.min("commit_ts").alias("commit_ts"))
    beyond = Window.partitionBy(*GROUP_PART).orderBy(F.desc("committed_offset"))
    marks = per_offset.select(*GROUP_PART, (-F.col("committed_offset")).alias("offset"), F.lit(1).alias("side"),
                              F.lit(None).cast("timestamp").alias("timestamp"),
                              F.min("commit_ts").over(beyond).alias("_at"))
    read = records.join(commits.select("group_id", "topic").distinct(), "topic").select(
        *GROUP_PART, (-F.col("offset")).alias("offset"), F.lit(0).alias("side"), "timestamp",
        F.lit(None).cast("timestamp").alias("_at"))
    merged = scan.cluster_by_chunk(scan.with_offset_chunk(marks.unionByName(read), RANGE), GROUP_PART)
    carried = scan.carry_last(merged, GROUP_PART, ["offset", "side"], F.col("_at"), "processed_at")
    return carried.filter(F.col("side") == 0).select(
        *GROUP_PART, (-F.col("offset")).alias("offset"), "timestamp", "processed_at")


def processing_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per group, topic and day: records, how many still wait, and the median, 99th
    percentile and longest delay in milliseconds of those processed.

    Ranks are exact: delays are counted by ranges, and only those of the range that
    holds a rank are put in order.
    """
    records = logs.distinct_records(logs.read_all_logs(spark, folder), "timestamp")
    delay = F.floor((F.unix_micros("processed_at") - F.unix_micros("timestamp")) / 1000).cast("bigint")
    group = ["group_id", "topic", "day"]
    counts = scan.materialize(
        processed_times(records, logs.read_commits(spark, folder))
        .groupBy("group_id", "topic", utc_day("timestamp").alias("day"), delay.alias("value"))
        .agg(F.count("*").alias("n")))
    totals = counts.groupBy(*group).agg(
        F.sum("n").alias("records"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("waiting"),
        F.max("value").alias("max_ms"))
    ranks = aggregates.values_at_ranks(counts.filter(F.col("value").isNotNull()), group, {
        "median_ms": F.ceil(F.col("total") / 2), "p99_ms": F.ceil(F.col("total") * 99 / 100)})
    return totals.join(ranks, group, "left").select(*group, "records", "waiting", "median_ms", "p99_ms", "max_ms")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return.

POSITIONS_SQL = """
SELECT group_id, topic, partition, committed_offset, commit_ts
FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                   ORDER BY commit_ts DESC, committed_offset DESC) AS rn
      FROM offset_commits) WHERE rn = 1
"""

RESUME_POSITIONS_SQL = POSITIONS_SQL

CONSUMER_LAG_SQL = """
WITH pos AS (""" + POSITIONS_SQL + """),
recs AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM (
  SELECT * FROM txn_records UNION ALL SELECT * FROM word_lines UNION ALL SELECT * FROM colour_lines
  UNION ALL SELECT * FROM profile_changes UNION ALL SELECT * FROM purchase_records UNION ALL SELECT * FROM post_records)),
ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset, max("timestamp") AS last_record_time
         FROM recs GROUP BY topic, partition)
SELECT p.group_id, p.topic, p.partition, p.committed_offset, e.end_offset,
       (SELECT count(*) FROM recs r WHERE r.topic = p.topic AND r.partition = p.partition
                                     AND r."offset" >= p.committed_offset) AS lag,
       e.last_record_time, p.commit_ts
FROM pos p LEFT JOIN ends e ON p.topic = e.topic AND p.partition = e.partition
"""

COMMIT_REWINDS_SQL = """
SELECT group_id, topic, partition, commit_ts, committed_offset, previous_offset
FROM (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
                                            ORDER BY commit_ts, committed_offset) AS previous_offset
      FROM (SELECT DISTINCT * FROM offset_commits))
WHERE committed_offset < previous_offset
"""

UNCONSUMED_TRANSACTIONS_SQL = """
WITH pos AS (SELECT partition, committed_offset FROM (""" + POSITIONS_SQL + """)
             WHERE group_id = 'balance-app' AND topic = 'bank-transactions')
SELECT t.partition, t."offset", t."timestamp", t."key", t."value"
FROM (SELECT DISTINCT * FROM txn_records) t LEFT JOIN pos USING (partition)
WHERE pos.committed_offset IS NULL OR t."offset" >= pos.committed_offset
"""

ALL_POSITIONS_SQL = """
SELECT DISTINCT topic, partition, "offset", "timestamp" FROM (
  SELECT * FROM txn_records UNION ALL SELECT * FROM word_lines UNION ALL SELECT * FROM colour_lines
  UNION ALL SELECT * FROM profile_changes UNION ALL SELECT * FROM purchase_records UNION ALL SELECT * FROM post_records)
"""

OFFSET_COMMIT_AUDIT_SQL = """
WITH commits AS (SELECT DISTINCT group_id, topic, partition, committed_offset, commit_ts
                 FROM (SELECT * FROM offset_commits UNION ALL SELECT * FROM restored_commits)),
ends AS (SELECT topic, partition, max("offset") + 1 AS e FROM (""" + ALL_POSITIONS_SQL + """) GROUP BY ALL)
SELECT group_id, topic, partition, committed_offset, commit_ts, coalesce(e, 0) AS end_offset,
       committed_offset - coalesce(e, 0) AS beyond, rn = 1 AS latest
FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                   ORDER BY commit_ts DESC, committed_offset DESC) AS rn FROM commits)
LEFT JOIN ends USING (topic, partition)
WHERE committed_offset > coalesce(e, 0)
"""

PROCESSING_DELAYS_SQL = """
WITH readers AS (SELECT DISTINCT group_id, topic FROM offset_commits),
waits AS (
  SELECT r.group_id, r.topic, CAST(p."timestamp" AS DATE) AS "day", p.partition, p."offset",
         CAST(floor((epoch_us(min(c.commit_ts)) - epoch_us(any_value(p."timestamp"))) / 1000) AS BIGINT) AS ms
  FROM readers r JOIN (""" + ALL_POSITIONS_SQL + """) p ON p.topic = r.topic
  LEFT JOIN offset_commits c ON c.group_id = r.group_id AND c.topic = r.topic AND c.partition = p.partition
                                AND c.committed_offset > p."offset"
  GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "day" ORDER BY ms NULLS LAST) AS k,
                  count(ms) OVER (PARTITION BY group_id, topic, "day") AS n FROM waits)
SELECT group_id, topic, "day", count(*) AS records, count(*) - count(ms) AS waiting,
       min(ms) FILTER (2 * k >= n) AS median_ms, min(ms) FILTER (100 * k >= 99 * n) AS p99_ms, max(ms) AS max_ms
FROM ranked GROUP BY ALL
"""
