"""Topics moved to new ones whose offsets start at 0 and have no gaps, together with the
positions of their consumer groups."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators import scan
from recordflow.plans import consumers
from recordflow.session import new_run_dir
from recordflow.sources import logs
from recordflow.sources.versions import BatchTable, VersionedTable
from recordflow.streaming import jobs

PARTITION = ["topic", "partition"]
COPIED = "topic string, partition int, source_offset long, offset long, timestamp timestamp, timestampType int, " \
         "key binary, value binary"


def distinct_ranks(records: DataFrame, chunk_offsets: int = 1 << 16) -> DataFrame:
    """Each record once, with ``rank``, its place among its partition's offsets from 1, and
    ``total``, the number of those.

    Records are counted by ranges of offsets first, so a long partition spreads over many tasks."""
    key = [*PARTITION, scan.CHUNK]
    chunks = scan.with_offset_chunk(records, chunk_offsets)
    counts = scan.materialize(chunks.groupBy(*key).agg(F.count_distinct("offset").alias("n")))
    whole = Window.partitionBy(*PARTITION)
    before = whole.orderBy(scan.CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"), F.sum("n").over(whole).alias("total"))
    order = Window.partitionBy(*key).orderBy("offset")
    ranked = chunks.withColumns({"_rank": F.dense_rank().over(order), "_before": F.lag("offset").over(order)})
    return (ranked.filter(~F.col("_before").eqNullSafe(F.col("offset"))).join(starts, key)
            .withColumn("rank", F.col("_start") + F.col("_rank")).drop("_before", "_rank", "_start", scan.CHUNK))


def copy_in_batches(records: DataFrame, table: BatchTable, max_records: int) -> None:
    """Append the records that ``table`` doesn't hold yet, at most ``max_records`` at a time
    (one of each partition, if that is more), under the next offsets of their partitions.

    Each batch is published together with how far it has come: per topic and partition the
    last offset read and the next one to write.  Records of a partition come in order of
    offset, so whatever lies at or below the last offset is there already.  That makes a
    repeated call, after a stop at any point, go on where the table ends.

    All new records are numbered and divided into batches once, so that a batch reads no
    others however many there are.
    """
    spark = records.sparkSession
    done = json.loads(table.last_input() or "{}")
    known = spark.createDataFrame([(topic, int(p), *ends) for topic, parts in done.items() for p, ends in parts.items()],
                                  "topic string, partition int, _last long, _next long")
    fresh = records.join(F.broadcast(known), PARTITION, "left").filter(F.col("offset") > F.coalesce("_last", F.lit(-1)))
    counts = fresh.groupBy(*PARTITION).agg(F.count_distinct("offset").alias("n")).collect()
    if not counts:
        return
    batches = math.ceil(sum(r.n for r in counts) / max(1, max_records - len(counts)))
    # Every batch takes an equal share of each partition.
    share = F.floor((F.col("rank") - 1) * batches / F.col("total"))
    path = new_run_dir(spark, "migrated-batches")
    distinct_ranks(fresh).select(
        *PARTITION, F.col("offset").alias("source_offset"), (F.coalesce("_next", F.lit(0)) + F.col("rank") - 1).alias("offset"),
        "timestamp", "timestampType", "key", "value", share.alias("batch")).write.partitionBy("batch").parquet(path)
    numbered = spark.read.schema(f"{COPIED}, batch long").parquet(path)
    ends = numbered.groupBy(*PARTITION, "batch").agg(F.max("source_offset").alias("end"), F.max("offset").alias("last")).collect()
    for number in sorted({row.batch for row in ends}):
        for row in (row for row in ends if row.batch == number):
            done.setdefault(row.topic, {})[str(row.partition)] = [row.end, row.last + 1]
        table.append_next(spark.read.schema(COPIED).parquet(f"{path}/batch={number}"), json.dumps(done))


def new_positions(copied: DataFrame, positions: DataFrame, chunk_offsets: int = 1 << 16) -> DataFrame:
    """Group positions in the new offsets: the number of a partition's records below each.

    Records are counted by ranges of source offsets first.  Only those of the ranges that a
    position lies in are compared with it."""
    chunk = lambda offset: F.floor(F.col(offset) / chunk_offsets)
    counts = copied.groupBy(*PARTITION, chunk("source_offset").alias("chunk")).agg(F.count("*").alias("n"))
    wanted = positions.select("group_id", *PARTITION, "committed_offset", chunk("committed_offset").alias("own"))
    key = ["group_id", *PARTITION, "committed_offset"]
    whole = wanted.join(counts, PARTITION).filter(F.col("chunk") < F.col("own")).groupBy(*key).agg(F.sum("n").alias("n"))
    near = copied.select(*PARTITION, "source_offset", chunk("source_offset").alias("own"))
    partial = (wanted.join(near, [*PARTITION, "own"]).filter(F.col("source_offset") < F.col("committed_offset"))
               .groupBy(*key).agg(F.count("*").alias("n")))
    below = whole.unionByName(partial).groupBy(*key).agg(F.sum("n").alias("n"))
    return positions.select(*key).join(below, key, "left").select(
        "group_id", *PARTITION, F.col("committed_offset").alias("source_offset"),
        F.coalesce("n", F.lit(0)).alias("committed_offset"))


def run_migrate_topics(spark: SparkSession, topics: list[str | DataFrame], commits: DataFrame, work_dir: str,
                       max_records: int = 1_000_000, max_files_per_trigger: int = 1) -> None:
    """Copy all that is new in the topics (folders or streams of records) and then bring the
    positions of the groups in ``commits`` up to date.

    The records of a partition must arrive in order of offset, as a topic delivers them."""
    table = BatchTable(spark, f"{work_dir}/records")
    streams = [jobs.read_topic_stream(spark, topic, max_files_per_trigger) if isinstance(topic, str) else topic
               for topic in topics]
    every = streams[0].select(*logs.ENVELOPE_COLUMNS)
    for stream in streams[1:]:
        every = every.unionByName(stream.select(*logs.ENVELOPE_COLUMNS))
    jobs.run_available(spark, every.writeStream.foreachBatch(lambda batch, _: copy_in_batches(batch, table, max_records)),
                       work_dir, "migrate", stateful=False)
    positions = consumers.positions(commits)
    VersionedTable(spark, f"{work_dir}/positions").commit(new_positions(migrated_records(spark, work_dir), positions))


def migrated_records(spark: SparkSession, work_dir: str) -> DataFrame:
    """All records of the new topics, with their offset in the old ones."""
    return BatchTable(spark, f"{work_dir}/records").read(COPIED)


def migrated_positions(spark: SparkSession, work_dir: str) -> DataFrame:
    """Each group's position in the new topics (``committed_offset``) and in the old ones."""
    return VersionedTable(spark, f"{work_dir}/positions").read()
