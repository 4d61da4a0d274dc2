"""Log-health operators: copies, gaps, late records, volume, hot keys and
consumer positions.  Partition-wide scans are chunked by offset range so one
large topic partition does not become one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from recordflow.functions import utc_hour
from recordflow.operators import scan
from recordflow.sources import logs

PART = ["topic", "partition"]


def observe_records(df: DataFrame, name: str = "log"):
    """Pass records through unchanged while collecting metrics about them.

    Returns ``(df, observation)``; once an action has run on ``df``,
    ``observation.get`` holds the records seen, null keys and values, the
    offset range and the last record time.
    """
    observation = Observation(name)
    observed = df.observe(observation, F.count(F.lit(1)).alias("records"),
                          F.count_if(F.col("key").isNull()).alias("null_keys"),
                          F.count_if(F.col("value").isNull()).alias("null_values"),
                          F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                          F.max("timestamp").alias("last_time"))
    return observed, observation


def duplicate_positions(df: DataFrame) -> DataFrame:
    """Positions stored in more than one row, with the number of copies."""
    return (df.groupBy(*logs.POSITION).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def observe(df: DataFrame) -> DataFrame:
    """Per topic partition: distinct records, extra copies, offset range, gaps,
    time range, null keys and values, and payload bytes."""
    per_position = df.groupBy(*logs.POSITION).agg(
        F.count(F.lit(1)).alias("_stored"), F.first("timestamp").alias("timestamp"),
        F.max(F.col("key").isNull()).alias("_nk"), F.max(F.col("value").isNull()).alias("_nv"),
        F.max(F.octet_length("value")).alias("_bytes"))
    out = per_position.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("_stored") - 1).alias("copies"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.count_if("_nk").alias("null_keys"), F.count_if("_nv").alias("null_values"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("value_bytes"))
    return out.select(*PART, "records", F.col("copies").cast("bigint").alias("copies"), "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
                      "first_time", "last_time", "null_keys", "null_values", "value_bytes")


def offset_gaps(df: DataFrame, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Maximal runs of missing offsets between each partition's least and
    greatest stored offset.

    Each record finds the next stored offset within its offset chunk; the
    last record of a chunk takes the first offset of the next non-empty chunk.
    """
    offsets = scan.with_offset_chunk(df.select(*logs.POSITION).distinct(), chunk_offsets)
    chunks = offsets.groupBy(*PART, scan.CHUNK).agg(F.min("offset").alias("_first"))
    next_first = chunks.select(*PART, scan.CHUNK, F.lead("_first").over(
        Window.partitionBy(*PART).orderBy(scan.CHUNK)).alias("_next_chunk_first"))
    within = Window.partitionBy(*PART, scan.CHUNK).orderBy("offset")
    nexts = (offsets.withColumn("_next", F.lead("offset").over(within))
             .join(next_first, [*PART, scan.CHUNK])
             .withColumn("_next", F.coalesce("_next", "_next_chunk_first")))
    gaps = nexts.filter(F.col("_next") > F.col("offset") + 1)
    return gaps.select(*PART, (F.col("offset") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"),
                       (F.col("_next") - F.col("offset") - 1).alias("missing"))


def late_records(df: DataFrame, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Records whose time is earlier than the greatest time of any lower offset
    in the same partition (producer-time topics)."""
    times = df.select(*logs.POSITION, "timestamp")
    rows = scan.cluster_by_chunk(scan.with_offset_chunk(times, chunk_offsets), PART, dedup=True)
    high = scan.running_agg(rows, PART, ["offset"], {"high_time": F.col("timestamp")}, "max", inclusive=False)
    late = high.filter(F.col("timestamp") < F.col("high_time"))
    return late.select(*PART, "offset", "timestamp", "high_time",
                       F.floor((F.unix_micros("high_time") - F.unix_micros("timestamp")) / 1000)
                       .cast("bigint").alias("lateness_ms"))


def hourly_volume(df: DataFrame) -> DataFrame:
    """Records, null values and payload bytes per topic per UTC hour."""
    rows = logs.distinct_records(df, utc_hour("timestamp").alias("hour"),
                                 F.octet_length("value").alias("_bytes"))
    return rows.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("_bytes").isNull()).alias("null_values"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("value_bytes"))


def hot_keys(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest keys per topic with their share of keyed records.

    ``row_number() <= n`` lets Spark keep only each task's local top ``n`` per
    topic before the shuffle, so no task ranks a whole topic's keys.
    """
    keyed = logs.distinct_records(df.filter(F.col("key").isNotNull()), "key")
    counts = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("records"), F.asc("key")))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= n)
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_total"))
    return top.join(totals, "topic").select(
        "topic", F.col("rank").cast("int").alias("rank"), "key", "records",
        (F.col("records") / F.col("_total")).alias("share"))


def drop_redeliveries(df: DataFrame) -> DataFrame:
    """Drop records whose key and value equal (byte for byte, nulls equal) an
    earlier record of the same partition; the lowest offset stays.

    The first offset per (partition, key, value) is found by a partial
    aggregation and matched back by position.
    """
    distinct = logs.distinct_records(df)
    firsts = (distinct.groupBy("topic", "partition", "key", "value")
              .agg(F.min("offset").alias("offset")).select("topic", "partition", "offset"))
    return distinct.join(firsts, logs.POSITION, "left_semi")
