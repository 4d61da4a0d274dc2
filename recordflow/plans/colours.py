"""Colour preference jobs over ``user,colour`` lines.

Lines are read as UTF-8 and lower-cased.  A line is valid when, after
dropping all trailing commas, it splits at commas into exactly two untrimmed
fields; it then moves its user to its colour.  Invalid lines change nothing.
Log order is record time, then partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import utc_day
from recordflow.functions import binary
from recordflow.operators import aggregates, records, scan
from recordflow.sources import logs, versions

COLOUR_TABLE = "colour_lines"
CHANGE_ORDER = ["timestamp", "partition", "offset", "step"]


def colour_pairs(df: DataFrame) -> DataFrame:
    """Valid lines of envelope records: partition, offset, timestamp, user, colour."""
    return records.parse_pairs(records.text_lines(df)).select(
        "topic", "partition", "offset", "timestamp", "user", "colour")


def colour_lines(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_log_table(spark, folder, COLOUR_TABLE)


def parse_colour_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return colour_pairs(logs.distinct_records(colour_lines(spark, folder))).drop("topic")


def preference_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users per current colour; each user's latest valid line wins."""
    return aggregates.count_current_values(colour_pairs(colour_lines(spark, folder)), ["user"], "colour")


def preference_count(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Count users per current colour (lines re-keyed by user, latest valid
    line per user) and publish the counts as keyed records (UTF-8 colour,
    8-byte count) to ``out_dir``; returns the published counts, decoded."""
    counts = preference_counts(spark, folder).select(binary.encode_utf8(F.col("colour")).alias("key"),
                                                     binary.encode_int64(F.col("count")).alias("value"))
    back = versions.publish(spark, lambda: counts, out_dir, "colour-counts", [colour_lines(spark, folder)]).read()
    return back.select(F.decode("key", "UTF-8").alias("colour"), binary.decode_int64(F.col("value")).alias("count"))


def preference_count_as_of(spark: SparkSession, folder: str, cutoff: str = "2026-06-15T00:00:00Z") -> DataFrame:
    """Users per colour as the colour table stood at ``cutoff`` (record time)."""
    lines = colour_lines(spark, folder).filter(F.col("timestamp") < F.to_timestamp(F.lit(cutoff)))
    return aggregates.count_current_values(colour_pairs(lines), ["user"], "colour")


def colour_changes(df: DataFrame) -> DataFrame:
    """The changelog of per-colour user counts: for each valid line, a step-0
    row for the user's previous colour (its count after removing the user)
    and a step-1 row for the new colour (its count after adding the user)."""
    pairs = colour_pairs(df)
    return aggregates.count_current_values_changelog(pairs, ["user"], "colour")


def preference_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return colour_changes(colour_lines(spark, folder)).select("partition", "offset", "step", "colour", "count")


def colour_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: valid lines, actual colour changes, current colour, first and last time."""
    pairs = scan.cluster_by_chunk(scan.with_chunk(colour_pairs(colour_lines(spark, folder))), ["user"], dedup=True)
    prev = scan.carry_last(pairs, ["user"], logs.LOG_ORDER, F.struct(F.col("colour").alias("v")), "_prev")
    switch = F.col("_prev").isNotNull() & (F.col("_prev.v") != F.col("colour"))
    last = F.max_by("colour", F.struct(*[F.col(c) for c in logs.LOG_ORDER]))
    return prev.groupBy("user").agg(F.count(F.lit(1)).alias("lines"), F.count_if(switch).alias("switches"),
                                    last.alias("colour"), F.min("timestamp").alias("first_time"),
                                    F.max("timestamp").alias("last_time"))


def colour_daily_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and colour: users gained and lost, net, and the count after
    the colour's last change that day."""
    changes = colour_changes(colour_lines(spark, folder)).withColumn("day", utc_day("timestamp"))
    last = F.max_by("count", F.struct(*[F.col(c) for c in CHANGE_ORDER]))
    return (changes.groupBy("day", "colour")
            .agg(F.count_if(F.col("step") == 1).alias("gained"), F.count_if(F.col("step") == 0).alias("lost"),
                 last.alias("end_count"))
            .select("day", "colour", "gained", "lost", (F.col("gained") - F.col("lost")).alias("net"),
                    "end_count"))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return.

COLOUR_PAIRS_SQL = """
WITH lines AS (SELECT DISTINCT partition, "offset", "timestamp",
                      string_split(regexp_replace(lower(decode("value")), ',+$', ''), ',') AS f
               FROM colour_lines WHERE "value" IS NOT NULL),
pairs AS (SELECT partition, "offset", "timestamp", f[1] AS "user", f[2] AS colour FROM lines WHERE len(f) = 2)
"""

PARSE_COLOUR_PAIRS_SQL = COLOUR_PAIRS_SQL + """
SELECT partition, "offset", "timestamp", "user", colour FROM pairs
"""

PREFERENCE_COUNT_SQL = COLOUR_PAIRS_SQL + """
SELECT colour, count(*) AS count
FROM (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
      FROM pairs) WHERE rn = 1 GROUP BY colour
"""

PREFERENCE_COUNT_AS_OF_SQL = PREFERENCE_COUNT_SQL.replace(
    "FROM colour_lines WHERE", """FROM colour_lines WHERE "timestamp" < TIMESTAMPTZ '2026-06-15 00:00:00+00' AND""")
