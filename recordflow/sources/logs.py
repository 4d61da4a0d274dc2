"""Record-log sources.

A topic is stored as a table in the record envelope, the schema of Spark's
Kafka source.  The same operators therefore run on a Kafka topic and on a
parquet dump of one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("timestampType", T.IntegerType(), False),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# A record is identified by its position; copies of a position are equal.
POSITION = ["topic", "partition", "offset"]
# Log order across partitions: record time, then partition, then offset.
LOG_ORDER = ["timestamp", "partition", "offset"]

# The six record logs and the topics they hold.
LOG_TABLES = {
    "txn_records": "bank-transactions",
    "word_lines": "word-input",
    "colour_lines": "colour-input",
    "profile_changes": "user-profiles",
    "purchase_records": "user-purchases",
    "post_records": "post-feed",
}

COMMITS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("committed_offset", T.LongType(), False),
    T.StructField("commit_ts", T.TimestampType(), False),
    T.StructField("metadata", T.StringType(), True),
])

DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType(), False),
    T.StructField("document", T.StringType(), False),
    T.StructField("indexed_at", T.TimestampType(), False),
])


def log_order() -> F.Column:
    """Log order as one comparable struct: record time, partition, offset."""
    return F.struct(*[F.col(c) for c in LOG_ORDER])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a dumped topic with the envelope schema given explicitly."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_log_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_topic(spark, table_path(folder, name))


def read_commits(spark: SparkSession, folder: str, table: str = "offset_commits") -> DataFrame:
    return spark.read.schema(COMMITS_SCHEMA).parquet(table_path(folder, table))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(folder, "post_documents"))


def distinct_records(df: DataFrame, *columns) -> DataFrame:
    """One row per log position.

    Copies of a position are equal in every column, so a plain ``distinct``
    keeps one of each; it runs as a hash aggregation whose shuffle spreads
    positions evenly, with no hot key even when one record key dominates.
    With ``columns`` only the position and those columns (names or column
    expressions of the record) are kept, so the shuffle carries no more than
    the job needs.  Streams drop copies by position, which keeps their state
    small.
    """
    if columns:
        df = df.select(*POSITION, *columns)
    if df.isStreaming:
        return df.dropDuplicates(POSITION)
    return df.distinct()


def read_all_logs(spark: SparkSession, folder: str, tables=None) -> DataFrame:
    """All given log tables as one envelope DataFrame (stored rows, copies kept)."""
    names = list(tables or LOG_TABLES)
    out = None
    for name in names:
        df = read_log_table(spark, folder, name)
        out = df if out is None else out.unionByName(df)
    return out


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the six topics once, with its metadata unchanged."""
    return distinct_records(read_all_logs(spark, folder)).select(*ENVELOPE_COLUMNS)


def replay_log(df: DataFrame, partition: int, start_offset: int, count: int) -> DataFrame:
    """The first ``count`` records of one partition at or after an offset.

    Offsets have gaps, so this takes the smallest offsets >= start, not the
    range start..start+count.  The partition and offset filters reach the scan.
    """
    picked = (df.filter((F.col("partition") == partition) & (F.col("offset") >= start_offset))
              .dropDuplicates(POSITION))
    return picked.orderBy("offset").limit(count)


def replay_from_time(df: DataFrame, start_time: str) -> DataFrame:
    """Each partition from its first record at or after ``start_time`` on.

    Records after the start offset are returned even when their producer time
    is earlier; records before it are not, even when their time is later.
    """
    start = F.to_timestamp(F.lit(start_time))
    starts = (df.filter(F.col("timestamp") >= start)
              .groupBy("topic", "partition").agg(F.min("offset").alias("_start")))
    later = df.join(starts, ["topic", "partition"]).filter(F.col("offset") >= F.col("_start"))
    return distinct_records(later.drop("_start"))


def end_offsets(df: DataFrame) -> str:
    """The last offset of every partition, as a JSON object."""
    rows = df.groupBy("partition").agg(F.max("offset").alias("end")).collect()
    return json.dumps({str(r.partition): r.end for r in sorted(rows)})


def after_offsets(df: DataFrame, ends: str) -> DataFrame:
    """Records beyond the offsets that :func:`end_offsets` gave; all of a partition
    that it didn't name."""
    seen = json.loads(ends)
    if not seen:
        return df
    last = F.create_map(*(F.lit(x) for p, end in seen.items() for x in (int(p), end)))
    return df.filter(F.col("offset") > F.coalesce(F.try_element_at(last, F.col("partition")), F.lit(-1)))


def offset_batches(df: DataFrame, seen: str, batch_offsets: int) -> Iterator[tuple[DataFrame, str]]:
    """The records beyond the offsets ``seen``, in batches of at most ``batch_offsets``
    offsets per partition, each with the offsets seen after it (both as
    :func:`end_offsets` gives them)."""
    seen = json.loads(seen)
    spans = df.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("end")).collect()
    ends = {str(r.partition): r.end for r in spans}
    seen = {str(r.partition): seen.get(str(r.partition), r.first - 1) for r in spans}
    while any(seen[p] < end for p, end in ends.items()):
        upto = {p: max(seen[p], min(end, seen[p] + batch_offsets)) for p, end in ends.items()}
        last = F.create_map(*(F.lit(x) for p, end in upto.items() for x in (int(p), end)))
        yield after_offsets(df, json.dumps(seen)).filter(F.col("offset") <= last[F.col("partition")]), json.dumps(upto)
        seen = upto
