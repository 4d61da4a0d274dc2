"""Stream-to-table lookup joins.

* :func:`lookup_join` joins records with a fixed table (a snapshot).
* :func:`lookup_join_asof` gives each record the table's value as it stood
  when the record arrived: both inputs are merged in one order (record time,
  table records first, partition, offset) and scanned per key.  Later table
  changes never revise earlier rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators import scan
from recordflow.sources import logs

# Merged order of a table changelog and a record stream.
ASOF_ORDER = ["timestamp", "side", "partition", "offset"]


def render_join(profile: Column, purchase: Column) -> Column:
    """``User Details: <profile> Purchase Details: <purchase>`` on a hit,
    `` Purchase Details: <purchase>`` (leading space kept) on a miss."""
    hit = F.concat(F.lit("User Details: "), profile, F.lit(" Purchase Details: "), purchase)
    miss = F.concat(F.lit(" Purchase Details: "), purchase)
    return F.when(profile.isNotNull(), hit).otherwise(miss)


def lookup_join(records: DataFrame, table: DataFrame, how: str = "left",
                key: str = "user", value: str = "profile", item: str = "purchase") -> DataFrame:
    """Join records with a latest-value table on ``key``.

    Spark picks the strategy from measured sizes: a broadcast only when the
    table is under the broadcast threshold, otherwise a sort-merge join whose
    hot-key partitions adaptive execution splits.
    """
    joined = records.join(table.select(key, value), key, how)
    return joined.select("partition", "offset", key, item, value,
                         render_join(F.col(value), F.col(item)).alias("joined"))


def lookup_join_inner(records: DataFrame, table: DataFrame, **names) -> DataFrame:
    """Records with the table value; records without one are dropped."""
    return lookup_join(records, table, "inner", **names)


def lookup_join_left(records: DataFrame, table: DataFrame, **names) -> DataFrame:
    """Records with the table value, null where the key has none."""
    return lookup_join(records, table, "left", **names)


def previous_value(df: DataFrame, keys: Sequence[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: struct ``v`` holding the value of the key's previous record
    in log order (null for the first record).  ``df`` must be chunked."""
    return scan.carry_last(df, list(keys), logs.LOG_ORDER, F.struct(value.alias("v")), out)


def asof_rows(table: DataFrame, records: DataFrame, key: str = "user",
              value: str = "profile", item: str = "purchase") -> DataFrame:
    """Records with ``_state``: the table's last record for the key before each
    record (struct ``v``; ``v`` null after a deletion, ``_state`` null before
    the first table record)."""
    cols = ["topic", "partition", "offset", "timestamp", key]
    t = table.select(*cols, F.lit(0).alias("side"), F.struct(F.col(value).alias("v")).alias("_ver"),
                     F.lit(None).cast("string").alias(item))
    r = records.select(*cols, F.lit(1).alias("side"),
                       F.lit(None).cast(t.schema["_ver"].dataType).alias("_ver"), F.col(item))
    merged = scan.cluster_by_chunk(scan.with_chunk(t.unionByName(r)), [key], dedup=True)
    scanned = scan.carry_last(merged, [key], ASOF_ORDER, F.col("_ver"), "_state")
    return scanned.filter(F.col("side") == 1)


def lookup_join_asof(table: DataFrame, records: DataFrame, key: str = "user",
                     value: str = "profile", item: str = "purchase") -> DataFrame:
    """Left as-of join: each record with the table value current at its arrival."""
    rows = asof_rows(table, records, key, value, item).withColumn(value, F.col("_state.v"))
    return rows.select("partition", "offset", key, item, value,
                       render_join(F.col(value), F.col(item)).alias("joined"))
