"""Changelog-to-table operators: the latest value per key wins and a null
value deletes the key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators import scan
from recordflow.sources import logs

META = ["partition", "offset", "timestamp"]


def _latest(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key, the value and position of its last record in log order,
    tombstones kept.  ``max_by`` merges partial results map-side, so a hot
    key costs one row per task, and copies of a position cannot change it."""
    order = F.struct(*[F.col(c) for c in logs.LOG_ORDER])
    last = F.max_by(F.struct(F.col(value).alias("v"), *[F.col(c) for c in META]), order)
    return df.groupBy(*keys).agg(last.alias("_l")).select(
        *keys, F.col("_l.v").alias(value), *[F.col(f"_l.{c}").alias(c) for c in META])


def latest_by_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """A changelog read as a table: one row per live key with the value and
    the partition, offset and timestamp of the record that set it."""
    return _latest(df, keys, value).filter(F.col(value).isNotNull())


def latest_changes(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The last change per key, deletions included (for update-mode sinks)."""
    return _latest(df, keys, value)


def upsert_latest(stored: DataFrame, changes: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Apply later changes to a stored latest-value table.

    Per key the last change decides: a null value removes the row, any other
    value replaces it; keys without changes keep their row.
    """
    last = latest_changes(changes, keys, value)
    kept = stored.join(last.select(*keys), list(keys), "left_anti")
    return kept.unionByName(last.filter(F.col(value).isNotNull()).select(*stored.columns))


def ordered_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct records clustered by (key, time chunk) for ordered scans."""
    return scan.cluster_by_chunk(scan.with_chunk(df), list(keys), dedup=True)
