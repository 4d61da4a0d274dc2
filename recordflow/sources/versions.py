"""Tables kept as immutable versions or as logged batches.

Nothing is overwritten or deleted.  Data is written first, to a folder with a
fresh name; it counts only once a log entry naming that folder is written.
A crash between the two leaves an unnamed folder that readers ignore, and the
retry writes a new one.  Log entries also name the input merged (a version)
or the batch appended, so a repeated merge or a replayed batch is recognised
and skipped.  All I/O goes through Spark, so the folder may live on any file
system the cluster reaches.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.session import new_run_dir
from recordflow.sources import logs

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("input_id", T.StringType(), True),
    T.StructField("data_path", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
])


def _first_entries(rows: list) -> list:
    """One entry per version, the one completed first.  An entry's folder has a
    name of its own, so what a stopped write left behind blocks no retry."""
    first = {}
    for row in sorted(rows, key=lambda r: (r.version, r.committed_at)):
        first.setdefault(row.version, row)
    return list(first.values())


def _entry(spark: SparkSession, schema: T.StructType, row: tuple) -> DataFrame:
    """One log entry, made of literals: no Python worker has to start for it."""
    def literal(value) -> F.Column:
        return F.create_map(*(F.lit(x) for pair in value.items() for x in pair)) if isinstance(value, dict) else F.lit(value)

    return spark.range(1, numPartitions=1).select(
        *(literal(value).cast(field.dataType).alias(field.name) for value, field in zip(row, schema, strict=True)))


class _Log:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._entries: list | None = None

    def entries(self, refresh: bool = False) -> list:
        """Committed entries, one small row each (metadata, not data).

        Read once per object and after each write; pass ``refresh`` to see
        entries other writers added since.
        """
        if self._entries is None or refresh:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/_log/*").collect()
            except AnalysisException:
                rows = []
            self._entries = _first_entries(rows)
        return self._entries

    def write(self, df: DataFrame, version: int, input_id: str | None,
              **derived: Callable[[DataFrame], DataFrame]) -> str:
        """Write rows, then the ``derived`` outputs, each made by its function from the
        rows as written, and publish all of them with one log entry: readers see every
        output of a version or none."""
        data_path = f"{self.path}/data/{version:08d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(data_path)
        for name, derive in derived.items():
            rows = self.spark.read.schema(df.schema).parquet(data_path)
            derive(rows).write.mode("errorifexists").parquet(f"{data_path}-{name}")
        row = (version, input_id, data_path, datetime.datetime.now(datetime.timezone.utc))
        _entry(self.spark, LOG_SCHEMA, row).write.mode("errorifexists").parquet(f"{self.path}/_log/{version:08d}-{uuid.uuid4().hex[:12]}")
        self._remember(T.Row(*LOG_SCHEMA.names)(*row))
        return data_path

    def _remember(self, row) -> None:
        """Add the entry just written to the cached log."""
        if self._entries is not None:
            self._entries = sorted([*self._entries, row], key=lambda r: r.version)


def _output(data_path: str, output: str | None) -> str:
    return f"{data_path}-{output}" if output else data_path


class VersionedTable(_Log):
    """A table whose every change is a new complete version."""

    def current(self) -> int | None:
        entries = self.entries()
        return entries[-1].version if entries else None

    def has_input(self, input_id: str) -> bool:
        return any(r.input_id == input_id for r in self.entries())

    def read(self, version: int | None = None, output: str | None = None) -> DataFrame:
        entries = {r.version: r for r in self.entries()}
        if not entries:
            raise FileNotFoundError(f"no committed version in {self.path}")
        version = max(entries) if version is None else version
        return self.spark.read.parquet(_output(entries[version].data_path, output))

    def commit(self, df: DataFrame, input_id: str | None = None, **derived: Callable[[DataFrame], DataFrame]) -> int:
        """Write ``df`` and its derived outputs as the next version, then publish it in the log."""
        entries = self.entries(refresh=True)
        version = entries[-1].version + 1 if entries else 0
        self.write(df, version, input_id, **derived)
        return version


def publish(spark: SparkSession, rows: Callable[[], DataFrame], out_dir: str | None, name: str,
            sources: list[DataFrame], **derived: Callable[[DataFrame], DataFrame]) -> VersionedTable:
    """Write ``rows()`` and its derived outputs as the newest version of the table in ``out_dir`` (a fresh
    folder when not given).

    A version names how far it read the logs ``sources``.  After a stop, a repeated call
    writes what no version holds yet; one without new records changes nothing."""
    table = VersionedTable(spark, out_dir or new_run_dir(spark, name))
    ends = " ".join(logs.end_offsets(source) for source in sources) if out_dir else None
    if not table.entries() or table.entries()[-1].input_id != ends:
        table.commit(rows(), ends, **derived)
    return table


def keep_current(table: VersionedTable, log: DataFrame, cutoff: str, create, merge) -> None:
    """Bring a table up to date with a record log.

    ``create(records)`` makes the first version from the records before
    ``cutoff``; ``merge(stored, records)`` adds the others.  A version names the
    end offsets it has seen, so a later call adds only what has arrived since,
    and a repeated call changes nothing.
    """
    cut = F.to_timestamp(F.lit(cutoff))
    if table.current() is None:
        table.commit(create(log.filter(F.col("timestamp") < cut)), input_id=f"before {cutoff}")
    seen, ends = table.entries()[-1].input_id, logs.end_offsets(log)
    if seen.startswith("before "):
        table.commit(merge(table.read(), log.filter(F.col("timestamp") >= cut)), input_id=ends)
    elif seen != ends:
        table.commit(merge(table.read(), logs.after_offsets(log, seen)), input_id=ends)


class BatchTable(_Log):
    """An append-only table of micro-batch outputs, each written once.

    ``append`` is idempotent on the batch id, which makes a ``foreachBatch``
    sink exactly-once across replays after a failure or restart.
    """

    def has_batch(self, batch_id: int) -> bool:
        return any(r.version == batch_id for r in self.entries())

    def last_input(self) -> str | None:
        """What the newest batch was made from."""
        entries = self.entries()
        return entries[-1].input_id if entries else None

    def append_next(self, df: DataFrame, input_id: str, **derived: Callable[[DataFrame], DataFrame]) -> None:
        """Write the batch after the newest one and name what it was made from."""
        entries = self.entries(refresh=True)
        self.write(df, entries[-1].version + 1 if entries else 0, input_id, **derived)

    def append(self, df: DataFrame, batch_id: int, **derived: Callable[[DataFrame], DataFrame]) -> bool:
        """Write a batch and its derived outputs together, unless the table holds it."""
        if self.has_batch(batch_id):
            return False
        rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self.write(rows, batch_id, f"batch-{batch_id}", **derived)
        return True

    def read(self, schema: T.StructType | None = None, output: str | None = None) -> DataFrame:
        paths = [_output(r.data_path, output) for r in self.entries()]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no committed batch in {self.path}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*paths)


BUCKET_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("input_id", T.StringType(), True),
    T.StructField("bucket_count", T.IntegerType(), False),
    T.StructField("buckets", T.MapType(T.IntegerType(), T.StringType()), False),
    T.StructField("committed_at", T.TimestampType(), False),
])


class BucketedTable:
    """A keyed table split into hash buckets, kept as versions.

    A version is a manifest naming one data folder per bucket.  An upsert
    reads and rewrites only the buckets its changes touch; every other bucket
    of the new version is the previous version's folder, reused as it is.
    The manifest is published after the data, so readers never see a
    half-written version, and it names the input merged, so a repeat is
    skipped.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int | None = None,
                 rows_per_bucket: int = 1_000_000):
        """``buckets`` fixes the bucket count of a new table; by default it is
        chosen at creation from the table's size (a power of two giving about
        ``rows_per_bucket`` rows each).  An existing table keeps the count
        recorded in its log."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.rows_per_bucket = rows_per_bucket
        self._entries: list | None = None
        entries = self.entries()
        self.buckets = entries[-1].bucket_count if entries else buckets

    def bucket_of(self, key_col) -> "F.Column":
        return F.pmod(F.xxhash64(key_col), F.lit(self.buckets)).cast("int")

    def entries(self, refresh: bool = False) -> list:
        if self._entries is None or refresh:
            try:
                rows = self.spark.read.schema(BUCKET_LOG_SCHEMA).parquet(f"{self.path}/_log/*").collect()
            except AnalysisException:
                rows = []
            self._entries = _first_entries(rows)
        return self._entries

    def current(self) -> int | None:
        entries = self.entries()
        return entries[-1].version if entries else None

    def has_input(self, input_id: str) -> bool:
        return any(r.input_id == input_id for r in self.entries())

    def manifest(self, version: int | None = None) -> dict:
        """Bucket number to data folder, for a version (default: the latest)."""
        entries = {r.version: r for r in self.entries()}
        if not entries:
            return {}
        return dict(entries[max(entries) if version is None else version].buckets)

    def version_of(self, input_id: str) -> int | None:
        """The version that merged ``input_id``, if any."""
        return next((r.version for r in self.entries() if r.input_id == input_id), None)

    def read(self, buckets=None, version: int | None = None, schema: str | None = None) -> DataFrame:
        """Rows of a version; one without rows needs ``schema``."""
        manifest = self.manifest(version)
        if not manifest and schema and self.entries():
            return self.spark.createDataFrame([], schema)
        if not manifest:
            raise FileNotFoundError(f"no committed version in {self.path}")
        paths = [p for b, p in sorted(manifest.items()) if buckets is None or b in buckets]
        return self.spark.read.parquet(*paths)

    def _write(self, df: DataFrame, manifest: dict, input_id: str | None, written: list[int]) -> int:
        """Write ``df`` (rows of the ``written`` buckets only) and publish a
        manifest that replaces those buckets."""
        entries = self.entries(refresh=True)
        version = entries[-1].version + 1 if entries else 0
        data_path = f"{self.path}/data/{version:08d}-{uuid.uuid4().hex[:12]}"
        staged = df.withColumn("_bucket", self.bucket_of(F.col(self.key)))
        staged.repartition("_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(data_path)
        new_manifest = dict(manifest)
        for b in written:
            new_manifest[b] = f"{data_path}/_bucket={b}"
        row = (version, input_id, self.buckets, new_manifest, datetime.datetime.now(datetime.timezone.utc))
        _entry(self.spark, BUCKET_LOG_SCHEMA, row).write.mode("errorifexists").parquet(f"{self.path}/_log/{version:08d}-{uuid.uuid4().hex[:12]}")
        self._entries = sorted([*self._entries, T.Row(*BUCKET_LOG_SCHEMA.names)(*row)], key=lambda r: r.version)
        return version

    def create(self, df: DataFrame, input_id: str | None = None) -> int:
        """Write the first version from a whole table."""
        df = df.persist()
        try:
            if self.buckets is None:
                wanted = max(1, -(-df.count() // self.rows_per_bucket))
                self.buckets = min(8192, 1 << (wanted - 1).bit_length())
            written = [int(r.b) for r in df.select(self.bucket_of(F.col(self.key)).alias("b")).distinct().collect()]
            return self._write(df, {}, input_id, written)
        finally:
            df.unpersist()

    def upsert(self, changes: DataFrame, merge, input_id: str | None = None) -> int:
        """Merge ``changes`` into the buckets they touch.

        ``merge(old_rows, changes)`` returns the new rows of those buckets.
        Only the touched bucket numbers (at most ``buckets`` integers) reach
        the driver.
        """
        manifest = self.manifest()
        changes = changes.persist()
        try:
            bucket = self.bucket_of(F.col(self.key)).alias("b")
            touched = sorted(int(r.b) for r in changes.select(bucket).distinct().collect())
            if not touched:
                return self.current()
            present = [b for b in touched if b in manifest]
            old = self.read(present) if present else None
            merged = merge(old, changes)
            kept = {b: p for b, p in manifest.items() if b not in touched}
            return self._write(merged, kept, input_id, touched)
        finally:
            changes.unpersist()
