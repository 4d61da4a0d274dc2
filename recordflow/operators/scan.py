"""Ordered per-key scans that stay parallel when one key is hot.

Running totals, "previous value" and "latest value so far" all need each
key's records in log order.  A plain window partitioned by key puts all of a
hot key's records into one task.  Here every key is cut into time chunks
(record time divided into fixed slices; chunks follow log order because the
order starts with the record time):

1. each chunk is summarised on its own (a total, or its last value);
2. the summaries, one row per key and chunk, are scanned per key to give
   each chunk what came before it (its carry);
3. rows are scanned within their chunk and combined with the carry.

Step 3 is partitioned by (key, chunk), so a hot key's work spreads over as
many tasks as it has chunks.  Step 2 handles one row per chunk only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import shared_dir
from recordflow.sources import logs

# Width of a time chunk.  A key holding a third of 100 TB over a month of
# record time puts under a gigabyte into a one-minute chunk.
DEFAULT_CHUNK_SECONDS = 60

CHUNK = "_chunk"


def with_chunk(df: DataFrame, time_col: str = "timestamp",
               chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    return df.withColumn(CHUNK, F.floor(F.unix_micros(F.col(time_col)) / (chunk_seconds * 1_000_000)))


def cluster_by_chunk(df: DataFrame, keys: Sequence[str], dedup: bool = False) -> DataFrame:
    """Hash-partition by (keys, chunk); optionally drop copies of a position.

    Copies are equal in every column, so they share key and chunk and meet in
    one partition: ``distinct`` here reuses the same shuffle.
    """
    out = df.repartition(*keys, CHUNK)
    return out.distinct() if dedup else out


def materialize(df: DataFrame) -> DataFrame:
    """Write prepared rows once to the shared checkpoint folder.

    A chunked scan reads its rows twice (chunk summaries, then the per-row
    pass), so without this the scan, shuffle and payload decoding would all
    run twice.  The checkpoint keeps the (key, chunk) partitioning, so the
    windows after it need no new shuffle, and it lives on shared storage, so
    it survives the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_offset_chunk(df: DataFrame, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Chunk a partition's records by offset range instead of record time."""
    return df.withColumn(CHUNK, F.floor(F.col("offset") / chunk_offsets))


def running_agg(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                measures: dict[str, Column], how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Add running sums (or maxima) of ``measures`` per key in ``order``.

    ``df`` must carry the chunk column.  With ``inclusive`` the row itself
    counts; otherwise only earlier rows do (null when there are none, for
    ``max``).  The output keeps every input row and adds one column per
    measure.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    names = list(measures)
    staged = materialize(df.withColumns({f"_m_{n}": c for n, c in measures.items()}))
    totals = staged.groupBy(*keys, CHUNK).agg(*[agg(f"_m_{n}").alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, CHUNK, *[agg(f"_t_{n}").over(before).alias(f"_c_{n}") for n in names])
    upto = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    scanned = staged.withColumns({f"_r_{n}": agg(f"_m_{n}").over(upto) for n in names})
    joined = scanned.join(carry, [*keys, CHUNK])
    if how == "sum":
        combine = {n: F.coalesce(F.col(f"_r_{n}"), F.lit(0)) + F.coalesce(F.col(f"_c_{n}"), F.lit(0))
                   for n in names}
    else:
        combine = {n: F.greatest(F.col(f"_r_{n}"), F.col(f"_c_{n}")) for n in names}
    return joined.withColumns(combine).drop(*[f"_{p}_{n}" for n in names for p in ("m", "r", "c")])


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 measures: dict[str, Column]) -> DataFrame:
    """Inclusive running sums per key in order (see :func:`running_agg`)."""
    return running_agg(df, keys, order, measures, "sum", True)


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               value: Column, out: str, include_current: bool = False) -> DataFrame:
    """Add ``out``: per key, the last non-null ``value`` before each row in ``order``.

    Rows whose ``value`` is null do not change the carried value, so a struct
    that is null on some rows gives "the latest such row so far".  Wrap a
    nullable payload in a struct to carry nulls (deletions) too.  With
    ``include_current`` the row's own value counts.  ``df`` must carry the
    chunk column (see :func:`with_chunk`).
    """
    staged = materialize(df.withColumn("_v", value))
    order_struct = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    # One row per non-empty chunk with its last value (null when it has none).
    summary = staged.groupBy(*keys, CHUNK).agg(
        F.max(F.when(F.col("_v").isNotNull(),
                     F.struct(order_struct.alias("o"), F.col("_v").alias("v")))).alias("_cl"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, CHUNK, F.last(F.col("_cl.v"), ignorenulls=True).over(before).alias("_carry"))
    upper = 0 if include_current else -1
    within = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    scanned = staged.withColumn("_in", F.last("_v", ignorenulls=True).over(within))
    joined = scanned.join(carry, [*keys, CHUNK])
    return joined.withColumn(out, F.coalesce(F.col("_in"), F.col("_carry"))).drop("_v", "_in", "_carry")


def rolling_sums(df: DataFrame, keys: Sequence[str], measures: dict[str, Column], seconds: int) -> DataFrame:
    """Add sums of ``measures`` per key over the rows up to each one in log order whose
    times are at most ``seconds`` before its own.

    A sum is the running total at the row less the one before the period began.  Both are
    found by chunked scans, so a hot key spreads over many tasks.
    """
    names, columns = list(measures), df.columns
    totals = running_sums(cluster_by_chunk(with_chunk(df), keys), keys, logs.LOG_ORDER, measures).drop(CHUNK)
    state = F.struct(*names)
    # Each row twice: at its own time with its total, and at the start of its period to
    # look up the total there.  A row at exactly that time belongs to the period.
    ends = totals.select("*", F.lit(1).alias("_side"), state.alias("_total"))
    starts = totals.withColumn("timestamp", F.col("timestamp") - F.make_dt_interval(secs=F.lit(seconds))).select(
        "*", F.lit(0).alias("_side"), F.lit(None).cast(ends.schema["_total"].dataType).alias("_total"))
    merged = cluster_by_chunk(with_chunk(starts.unionByName(ends)), keys)
    found = carry_last(merged, keys, ["timestamp", "_side", "partition", "offset"], F.col("_total"), "_before").filter("_side = 0")
    return found.withColumn("timestamp", F.col("timestamp") + F.make_dt_interval(secs=F.lit(seconds))).select(
        *columns, *((F.col(n) - F.coalesce(f"_before.{n}", F.lit(0))).alias(n) for n in names))
