"""Aggregations over keyed records and over changelog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators import scan
from recordflow.sources import logs


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Records per key (partial counts are merged map-side)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def aggregate_by_key(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Fold each key's records with the given aggregate columns."""
    return df.groupBy(*keys).agg(*aggs)


def count_current_values(df: DataFrame, keys: Sequence[str], value: str, name: str = "count") -> DataFrame:
    """Keys per current value: each key's last record in log order decides.

    Both steps are partial aggregations: a hot key or a popular value costs
    one partial row per task before the shuffle.
    """
    last = F.max_by(value, F.struct(*[F.col(c) for c in logs.LOG_ORDER]))
    current = df.groupBy(*keys).agg(last.alias(value))
    return current.groupBy(value).agg(F.count(F.lit(1)).alias(name))


def count_current_values_changelog(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Every change of a value's key count, in log order.

    A record moving its key from value p to value c gives a step-0 row for p
    (count after the removal) and a step-1 row for c (count after the
    addition), also when p equals c; a key's first record gives only the
    step-1 row.  Both scans (per key for p, per value for the counts) are
    chunked by record time, so hot keys and popular values stay parallel.
    """
    staged = scan.cluster_by_chunk(scan.with_chunk(df), list(keys), dedup=True)
    prev = scan.carry_last(staged, list(keys), logs.LOG_ORDER, F.struct(F.col(value).alias("v")), "_prev")
    moves = prev.select(
        "topic", "partition", "offset", "timestamp", scan.CHUNK,
        F.explode(F.array(
            F.when(F.col("_prev").isNotNull(),
                   F.struct(F.lit(0).alias("step"), F.col("_prev.v").alias("v"), F.lit(-1).alias("d"))),
            F.struct(F.lit(1).alias("step"), F.col(value).alias("v"), F.lit(1).alias("d")))).alias("_m"))
    moves = moves.filter(F.col("_m").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", scan.CHUNK,
        F.col("_m.step").alias("step"), F.col("_m.v").alias(value), F.col("_m.d").alias("_d"))
    counted = scan.running_sums(moves, [value], ["timestamp", "partition", "offset", "step"],
                                {"count": F.col("_d").cast("bigint")})
    return counted.drop("_d")


def running_aggregate(df: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """The aggregate after each record: running sums per key in log order."""
    staged = scan.cluster_by_chunk(scan.with_chunk(df), list(keys), dedup=True)
    return scan.running_sums(staged, list(keys), logs.LOG_ORDER, measures)


def values_at_ranks(counts: DataFrame, keys: Sequence[str], ranks: dict[str, Column], bits: int = 20) -> DataFrame:
    """Per key, the value at each of ``ranks`` (from 1, expressions of the key's ``total``)
    among ``counts``: rows of a 64-bit ``value`` and how often it occurs, ``n``.

    Values are counted by wide ranges first, then more narrowly within the range that
    holds the rank.  So no task puts more than 2^``bits`` counts of a key in order, however
    many values it has (2^(64 - 2 * ``bits``) in the widest ranges, if values spread that far).
    """
    total = counts.groupBy(*keys).agg(F.sum("n").alias("total"))
    wanted = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), rank.cast("long").alias("rank"))
                                 for name, rank in ranks.items())))
    found = total.select(*keys, wanted.alias("_w")).select(*keys, "_w.*")
    by_range = Window.partitionBy(*keys, "name").orderBy("range")
    for level, shift in enumerate((2 * bits, bits, 0)):
        inside = counts.join(found, list(keys))
        if level:
            inside = inside.filter(F.shiftright("value", shift + bits) == F.col("range"))
        summed = inside.groupBy(*keys, "name", "rank", F.shiftright("value", shift).alias("range")).agg(F.sum("n").alias("n"))
        upto = summed.withColumn("upto", F.sum("n").over(by_range))
        found = upto.filter((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank"))).select(
            *keys, "name", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"), "range")
    return found.groupBy(*keys).agg(*(F.max(F.when(F.col("name") == name, F.col("range"))).alias(name) for name in ranks))
