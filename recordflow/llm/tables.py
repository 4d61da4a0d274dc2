"""Tables that the text operators share: reading, writing once, and label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordflow.session import new_run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write rows below the shared folder and read them back: work that several
    branches use is done once and outlives the executors that did it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id as text modulo ``divisor``; a missing id counts as empty."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node
    that links reach. Labels travel along links and then jump to their label's
    label, so rounds grow with the logarithm of the longest chain."""
    both = write_once(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = write_once(both.groupBy(F.col("a").alias("node"))
                        .agg(F.least(F.first("a"), F.min("b")).alias("root")), "labels")
    while True:
        spread = (both.join(labels, both.b == labels.node)
                  .select(both.a.alias("node"), "root"))
        jumped = (labels.alias("x").join(labels.alias("y"), F.col("x.root") == F.col("y.node"))
                  .select("x.node", F.col("y.root").alias("root")))
        new = write_once(spread.union(jumped).union(labels).groupBy("node")
                         .agg(F.min("root").alias("root")), "labels")
        changed = new.join(labels, ["node", "root"], "left_anti")
        if changed.isEmpty():
            return new
        labels = new
