"""Word jobs over the text topic: tokens, counts, rankings and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions import binary
from recordflow.operators import records
from recordflow.session import new_run_dir
from recordflow.sources import logs, versions

WORD_TABLE = "word_lines"


def word_tokens(lines: DataFrame) -> DataFrame:
    """Word occurrences of envelope records: partition, offset, position, word."""
    return records.tokenize(records.text_lines(lines)).select(
        "partition", "offset", F.col("position").cast("int").alias("position"), "word")


def count_words(tokens: DataFrame) -> DataFrame:
    """Occurrences per word; map-side partial counts keep hot words cheap."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def keyed_counts(counts: DataFrame) -> DataFrame:
    """Counts as keyed records: UTF-8 word key, 8-byte big-endian count."""
    return counts.select(binary.encode_utf8(F.col("word")).alias("key"),
                         binary.encode_int64(F.col("count")).alias("value"))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence of each distinct line, with its position."""
    return word_tokens(logs.distinct_records(logs.read_log_table(spark, folder, WORD_TABLE), "value"))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every lower-cased, blank-separated word over all lines."""
    return count_words(tokenize_lines(spark, folder))


def word_count(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Count words and publish them as keyed records (UTF-8 word, 8-byte
    big-endian count) to ``out_dir`` (a fresh folder below the shared folder
    when not given); returns the published counts, decoded."""
    lines = logs.read_log_table(spark, folder, WORD_TABLE)
    back = versions.publish(spark, lambda: keyed_counts(word_counts(spark, folder)), out_dir, "word-counts", [lines]).read()
    return back.select(F.decode("key", "UTF-8").alias("word"), binary.decode_int64(F.col("value")).alias("count"))


def top_words(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words; ties by word in code-point order.

    ``orderBy().limit()`` becomes a per-partition top-n merged once, so no
    task ever holds more than ``n`` rows per partition.
    """
    top = word_counts(spark, folder).orderBy(F.desc("count"), F.asc("word")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def approx_distinct_words(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct words per partition and for the whole topic
    (partition null).

    HLL sketches are exact while small (list and set modes) and have about
    0.8% standard error at ``lg_k`` = 14.  A rollup builds the per-partition
    and the total sketches in one pass.  Copies of a position cannot change a
    distinct count, so no de-duplication is needed.
    """
    tokens = word_tokens(logs.read_log_table(spark, folder, WORD_TABLE))
    return tokens.rollup("partition").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k))).cast("bigint").alias("words"))


def frequent_words_approx(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all occurrences, with counts.

    Counts come from the partial-aggregated word count, so they are exact and
    meet any error bound; the total is a scalar subquery, not a join.
    """
    counts = word_counts(spark, folder)
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= F.lit(support) * total)


def merge_word_counts(stored: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Add a batch's counts to a stored word-count table."""
    both = stored.select("word", "count").unionByName(batch_counts.select("word", "count"))
    return both.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def word_count_merge(spark: SparkSession, folder: str, table_dir: str | None = None,
                     cutoff: str = "2026-06-15T00:00:00Z") -> DataFrame:
    """Add the counts of lines at or after ``cutoff`` to the word-count table
    stored from the lines before it.

    The table is kept as versions in ``table_dir`` (a fresh folder below the
    shared folder when not given).  Each merge writes a new version and
    records how far it read, so each line is counted once and a later call adds
    the lines that have arrived since.
    """
    table = versions.VersionedTable(spark, table_dir or new_run_dir(spark, "word-count"))
    counts = lambda lines: count_words(word_tokens(logs.distinct_records(lines)))
    versions.keep_current(table, logs.read_log_table(spark, folder, WORD_TABLE), cutoff, counts,
                          lambda stored, lines: merge_word_counts(stored, counts(lines)))
    return table.read().select("word", "count")
