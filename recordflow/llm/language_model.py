"""Log probability of documents under an interpolated word pair model.

The maximum-likelihood estimate of a word after the word before it is mixed with the
word's own frequency (deleted interpolation). How much the pair counts depends on how
frequent its first word is, and expectation-maximisation learns that from documents that
were left out of the estimates.

All words that training texts lack are one unknown word. The counts of all words and of
all neighbouring pairs stay distributed, and documents are joined to them. Only what is
more frequent than a fixed share of all words is broadcast instead, and no more than the
inverse of that share can be.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordflow.llm import tables
from recordflow.llm.words import distinct, find_words, hash_words, slices

ITERATIONS = 30
# Pairs and words that are at least one in so many of the training words are broadcast;
# documents are joined to the others.
PAIRS = 1_000_000
WORDS = 1_000_000
# Counts from here on are alike when rare words' estimates are weighed.
LARGE = 1_000
# Steps in which held-out pairs are put together, by the binary logarithm of their estimates' ratio.
STEPS = 8
# Stands for the end of a text among the hashes of words, and comes before its first word.
END = 1


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and each text's first token."""
    words = find_words(column)
    hashes = np.insert(hash_words(words).view(np.int64), words.bounds[1:], END)
    return hashes, words.bounds[:-1] + np.arange(len(column))


def find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key is in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def pairs_of(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each token and the one before it, and the one before it. The key's
    exclusive or with twice the first hash is the second."""
    before = np.roll(hashes, 1)
    before[starts] = END
    return before << 1 ^ hashes, before


class Unigram(NamedTuple):
    """Chance of an unknown word, and of a known one as parts of its count and of all alike."""

    unknown: float
    per_count: float
    even: float

    def chance(self, counts):
        return self.per_count * counts + self.even


def learn_unigram(fitted: np.ndarray, kinds: np.ndarray, held: np.ndarray, all_tokens: int) -> Unigram:
    """From held-out tokens and kinds of words by their count ``fitted`` in the other texts."""
    known, total = fitted > 0, max(held.sum(), 1)
    unknown = (held[~known].sum() + 0.5) / (total + 1)
    seen, types = (fitted * kinds)[known].sum(), max(kinds[known].sum(), 1)
    by_count, even = 0.9, 0.1
    for _ in range(ITERATIONS):
        part = by_count * fitted[known] / max(seen, 1)
        part = part / (part + even / types)
        by_count = ((part * held[known]).sum() + 0.5) / (held[known].sum() + 1)
        even = 1 - by_count
    return Unigram(unknown, (1 - unknown) * by_count / max(all_tokens, 1), (1 - unknown) * even)


def learn_weights(size: np.ndarray, ratio: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Weight of the pairs' estimate for each size of first word, that makes the ``held``
    pairs likeliest; ``ratio`` is their estimate by that of the word alone."""
    weights, by_size = np.full(64, 0.5), np.bincount(size, held, 64)
    for _ in range(ITERATIONS):
        part = weights[size] * ratio / (weights[size] * ratio + 1 - weights[size])
        weights = np.bincount(size, held * part, 64) / (by_size + 1)
    # A size without held-out pairs is taken for the next smaller one that has some.
    return weights[np.maximum.accumulate(np.where(by_size > 0, np.arange(64), 0))]


def sizes(counts: np.ndarray) -> np.ndarray:
    """Bucket of a word's frequency: its number of binary digits less one."""
    return np.log2(np.maximum(counts, 1)).astype(int)


def _size(count: Column) -> Column:
    return F.length(F.bin(count)) - 1


def _tally(held: np.ndarray, key: np.ndarray, **others: np.ndarray) -> pa.RecordBatch:
    first, codes = distinct(key)
    total, left_out = np.bincount(codes, minlength=len(first)), np.bincount(codes[held], minlength=len(first))
    names = {"key": key, **others}
    return pa.RecordBatch.from_arrays([*(pa.array(x[first]) for x in names.values()), pa.array(total - left_out),
                                       pa.array(left_out)], [*names, "fitted", "held"])


def _sums(rows: DataFrame, run, *keys: str) -> DataFrame:
    kinds = ", ".join(f"{x} long" for x in (*keys, "fitted", "held"))
    return (rows.mapInArrow(run, kinds).groupBy(*keys).agg(F.sum("fitted").alias("fitted"), F.sum("held").alias("held"))
            .withColumn("count", F.col("fitted") + F.col("held")))


def _columns(table: DataFrame, *names: str) -> list[np.ndarray]:
    found = table.select(*names).toArrow()
    return [found.column(name).to_numpy() for name in names]


def score(docs: DataFrame, training: Column, held: Column, id_column: str = "doc_id") -> DataFrame:
    """Log10 probability ``score`` of every whole ``text`` under a model of the rows that
    ``training`` marks, those that ``held`` marks being left out of its first estimates.

    Also a plain word model to compare with: ``n_tokens`` words and ends, ``n_known`` of
    them in the training texts, ``train_tokens`` there in all, and ``base_score``, the log10
    probability with one added to every word's count. Null and empty texts are an end
    alone. One row per row, by ``id_column``; other columns are not read."""
    spark = docs.sparkSession
    train = docs.where(training).select("text", F.coalesce(held, F.lit(False)).alias("held"))

    def read_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in slices(batches):
            hashes, starts = tokens(batch.column("text"))
            lengths = np.diff(np.append(starts, len(hashes)))
            yield hashes, starts, np.repeat(batch.column("held").to_numpy(zero_copy_only=False), lengths)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, _, left_out in read_tokens(batches):
            yield _tally(left_out, hashes)

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, starts, left_out in read_tokens(batches):
            keys, before = pairs_of(hashes, starts)
            yield _tally(left_out, keys, before=before)

    words = tables.write_once(_sums(train, count_words, "key"), "words")
    total, kinds = words.agg(*(F.coalesce(x, F.lit(0)) for x in (
        F.sum("count"), F.count("*")))).first()
    by_count = words.groupBy(F.least("fitted", F.lit(LARGE)).alias("n")).agg(
        F.count("*").alias("kinds"), F.sum("held").alias("held"))
    one_word = learn_unigram(*_columns(by_count, "n", "kinds", "held"), total)
    one_word = one_word._replace(even=one_word.even / max(kinds, 1))

    # A text's end comes before its first word, so a word's count is also that of its pairs.
    first_words = words.select(F.col("key").alias("before"), F.col("fitted").alias("before_fitted"),
                               F.col("count").alias("before_count"))
    second_words = words.select(F.col("key").alias("word"), F.col("count").alias("word_count"))
    pairs = tables.write_once(
        _sums(train, count_pairs, "key", "before").join(first_words, "before")
        .withColumn("word", F.col("key").bitwiseXOR(F.shiftleft("before", 1))).join(second_words, "word")
        .select("key", "fitted", "held", "count", "before_fitted", "before_count", "word_count"), "pairs")
    alone = one_word.chance(F.col("word_count"))
    step = F.round(F.log2(F.col("fitted") / F.col("before_fitted") / alone) * STEPS)
    held_out = (pairs.where("held > 0 AND before_fitted > 0")
                .groupBy(_size(F.col("before_fitted")).alias("size"), F.when(F.col("fitted") > 0, step).alias("step"))
                .agg(F.sum("held").alias("held"))
                .select("size", F.coalesce(F.pow(F.lit(2.0), F.col("step") / STEPS), F.lit(0.0)).alias("ratio"), "held"))
    weights = learn_weights(*_columns(held_out, "size", "ratio", "held"))

    # log(w * pair + (1 - w) * alone) = log(1 - w) + log(alone) + log(1 + w * pair / ((1 - w) * alone)):
    # the first two depend on one word each, the last is what a known pair adds.
    by_size = lambda values, count: F.element_at(F.array(*map(F.lit, values.tolist())), _size(count) + 1)
    pairs = pairs.select("key", "count", F.log10(1 + by_size(weights / (1 - weights), F.col("before_count")) * F.col("count")
                                                 / F.col("before_count") / alone).alias("log"))
    is_frequent = lambda share: F.col("count") >= total / share
    estimates = spark.sparkContext.broadcast((
        *_columns(words.where(is_frequent(WORDS)).orderBy("key"), "key", "count"),
        *_columns(pairs.where(is_frequent(PAIRS)).orderBy("key"), "key", "log")))
    docs = docs.select(F.col(id_column).alias("id"), "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts, frequent_pairs, pair_logs = estimates.value
        word_logs = np.log10(one_word.chance(counts) * (1 - weights[sizes(counts)]))
        look_up = lambda values, at: np.where(at >= 0, values[at] if len(values) else 0, 0.0)
        for batch in slices(batches):
            hashes, starts = tokens(batch.column("text"))
            keys, _ = pairs_of(hashes, starts)
            word, pair = find(frequent, hashes), find(frequent_pairs, keys)
            sums = lambda x, starts=starts: np.add.reduceat(x, starts) if len(starts) else x
            rare = np.stack([word < 0, pair < 0], axis=1)
            ends = np.append(0, np.cumsum(sums(rare.sum(axis=1))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(np.append(starts, len(hashes)))), pa.array(sums((word < 0).astype(np.int64))),
                 pa.array(sums(look_up(word_logs, word) + look_up(pair_logs, pair))),
                 pa.array(sums(np.log10(look_up(counts, word) + 1))),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.stack([hashes, keys], axis=1)[rare]))],
                ["id", "n_tokens", "n_rare", "logs", "base_logs", "rare"])

    scored = tables.write_once(
        docs.mapInArrow(run, f"id {dict(docs.dtypes)['id']}, n_tokens long, n_rare long, logs double, base_logs double, "
                             "rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    # Frequent words and pairs were counted above, so no key of this join is frequent.
    known = words.where(~is_frequent(WORDS)).select(
        "key", F.log10(one_word.chance(F.col("count")) * by_size(1 - weights, F.col("count"))).alias("log"),
        F.col("count").alias("word_count")).unionByName(
        pairs.where(~is_frequent(PAIRS)).select("key", "log"), allowMissingColumns=True)
    rare = (scored.select("row", F.explode("rare").alias("key")).join(known, "key").groupBy("row")
            .agg(F.sum(F.log10(F.col("word_count") + 1)).alias("rare_base"), F.count("word_count").alias("rare_known"),
                 F.sum("log").alias("rare_logs")))
    missing = F.col("n_rare") - F.coalesce("rare_known", F.lit(0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_tokens") - missing).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_logs") + F.coalesce("rare_base", F.lit(0.0))
         - F.col("n_tokens") * F.lit(float(np.log10(total + kinds + 1)))).alias("base_score"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + missing * F.lit(float(np.log10(one_word.unknown)))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents, learned from six sevenths of them by id."""
    docs = tables.read(spark, folder, "documents")
    held_out = tables.id_remainder("doc_id", 7) == 2
    found = score(docs, ~held_out, tables.id_remainder("doc_id", 70) >= 60)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
