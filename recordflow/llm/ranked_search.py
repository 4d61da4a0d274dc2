"""The best documents for each of many long queries, by the terms that they share.

One pass over the texts keeps what they share with the queries: term numbers and counts
per document. Its sums give the weights. A task then takes some thousand documents at a
time. For each query, bitmaps of its terms group them by the exact set of terms that
they hold. A set's highest possible score follows from the highest score of each term,
so sets are scored from the highest on, until none left can enter the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from recordflow.llm import tables
from recordflow.llm.words import LOWER, find_words, slices
from recordflow.session import new_run_dir

TOP = 10
# Bytes of query text searched for in one pass over the documents.
BLOCK_BYTES = 1 << 20
# Most documents that a task takes at once, and most cells of its table of terms and documents.
GROUP, CELLS = 4_096, 8 << 20

# Between terms: ASCII characters other than letters and digits.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
POSTINGS = "doc_id long, length long, terms array<int>, counts array<int>"
FOUND = "item int, doc_id long, score long"


def terms_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Terms of all texts, A-Z in lower case, and each text's bounds among them."""
    words = find_words(column, BETWEEN)
    if not len(words.starts):
        return pa.array([], pa.large_binary()), words.bounds
    # Every other piece of the text is a term, what lies between is dropped.
    ends = np.stack([words.starts, words.ends], 1).ravel().astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1,
                                   [None, pa.py_buffer(ends), pa.py_buffer(LOWER[words.data])])
    return pieces.take(pa.array(np.arange(0, len(ends) - 1, 2))), words.bounds


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32()))


def _postings(vocabulary: pa.Array):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, len(vocabulary))
        for batch in slices(batches):
            terms, bounds = terms_of(batch.column("text"))
            known = pc.fill_null(pc.index_in(terms, value_set=vocabulary), -1).to_numpy()
            doc = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            pairs, counts = np.unique(doc[known >= 0] * size + known[known >= 0], return_counts=True)
            starts = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), _lists(pairs % size, starts),
                 _lists(counts, starts)], ["doc_id", "length", "terms", "counts"])
    return run


def group_by_terms(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of a bitmap (terms, documents), and which of them each document has."""
    packed = np.packbits(present, axis=0)
    masks = np.zeros((present.shape[1], -(-len(packed) // 8) * 8), np.uint8)
    masks[:, :len(packed)] = packed.T
    masks = masks.view(np.uint64)
    group = np.unique(masks[:, 0], return_inverse=True)[1]
    for more in masks.T[1:]:
        number = np.unique(more, return_inverse=True)[1]
        group = np.unique(group * len(more) + number, return_inverse=True)[1]
    first = np.empty(group.max(initial=-1) + 1, np.int64)
    first[group] = np.arange(len(group))
    return present[:, first], group


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def best_documents(own: np.ndarray, postings: np.ndarray, highest: np.ndarray, ids: np.ndarray,
                   scores: np.ndarray, found: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Best (scores, ids) of one query after these documents, given those before them.

    ``own`` are the query's terms, ``postings`` (terms, documents) what each adds to a
    document's score, ``highest`` the largest of each term."""
    values = postings[own]
    sets, group = group_by_terms(values > 0)
    ceiling = highest[own] @ sets
    order = np.argsort(-ceiling, kind="stable")
    order = order[ceiling[order] > 0]
    members = np.argsort(group, kind="stable")
    ends = np.searchsorted(group[members], np.arange(len(ceiling) + 1))
    at, step = 0, 1
    while at < len(order) and (len(scores) < top or ceiling[order[at]] >= scores[-1]):
        docs = np.concatenate([members[ends[g]:ends[g + 1]] for g in order[at:at + step]])
        new = values[:, docs].sum(0)
        scores, found = _best(np.concatenate([scores, new]), np.concatenate([found, ids[docs]]), top)
        at, step = at + step, step * 2
    return scores, found


def _search(items: list[np.ndarray], weights: np.ndarray, documents: int, length: int, top: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        step = max(1, min(GROUP, CELLS // max(1, len(weights))))
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                ids = batch.column("doc_id").to_numpy()
                size = 10 + 90 * batch.column("length").to_numpy() * documents // max(1, length)
                term = batch.column("terms").flatten().to_numpy()
                count = batch.column("counts").flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
                here, row = np.unique(term, return_inverse=True)
                postings = np.zeros((len(here) + 1, len(ids)), np.int64)  # the last row: terms not here
                postings[row, doc] = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * size[doc]))
                highest = postings.max(1, initial=0)
                place = np.full(len(weights), len(here))
                place[here] = np.arange(len(here))
                for number, item in enumerate(items):
                    own = place[item]
                    own = own[own < len(here)]
                    if len(own):
                        best[number] = best_documents(own, postings, highest, ids, *best[number], top)
        item = np.repeat(np.arange(len(items)), [len(scores) for scores, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(np.concatenate([found for _, found in best])),
             pa.array(np.concatenate([scores for scores, _ in best]))], ["item", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, items: list, top: int) -> DataFrame:
    """Results of each task for some queries, as numbers of ``items``."""
    terms, bounds = terms_of(pa.array([row.text for row in items], pa.string()))
    encoded = terms.dictionary_encode()
    codes = encoded.indices.to_numpy()
    postings = tables.write_once(docs.mapInArrow(_postings(encoded.dictionary), POSTINGS), "postings")
    total = postings.agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("length")).first()
    documents, length = total.documents, total.length or 0
    holding = np.zeros(len(encoded.dictionary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]  # one row per term of the queries
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    each = [np.unique(codes[a:b]) for a, b in zip(bounds, bounds[1:])]
    return postings.where(F.col("doc_id").isNotNull()).mapInArrow(_search(each, weights, documents, length, top), FOUND)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``docs`` (doc_id, text) for
    each row of ``items`` (item_id, text), equal scores by id.

    A null or empty text holds no term: as an item it has no results. Items with one id
    are one item with the terms of all. A document without an id counts in the weights
    but is no result; a repeated row is a document of its own."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    items = (items.where(F.col("text").isNotNull()).groupBy("item_id")
             .agg(F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text")))
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes)
    path = new_run_dir(spark, "ranked")
    found = "item_id long, doc_id long, score long"
    spark.createDataFrame([], found).write.parquet(path)
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(part)], "item int, item_id long")
        if part:
            (_search_block(docs, part, top).join(F.broadcast(ids), "item").select("item_id", "doc_id", "score")
             .write.mode("append").parquet(path))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (spark.read.schema(found).parquet(path).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to each benchmark item (see :func:`rank_documents`)."""
    return rank_documents(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
