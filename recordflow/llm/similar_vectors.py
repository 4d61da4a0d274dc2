"""The vectors with the highest inner product for each of many query vectors, exactly.

Vectors are cut into segments. The means and deviations of two vectors' segments bound
their distance from below, and so their product from above:
``|q - v|^2 >= sum(width * ((mean_q - mean_v)^2 + (deviation_q - deviation_v)^2))``.
Wide segments cost least and are tried first, narrow ones next. Only vectors that may
still enter a query's results are compared in full.

Queries are taken in blocks of bounded size, each in one pass over all vectors. A task
keeps the best results of each query of the block, whatever the number of its vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from recordflow.llm import tables, vectors
from recordflow.session import new_run_dir

SCALE = 256
# A query vector for every so many ids, and its number of results.
QUERY_EVERY, TOP = 50, 5
# Components in a segment, coarse to fine; each width divides the one before.
WIDTHS = (16, 4)
# Queries in a pass (32 MB at 64 components), and those compared at once.
BLOCK, GROUP = 65_536, 256
# Vectors in a task: enough that its results are few beside its comparisons.
TASK_VECTORS = 2_000_000

NOTHING = -2**62


def segment_statistics(rows: np.ndarray, width: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that the squared distance
    of two results is at most that of their rows, and each keeps its row's length."""
    segments = rows.reshape(len(rows), -1, width)
    return np.concatenate([segments.mean(2), segments.std(2)], 1) * math.sqrt(width)


def may_exceed(queries: list[np.ndarray], rows: list[np.ndarray], least: np.ndarray) -> np.ndarray:
    """Numbers of the rows whose product with any query may reach that query's ``least``,
    from statistics of both at each resolution."""
    alive = np.arange(len(rows[0]))
    for query, row in zip(queries, rows):
        # With both lengths kept, the bound on the distance is this bound on the product.
        bound = query @ row[alive].T
        slack = 1 + 1e-12 * np.abs(bound).max(initial=0)
        alive = alive[(bound + slack >= least[:, None]).any(0)]
    return alive


def _merge(scores: np.ndarray, ids: np.ndarray, new: np.ndarray, new_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best scores and ids of each query after another table of scores."""
    top, last = scores.shape[1], scores[:, -1:]
    least = last
    if new.shape[1] > top:
        least = np.maximum(last, np.partition(new, -top, axis=1)[:, -top, None])
    query, at = np.nonzero((new >= least) & ((new > last) | (new_ids < ids[:, -1:])) & (new > NOTHING))
    query = np.concatenate([np.repeat(np.arange(len(scores)), top), query])
    every = np.concatenate([scores.ravel(), new[query[scores.size:], at]])
    every_id = np.concatenate([ids.ravel(), new_ids[at]])
    order = np.lexsort((every_id, -every, query))
    starts = np.searchsorted(query[order], np.arange(len(scores)))
    kept = order[starts[:, None] + np.arange(top)]
    return every[kept], every_id[kept]


def _search(query_ids: np.ndarray, queries: np.ndarray, top: int, widths: tuple[int, ...]):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = np.full((len(queries), top), NOTHING)
        ids = np.full((len(queries), top), np.iinfo(np.int64).max)
        coarse = [segment_statistics(queries, width) for width in widths]
        for batch in batches:
            own = batch.column("vec_id").to_numpy(zero_copy_only=False)
            rows = vectors.matrix(batch.column("vector"), queries.shape[1])
            fine = [segment_statistics(rows, width) for width in widths]
            for start in range(0, len(queries), GROUP):
                group = slice(start, start + GROUP)
                alive = may_exceed([c[group] for c in coarse], fine, scores[group, -1])
                if len(alive):
                    new = vectors.products(queries[group], rows[alive])
                    new[query_ids[group, None] == own[alive]] = NOTHING
                    scores[group], ids[group] = _merge(scores[group], ids[group], new, own[alive])
        query, rank = np.nonzero(scores > NOTHING)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[query]), pa.array(ids[query, rank]), pa.array(scores[query, rank])],
            ["query_id", "vec_id", "score"])
    return search


def top_products(rows: DataFrame, is_query: Column, top: int = TOP, scale: int = SCALE,
                 widths: tuple[int, ...] = WIDTHS, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``rows`` (vec_id, embedding) that
    ``is_query`` marks, the ``top`` rows of other ids with the highest product, equal ones by id.

    Rows without an id or a finite vector take no part. A missing component of a shorter
    vector counts as 0. A repeated row is a result of its own; of query rows with one id,
    the smallest vector is the query."""
    spark = rows.sparkSession
    whole = vectors.whole_vectors(rows.where(F.col("vec_id").isNotNull()), scale)
    stored = tables.write_once(whole, "vectors")
    count = stored.count()
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(count / TASK_VECTORS))
    queries = tables.write_once(stored.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    blocks = math.ceil(queries.count() / block)
    path = new_run_dir(spark, "products")
    found = "query_id long, vec_id long, score long"
    spark.createDataFrame([], found).write.parquet(path)
    for number in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        if not part.num_rows:
            continue
        column = part.column("vector").combine_chunks()
        longest = max(1, int(column.value_lengths().to_numpy(zero_copy_only=False).max()))
        query = vectors.matrix(column, math.ceil(longest / widths[0]) * widths[0])
        search = _search(part.column("vec_id").to_numpy(), query, top, widths)
        stored.repartition(tasks).mapInArrow(search, found).write.mode("append").parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(found).parquet(path).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar of all other embeddings for every fiftieth one
    (see :func:`top_products`)."""
    return top_products(tables.read(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
