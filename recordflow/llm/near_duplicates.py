"""Near-duplicate documents by ProbMinHash over weighted five-word shingles.

Each shingle of a text, weighted by how often the text has it, is a Poisson
process whose arrivals fall into random registers; a register keeps its earliest
arrival. Two texts agree in a register with the probability Jaccard similarity of
their weights. A process stops as soon as its next arrival is later than every
register, so most shingles are drawn once. Bands of registers put texts into buckets,
and the texts themselves decide.

Most copies are found by comparing each text with two of its bucket. Texts of a bucket
that this leaves in different classes are then all compared, block by block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm import tables
from recordflow.llm.words import find_words, hash_words, mix, shingles, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
# Shingles of the texts that are compared with each other at once.
BLOCK_SHINGLES = 1 << 17


def weighted(column: pa.Array, width: int = SHINGLE_WORDS):
    """Distinct shingles of every text: text number, hash and weight, in order."""
    words = find_words(column)
    grams, bounds = shingles(hash_words(words), words.bounds, width)
    text = np.repeat(np.arange(len(column)), np.diff(bounds))
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], grams[at], np.diff(np.append(at, len(grams)))


def signatures(text: np.ndarray, grams: np.ndarray, weights: np.ndarray, texts: int,
               registers: int) -> np.ndarray:
    """The shingle that arrives first in each register, for every text."""
    earliest = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    time = np.zeros(len(grams))
    state = grams.copy()
    while len(state):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        draw = ((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
        time = time - np.log(draw) / weights
        place = text * registers + (mix(state ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        won = earliest[place] == time
        winner[place[won]] = grams[won]
        limit = earliest.reshape(texts, registers).max(axis=1)
        alive = time < limit[text]
        text, grams, weights, time, state = (x[alive] for x in (text, grams, weights, time, state))
    return winner.reshape(texts, registers)


def band_hashes(winner: np.ndarray, bands: int) -> np.ndarray:
    parts = winner.reshape(len(winner), bands, -1)
    found = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return found


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        text, grams, weights = weighted(batch.column("text"))
        bands = band_hashes(signatures(text, grams, weights, batch.num_rows, BANDS * ROWS), BANDS)
        has_words = np.bincount(text, minlength=batch.num_rows) > 0
        sizes = np.where(has_words, BANDS, 0)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                         pa.array(bands[has_words].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("digest"), lists],
                                         ["id", "digest", "bands"])


def _similarity(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The Jaccard similarity of both texts' shingle counts."""
    for batch in slices(slices(batches, "text"), "other"):
        n = batch.num_rows
        both = [weighted(batch.column(name)) for name in ("text", "other")]
        text, grams, weights = (np.concatenate(x) for x in zip(*both, strict=True))
        order = np.lexsort((grams, text))
        text, grams, weights = text[order], grams[order], weights[order]
        same = np.flatnonzero((text[1:] == text[:-1]) & (grams[1:] == grams[:-1]))
        shared = np.bincount(text[same], np.minimum(weights[same], weights[same + 1]), n)
        total = np.bincount(text, weights, n) - shared
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(shared / np.maximum(total, 1))],
            ["a", "b", "similarity"])


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of every shingle, its repetitions being shingles of their own."""
    for batch in slices(batches):
        text, grams, weights = weighted(batch.column("text"))
        nth = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
        found = mix(np.repeat(grams, weights) + mix(nth.astype(np.uint64)))
        ends = np.cumsum(np.bincount(text, weights, batch.num_rows)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), pa.array(found.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("digest"), lists], ["digest", "shingles"])


def _joining_links(similarity: float):
    """Finds similar pairs of a block until they connect all classes that any would. Texts
    marked ``outside`` are compared with all that aren't; classes already joined are skipped."""
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        lists = block.column("shingles").chunk(0)
        starts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        codes, kinds = pd.factorize(lists.flatten().to_numpy())
        sizes = np.diff(np.append(starts, len(codes)))
        joined = block.column("class").chunk(0).dictionary_encode().indices.to_numpy().copy()
        outside = block.column("outside").to_numpy()
        left, right = [], []
        for k in np.flatnonzero(outside):
            if not (~outside & (joined != joined[k])).any():
                continue
            own = np.zeros(len(kinds), np.int32)
            own[codes[starts[k]:starts[k] + sizes[k]]] = 1
            shared = np.add.reduceat(own[codes], starts)
            alike = ~outside & (shared / np.maximum(sizes + sizes[k] - shared, 1) >= similarity)
            while len(other := np.flatnonzero(alike & (joined != joined[k]))):
                left.append(k)
                right.append(other[0])
                joined[joined == joined[other[0]]] = joined[k]
        digests = block.column("digest")
        return pa.table({"a": digests.take(pa.array(left, pa.int64())),
                         "b": digests.take(pa.array(right, pa.int64()))})

    return run


def _links_between_classes(buckets: DataFrame, roots: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """Similar pairs (a, b) that connect all classes with similar texts in a shared bucket.

    Of two texts in different classes one is outside the bucket's largest class. Those outside
    and all texts of the bucket are cut into blocks, and each block of the ones meets each of
    the others. Buckets of one class are left out."""
    members = (buckets.join(roots, buckets.digest == roots.node, "left")
               .select("band", "hash", "digest", F.coalesce("root", "digest").alias("class")))
    several = (members.groupBy("band", "hash").agg(F.min("class").alias("low"), F.max("class").alias("high"))
               .where("low != high"))
    members = tables.write_once(members.join(several, ["band", "hash"], "left_semi"), "mixed-buckets")
    sets = tables.write_once(bodies.join(members.select("digest").distinct(), "digest", "left_semi")
                             .select("digest", "text").mapInArrow(_shingle_sets, "digest binary, shingles array<long>"),
                             "shingle-sets")
    members = members.join(sets.select("digest", F.size("shingles").cast("long").alias("size")), "digest")
    mixed = (members.groupBy("band", "hash", "class").agg(F.count("*").alias("texts"), F.sum("size").alias("size"))
             .groupBy("band", "hash").agg(F.max(F.struct("texts", "class", "size")).alias("most"),
                                          F.sum("size").alias("all"))
             .select("band", "hash", F.col("most.class").alias("largest"),
                     F.ceil((F.col("all") - F.col("most.size")) / BLOCK_SHINGLES).alias("rows"),
                     F.ceil(F.col("all") / BLOCK_SHINGLES).alias("columns")))
    row, column = (F.pmod(F.xxhash64("digest", F.lit(n)), n) for n in ("rows", "columns"))
    inside = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1),
                         lambda i: F.struct(i.alias("row"), column.alias("column"), F.lit(False).alias("outside")))
    outside = F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1),
                          lambda i: F.struct(row.alias("row"), i.alias("column"), F.lit(True).alias("outside")))
    placed = members.join(mixed, ["band", "hash"]).select(
        "band", "hash", "digest", "class",
        F.inline(F.when(F.col("class") == F.col("largest"), inside).otherwise(F.concat(inside, outside))))
    found = (placed.join(sets, "digest").groupBy("band", "hash", "row", "column")
             .applyInArrow(_joining_links(similarity), "a binary, b binary")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return tables.write_once(found, "joining-links")


def _similar(pairs: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts are similar."""
    checked = (pairs.join(bodies.withColumnRenamed("digest", "a"), "a")
               .join(bodies.select(F.col("digest").alias("b"), F.col("text").alias("other")), "b")
               .select("a", "b", "text", "other")
               .mapInArrow(_similarity, "a binary, b binary, similarity double"))
    return tables.write_once(checked.where(F.col("similarity") >= similarity), "similar")


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its id, ``class_id`` (the smallest id of its class) and
    ``similar_texts``, the number of other texts that it was linked to.

    Equal texts are one text from the start. In every band each text is compared
    with the most central and the first text of its bucket; classes are what the confirmed
    links connect. Texts that share a bucket but no class by then are compared with each
    other until one link joins each two classes that have any. That work grows with the square
    of a bucket whose texts are mostly not similar. Texts without words are equal only to the
    same text. A null text is a class of its own, and a null id stays null. Other columns
    are not read."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.unhex(F.md5(F.col(text_column).cast("binary"))).alias("digest"))
    signed = tables.write_once(
        rows.mapInArrow(_signed, f"id {dict(rows.dtypes)['id']}, digest binary, bands array<long>"), "signed")
    texts = tables.write_once(
        signed.where("digest is not null").groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.any_value("bands").alias("bands")), "distinct-texts")
    members = texts.select(F.posexplode("bands").alias("band", "hash"), "digest")
    full = members.groupBy("band", "hash").agg(F.count("*").alias("texts")).where("texts > 1")
    buckets = tables.write_once(members.join(full, ["band", "hash"]), "buckets")
    # The text that shares most buckets with most others is nearest to the original of its copies.
    central = buckets.groupBy("digest").agg(F.sum("texts").alias("shared"))
    near = buckets.join(central, "digest").select("band", "hash", "digest", F.struct("shared", "digest").alias("rank"))
    ends = near.groupBy("band", "hash").agg(F.max("rank").alias("high"), F.min("digest").alias("low"))
    pairs = (near.join(ends, ["band", "hash"])
             .select(F.explode(F.array("low", "high.digest")).alias("b"), F.col("digest").alias("a"))
             .where("a != b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    pairs = tables.write_once(pairs, "pairs")
    wanted = pairs.select("a").union(pairs.select("b")).distinct()
    # One row of each wanted text: the one with the text's smallest id.
    firsts = texts.join(wanted, texts.digest == wanted.a, "left_semi").select("digest", "first_id")
    bodies = tables.write_once(
        rows.join(firsts, "digest").where(F.col("id").eqNullSafe(F.col("first_id")))
        .select("digest", "text").dropDuplicates(["digest"]), "bodies")
    links = _similar(pairs, bodies, similarity)
    links = links.select("a", "b").union(_links_between_classes(buckets, tables.components(links), bodies, similarity))
    roots = tables.components(links)
    degrees = (links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node")
               .agg(F.count("*").alias("similar_texts")))
    grouped = (texts.select("digest", "first_id").join(roots, texts.digest == roots.node, "left")
               .select("digest", "first_id", F.coalesce("root", "digest").alias("root")))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = (grouped.join(names, "root").join(degrees, F.col("digest") == F.col("node"), "left")
               .select("digest", "class_id", F.coalesce("similar_texts", F.lit(0)).alias("similar_texts")))
    return (signed.select("id", "digest").join(classes, "digest", "left")
            .select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("similar_texts", F.lit(0)).alias("similar_texts")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near copies: of each class the one with the smallest id
    stays, once. Rows without an id stay too, as no class can name them."""
    classes = near_duplicate_classes(docs, id_column, text_column)
    kept = classes.where(F.col(id_column) == F.col("class_id")).select(id_column).distinct()
    named = docs.join(kept, id_column, "left_semi").dropDuplicates([id_column])
    return named.select(docs.columns).unionByName(docs.where(F.col(id_column).isNull()))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_duplicate_classes(tables.read(spark, folder, "documents"))
