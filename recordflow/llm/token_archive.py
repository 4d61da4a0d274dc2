"""Token ids of a corpus as grammar-compressed shards with random access.

Format: a folder of Parquet files, one row per block of neighbouring documents in
ascending order of id. A block holds

- ``shard``, ``block``: its place in the corpus order,
- ``doc_ids``, ``counts``: its documents and their numbers of ids, end id included,
- ``rules``: left and right symbol of each rule, one after the other; rule k is
  symbol ``FIRST_RULE + k``, smaller symbols are token ids,
- ``lengths``: how many ids each rule stands for,
- ``body``: the symbols that spell all documents.

The rules come from Re-Pair: pairs that are frequent in the block become symbols,
again and again, until that shortens the block no more. With the expansion lengths a reader finds
the symbols of one document and expands only those.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from recordflow.llm import tables
from recordflow.llm.bpe import ranges, vocabulary_path
from recordflow.llm.words import GAP, find_stretches, follows_word, slices
from recordflow.session import new_run_dir

END_ID = 0
FIRST_RULE = 1 << 24
MIN_USES = 16
# Pairs down to this part of the most frequent pair's count are replaced in one round.
SPREAD = 64

# Distinct stretches whose ids a worker keeps; beyond them it goes on with the most used quarter.
KNOWN_STRETCHES = 600_000


class Encoder:
    """The tokenizers library, asked once for each distinct stretch of text: no token
    spans the start of the white space after a word."""

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.token_bytes[number] = len(token)  # a letter of the vocabulary is a byte
        # Numbers of the stretches, in their order; their ids one after the other; how many
        # ids each has; and in how many columns it was met.
        self.known, self.ids, self.lengths, self.met = {}, *(np.zeros(0, np.int64) for _ in range(3))

    def _forget(self) -> None:
        """Keep the stretches met most often."""
        kept = np.sort(np.argsort(-self.met, kind="stable")[:KNOWN_STRETCHES // 4])
        stretches = list(self.known)
        self.known = {stretches[i]: number for number, i in enumerate(kept.tolist())}
        self.ids = self.ids[ranges((np.cumsum(self.lengths) - self.lengths)[kept], self.lengths[kept])]
        self.lengths, self.met = self.lengths[kept], self.met[kept] // 2

    def _learn(self, stretches: list[bytes]) -> None:
        """Ask for the ids of new stretches.  Those that start with white space and end
        without are one text to the library; the bytes of its tokens tell where each ends.
        Those that start with a visible ASCII letter get a line break before them, which is a
        token of its own there and is left out."""
        data, sizes = np.frombuffer(b"".join(stretches), np.uint8), np.fromiter(map(len, stretches), np.int64)
        ends = np.cumsum(sizes)
        first, complete = data[ends - sizes], follows_word(data, ends)
        visible = (first > 32) & (first < 127)
        joined = (GAP[first] | visible) & complete
        added = visible[joined]
        one = [stretches[i] for i in np.flatnonzero(joined)]
        text = b"".join(chain.from_iterable(zip(map((b"", b"\n").__getitem__, added.tolist()), one, strict=True))).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        last = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(sizes[joined] + added)) + 1
        lengths = np.diff(last, prepend=0)
        ids = np.delete(ids, (last - lengths)[added])
        alone = [stretches[i] for i in np.flatnonzero(~joined)]
        rest = [x.ids for x in self.tokenizer.encode_batch_fast([x.decode() for x in alone], add_special_tokens=False)]
        self.known.update(zip(chain(one, alone), count(len(self.lengths)), strict=False))
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(rest), np.int64)])
        self.lengths = np.concatenate([self.lengths, lengths - added, np.fromiter(map(len, rest), np.int64)])
        self.met = np.append(self.met, np.zeros(len(stretches), np.int64))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with an end id after each, and the number of each text's."""
        if len(self.known) > KNOWN_STRETCHES:
            self._forget()
        found = find_stretches(column)
        # Stretches follow each other without a gap, so their bounds make an Arrow column.
        bounds = np.append(found.starts, len(found.data)).astype(np.int64)
        stretches = pa.Array.from_buffers(pa.large_binary(), len(found.starts),
                                          [None, pa.py_buffer(bounds), pa.py_buffer(found.data)]).dictionary_encode()
        keys = stretches.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.known.get, keys, repeat(-1)), np.int64, len(keys))
        fresh = np.flatnonzero(numbers < 0)
        if len(fresh):
            self._learn([keys[i] for i in fresh])
            numbers[fresh] = np.fromiter((self.known[keys[i]] for i in fresh), np.int64, len(fresh))
        self.met[numbers] += 1
        numbers = numbers[stretches.indices.to_numpy()]
        numbers = np.insert(numbers, found.bounds[1:], len(self.lengths))
        lengths, ids = np.append(self.lengths, 1), np.append(self.ids, END_ID)
        sizes = lengths[numbers]
        ends = np.cumsum(sizes)[numbers == len(self.lengths)]
        return ids[ranges((np.cumsum(lengths) - lengths)[numbers], sizes)], np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def load(definition: bytes) -> Encoder:
    return Encoder(definition)


_MARK_BITS = 20


def _mark(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _MARK_BITS)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``rules`` (left and right symbols), their expansion lengths and the body, in which
    no pair occurs ``MIN_USES`` times any more.

    A round replaces all pairs nearly as frequent as the most frequent one, which also
    breaks up those that overlap them. After a round down to ``MIN_USES``, only pairs
    with one of its new symbols can be frequent: the next one looks at no others."""
    body, rules = ids.astype(np.int64), np.zeros((0, 2), np.int64)
    lengths, newest = np.zeros(0, np.int64), 0
    while True:
        new = body >= newest
        places = np.flatnonzero(new[:-1] | new[1:])
        pairs = body[places] << 32 | body[places + 1]
        ordered = np.sort(pairs)
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else places
        counts = np.diff(np.append(first, len(ordered)))
        least = max(MIN_USES, counts.max(initial=0) // SPREAD)
        chosen = ordered[first[counts >= least]]
        if not len(chosen):
            return rules, lengths, body
        if least == MIN_USES:
            newest = FIRST_RULE + len(rules)
        # Most pairs aren't chosen, which a table of some hash bits tells without a search.
        marked = np.zeros(1 << _MARK_BITS, bool)
        marked[_mark(chosen)] = True
        hits = np.flatnonzero(marked[_mark(pairs)])
        at = np.minimum(np.searchsorted(chosen, pairs[hits]), len(chosen) - 1)
        same = chosen[at] == pairs[hits]
        hits, at = places[hits[same]], at[same]
        # Of pairs that overlap, every other one is replaced from the left.
        index = np.arange(len(hits))
        begins = np.concatenate([[True], np.diff(hits) > 1])
        taken = (index - np.maximum.accumulate(np.where(begins, index, 0))) % 2 == 0
        hits = hits[taken]
        body[hits] = FIRST_RULE + len(rules) + at[taken]
        keep = np.ones(len(body), bool)
        keep[hits + 1] = False
        body = body[keep]
        new = np.stack([chosen >> 32, chosen & 0xFFFFFFFF], axis=1)
        lengths = np.append(lengths, symbol_lengths(new, lengths).sum(axis=1))
        rules = np.concatenate([rules, new])


def symbol_lengths(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    return np.where(symbols < FIRST_RULE, 1, np.append(lengths, 0)[np.maximum(symbols - FIRST_RULE, -1)])


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
    """The ids that symbols spell. With the rules' expansion lengths every rule is
    expanded once, which pays where most are used."""
    if lengths is not None:
        ids = np.append(np.arange(symbols[symbols < FIRST_RULE].max(initial=0) + 1),
                        expand(FIRST_RULE + np.arange(len(rules)), rules))
        first = len(ids) - lengths.sum()
        starts = first + np.cumsum(lengths) - lengths
        nested = symbols >= FIRST_RULE
        at = symbols.copy()
        at[nested] = starts[symbols[nested] - FIRST_RULE]
        return ids[ranges(at, symbol_lengths(symbols, lengths))]
    while (nested := symbols >= FIRST_RULE).any():
        at = ranges(np.zeros(len(symbols), np.int64), np.where(nested, 2, 1))
        symbols = np.repeat(symbols, np.where(nested, 2, 1))
        inner = symbols >= FIRST_RULE
        symbols[inner] = rules[symbols[inner] - FIRST_RULE, at[inner]]
    return symbols


def read_range(body: np.ndarray, rules: np.ndarray, lengths: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, expanding only the symbols that hold them."""
    ends = np.cumsum(symbol_lengths(body, lengths))
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = start - (ends[low - 1] if low else 0)
    return expand(body[low:high], rules)[skipped:skipped + stop - start]


def write_archive(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Write the ids of every whole ``text`` in ascending ``doc_id`` order, each
    followed by the end id. Null and empty texts have only the end id; rows without
    a doc_id come first; rows with equal ids are ordered by text."""
    with open(vocabulary or vocabulary_path(), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = load(shared.value), TaskContext.get().partitionId()
        for block, batch in enumerate(slices(batches)):
            ids, counts = encoder.encode(batch.column(1))
            rules, lengths, body = compress(ids)
            lists = [batch.column(0), pa.array(counts), pa.array(rules.ravel().astype(np.int32)),
                     pa.array(lengths), pa.array(body.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([block], pa.int32()),
                 *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)],
                ["shard", "block", "doc_ids", "counts", "rules", "lengths", "body"])

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, "shard int, block int, doc_ids array<long>, counts array<long>, "
                      "rules array<int>, lengths array<long>, body array<int>")
     .write.parquet(path))


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            lists = {name: batch.column(name)[row].values
                     for name in ("doc_ids", "counts", "rules", "lengths", "body")}
            counts, rules, lengths, body = (lists[x].to_numpy().astype(np.int64)
                                            for x in ("counts", "rules", "lengths", "body"))
            ids = expand(body, rules.reshape(-1, 2), lengths).astype("<u4").tobytes()
            ends = np.cumsum(counts)
            sums = [crc32(ids[4 * a:4 * b]) for a, b in zip(ends - counts, ends, strict=True)]
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard").take(pa.array([row] * n, pa.int64())),
                 batch.column("block").take(pa.array([row] * n, pa.int64())),
                 lists["doc_ids"], pa.array(ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                ["shard", "block", "doc_id", "within", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """From an archive, per document: how many ids come before it, its number of ids
    and their CRC-32 as little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(path)
    sizes = blocks.select("shard", "block", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    # One row per shard is what a single task sorts; blocks are summed within their shard.
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("total"))
    order = Window.orderBy("shard")
    shards = shards.select("shard", (F.sum("total").over(order) - F.col("total")).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block")
    starts = (sizes.join(shards, "shard")
              .select("shard", "block", (F.col("shard_start") + F.sum("n").over(within) - F.col("n")).alias("block_start")))
    found = blocks.mapInArrow(_documents, "shard int, block int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return (found.join(starts, ["shard", "block"])
            .select("doc_id", (F.col("block_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def archived_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document in an archive written of them all."""
    path = new_run_dir(spark, "token-archive")
    write_archive(tables.read(spark, folder, "documents"), path)
    return read_documents(spark, path)
