"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The distinct pieces of many texts lie as symbols in one flat array. A round finds
the rank of every neighbouring pair by binary search in the sorted pair keys,
merges each piece's pair of lowest rank, and closes the gaps; pieces without a
known pair are done. Very long pieces would need a round for each of their many
different merges, so theirs wait in a heap instead.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm import tables
from recordflow.llm.words import slices

VOCABULARY_FILE = "byte_bpe_50k.json"
# Distinct pieces whose ids a worker keeps; beyond them it starts afresh.
KNOWN_PIECES = 250_000
# Bytes from which on a piece is merged on its own.
LONG_PIECE = 2_000

# How the vocabulary's texts were cut into pieces before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable
    Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class _Numbers(dict):
    """Numbers new keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class ByteBpe:
    def __init__(self, definition: bytes):
        data = json.loads(definition)
        vocabulary, letters = data["model"]["vocab"], byte_letters()
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in data["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocabulary[letter]
        pieces = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        pieces |= {i: token.encode() for token, i in self.special.items()}
        size = max(pieces) + 1
        self.token_lengths = np.array([len(pieces.get(i, b"")) for i in range(size)])
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(size)), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.known = _Numbers()
        for token in self.special:
            self.known["\0special" + token]
        self.ids = np.array(list(self.special.values()), np.int64)
        self.lengths = np.ones(len(self.special), np.int64)

    @cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        """Rank and merged symbol of each pair."""
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged[self.ranks].tolist())))

    def merge_long(self, piece: bytes) -> list[int]:
        """Ids of one piece, in time that grows little faster than its length."""
        symbols = self.first[np.frombuffer(piece, np.uint8)].tolist()
        size, merges = len(symbols), self.merges
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(merges[pair][0], at, pair) for at in range(size - 1)
                   if (pair := symbols[at] << 32 | symbols[at + 1]) in merges]
        heapify(waiting)
        while waiting:
            _, at, pair = heappop(waiting)
            right = after[at]
            # An earlier merge may have changed or taken one of the two symbols.
            if symbols[at] < 0 or right == size or symbols[at] << 32 | symbols[right] != pair:
                continue
            symbols[at], symbols[right] = merges[pair][1], -1
            after[at] = after[right]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < size:
                    new = symbols[left] << 32 | symbols[after[left]]
                    if new in merges:
                        heappush(waiting, (merges[new][0], left, new))
        return [x for x in symbols if x >= 0]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every piece, one after the other, and the number of each piece's."""
        long = {i: self.merge_long(piece) for i, piece in enumerate(pieces) if len(piece) >= LONG_PIECE}
        if not long:
            return self.merge_rounds(pieces)
        ids, lengths = self.merge_rounds([b"" if i in long else piece for i, piece in enumerate(pieces)])
        parts = np.split(ids, np.cumsum(lengths)[:-1])
        for i, found in long.items():
            parts[i], lengths[i] = np.array(found, np.int64), len(found)
        return np.concatenate(parts), lengths

    def merge_rounds(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for all pieces at once, round by round."""
        sizes = np.array([len(x) for x in pieces], np.int64)
        symbols = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), sizes)
        done_symbols, done_pieces = [], []
        none = len(self.keys)
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), none - 1)
            rank = np.full(len(symbols), none)
            rank[:-1] = np.where((self.keys[at] == pair) & (piece[1:] == piece[:-1]), self.ranks[at], none)
            starts = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            lengths = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            over = lowest == none
            if over.any():
                done_symbols.append(symbols[over])
                done_pieces.append(piece[over])
                left = ~over
                symbols, piece, rank, lowest = symbols[left], piece[left], rank[left], lowest[left]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == lowest)
            # Of pairs that overlap, as in "aaa", every other one is merged from the left.
            run = np.concatenate([[True], np.diff(hits) > 1])
            hits = hits[(np.arange(len(hits)) - np.maximum.accumulate(np.where(run, np.arange(len(hits)), 0))) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, piece = symbols[keep], piece[keep]
        if not done_symbols:
            return symbols, np.zeros(len(pieces), np.int64)
        symbols, piece = np.concatenate(done_symbols), np.concatenate(done_pieces)
        return symbols[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(pieces))

    def pieces(self, text: str) -> list[str]:
        if not self.split_special.search(text):
            return PIECE.findall(text)
        found, at = [], 0
        for match in self.split_special.finditer(text):
            found += PIECE.findall(text[at:match.start()])
            found.append("\0special" + match[0])
            at = match.end()
        return found + PIECE.findall(text[at:])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of each text's."""
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        numbers, counts = [], []
        for text in texts:
            found = self.pieces(text or "")
            numbers.append(np.fromiter(map(self.known.__getitem__, found), np.int64, len(found)))
            counts.append(len(found))
        new = len(self.lengths)
        if len(self.known) > new:
            fresh = [x.encode() for x in list(self.known)[new:]]
            ids, lengths = self.merge(fresh)
            self.ids, self.lengths = np.append(self.ids, ids), np.append(self.lengths, lengths)
        flat = np.concatenate([np.zeros(0, np.int64), *numbers])
        lengths = self.lengths[flat]
        ids = self.ids[ranges((np.cumsum(self.lengths) - self.lengths)[flat], lengths)]
        sums = np.append(0, np.cumsum(lengths))
        return ids, np.diff(sums[np.append(0, np.cumsum(counts)).astype(np.int64)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Each text's string; bytes that are no UTF-8 become replacement characters."""
        lengths = self.token_lengths[ids]
        data = self.token_bytes[ranges(self.token_starts[ids], lengths)].tobytes()
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]


@lru_cache(maxsize=1)
def load(definition: bytes) -> ByteBpe:
    return ByteBpe(definition)


def _shared(spark: SparkSession, path: str | None):
    with open(path or vocabulary_path(), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, id_column: str = "doc_id", vocabulary: str | None = None,
           decoded: bool = False) -> DataFrame:
    """The id and the token ``ids`` of every whole ``text``; null and empty texts have
    none. Special tokens written in a text get their own id. Rows stay as many as
    they are, and other columns are not read. ``vocabulary`` is the path of a
    byte-level BPE definition that the driver can open; its size bounds the broadcast.
    With ``decoded`` there is also the ``text`` that the ids spell."""
    shared = _shared(docs.sparkSession, vocabulary)
    docs = docs.select(id_column, "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(shared.value)
        for batch in slices(batches):
            ids, counts = bpe.encode(batch.column(1).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()),
                                             pa.array(ids.astype(np.int32)))
            columns = {id_column: batch.column(0), "ids": lists}
            if decoded:
                columns["text"] = pa.array(bpe.decode(ids, counts), pa.string())
            yield pa.RecordBatch.from_pydict(columns)
        bpe.forget()  # an idle worker shall not hold on to a task's pieces

    return docs.mapInArrow(run, f"`{id_column}` {docs.dtypes[0][1]}, ids array<int>" + ", text string" * decoded)


def decode(encoded: DataFrame, id_column: str = "doc_id", vocabulary: str | None = None) -> DataFrame:
    """``encoded`` (id, ids) with the ``text`` that the ids spell, special tokens
    included; null ids spell an empty text."""
    shared = _shared(encoded.sparkSession, vocabulary)
    encoded = encoded.select(id_column, "ids")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts = part.column(1).value_lengths().fill_null(0).to_numpy()
                texts = bpe.decode(part.column(1).flatten().to_numpy(), counts)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [id_column, "ids", "text"])

    return encoded.mapInArrow(run, f"`{id_column}` {encoded.dtypes[0][1]}, ids array<int>, text string")


def digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of each document, and SHA-256 digests of its ids, written in
    decimal with commas, and of the text that they decode to."""
    return encode(docs, vocabulary=vocabulary, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return digests(tables.read(spark, folder, "documents"))
