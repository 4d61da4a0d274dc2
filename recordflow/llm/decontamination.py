"""Documents that hold benchmark items, whole and nearly word for word.

An item of n letters may differ in ``ERROR_RATE`` of them, a short one in none. Cut into one piece
more than that many edits, at least one piece of every match is unchanged, so an
exact search for all pieces finds every place worth a look. Myers' bit-parallel
edit distance then decides there.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm import tables

ERROR_RATE = 0.05
# Shorter items are found only word for word.
MIN_WORDS = 8
# Shorter items reject no document: ordinary texts hold them by chance.
MIN_LEAK_WORDS = 5
# Letters that count as a word in scripts without spaces.
WORD_LETTERS = 2
# Letters of benchmark items that one pass over the documents searches for.
BLOCK_LETTERS = 8_000_000

# Letters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
_UNSPACED = ("\u0e01-\u0e3a\u0e40-\u0e4e\u0e80-\u0ecf\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3"
             "\u3005-\u3007\u3041-\u3096\u30a1-\u30fa\u30fc-\u30fe\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
             "\U00020000-\U0003ffff")
_WORD = re.compile(r"\w+")
_LETTER = re.compile(f"[{_UNSPACED}]")
_RUN = re.compile(f"[{_UNSPACED}]+|[^\\W{_UNSPACED}]+")
_INNER_SPACE = re.compile(f"(?<=[{_UNSPACED}]) (?=[{_UNSPACED}])")


def plain(text: str | None) -> str:
    """Lower-case words with one space around each, but none between letters of scripts
    that have no spaces."""
    text = (text or "").lower()
    if text.isascii() or not _LETTER.search(text):
        return f" {' '.join(_WORD.findall(text))} "
    return _INNER_SPACE.sub("", f" {' '.join(_RUN.findall(text))} ")


def plain_item(text: str | None) -> str:
    """``plain`` text to search for: a script without spaces may go on at either end."""
    text = plain(text)
    return text[bool(_LETTER.match(text, 1)):len(text) - bool(_LETTER.match(text[-2:]))]


def count_words(text: str) -> float:
    """Words of a plain text, those of scripts without spaces by their letters."""
    letters = len(_LETTER.findall(text))
    return letters / WORD_LETTERS + len(_WORD.findall(_LETTER.sub(" ", text) if letters else text))


def best_distance(pattern: str, text: str, masks: dict[str, int]) -> int:
    """Fewest edits that turn ``pattern`` into some part of ``text``. ``masks``
    has a bit for each position of each letter in the pattern."""
    full = (1 << len(pattern)) - 1
    top = 1 << (len(pattern) - 1)
    up, down, score, best = full, 0, len(pattern), len(pattern)
    for letter in text:
        same = masks.get(letter, 0)
        vertical = same | down
        diagonal = (((same & up) + up) ^ up) | same
        right = down | (full & ~(diagonal | up))
        left = up & diagonal
        if right & top:
            score += 1
        elif left & top:
            score -= 1
            best = min(best, score)
        right, left = (right << 1) & full, (left << 1) & full
        up = left | (full & ~(vertical | right))
        down = right & vertical
    return best


class Searcher:
    """Finds items of one block in texts."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float = ERROR_RATE):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            budget = int(len(text) * error_rate) if count_words(text) >= MIN_WORDS else 0
            masks: dict[str, int] = {}
            for i, letter in enumerate(text):
                masks[letter] = masks.get(letter, 0) | 1 << i
            for k in range(budget + 1):
                at, to = len(text) * k // (budget + 1), len(text) * (k + 1) // (budget + 1)
                pieces.setdefault(text[at:to], []).append((len(self.items), at))
            self.items.append((item_id, text, budget, masks))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Number of each item in ``text`` with the fewest edits it takes."""
        found: dict[int, int] = {}
        done: dict[int, int] = {}
        for end, (length, places) in self.automaton.iter(text):
            for number, at in places:
                if found.get(number) == 0:
                    continue
                _, item, budget, masks = self.items[number]
                start = end + 1 - length - at
                if text.startswith(item, max(start, 0)):
                    found[number] = 0
                    continue
                # Pieces of one match imply almost the same start: one window serves them.
                if number in done and abs(start - done[number]) <= budget:
                    continue
                done[number] = start
                window = text[max(start - 2 * budget, 0):start + len(item) + 3 * budget]
                distance = best_distance(item, window, masks)
                if distance <= min(budget, found.get(number, budget)):
                    found[number] = distance
        return found


def _blocks(items: DataFrame, letters: int, min_words: int) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        text = plain_item(text)
        if not text.strip() or count_words(text) < min_words:
            continue
        if block and size + len(text) > letters:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                         item_column: str = "item_id", min_words: int = 0) -> DataFrame:
    """One row per document and benchmark item that its ``text`` holds: both ids and
    ``edits``, the letters that differ. Case, punctuation and spacing don't count.

    Items pass through the driver in blocks of bounded size, each searched for in
    all documents. Items under eight words are found only without edits, those under
    ``min_words`` not at all (letters of scripts without spaces count half). Empty items
    and nulls match nothing, as do null and empty texts. Repeated rows give repeated
    results."""
    docs = docs.select(F.col(id_column).alias("id"), "text")
    item_type = dict(items.dtypes)[item_column]
    schema = f"id {dict(docs.dtypes)['id']}, item {item_type}, edits int"
    result = docs.sparkSession.createDataFrame([], schema)
    arrow_item = items.select(item_column).limit(0).toArrow().schema.field(0).type

    for block in _blocks(items.select(item_column, "text"), BLOCK_LETTERS, min_words):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(shared.value)
            for batch in batches:
                rows, found_items, edits = [], [], []
                for row, text in enumerate(batch.column("text")):
                    for number, distance in searcher.find(plain(text.as_py())).items():
                        rows.append(row)
                        found_items.append(searcher.items[number][0])
                        edits.append(distance)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows, pa.int64())),
                     pa.array(found_items, arrow_item), pa.array(edits, pa.int32())],
                    ["id", "item", "edits"])

        result = result.union(docs.mapInArrow(search, schema))
    return result.toDF(id_column, item_column, "edits")


def drop_contaminated(docs: DataFrame, items: DataFrame, min_words: int = MIN_LEAK_WORDS) -> DataFrame:
    """The documents that hold no benchmark item of ``min_words`` words or more. Rows
    without an id are judged by their text alone, repeated rows alike, and null texts hold
    nothing. The column name ``_row_key`` is taken."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.md5("text"))
    keyed = docs.withColumn("_row_key", key)
    found = find_benchmark_items(keyed, items, "_row_key", min_words=min_words).select("_row_key").distinct()
    return keyed.join(found, "_row_key", "left_anti").select(docs.columns)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_items(tables.read(spark, folder, "documents"),
                                tables.read(spark, folder, "benchmark"))
