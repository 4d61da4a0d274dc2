"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms and stems that mark toxic texts are learned from labelled documents. Their
trie is run against Levenshtein automata of every word: one deterministic machine,
built as words ask for its states, reads a word and drops it as soon as no term is
near enough. The words around each hit tell quotation from abuse.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm import tables
from recordflow.llm.words import distinct, find_words, hash_words, slices

# Labelled documents that are learned from, per label, and the longest that is taken.
SAMPLE = 1_500
SAMPLE_LETTERS = 20_000
MIN_STEM, MAX_STEM = 4, 12
# A term stands in at least this part of the toxic documents.
MIN_SHARE = 0.015
# Texts of one label are copies if so many of their words, chosen by checksum, agree.
COPY_WORDS = 8
WINDOW = 6
QUOTED = 0.2
THRESHOLD = 0.7
KNOWN_WORDS = 500_000

# Words that report what someone else said, in English, French, German and Spanish.
REPORTING = frozenset("said says wrote writes called quote quoted quotes dit écrit appelé citation "
                      "sagte schrieb nannte zitat dijo escribió llamó cita".split())
_OPEN, _CLOSE = regex.compile("[\"“„«‘]\\w"), regex.compile("\\w[.,!?]?[\"”“»’]")
_EDGE = regex.compile(r"^[\W_]+|[\W_]+$")


def bare(word: str) -> str:
    return _EDGE.sub("", word.lower())


def allowed_edits(length: int) -> int:
    """Edits that leave a word of this length recognisable."""
    return 0 if length < 5 else 1 if length < 8 else 2


class Matcher:
    """Fewest edits from a word to a term. A stem is a term that any ending may
    follow; it takes no edits."""

    def __init__(self, terms: Iterable[str], stems: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [-1]  # most edits that any term below a node takes
        self.term = [-1]
        self.stem = [False]
        for word, is_stem in [*((t, False) for t in terms), *((s, True) for s in stems)]:
            edits, node = 0 if is_stem else allowed_edits(len(word)), 0
            self.allowed[0] = max(self.allowed[0], edits)
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(-1)
                    self.term.append(-1)
                    self.stem.append(False)
                node = self.children[node][letter]
                self.allowed[node] = max(self.allowed[node], edits)
            if is_stem:
                self.stem[node] = True
            else:
                self.term[node] = edits
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.accepts: list[int] = []  # edits, or -1; -2: a stem was read, whatever follows
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The state for places (trie node, edits so far), letters missing in the word included."""
        todo, best = list(places), {}
        while todo:
            node, edits = todo.pop()
            if edits > self.allowed[node] or best.get(node, 99) <= edits:
                continue
            best[node] = edits
            todo += [(child, edits + 1) for child in self.children[node].values()]
        key = frozenset(best.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
            ends = [edits for node, edits in key if 0 <= edits <= self.term[node]]
            stem = any(self.stem[node] and edits == 0 for node, edits in key)
            self.accepts.append(-2 if stem else min(ends, default=-1))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.states[state]:
            places.add((node, edits + 1))
            for name, child in self.children[node].items():
                places.add((child, edits if name == letter else edits + 1))
        self.steps[state][letter] = found = self._state(places)
        return found

    def edits(self, word: str) -> int:
        """Edits from the nearest term, -1 if none is near."""
        state = self.start
        for letter in word:
            step = self.steps[state].get(letter)
            state = self._step(state, letter) if step is None else step
            if not self.states[state]:
                return -1
            if self.accepts[state] == -2:
                return 0
        return self.accepts[state]


class Model(NamedTuple):
    terms: list[str]
    stems: list[str]
    ordinary: frozenset[str]
    weights: tuple[float, float, float]


def learn_terms(texts: list[str], toxic: list[bool]) -> tuple[list[str], list[str], frozenset[str]]:
    """Words and stems that nearly only toxic texts have, and the words that clean
    texts share. A stem is kept where its endings vary, else the longer form is."""
    counts = Counter(), {True: Counter(), False: Counter()}, {True: Counter(), False: Counter()}
    seen = set()
    for text, label in zip(texts, toxic, strict=True):
        words = {bare(w) for w in text.split()} - {""}
        # Near copies mostly share the long words of the smallest checksums: one of them counts.
        long = [w for w in words if len(w) > 6]
        checksums = sorted(crc32(w.encode()) for w in (long if len(long) >= COPY_WORDS else words))
        copy = label, *checksums[:COPY_WORDS]
        if copy in seen:
            continue
        seen.add(copy)
        counts[0][label] += 1
        counts[1][label].update(words)
        counts[2][label].update({w[:k] for w in words for k in range(MIN_STEM, min(len(w), MAX_STEM) + 1)})
    documents, words, stems = counts
    least = max(3, MIN_SHARE * documents[True])

    def marks(found: dict[bool, Counter], name: str) -> bool:
        return (found[True][name] >= least and found[True][name] / max(documents[True], 1)
                >= 20 * (found[False][name] + 0.5) / max(documents[False], 1))

    terms = {w for w in words[True] if marks(words, w)}
    chosen = {s for s in stems[True] if marks(stems, s)}
    covered = lambda s: max((n for w, n in words[True].items() if w.startswith(s)), default=0)
    kept = [s for s in chosen if s[:-1] not in chosen and covered(s) < 0.5 * stems[True][s]]
    terms = [t for t in terms if not t.startswith(tuple(kept))]
    return sorted(terms), sorted(kept), frozenset(w for w, n in words[False].items() if n > 1)


def quoted(context: str, at: int, end: int) -> bool:
    """Whether a hit stands between quotation marks or near a reporting word."""
    if _OPEN.search(context[:at + 1]) and _CLOSE.search(context[end - 1:]):
        return True
    return any(bare(w) in REPORTING for w in context.split())


class Scorer:
    def __init__(self, model: Model):
        self.model, self.matcher, self.known = model, Matcher(model.terms, model.stems), {}

    def _edits(self, word: str) -> int:
        word = bare(word)
        edits = self.matcher.edits(word) if word else -1
        return -1 if edits > 0 and word in self.model.ordinary else edits

    def evidence(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Weighted hits and words of every text."""
        found = find_words(column)
        hashes = hash_words(found)
        first, codes = distinct(hashes)
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        edits = np.empty(len(first), np.int64)
        for i, key in enumerate(hashes[first].tolist()):
            value = self.known.get(key)
            if value is None:
                value = self.known[key] = self._edits(found.text(first[i]).decode())
            edits[i] = value
        total, hits = np.zeros(len(column)), np.flatnonzero(edits[codes] >= 0)
        owners = np.searchsorted(found.bounds, hits, "right") - 1
        for word, text in zip(hits.tolist(), owners.tolist(), strict=True):
            low = found.starts[max(word - WINDOW, found.bounds[text])]
            high = found.ends[min(word + WINDOW, found.bounds[text + 1] - 1)]
            before = len(found.data[low:found.starts[word]].tobytes().decode())
            context = found.data[low:high].tobytes().decode()
            end = before + len(found.text(word).decode())
            total[text] += 0.5 ** edits[codes[word]] * (QUOTED if quoted(context, before, end) else 1)
        return total, np.diff(found.bounds)

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(features(*self.evidence(column)) @ self.model.weights)))


def features(evidence: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A constant, the evidence and its share of the words, both on log scales."""
    return np.stack([np.ones(len(words)), np.log1p(evidence),
                     np.log1p(100 * evidence / np.maximum(words, 1))], axis=1)


def fit(texts: list[str], toxic: list[bool]) -> Model:
    """The weights of hits come from every other text, with a lexicon of the rest, so
    that terms found by chance get no credit; the lexicon then comes from all."""
    lexicon = learn_terms(texts[::2], toxic[::2])
    scorer = Scorer(Model(*lexicon, (0.0, 0.0, 0.0)))
    x = features(*scorer.evidence(pa.array(texts[1::2], pa.string())))
    y, weights = np.array(toxic[1::2], float), np.zeros(3)
    for _ in range(50):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * weights
        weights = weights - np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), slope)
    return Model(*learn_terms(texts, toxic), tuple(weights.tolist()))


def learn(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE) -> Model:
    """Learn from at most ``per_label`` labelled documents of each label, those first
    in the order of a hash, with texts of up to ``SAMPLE_LETTERS`` letters. Without
    labelled documents of both kinds nothing is toxic."""
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null").distinct()
    labelled = (docs.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_LETTERS))
                .join(labels, "doc_id"))
    # Each task hands on its first rows of a label only.
    first = lambda label: (labelled.where(F.col("toxic") == label).select("doc_id")
                           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label))
    rows = labelled.join(first(0).union(first(1)), "doc_id", "left_semi").orderBy("doc_id", "text", "toxic").limit(2 * per_label).collect()
    texts, toxic = [r.text for r in rows], [r.toxic == 1 for r in rows]
    if len(set(toxic)) < 2:
        return Model([], [], frozenset(), (-5.0, 0.0, 0.0))
    return fit(texts, toxic)


def score(docs: DataFrame, model: Model, id_column: str = "doc_id") -> DataFrame:
    """``score`` (0 to 1) of every whole ``text``, by ``id_column``; null and empty
    texts have no hits. One row per row; other columns are not read."""
    docs = docs.select(id_column, "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scorer.score(batch.column(1)))],
                                             [id_column, "score"])

    return docs.mapInArrow(run, f"`{id_column}` {docs.dtypes[0][1]}, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are scored below the threshold, with all their columns. Null and
    empty texts are kept; repeated rows are judged alike."""
    model = learn(docs, labels)
    schema = docs.schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in slices(batches):
            yield batch.filter(pa.array(scorer.score(batch.column("text")) < THRESHOLD))

    return docs.mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of them by id."""
    docs = tables.read(spark, folder, "documents")
    held_out = tables.id_remainder("doc_id", 3) == 1
    model = learn(docs.where(~held_out), tables.read(spark, folder, "labels"))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
