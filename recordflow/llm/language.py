"""Language of documents by a bidirectional gated recurrent network over bytes.

The network reads the bytes of each word from both ends and gives every position a
probability of each language; a document pools those of all its positions. It is
trained here, by backpropagation through time. Equal words get equal labels, so each
distinct word of a batch is read once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from recordflow.llm import tables
from recordflow.llm.words import LOWER, distinct, find_words, hash_words, slices

UNKNOWN = "und"
# Labelled documents that are learned from, per language, and the longest that is taken.
SAMPLE = 300
SAMPLE_LETTERS = 20_000
HIDDEN = 16
STEPS, BATCH, RATE = 500, 512, 0.01
# Longer words are read in parts of this many bytes.
PART_BYTES = 20
KNOWN_WORDS = 500_000

# Bytes outside words: all of ASCII but letters.
_BETWEEN = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LETTER = regex.compile(r"\p{L}")


class Reader(NamedTuple):
    """Weights of one direction: a row per byte, and the recurrent ones; the columns
    are those of the update gate, the reset gate and the candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray

    def read(self, data: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each byte of ``data`` (words, bytes), and what ``learn`` needs."""
        n, length = data.shape
        size = len(self.recurrent)
        state, states, steps = np.zeros((n, size), np.float32), [], []
        for t in range(length):
            x, h = self.inputs[data[:, t]], state @ self.recurrent
            gates = 1 / (1 + np.exp(-(x[:, :2 * size] + h[:, :2 * size])))
            update, reset = gates[:, :size], gates[:, size:]
            candidate = np.tanh(x[:, 2 * size:] + reset * h[:, 2 * size:])
            steps.append((state, update, reset, candidate, h[:, 2 * size:]))
            state = candidate + update * (state - candidate)
            states.append(state)
        return np.stack(states, axis=1), steps

    def learn(self, data: np.ndarray, steps: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients from the errors of every state, back through time."""
        inputs, recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        later = np.zeros_like(errors[:, 0])
        for t in reversed(range(data.shape[1])):
            state, update, reset, candidate, h = steps[t]
            error = errors[:, t] + later
            of_candidate = error * (1 - update) * (1 - candidate**2)
            of_update = error * (state - candidate) * update * (1 - update)
            of_reset = of_candidate * h * reset * (1 - reset)
            through = np.concatenate([of_update, of_reset, of_candidate * reset], axis=1)
            np.add.at(inputs, data[:, t], np.concatenate([of_update, of_reset, of_candidate], axis=1))
            recurrent += state.T @ through
            later = error * update + through @ self.recurrent.T
        return [inputs, recurrent]


class Model(NamedTuple):
    languages: list[str]
    weights: list[np.ndarray]  # of the reader from the left, the one from the right, and the output

    def _read(self, data: np.ndarray):
        left, right = Reader(*self.weights[:2]), Reader(*self.weights[2:4])
        (a, left_steps), (b, right_steps) = left.read(data), right.read(data[:, ::-1])
        states = np.concatenate([a, b[:, ::-1]], axis=2)
        logits = states @ self.weights[4] + self.weights[5]
        logits -= logits.max(axis=2, keepdims=True)
        return states, left_steps, right_steps, logits - np.log(np.exp(logits).sum(axis=2, keepdims=True))

    def label(self, data: np.ndarray) -> np.ndarray:
        """Log probability of each language at every position of ``data`` (words, bytes)."""
        return self._read(data)[3]

    def gradients(self, data: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean loss over all positions, in the order of ``weights``."""
        states, left_steps, right_steps, logs = self._read(data)
        errors = np.exp(logs)
        errors[np.arange(len(data)), :, language] -= 1
        errors /= data.size
        back, half = errors @ self.weights[4].T, self.weights[1].shape[0]
        return [*Reader(*self.weights[:2]).learn(data, left_steps, back[:, :, :half]),
                *Reader(*self.weights[2:4]).learn(data[:, ::-1], right_steps, back[:, ::-1, half:]),
                np.einsum("nth,ntc->hc", states, errors), errors.sum(axis=(0, 1))]


def parts(found) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each word's parts, and the word that each belongs to."""
    lengths = found.ends - found.starts
    counts = -(-lengths // PART_BYTES)
    word = np.repeat(np.arange(len(lengths)), counts)
    place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
    return found.starts[word] + place * PART_BYTES, np.minimum(lengths[word] - place * PART_BYTES, PART_BYTES), word


def train(texts: list[str], languages: list[str], steps: int = STEPS) -> Model:
    """Adam steps on random words of one length at a time, as many of each language."""
    names, rng = sorted(set(languages)), np.random.default_rng(7)
    found = find_words(pa.array(texts, pa.string()), _BETWEEN)
    starts, lengths, word = parts(found)
    text = np.searchsorted(found.bounds, word, "right") - 1
    label = np.array([names.index(x) for x in languages])[text]
    data = LOWER[found.data]
    model = Model(names, [rng.normal(0, s, shape).astype(np.float32) for s, shape in [
        (0.3, (256, 3 * HIDDEN)), (0.25, (HIDDEN, 3 * HIDDEN)), (0.3, (256, 3 * HIDDEN)),
        (0.25, (HIDDEN, 3 * HIDDEN)), (0.2, (2 * HIDDEN, len(names))), (0.0, (len(names),))]])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
    share = np.bincount(lengths, minlength=PART_BYTES + 1) * np.arange(PART_BYTES + 1.0)
    for step in range(1, steps + 1):
        length = rng.choice(len(share), p=share / share.sum())
        fitting = np.flatnonzero(lengths == length)
        weight = 1 / np.bincount(label[fitting], minlength=len(names)).clip(1)[label[fitting]]
        chosen = rng.choice(fitting, BATCH, p=weight / weight.sum())
        rows = data[starts[chosen][:, None] + np.arange(length)]
        rate = RATE * min(1, 2 - 2 * step / steps) + 1e-4
        for w, (mean, square), slope in zip(model.weights, moments, model.gradients(rows, label[chosen]), strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


class Classifier:
    def __init__(self, model: Model):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known, self.logs = {}, np.zeros((0, len(self.model.languages)), np.float32)

    def _label(self, data: np.ndarray, found) -> np.ndarray:
        """Mean log probabilities over the positions of each word."""
        starts, lengths, word = parts(found)
        sums = np.zeros((len(found.starts), len(self.model.languages)), np.float32)
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for at in range(0, len(same), 4096):
                rows = same[at:at + 4096]
                logs = self.model.label(data[starts[rows][:, None] + np.arange(length)])
                np.add.at(sums, word[rows], logs.sum(axis=1))
        return sums / (found.ends - found.starts)[:, None]

    def classify(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of every text and its probability."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        found = find_words(column, _BETWEEN)
        hashes = hash_words(found)
        first, codes = distinct(hashes)
        keys = hashes[first].tolist()
        fresh = [i for i, key in enumerate(keys) if key not in self.known]
        if fresh:
            at = first[fresh]
            self.known.update(zip((keys[i] for i in fresh), range(len(self.logs), len(self.logs) + len(fresh)), strict=True))
            new = self._label(LOWER[found.data], found._replace(starts=found.starts[at], ends=found.ends[at]))
            self.logs = np.concatenate([self.logs, new])
        logs = self.logs[np.fromiter((self.known[key] for key in keys), np.int64, len(keys))][codes]
        # Every position counts once; neighbours agree, so evidence grows with the root of their number.
        lengths = (found.ends - found.starts).astype(np.float64)
        text = np.repeat(np.arange(len(column)), np.diff(found.bounds))
        pooled = np.stack([np.bincount(text, logs[:, k] * lengths, len(column)) for k in range(logs.shape[1])], axis=1)
        pooled /= np.sqrt(np.bincount(text, lengths, len(column)))[:, None].clip(1)
        shares = np.exp(pooled - pooled.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        best = shares.argmax(axis=1)
        has_letter = np.bincount(text, minlength=len(column)) > 0
        wide = np.flatnonzero(has_letter & (np.bincount(text, found.data[found.starts] >= 128, len(column)) > 0))
        for i in wide.tolist():
            has_letter[i] = _LETTER.search(column[i].as_py()) is not None
        names = [self.model.languages[k] if letter else UNKNOWN for k, letter in zip(best, has_letter, strict=True)]
        return names, np.where(has_letter, shares.max(axis=1), 0.0)


def learn(docs: DataFrame, per_language: int = SAMPLE) -> Model | None:
    """Learn from at most ``per_language`` documents of each ``lang``, those first in the
    order of a hash, with texts of up to ``SAMPLE_LETTERS`` letters; None without any."""
    labelled = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & (F.length("text") <= SAMPLE_LETTERS) & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).select("doc_id", "lang").distinct())
    rows = labelled.join(chosen, ["doc_id", "lang"], "left_semi").orderBy("doc_id", "text").collect()
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def identify(docs: DataFrame, model: Model | None, id_column: str = "doc_id") -> DataFrame:
    """``lang_pred`` and its probability ``score`` for every whole ``text``, by
    ``id_column``. Null texts, texts without a letter and, without a model, all texts
    are ``und`` with score 0. Other columns are not read."""
    docs = docs.select(id_column, "text")
    if model is None:
        return docs.select(id_column, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(model)
        for batch in slices(batches):
            names, scores = classifier.classify(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             [id_column, "lang_pred", "score"])

    return docs.mapInArrow(run, f"`{id_column}` {docs.dtypes[0][1]}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from two thirds of them by id."""
    docs = tables.read(spark, folder, "documents")
    held_out = tables.id_remainder("doc_id", 3) == 1
    return identify(docs, learn(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
