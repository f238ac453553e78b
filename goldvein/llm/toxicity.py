"""Toxicity categories from a chain of linear classifiers.

Categories are predicted in a fixed order. Each classifier sees a text's words and the
probabilities of all earlier categories; in training those come from models that did not
see the text (out-of-fold), so later links learn how far to trust earlier ones."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldvein.llm.packed import runs
from goldvein.llm.text import IS_SPACE, slices, span_hashes, utf8

#: Labelled texts that the chain learns from at most; they are those first by hash of their id.
SAMPLE = 8192
#: A word counts as a feature from this many texts of the sample on.
MIN_TEXTS = 4
FOLDS = 3
STEPS = 150

_WORD = np.zeros(256, bool)
for _a, _b in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _WORD[_a:_b] = True


class Features(NamedTuple):
    """Known words of texts: text, feature and weight, with weights of unit length in each text."""

    doc: np.ndarray
    word: np.ndarray
    weight: np.ndarray
    n: int

    def margin(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.doc, self.weight * weights[self.word], minlength=self.n)

    def only(self, keep: np.ndarray) -> Features:
        at = keep[self.doc]
        return Features((np.cumsum(keep) - 1)[self.doc[at]], self.word[at], self.weight[at], int(keep.sum()))


def _word_counts(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each different word (letters and digits, lower-cased)."""
    data, at = utf8(rows.column("text"))
    inside = _WORD[data]
    edge = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    cut = np.unique(inner[inside[inner] & inside[inner - 1]])
    start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    doc = np.searchsorted(at, start, "right") - 1
    h = span_hashes(data, start, end, fold_case=True) if len(start) else np.zeros(0, np.uint64)
    order = np.lexsort((h, doc))
    new = runs(doc[order], h[order])
    return doc[order[new[:-1]]], h[order[new[:-1]]], np.diff(new)


def _features(doc: np.ndarray, h: np.ndarray, count: np.ndarray, vocabulary: np.ndarray, n: int) -> Features:
    i = np.minimum(np.searchsorted(vocabulary, h), max(len(vocabulary) - 1, 0))
    known = vocabulary[i] == h if len(vocabulary) else np.zeros(len(h), bool)
    doc, i, weight = doc[known], i[known], np.sqrt(count[known])
    length = np.sqrt(np.bincount(doc, weight**2, minlength=n))
    return Features(doc, i, weight / length[doc], n)


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _fit(x: Features, earlier: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """Weights of words, earlier categories and a constant, by logistic regression (Adam on all rows).

    Words are first scaled by how much more frequent they are in one class than in the other,
    so the few telling ones stand out from thousands of chance differences."""
    in_y = np.bincount(x.word, y[x.doc], minlength=size) + 0.5
    in_rest = np.bincount(x.word, 1 - y[x.doc], minlength=size) + 0.5
    scale = 4 * np.log((in_y / (y.sum() + 1)) / (in_rest / (x.n - y.sum() + 1)))
    x = x._replace(weight=x.weight * scale[x.word])
    dense = np.column_stack([earlier, np.ones(x.n)])
    w, m, v = (np.zeros(size + dense.shape[1]) for _ in range(3))
    for t in range(1, STEPS + 1):
        error = (_probability(x.margin(w) + dense @ w[size:]) - y) / max(x.n, 1)
        g = np.concatenate([np.bincount(x.word, x.weight * error[x.doc], minlength=size), dense.T @ error]) + 1e-5 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    w[:size] *= scale
    return w


class Chain(NamedTuple):
    """Known words (sorted hashes) and each category's weights, in the order of prediction."""

    vocabulary: np.ndarray
    weights: list[np.ndarray]

    def predict(self, rows: pa.RecordBatch) -> np.ndarray:
        x = _features(*_word_counts(rows), self.vocabulary, rows.num_rows)
        out = np.zeros((rows.num_rows, 0))
        for w in self.weights:
            p = _probability(x.margin(w) + np.column_stack([out, np.ones(x.n)]) @ w[len(self.vocabulary) :])
            out = np.column_stack([out, p])
        return out


def train(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Learn the chain from at most SAMPLE texts; `labels` has their ids and a 0/1 column for every category.

    Labels with a null category are left out. Without any labelled text all probabilities are 0.5.
    The sample is drawn among the labels, so no text but its own leaves the scan."""
    sample = (labels.dropna(subset=categories).select(F.col(id_col).alias("_id"), *[F.col(c).cast("double").alias(c) for c in categories])
              .orderBy(F.xxhash64("_id")).limit(SAMPLE))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "_id").drop("_id")
    counted = rows.mapInArrow(_counted(categories), "words binary, counts binary, " + ", ".join(f"`{c}` double" for c in categories)).toArrow()
    n = counted.num_rows
    words = [np.frombuffer(b.as_py(), np.uint64) for b in counted.column("words")]
    counts = [np.frombuffer(b.as_py(), np.int64) for b in counted.column("counts")]
    doc = np.repeat(np.arange(n), [len(w) for w in words])
    h, count = (np.concatenate(a) if n else np.zeros(0, np.uint64) for a in (words, counts))
    vocabulary, texts = np.unique(h, return_counts=True)
    vocabulary = vocabulary[texts >= MIN_TEXTS]
    x, size = _features(doc, h, count, vocabulary, n), len(vocabulary)
    fold, earlier, weights = np.arange(n) % FOLDS, np.zeros((n, 0)), []
    for c in categories:
        y = counted.column(c).to_numpy().astype(float)
        held = np.zeros(n)
        for k in range(FOLDS):
            rest, own = fold != k, fold == k
            w = _fit(x.only(rest), earlier[rest], y[rest], size)
            held[own] = _probability(x.only(own).margin(w) + np.column_stack([earlier[own], np.ones(own.sum())]) @ w[size:])
        weights.append(_fit(x, earlier, y, size))
        earlier = np.column_stack([earlier, held])
    return Chain(vocabulary, weights)


def _counted(categories: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                doc, h, count = _word_counts(rows)
                at = np.searchsorted(doc, np.arange(rows.num_rows + 1))
                blobs = [pa.array([a[i:j].tobytes() for i, j in zip(at, at[1:])], pa.binary()) for a in (h, count.astype(np.int64))]
                yield pa.RecordBatch.from_arrays([*blobs, *(rows.column(c) for c in categories)], ["words", "counts", *categories])

    return run


def score(docs: DataFrame, chain: Chain, categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, one probability for each category) of every text; a null text has no words.

    Whole texts are scored, each row by itself, so nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                p = shared.value.predict(rows)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(p[:, i]) for i in range(len(categories)))], ["doc_id", *categories])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, " + ", ".join(f"`{c}` double" for c in categories))
