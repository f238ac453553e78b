"""Spelling variants: words one edit apart, grouped under the commonest form.

One inserted, deleted or replaced letter changes a word's letter counts by at most two in all,
and its length by at most one. So each word is a point, its length and letter counts, and near
words lie in near points. A k-d tree divides the points into cells; a word is compared in each
cell that its near words could be in. There a deeper tree prunes further, and what is left is
compared letter by letter."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldvein.llm.scratch import Scratch

#: What words are made of.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH, MIN_COUNT = 5, 3
#: How many times as common as a word its form must be.
RATIO = 2
#: Words in a cell, and in a leaf of the tree inside it.
CELL, LEAF = 1 << 13, 64
#: Words whose points place the cells' borders. They decide how even cells are, not what is found.
SURVEYED = 1 << 16
#: Letters share this many counters, which can only bring points nearer.
LETTER_COUNTERS = 32
#: Different words that a task counts before sending them on.
WORDS = 1 << 20
#: Letters compared at once.
BLOCK = 1 << 22


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each run of letters occurs in all texts, with A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        sent = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for b in batches:
            for text in b.column("text").to_pylist():
                # Lowering bytes leaves letters with accents as they are.
                counts.update(LETTERS.findall(text.encode().lower().decode()))
                if len(counts) > WORDS:
                    yield sent()
                    counts.clear()
        yield sent()

    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _points(words: list[str]) -> np.ndarray:
    """Each word's length and letter counts; what exceeds a byte is cut off, which brings points nearer."""
    size = np.array([len(w) for w in words], np.int64)
    letter = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % LETTER_COUNTERS
    cell = np.repeat(np.arange(len(words)), size) * LETTER_COUNTERS + letter
    counts = np.bincount(cell, minlength=len(words) * LETTER_COUNTERS).reshape(-1, LETTER_COUNTERS)
    return np.minimum(np.column_stack([size, counts]), 255).astype(np.int16)


def _tree(points: np.ndarray, leaf: int) -> tuple | None:
    """Nested (dimension, highest value on the left, left, right) until at most `leaf` points remain; None is a leaf."""
    if len(points) <= leaf:
        return None
    middle = np.sort(points, axis=0)[(len(points) - 1) // 2]
    # Both places beside the middle value may divide more evenly.
    best = None
    for cut in (middle, middle - 1):
        share = np.abs((points <= cut).mean(0) - 0.5)
        # Lengths prune best, so they are told apart first.
        d = 0 if share[0] < 0.5 else int(share.argmin())
        if share[d] < 0.5 and (best is None or (d > 0, share[d]) < best[0]):
            best = (d > 0, float(share[d])), d, int(cut[d])
    if best is None:
        return None
    _, d, cut = best
    left = points[:, d] <= cut
    return d, cut, _tree(points[left], leaf), _tree(points[~left], leaf)


def _reached(tree: tuple | None, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(leaf, own, near): of the points, those in each leaf's box and those that may become one there by one edit.

    The edit replaces a letter, so that one count falls and one rises, or deletes one, so that
    length and one count fall. The way back, an insertion, needs no search of its own."""
    number, none = 0, np.zeros(len(points), np.int64)
    far = np.full(points.shape[1], 1 << 14)
    stack = [(tree, np.arange(len(points)), none, none, -far, far)]
    while stack:
        node, at, fall, rise, low, high = stack.pop()
        if node is None:
            yield number, at[(fall + rise == 0) & (points[at, 0] <= high[0])], at
            number += 1
            continue
        d, cut, left, right = node
        value = points[at, d]
        for child, lower, upper in ((right, max(low[d], cut + 1), high[d]), (left, low[d], min(high[d], cut))):
            a, b = low.copy(), high.copy()
            a[d], b[d] = lower, upper
            if d == 0:
                near, falls, rises = (value >= lower) & (value <= upper + 1), fall, rise
            else:
                falls = fall + np.maximum(value - upper, 0) - np.maximum(value - high[d], 0)
                rises = rise + np.maximum(lower - value, 0) - np.maximum(low[d] - value, 0)
                near = falls <= 1
            # A point longer than all in the box can only lose a letter.
            near = near & (rises <= (points[at, 0] <= b[0]))
            stack.append((child, at[near], falls[near], rises[near], a, b))


def _one_edit(letters: np.ndarray, start: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one inserted or replaced letter makes word a of word b, for pairs with size[a] - size[b] in (0, 1)."""
    found = np.zeros(len(a), bool)
    order = np.argsort(size[b], kind="stable")
    at = 0
    while at < len(order):
        width = int(size[b[order[at]]])
        end = min(int(np.searchsorted(size[b[order]], width, "right")), at + max(1, BLOCK // width))
        own = order[at:end]
        x, y = a[own], b[own]
        column = np.arange(width)
        short = letters[start[y][:, None] + column]
        same = letters[start[x][:, None] + column] == short
        replaced = (~same).sum(1) == 1
        shifted = letters[start[x][:, None] + column + 1] == short
        # Equal up to the inserted letter, and after it with the longer word moved by one.
        before = np.where(same.all(1), width, same.argmin(1))
        after = np.where(shifted.all(1), width, shifted[:, ::-1].argmin(1))
        found[own] = np.where(size[x] == width, replaced, before + after >= width)
        at = end
    return found


def _near_words(table: pa.Table) -> pa.Table:
    """(word, near, near_n) of all pairs that meet in a cell, in both directions."""
    words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
    here = np.flatnonzero(table.column("here").to_numpy(zero_copy_only=False))
    points = _points(words)
    size = np.array([len(w) for w in words], np.int64)
    start = np.cumsum(size) - size
    letters = np.frombuffer("".join([*words, " "]).encode("utf-32-le"), np.uint32)
    mine = np.zeros(len(words), bool)
    mine[here] = True
    place = points[:, 1:].astype(np.float32)
    norm = (place * place).sum(1)
    pairs = []
    for _, own, near in _reached(_tree(points[here], LEAF), points):
        own = own[mine[own]]
        step = max(1, BLOCK // max(1, len(own)))
        for k in range(0, len(near), step):
            other = near[k : k + step]
            # One edit moves a point by two steps in different directions at most: a squared distance of 2.
            close = norm[other][:, None] + norm[own][None, :] - 2 * (place[other] @ place[own].T) <= 2
            longer = size[other][:, None] - size[own][None, :]
            # An equally long word comes here from its own cell too, so one direction will do.
            close &= (longer == 0) | (longer == 1)
            a, b = np.nonzero(close)
            a, b = other[a], own[b]
            yes = _one_edit(letters, start, size, a, b)
            pairs.append((a[yes], b[yes]))
    a, b = (np.concatenate(side) if pairs else np.zeros(0, np.int64) for side in (zip(*pairs) if pairs else ((), ())))
    back = size[a] > size[b]
    word, other = np.concatenate([a, b[back]]), np.concatenate([b, a[back]])
    column = table.column("word").combine_chunks()
    return pa.table({"word": column.take(pa.array(word)), "near": column.take(pa.array(other)), "near_n": pa.array(n[other], pa.int64())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of different words that are one edit apart, both ways round."""
    survey = vocabulary.orderBy(F.xxhash64("word"), "word").limit(SURVEYED).select(F.substring("word", 1, 256).alias("word"))
    sample = [r.word for r in survey.collect()]
    total = vocabulary.count()
    tree = _tree(_points(sample), max(1, CELL * len(sample) // max(1, total)))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for leaf, own, near in _reached(tree, _points(b.column("word").to_pylist())):
                if len(near):
                    rows = b.take(pa.array(near))
                    here = np.isin(near, own)
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(near), leaf, np.int32)), pa.array(here)], ["word", "n", "cell", "here"])

    cells = vocabulary.select("word", "n").mapInArrow(dealt, "word string, n long, cell int, here boolean")
    return cells.groupBy("cell").applyInArrow(_near_words, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of some length that occurs often enough.

    A word's form is its commonest near word, the first in code-point order of several, if that
    is at least `ratio` times as common. root is where following forms ends: the word itself if it
    has none. Null and empty texts have no words; repeated rows count as often as they occur."""
    scratch, result = Scratch(docs.sparkSession), Scratch(docs.sparkSession)
    vocabulary = scratch.save(word_counts(docs, text_col).where((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    best = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    joined = vocabulary.join(best, "word", "left").withColumn("best_n", -F.col("best.order"))
    common = F.col("best_n") >= ratio * F.col("n")
    words = scratch.save(joined.select("word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best_n")).alias("form_n")))

    # Each turn a word takes the root so far of its root so far, so chains halve.
    roots = scratch.save(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.save(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    found = result.save(words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
    scratch.drop()
    return found
