"""Whole-batch text primitives on NumPy arrays, used inside Spark's Arrow functions.

A batch of texts is one byte array with document offsets, so words, shingles and
hashes come from a few array operations however many texts the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The bytes that separate words: space, and tab to carriage return.
SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SEPARATORS)] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _BASE_INVERSE)}


class Words(NamedTuple):
    """The words of a batch of texts: byte positions, text index and 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about `max_bytes` of text, so that arrays stay small.

    A single longer text makes a run of its own; no text is cut."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(size) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins and the last ends; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        p = np.full(n, base, np.uint64)
        p[0] = 1
        _powers[base] = np.multiply.accumulate(p)
    return _powers[base]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, *, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes data[start:end] of each span, whatever their lengths."""
    value = (LOWER[data] if fold_case else data).astype(np.uint64)
    value += np.uint64(1)
    value *= _power(_BASE, len(data) + 1)[: len(data)]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value, out=total[1:])
    return mix((total[end] - total[start]) * _power(_BASE_INVERSE, len(data) + 1)[start])


def words(data: np.ndarray, at: np.ndarray, *, fold_case: bool = True) -> Words:
    """Maximal runs of non-separator bytes of each text, with a hash of their (lower-cased) bytes."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < len(data))]
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(start, end, np.searchsorted(at, start, "right") - 1, span_hashes(data, start, end, fold_case=fold_case))


def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of each text's values, where text i has values[at[i]:at[i + 1]]."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[at[1:]] - total[at[:-1]]


def shingles(w: Words, n_docs: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every run of `size` words; a shorter text is one whole run.

    Texts without words have none."""
    count = np.bincount(w.doc, minlength=n_docs)
    begin = np.cumsum(count) - count
    runs = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    doc = np.repeat(np.arange(n_docs), runs)
    at = np.repeat(begin - (np.cumsum(runs) - runs), runs) + np.arange(len(doc))
    left = count[doc] - (at - begin[doc])
    h = np.minimum(left, size).astype(np.uint64)
    for k in range(size):
        more = left > k
        if more.all():
            h = mix(h * _BASE + w.hash[at + k])
        else:
            h[more] = mix(h[more] * _BASE + w.hash[at[more] + k])
    return doc, h


def distinct_per_doc(doc: np.ndarray, h: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and where each text's begin and the last end."""
    ends = np.searchsorted(doc, np.arange(n_docs + 1))
    out = h.copy()
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (doc[1:] != doc[:-1])
    at = np.zeros(n_docs + 1, np.int64)
    np.cumsum(np.bincount(doc[new], minlength=n_docs), out=at[1:])
    return out[new], at
