"""Send NumPy arrays between Spark tasks as one binary value per target partition.

Work on billions of small items (shingles, tokens) costs little when a task ships
its items for one partition as a single array rather than as a row for each item.
Spark still partitions, shuffles, spills and recomputes those rows like any others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def blobs(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Binary values holding values[edges[i]:edges[i + 1]]."""
    values = np.ascontiguousarray(values)
    offsets = (edges * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """List values holding values[edges[i]:edges[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))


def unpacked(batches: list[pa.RecordBatch], column: str, dtype: type) -> np.ndarray:
    """All values of a binary column, one after another."""
    parts = []
    for b in batches:
        c = b.column(column)
        if len(c):
            at = np.frombuffer(c.buffers()[1], np.int32)[c.offset : c.offset + len(c) + 1]
            if at[-1] > at[0]:
                parts.append(np.frombuffer(c.buffers()[2], np.uint8)[at[0] : at[-1]].view(dtype))
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def by_part(part: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A stable order that sorts items by target partition, and where each partition's begin."""
    part = part.astype(np.uint16 if n_parts <= 1 << 16 else np.uint32)
    edges = np.zeros(n_parts + 1, np.int64)
    np.cumsum(np.bincount(part, minlength=n_parts), out=edges[1:])
    return np.argsort(part, kind="stable"), edges


def runs(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal key tuples begins, and the end of the last."""
    if not len(keys[0]):
        return np.zeros(1, np.int64)
    new = np.ones(len(keys[0]) + 1, bool)
    new[1:-1] = False
    for k in keys:
        new[1:-1] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


def partitions(df) -> int:
    """How many partitions the session shuffles into: the one sizing knob of these exchanges."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
