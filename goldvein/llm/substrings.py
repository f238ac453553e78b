"""Exact repeats of long byte strings across a collection.

Texts are cut into short overlapping pieces in such a way that equal windows always meet: all
windows whose smallest k-mer hash is the same go to one task, as pieces of at most WINDOW + RUN
bytes. There the Burrows-Wheeler transform of the pieces is built column-wise. Each round puts
one more symbol in front of every piece's suffix, which inserts as many suffixes into the sorted
order, and updates the common prefixes next to them. Neighbours with a common prefix of WINDOW
bytes or more are the repeats. Since pieces are short, so is the number of rounds, whatever the
texts' lengths; Spark's shuffle files carry the pieces in place of one machine's sorted files.

A phrase in very many texts gives very many pieces with one key. Their windows are dealt out
again by a hash of the whole window, so that no task has to hold them all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldvein.llm import packed
from goldvein.llm.scratch import Scratch
from goldvein.llm.text import _BASE, _BASE_INVERSE, _power, slices, span_hashes, utf8

#: Bytes of a repeat.
WINDOW = 100
KMER = 48
#: Windows in a piece at most.
RUN = 64
#: Pieces whose transform is built together. Where more share a key, each window goes by itself.
TOGETHER = 4096
#: Bytes hashed at once, which takes dozens of times their memory.
HASHED = 1 << 20


def _pieces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first byte and number of windows of every piece; each window of each text is in one."""
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none.astype(np.uint64), none, none
    value = data.astype(np.uint64)
    value += np.uint64(1)
    value *= _power(_BASE, len(data) + 1)[: len(data)]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value, out=total[1:])
    low = (total[KMER:] - total[:-KMER]) * _power(_BASE_INVERSE, len(data) + 1)[: len(data) + 1 - KMER]
    low ^= low >> np.uint64(32)
    low *= np.uint64(0x94D049BB133111EB)
    wide, width = WINDOW - KMER + 1, 1
    while 2 * width <= wide:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(data) - WINDOW + 1], low[wide - width :])
    begin, size = at[:-1][np.diff(at) >= WINDOW], np.diff(at)[np.diff(at) >= WINDOW] - WINDOW + 1
    if not len(begin):
        return none.astype(np.uint64), none, none
    place = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
    low = low[place]
    new = np.ones(len(low), bool)
    new[1:] = low[1:] != low[:-1]
    new[np.cumsum(size)[:-1]] = True
    first = np.flatnonzero(new)
    since = np.arange(len(low)) - np.repeat(first, np.diff(np.append(first, len(low))))
    first = np.flatnonzero(since % RUN == 0)
    return low[first], place[first], np.diff(np.append(first, len(low)))


def common_windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, string and place of all windows of the strings that occur more than once.

    Builds the transform of all suffixes, shortest first. `before` holds the symbol that
    precedes each suffix in sorted order (0: none), `common` the prefix it shares with the one
    above it, `who` its string and length."""
    size, m = np.diff(at), len(at) - 1
    symbol = lambda s, left: np.where(left > 0, data[at[s] + np.maximum(left, 1) - 1].astype(np.uint16) + 1, 0).astype(np.uint16)
    live = np.arange(m)
    before, common, who, spot = symbol(live, size), np.zeros(m + 1, np.uint8), live.astype(np.int64) << 8, live
    for length in range(1, int(size.max(initial=0)) + 1):
        go = before[spot] > 0
        live, spot = live[go], spot[go]
        order = np.argsort(before, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        k, c = rank[spot], before[spot]
        ended = int((before == 0).sum())
        above, below = order[np.maximum(k - 1, 0)], order[np.minimum(k + 1, len(order) - 1)]
        has_above, has_below = (k > 0) & (before[above] == c), (k + 1 < len(order)) & (before[below] == c)
        shared = []
        for has, a, b in ((has_above, above + 1, spot + 1), (has_below, spot + 1, below + 1)):
            out = np.zeros(len(spot), np.uint8)
            i = np.flatnonzero(has)
            if len(i):
                i = i[np.argsort(-spot[i])]
                least = np.minimum.reduceat(common, np.column_stack([a[i], b[i]]).ravel())[::2]
                out[i] = np.minimum(least, 254) + 1
            shared.append(out)
        new = m + k - ended
        old = np.ones(len(before) + len(live), bool)
        old[new] = False
        grown = [np.empty(len(old), before.dtype), np.empty(len(old) + 1, np.uint8), np.empty(len(old), np.int64)]
        grown[0][old], grown[1][:-1][old], grown[2][old] = before, common[:-1], who
        grown[0][new], grown[1][new], grown[2][new] = symbol(live, size[live] - length), shared[0], live << 8 | length
        grown[1][-1] = 0
        grown[1][new[has_below] + 1] = shared[1][has_below]
        before, common, who = grown
        spot = new
    same = common[:-1] >= WINDOW
    member = same | np.append(same[1:], False)
    group = np.cumsum(~same)[member]
    who = who[member]
    return group, who >> 8, size[who >> 8] - (who & 255)


def _tandem(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Pieces that may hold a window twice: their bytes from RUN + 4 on then also occur earlier."""
    out = np.zeros(len(first), bool)
    long = np.flatnonzero(size > WINDOW)
    if len(long):
        eight = np.zeros(len(data) - 7, np.uint64)
        for k in range(8):
            eight |= data[k : len(data) - 7 + k].astype(np.uint64) << np.uint64(8 * k)
        here = eight[first[long] + RUN + 4]
        for k in range(RUN + 4):
            out[long] |= eight[first[long] + k] == here
    return out


def _label(key: np.ndarray, part: np.ndarray) -> np.ndarray:
    """What keys are counted by: their partition, and all but the bits that it comes from."""
    return key | part.astype(np.uint64) << np.uint64(48)


def _deal_keys(n_parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 1 << 22):
                data, at = utf8(rows.column("text"))
                key, first, n = _pieces(data, at)
                # A piece that repeats within itself has a repeated key, too.
                twice = _tandem(data, first, n + WINDOW - 1)
                key, first = (np.repeat(a, 1 + twice) for a in (key, first))
                doc = np.searchsorted(at, first, "right") - 1
                part = (key & np.uint64(0xFFFF)) % np.uint64(n_parts)
                order, edges = packed.by_part(part, n_parts)
                key, doc = key[order], doc[order]
                new = packed.runs(doc, part[order])
                cuts = np.searchsorted(new, edges)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n_parts, dtype=np.int32)), packed.blobs(rows.column("doc_id").to_numpy()[doc[new[:-1]]], cuts),
                     packed.blobs(np.diff(new).astype(np.uint32), cuts), packed.blobs((key >> np.uint64(16)).astype(np.uint32), edges),
                     packed.blobs((key >> np.uint64(48)).astype(np.uint16), edges)], ["part", "ids", "counts", "low", "high"])

    return run


def _repeated_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, keys, crowded): labels of the keys that occur more than once, and more than TOGETHER times, by text."""
    got = list(batches)
    key = packed.unpacked(got, "low", np.uint32) | packed.unpacked(got, "high", np.uint16).astype(np.uint64) << np.uint64(32)
    for_part = [np.repeat(b.column("part").to_numpy(), pc.binary_length(b.column("low")).to_numpy() // 4) for b in got]
    key = _label(key, np.concatenate([np.zeros(0, np.int32), *for_part]))
    ids = np.repeat(packed.unpacked(got, "ids", np.int64), packed.unpacked(got, "counts", np.uint32))
    order = np.argsort(key)
    at = packed.runs(key[order])
    n = np.repeat(np.diff(at), np.diff(at))
    order, crowded = order[n > 1], n[n > 1] > TOGETHER
    by_id = np.argsort(ids[order], kind="stable")
    order, crowded = order[by_id], crowded[by_id]
    at = packed.runs(ids[order])
    yield pa.RecordBatch.from_arrays([pa.array(ids[order][at[:-1]]), packed.blobs(key[order], at), packed.blobs(key[order][crowded], np.concatenate([[0], np.cumsum(crowded)])[at])],
                                     ["doc_id", "keys", "crowded"])


PIECES = ["part", "key", "ids", "starts", "sizes", "bytes", "known_ids", "known_starts", "known_sizes", "windows", "window_keys", "window_ids", "window_starts"]


def _windows(data: np.ndarray, key: np.ndarray, first: np.ndarray, size: np.ndarray, ids: np.ndarray, start: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The different windows of some pieces, as hash, key, text and place of each one's first
    occurrence, and the spans (text, start, size) that their other occurrences cover."""
    n = size - WINDOW + 1
    shift = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    first, start, key, ids = np.repeat(first, n) + shift, np.repeat(start, n) + shift, np.repeat(key.astype(np.uint32), n), np.repeat(ids, n)
    h = span_hashes(data, first, first + WINDOW) if len(first) else np.zeros(0, np.uint64)
    later = _later(h, key, ids, start)
    doc, begin, end = _merged(ids[later], start[later], start[later] + WINDOW)
    return [a[~later] for a in (h, key, ids, start)], [doc, begin, end - begin]


def _later(h: np.ndarray, key: np.ndarray, ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows also occur in a text of smaller id, or further to the front."""
    order = np.lexsort((start, ids, key, h))
    out = np.ones(len(h), bool)
    out[order[packed.runs(h[order], key[order])[:-1]]] = False
    return out


def _deal_pieces(n_parts: int):
    """Deal out the pieces with repeated keys, or their windows where a key is crowded.

    Of equal ones only the first goes; the others are known repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 1 << 22):
                data, at = utf8(rows.column("text"))
                key, first, n = _pieces(data, at)
                wanted, crowded = (np.unique(np.frombuffer(b"".join(k for row in rows.column(c).to_pylist() for k in row), np.uint64)) for c in ("keys", "crowded"))
                label = lambda key: _label(key >> np.uint64(16), (key & np.uint64(0xFFFF)) % np.uint64(n_parts))
                keep = np.isin(label(key), wanted)
                key, first, size = key[keep], first[keep], n[keep] + WINDOW - 1
                doc = np.searchsorted(at, first, "right") - 1
                ids, start = rows.column("doc_id").to_numpy()[doc], first - at[doc]
                h = span_hashes(data, first, first + size)
                order = np.lexsort((start, ids, h))
                once = np.zeros(len(h), bool)
                once[order[packed.runs(h[order])[:-1]]] = True
                many = once & np.isin(label(key), crowded)
                windows, covered = _windows(data, *(a[many] for a in (key, first, size, ids, start)))
                known = [np.concatenate([a[~once], b]) for a, b in zip((ids, start, size), covered)]
                order, edges = packed.by_part(known[0].view(np.uint64) % np.uint64(n_parts), n_parts)
                more = [packed.blobs(a[order].astype(t), edges) for a, t in zip(known, (np.int64, np.uint32, np.uint32))]
                order, edges = packed.by_part(windows[0] % np.uint64(n_parts), n_parts)
                more += [packed.blobs(a[order].astype(t), edges) for a, t in zip(windows, (np.uint64, np.uint32, np.int64, np.uint32))]
                key, first, size, ids, start = (a[once & ~many] for a in (key, first, size, ids, start))
                order, edges = packed.by_part((key & np.uint64(0xFFFF)) % np.uint64(n_parts), n_parts)
                key, first, size, ids, start = (a[order] for a in (key, first, size, ids, start))
                ends = np.concatenate([[0], np.cumsum(size)])
                own = data[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n_parts, dtype=np.int32)), *(packed.blobs(a, edges) for a in (key, ids, start.astype(np.uint32), size.astype(np.uint32))),
                     packed.blobs(own, ends[edges]), *more], PIECES)

    return run


def _bounded(size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of pieces of at most HASHED bytes, or a single longer one, from the first to the last."""
    end = np.cumsum(size)
    a = 0
    while a < len(size):
        b = max(a + 1, int(np.searchsorted(end, (end[a - 1] if a else 0) + HASHED, "right")))
        yield a, b
        a = b


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, spans): bytes covered by a window that also starts earlier, as pairs of start and end."""
    got = list(batches)
    read = lambda name, kind: packed.unpacked(got, name, kind)
    key, ids, start, size = read("key", np.uint64), read("ids", np.int64), read("starts", np.uint32).astype(np.int64), read("sizes", np.uint32).astype(np.int64)
    data = read("bytes", np.uint8)
    at = np.concatenate([[0], np.cumsum(size)])
    spans = [[read("known_ids", np.int64), read("known_starts", np.uint32).astype(np.int64), read("known_sizes", np.uint32).astype(np.int64)]]
    window = [read("windows", np.uint64), read("window_keys", np.uint32), read("window_ids", np.int64), read("window_starts", np.uint32).astype(np.int64)]
    del got
    later = _later(*window)
    spans.append([window[2][later], window[3][later], np.full(later.sum(), WINDOW)])
    h = np.empty(len(size), np.uint64)
    for a, b in _bounded(size):
        h[a:b] = span_hashes(data[at[a] : at[b]], at[a:b] - at[a], at[a + 1 : b + 1] - at[a])
    order = np.lexsort((start, ids, h, key))
    first = packed.runs(key[order], h[order])[:-1]
    later = np.ones(len(order), bool)
    later[first] = False
    spans.append([a[order[later]] for a in (ids, start, size)])
    order = order[first]
    groups = packed.runs(key[order])
    alone = np.repeat(np.diff(groups) == 1, np.diff(groups))
    for a, b in _bounded(size[order]):
        some = order[a:b]
        ends = np.concatenate([[0], np.cumsum(size[some])])
        own = data[np.repeat(at[some] - ends[:-1], size[some]) + np.arange(ends[-1])]
        alone[a:b] &= ~_tandem(own, ends[:-1], np.diff(ends))
    order = order[~alone]
    groups, a = packed.runs(key[order]), 0
    while a < len(order):
        b = int(groups[max(np.searchsorted(groups, a + TOGETHER, "right") - 1, np.searchsorted(groups, a, "right"))])
        some = order[a:b]
        ends = np.concatenate([[0], np.cumsum(size[some])])
        group, who, place = common_windows(data[np.repeat(at[some] - ends[:-1], size[some]) + np.arange(ends[-1])], ends)
        doc, place = ids[some[who]], start[some[who]] + place
        i = np.lexsort((place, doc, group))
        again = np.ones(len(i), bool)
        again[packed.runs(group[i])[:-1]] = False
        spans.append([doc[i[again]], place[i[again]], np.full(again.sum(), WINDOW)])
        a = b
    doc, begin, length = (np.concatenate(x) for x in zip(*spans))
    doc, begin, end = _merged(doc, begin, begin + length)
    at = packed.runs(doc)
    yield pa.RecordBatch.from_arrays([pa.array(doc[at[:-1]]), packed.blobs(np.column_stack([begin, end]).ravel(), 2 * at)], ["doc_id", "spans"])


def _merged(doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The union of spans, by text: overlapping and touching ones become one."""
    order = np.lexsort((begin, doc))
    doc, begin, end = doc[order], begin[order], end[order]
    if not len(doc):
        return doc, begin, end
    _, which = np.unique(doc, return_inverse=True)
    shift = which * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + shift)
    new = np.append(True, begin[1:] + shift[1:] > reach[:-1])
    first = np.flatnonzero(new)
    return doc[first], begin[first], (reach - shift)[np.append(first[1:], len(doc)) - 1]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows = []
        for text, parts in zip(b.column("text").to_pylist(), b.column("spans").to_pylist()):
            pairs = np.frombuffer(b"".join(parts), np.int64).reshape(-1, 2)
            _, begin, end = _merged(np.zeros(len(pairs), np.int64), pairs[:, 0], pairs[:, 1])
            raw, edges = text.encode(), [0, *np.column_stack([begin, end]).ravel().tolist(), None]
            rows.append((int((end - begin).sum()), len(begin), b"".join(raw[i:j] for i, j in zip(edges[::2], edges[1::2]))))
        removed, spans, left = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(left, pa.binary())],
                                         ["doc_id", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_removed, n_spans, kept): the bytes of each text that has repeats, without them.

    A byte goes if it is in a string of WINDOW bytes that also starts earlier: in a text of
    smaller id, or further to the front. Texts without repeats, null and short ones have no
    row. Cuts may fall inside a character, so `kept` is binary. Ids must be unique."""
    n = packed.partitions(docs)
    found = Scratch(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    keys = (rows.mapInArrow(_deal_keys(n), "part int, ids binary, counts binary, low binary, high binary").repartitionById(n, "part")
            .mapInArrow(_repeated_keys, "doc_id long, keys binary, crowded binary").groupBy("doc_id").agg(*[F.collect_list(c).alias(c) for c in ("keys", "crowded")]))
    texts = found.save(rows.join(keys, "doc_id").select("doc_id", "text", "keys", "crowded"))
    binary = "part int, " + ", ".join(f"{c} binary" for c in PIECES[1:])
    spans = (texts.mapInArrow(_deal_pieces(n), binary).repartitionById(n, "part").mapInArrow(_repeats, "doc_id long, spans binary")
             .groupBy("doc_id").agg(F.collect_list("spans").alias("spans")))
    return texts.drop("keys", "crowded").join(spans, "doc_id").mapInArrow(_cut, "doc_id long, n_removed long, n_spans long, kept binary")
