"""Pack token sequences of a fixed capacity with exact-complement hashing.

The packing is planned on how many pieces there are of each length, which is at most as
many numbers as a sequence has tokens. Spark counts the lengths, and places the pieces by
joining their running number within their length to the plan."""

from __future__ import annotations

import json
import os
import re
import string
import zlib
from bisect import bisect_left, insort
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldvein.llm.merges import LONGEST, Merges
from goldvein.llm.scratch import Scratch
from goldvein.llm.text import slices
from goldvein.operators.keys import surrogate_key

#: Tokens in a sequence.
CAPACITY = 4096
#: The id that ends every document.
END_ID = 1
#: Words whose ids a Python worker remembers at a time.
REMEMBERED = 1_000_000

#: What can close a plain word, as one piece: all ASCII punctuation but the apostrophe, which begins pieces such as "'s".
_CLOSING = string.punctuation.replace("'", "")
_PLAIN = re.compile(f"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{re.escape(_CLOSING)}]*)")


def _byte_letters() -> dict[int, str]:
    """The visible letter that byte-level vocabularies write for each byte."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _merges(model: dict, letters: dict[int, str]) -> Merges | None:
    """The merges of a tokenizer's byte pair model; None if it does more than merge."""
    vocabulary, end = model["vocab"], model.get("end_of_word_suffix") or ""
    first, last = ([vocabulary.get(letters[b] + suffix) for b in range(256)] for suffix in ("", end))
    special = any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges"))
    if model["type"] != "BPE" or special or None in first or None in last:
        return None
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ranks = {vocabulary[a] << 32 | vocabulary[b]: n for n, (a, b) in enumerate(pairs)}
    return Merges(ranks, np.array([vocabulary[a + b] for a, b in pairs], np.int64), np.array(first, np.int64), np.array(last, np.int64))


class WordIds(dict):
    """Ids of white-space-separated words, as bytes; each word is tokenised once.

    For vocabularies that drop white space and lower-case, a text's ids are those of its words
    one after another. A word of Latin letters with closing punctuation goes straight to the
    tokenizer's model, which is the same and saves its slow general splitting. Many such words
    at once are faster still: `learn` replays the model's merges over all of them together."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.merges = _merges(json.loads(self.tokenizer.to_str())["model"], self.letters)

    def learn(self, words: Collection[bytes]) -> None:
        """Tokenise the words that aren't known yet and can be taken together; others follow when they are looked up."""
        if len(self) >= REMEMBERED:
            self.clear()
        if self.merges is None:
            return
        new = [w for w in words if w not in self and _PLAIN.fullmatch(w.decode()) and len(w) <= LONGEST]
        # Closing punctuation is a word of its own.
        letters = [w.rstrip(_CLOSING.encode()) for w in new]
        ends = [self[w[len(own) :]] if len(own) < len(w) else b"" for w, own in zip(new, letters)]
        lower = b"\n".join(letters).decode().lower().encode().split(b"\n") if new else []
        self.update(zip(new, map(bytes.__add__, self.merges.replay(lower), ends)))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if m := _PLAIN.fullmatch(text):
            parts = ["".join(map(self.letters.__getitem__, p.encode())) for p in (m[1].lower(), m[2]) if p]
            ids = [t.id for p in parts for t in self.model.tokenize(p)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = np.array(ids, "<u4").tobytes()
        return found


_loaded: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", *,
                 with_ids: bool = True) -> DataFrame:
    """Every document's token ids with a closing end id, cut only where they exceed `capacity`.

    Columns doc_id, piece (from 0), start, length, ids_crc32 and, if asked for, ids. A null or
    blank text is just the end id. `tokenizer` is the vocabulary file's name in the folder
    TOKENIZER_DIR of each worker, or a path that all of them can read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
        if path not in _loaded:
            _loaded[path] = WordIds(path)
        words = _loaded[path]
        end = np.array([END_ID], "<u4").tobytes()
        for b in (part for whole in batches for part in slices(whole, "text", 1 << 23)):
            split = pc.ascii_split_whitespace(pc.fill_null(b.column("text").cast(pa.string()), ""))
            # Each different word is looked up once; texts then are numbers of words.
            numbered = split.flatten().cast(pa.binary()).dictionary_encode()
            different = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
            words.learn(different)
            known, numbers, cuts = [words[w] for w in different], numbered.indices.to_numpy().tolist(), split.offsets.to_pylist()
            rows = []
            for doc_id, first, last in zip(b.column("doc_id").to_pylist(), cuts, cuts[1:]):
                ids = b"".join([known[n] for n in numbers[first:last]]) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(own) // 4, zlib.crc32(own), np.frombuffer(own, np.int32) if with_ids else None))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())][: 5 + with_ids]
            columns = list(zip(*rows)) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, times): patterns that use up exactly `counts` pieces of each length.

    From the longest length on, a gap is filled exactly by one, two or three available
    lengths, found in an index of sums; what finds no exact complement is packed best-fit."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns, loose = [], []

    def take(lengths: tuple[int, ...]) -> None:
        used = np.bincount(lengths, minlength=capacity + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        left[used > 0] -= times * used[used > 0]
        patterns.append((lengths, times))

    def enough(*lengths: int) -> bool:
        return all(left[x] >= lengths.count(x) for x in lengths)

    def pair(total: int, *more: int) -> tuple[int, int] | None:
        """Two available lengths with this sum, the largest first."""
        if total < 2:
            return None
        a = np.arange(min(total - 1, capacity), (total - 1) // 2, -1)
        for i in np.flatnonzero((left[a] > 0) & (left[total - a] > 0))[:8].tolist():
            if enough(int(a[i]), int(total - a[i]), *more):
                return int(a[i]), int(total - a[i])
        return None

    sums = np.zeros(capacity + 1, bool)  # sums that some pair of available lengths had when last indexed

    def index() -> None:
        have = (left > 0).astype(float)
        size = 1 << (2 * capacity + 1).bit_length()
        sums[:] = np.fft.irfft(np.fft.rfft(have, size) ** 2, size)[: capacity + 1] > 0.5

    index()
    for length in range(capacity, 0, -1):
        stale = 0
        while left[length]:
            gap = capacity - length
            if gap == 0:
                take((length,))
            elif enough(length, gap):
                take((length, gap))
            elif p := pair(gap, length):
                take((length, *p))
            else:
                third = np.arange(min(gap, capacity), 0, -1)
                for c in third[(left[third] > 0) & sums[gap - third]].tolist():
                    if p := pair(gap - c, length, c):
                        take((length, c, *p))
                        break
                    stale += 1
                    if stale % 64 == 0:
                        index()
                else:
                    loose.append((length, int(left[length])))
                    left[length] = 0

    gaps: list[int] = []
    bins: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(lengths: tuple[int, ...], times: int) -> None:
        gap = capacity - sum(lengths)
        if gap not in bins:
            bins[gap] = []
            insort(gaps, gap)
        bins[gap].append((lengths, times))

    for length, n in loose:
        while n:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                lengths, times = bins[gaps[at]].pop()
                if not bins[gaps[at]]:
                    del bins[gaps[at]], gaps[at]
                used = min(n, times)
                if times > used:
                    put(lengths, times - used)
                put((*lengths, length), used)
            else:
                used = -(-n // max(1, capacity // length))
                fit = n // used
                put((length,) * fit, used)
                used *= fit
            n -= used
    return patterns + [b for own in bins.values() for b in own]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset, so that the pieces (doc_id, piece, length) fill few sequences.

    A sequence's pieces lie one after another from offset 0. Lengths must be 1 to `capacity`.
    Pieces of one length, however many, are numbered by a distributed sort."""
    spark = pieces.sparkSession
    # Stored first, because numbering reads its input twice.
    pieces = Scratch(spark).save(pieces.drop("sequence_id", "offset"))
    pieces = surrogate_key(pieces, ["length", "doc_id", "piece"], "_rank")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    first, n = {}, 1
    for length in sorted(counts):
        first[length] = n
        n += counts[length]
    rows, sequence = [], 0
    for lengths, times in plan(counts, capacity):
        offset = 0
        for length in lengths:
            rows.append((length, first[length], first[length] + times, sequence, offset))
            first[length] += times
            offset += length
        sequence += times
    # A few rows for each possible length.
    slots = spark.createDataFrame(rows, "_length long, _from long, _to long, _sequence long, offset long")
    where = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return (pieces.join(F.broadcast(slots), where).withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_from"))
            .drop("_length", "_from", "_to", "_sequence", "_rank"))
