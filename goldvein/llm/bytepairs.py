"""Byte-level BPE for whole collections: texts to token ids, and ids back to bytes.

The different words of a run of texts are encoded together, by replaying merges in rank order
over all of them at once. Short words make one merge each at a time, in array operations. For
long ones an index lists, for each token that a merge would make, the places where its two
halves lie side by side, and each merge touches only the pairs next to it. So a letter costs
the same however long its word is, and however often it occurs."""

from __future__ import annotations

import base64
import heapq
import os
import re
from bisect import bisect
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldvein.llm.merges import LONGEST, Merges
from goldvein.llm.text import slices

#: How texts are split before encoding: contractions, words, numbers, symbols and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a Python worker remembers at a time.
REMEMBERED = 200_000

_GONE, _END = -1, -2


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file: on each line a token in base64 and its rank, which is its id."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(n) for token, n in map(bytes.split, f)}


class BytePairs(dict):
    """The ids, packed as little-endian unsigned 32-bit numbers, of each word met so far.

    `path` is a file of ranks, in which all 256 single bytes must be tokens."""

    def __init__(self, path: str):
        import regex

        self.rank = rank = read_ranks(path)
        self.merges: dict[int, int] = {}
        for token, n in rank.items():
            for cut in range(1, len(token)):
                left, right = rank.get(token[:cut]), rank.get(token[cut:])
                if left is not None and right is not None:
                    self.merges[left << 32 | right] = n
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.made = np.array([self.merges[p] for p in self.pairs.tolist()], np.int64)
        self.first = np.array([rank[bytes([b])] for b in range(256)], np.int64)
        self.short = Merges(self.merges, np.arange(max(rank.values()) + 1), self.first)
        self.pattern, self.newer = regex.compile(SPLIT), _newer_characters()
        self.plain = _plain_pattern(self.newer)

    def split(self, text: str) -> list[str]:
        """The words of a text, white space included; together they are the text."""
        if text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text):
            return self.plain.findall(text)
        return [text[m.start() : m.end()] for m in self.pattern.finditer(text.translate(self.newer))]

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that aren't known yet."""
        if len(self) > REMEMBERED:
            self.clear()
        short, long = {}, {}
        for word in words:
            if word not in self:
                letters = word.encode()
                whole = self.rank.get(letters)
                if whole is None:
                    (short if len(letters) <= LONGEST else long)[word] = letters
                else:
                    self[word] = whole.to_bytes(4, "little")
        self.update(zip(short, self.short.replay(list(short.values()))))
        self.update(zip(long, self.replay(list(long.values()))))

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of each word, after all merges in rank order."""
        if not words:
            return []
        # Each word's bytes, then an end that no merge crosses.
        size = np.array([len(w) for w in words])
        ends = np.cumsum(size + 1) - 1
        start = np.full(ends[-1] + 1, _END, np.int64)
        inside = np.ones(len(start), bool)
        inside[ends] = False
        start[inside] = self.first[np.frombuffer(b"".join(words), np.uint8)]

        pair = np.where(inside[:-1] & inside[1:], start[:-1] << 32 | start[1:], -1)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        found = np.flatnonzero(self.pairs[at] == pair)
        made = self.made[at[found]]
        order = np.argsort(made, kind="stable")
        made, found = made[order], found[order]
        cuts = np.flatnonzero(np.diff(made, prepend=-1, append=-1)) if len(made) else np.zeros(1, np.int64)
        places = {int(made[a]): found[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])}

        token, merges, ends = start.tolist(), self.merges, ends.tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        waiting = list(places)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            here = places.pop(rank)
            here.sort()
            later, word_end = [], -1
            for i in here:
                if i < word_end:
                    later.append(i)
                    continue
                j = after[i]
                if token[i] < 0 or merges.get(token[i] << 32 | token[j]) != rank:
                    continue
                token[i], token[j] = rank, _GONE
                k = after[i] = after[j]
                before[k] = i
                for a, b in ((before[i], i), (i, k)):
                    new = merges.get(token[a] << 32 | token[b])
                    if new is not None:
                        if new in places:
                            places[new].append(a)
                        else:
                            places[new] = [a]
                            heapq.heappush(waiting, new)
                        if new < rank:
                            # It comes before the word's other places of this rank.
                            word_end = ends[bisect(ends, i)]
            if later:
                places[rank] = later
                heapq.heappush(waiting, rank)
        ids = np.array(token, np.int64)
        ids = ids[ids != _GONE]
        ends = np.flatnonzero(ids == _END)
        packed, at = ids.astype("<u4").tobytes(), (4 * ends).tolist()
        return [packed[a:b] for a, b in zip([0, *[e + 4 for e in at[:-1]]], at)]


def _newer_characters() -> dict[int, str]:
    """Letters and digits of newer Unicode versions, which tiktoken's splitter still takes for symbols.

    Each is mapped to a symbol. Which ones they are depends on the installed versions, so
    tiktoken is asked: a character is a letter if it forms one word, and so one token, with "a"."""
    import unicodedata

    import regex
    import tiktoken

    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    recent = [c for c in regex.findall(r"[\p{L}\p{N}]", everything) if unicodedata.category(c) == "Cn"]
    ranks = {bytes([b]): b for b in range(256)}
    for c in recent:
        ranks[("a" + c).encode()], ranks[("1" + c).encode()] = len(ranks), len(ranks) + 1
    probe = tiktoken.Encoding("probe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return {ord(c): "#" for c in recent if all(len(probe.encode_ordinary(x + c)) > 1 for x in "a1")}


def _plain_pattern(newer: dict[int, str]) -> re.Pattern:
    """SPLIT for texts of two-byte characters, with its classes written out, which matches much faster."""
    import regex

    two_bytes = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))

    def ranges(kind: str) -> str:
        found = {ord(c) for c in regex.findall(kind, two_bytes)} - newer.keys()
        edges = sorted(c for c in found if c - 1 not in found), sorted(c for c in found if c + 1 not in found)
        return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in zip(*edges))

    letter, number, space = map(ranges, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


def _tokens(path: str) -> dict[int, bytes]:
    return {n: token for token, n in read_ranks(path).items()}


_loaded: dict = {}


def _load(kind: Callable, name: str):
    """What `kind` makes of a vocabulary file, once for each Python worker."""
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
    if (kind, path) not in _loaded:
        _loaded[kind, path] = kind(path)
    return _loaded[kind, path]


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of every row: the text's token ids as packed little-endian unsigned 32-bit numbers.

    They are the ids that tiktoken gives without special tokens. A null or empty text has none;
    a null id stays null, and repeated rows stay repeated. `ranks` is the vocabulary file's name
    in the folder TOKENIZER_DIR of each worker, or a path that all of them can read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _load(BytePairs, ranks)
        for whole in batches:
            for b in slices(whole, "text"):
                words = [vocabulary.split(text) if text else [] for text in b.column("text").to_pylist()]
                vocabulary.learn(set().union(*words))
                ids = [b"".join(map(vocabulary.__getitem__, own)) for own in words]
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: str, ids_col: str = "ids") -> DataFrame:
    """The rows with the column of packed ids replaced by `decoded`, the bytes that they stand for.

    Bytes, as ids needn't end where characters do. Null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _load(_tokens, ranks)
        for b in batches:
            read = lambda ids: None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
            decoded = pa.array([read(ids) for ids in b.column(ids_col).to_pylist()], pa.binary())
            kept = [c for c in b.schema.names if c != ids_col]
            yield pa.RecordBatch.from_arrays([*[b.column(c) for c in kept], decoded], [*kept, "decoded"])

    kept = [f for f in encoded.schema.fields if f.name != ids_col]
    return encoded.mapInArrow(run, T.StructType([*kept, T.StructField("decoded", T.BinaryType())]))
