"""Phrases whose words occur together more often than apart, for each language.

Phrases of n words are counted as pairs of overlapping phrases of n - 1 words that are frequent
themselves, starting from single words. Each task counts its pairs in two ways. The most
frequent units have ranks, and pairs of ranks fall into square tiles: a tile that gets many
pairs is an array of counters, addressed directly. All other pairs are sorted and counted as
coordinates. Spark then adds up the tasks' counts; the frequent pairs are the next turn's units."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from goldvein.llm.scratch import Scratch
from goldvein.llm.text import LOWER, mix, slices, span_hashes, utf8
from goldvein.operators.joins import frequent_values, lookup

#: Words in the longest phrases.
LONGEST = 4
MIN_COUNT = 30
#: Phrases listed for each language.
TOP = 2000
#: A phrase goes where a longer one that holds it has at least this share of its occurrences, in percent.
ABSORBED = 80
#: Units with a rank, and ranks on each side of a tile.
RANKED, TILE = 4096, 1024
#: Pairs of one tile in a run of text from which on it has counters of its own.
BUSY = 4096
#: Pairs that a task sorts at once, and different words that it counts before sending them on.
SORTED, WORDS = 1 << 22, 1 << 20
#: Bits of the filter for frequent units. More units only make it let more pairs through.
FILTER_BITS = 1 << 26

# What each byte is: part of a word, a gap between words, or the end of a piece.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?\n\v\f\r"]] = 2
_WORD = re.compile(rb"[^ \t.,;:!?\n\v\f\r]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of the unit made of two units, or of a word in a language; the sides can't be swapped."""
    return mix(mix(left) * _ODD + right)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}

    def sent() -> Iterator[pa.RecordBatch]:
        for lang, own in counts.items():
            words = pa.array([w.decode() for w in own], pa.string())
            data, at = utf8(words)
            code = span_hashes(*_bytes_of([lang]))
            key = _joined(code, span_hashes(data, at[:-1], at[1:]))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), words, pa.array(key.view(np.int64)), pa.array(list(own.values()), pa.int64())],
                                             ["lang", "phrase", "key", "a"])
        counts.clear()

    for b in batches:
        for lang, text in zip(b.column("lang").to_pylist(), b.column("text").to_pylist()):
            counts.setdefault(lang, Counter()).update(_WORD.findall(text.encode().lower()))
            if sum(map(len, counts.values())) > WORDS:
                yield from sent()
    yield from sent()


def _bytes_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, at = utf8(pa.array(texts, pa.string()))
    return data, at[:-1], at[1:]


def _words(b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The key of every word, and whether the next word continues its piece."""
    data, at = utf8(b.column("text"))
    kind = _KIND[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind == 0
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last = inside[:-1] & ~inside[1:]
    edge = at[(at > 0) & (at < len(data))]
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    doc = np.searchsorted(at, start, "right") - 1
    # Texts count as pieces too, so that no phrase crosses from one to the next.
    piece = np.cumsum(kind == 2)[start] + doc if len(start) else start
    langs = b.column("lang").dictionary_encode()
    code = span_hashes(*_bytes_of(langs.dictionary.to_pylist()))[langs.indices.to_numpy()]
    key = _joined(code[doc], span_hashes(LOWER[data], start, end))
    follows = np.zeros(len(start), bool)
    follows[:-1] = piece[1:] == piece[:-1]
    return key, follows


class _Pairs:
    """Counts of pairs of units, kept in tiles or as sorted coordinates."""

    def __init__(self, ranked: np.ndarray):
        self.ranked, self.order = ranked, np.argsort(ranked)
        self.sorted = ranked[self.order]
        self.tiles: dict[int, np.ndarray] = {}
        self.rest: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def rank(self, key: np.ndarray) -> np.ndarray:
        """The rank of each unit, -1 for those without one."""
        if not len(self.sorted):
            return np.full(len(key), -1)
        at = np.minimum(np.searchsorted(self.sorted, key), len(self.sorted) - 1)
        return np.where(self.sorted[at] == key, self.order[at], -1)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        a, b = self.rank(left), self.rank(right)
        side = RANKED // TILE
        tile = np.where((a >= 0) & (b >= 0), a // TILE * side + b // TILE, side * side)
        loose = np.ones(len(left), bool)
        for t in np.flatnonzero(np.bincount(tile, minlength=side * side)[: side * side] >= BUSY).tolist():
            own = tile == t
            found = np.bincount(a[own] % TILE * TILE + b[own] % TILE, minlength=TILE * TILE).astype(np.int32)
            self.tiles[t] = self.tiles.get(t, 0) + found
            loose &= ~own
        self.rest.append((left[loose], right[loose]))
        self.waiting += len(self.rest[-1][0])

    def coordinates(self) -> pa.RecordBatch:
        """Each different pair outside the tiles with its count, by sorting. Starts anew."""
        left, right = (np.concatenate(side) for side in zip(*self.rest))
        self.rest, self.waiting = [], 0
        # A hash of the pair above its place, so that sorting numbers sorts pairs.
        bits = np.uint64(max(1, len(left)).bit_length())
        below = (np.uint64(1) << bits) - np.uint64(1)
        at = (_joined(left, right) & ~below) | np.arange(len(left), dtype=np.uint64)
        at.sort()
        at &= below
        left, right = left[at], right[at]
        new = np.ones(len(left), bool)
        new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
        begin = np.flatnonzero(new)
        return _rows(left[begin], right[begin], np.diff(np.append(begin, len(left))))

    def counted(self) -> Iterator[pa.RecordBatch]:
        side = RANKED // TILE
        for t, counts in self.tiles.items():
            cell = np.flatnonzero(counts)
            yield _rows(self.ranked[t // side * TILE + cell // TILE], self.ranked[t % side * TILE + cell % TILE], counts[cell])
        if self.rest:
            yield self.coordinates()


def _rows(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n.astype(np.int64))], ["left", "right", "a"])


def _filter(units: DataFrame) -> np.ndarray:
    """A bit for every frequent unit, at a place given by its key: one array of fixed size."""
    words = FILTER_BITS // 64
    place = units.select(F.expr(f"shiftrightunsigned(key, 6) & {words - 1}").alias("word"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
    found = place.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(words, np.int64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bits.view(np.uint64)


def _pair_counts(docs: DataFrame, units: DataFrame, size: int) -> DataFrame:
    """(left, right, a) of all pairs of overlapping units that make phrases of `size` words."""
    ranked = np.array([r.key for r in units.orderBy(F.desc("a"), "key").limit(RANKED).select("key").collect()], np.int64).view(np.uint64)
    bits = _filter(units)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _Pairs(ranked)
        for whole in batches:
            for b in slices(whole, "text"):
                key, follows = _words(b)
                for _ in range(size - 2):
                    key, follows = _joined(key[:-1], key[1:])[follows[:-1]], _still(follows)
                frequent = (bits[(key >> np.uint64(6)) & np.uint64(len(bits) - 1)] >> (key & np.uint64(63))) & np.uint64(1) > 0
                at = np.flatnonzero(follows[:-1] & frequent[:-1] & frequent[1:])
                pairs.add(key[at], key[at + 1])
                if pairs.waiting >= SORTED:
                    yield pairs.coordinates()
        yield from pairs.counted()

    return docs.mapInArrow(run, "left long, right long, a long").groupBy("left", "right").agg(F.sum("a").alias("a"))


def _still(follows: np.ndarray) -> np.ndarray:
    """Of the units that begin at each word with a follower: whether the next such unit overlaps it."""
    at = np.flatnonzero(follows[:-1])
    return follows[at + 1]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        left, right = (b.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
        yield pa.RecordBatch.from_arrays([*b.columns, pa.array(_joined(left, right).view(np.int64))], [*b.schema.names, "key"])


def _lookup(rows: DataFrame, key: str, table: DataFrame, table_key: str, columns: list) -> DataFrame:
    """The rows with columns of the table; keys that very many rows share are spread."""
    hot = frequent_values(rows, {"key": F.col(key)})["key"]
    return lookup(rows, table, F.col(key), F.col(table_key), columns, hot=hot)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's best phrases of 2 to LONGEST words.

    Words are what white space separates, with A-Z in lower case; a phrase never crosses one of
    .,;:!? or a line's end. `a` counts the phrase, `l` and `r` the parts on both sides of its
    weakest cut, `n` all words of the language; score is 2,000,000 a / (l + r), rounded down.
    Phrases under `min_count` don't count, nor do those that mostly occur inside a longer one.
    Null texts have no words; a null language is `und`; repeated rows count as often as they occur."""
    spark = docs.sparkSession
    scratch, result = Scratch(spark), Scratch(spark)
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    words = scratch.save(rows.mapInArrow(_word_counts, "lang string, phrase string, key long, a long").groupBy("lang", "phrase", "key").agg(F.sum("a").alias("a")))
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    units = scratch.save(words.where(F.col("a") >= min_count).withColumn("last", F.col("phrase")))
    levels = [units]
    for size in range(2, LONGEST + 1):
        pairs = scratch.save(_pair_counts(rows, units, size).where(F.col("a") >= min_count))
        pairs = _lookup(pairs, "left", units, "key", ["lang", F.col("phrase").alias("begin")])
        pairs = _lookup(pairs, "right", units, "key", ["last"])
        pairs = pairs.select("left", "right", "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "last", "a")
        keyed = pairs.mapInArrow(_keys, "left long, right long, lang string, phrase string, last string, a long, key long")
        units = scratch.save(keyed.select("lang", "phrase", "key", "a", "last"))
        levels.append(units)

    sized = [u.select("lang", "phrase", "a", F.lit(i + 1).alias("size")) for i, u in enumerate(levels)]
    known = sized[0]
    for own in sized[1:]:
        known = known.union(own)
    # A phrase holds no tab, so this names it together with its language.
    name = lambda phrase: F.concat("lang", F.lit("\t"), phrase)
    known = scratch.save(known.withColumn("name", name(F.col("phrase"))))
    phrases = known.where("size > 1")

    inner = (phrases.where("size > 2").withColumn("part", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))")))
        .groupBy(name(F.col("part")).alias("within")).agg(F.max("a").alias("longer")))
    exact = lambda c: F.col(c).cast("decimal(25,0)")
    left = (phrases.join(inner, F.col("name") == F.col("within"), "left")
            .where(F.col("longer").isNull() | (100 * exact("longer") < ABSORBED * exact("a"))).drop("within", "longer"))

    cuts = left.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = scratch.save(cuts.withColumn("first", name(F.expr("substring_index(phrase, ' ', k)"))).withColumn("rest", name(F.expr("substring_index(phrase, ' ', k - size)"))))
    cuts = _lookup(cuts, "first", known, "name", [F.col("a").alias("l")])
    cuts = _lookup(cuts, "rest", known, "name", [F.col("a").alias("r")])
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(8,0)") * exact("a"), exact("l") + exact("r"))
    best = (cuts.withColumn("score", score.cast("long")).groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    found = result.save(ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
    scratch.drop()
    return found
