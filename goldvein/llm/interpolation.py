"""Language-model scores with deleted interpolation.

A word's probability after the two before it mixes four estimates: how often it followed both,
how often it followed the last one, how often it occurs at all, and an equal share for each known
word and one for all unknown ones.
How much each counts depends on how often the two contexts were seen: contexts fall into buckets
by frequency, and each bucket's weights are learned by expectation-maximisation on texts that the
counts left out.

The counts cover all training texts and grow with them, so no task holds them. Texts are stored in
slices as numbered words. Each slice sends its different n-grams, dealt out by hash, and gets their
counts back, so a frequent n-gram costs one item a slice. Beside the score stands that of a plain
add-one word model."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldvein.llm import packed
from goldvein.llm.scratch import Scratch
from goldvein.llm.text import mix, per_text, slices, utf8, words

#: Texts are dealt by crc32 of their id; the first remainder of 7 is never learned from, and the
#: second is left out of the counts while the weights are learned.
FOLDS, TEST_FOLD, DELETED_FOLD = 7, 2, 3
LEARNED, DELETED, HELD_OUT = 0, 1, 2
EM_STEPS = 30
SLICE_BYTES = 1 << 22
#: Words are hashed in smaller runs, as that takes many times a text's bytes.
HASHED_BYTES = 1 << 19
#: Frequency buckets of each of the two contexts; the first is for contexts never seen.
BUCKETS = 8

END_OF_TEXT, START = np.uint64(0x0E0F7E87), np.uint64(0x57A27)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def kinds(ids: pa.Array) -> np.ndarray:
    """Whether each text is learned from, left out at first, or held out; a null id counts as an empty one."""
    fold = np.array([zlib.crc32(b"" if i is None else str(i).encode()) % FOLDS for i in ids.to_pylist()], np.int64)
    return np.where(fold == TEST_FOLD, HELD_OUT, np.where(fold == DELETED_FOLD, DELETED, LEARNED))


def tokens_of(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of tokens, and the hashes of all tokens: the words, then one end for each text."""
    w = words(*utf8(rows.column("text")))
    doc = np.concatenate([w.doc, np.arange(rows.num_rows)])
    h = np.concatenate([w.hash, np.full(rows.num_rows, END_OF_TEXT)])
    return np.bincount(doc, minlength=rows.num_rows), h[np.argsort(doc, kind="stable")]


CODED = "slice long, kind int, ids array<long>, sizes binary, vocabulary binary, low binary, high binary"


def coded_texts(rows: DataFrame) -> DataFrame:
    """Texts in slices of one kind: their ids and sizes in tokens, the hashes of the slice's different
    words, and every token as a number into these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            kind = kinds(batch.column("doc_id"))
            for k in np.unique(kind).tolist():
                for own in slices(batch.filter(pa.array(kind == k)), "text", SLICE_BYTES):
                    sizes, h = (np.concatenate(a) for a in zip(*map(tokens_of, slices(own, "text", HASHED_BYTES))))
                    vocabulary, token = np.unique(h, return_inverse=True)
                    cells = [sizes.astype(np.int32), vocabulary,
                             (token & 0xFFFF).astype(np.uint16), (token >> 16).astype(np.uint16)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([k], pa.int32()), pa.array([own.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                         *(pa.array([c.tobytes()], pa.binary()) for c in cells)], [c.split()[0] for c in CODED.split(", ")])
                    number += 1

    return rows.mapInArrow(run, CODED)


class Slice(NamedTuple):
    """One slice's texts as numbered words, with its different n-grams of two and three words.

    `pair` and `triple` tell each token's n-gram, as an index into `grams`."""

    sizes: np.ndarray
    vocabulary: np.ndarray
    token: np.ndarray
    grams: np.ndarray
    times: np.ndarray
    pair: np.ndarray
    triple: np.ndarray

    @staticmethod
    def read(row: dict) -> Slice:
        of = lambda name, kind: np.frombuffer(row[name], kind)
        sizes, vocabulary = of("sizes", np.int32), of("vocabulary", np.uint64)
        token = of("low", np.uint16) | of("high", np.uint16).astype(np.int64) << 16
        first = np.cumsum(sizes) - sizes
        h = vocabulary[token]
        last, before = (np.full(len(h), START) for _ in range(2))
        last[1:] = h[:-1]
        last[first] = START
        before[1:] = last[:-1]
        before[first] = START
        pair = mix(last * _ODD + h)
        triple = mix((mix(before * _ODD + last) + np.uint64(1)) * _ODD + h)
        grams, where, times = np.unique(np.concatenate([pair, triple]), return_inverse=True, return_counts=True)
        return Slice(sizes, vocabulary, token, grams, times, where[: len(h)], where[len(h) :])

    def dealt(self, n_parts: int) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Order and edges by target partition, of the words and of the n-grams."""
        part = lambda h: ((h & np.uint64(0xFFFFFF)) % np.uint64(n_parts)).astype(np.int64)
        return packed.by_part(part(self.vocabulary), n_parts), packed.by_part(part(self.grams), n_parts)


DEALT = "part int, slice long, kind int, words binary, word_n binary, word_n_high binary, low binary, high binary, gram_n binary, gram_n_high binary"
COUNTED = "slice long, kind int, part int, word_n binary, word_n_high binary, word_learned binary, word_learned_high binary, " \
          "gram_n binary, gram_n_high binary, gram_learned binary, gram_learned_high binary, tokens long, learned long, different long"


def _count_blobs(n: np.ndarray, edges: np.ndarray) -> list[pa.Array]:
    """Counts as their lowest bytes and the rest, which is nearly always zero and so takes hardly any space."""
    return [packed.blobs(n.astype(np.uint8), edges), packed.blobs((n >> 8).astype(np.uint32), edges)]


def _counts(rows: list[pa.RecordBatch], name: str) -> np.ndarray:
    return packed.unpacked(rows, name, np.uint8) | packed.unpacked(rows, f"{name}_high", np.uint32) << np.uint32(8)


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def counted(coded: DataFrame, n_parts: int) -> DataFrame:
    """For every slice and partition, how often the slice's words and n-grams occur in all training texts.

    Rows without a slice hold each partition's totals. N-grams are told apart by 40 bits of their
    hash beside the partition's own, words by all 64."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                own = Slice.read(row)
                (w, w_at), (g, g_at) = own.dealt(n_parts)
                times = np.bincount(own.token, minlength=len(own.vocabulary))
                gram = own.grams[g]
                some = pa.array((np.diff(w_at) > 0) | (np.diff(g_at) > 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n_parts, dtype=np.int32)), pa.array(np.full(n_parts, row["slice"])), pa.array(np.full(n_parts, row["kind"], np.int32)),
                     packed.blobs(own.vocabulary[w], w_at), *_count_blobs(times[w], w_at), packed.blobs((gram >> np.uint64(24)).astype(np.uint32), g_at),
                     packed.blobs((gram >> np.uint64(56)).astype(np.uint8), g_at), *_count_blobs(own.times[g], g_at)], _names(DEALT)).filter(some)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if b.num_rows]
        if not got:
            return
        kind = np.concatenate([b.column("kind").to_numpy() for b in got])
        rows = pa.Table.from_batches(got).select(["slice", "kind", "part"]).combine_chunks()
        read = lambda name, dtype: packed.unpacked(got, name, dtype)
        sizes = lambda name, width: np.concatenate([np.diff(np.frombuffer(b.column(name).buffers()[1], np.int32)[b.column(name).offset :][: b.num_rows + 1]) for b in got]) // width

        def totals(key: np.ndarray, n: np.ndarray, size: np.ndarray) -> tuple[list[pa.Array], list[int]]:
            """Blobs of each item's count in all texts, and in the learned ones; and totals of both, and of different keys."""
            of = np.repeat(kind.astype(np.uint8), size)
            every, learned, sums = np.empty(len(key), np.uint32), np.empty(len(key), np.uint32), np.zeros(3, np.int64)
            for share in range(8):  # An eighth of the keys at a time keeps the working arrays small.
                at = np.flatnonzero(key & np.uint64(7) == share)
                different, where = np.unique(key[at], return_inverse=True)
                n_learned, n_deleted = (np.bincount(where, n[at] * (of[at] == k), minlength=len(different)).astype(np.int64) for k in (LEARNED, DELETED))
                every[at], learned[at] = (n_learned + n_deleted)[where], n_learned[where]
                sums += (n_learned + n_deleted).sum(), n_learned.sum(), np.count_nonzero(n_learned + n_deleted)
            edges = np.concatenate([[0], np.cumsum(size)])
            # Only texts left out at first need the counts without them.
            needed = np.concatenate([[0], np.cumsum(np.where(kind == DELETED, size, 0))])
            return [*_count_blobs(every, edges), *_count_blobs(learned[of == DELETED], needed)], sums.tolist()

        of_words, numbers = totals(read("words", np.uint64), _counts(got, "word_n"), sizes("words", 8))
        gram = read("low", np.uint32) | read("high", np.uint8).astype(np.uint64) << np.uint64(32)
        of_grams, _ = totals(gram, _counts(got, "gram_n"), sizes("low", 4))
        none = pa.nulls(len(kind), pa.int64())
        yield pa.RecordBatch.from_arrays([*(rows.column(c).chunk(0) for c in ("slice", "kind", "part")), *of_words, *of_grams, none, none, none], _names(COUNTED))
        yield pa.RecordBatch.from_arrays([pa.array([None], t) for t in (pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 8)] + [pa.array([n]) for n in numbers], _names(COUNTED))

    return coded.mapInArrow(deal, DEALT).repartitionById(n_parts, "part").mapInArrow(count, COUNTED)


class Estimates(NamedTuple):
    """Every token's four estimates (equal share, word, after one word, after two), its bucket and its word's count."""

    p: np.ndarray
    bucket: np.ndarray
    n: np.ndarray

    @staticmethod
    def of(own: Slice, counts: pa.Table, n_parts: int, tokens: int, different: int, which: str) -> Estimates:
        counts = counts.sort_by("part").combine_chunks().to_batches()
        dealt = []
        for (order, _), name in zip(own.dealt(n_parts), ("word", "gram")):
            n = np.empty(len(order), np.int64)
            n[order] = _counts(counts, f"{name}_{which}")
            dealt.append(n)
        word_n, gram_n = dealt
        n, pair, triple = word_n[own.token], gram_n[own.pair], gram_n[own.triple]
        first = np.cumsum(own.sizes) - own.sizes
        # A text's first word follows its start, which was seen as often as an end.
        one, two = np.empty_like(n), np.empty_like(n)
        one[1:], two[1:] = n[:-1], pair[:-1]
        one[first] = two[first] = n[first + own.sizes - 1]
        p = np.column_stack([np.full(len(n), 1 / (different + 1)), n / max(tokens, 1), pair / np.maximum(one, 1), triple / np.maximum(two, 1)])
        return Estimates(p, bucket_of(one, two), n)


def bucket_of(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The bucket of contexts of one and of two words that were seen so often."""
    level = lambda n, step: np.where(n > 0, np.minimum(1 + np.log2(np.maximum(n, 1)) // step, BUCKETS - 1), 0).astype(np.int64)
    return level(one, 3) * BUCKETS + level(two, 1)


def fitted(bucket: np.ndarray, p: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Each bucket's mixture weights, learned from estimates `p` that were met `n` times."""
    # An estimate after a context never seen gets no weight.
    usable = np.ones((BUCKETS, BUCKETS, 4))
    usable[0, :, 2] = usable[:, 0, 3] = 0
    usable = usable.reshape(-1, 4)
    weights = usable / usable.sum(axis=1, keepdims=True)
    for _ in range(EM_STEPS):
        share = weights[bucket] * p
        share *= (n / np.maximum(share.sum(axis=1), 1e-300))[:, None]
        # One imagined count for each estimate keeps every weight above zero.
        weights = (np.column_stack([np.bincount(bucket, share[:, k], minlength=BUCKETS**2) for k in range(4)]) + 1.0) * usable
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def _weights(coded: DataFrame, counts: DataFrame, n_parts: int, learned: int, different: int) -> np.ndarray:
    """Mixture weights from the texts left out of the counts.

    Tokens with about the same estimates are summed first: at most 2**19 sums reach the driver."""

    def gather(left: pa.Table, right: pa.Table) -> pa.Table:
        own = Estimates.of(Slice.read(left.to_pylist()[0]), right, n_parts, learned, different, "learned")
        level = lambda k, step, most: np.minimum(-np.log2(np.maximum(own.p[:, k], 1e-300)) // step, most - 1).astype(np.int64)
        cell = (own.bucket * 32 + level(1, 1, 32)) * 256 + level(2, 1, 16) * 16 + level(3, 0.5, 16)
        cells, where = np.unique(cell, return_inverse=True)
        return pa.table({"cell": cells, "n": np.bincount(where).astype(float)} | {f"p{k}": np.bincount(where, own.p[:, k]) for k in range(4)})

    left, right = (t.where(F.col("kind") == DELETED).groupBy("slice") for t in (coded, counts))
    found = left.cogroup(right).applyInArrow(gather, "cell long, n double, p0 double, p1 double, p2 double, p3 double")
    sums = found.groupBy("cell").agg(*[F.sum(c).alias(c) for c in ("n", "p0", "p1", "p2", "p3")]).toArrow()
    n = sums.column("n").to_numpy()
    return fitted(sums.column("cell").to_numpy() >> 13, np.column_stack([sums.column(f"p{k}").to_numpy() for k in range(4)]) / n[:, None], n)


def scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's log10 probability under the interpolated model and under an add-one word model.

    Columns doc_id, held_out (not learned from), n_tokens (words and one end), n_known (those that
    training texts have), train_tokens, base_score and score. A null text is empty: just an end.
    Every row gets its own result, also where ids are null or repeat; other columns are ignored."""
    scratch, n_parts = Scratch(docs.sparkSession), packed.partitions(docs)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    coded = scratch.save(coded_texts(rows))
    counts = scratch.save(counted(coded, n_parts), free_shuffles=True)
    totals = counts.where("slice is null").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "learned", "different")]).first()
    tokens, learned, different = totals
    counts = counts.where("slice is not null").drop("tokens", "learned", "different")
    weights = _weights(coded, counts, n_parts, learned, different)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        own = Slice.read(row)
        found = Estimates.of(own, right, n_parts, tokens, different, "n")
        at = np.concatenate([[0], np.cumsum(own.sizes)])
        n = len(own.sizes)
        return pa.table({
            "doc_id": pa.array(row["ids"], pa.int64()), "held_out": np.full(n, row["kind"] == HELD_OUT), "n_tokens": own.sizes.astype(np.int64),
            "n_known": per_text(found.n > 0, at), "train_tokens": np.full(n, tokens),
            "base_score": per_text(np.log10(found.n + 1.0), at) - own.sizes * np.log10(tokens + different + 1.0),
            "score": per_text(np.log10(np.maximum((weights[found.bucket] * found.p).sum(axis=1), 1e-300)), at)})

    scored = coded.groupBy("slice").cogroup(counts.drop(*[c for c in counts.columns if "learned" in c]).groupBy("slice")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    result = Scratch(docs.sparkSession).save(scored)
    scratch.drop()
    return result
