"""Exact self-join of texts on the Jaccard similarity of their word shingles.

The join is size-aware. A small set is looked up by subsets of a fixed size (pairs of
shingles), a large one by the inverted lists of single shingles, and the boundary is the
size up to which enumerating pairs makes no more rows than the inverted lists of all sets.
Both use only a set's rarest shingles, as many as two similar sets must share some of.

Before that, one exact count removes nearly all texts: a shingle that no other text has
can't be in any intersection, so a text with too many of those has no partner. Only its
links' connected groups leave this module, so a group of near copies costs a number of
verified pairs in proportion to its members wherever one of them resembles the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldvein.llm import packed
from goldvein.llm.components import components
from goldvein.llm.text import distinct_per_doc, mix, shingles, slices, utf8, words
from goldvein.llm.scratch import Scratch

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Two texts link when 4 * intersection >= 3 * union of their shingle sets.
SIMILARITY = (3, 4)
#: Bits of a set's parity sketch, which bounds how much two sets differ.
SKETCH_BITS = 1024
#: Rows of an inverted list that one task compares at once; longer lists are dealt out as pairs of blocks.
BLOCK_ROWS = 4096


def _sets(batch: pa.RecordBatch, text_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, where each text's begin, and a 64-bit id of each text's set."""
    data, at = utf8(batch.column(text_col))
    doc, h = shingles(words(data, at), batch.num_rows, SHINGLE_WORDS)
    h, at = distinct_per_doc(doc, h, batch.num_rows)
    total = np.zeros(len(h) + 1, np.uint64)
    np.cumsum(mix(h ^ np.uint64(0x5BD1E995)), out=total[1:])
    size = np.diff(at)
    return h, at, mix(total[at[1:]] - total[at[:-1]] + size.astype(np.uint64))


def set_ids(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n_shingles, set_id) of every text; texts with equal shingle sets share a set_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, at, key = _sets(part, "text")
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(at)), pa.array(key.view(np.int64))],
                                                 ["doc_id", "n_shingles", "set_id"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def _deal_shingles(n_parts: int):
    """Deal every distinct set's shingles out by hash, with the set's id and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 1 << 22):
                h, at, key = _sets(rows, "text")
                size = np.diff(at)
                once = np.zeros(len(key), bool)
                once[np.unique(key, return_index=True)[1]] = True
                once &= size > 0
                h, doc = h[np.repeat(once, size)], np.repeat(np.flatnonzero(once), size[once])
                part = (h & np.uint64(0xFFFF)) % np.uint64(n_parts)
                order, edges = packed.by_part(part, n_parts)
                h, doc = h[order], doc[order]
                new = packed.runs(doc, part[order])
                cuts = np.searchsorted(new, edges)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n_parts, dtype=np.int32)), packed.blobs(key[doc[new[:-1]]], cuts),
                     packed.blobs(size[doc[new[:-1]]].astype(np.uint32), cuts), packed.blobs(np.diff(new).astype(np.uint32), cuts),
                     packed.blobs((h >> np.uint64(16)).astype(np.uint32), edges), packed.blobs((h >> np.uint64(48)).astype(np.uint16), edges)],
                    ["part", "sets", "sizes", "counts", "low", "high"])

    return run


def _shared_shingles(n_parts: int):
    """Keep the shingles that two or more different sets hold, with how many do, and deal them out by set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = list(batches)
        read = lambda name, kind: packed.unpacked(got, name, kind)
        token = read("low", np.uint32) | read("high", np.uint16).astype(np.uint64) << np.uint64(32)
        count = read("counts", np.uint32)
        sets, size = read("sets", np.uint64), read("sizes", np.uint32)
        del got
        owner = np.repeat(np.arange(len(count), dtype=np.uint32), count)
        order = np.argsort(token)
        at = packed.runs(token[order])
        order = order[np.repeat(np.diff(at) > 1, np.diff(at))]
        token, owner = token[order], owner[order]
        order = np.lexsort((sets[owner], token))
        token, owner = token[order], owner[order]
        first = packed.runs(token, sets[owner])[:-1]
        token, owner = token[first], owner[first]
        at = packed.runs(token)
        holders = np.repeat(np.diff(at), np.diff(at))
        token, owner, holders = (x[holders > 1] for x in (token, owner, holders))
        part = sets[owner] % np.uint64(n_parts)
        order = np.lexsort((sets[owner], part))
        token, owner, holders, part = (x[order] for x in (token, owner, holders, part))
        edges = np.searchsorted(part, np.arange(n_parts + 1))
        new = packed.runs(sets[owner])
        cuts = np.searchsorted(new, edges)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(n_parts, dtype=np.int32)), packed.blobs(sets[owner[new[:-1]]], cuts), packed.blobs(size[owner[new[:-1]]], cuts),
             packed.blobs(np.diff(new).astype(np.uint32), cuts), packed.blobs(token, edges), packed.blobs(holders.astype(np.uint32), edges)],
            ["part", "sets", "sizes", "counts", "tokens", "holders"])

    return run


def _candidate_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the sets together again that share enough with others, their shingles from the rarest on."""
    got = list(batches)
    read = lambda name, kind: packed.unpacked(got, name, kind)
    count = read("counts", np.uint32)
    sets, size = (np.repeat(read(*x), count) for x in (("sets", np.uint64), ("sizes", np.uint32)))
    token, holders = read("tokens", np.uint64), read("holders", np.uint32)
    order = np.argsort(sets, kind="stable")
    at = packed.runs(sets[order])
    share, whole = SIMILARITY
    enough = whole * np.diff(at) >= share * size[order[at[:-1]]].astype(np.int64)
    order = order[np.repeat(enough, np.diff(at))]
    order = order[np.lexsort((token[order], holders[order], sets[order]))]
    sets, size, token = sets[order], size[order], token[order]
    at = packed.runs(sets)
    for a in range(0, len(at) - 1, 2048):
        b = min(a + 2048, len(at) - 1)
        own, edges = token[at[a] : at[b]], at[a : b + 1] - at[a]
        bits = np.repeat(np.arange(b - a) * SKETCH_BITS, np.diff(edges)) + (mix(own) % np.uint64(SKETCH_BITS)).astype(np.int64)
        odd = np.packbits(np.bincount(bits, minlength=(b - a) * SKETCH_BITS) & 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sets[at[a:b]].view(np.int64)), pa.array(size[at[a:b]].astype(np.int64)), packed.lists(own.view(np.int64), edges),
             packed.blobs(odd, np.arange(b - a + 1) * (SKETCH_BITS // 8))], ["set_id", "size", "tokens", "sketch"])


def _closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the pairs that `_compare` finds, the one that differs least for every two groups."""
    found = [np.column_stack([b.column(c).to_numpy() for c in ("differ", "low", "high", "a", "b")]) for b in _compare(batches)]
    if found:
        pairs = np.concatenate(found)
        pairs = pairs[np.lexsort(pairs[:, [4, 3, 0, 2, 1]].T)]
        yield _pair_rows(*pairs[packed.runs(pairs[:, 1], pairs[:, 2])[:-1]].T)


def _pair_rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c, np.int64)) for c in columns], ["differ", "low", "high", "a", "b"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs from one list, not yet connected, that size and sketch allow to be similar."""
    got = [b for b in batches if b.num_rows]
    if not got:
        return
    t = pa.Table.from_batches(got)
    t = t.sort_by([("list", "ascending"), ("x", "ascending"), ("y", "ascending")]).combine_chunks()
    col = lambda name: t.column(name).to_numpy()
    key = packed.runs(col("list"), col("x"), col("y"))
    group = np.repeat(np.arange(len(key) - 1), np.diff(key))
    sets, comp, size, apart, own = (col(c) for c in ("set_id", "component", "size", "unshared", "block"))
    across = col("x") != col("y")
    sketch = packed.unpacked(t.to_batches(), "sketch", np.uint64).reshape(-1, SKETCH_BITS // 64)
    a = np.arange(t.num_rows)
    for step in range(1, int(np.diff(key).max())):
        a = a[a + step < len(group)]
        a = a[group[a] == group[a + step]]
        i = a[(comp[a] != comp[a + step]) & (~across[a] | (own[a] != own[a + step]))]
        for i in np.array_split(i, len(i) // 200_000 + 1):
            j = i + step
            room = (size[i] + size[j]) // 7 - apart[i] - apart[j] - np.abs((size[i] - apart[i]) - (size[j] - apart[j]))
            i, j = i[room >= 0], j[room >= 0]
            differ = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1, dtype=np.int64)
            ok = 7 * (differ + apart[i] + apart[j]) <= size[i] + size[j]
            if ok.any():
                i, j = i[ok], j[ok]
                yield _pair_rows(differ[ok], np.minimum(comp[i], comp[j]), np.maximum(comp[i], comp[j]), np.minimum(sets[i], sets[j]), np.maximum(sets[i], sets[j]))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets really are similar enough."""
    one = sets.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("tokens").alias("tokens_a"))
    two = sets.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("tokens").alias("tokens_b"))
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    share, whole = SIMILARITY
    return (pairs.join(one, "a").join(two, "b")
            .where(common * (share + whole) >= (F.col("size_a") + F.col("size_b")) * share).select("a", "b"))


def _signatures(sets: DataFrame) -> DataFrame:
    """(list, set_id): similar sets meet in at least one list."""
    share, whole = SIMILARITY
    free = F.col("size") - F.ceil(F.col("size") * share / whole) + 1
    sets = sets.select("set_id", "size", free.alias("prefix"), (free - F.col("size") + F.size("tokens")).cast("int").alias("heads"), "tokens")
    # One row for each prefix length up to 64; enumerating pairs never pays beyond.
    costs = sets.groupBy(F.least("prefix", F.lit(64)).alias("prefix")).agg(
        F.sum("heads").alias("singles"), F.sum(F.expr("heads * (heads + 1) / 2")).alias("pairs"), F.max("size").alias("size")).collect()
    budget, boundary, spent = sum(r.singles for r in costs), 0, 0
    for r in sorted(costs, key=lambda r: r.prefix):
        spent += r.pairs
        if spent > budget or r.prefix == 64:
            break
        boundary = r.size
    singles = F.expr("slice(tokens, 1, heads)")
    pairs = F.expr("""flatten(transform(slice(tokens, 1, heads), (t, i) ->
                      transform(slice(tokens, i + 2, greatest(heads - i, 0)), u -> xxhash64(t, u))))""")
    near = F.col("size") * whole >= boundary * share
    light = F.col("size") <= boundary
    none = F.array().cast("array<bigint>")
    return sets.select("set_id", F.explode(F.concat(F.when(near, singles).otherwise(none), F.when(light, pairs).otherwise(none))).alias("list"))


def _open_pairs(rows: DataFrame, sets: DataFrame, known: DataFrame, find, n: int, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of sets that share a list but no known group. Long lists are dealt out as pairs of blocks."""
    about = scratch.save(sets.join(known, F.col("set_id") == F.col("node"), "left")
                         .select("set_id", "size", "sketch", (F.col("size") - F.size("tokens")).alias("unshared"),
                                 F.coalesce("component", "set_id").alias("component")))
    lists = rows.join(about.select("set_id", "component"), "set_id").groupBy("list")
    open_lists = (lists.agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low <> high").select("list", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    return (rows.join(open_lists, "list").withColumn("block", F.expr("pmod(xxhash64(set_id, 1), blocks)"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("x", F.least("block", "other").cast("int")).withColumn("y", F.greatest("block", "other").cast("int"))
            .join(about, "set_id").select("list", "x", "y", "block", "set_id", "component", "size", "unshared", "sketch")
            .repartition(n, "list", "x", "y").mapInArrow(find, "differ long, low long, high long, a long, b long").select("a", "b").distinct())


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every text: the groups that exact Jaccard links connect.

    A text's set is its distinct runs of five words (lower-cased A-Z, split at ASCII white
    space); with one to four words it is the whole sequence. Two texts link when 4 *
    intersection >= 3 * union; component_id is the smallest id reachable by links. A null or
    blank text has an empty set and links with nothing, so it stands alone. Ids should be
    unique; rows that repeat one come back as often. Other columns are ignored."""
    scratch, kept = Scratch(docs.sparkSession), Scratch(docs.sparkSession)
    n = packed.partitions(docs)
    share, whole = SIMILARITY
    text = docs.select(F.col(text_col).alias("text"))
    sets = scratch.save(text.mapInArrow(_deal_shingles(n), "part int, sets binary, sizes binary, counts binary, low binary, high binary")
            .repartitionById(n, "part")
            .mapInArrow(_shared_shingles(n), "part int, sets binary, sizes binary, counts binary, tokens binary, holders binary")
            .repartitionById(n, "part")
            .mapInArrow(_candidate_sets, "set_id long, size long, tokens array<long>, sketch binary"))

    # First each list's members against one of them: that connects most groups of near copies.
    rows = scratch.save(_signatures(sets))
    pivots = rows.groupBy("list").agg(F.min("set_id").alias("a"), F.max("set_id").alias("z")).where("a <> z").drop("z")
    links = scratch.save(_verified(rows.join(pivots, "list").where("set_id <> a").select("a", F.col("set_id").alias("b")).distinct(), sets))

    # Then the closest members of groups that meet in a list, which joins most groups that belong
    # together; and last, exactly, all members that are still apart.
    for find in (_closest, _compare):
        links = scratch.save(links.union(_verified(_open_pairs(rows, sets, components(links), find, n, scratch), sets)))
    groups = components(links)
    scratch.drop()

    members = kept.save(set_ids(docs, id_col, text_col).join(groups, F.col("set_id") == F.col("node"), "left")
               .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("set_id")))
    least = members.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("component_id"))
    return (members.join(least, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
