"""Packing and sharding: round trips and their balance."""

import collections
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from goldvein.llm import hilbert, packing

from .conftest import TEXTS

VOCABULARY = "word_bpe_49k.json"


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), max_size=30))
def test_plan_uses_every_piece_once(counts):
    used = collections.Counter()
    for lengths, times in packing.plan(counts, 64):
        assert sum(lengths) <= 64 and times > 0
        for length in lengths:
            used[length] += times
    assert used == counts


def test_plan_fills_gaps_exactly():
    plan = packing.plan({4000: 2, 96: 1, 50: 1, 46: 1, 2000: 3, 1000: 1, 1096: 1})
    assert sum(times for _, times in plan) == 4


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    rows = packing.pack(packing.token_pieces(docs, VOCABULARY, 64), 64).collect()
    texts, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        texts[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in TEXTS.items():
        assert [x for _, p in sorted(texts[i].items()) for x in p] == full.encode(text or "", add_special_tokens=False).ids + [1]
    for own in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 64


def test_words_have_the_tokenizers_ids():
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    for w in ("The", "naïve.", "ÉTÉ!?", "can't", "I'LL", "x1y22", "ΣΑΣ", "ﬁn", "a b", "<b>", "ß", "İ"):
        assert np.frombuffer(words[w.encode()], np.uint32).tolist() == words.tokenizer.encode(w, add_special_tokens=False).ids


def test_words_learned_together_have_the_same_ids():
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    some = ["The", "naïve.", "ÉTÉ!?", "can't", "unbelievably$$$", "a", "a|<>", "x" * 40, "Zürich-", "thing_", "b\\", "4.", "", "q]^`~"]
    words.learn([w.encode() for w in some])
    assert {b"The", b"unbelievably$$$", b"a|<>", b"thing_"} <= words.keys()
    for w in some:
        assert np.frombuffer(words[w.encode()], np.uint32).tolist() == words.tokenizer.encode(w, add_special_tokens=False).ids


def test_hilbert_steps_to_a_neighbour(spark):
    cells = [(x, y, z) for x in range(8) for y in range(8) for z in range(8)]
    df = hilbert.hilbert_index(spark.createDataFrame(cells, "x int, y int, z int"), ["x", "y", "z"], "at", 3)
    path = [(r.x, r.y, r.z) for r in sorted(df.collect(), key=lambda r: r["at"])]
    assert sorted(r["at"] for r in df.collect()) == list(range(512))
    assert all(sum(abs(p - q) for p, q in zip(a, b)) == 1 for a, b in zip(path, path[1:]))


def test_a_filter_on_one_value_skips_shards(spark):
    """Smallest and largest values must rule out most shards; every fourth row is of one hot source."""
    rows = [(i, "hot" if i % 4 == 0 else f"source {i % 10}", i * 7919 % 1000) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size int")
    ranges = hilbert.hilbert_shards(df, ["source", "size"], 40, ["doc_id"]).groupBy("shard").agg(F.min("source"), F.max("source")).collect()
    sources = {r[1] for r in rows}
    assert sum(low <= s <= high for s in sources for _, low, high in ranges) < 0.5 * 40 * len(sources)


def test_shards(spark, docs, scratch):
    placed = hilbert.hilbert_shards(docs.select("doc_id", "lang", "part"), ["doc_id", "lang", "part"], 5, ["doc_id"])
    rows = collections.defaultdict(list)
    for r in placed.collect():
        rows[r.shard].append(r.slot)
    assert sorted(map(len, rows.values())) == [2, 2, 3, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in rows.values())
    hilbert.write_shards(docs, placed, "doc_id", f"{scratch}/shards")
    assert {r.doc_id: r.text for r in spark.read.parquet(f"{scratch}/shards").collect()} == TEXTS


def test_empty_tables(no_docs):
    assert hilbert.hilbert_shards(no_docs, ["doc_id", "lang"], 5, ["doc_id"]).count() == 0
    assert packing.pack(packing.token_pieces(no_docs, VOCABULARY)).count() == 0


def test_cells_of_text_hold_equal_shares_of_all_rows(spark):
    df = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"))
    sizes = df.groupBy(hilbert.quantised(df, "name").alias("cell")).count().collect()
    assert len(sizes) == 32 and all(abs(r["count"] - 625) <= 1 for r in sizes)
