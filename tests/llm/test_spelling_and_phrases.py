"""Byte-pair ids, spelling variants and collocations, each against a plain version of its definition."""

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest

from goldvein.llm import bytepairs, collocations, queries, spelling
from goldvein.llm.merges import Merges

RANKS = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def tiktoken_encoding():
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=bytepairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def _odd_texts() -> list[str | None]:
    """Made-up texts: long runs, many scripts, characters newer than the splitter, and the special token's name."""
    draw = random.Random(5)
    mixed = ["the", "The", " ", "  ", "\n", "\t", "'s", "été", "über", "пришёл", "的一是", "١٢٣", "½", "😀", "౜", "\U000323b5", "\x1c", "\x85", " ", "<|endoftext|>", "1234", "#!", "aaaa"]
    texts = ["".join(draw.choice(mixed) for _ in range(draw.randrange(60))) for _ in range(200)]
    return [None, "", " ", "x" * 30_000, "ab" * 9_999, *texts]


def test_ids_are_those_of_tiktoken(spark, tiktoken_encoding):
    texts = _odd_texts()
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (3, texts[3])], "doc_id long, text string").repartition(3)
    encoded = bytepairs.encode(docs, RANKS)
    rows = bytepairs.decode(encoded.withColumn("same", encoded.ids), RANKS).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert np.frombuffer(r.same, "<u4").tolist() == tiktoken_encoding.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    assert bytepairs.encode(docs.where("false"), RANKS).count() == 0


def test_short_words_merge_side_by_side():
    """A made-up vocabulary in which "abc" ranks before "ab", so that one merge can call for an earlier one."""
    import tiktoken

    ranks = {bytes([b]): b for b in range(256)} | {t.encode(): 256 + n for n, t in enumerate(["abc", "aa", "ab", "ca", "abab", "bb", "aaa"])}
    plain = tiktoken.Encoding("own", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    pairs = {ranks[t[:cut]] << 32 | ranks[t[cut:]]: n for t, n in ranks.items() for cut in range(1, len(t)) if t[:cut] in ranks and t[cut:] in ranks}
    draw = random.Random(3)
    words = ["".join(draw.choices("abc", k=draw.randrange(1, 14))) for _ in range(2000)]
    found = Merges(pairs, np.arange(len(ranks)), np.arange(256)).replay([w.encode() for w in words])
    # A word that is a token as a whole never gets to its merges.
    assert all(np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(w) for w, ids in zip(words, found) if w.encode() not in ranks)
    assert Merges({}, np.arange(256), np.arange(256)).replay([b"ab", b"c"]) == [np.array(ids, "<u4").tobytes() for ids in ([97, 98], [99])]


def test_round_trip_digests(spark, scratch, tiktoken_encoding):
    spark.createDataFrame([(1, "The same, twice"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    ids = np.array(tiktoken_encoding.encode_ordinary("The same, twice"), "<u4")
    digest = lambda b: hashlib.sha256(b).hexdigest()
    assert sorted(map(tuple, queries.byte_pair_round_trip(spark, scratch).collect())) == [
        (1, len(ids), digest(ids.tobytes()), digest(b"The same, twice")), (2, 0, digest(b""), digest(b""))]


# ------------------------------------------------------------- spelling


def _variants(texts):
    counts = collections.Counter(w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in form.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), words[w], len(near[w]), words[form[w]] if form[w] else None) for w in words}


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL", 100)
    draw = random.Random(3)
    stems = ["".join(draw.choice("abcdeé") for _ in range(draw.randrange(4, 9))) for _ in range(150)]

    def changed(w):
        for _ in range(draw.randrange(3)):
            i = draw.randrange(len(w))
            w = w[:i] + draw.choice(["", "a", "Z", "ÿ", "xx"]) + w[i + draw.randrange(2) :]
        return w

    texts = [" ".join(changed(draw.choice(stems[: draw.randrange(1, 150)])) for _ in range(400)) for _ in range(40)]
    texts += [None, "", "Łódź Łódź, a" + "b" * 400, "a" + "b" * 400, "a" + "b" * 400, ("b" * 400 + ".") * 3, texts[0], "ñandúes×÷ " * 3]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4)
    found = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == _variants(texts)
    assert any(r[1] and r[2] != r[1] for r in found)
    assert spelling.spelling_variants(docs.where("false")).count() == 0


# --------------------------------------------------------- collocations


def _collocations(docs, top):
    totals, f = collections.Counter(), collections.defaultdict(collections.Counter)
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            f[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= 30}
        longer = collections.Counter()
        for p, a in frequent.items():
            for part in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                longer[part] = max(longer[part], a)
        rows = []
        for p, a in frequent.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_tiles_and_coordinates_count_every_pair(monkeypatch):
    monkeypatch.setattr(collocations, "BUSY", 50)
    draw = np.random.default_rng(1)
    units = draw.integers(1, 2**63, 3000).astype(np.uint64)
    pairs, expected, batches = collocations._Pairs(units[:2500]), collections.Counter(), []
    for _ in range(4):
        left, right = (units[(draw.pareto(0.5, 5000) * 20).astype(np.int64) % 3000] for _ in range(2))
        expected.update(zip(left.view(np.int64).tolist(), right.view(np.int64).tolist()))
        pairs.add(left, right)
        if pairs.waiting > 500:
            batches.append(pairs.coordinates())
    assert pairs.tiles and batches
    found = collections.Counter()
    for b in [*batches, *pairs.counted()]:
        for left, right, n in zip(*(c.to_pylist() for c in b.columns)):
            found[left, right] += n
    assert found == expected


def test_collocations_equal_brute_force(spark):
    draw = random.Random(8)
    words = ["of", "The", "the", "new", "york", "times", "ÉTÉ", "été", "a b", "x-1", "in", "spite"]
    fixed = ["New York Times", "in spite of the", "of the", "a a a a a", "york.times", "new\tyork", "in spite\nof"]

    def text():
        return draw.choice([" ", ", ", "  "]).join(draw.choice(fixed) if draw.random() < 0.4 else draw.choice(words) for _ in range(draw.randrange(150)))

    docs = [(draw.choice(["en", "en", "de", None]), text()) for _ in range(150)]
    docs += [("en", None), ("en", ""), ("fr", "only once"), docs[0], docs[0], ("de", "long word " + "y" * 9000)]
    table = spark.createDataFrame([(lang, t, 1) for lang, t in docs], "lang string, text string, key int").repartition(5)
    found = sorted(map(tuple, collocations.collocations(table, top=40).collect()))
    assert found == _collocations(docs, 40) and len(found) > 60
    assert collocations.collocations(table.where("false")).count() == 0


def test_words_that_are_language_codes_stay_apart(spark):
    texts = [("de", "und so und"), ("und", "de la de"), ("en", "de en"), ("de", "en de")]
    docs = [(lang, ". ".join([text] * n)) for n, (lang, text) in enumerate(texts, 31)]
    found = sorted(map(tuple, collocations.collocations(spark.createDataFrame(docs, "lang string, text string")).collect()))
    assert found == _collocations(docs, 2000)
