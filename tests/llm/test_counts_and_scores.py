"""Quality counts, language-model scores, personal data and toxicity against plain versions."""

import collections
import math
import random
import re
import time
import zlib

import numpy as np
import pytest

from goldvein.llm import interpolation, pii, toxicity
from goldvein.llm.quality import kneser_ney, quality

from .conftest import TEXTS

WORD = "[^\x20\x09-\x0d]+"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_counts(docs):
    found = {r.doc_id: r for r in quality(docs).collect()}
    assert found.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        text = text or ""
        w = re.findall(WORD, text)
        windows = collections.Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (r.base_failed and r.kept)


@pytest.mark.parametrize("edits", [0, 1, 12])
def test_copies_do_not_narrow_a_language(spark, edits):
    # Made-up sentences; 80 % of the German ones are copies of one text, with some words changed.
    rng = np.random.default_rng(4)
    vocabulary = ["".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(400)]
    say = lambda: rng.choice(vocabulary, 60).tolist()
    rows, copied = [(i, " ".join(say()), "de" if i < 60 else "en") for i in range(360)], say()
    for i in range(240):
        text = copied[:]
        for place in rng.choice(60, edits, replace=False):
            text[place] = rng.choice(vocabulary)
        rows.append((1000 + i, " ".join(text), "de"))
    kept = {r.doc_id for r in quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert len(kept & set(range(60))) >= 58 and len(kept & set(range(60, 360))) >= 290


def test_garbled_text_of_any_script_is_rejected(spark):
    """Made-up Russian and Greek sentences; each garbled one has the same word lengths as clean ones."""
    rng = random.Random(8)
    rows = []
    for lang, vocabulary in (("ru", "дом стоит на берегу тихой реки где растут старые деревья и поют птицы каждое утро летом"),
                             ("el", "το σπίτι στέκει στην όχθη του ήσυχου ποταμού όπου μεγαλώνουν παλιά δέντρα και πουλιά")):
        letters = sorted(set(vocabulary) - {" "})
        for i in range(200):
            text = " ".join(rng.choices(vocabulary.split(), k=80))
            bad = i % 20 == 0
            rows.append((len(rows), "".join(c if c == " " else rng.choice(letters) for c in text) if bad else text, lang, bad))
    found = quality(spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")).collect()
    kept = {r.doc_id for r in found if r.kept}
    assert not kept & {r[0] for r in rows if r[3]}
    assert len(kept) >= 370


def test_kneser_ney_sums_to_one():
    rng = np.random.default_rng(5)
    code, n = np.unique(rng.zipf(1.3, 20_000) % (1 << 20), return_counts=True)
    model = kneser_ney(code, n)
    for context in (code[0] >> 5, code[len(code) // 2] >> 5, 12345):
        assert sum(10 ** model.score(np.arange(32) + (int(context) << 5))) == pytest.approx(1, abs=1e-6)


def test_word_scores(docs):
    found = {r.doc_id: r for r in interpolation.scores(docs).collect()}
    tokens = {i: [*re.findall(WORD, lowered(t)), None] for i, t in TEXTS.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in TEXTS}
    count = collections.Counter(w for i in TEXTS if not held[i] for w in tokens[i])
    total = sum(count.values())
    for i, own in tokens.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own), sum(w in count for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own))
        assert r.score < 0


def test_interpolated_score_against_plain_counts(spark):
    """Made-up texts, with null and repeated ids and a repeated row."""
    rng = random.Random(3)
    rows = [(None if i % 50 == 7 else i % 180, " ".join(rng.choices("the cat sat on a mat and the dog ran".split(), k=rng.randint(0, 30)))) for i in range(200)]
    rows.append(rows[0])
    found = interpolation.scores(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert collections.Counter((r.doc_id, r.n_tokens) for r in found) == collections.Counter((i, len(t.split()) + 1) for i, t in rows)

    kind = lambda i: {2: "held", 3: "deleted"}.get(zlib.crc32(b"" if i is None else str(i).encode()) % 7, "learned")
    padded = lambda t: ["<", "<", *t.split(), ">"]

    def estimates(kinds):
        seen, before = collections.Counter(), collections.Counter()
        for i, t in rows:
            w = padded(t)
            for k in range(2, len(w)) if kind(i) in kinds else ():
                seen.update([tuple(w[k - j : k + 1]) for j in range(3)])
                before.update([tuple(w[k - j : k]) for j in range(3)])
        return lambda w, k: ([seen[tuple(w[k - j : k + 1])] / max(before[tuple(w[k - j : k])], 1) for j in range(3)], [before[tuple(w[k - j : k])] for j in (1, 2)])

    vocabulary = {w for i, t in rows if kind(i) != "held" for w in [*t.split(), ">"]}

    def table(at, texts):
        p, bucket = [], []
        for t in texts:
            w = padded(t)
            for k in range(2, len(w)):
                own, contexts = at(w, k)
                p.append([1 / (len(vocabulary) + 1), *own])
                bucket.append(int(interpolation.bucket_of(*(np.array([n]) for n in contexts))[0]))
        return np.array(p), np.array(bucket)

    p, bucket = table(estimates({"learned"}), [t for i, t in rows if kind(i) == "deleted"])
    weights = interpolation.fitted(bucket, p, np.ones(len(p)))
    whole = estimates({"learned", "deleted"})
    wanted = collections.defaultdict(list)
    for i, t in rows:
        p, bucket = table(whole, [t])
        wanted[i].append(np.log10((weights[bucket] * p).sum(axis=1)).sum())
    got = collections.defaultdict(list)
    for r in found:
        got[r.doc_id].append(r.score)
    for i, own in wanted.items():
        assert sorted(got[i]) == pytest.approx(sorted(own), rel=0.02)  # Weights are learned from summed estimates.


def test_mixture_weights_prefer_the_better_estimate():
    bucket = np.full(100, interpolation.bucket_of(np.array([9]), np.array([5]))[0])
    weights = interpolation.fitted(bucket, np.tile([0.001, 0.01, 0.1, 0.9], (100, 1)), np.full(100, 50.0))
    assert weights.sum(axis=1) == pytest.approx(1) and weights[bucket[0], 3] > 0.9
    assert (weights[interpolation.bucket_of(np.array([0]), np.array([0]))[0], 2:] == 0).all()


def test_personal_data():
    # All of these are invented or are published example numbers.
    text = "é mail ann.b@example.com, host 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 or 4111 1111 1111 1112; call +1 (555) 010-9999"
    found = [(k, text[a:b]) for k, a, b, _, sure in pii.spans(text) if sure]
    assert found == [("email", "ann.b@example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert [k for k, *_ in pii.spans("iban GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert not pii.spans("iban GB82 WEST 1234 5698 7654 33")
    assert [k for k, *_ in pii.spans("pay by amex card 378282246310005 today")] == ["card"]
    assert not pii.spans("part 378282246310005 in stock") and not pii.spans("")


@pytest.mark.parametrize("after", ["", " BIC COBADEFF", " 2024", " GB82 WEST 1234 5698 7654 32", ". Next", " Der Rest"])
@pytest.mark.parametrize("before", ["", "AB12 ", "REF 77 "])
def test_account_numbers_between_capitals(before, after):
    # Published example numbers, with made-up words around them.
    own = "DE89 3704 0044 0532 0130 00"
    text = f"{before}{own}{after}"
    wanted = [own] + [after[1:]] * after.startswith(" GB")
    assert [text[a:b] for kind, a, b, *_ in pii.spans(text) if kind == "iban"] == wanted


def test_long_words_take_linear_time():
    """Made-up text: words of a million characters beside an address."""
    text = "x" * 1_000_000 + " " + "1" * 1_000_000 + " . ann@example.org 10.0.0.7"
    start = time.process_time()
    assert [(k, text[a:b]) for k, a, b, *_ in pii.spans(text)] == [("email", "ann@example.org"), ("ip", "10.0.0.7")]
    assert time.process_time() - start < 20  # Starting anew at each character would take half an hour.


@pytest.mark.parametrize("kind, pattern", [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
])
def test_addresses_are_the_leftmost_matches(kind, pattern):
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choices("a1.@- _+é2" if kind == "email" else "12.. 3.a", k=30))
        wanted = [m.span() for m in re.finditer(pattern, text) if kind == "email" or all(int(p) <= 255 for p in m[0].split("."))]
        assert [(a, b) for k, a, b, *_ in pii.spans(text) if k == kind] == wanted, text


def test_personal_data_rows(docs):
    assert {r.doc_id: r.spans for r in pii.find_pii(docs).collect()} == dict.fromkeys(TEXTS, [])


def test_toxicity_on_texts_not_seen(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(400):
        words = rng.choice([f"w{k}" for k in range(300)], 40).tolist()
        rude, loud = i % 4 == 0, i % 3 == 0
        rows.append((i, " ".join(words + ["grumble", "snarl"] * rude + ["shout"] * loud), int(rude), int(loud)))
    all_ = spark.createDataFrame(rows, "doc_id long, text string, rude int, loud int")
    chain = toxicity.train(all_, all_.where("doc_id < 300").drop("text"), ["loud", "rude"])
    found = toxicity.score(all_.where("doc_id >= 300"), chain, ["loud", "rude"]).join(all_.toDF("doc_id", "text", "is_rude", "is_loud"), "doc_id").collect()
    assert sum((r.rude > 0.5) == r.is_rude for r in found) >= 97 and sum((r.loud > 0.5) == r.is_loud for r in found) >= 97


def test_empty_tables(no_docs):
    assert quality(no_docs).count() == 0
    assert interpolation.scores(no_docs).count() == 0
    assert pii.find_pii(no_docs).count() == 0
    labels = no_docs.selectExpr("doc_id", "1 as toxic")
    assert toxicity.score(no_docs, toxicity.train(no_docs, labels, ["toxic"]), ["toxic"]).count() == 0
