"""Quality rules: plain counts, and perplexity bands under an n-gram language model.

The model is a modified Kneser-Ney model of characters, one for each language, from counts
that Spark makes over all texts. Characters of every script count as they are; only A-Z are
lower-cased and digits all count as one. Tasks hold a model as sorted arrays of n-gram codes
with their probabilities, some 50 bytes for each different n-gram of the language. Text that is
too easy to predict (boilerplate, repetition) or too hard (garbled letters, markup, symbol soup)
falls outside its language's band."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldvein.llm.packed import runs
from goldvein.llm.scratch import Scratch
from goldvein.llm.text import IS_SPACE, LOWER, per_text, shingles, slices, span_hashes, utf8, words

ORDER = 4
#: A symbol is a UTF-16 code unit, so the code of ORDER symbols fills 64 bits.
BITS = 16
MIN_WORDS = 10
#: Per cent of words in repeated five-word windows above which a text fails.
MAX_REPEATED = 20
#: Spreads (half the distance between a language's quartiles) that a text may lie from its median.
BELOW, ABOVE = 4.0, 6.0
#: Least spread of a language, as a share of how far all languages' texts spread about their own medians.
LEAST_SPREAD = 0.5
#: Characters at which chance widens a text's allowance by one spread's worth.
SETTLED_CHARS = 400

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

FOLDED = LOWER.copy()
FOLDED[48:58] = ord("0")
FOLDED[IS_SPACE] = ord(" ")
FOLDED[10] = 10


def symbols(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes as symbols, and where each text begins among them and the last ends."""
    raw = FOLDED[data].tobytes()
    texts = [raw[a:b].decode("utf-8", "replace").encode("utf-16-le") for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    return np.frombuffer(b"".join(texts), np.uint16), np.concatenate([[0], np.cumsum([len(t) // 2 for t in texts], dtype=np.int64)])


def grams(units: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The code of the ORDER symbols that end at each symbol; a text starts after line ends."""
    padded = np.full(len(units) + (ORDER - 1) * (len(at) - 1), 10, np.uint64)
    place = np.arange(len(units)) + np.repeat(np.arange(1, len(at)) * (ORDER - 1), np.diff(at))
    padded[place] = units
    code = np.zeros(len(units), np.uint64)
    for k in range(ORDER - 1, -1, -1):
        code = code << BITS | padded[place - k]
    return code


def gram_counts(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """(lang, gram, n) over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                units, at = symbols(*utf8(rows.column("text")))
                langs, which = np.unique(np.array(rows.column("lang").to_pylist(), str), return_inverse=True)
                code, which = grams(units, at), np.repeat(which, np.diff(at))
                for i, lang in enumerate(langs.tolist()):
                    seen, n = np.unique(code[which == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class Model(NamedTuple):
    """A language's n-grams of each order as sorted codes, each with its log10 probability,
    and the contexts' log10 back-off weights likewise."""

    codes: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    bits: int

    def score(self, grams_: np.ndarray) -> np.ndarray:
        """The log10 probability of each n-gram's last symbol after the others."""
        out, left, grams_ = np.zeros(len(grams_)), np.arange(len(grams_)), grams_.astype(np.uint64)
        for order in range(ORDER, 0, -1):
            code = grams_[left] & ((1 << self.bits * order) - 1)
            i = np.minimum(np.searchsorted(self.codes[order - 1], code), len(self.codes[order - 1]) - 1)
            hit = self.codes[order - 1][i] == code
            out[left[hit]] += self.logs[order - 1][i[hit]]
            left, code = left[~hit], code[~hit] >> self.bits
            if len(left):
                i = np.minimum(np.searchsorted(self.contexts[order - 1], code), len(self.contexts[order - 1]) - 1)
                out[left] += np.where(self.contexts[order - 1][i] == code, self.backoffs[order - 1][i], 0.0)
        out[left] -= self.bits * np.log10(2)  # a symbol that the language never had
        return out


def kneser_ney(code: np.ndarray, count: np.ndarray, bits: int = 5) -> Model:
    """The modified Kneser-Ney model of the counted n-grams (codes ascending) of symbols with so many bits.

    Orders below the highest count the different symbols seen before an n-gram. Each order
    discounts by its own three amounts, estimated from how many n-grams occur once to four times."""
    tables = [(code.astype(np.uint64), count)]
    for order in range(ORDER - 1, 0, -1):
        tables.append(np.unique(tables[-1][0] & ((1 << bits * order) - 1), return_counts=True))
    tables.reverse()
    lower, known, model = np.full(1, 0.5**bits), np.zeros(1, np.uint64), Model([], [], [], [], bits)
    for order, (codes, n) in enumerate(tables, 1):
        have = [max(int((n == k).sum()), 1) for k in (1, 2, 3, 4)]
        y = have[0] / (have[0] + 2 * have[1])
        discount = np.array([0.0] + [min(max(k - (k + 1) * y * have[k] / have[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)])
        context = codes >> bits
        at = runs(context)
        sums, taken = np.add.reduceat(n, at[:-1]), np.add.reduceat(discount[np.minimum(n, 3)], at[:-1])
        weight = taken / sums
        each = np.repeat(np.arange(len(sums)), np.diff(at))
        shorter = codes & ((1 << bits * (order - 1)) - 1)
        p = (n - discount[np.minimum(n, 3)]) / sums[each] + weight[each] * lower[np.searchsorted(known, shorter)]
        model.codes.append(codes)
        model.logs.append(np.log10(p))
        model.contexts.append(context[at[:-1]])
        model.backoffs.append(np.log10(weight))
        lower, known = p, codes
    return model


def _measure(models: dict[str, Model]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                n, (data, at) = rows.num_rows, utf8(rows.column("text"))
                w = words(data, at, fold_case=False)
                n_words = np.bincount(w.doc, minlength=n)
                letters = per_text(((data & 0xC0) != 0x80) & ~IS_SPACE[data], at)
                marks = per_text(IS_SYMBOL[data], at)

                breaks = np.flatnonzero(data == 10)
                starts, ends = np.sort(np.concatenate([at[:-1], breaks + 1])), np.sort(np.concatenate([breaks, at[1:]]))
                filled = np.searchsorted(w.start, ends) > np.searchsorted(w.start, starts)
                starts, ends = starts[filled], ends[filled]
                doc = np.searchsorted(at, starts, "right") - 1
                same = _again(doc, span_hashes(data, starts, ends)) if len(starts) else np.zeros(0, bool)
                dup_lines = np.bincount(doc[same], minlength=n)

                long = n_words >= 5
                doc, h = shingles(w, n, 5)
                begin = runs(doc)[:-1]
                sketch = np.zeros(n, np.uint64)
                sketch[doc[begin]] = np.minimum.reduceat(h, begin) if len(doc) else 0
                own = np.flatnonzero(long[doc])
                twice = own[_repeated(doc[own], h[own])]
                first = (np.cumsum(n_words) - n_words)[doc[twice]] + twice - np.searchsorted(doc, doc[twice])
                cover = np.bincount(first, minlength=len(w.doc) + 6) - np.bincount(first + 5, minlength=len(w.doc) + 6)
                repeated = np.bincount(w.doc[np.cumsum(cover)[: len(w.doc)] > 0], minlength=n)

                units, begin = symbols(data, at)
                code, logs = grams(units, begin), np.zeros(len(units))
                langs = np.array(rows.column("lang").to_pylist(), str)
                for lang in np.unique(langs).tolist():
                    mine = np.repeat(langs == lang, np.diff(begin))
                    new, own = np.unique(code[mine], return_inverse=True)
                    logs[mine] = models[lang].score(new)[own]
                size = np.diff(begin)
                perplexity = np.where(size > 0, -per_text(logs, begin) / np.maximum(size, 1), np.nan)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("lang"), *(pa.array(x.astype(np.int64)) for x in (n_words, letters, marks, dup_lines, repeated, size)),
                     pa.array(sketch.view(np.int64)), pa.array(perplexity, from_pandas=True)],
                    ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars", "sketch", "log_perplexity"])

    return run


def _repeated(doc: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Which items occur twice or more in their text."""
    order = np.lexsort((h, doc))
    at = runs(doc[order], h[order])
    out = np.zeros(len(h), bool)
    out[order] = np.repeat(np.diff(at) > 1, np.diff(at))
    return out


def _again(doc: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Which items equal an earlier one of their text."""
    order = np.lexsort((h, doc))
    out = np.ones(len(h), bool)
    out[order[runs(doc[order], h[order])[:-1]]] = False
    return out


def _bands(measured: DataFrame) -> DataFrame:
    """(lang, middle, spread) of the log perplexities of each language's different texts.

    Texts with the same smallest five-word run count once: copies always share it, near copies
    mostly do and others hardly ever. So a text that fills most of a language doesn't narrow its
    band. Where edits leave many near copies apart, the spread over all languages still bounds it."""
    texts = measured.groupBy("lang", "sketch").agg(F.min("log_perplexity").alias("p"))
    quartiles = lambda x: F.percentile_approx(x, [0.25, 0.5, 0.75], 10_000).alias("q")
    half = (F.col("q")[2] - F.col("q")[0]) / 2
    own = texts.groupBy("lang").agg(quartiles("p")).select("lang", F.col("q")[1].alias("middle"), half.alias("own"))
    least = texts.join(F.broadcast(own), "lang").agg(quartiles(F.col("p") - F.col("middle"))).select((LEAST_SPREAD * half).alias("least"))
    return own.crossJoin(F.broadcast(least)).select("lang", "middle", F.greatest("own", "least", F.lit(1e-4)).alias("spread"))


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts, perplexity and verdict of every text.

    Columns doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    log_perplexity (log10 a character), base_failed (too few words, or too many repeated) and kept
    (neither that nor outside the language's band). A null text has no words; a null language
    is one of its own. Repeated rows come back as often; other columns are ignored."""
    scratch = Scratch(docs.sparkSession)
    counts = scratch.save(gram_counts(docs, lang_col, text_col))
    # One row for each different n-gram of a language, not for each text.
    table = counts.orderBy("lang").toArrow()
    lang, gram, n = (table.column(c).to_numpy() for c in ("lang", "gram", "n"))
    gram, at, models = gram.view(np.uint64), runs(lang), {}
    for a, b in zip(at[:-1], at[1:]) if len(lang) else ():
        order = np.argsort(gram[a:b])
        models[lang[a]] = kneser_ney(gram[a:b][order], n[a:b][order], BITS)
    for name in [r.lang for r in docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang")).distinct().collect()]:
        models.setdefault(name, kneser_ney(np.zeros(1, np.uint64), np.ones(1, np.int64), BITS))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"), F.col(text_col).alias("text"))
    measured = Scratch(docs.sparkSession).save(rows.mapInArrow(_measure(models), """doc_id long, lang string, n_words long, word_chars long, n_symbols long,
        n_dup_lines long, n_repeat_words long, n_chars long, sketch long, log_perplexity double"""))
    scratch.drop()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    away = (F.col("log_perplexity") - F.col("middle")) / (F.col("spread") * F.sqrt(1 + SETTLED_CHARS / F.greatest("n_chars", F.lit(1))))
    return (measured.join(F.broadcast(_bands(measured.where("not base_failed"))), "lang", "left").withColumn("deviation", away)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("deviation").between(-BELOW, ABOVE), F.lit(True)))
            .drop("middle", "spread", "n_chars", "sketch"))
