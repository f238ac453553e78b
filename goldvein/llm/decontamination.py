"""Find benchmark items in training texts: BM25 retrieval, then a check of the words in order.

The test items form an inverted index; every passage of every text is a query. Block-max
bounds prune almost all passages before any score is worked out: first with each term's
largest impact anywhere, then with its largest impact in each block of items. Long items have
several entries, each short enough to lie whole in some passage. All items with an entry
above the threshold are retrieved, and count if the text really holds both their parts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from goldvein.llm.packed import runs
from goldvein.llm.text import shingles, slices, utf8, words

K1, B = 1.2, 0.75
#: Words in a passage; passages overlap by half.
PASSAGE = 128
#: Share of the score that an entry's own text reaches, from which a passage retrieves it.
THRESHOLD = 0.5
#: Share of an item's five-word runs that a text must hold, of its question and of its answer.
OVERLAP = 0.6
BLOCK = 64
#: Items in one index, which every task holds; more items make more indexes and passes.
INDEX_ITEMS = 16_384


def parts(text: str) -> tuple[str, str]:
    """An item's question and answer: the answer is its last line, or else its last sentence."""
    text = text.strip()
    cut = text.rfind("\n")
    if cut < 0:
        ends = [m.end() for m in re.finditer(r"[.?!:]\s+", text)]
        cut = ends[-1] if ends else 0
    return text[:cut].strip(), text[cut:].strip()


class Index(NamedTuple):
    """Terms as sorted hashes; their postings with impacts; their largest impact in each block
    and anywhere. Postings name entries, and `owner` the item of each. Impacts are shares of what
    an entry's own text scores, so one threshold fits all."""

    item_ids: list
    owner: np.ndarray
    terms: np.ndarray
    begins: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    block_max: np.ndarray
    most: np.ndarray
    shingles: list[tuple[np.ndarray, np.ndarray]]


def build(item_ids: list, texts: list[str]) -> Index:
    w = words(*utf8(pc.utf8_lower(pa.array(texts, pa.string()))))
    size = np.bincount(w.doc, minlength=len(texts))
    entries = np.maximum(-(-size // (PASSAGE // 2)), 1)
    owner = np.repeat(np.arange(len(texts)), entries)
    place = np.arange(len(w.doc)) - (np.cumsum(size) - size)[w.doc]
    w, n = w._replace(doc=(np.cumsum(entries) - entries)[w.doc] + place * entries[w.doc] // size[w.doc]), len(owner)
    order = np.lexsort((w.doc, w.hash))
    at = runs(w.hash[order], w.doc[order])
    h, item, tf = w.hash[order[at[:-1]]], w.doc[order[at[:-1]]], np.diff(at)
    length = np.bincount(w.doc, minlength=n)
    begins = runs(h)
    df = np.diff(begins)
    idf = np.repeat(np.log(1 + (n - df + 0.5) / (df + 0.5)), df)
    impact = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[item] / max(length.mean(), 1)))
    impact /= np.bincount(item, impact, minlength=n)[item]
    block_max = np.zeros((len(df), -(-n // BLOCK)), np.float32)
    np.maximum.at(block_max, (np.repeat(np.arange(len(df)), df), item // BLOCK), impact)
    own = []
    for text in texts:
        sides = [np.unique(shingles(words(*utf8(pc.utf8_lower(pa.array([p])))), 1, 5)[1]) for p in parts(text)]
        own.append((sides[0], sides[1]))
    return Index(item_ids, owner, h[begins[:-1]], begins, item, impact, block_max, block_max.max(axis=1, initial=0), own)


def search(index: Index, rows: pa.RecordBatch) -> list[tuple[int, int, float, float, float]]:
    """(row, item, score, question overlap, answer overlap) of all verified items in the texts."""
    w = words(*utf8(pc.utf8_lower(rows.column("text"))))
    if not len(w.doc) or not len(index.terms):
        return []
    i = np.minimum(np.searchsorted(index.terms, w.hash), len(index.terms) - 1)
    hit = index.terms[i] == w.hash
    bound = np.zeros(len(w.doc) + 1)
    np.cumsum(np.where(hit, index.most[i], 0), out=bound[1:])
    count = np.bincount(w.doc, minlength=rows.num_rows)
    step = PASSAGE // 2
    passages = np.where(count > 0, np.maximum(-(-count // step) - 1, 1), 0)
    doc = np.repeat(np.arange(rows.num_rows), passages)
    begin = (np.cumsum(count) - count)[doc] + step * (np.arange(len(doc)) - np.repeat(np.cumsum(passages) - passages, passages))
    end = np.minimum(begin + PASSAGE, np.cumsum(count)[doc])
    # A term repeated in a passage counts again here, which only loosens the bound.
    likely = np.flatnonzero(bound[end] - bound[begin] >= THRESHOLD)
    best: dict[tuple[int, int], float] = {}
    for p in likely.tolist():
        terms = np.unique(i[begin[p] : end[p]][hit[begin[p] : end[p]]])
        open_blocks = index.block_max[terms].sum(axis=0) >= THRESHOLD
        if not open_blocks.any():
            continue
        post = np.concatenate([np.arange(index.begins[t], index.begins[t + 1]) for t in terms.tolist()])
        post = post[open_blocks[index.items[post] // BLOCK]]
        score = np.bincount(index.items[post], index.impacts[post], minlength=len(index.owner))
        for entry in np.flatnonzero(score >= THRESHOLD).tolist():
            key = (int(doc[p]), int(index.owner[entry]))
            best[key] = max(best.get(key, 0.0), float(score[entry]))
    found, own = [], {}
    for (d, item), score in sorted(best.items()):
        if d not in own:
            a, b = np.searchsorted(w.doc, [d, d + 1])
            own[d] = w.hash[a:b]
        sides = [_held(own[d], s) for s in index.shingles[item]]
        if min(sides) >= OVERLAP:
            found.append((d, item, score, *sides))
    return found


def _held(text: np.ndarray, wanted: np.ndarray) -> float:
    """The share of the wanted word runs that a text (hashes of its words) holds; of none, all."""
    if not len(wanted):
        return 1.0
    w = words(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    seen = [shingles(w._replace(doc=np.zeros(len(text), np.int64), hash=text), 1, 5)[1]]
    # A part of fewer than five words is one shorter run.
    seen += [_runs_of(text, k) for k in range(1, 5)] if len(wanted) == 1 else []
    return float(np.isin(wanted, np.concatenate(seen)).mean())


def _runs_of(text: np.ndarray, size: int) -> np.ndarray:
    n = len(text) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    each = words(np.zeros(0, np.uint8), np.zeros(1, np.int64))._replace(
        doc=np.repeat(np.arange(n), size), hash=text[(np.arange(n)[:, None] + np.arange(size)).ravel()])
    return shingles(each, n, 5)[1]


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) of every benchmark item that a text holds.

    Null and blank texts and items match nothing; repeated items are each reported. Every text
    is read whole and by itself, so nothing is shuffled."""
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    kind = items.schema["item_id"].dataType
    n = -(-items.count() // INDEX_ITEMS)
    found = docs.sparkSession.createDataFrame([], f"doc_id long, item_id {kind.simpleString()}, score double, question_overlap double, answer_overlap double")
    for k in range(n):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).orderBy("item_id").collect()
        found = found.union(rows.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(build([r.item_id for r in own], [r.text for r in own])), to_arrow_type(kind)), found.schema))
    return found


def _search(shared, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                if found := search(shared.value, rows):
                    d, item, *figures = zip(*found)
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(d)), pa.array([shared.value.item_ids[i] for i in item], id_type), *map(pa.array, figures)],
                                                     ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run
