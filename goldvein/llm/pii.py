"""Personal data in texts: patterns propose spans, checksums confirm them, context decides the rest."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "secret")
#: Characters on either side of a span in which context words count.
CONTEXT = 40
#: A span is kept from this score on.
THRESHOLD = 0.5

SPAN = "struct<kind:string, start:int, end:int, score:double, certain:boolean>"


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[-1::-2])) + sum(double[int(d)] for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """The check digit rule of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


class Rule(NamedTuple):
    """One way to find a kind: a pattern, a validator and the score of a valid match.

    `needs` is a character without which the pattern can't match. A `certain` rule stands
    by itself; for the others each context word nearby adds to the score. An `open_ended`
    pattern may run on into the words that follow, so shorter matches count as well. A pattern
    with a `tail` ends in an optional group, and only matches with that group count: a long
    run of letters or digits is then passed in one step, not tried again from each of them."""

    kind: str
    pattern: re.Pattern
    valid: callable
    needs: str
    score: float
    certain: bool
    context: re.Pattern | None = None
    open_ended: bool = False
    tail: bool = False

    def matches(self, text: str) -> Iterator[tuple[int, int]]:
        """Start and end of each valid match."""
        if not self.open_ended:
            yield from (m.span() for m in self.pattern.finditer(text) if (m.lastindex or not self.tail) and self.valid(m[0]))
            return
        at = 0
        while m := self.pattern.search(text, at):
            a, b = m.span()
            while b > a and not self.valid(text[a:b]):
                b = text.rfind(" ", a, b)
            if b > a:
                yield a, b
            # What a failed match ran over may hold a valid one.
            at = max(b, a + 1)


RULES = (
    Rule("email", re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"), lambda s: True, "@", 1.0, True, tail=True),
    Rule("ip", re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"), lambda s: all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in s.split(".")), ".", 1.0, True, tail=True),
    Rule("card", re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda s: 16 <= len(d := _digits(s)) <= 19 and luhn(d), "", 1.0, True),
    Rule("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda s: 8 <= len(_digits(s)) <= 15, "+", 1.0, True),
    # Shorter card numbers and numbers in local form are common by chance, so they need context.
    Rule("card", re.compile(r"(?<![0-9-])[0-9](?:[\x20-]?[0-9]){12,14}(?![\x20-]?[0-9])"), lambda s: luhn(_digits(s)), "", 0.3, False,
         re.compile(r"\b(card|credit|visa|amex|mastercard|payment|karte|tarjeta|carte)\b", re.I)),
    Rule("phone", re.compile(r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"), lambda s: True, "", 0.3, False,
         re.compile(r"\b(phone|call|tel|mobile|fax|telefon|teléfono|téléphone)\b", re.I)),
    Rule("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b"), lambda s: 15 <= len(a := s.replace(" ", "")) <= 34 and mod97(a), "", 0.9, False,
         re.compile(r"\b(iban|account|bank|konto|cuenta|compte)\b", re.I), open_ended=True),
    Rule("secret", re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])"),
         lambda s: re.search("[0-9]", s) and re.search("[A-Fa-f]", s), "", 0.3, False,
         re.compile(r"\b(token|secret|password|passwd|api[_ -]?key|auth)\b", re.I)),
)
_DIGIT = re.compile("[0-9]")


def spans(text: str) -> list[tuple[str, int, int, float, bool]]:
    """(kind, start, end, score, certain) of all personal data, by kind and place, in code points.

    Of overlapping spans of one kind the certain one stays, else the first."""
    if not _DIGIT.search(text) and "@" not in text:
        return []
    found: dict[str, list] = {k: [] for k in KINDS}
    for rule in RULES:
        if rule.needs not in text:
            continue
        own = found[rule.kind]
        taken = [] if rule.certain else own[:]
        for a, b in rule.matches(text):
            score = rule.score
            if rule.context:
                near = text[max(0, a - CONTEXT) : a] + "\n" + text[b : b + CONTEXT]
                score = min(1.0, score + 0.3 * len(rule.context.findall(near)))
            if score >= THRESHOLD and not any(a < y and x < b for _, x, y, _, _ in taken):
                own.append((rule.kind, a, b, score, rule.certain))
    return [s for k in KINDS for s in sorted(found[k], key=lambda s: s[1])]


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) of every text: the kind, place, score and certainty of each find.

    Null and empty texts have no spans. Rows that repeat come back as often; other columns
    are ignored. Every row is handled by itself, so nothing is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("certain", pa.bool_())]))
        names = ("kind", "start", "end", "score", "certain")
        for b in batches:
            found = [[dict(zip(names, s)) for s in spans(t.as_py() or "")] for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, spans array<{SPAN}>")
