"""Column helpers: the scalar vocabulary of the warehouse.

Every helper returns a ``pyspark.sql.Column`` built only from Spark's built-in
expressions, so it stays inside whole-stage code generation and is pushed down
or folded by Catalyst like any hand-written expression.

The helpers pin down the arithmetic and text rules the warehouse follows:
integer division and integer means truncate toward zero, date differences count
calendar boundaries, text concatenation treats NULL as empty, and code values
are matched without regard to case or padding.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- arithmetic


def int_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer division truncated toward zero; a zero divisor gives NULL."""
    return _div(col(a), col(b))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, F.nullif(b, F.lit(0)))


def int_avg(x: ColumnOrName) -> Column:
    """Aggregate: integer mean (sum div count of non-NULL values), NULL when none."""
    return _div(F.sum(col(x)), F.count(col(x)))


def year_diff(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Calendar years crossed from ``a`` to ``b`` (1 Dec to 1 Jan is one year)."""
    return F.year(col(b)) - F.year(col(a))


def month_diff(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Calendar month boundaries crossed from ``a`` to ``b`` (31 Jan to 1 Feb is one)."""
    return F.lit(12) * year_diff(a, b) + F.month(col(b)) - F.month(col(a))


# ---------------------------------------------------------------------- text


def strip_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing space characters (U+0020 only, not tabs)."""
    return F.trim(col(c))


def concat_null_empty(*parts: ColumnOrName) -> Column:
    """Concatenate, reading NULL parts as empty strings (never NULL itself)."""
    return F.concat(*[F.coalesce(col(p).cast("string"), F.lit("")) for p in parts])


def match_key(c: ColumnOrName) -> Column:
    """Normal form of a string join key: case and trailing spaces ignored."""
    return F.upper(F.rtrim(col(c)))


def code_of(c: ColumnOrName) -> Column:
    """Normal form of a code value: padding and case ignored."""
    return F.upper(F.trim(col(c)))


def map_codes(c: ColumnOrName, mapping: Mapping[str, str], default: str = "n/a") -> Column:
    """Decode a code column: ``upper(trim(x))`` is looked up in ``mapping``.

    NULL and unknown codes give ``default``.
    """
    code = code_of(c)
    out: Column | None = None
    for key, label in mapping.items():
        out = (F.when(code == F.lit(key), F.lit(label)) if out is None
               else out.when(code == F.lit(key), F.lit(label)))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def normalize_country(c: ColumnOrName, mapping: Mapping[str, str], blank: str = "n/a") -> Column:
    """Conform a free-text country.

    The trimmed, upper-cased value is looked up in ``mapping``; a NULL or empty
    value gives ``blank``; anything else passes through trimmed, case kept.
    """
    trimmed = strip_spaces(c)
    upper = F.upper(trimmed)
    out = F.when(trimmed.isNull() | (trimmed == F.lit("")), F.lit(blank))
    for key, label in mapping.items():
        out = out.when(upper == F.lit(key), F.lit(label))
    return out.otherwise(trimmed)


def strip_prefix(c: ColumnOrName, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix`` (matched in any case) when present."""
    x = col(c)
    return F.when(F.upper(x).startswith(prefix.upper()),
                  F.substring(x, len(prefix) + 1, 1 << 30)).otherwise(x)


def remove_chars(c: ColumnOrName, chars: str = "-") -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(col(c), chars, "")


def split_category(c: ColumnOrName) -> tuple[Column, Column]:
    """Split a raw product key into (category id, product number).

    The category id is the first five characters with ``-`` turned into ``_``;
    the product number is everything from the seventh character on.
    """
    x = col(c)
    return (F.replace(F.substring(x, 1, 5), F.lit("-"), F.lit("_")),
            F.substring(x, 7, 1 << 30))


# --------------------------------------------------------------- null rules


def fill_default(c: ColumnOrName, value=0) -> Column:
    """NULL becomes ``value``; every other value is kept as it is."""
    return F.coalesce(col(c), F.lit(value))


def null_outside(c: ColumnOrName, lo, hi) -> Column:
    """Keep values within ``[lo, hi]`` (both bounds valid); others become NULL."""
    x = col(c)
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(x.between(lo_c, hi_c), x)


def prefer_source(primary: ColumnOrName, fallback: ColumnOrName, unknown: str = "n/a") -> Column:
    """``primary`` unless it is NULL or ``unknown``; then ``fallback``; then ``unknown``."""
    return F.coalesce(F.nullif(col(primary), F.lit(unknown)), col(fallback), F.lit(unknown))


def segment(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label by the first true rule; a NULL or false test falls through to ``default``."""
    out: Column | None = None
    for test, label in rules:
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


# --------------------------------------------------------------------- dates


def parse_int_date(c: ColumnOrName) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    NULL when the value is NULL, not eight digits long (zero and negatives
    included) or not a real calendar day such as 20230231. The date is built
    from the integer's digits arithmetically, without formatting text.
    """
    x = col(c)
    month, day = (_div(x, F.lit(100)) % 100).cast("int"), (x % 100).cast("int")
    first = F.make_date(_div(x, F.lit(10000)).cast("int"), month, F.lit(1))
    built = F.date_add(first, day - 1)
    # A day past the month's end runs on into the next month, which tells it.
    return F.when(x.between(10000000, 99999999) & month.between(1, 12) & day.between(1, 31), F.when(F.month(built) == month, built))


def valid_int_date(c: ColumnOrName) -> Column:
    """True when a non-NULL ``yyyyMMdd`` integer spells a real calendar day."""
    return parse_int_date(c).isNotNull()


# -------------------------------------------------------------- sales rules


def repair_sales(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Clean line amount from the raw sales, quantity and price.

    When sales is NULL, not positive, or differs from ``qty * |price|``, the
    product is used; a positive sales with a NULL quantity or price is kept.
    Reads raw values only: pair it with :func:`repair_price` in one select. A
    product too large for an int gives NULL, so that one line can't stop a load.
    """
    s = col(sales)
    expected = col(qty).cast("long") * F.abs(col(price).cast("long"))
    fixed = F.when(s.isNull() | (s <= 0) | (s.cast("long") != expected), expected).otherwise(s)
    return fixed.try_cast("int")


def repair_price(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Clean unit price: a NULL or non-positive price becomes ``|sales| div qty``."""
    p = col(price)
    derived = _div(F.abs(col(sales).cast("long")), col(qty).cast("long"))
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p).try_cast("int")


# --------------------------------------------------------------- formatting


def percent_text(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` rounded to two places, halves away from zero, as text.

    Trailing zeros and a trailing point are dropped and ``%`` is appended:
    ``96.46%``, ``12.5%``, ``3%``. A NULL share (NULL part, NULL or zero whole)
    gives ``%``. The rounding is exact: it runs on integers, not floating point.
    """
    p = col(part).cast("decimal(38,0)")
    w = col(whole).cast("decimal(38,0)")
    sign_neg = (p < 0) != (w < 0)
    # hundredths of a percent, rounded half away from zero: floor((2*10000*|p| + |w|) / (2*|w|))
    hundredths = _div(F.lit(20000) * F.abs(p) + F.abs(w), F.lit(2) * F.abs(w))
    ip = _div(hundredths, F.lit(100))
    fp = hundredths % 100
    frac = (F.when(fp == 0, F.lit(""))
            .when(fp % 10 == 0, F.concat(F.lit("."), (fp / 10).cast("int").cast("string")))
            .otherwise(F.concat(F.lit("."), F.lpad(fp.cast("string"), 2, "0"))))
    sign = F.when(sign_neg & (hundredths > 0), F.lit("-")).otherwise(F.lit(""))
    number = F.concat(sign, ip.cast("string"), frac)
    return F.concat(F.coalesce(number, F.lit("")), F.lit("%"))


def round_half_away(x: ColumnOrName, places: int) -> Column:
    """Round a double half away from zero on its shortest decimal form."""
    return F.round(col(x), places)
