"""Generic data-quality checks over any DataFrame.

Most checks return the offending rows and pass when the result is empty; the
domain check lists values for a person to review. Checks over several columns
unpivot them into (column, value) rows with ``explode``, so each table is
scanned once however many columns are checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldvein import functions as G


# ---------------------------------------------------------- row conditions
# Each condition is true exactly for the cells a row check reports, so a
# report can count failures with ``count_if`` in one pass over a table.


def is_untrimmed(c: Column) -> Column:
    return c != G.strip_spaces(c)


def is_null_or_negative(c: Column) -> Column:
    return c.isNull() | (c < 0)


def is_after(earlier: Column, later: Column) -> Column:
    return earlier > later


def is_bad_int_date(c: Column) -> Column:
    return c.isNotNull() & ~G.valid_int_date(c)


def breaks_rule(s: Column, q: Column, p: Column) -> Column:
    return (s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
            | (s.cast("long") != q.cast("long") * p.cast("long")))


def key_counts(df: DataFrame, key: str, table: str) -> DataFrame:
    """NULL or repeated key values with how many rows hold each.

    Columns: table_name, key_value, row_count. Map-side partial counting
    keeps a hot key from piling up in one task.
    """
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1))
    return bad.select(F.lit(table).alias("table_name"), "key_value", "row_count")


def _unpivot(df: DataFrame, cols: Sequence[str], table: str, extra: Sequence[str] = ()) -> DataFrame:
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in cols])).alias("cell")
    return df.select(*extra, cells).select(F.lit(table).alias("table_name"), "cell.column_name",
                                           "cell.value", *extra)


def untrimmed(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """Values with leading or trailing space characters, one row per cell.

    Columns: table_name, column_name, value (untouched). NULLs never appear.
    """
    cells = _unpivot(df, cols, table)
    return cells.filter(is_untrimmed(F.col("value")))


def domain_values(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """Distinct values of each column (NULL included): table_name, column_name, value."""
    return _unpivot(df, cols, table).distinct()


def null_or_negative(df: DataFrame, col: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` is NULL or below zero; zero passes."""
    return df.filter(is_null_or_negative(F.col(col))).select(*keep)


def out_of_order(df: DataFrame, record: Column, pairs: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """One row per (row, named pair) whose earlier value is after its later value.

    ``pairs`` are (check_name, earlier, later); a NULL on either side passes.
    Columns: check_name, record, earlier, later.
    """
    checks = F.array(*[F.struct(F.lit(name).alias("check_name"), e.alias("earlier"), l.alias("later"))
                       for name, e, l in pairs])
    cells = df.select(record.alias("record"), F.explode(checks).alias("c"))
    return (cells.filter(is_after(F.col("c.earlier"), F.col("c.later")))
            .select("c.check_name", "record", "c.earlier", "c.later"))


def bad_int_dates(df: DataFrame, cols: Sequence[str], record: str) -> DataFrame:
    """Raw ``yyyyMMdd`` integers that spell no calendar day; NULLs are not reported.

    Columns: column_name, the ``record`` column, raw_value.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                                for c in cols])).alias("cell")
    flat = df.select(F.col(record), cells).select("cell.column_name", record, "cell.raw_value")
    return flat.filter(is_bad_int_date(F.col("raw_value")))


def broken_rule(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    """Lines breaking ``sales = qty * price`` or with a NULL, zero or negative measure.

    Sorted by the three values ascending, NULL first.
    """
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    return (df.filter(breaks_rule(s, q, p)).select(sales, qty, price)
            .orderBy(s.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first()))


def outside_range(df: DataFrame, col: str, lo: Column, hi: Column) -> DataFrame:
    """Distinct non-NULL values outside ``[lo, hi]`` (both bounds pass)."""
    c = F.col(col)
    return df.select(col).filter(c.isNotNull() & ((c < lo) | (c > hi))).distinct()


def failure_counts(df: DataFrame, counts: Sequence[tuple[str, Column]]) -> DataFrame:
    """One pass over ``df`` counting several checks: rows (check_name, failures).

    ``counts`` pairs a check name with an aggregate expression (usually a sum
    of ``count_if`` over that check's conditions).
    """
    wide = df.agg(*[expr.cast("long").alias(f"c{i}") for i, (_, expr) in enumerate(counts)])
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("failures"))
                                for i, (name, _) in enumerate(counts)])).alias("cell")
    return wide.select(cells).select("cell.*")


def repeated_keys(df: DataFrame, key: Column, dimension: str) -> DataFrame:
    """Non-NULL natural keys held by more than one row: dimension, natural_key, row_count."""
    counts = (df.select(key.cast("string").alias("natural_key")).filter(F.col("natural_key").isNotNull())
              .groupBy("natural_key").agg(F.count(F.lit(1)).alias("row_count")))
    return counts.filter(F.col("row_count") > 1).select(F.lit(dimension).alias("dimension"), "natural_key",
                                                        "row_count")
