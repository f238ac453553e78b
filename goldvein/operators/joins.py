"""Left lookups that survive skewed and NULL join keys.

A left outer equi-join sends every row with a NULL key to the same shuffle
partition, although such rows can never match. ``lookup`` gives those rows a
spread value from a hash of the row, added as a second join key that is 0 on
the right side, so unmatched rows scatter across partitions (the plan shows
both columns in the join's hash partitioning).

Known hot key values (see :func:`frequent_values`) are salted the same way:
their left rows get a spread value from a row hash, and their few right rows
are repeated once per spread value, so a key holding a large share of the
rows is joined in many tasks. Adaptive execution still splits any other
oversized partition, and small dimension tables are broadcast by the planner
after it has measured them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _zero_of(c: Column) -> Column:
    """0 for every row, written so the optimizer cannot fold it to a constant.

    A literal 0 would be folded into a join filter, and the join would then
    be partitioned on the key alone, sending every NULL-key row to one task.
    """
    return F.pmod(F.xxhash64(c), F.lit(1))


def frequent_values(df: DataFrame, cols: Mapping[str, Column], min_share: float = 0.01,
                    sample_rows: int = 200_000, seed: int = 17, rows: int | None = None) -> dict[str, list]:
    """For each named column, the values holding at least ``min_share`` of the rows.

    Estimated from one sample of about ``sample_rows`` rows (all rows of a
    small table), counted for every column in the same pass with grouping
    sets. Each column yields at most ``1 / min_share`` values, so the lists
    stay small however large the table is; NULL is never returned. The lists
    only decide which keys are salted; results never depend on them. Without
    ``rows``, how many there are is counted first.
    """
    names = list(cols)
    picked = df.select(*[c.alias(n) for n, c in cols.items()])
    total = picked.count() if rows is None else rows
    if total == 0:
        return {n: [] for n in names}
    fraction = min(1.0, sample_rows / total)
    sampled = picked.sample(False, fraction, seed) if fraction < 1.0 else picked
    counts = (sampled.groupingSets([[n] for n in names], *names)
              .agg(F.count(F.lit(1)).alias("_n"), *[F.grouping(n).alias(f"_g{i}") for i, n in enumerate(names)])
              .filter(F.col("_n") >= F.lit(max(1.0, min_share * total * fraction))))
    found: dict[str, list] = {n: [] for n in names}
    for r in counts.collect():
        for i, n in enumerate(names):
            if r[f"_g{i}"] == 0 and r[n] is not None:
                found[n].append(r[n])
    return found


def lookup(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
           cols: Sequence[Column | str], hot: Sequence = (), spread: int = 64) -> DataFrame:
    """Add ``cols`` of ``right`` to every row of ``left`` where the keys are equal.

    Unmatched rows are kept with NULLs; several matching right rows repeat the
    left row. Right rows with a NULL key are dropped up front, since they
    cannot match. ``cols`` are evaluated on ``right`` and keep their names.
    Rows whose key is in ``hot`` are spread over ``spread`` join partitions.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    lk = left.withColumn("_lk", left_key)
    salt = F.when(F.col("_lk").isNull(), row_hash)
    if hot:
        salt = salt.when(F.col("_lk").isin(list(hot)), F.pmod(row_hash, F.lit(spread)))
    lk = lk.withColumn("_ls", salt.otherwise(F.lit(0).cast("long")))
    rk = right.select(right_key.alias("_rk"), *cols).filter(F.col("_rk").isNotNull())
    if hot:
        copies = F.when(F.col("_rk").isin(list(hot)), F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long")))
        rk = rk.withColumn("_rs", F.explode(F.coalesce(copies, F.array(_zero_of(F.col("_rk"))))))
    else:
        rk = rk.withColumn("_rs", _zero_of(F.col("_rk")))
    joined = lk.join(rk, (F.col("_lk") == F.col("_rk")) & (F.col("_ls") == F.col("_rs")), "left")
    return joined.drop("_lk", "_ls", "_rk", "_rs")


def orphans(child: DataFrame, parent: DataFrame, child_key: Column, parent_key: Column,
            hot: Sequence = (), spread: int = 64) -> DataFrame:
    """Child rows whose key matches no parent key; a NULL child key is an orphan.

    NULL parent keys hide nothing (unlike ``NOT IN`` over a set holding NULL).
    Child rows whose key is in ``hot`` are spread over ``spread`` partitions,
    with the matching parent keys repeated once per spread value.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in child.columns])
    ck = child.withColumn("_ck", child_key)
    salt = F.when(F.col("_ck").isNull(), row_hash)
    if hot:
        salt = salt.when(F.col("_ck").isin(list(hot)), F.pmod(row_hash, F.lit(spread)))
    ck = ck.withColumn("_cs", salt.otherwise(F.lit(0).cast("long")))
    pk = parent.select(parent_key.alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    if hot:
        copies = F.when(F.col("_pk").isin(list(hot)), F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long")))
        pk = pk.withColumn("_ps", F.explode(F.coalesce(copies, F.array(_zero_of(F.col("_pk"))))))
    else:
        pk = pk.withColumn("_ps", _zero_of(F.col("_pk")))
    cond = (F.col("_ck") == F.col("_pk")) & (F.col("_cs") == F.col("_ps"))
    return ck.join(pk, cond, "left_anti").drop("_ck", "_cs")
