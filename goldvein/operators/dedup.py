"""Keeping the newest row per key, and listing the rows that lose.

``dedup_latest`` is an aggregation, not a window: each key keeps the maximum of
a struct whose leading fields are the ordering columns. Spark combines it on
the map side, so a key with millions of versions is reduced inside each task
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def _tiebreak(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in keys and c not in order_by]


def dedup_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the row with the largest ``order_by`` values.

    NULL ordering values lose to any value. Rows tied on ``order_by`` are
    decided by the remaining columns, largest first, so the choice is
    deterministic. Rows with a NULL in any key column are dropped.
    Output columns keep the input order.
    """
    rest = _tiebreak(df, keys, order_by)
    best = F.max(F.struct(*[F.col(c) for c in [*order_by, *rest]])).alias("_best")
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    picked = df.filter(not_null).groupBy(*keys).agg(best)
    return picked.select(*[F.col(k) if k in keys else F.col(f"_best.{k}") for k in df.columns])


def superseded_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], spread: int = 64) -> DataFrame:
    """The rows :func:`dedup_latest` drops, NULL keys left out.

    Ranked with the same ordering (``order_by`` then the remaining columns,
    descending, NULL last), so together with the kept rows they make up every
    non-NULL-key row exactly once.

    A key's rows are first split into up to ``spread`` sub-groups by a hash of
    the whole row, so exact copies stay together and a key holding a large
    share of the rows is ranked in many tasks. Every row below the top of its
    sub-group is dropped by deduplication; a sub-group's top is dropped unless
    it equals the key's maximum, which comes from the map-side-combined
    aggregate that :func:`dedup_latest` uses.
    """
    rest = _tiebreak(df, keys, order_by)
    ranked_cols = [*order_by, *rest]
    order = [F.col(c).desc_nulls_last() for c in ranked_cols]
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    rows = (df.filter(not_null)
            .withColumn("_sub", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread)))
            .withColumn("_rn", F.row_number().over(W.partitionBy(*keys, "_sub").orderBy(*order))))
    below = rows.filter(F.col("_rn") > 1).select(*df.columns)
    best = (df.filter(not_null).groupBy(*keys)
            .agg(F.max(F.struct(*[F.col(c) for c in ranked_cols])).alias("_best")))
    tops = (rows.filter(F.col("_rn") == 1)
            .withColumn("_row", F.struct(*[F.col(c) for c in ranked_cols]))
            .join(best, list(keys), "left"))
    losing_tops = tops.filter(~F.col("_row").eqNullSafe(F.col("_best"))).select(*df.columns)
    return below.unionByName(losing_tops)
