"""Magnitudes and top-k rankings over grouped measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def order_by_measure(measure: str, by: Sequence[str], ascending: bool) -> list[Column]:
    """Sort order for rankings: the measure (NULL as the smallest value), then
    the group columns ascending with NULL first, so ties are broken the same
    way on every run."""
    m = F.col(measure).asc_nulls_first() if ascending else F.col(measure).desc_nulls_last()
    return [m, *[F.col(c).asc_nulls_first() for c in by]]


def magnitude(df: DataFrame, by: Sequence[str], measure: Column, name: str) -> DataFrame:
    """One row per group with the measure ``name``, largest first."""
    return df.groupBy(*by).agg(measure.alias(name)).orderBy(*order_by_measure(name, by, False))


def top_n(df: DataFrame, by: Sequence[str], measure: str, n: int, ascending: bool = False,
          rank: str | None = None) -> DataFrame:
    """The ``n`` rows with the highest (or lowest) ``measure``.

    With ``rank`` a 1..n ``row_number`` column is added; Catalyst plans the
    filtered window as a per-partition top-k followed by a final one
    (``TakeOrderedAndProject``), so only ``n`` rows per task are exchanged.
    """
    order = order_by_measure(measure, by, ascending)
    if rank is None:
        return df.orderBy(*order).limit(n)
    ranked = df.withColumn(rank, F.row_number().over(W.orderBy(*order)))
    return ranked.filter(F.col(rank) <= n).orderBy(rank)
