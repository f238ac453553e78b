"""Validity intervals of versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def validity_end(df: DataFrame, keys: Sequence[str], start: str, tiebreak: Sequence[str],
                 name: str = "valid_to", bucket_days: int = 31) -> DataFrame:
    """Add ``name``: the day before the next version's start, NULL for the last.

    Versions are the rows sharing ``keys`` (NULL keys form one group), ordered
    by ``start`` then ``tiebreak`` ascending with NULL first. Any end date
    sent with the rows is ignored.

    A group is not sorted in one task: its rows are split into buckets of
    ``bucket_days`` days of start date (NULL starts form the first bucket).
    ``lead`` runs inside each (group, bucket); the last row of a bucket takes
    the first start of the group's next non-empty bucket, found by a ``lead``
    over a table with one row per (group, bucket). A group holding a large
    share of the rows is thus spread over as many tasks as it has buckets.
    """
    order = [F.col(start).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    start_day = F.to_date(F.col(start))
    tagged = df.withColumn("_b", F.floor(F.datediff(start_day, F.lit("1970-01-01")) / F.lit(bucket_days)))
    w = W.partitionBy(*keys, "_b").orderBy(*order)
    # A NULL lead is ambiguous (no next row, or a next row with a NULL start), so
    # whether a next row exists inside the bucket is tracked separately.
    inside = (tagged.withColumn("_next_in", F.lead(start_day).over(w))
              .withColumn("_has_next", F.lead(F.lit(True)).over(w)))
    firsts = tagged.groupBy(*keys, "_b").agg(F.min(start_day).alias("_first"))
    # One row per (group, bucket): a group's buckets are at most its span of start dates / bucket_days.
    firsts = firsts.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_b").alias("_fb"),
                           F.lead("_first").over(W.partitionBy(*keys).orderBy(F.col("_b").asc_nulls_first()))
                           .alias("_next_bucket"))
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_k{i}"))
        cond = c if cond is None else cond & c
    cond = cond & F.col("_b").eqNullSafe(F.col("_fb"))
    joined = inside.join(firsts, cond, "left")
    nxt = F.when(F.col("_has_next").isNotNull(), F.col("_next_in")).otherwise(F.col("_next_bucket"))
    out = joined.withColumn(name, F.date_sub(nxt, 1))
    return out.drop("_b", "_next_in", "_has_next", "_fb", "_next_bucket", *[f"_k{i}" for i in range(len(keys))])


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Only open versions: those whose end is NULL."""
    return df.filter(F.col(end).isNull())
