"""Gap-free surrogate keys 1..N in a sort order, without a single-partition sort.

A global ``row_number()`` window moves every row into one partition. Instead the
rows are range-partitioned and sorted inside each partition; each row takes
its partition id and its index inside the partition, the partition sizes are
counted, and a running sum over that one-row-per-partition table gives each
partition's offset. The tagged rows are checkpointed in between, because range
bounds are sampled and both passes must see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from goldvein.sources.store import checkpoint_root

_LOCAL_BITS = (1 << 33) - 1


def surrogate_key(df: DataFrame, order_by: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name`` (bigint) numbering the rows 1..N in ``order_by`` order.

    The order should be total (end it with enough columns to break ties);
    rows that tie take consecutive keys in an unspecified order. The key
    column comes first in the output.
    """
    checkpoint_root(df.sparkSession)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = (df.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so the unpartitioned running sum is tiny.
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), "_part")
    key = (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long").alias(name)
    return keyed.select(key, *[F.col(c) for c in df.columns])
