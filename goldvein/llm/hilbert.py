"""Shards in Hilbert-curve order over several metadata columns.

Rows near each other in all columns at once land in the same run of the curve, so a
reader that filters on any of the columns skips most files by their statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldvein.operators.keys import surrogate_key

#: Bits to which each dimension is quantised.
BITS = 5
#: Characters by which such values are told apart.
PREFIX = 64


def quantised(df: DataFrame, column: str, bits: int = BITS) -> Column:
    """The column's cell, 0 to 2**bits - 1, by quantile in the order of values; null is 0.

    As cells follow the order of values, a file's smallest and largest value say what it can hold.
    The quantiles are one small array, whatever the table's size, and come from all rows: those of
    numbers by a summary, those of other values by numbering the rows in the order of values."""
    cells = 1 << bits
    if df.schema[column].dataType.typeName() in ("byte", "short", "integer", "long", "float", "double", "decimal"):
        value, kind = F.col(f"`{column}`").cast("double"), "double"
        edges = df.agg(F.percentile_approx(value, [k / cells for k in range(1, cells)], 10_000)).first()[0] or []
    else:
        value, kind = F.substring(F.col(f"`{column}`").cast("string"), 1, PREFIX), "string"
        # The row's own number spreads rows of one value over many tasks.
        rows = df.select(value.alias("v")).where("v IS NOT NULL").withColumn("row", F.monotonically_increasing_id())
        ordered = surrogate_key(rows, ["v", "row"], "n")
        total = ordered.count()
        at = [total * k // cells + 1 for k in range(1, cells)]
        found = {r.n: r.v for r in ordered.where(F.col("n").isin(at)).collect()}
        edges = [found[n] for n in at if n in found]
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, edges)).cast(f"array<{kind}>"), lambda e: e < value)), F.lit(0))


def hilbert_index(df: DataFrame, cells: list[Column], name: str, bits: int = BITS) -> DataFrame:
    """Add the place of the point `cells` on the Hilbert curve through the cube of 2**bits cells a side.

    Each step is a projection of its own, so that expressions stay small in generated code."""
    x = [f"_x{i}" for i in range(len(cells))]
    columns = df.columns
    df = df.withColumns(dict(zip(x, cells)))
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        low = F.lit(q - 1)
        for c in x:
            mine, first = F.col(c), F.col(x[0])
            swap = first.bitwiseXOR(mine).bitwiseAND(low)
            flip = mine.bitwiseAND(F.lit(q)) != 0
            new = {x[0]: F.when(flip, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(swap))}
            if c != x[0]:
                new[c] = F.when(flip, mine).otherwise(mine.bitwiseXOR(swap))
            df = df.withColumns(new)
    for a, b in zip(x, x[1:]):
        df = df.withColumn(b, F.col(b).bitwiseXOR(F.col(a)))
    turn = F.lit(0)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn = turn.bitwiseXOR(F.when(F.col(x[-1]).bitwiseAND(F.lit(q)) != 0, q - 1).otherwise(0))
    df = df.withColumn("_turn", turn)
    index = F.lit(0).cast("long")
    for b in range(bits - 1, -1, -1):
        for c in x:
            bit = F.shiftright(F.col(c).bitwiseXOR(F.col("_turn")), b).bitwiseAND(F.lit(1))
            index = index * 2 + bit
    return df.select(*[F.col(f"`{c}`") for c in columns], index.alias(name))


def hilbert_shards(df: DataFrame, dimensions: list[str], n_shards: int, tie_break: list[str]) -> DataFrame:
    """Add shard (0 to n_shards - 1) and slot (gapless from 0) to every row.

    Shards are runs of the Hilbert order over `dimensions` and hold the same number of rows,
    give or take one. Rows of one cell, such as those of a source with a third of the table,
    are ordered by `tie_break` and spread over as many shards as they fill. An existing shard
    or slot column is replaced; an empty table stays empty. Pass the columns that are needed
    to place rows, and join wide ones back or write them with `write_shards`."""
    df = df.drop("shard", "slot")
    total = df.count()
    placed = hilbert_index(df, [quantised(df, d) for d in dimensions], "_curve")
    placed = surrogate_key(placed, ["_curve", *tie_break], "_rank")
    rank, n = F.col("_rank") - 1, F.lit(max(total, 1))
    shard = F.expr(f"((_rank - 1) * {n_shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {max(total, 1)} + {n_shards - 1}) div {n_shards}")
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", (rank - first).cast("long"))
            .select(*[F.col(f"`{c}`") for c in df.columns], "shard", "slot"))


def write_shards(docs: DataFrame, placed: DataFrame, id_col: str, path: str) -> None:
    """Write whole rows as Parquet, one folder for each shard, in slot order."""
    where = placed.select(id_col, "shard", "slot")
    rows = docs.drop("shard", "slot").join(where, id_col)
    n = rows.select(F.max("shard")).first()[0]
    rows.repartitionById((n or 0) + 1, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
