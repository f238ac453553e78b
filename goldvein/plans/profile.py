"""Profiling jobs: what the warehouse holds and what the raw feeds look like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldvein.sources.schemas import FEEDS
from goldvein.sources.store import LAYERS, TableStore


def profile_tables(spark: SparkSession, store: TableStore) -> DataFrame:
    """Every published table of the three layers with its kind and row count.

    Tables come from the catalog schemas of ``store``; their row counts are
    one union of count aggregates, run as a single job.
    """
    parts = []
    for layer in LAYERS:
        db = store.schema_of(layer)
        if not spark.catalog.databaseExists(db):
            continue
        for t in spark.catalog.listTables(db):
            if t.isTemporary:
                continue
            kind = "view" if t.tableType == "VIEW" else "table"
            parts.append(spark.table(f"`{db}`.`{t.name}`").agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(layer).alias("layer"), F.lit(t.name).alias("table_name"),
                                 F.lit(kind).alias("kind"), "row_count"))
    if not parts:
        return spark.createDataFrame([], "layer string, table_name string, kind string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Position, type, NULL count and exact distinct count of every column of ``df``.

    One aggregate pass computes all counts; the single result row is then
    reshaped into one row per column.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.count_distinct(c).alias(f"d{i}")]
    wide = df.agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"n{i}").cast("long").alias("null_count"), F.col(f"d{i}").cast("long").alias("distinct_count"))
        for i, f in enumerate(fields)])).alias("c")
    return wide.select(cells).select(F.lit(table).alias("table_name"), "c.*")


def profile_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """:func:`profile_columns` over each named feed, as one union."""
    out = None
    for name, df in feeds.items():
        part = profile_columns(df, name)
        out = part if out is None else out.unionByName(part)
    return out


# Independent DuckDB statement of the feed profile; type names are Spark's.
PROFILE_COLUMNS_SQL = "\nunion all ".join(
    f"select '{table}' as table_name, '{f.name}' as column_name, {i + 1} as position, "
    f"'{f.dataType.simpleString()}' as data_type, count(*) - count({f.name}) as null_count, "
    f"count(distinct {f.name}) as distinct_count from {table}"
    for table, schema in FEEDS.items() for i, f in enumerate(schema.fields))
