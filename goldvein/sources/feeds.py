"""Reading raw feeds with their declared schemas.

Feeds arrive either as Parquet tables or as comma-separated text files. Both
readers bind columns by position to the declared names and types, so a feed
whose header names drift still loads, and a feed whose values do not fit the
declared types is reported rather than silently re-typed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldvein.sources.schemas import FEEDS

CORRUPT = "_corrupt_record"


def feed_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(source_dir, f"{name}.{fmt}") if fmt == "parquet" else os.path.join(source_dir, name)


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename and cast the columns of ``df`` to those of ``schema``, which must be as many."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"feed has {len(df.columns)} columns, schema declares {len(schema.fields)}")
    return df.select([F.col(f"`{src}`").cast(f.dataType).alias(f.name)
                      for src, f in zip(df.columns, schema.fields)])


def spread_to_cluster(df: DataFrame) -> DataFrame:
    """Spread a feed read in fewer partitions than the cluster has cores.

    A small feed stored as one or two Parquet row groups is read by one or two
    tasks, and every table built from it inherits that. Such a feed is
    redistributed round-robin once at load time; a large feed, whose scan
    already has at least as many splits as there are cores, is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_parquet_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet feed, bound by position to ``schema``."""
    return bind_by_position(spark.read.parquet(path), schema)


def read_feed(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One of the six named feeds from ``source_dir`` (``{name}.parquet`` or a CSV folder)."""
    schema = FEEDS[name]
    if fmt == "parquet":
        return read_parquet_feed(spark, feed_path(source_dir, name), schema)
    if fmt == "csv":
        return csv_ingest(spark, feed_path(source_dir, name, "csv"), schema)
    raise ValueError(f"unknown feed format {fmt!r}")


def read_delivery(spark: SparkSession, source_dir: str, name: str, night: int) -> DataFrame:
    """What the delivery of one night adds to a feed: its rows of ``{name}_nightly`` without the night."""
    rows = spark.read.parquet(feed_path(source_dir, f"{name}_nightly")).where(F.col("night") == night)
    return bind_by_position(rows.drop("night"), FEEDS[name])


def read_feed_until(spark: SparkSession, source_dir: str, name: str, night: int | None = None) -> DataFrame:
    """A feed with all rows delivered up to a night, or with all there are."""
    later = spark.read.parquet(feed_path(source_dir, f"{name}_nightly"))
    later = later if night is None else later.where(F.col("night") <= night)
    return read_feed(spark, source_dir, name).unionByName(bind_by_position(later.drop("night"), FEEDS[name]))


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType,
               keep_corrupt: bool = False) -> DataFrame:
    """Typed, positional load of a comma-separated feed.

    The header line of each file is skipped and fields bind by position to
    ``schema``. Leading and trailing spaces are kept, quotes have no special
    meaning, and an empty field is NULL. A line whose fields do not fit the
    declared types keeps its raw text in ``_corrupt_record`` (returned when
    ``keep_corrupt``) so the load can count it as rejected.
    """
    read_schema = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    df = (spark.read.schema(read_schema)
          .option("header", True)
          .option("enforceSchema", True)
          .option("quote", "\u0000")
          .option("escape", "\u0000")
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("nullValue", "")
          .option("dateFormat", "yyyy-MM-dd")
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
          .option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT)
          .csv(path))
    if keep_corrupt:
        return df
    return df.drop(CORRUPT)


def rejected_flag() -> Column:
    """1 for a CSV line that did not fit the declared schema, else 0."""
    return F.when(F.col(CORRUPT).isNotNull(), 1).otherwise(0)


def with_line_numbers(df: DataFrame, name: str = "line") -> DataFrame:
    """Number the rows of a file scan 1..N in file order (files by path, then offset).

    Rows of one file split are read in order, so their position is the split's
    start offset plus the row's rank inside the split. The rank comes from
    ``monotonically_increasing_id`` (consecutive within a task) and the split
    offsets from a running count over the per-split row counts, a table with
    one row per split. Both passes read the same splits, so the numbering is
    stable, and no step gathers the rows of a file into one task.
    """
    tagged = (df.withColumn("_file", F.col("_metadata.file_path"))
              .withColumn("_block", F.col("_metadata.file_block_start"))
              .withColumn("_mid", F.monotonically_increasing_id()))
    splits = (tagged.groupBy("_file", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")))
    # The split table is tiny, so an unpartitioned running sum over it is cheap.
    earlier = W.orderBy("_file", "_block").rowsBetween(W.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per file split (input bytes / maxPartitionBytes): small enough to broadcast.
    numbered = tagged.join(F.broadcast(splits.select("_file", "_block", "_first", "_offset")),
                           ["_file", "_block"])
    return (numbered.withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
            .drop("_file", "_block", "_mid", "_first", "_offset"))


FIELD_SLOTS = 9


def feed_lines(spark: SparkSession, csv_root: str, feeds: dict[str, T.StructType] = FEEDS) -> DataFrame:
    """Every data line of the CSV feeds under ``csv_root`` (one folder per feed), typed and numbered.

    Columns: feed, line (1-based in file order), and ``c1``..``c9``: the typed
    fields cast back to text, NULL past the feed's last column. Lines that do
    not fit the declared types keep their place with NULL fields.
    """
    out = None
    for name, schema in feeds.items():
        df = with_line_numbers(csv_ingest(spark, feed_path(csv_root, name, "csv"), schema))
        cells = [F.col(f.name).cast("string").alias(f"c{i + 1}") for i, f in enumerate(schema.fields)]
        cells += [F.lit(None).cast("string").alias(f"c{i + 1}") for i in range(len(schema.fields), FIELD_SLOTS)]
        part = df.select(F.lit(name).alias("feed"), F.col("line").cast("long").alias("line"), *cells)
        out = part if out is None else out.unionByName(part)
    return out
