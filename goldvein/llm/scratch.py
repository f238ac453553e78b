"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from goldvein.sources.store import checkpoint_root


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Stores tables under the shared checkpoint folder and removes the ones it stored.

    A stored table cuts the lineage: later stages reread it, whichever executors are
    lost, and the planner knows its size."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
        self.stored: list[str] = []

    def save(self, df: DataFrame, *, free_shuffles: bool = False) -> DataFrame:
        """Store a table and return it as read from there.

        With `free_shuffles`, Spark drops the shuffle files behind it at once, not when memory is next cleaned."""
        path = f"{self.root}/{len(self.stored)}"
        before = self.spark.conf.get(FREE_SHUFFLES)
        self.spark.conf.set(FREE_SHUFFLES, str(free_shuffles or before == "true").lower())
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        self.stored.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Remove the tables stored so far; no DataFrame that reads them may be used afterwards."""
        jvm = self.spark.sparkContext._jvm
        for path in self.stored:
            at = jvm.org.apache.hadoop.fs.Path(path)
            at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)
        self.stored.clear()
