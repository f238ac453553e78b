"""Incremental sales load: order-line files arriving in a folder are cleaned and
appended to the silver sales table with Structured Streaming.

Each micro-batch applies the same cleansing as the batch load (date parsing and
sales/price repair are row-wise, so no state is needed) and appends to a
Parquet table through the file sink. The sink and the checkpoint record which
files and batches were committed, so a stopped query restarted on the same
checkpoint resumes without losing or repeating a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from goldvein.plans.silver import silver_sales
from goldvein.sources.schemas import CRM_SALES_DETAILS


def sales_stream(spark: SparkSession, input_dir: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of cleaned order lines read from files in ``input_dir``."""
    reader = spark.readStream.schema(CRM_SALES_DETAILS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        raw = (reader.option("header", True).option("quote", "\u0000")
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .option("nullValue", "").csv(input_dir))
    else:
        raw = reader.parquet(input_dir)
    # The stamp is evaluated per micro-batch: one load time per batch.
    return silver_sales(raw)


def start_sales_ingest(spark: SparkSession, input_dir: str, table_dir: str, checkpoint_dir: str,
                       fmt: str = "parquet", max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start appending cleaned lines from ``input_dir`` to the Parquet table ``table_dir``.

    With ``available_now`` the query processes every file present at start,
    in as many batches as ``max_files_per_trigger`` asks for, and then stops.
    """
    stream = sales_stream(spark, input_dir, fmt, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table_dir)


def ingest_sales_files(spark: SparkSession, input_dir: str, table_dir: str, checkpoint_dir: str,
                       fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every file now in ``input_dir`` and return the silver sales table.

    Reading the table through the sink's commit log shows only committed
    batches, each exactly once.
    """
    query = start_sales_ingest(spark, input_dir, table_dir, checkpoint_dir, fmt, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(table_dir)
