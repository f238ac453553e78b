"""From raw documents to packed training sequences.

    run(SparkSession.builder.getOrCreate(), "/data/corpus")

Each stage works on all documents that the one before it kept. Its result is written as
Parquet and read again, so that a lost executor never sets the job back by more than a stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldvein.llm import decontamination, jaccard, lines, packing
from goldvein.llm.quality import quality
from goldvein.llm.queries import TOKENIZER
from goldvein.llm.scratch import Scratch


#: Column that tells a stage's rows apart, as document ids may be null or repeat.
ROW = "row_in_stage"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a row number each, stored so that a repeated task can't number them anew."""
    return Scratch(spark).save(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _matching(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The numbered documents that are (left_semi) or aren't (left_anti) among `found`, whose doc_id is the row number."""
    return rows.join(found.select(F.col("doc_id").alias("_id")), F.col(ROW) == F.col("_id"), how).drop(ROW)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the counts or the perplexity bands reject."""
    rows = _numbered(spark, docs)
    return _matching(rows, quality(rows, id_col=ROW).where("kept"), "left_semi")


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that repeat an earlier one, exactly or nearly; documents left empty go."""
    left = lines.without_repeated_lines(_numbered(spark, docs), id_col=ROW).drop(ROW)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = _numbered(spark, docs)
    return _matching(rows, jaccard.similar_groups(rows, id_col=ROW).where("doc_id = component_id"), "left_semi")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    rows = _numbered(spark, docs)
    found = decontamination.contaminated(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col=ROW)
    return _matching(rows, found, "left_anti")


def best_fit_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of what is left in training sequences."""
    return packing.pack(packing.token_pieces(docs, TOKENIZER, with_ids=False))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to documents.parquet in the folder and return the packing."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = Scratch(spark).save(stage(spark, docs, folder))
    return docs
