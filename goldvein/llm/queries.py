"""The text operators as jobs over the tables of one folder, with production settings.

Each takes the session and the folder that holds documents.parquet and, where needed,
labels.parquet and benchmark.parquet, and covers every document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldvein.llm import bytepairs, collocations, decontamination, hilbert, interpolation, jaccard, packing, pii, substrings, toxicity
from goldvein.llm.quality import quality

#: Vocabulary for packing, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
#: Ranks for byte-level encoding, in the same folder.
BYTE_PAIRS = "byte_bpe_multi_50k.tiktoken"
N_SHARDS = 40


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth training on, with the counts and the perplexity behind it."""
    return quality(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "log_perplexity", "deviation")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probabilities of low quality and of toxicity, and the verdict on the latter."""
    docs, categories = _documents(spark, folder), ["low_quality", "toxic"]
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.train(docs, labels, categories)
    return toxicity.score(docs, chain, categories).select(
        "doc_id", (F.col("toxic") >= 0.5).alias("toxic"), F.col("toxic").alias("toxic_probability"), F.col("low_quality").alias("low_quality_probability"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under the interpolated model, beside a plain word model's."""
    return interpolation.scores(_documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.similar_groups(_documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(_documents(spark, folder), TOKENIZER, with_ids=False)
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with each item found."""
    return decontamination.contaminated(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 100 bytes seen earlier, and a digest of what is left."""
    docs = _documents(spark, folder)
    text = F.coalesce(F.col("text"), F.lit(""))
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text.cast("binary"), 256).alias("whole"))
    cut = substrings.without_repeats(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_removed", "n_spans")], F.coalesce("kept", "whole").alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts by kind, and all places as kind:start:end."""
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    sure = F.filter("spans", lambda s: s.certain)
    count = lambda kind: F.size(F.filter(sure, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return pii.find_pii(_documents(spark, folder)).select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, in Hilbert order over source, language and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _documents(spark, folder).select("doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return hilbert.hilbert_shards(docs, ["source", "lang", "size"], N_SHARDS, ["doc_id"]).select(
        F.col("doc_id").cast("long").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text that they decode to."""
    encoded = bytepairs.encode(_documents(spark, folder), BYTE_PAIRS)
    counted = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bytepairs.decode(counted, BYTE_PAIRS).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def characteristic_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_documents(spark, folder))
