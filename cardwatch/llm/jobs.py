"""Jobs over the text tables of a data folder, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    alignment, boilerplate, chat, decontamination, fingerprints, language_model, mixture, near_duplicates, packing,
    pages, quality, toxicity)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are prose: ``doc_id``, ``quality`` and ``keep``."""
    return quality.score_quality(table(spark, data_dir, "documents")).select("doc_id", "quality", "keep")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each stays."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the lines that many sites share."""
    return boilerplate.remove_shared_lines(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with a few edits."""
    return decontamination.find_benchmark(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of neighbouring documents, a row per piece."""
    return packing.pack(table(spark, data_dir, "documents")).drop("token_ids")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of each toxicity category per document."""
    return toxicity.score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of an edited copy and of the next document."""
    return fingerprints.compare_with_next(table(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the prefix tree of all conversations holds of each, read back from its tokens."""
    return chat.digest(chat.read_back(*chat.build_tree(table(spark, data_dir, "conversations"))))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of six sevenths of them."""
    return language_model.score_documents(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return pages.extract_text(table(spark, data_dir, "pages"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in each document; the groups of ids as a hash."""
    found = alignment.align_tokenizers(table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs its sources."""
    return mixture.mix_sources(table(spark, data_dir, "documents"))
