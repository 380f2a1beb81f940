"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table that is written before the
next stage reads it. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.boilerplate import remove_shared_lines
from cardwatch.llm.components import stored
from cardwatch.llm.decontamination import remove_contaminated
from cardwatch.llm.near_duplicates import near_duplicates
from cardwatch.llm.packing import pack
from cardwatch.llm.quality import score_quality


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality scorer takes for prose."""
    return score_quality(docs).where("keep").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many sites share; ``n_chars`` follows the text."""
    return remove_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    dropped = stored(near_duplicates(docs).where(~F.col("kept")).select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return remove_contaminated(docs, benchmark).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of neighbouring documents, a row per piece."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_prose),
    ("line dedup", drop_shared_lines),
    ("near dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
