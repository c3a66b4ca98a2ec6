"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes the documents that the stage before it kept and returns them with its own
decisions applied, with the same columns; the last one returns token ids. ``run`` writes every
stage's result as Parquet in the session's shared folder and reads it back, so a lost executor
repeats one stage at most. Rows without a ``doc_id`` are kept by every stage that goes by ids. Of
rows that repeat a ``doc_id`` one stays.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontamination, language_id, line_dedup, pieces, simhash
from pitwall.llm.rows import one_row_each
from pitwall.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str, languages: Collection[str] = ()) -> DataFrame:
    """Drop documents in which no language can be recognised: null texts and texts without letters.

    If ``languages`` are given, documents in any other language go too.
    """
    found = language_id.identify(docs, language_id.learn_profiles(docs))
    unwanted = ~F.col("lang_pred").isin(*languages) if languages else F.col("lang_pred") == language_id.UNDETERMINED
    rejected = found.where(unwanted).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def unique_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that a document with a smaller id also holds; all documents stay."""
    return line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, once if its row is repeated."""
    later = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return one_row_each(docs.join(later, "doc_id", "left_anti").select(docs.columns), "doc_id")


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaked = decontamination.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaked.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    return pieces.encode_and_decode(docs, pieces.Vocabulary.load())


STAGES = [
    ("language", known_language),
    ("lines", unique_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark", no_benchmark_text),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
