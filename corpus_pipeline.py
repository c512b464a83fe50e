"""Prepare the documents table for training: filter, deduplicate and pack it.

Each stage is a function of (spark, docs, folder) that returns a DataFrame; its
rows are stored as Parquet and become the ``docs`` of the next stage. All stages
but the last return the columns of ``documents``. Documents of which a stage
leaves no word go with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.jaccard_join import keep_one_of_each
from postlens.llm.line_dedup import remove_repeated_lines
from postlens.llm.packing import pack_documents
from postlens.llm.quality import keep_good_documents
from postlens.llm.store import saved
from postlens.llm.substring_dedup import remove_repeats
from postlens.llm.tokens import tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that their host repeats."""
    return keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep only the first of all equal runs of lines."""
    rows = remove_repeated_lines(docs)
    emptied = (F.col("n_lines_removed") > 0) & ~F.col("text").rlike("[^ \\t-\\r]")
    return rows.where(~emptied).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of thirteen words or more that an earlier document holds."""
    rows = remove_repeats(docs)
    emptied = (F.col("n_removed") > 0) & (F.col("text") == "")
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return rows.where(~emptied).withColumn("n_chars", length).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' token ids in sequences of 1,024."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
