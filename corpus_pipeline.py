"""Prepares the documents of a corpus for training, one stage after the other.

Each stage is a function of (spark, docs, tables_dir) that works on all documents its
predecessor kept. ``run`` writes what a stage returns to the shared folder and reads it
back, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioframe.llm import encoding, line_dedup, near_duplicates, packing, pii, quality
from cardioframe.llm.jobs import documents
from cardioframe.session import job_folder


def measured(docs: DataFrame) -> DataFrame:
    """The documents with their lengths brought up to date."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; a document that loses all its text goes."""
    removed = "removed_lines"
    while removed in docs.columns:
        removed += "_"
    cut = line_dedup.deduplicate_lines(docs, removed_column=removed)
    left = cut.where((F.size(removed) == 0) | F.col("text").rlike(r"\S"))
    return measured(left.drop(removed))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    return measured(pii.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the documents in training sequences."""
    return packing.pack(docs, encoding.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table of documents."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        folder = job_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
