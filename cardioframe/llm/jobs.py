"""Jobs of (spark, tables_dir) that apply the operators to the tables of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioframe.llm import centroids, encoding, fill_in_middle, language_model, line_dedup, near_duplicates, packing, pii, quality
from cardioframe.llm import repeated_passages, token_files, transducer, vector_search
from cardioframe.session import job_folder


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as binary token files and reads each document's place back from them."""
    folder = job_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), folder, encoding.tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places all documents in training sequences of 1,024 tokens."""
    return packing.pack(documents(spark, tables_dir), encoding.tokenizer_file("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and which exceed a context of 2,048 tokens."""
    return encoding.count_tokens(documents(spark, tables_dir), encoding.tokenizer_file("word_bpe_49k.json"))


def transcoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document and returns digests of both results."""
    return transducer.transcode_digests(documents(spark, tables_dir), encoding.tokenizer_file("word_bpe_49k.json"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures every document and tells which ones to keep."""
    return quality.judge(documents(spark, tables_dir))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds personal data in every document."""
    return pii.summarize_personal_data(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups near-duplicate documents and tells which one of each group to keep."""
    return near_duplicates.group_near_duplicates(documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    vectors = vector_search.whole_vectors(table, 1024, "vec_id", "embedding")
    return vector_search.search(vectors.where("id % 100 = 0"), vectors)


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts all passages of 400 bytes that occur again, and returns a digest of what is left of each document."""
    cut = repeated_passages.remove_repeated_passages(documents(spark, tables_dir), 400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them repeat an earlier line, and a digest of the text without those."""
    docs = documents(spark, tables_dir).select("doc_id", "text", F.regexp_count("text", F.lit("\\n")).alias("feeds"))
    cut = line_dedup.deduplicate_lines(docs, removed_column="removed")
    return cut.select(
        "doc_id", F.coalesce(F.col("feeds") + 1, F.lit(0)).cast("long").alias("n_lines"), F.size("removed").cast("long").alias("n_removed"),
        F.array_sort("removed").alias("removed_lines"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all vectors of 64 components around 40 centroids, with the spread of each group and a digest of its centroid."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    vectors = vector_search.whole_vectors(table, 256, "vec_id", "embedding").where("size(vector) = 64")
    found = centroids.cluster_vectors(vectors, centroids.hashed_seeds(vectors, 40, "2:"), rounds=5)
    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makes a fill-in-the-middle example of every document, with digests of it and of the text restored from it."""
    framed = fill_in_middle.store_frames(documents(spark, tables_dir), job_folder(spark, "framed-texts"))
    made = fill_in_middle.with_cuts(framed, seed=1).withColumn("digests", fill_in_middle.example_digests())
    moved = F.col("form") != "plain"
    return made.select(
        "doc_id", "n", "form", F.when(moved, F.col("first_cut")).alias("prefix_chars"),
        F.when(moved, F.col("second_cut") - F.col("first_cut")).alias("middle_chars"), "digests.*",
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document with a model learned from six sevenths of them, chosen by a hash of the id."""
    docs = documents(spark, tables_dir)
    return language_model.score_documents(docs, F.crc32(docs["doc_id"].cast("string")) % 7 != 2)
