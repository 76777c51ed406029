"""A corpus made ready for training, stage by stage.

Toxic documents go, repeated passages and lines stay in one document only, one
document of every near-duplicate group stays, documents that leak a benchmark go,
and what is left becomes tokens.  Every stage reads what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.benchmark_leaks import drop_leaking_documents
from tillwise.llm.byte_bpe import encode_documents, vocabulary_path
from tillwise.llm.common import read_table
from tillwise.llm.near_duplicates import keep_one_per_group
from tillwise.llm.repeated_lines import drop_repeated_lines
from tillwise.llm.toxicity import score_toxicity, train
from tillwise.session import scratch_path

#: Documents that are toxic with at least this probability are left out.
TOXIC = 0.7


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on all labels, doesn't reject."""
    model = train(docs, read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs.withColumn("__kept_text", docs["text"]), model)
    return scored.where(scored["toxicity"] < TOXIC).withColumnRenamed("__kept_text", "text").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which shared lines of 60 characters or more stand once in the corpus.

    Shorter lines also recur by chance, such as a common phrase or a line of code.  From
    20 characters on they stand once if ten documents share them.  Copies of a whole
    document keep its lines: the next stage removes the copies themselves.
    """
    cleaned = drop_repeated_lines(docs, min_docs=10, min_chars=20, keep_first=True, long_chars=60, copy_percent=80)
    return cleaned.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose sets of five-word shingles are at least 0.8 alike."""
    return keep_one_per_group(docs, words=5, percent=80)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, with digests of the ids and of what they decode to."""
    return encode_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("repeated_lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_leaks", without_benchmark_leaks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``; each result is written to the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
