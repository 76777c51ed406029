"""Corpus jobs: each applies one operator to a stored table and returns its result.

All take ``(spark, root)``, where ``root`` holds one Parquet file or folder per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.benchmark_leaks import benchmark_leaks
from tillwise.llm.byte_bpe import encode_documents, vocabulary_path
from tillwise.llm.common import read_table
from tillwise.llm.hard_negatives import mine_hard_negatives
from tillwise.llm.html_text import extract_main_text
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.near_duplicates import near_duplicates
from tillwise.llm.repeated_lines import drop_repeated_lines
from tillwise.llm.sharding import shard_documents
from tillwise.llm.text_quality import judge_quality
from tillwise.llm.toxicity import score_toxicity, train
from tillwise.llm.url_trust import judge_urls
from tillwise.llm.vector_search import top_k, whole_components
from tillwise.llm.word_runs import collapse_runs
from tillwise.session import scratch_path

#: Sections of the web that are kept or left out by hand.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of two words."""
    found = near_duplicates(read_table(spark, root, "documents"), words=2, percent=80)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def shards_job(spark: SparkSession, root: str) -> DataFrame:
    """A place in one of 40 shards of near-equal bytes for every document."""
    placed = shard_documents(read_table(spark, root, "documents"), 40, scratch_path(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without lines that ten documents share."""
    cleaned = drop_repeated_lines(read_table(spark, root, "documents"), min_docs=10, min_chars=1)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, also re-parameterised ones."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("row_key")


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(read_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    encoded = encode_documents(read_table(spark, root, "documents"), vocabulary_path(), keep_ids=False)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, root, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted")
    )


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep, by rules and by the trust of their hosts."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, root, "documents"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    vectors = whole_components(read_table(spark, root, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def word_runs_report(docs: DataFrame) -> DataFrame:
    """How many runs each text has, its most repetitive one, and digests of all runs and of the text without repeats."""
    most = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("most", most)
    start, period, length = -F.col("most.col2"), -F.col("most.col3"), F.col("most.length")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
        "n_words",
    )


def text_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the quality rules keep, with the figures that the rules use."""
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = judge_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *figures, base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"))


def hard_negatives_report(labelled: DataFrame) -> DataFrame:
    """Five hard negatives for each of the five best positives of every hundredth vector."""
    vectors = whole_components(labelled, 256, "label")
    return mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
