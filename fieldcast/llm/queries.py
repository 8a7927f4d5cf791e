"""Predefined ``(spark, data_dir)`` queries that run each corpus operator on its full table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, get, lit, lower, lpad

from fieldcast.llm.decontamination import find_leaks
from fieldcast.llm.language_id import identify_language, train_language_model
from fieldcast.llm.licenses import scan_licenses
from fieldcast.llm.mixing import plan_mix
from fieldcast.llm.quality import apply_quality_rules
from fieldcast.llm.repeated_passages import remove_repeated_passages
from fieldcast.llm.simhash import group_near_duplicates
from fieldcast.llm.token_files import read_token_files, write_token_files
from fieldcast.llm.toxicity import score_toxicity, train_toxicity_model
from fieldcast.llm.url_filter import UrlRule, filter_urls
from fieldcast.sources.scratch import create_scratch_path
from fieldcast.sources.tables import read_table

URL_RULES = (
    UrlRule("org", "/", allow=True),
    UrlRule("example.org", "/es/", allow=False),
    UrlRule("example.org", "/en/1", allow=False),
    UrlRule("com", "/fr/", allow=True),
    UrlRule("com", "/de/", allow=False),
)
# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# Relative to the directory set in the TOKENIZER_DIR environment variable.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def held_out() -> Column:
    """Flag documents excluded from training: a 20% hash split, plus those with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def source_weight() -> Column:
    """Return each source's weight in the standard mix."""
    return lit(list(SOURCE_WEIGHTS))[col("rank") % len(SOURCE_WEIGHTS)]


def write_and_verify_tokens(docs: DataFrame) -> DataFrame:
    """Write token files to scratch space and read back per-document metadata."""
    spark = docs.sparkSession
    path = create_scratch_path(spark, "tokens")
    write_token_files(
        docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID
    )
    return read_token_files(spark, path, with_ids=False)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to its URL features."""
    verdicts_df = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their positions."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", "license", "dice", "licenses")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words across the corpus, keeping the first occurrence."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    has_repeats = (col("repeated_words") > 0).alias("has_repeats")
    return deduped_df.select(
        "doc_id",
        has_repeats,
        "n_words",
        "repeated_words",
        "removed_words",
        "removed_spans",
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~held_out()))
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, per-source boilerplate counts and quality flags."""
    verdicts_df = apply_quality_rules(
        read_table(spark, data_dir, "documents"), host="source"
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts_df.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "removed_lines",
        "removed_chars",
        "depleted",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, top match and full match details."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    top_leak = get("leaks", 0)
    return find_leaks(docs, benchmark).select(
        "doc_id",
        top_leak.isNotNull().alias("contaminated"),
        top_leak.item_id.alias("item_id"),
        coalesce(top_leak.overlap, lit(0.0)).alias("overlap"),
        "leaks",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files and return each document's location, length and checksum."""
    return write_and_verify_tokens(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document for a mix of 150% of the corpus, capped at two epochs."""
    return plan_mix(read_table(spark, data_dir, "documents"), source_weight())
