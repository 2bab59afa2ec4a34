"""Queries that run the operators on full stored tables. ``data_dir`` contains each table as ``<name>.parquet``.

Large outputs are reported as SHA-256 digests so that runs can be compared row by row.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from tagtrail.llm import (
    bpe,
    decontamination,
    html_extraction,
    language_model,
    licenses,
    quality,
    repeats,
    simhash,
)

NUM_FOLDS = 5
QUALITY_TEST_FOLD, LANGUAGE_TEST_FOLD = 0, 1
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` is in ``fold``, one of five CRC32 folds any tool can reproduce. Null ids are in none."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,256 byte-level tokens from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train the quality classifier, excluding labels in the held-out test fold."""
    return quality.fit(docs, labels.filter(~in_fold(QUALITY_TEST_FOLD)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    flagged = decontamination.with_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.drop("text")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document into token ids and decode them back to text."""
    return bpe.with_round_trip(
        _read_documents(spark, data_dir), load_default_vocabulary(tokenizers)
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    extracted = html_extraction.with_main_text(pages, html_extraction.fit(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Report per-document statistics for removing ``length``-byte substrings that occur in an earlier document."""
    return repeats.find_repeated_spans(_read_documents(spark, data_dir), length).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, depth: int = 4
) -> DataFrame:
    """Compute each document's log10 probability under context tree and unigram models, both trained on four folds."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(LANGUAGE_TEST_FOLD)
    train_docs = docs.filter(~held_out)
    baseline = language_model.score_with_unigrams(docs, train_docs).withColumnRenamed(
        "log10_probability", "base_score"
    )
    scores = language_model.score(docs, language_model.fit(train_docs, depth))
    scores = scores.select(
        "row", col("log10_probability").alias("score"), "bits_per_byte"
    )
    metric_columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    ]
    return baseline.join(scores, "row").select(
        "doc_id", held_out.alias("held_out"), *metric_columns
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle, radius
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_notices(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Label each document with the licenses it names explicitly (the baseline) or whose notices it contains."""
    return licenses.scan(_read_documents(spark, data_dir), threshold=threshold).select(
        "doc_id",
        "n_words",
        size("places").cast("bigint").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality from its text alone, and flag the documents held out from training."""
    docs = _read_documents(spark, data_dir)
    scored = quality.with_score(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        in_fold(QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
