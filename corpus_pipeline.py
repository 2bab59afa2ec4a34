"""Prepare a corpus for training: filter it, deduplicate it, decontaminate it and encode it.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but the last
preserve the document columns. This module is part of ``tagtrail.llm``, whose operators define how null, empty
and duplicate rows are handled. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tagtrail.llm import bpe, decontamination, quality, repeats, simhash
from tagtrail.llm.queries import (
    load_default_vocabulary,
    train_quality_model,
    read_table,
)
from tagtrail.session import build_session
from tagtrail.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    return quality.drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (word-trigram SimHash, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in an earlier document, and drop documents left empty."""
    return repeats.remove_repeats(docs, length=50).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding ``token_ids`` and the token count ``n_tokens``."""
    return bpe.with_token_ids(docs, load_default_vocabulary()).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in shared storage.

    The result is backed by scratch storage and is only valid for the lifetime of the process.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="the folder that holds documents, labels and benchmark as <name>.parquet",
    )
    parser.add_argument("result", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.result)


if __name__ == "__main__":
    main()
