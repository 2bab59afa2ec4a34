"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ne su ta ri vo zé ñu ber gan hol pit 語 é".split()

# Column names used by the operators, for testing collisions with input columns.
CLASHING_NAMES = (
    "_",
    "__",
    "key",
    "row",
    "id",
    "data",
    "rest",
    "chunk",
    "digest",
    "hash",
    "size",
    "kept",
    "n",
    "part",
    "a.b",
    "Score",
    "fingerprint",
    "signature",
    "token_ids",
    "contaminated",
    "quality",
    "labels",
    "node",
    "position",
)


def random_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
            for _ in range(num_words)
        )
        + "."
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty, blank and very long texts, duplicates, and one id with two texts."""
    return [
        (-5, None),
        (0, ""),
        (1, " \t\n"),
        (2, "x"),
        (3, random_text(1)),
        (3, random_text(1)),
        (3, random_text(2)),
        (4, random_text(1)),
        (None, random_text(2)),
        (None, None),
        (6, "Ünï\x00code \U0001f600 \xa0İß TAIL\x0b\x1f"),
        (2**62, random_text(3, 20_000)),
    ]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    columns = {name: [row[index] for row in rows] for index, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema).coalesce(2)


def make_documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    existing_names = {name.lower() for name in df.columns}
    return df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in CLASHING_NAMES
            if name.lower() not in existing_names
        ],
    )


def get_texts_by_id(dataset) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in dataset.table("documents")}
