"""Partition a binary log by key, as Kafka producers do by default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    conv,
    length,
    lit,
    sequence,
    shiftright,
    substring,
    when,
)

from tagtrail.operators import ordered
from tagtrail.sources.schemas import CHANGE_ORDER, FRAMES_SCHEMA

REPARTITIONED_FRAMES_SCHEMA = (
    f"{FRAMES_SCHEMA}, source_partition bigint, source_offset bigint"
)

# The 32-bit MurmurHash2 multiplier and the seed that Kafka uses.
MURMUR2_MULTIPLIER = 0x5BD1E995
MURMUR2_SEED = 0x9747B28C


def murmur2(key: Column) -> Column:
    """Compute the MurmurHash2 of a binary key as an unsigned 32-bit value."""
    size = length(key)

    def read_word(offset: Column) -> Column:
        """Read four bytes, or as many as remain, as a little-endian integer."""
        hex_digits = concat(
            lit("0"),
            *[F.hex(substring(key, offset + byte, 1)) for byte in (4, 3, 2, 1)],
        )
        return conv(hex_digits, 16, 10).cast("bigint")

    def multiply(value: Column) -> Column:
        return (value * MURMUR2_MULTIPLIER).bitwiseAND(0xFFFFFFFF)

    def xor_shift(value: Column, bits: int) -> Column:
        return value.bitwiseXOR(shiftright(value, bits))

    def mix_block(state: Column, offset: Column) -> Column:
        block_hash = multiply(state).bitwiseXOR(
            multiply(xor_shift(multiply(read_word(offset)), 24))
        )
        tail_hash = multiply(state.bitwiseXOR(read_word(offset)))
        return (
            when(offset + 4 <= size, block_hash)
            .when(offset < size, tail_hash)
            .otherwise(state)
        )

    offsets = sequence(lit(0), size, lit(4))
    initial_state = lit(MURMUR2_SEED).bitwiseXOR(size)
    return aggregate(
        offsets,
        initial_state,
        mix_block,
        lambda state: xor_shift(multiply(xor_shift(state, 13)), 15),
    )


def partition_by_key(log: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate records with non-null keys and assign each a new partition and offset.

    The original position is kept as ``source_partition`` and ``source_offset``. Each key maps to one partition.
    New offsets start at 0 and follow the order in which changes apply, so the result is an equivalent changelog.
    """
    if num_partitions < 1:
        raise ValueError("a topic needs at least one partition")
    target_partition = (
        murmur2(col("record_key")).bitwiseAND(0x7FFFFFFF) % num_partitions
    )
    records = (
        log.filter(col("record_key").isNotNull())
        .distinct()
        .withColumn("target", target_partition)
    )
    records = ordered.materialize_for_scan(records, "records")
    return ordered.scan(
        records, ["target"], CHANGE_ORDER, number=ordered.row_number()
    ).select(
        col("target").alias("log_partition"),
        (col("number") - 1).alias("log_offset"),
        "record_ts",
        "record_key",
        "record_value",
        col("log_partition").alias("source_partition"),
        col("log_offset").alias("source_offset"),
    )
