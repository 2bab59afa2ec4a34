"""Test partitioning a binary log by key."""

import random
from itertools import groupby

from pyspark.sql.functions import col

from tagtrail.operators.partitioning import MURMUR2_SEED, murmur2
from tagtrail.plans.topics.queries import copartition_product_topic
from tests.support.logs import InputDataset, make_frame, collect_sorted_rows


def compute_library_hash(spark, key):
    """Compute the unsigned MurmurHash2 of a key with the Apache Commons Codec library bundled with Spark."""
    return (
        spark._jvm.org.apache.commons.codec.digest.MurmurHash2.hash32(
            key, len(key), MURMUR2_SEED - 2**32
        )
        % 2**32
    )


def test_murmur2_matches_commons_codec_across_key_lengths(spark):
    keys = [
        b"abc",
        b"\xff" * 8,
        b"\x00" * 5,
        *map(random.Random(1).randbytes, range(14)),
    ]
    hashed_df = spark.createDataFrame(
        [(key,) for key in keys], "key binary"
    ).withColumn("hash", murmur2(col("key")))
    assert collect_sorted_rows(hashed_df) == sorted(
        (key, compute_library_hash(spark, key)) for key in keys
    )
    assert compute_library_hash(spark, b"abc") == 479470107


def test_copartition_assigns_each_key_to_one_partition_and_preserves_order(
    spark, tiny_chunks, tmp_path
):
    rng = random.Random(2)
    keys = [b"hot"] * 4 + [b"", b"a", b"A", b"\xff", None]
    values = [None, b"", b"\x00value"]
    log = [
        make_frame(
            offset,
            rng.randrange(9),
            rng.choice(keys),
            rng.choice(values),
            log_partition=partition,
        )
        for offset in range(0, 60, 2)
        for partition in (0, 1)
    ]
    partition_by_key = {
        key: compute_library_hash(spark, key) % 2**31 % 3 for key in keys[:-1]
    }
    keyed_rows = sorted(
        (row for row in log if row["record_key"] is not None),
        key=lambda row: partition_by_key[row["record_key"]],
    )
    expected = [
        (
            *envelope,
            target_partition,
            target_offset,
            key.hex(),
            None if value is None else value.hex(),
        )
        for target_partition, rows in groupby(
            keyed_rows, key=lambda row: partition_by_key[row["record_key"]]
        )
        for target_offset, (*envelope, key, value) in enumerate(map(dict.values, rows))
    ]
    dataset = InputDataset.write(
        tmp_path, product_frames=rng.sample(log + log[:9], len(log) + 9)
    )
    assert collect_sorted_rows(
        copartition_product_topic(spark, dataset.path, partitions=3)
    ) == sorted(expected)
