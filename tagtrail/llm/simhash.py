"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated and then searched in BK-trees (see ``bk_trees``). Probing every tree with every
fingerprint would take quadratic time, so the trees are sharded by blocks of bits: fingerprints that differ in few
bits agree in most blocks (Manku, Jain and Das Sarma, 2007). Each shard is probed with its own fingerprints.
An oversized hash bucket (``cell``) is split into several shards, whose trees are joined to the bucket's other
shards. Spark broadcasts the trees if they fit within its broadcast threshold. The search is exact, but returns
only enough edges to preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tagtrail.llm.batches import sliced_udf
from tagtrail.llm.bk_trees import BKForest
from tagtrail.llm.rows import row_key, unused_column_name, text_bytes
from tagtrail.operators.graphs import connected_components
from tagtrail.sources.scratch import materialize

FINGERPRINT_BITS = 64
SEED = 42
MAX_RADIUS = 8
# Blocks are chosen so that at most roughly this many unrelated fingerprints share a tree.
TREE_SIZE = 64
SHARD_SIZE = 4096


def compute_fingerprint(text: Column | str = "text", shingle: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer, or zero if it is null or has no words.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in the XXH64 of
    more than half of the shingles of ``shingle`` words. A shorter text is treated as a single shingle.
    """

    def simhash_text(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle, len(words))))),
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(simhash_text, texts.to_pylist())), "<i8")
        )

    return sliced_udf(simhash_batch, "bigint")(text_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, linking fingerprints within ``radius`` bits.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null. Null
    and empty texts form one group.
    """
    fingerprints = _materialize_fingerprints(docs, shingle)
    representatives = materialize(
        _find_group_representatives(fingerprints, radius), "leaders"
    )
    component_id = col("leader.doc_id").alias("component_id")
    return fingerprints.join(representatives, "fingerprint").select(
        "key.doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, per group from ``find_near_duplicate_groups``."""
    key_name = unused_column_name(docs)
    representatives = _find_group_representatives(
        _materialize_fingerprints(docs, shingle), radius
    ).filter(col("leader") == col("first"))
    keys = materialize(representatives.select(col("leader").alias(key_name)), "leaders")
    # Cast to the materialized key's exact type so that the join reuses the deduplication shuffle.
    keyed_docs = docs.withColumn(
        key_name, row_key().cast(keys.schema[key_name].dataType)
    )
    return (
        keyed_docs.dropDuplicates([key_name])
        .join(keys, key_name, "semi")
        .drop(key_name)
    )


def links(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return enough edges (``source``, ``target``) to connect all distinct fingerprint pairs within ``radius``."""
    num_fingerprints = fingerprints.count()
    bucket = pmod(
        xxhash64(col("fingerprint").bitwiseAND(col("mask"))),
        lit(2 * num_fingerprints // shard_size + 1),
    )
    masks = F.array(
        *[
            lit(mask).cast("bigint")
            for mask in build_block_masks(num_fingerprints, radius)
        ]
    )
    entries = fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).withColumn("cell", bucket)
    oversized_buckets = (
        entries.groupBy("mask", "cell")
        .agg(ceil(F.count("*") / shard_size).alias("parts"))
        .filter("parts > 1")
    )
    entries = entries.join(
        materialize(oversized_buckets, "cells"), ["mask", "cell"], "left"
    )
    shards = entries.withColumn("part", pmod(xxhash64("fingerprint"), "parts")).groupBy(
        "mask", "cell", "part"
    )

    def build_forest(shard: pa.Table) -> pa.Table:
        forest = BKForest.build(
            shard["mask"][0].as_py(), np.sort(shard["fingerprint"].to_numpy())
        )
        shard_key = {column: shard[column][:1] for column in ("mask", "cell", "part")}
        return pa.table(
            {**shard_key, "values": [forest.values], "edges": [forest.edges]}
        )

    def search_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask, *arrays in zip(*batch.columns):
                values, edges, probes = (array.values.to_numpy() for array in arrays)
                endpoints = BKForest(mask.as_py(), values, edges).spanning_links(
                    probes, radius
                )
                yield pa.record_batch(list(endpoints), ["source", "target"])

    schema = "mask bigint, cell bigint, part bigint, values array<bigint>, edges array<bigint>"
    forests = materialize(shards.applyInArrow(build_forest, schema), "forests")
    probe_shards = forests.select(
        "mask", "cell", col("part").alias("home"), col("values").alias("probes")
    )
    cross_shard_searches = forests.join(probe_shards, ["mask", "cell"]).filter(
        col("home") < col("part")
    )
    searches = forests.select("mask", "values", "edges", col("values").alias("probes"))
    searches = searches.union(cross_shard_searches.select(*searches.columns))
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return searches.repartition(num_partitions, "mask", "values", "probes").mapInArrow(
        search_forests, "source bigint, target bigint"
    )


def build_block_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Build signed bitmasks such that any two values within ``radius`` bits match under at least one.

    Each mask omits ``radius`` blocks of bits. More blocks mean more masks, but each covers more bits, which gives
    smaller trees.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS} bits")
    num_blocks = next(
        n
        for n in count(radius + 1)
        if num_fingerprints <= TREE_SIZE << FINGERPRINT_BITS * (n - radius) // n
    )
    block_bits = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_bits, num_blocks - radius)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _materialize_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    return materialize(
        docs.select(
            row_key().alias("key"),
            compute_fingerprint(shingle=shingle).alias("fingerprint"),
        ),
        "prints",
    )


def _find_group_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest row key (``first``) and its group's (``leader``)."""

    def min_key_nulls_last(key: str) -> Column:
        return F.min(struct(col(key)["doc_id"].isNull(), key))[key]

    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            min_key_nulls_last("key").alias("first")
        ),
        "distinct",
    )
    edges = materialize(
        links(distinct.select("fingerprint"), radius).distinct(), "links"
    )
    nodes = edges.select(explode(F.array("source", "target")).alias("node")).distinct()
    members = distinct.join(
        connected_components(nodes, edges).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    groups = materialize(
        members.groupBy("component").agg(min_key_nulls_last("first").alias("leader")),
        "groups",
    )
    representatives = members.join(groups, "component").select("fingerprint", "leader")
    return distinct.join(representatives, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
