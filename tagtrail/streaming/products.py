"""Streaming jobs for the product changelog, and the product state that other jobs build from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from tagtrail.functions.tags import tag_list
from tagtrail.operators import changelog
from tagtrail.operators.ordered import last_per_group
from tagtrail.operators.timeline import Timeline
from tagtrail.sources.schemas import (
    CHANGE_ORDER,
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    POSITION_COLUMNS,
    PRODUCT_CHANGES_SCHEMA,
)
from tagtrail.sources.scratch import materialize
from tagtrail.sources.stored import StoredTable, cluster_by_hash
from tagtrail.sources.topics import Topic
from tagtrail.streaming.runner import Batch, Consumer, StreamRun

LATEST_CHANGES_SCHEMA = (
    f"{ENVELOPE_SCHEMA}, record_key string, is_tombstone boolean, tags array<string>"
)
VERSIONS_SCHEMA = (
    "log_partition bigint, log_offset bigint, record_key string, is_tombstone boolean, tags array<string>, "
    "sequence bigint, valid_from timestamp, valid_to timestamp"
)
PRODUCT_TABLE_SCHEMA = (
    f"product_id string, is_deleted boolean, tags array<string>, {ENVELOPE_SCHEMA}"
)
TAG_CHANGES_SCHEMA = "log_partition bigint, log_offset bigint, tag string, change_kind string, product_id string, record_ts timestamp"


class ProductHistory:
    """Full product version history (SCD Type 2), so as-of joins stay correct however far ahead the changelog is.

    The history is a table joined to each micro-batch, because per-key operator state would send all lookups for a
    hot key through one task. It has one row per change. Tombstones are retained, so a redelivery cannot undo a delete.
    """

    def __init__(self, consumer: Consumer):
        self._table = consumer.state(
            "product-versions",
            VERSIONS_SCHEMA,
            ["record_key", "sequence"],
            cluster_by_hash("record_key"),
        )

    def advance(
        self, changes: DataFrame | None, commit_id: str, lookups: DataFrame, at: Column
    ) -> Timeline:
        """Apply a batch's changes, if any, and return the versions of the products in its lookups and changes.

        Versions closed at or before the lookups' earliest ``at`` are excluded. If that is null, all closed ones are.
        """
        if not self._table.is_new(before=commit_id):
            versions = self._revise(changes, commit_id, lookups, at)
        elif changes is None:
            versions = self._table.read(before=commit_id)
        else:
            versions = self._store(
                changelog.build_change_history(changelog.filter_keyed_changes(changes)),
                commit_id,
            )
        intervals = versions.withColumns(
            {"effective_ts": col("valid_from"), "tags": tag_list()}
        )
        return Timeline(
            intervals.withColumnRenamed("record_key", "product_id"),
            ["product_id"],
            is_stored=True,
        )

    def _revise(
        self, changes: DataFrame | None, commit_id: str, lookups: DataFrame, at: Column
    ) -> DataFrame:
        referenced_keys = lookups.select(
            col("product_id").alias("record_key"),
            at.alias("at"),
            lit(False).alias("is_change"),
        )
        if changes is not None:
            referenced_keys = referenced_keys.union(
                changes.select("record_key", lit(None), lit(True))
            )
        requested_products = referenced_keys.groupBy("record_key").agg(
            F.min("at").alias("since"), bool_or("is_change").alias("is_changed")
        )
        existing_versions = materialize(
            self._versions_of(
                materialize(requested_products, "wanted-products"), commit_id
            ),
            "versions",
        )
        if changes is None:
            return existing_versions.drop("is_changed")
        needs_update = col("is_changed") & col("valid_to").isNull()
        latest_changes = versions_to_changes(
            existing_versions.filter(needs_update), col("sequence").alias("steps")
        )
        combined_changes = (
            filter_new_changes(changelog.filter_keyed_changes(changes), latest_changes)
            .withColumn("steps", lit(1))
            .unionByName(latest_changes)
        )
        updated_versions = self._store(
            changelog.build_change_history(combined_changes, "steps"), commit_id
        )
        return updated_versions.unionByName(
            existing_versions.filter(~needs_update).drop("is_changed")
        )

    def _versions_of(self, requested_products: DataFrame, commit_id: str) -> DataFrame:
        """Read the requested products' versions that are valid after the earliest ``since``, with ``is_changed``.

        A closed version is never rewritten, so only open rows (null ``valid_to``) can be stale. A product's
        latest open row is its current version.
        """
        is_open = col("valid_to").isNull()
        since = requested_products.agg(F.min("since")).scalar()
        slot_filter = self._table.in_slots(
            requested_products.select(self._table.clustering.slot)
        )
        stored_versions = self._table.read_writes(
            commit_id, slot_filter & (is_open | (col("valid_to") > since))
        )
        matched_versions = stored_versions.join(
            requested_products.drop("since"), "record_key"
        ).withColumn("ended", when(~is_open, col("sequence")))
        return last_per_group(
            matched_versions, ["record_key", "ended"], ["sequence"]
        ).drop("ended")

    def _store(self, history: DataFrame, commit_id: str) -> DataFrame:
        return self._table.merge_and_reread(
            history.drop("record_ts", "steps"), commit_id
        )


def versions_to_changes(versions: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert ``changelog.build_change_history`` rows to change records, using ``valid_from`` as the timestamp."""
    return versions.withColumn("record_ts", col("valid_from")).select(
        *changelog.CHANGE_COLUMNS, *extra_columns
    )


def filter_new_changes(changes: DataFrame, last_applied: DataFrame) -> DataFrame:
    """Drop redeliveries by keeping only the changes after each product's last applied change."""
    last_positions = last_applied.select(
        col("record_key").alias("known_key"), struct(*CHANGE_ORDER).alias("reached")
    )
    is_redelivery = (col("record_key") == col("known_key")) & (
        struct(*CHANGE_ORDER) <= col("reached")
    )
    return changes.join(last_positions, is_redelivery, "anti")


def product_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table written by ``maintain_product_table``."""
    return StoredTable(spark, path, PRODUCT_TABLE_SCHEMA, ["product_id"])


def maintain_product_table(
    spark: SparkSession, run: StreamRun, *, products: Topic, table: str
) -> None:
    """Upsert each product's latest state into a stored table, regardless of the order in which changes arrive.

    Products are soft-deleted, because the tombstone's log position is needed to reject older changes.
    """
    target_table = product_table(spark, table)

    def upsert_batch(batch: Batch) -> None:
        incoming = batch.rows.select(
            col("record_key").alias("product_id"),
            col("is_tombstone").alias("is_deleted"),
            when(~col("is_tombstone"), tag_list()).alias("tags"),
            *ENVELOPE_COLUMNS,
        )
        existing = target_table.read(
            before=batch.commit, only=incoming.select("product_id")
        )
        target_table.merge(
            last_per_group(
                incoming.unionByName(existing), ["product_id"], CHANGE_ORDER
            ),
            batch.commit,
        )

    consumer = Consumer(spark, "product-table", run)
    consumer.process(
        changelog.filter_keyed_changes(consumer.read(products, PRODUCT_CHANGES_SCHEMA)),
        upsert_batch,
    )


def publish_tag_changes(
    spark: SparkSession, run: StreamRun, *, products: Topic, output: Topic
) -> None:
    """Convert the changelog into a feed of added and removed tags, for incrementally updating a tag index."""
    consumer = Consumer(spark, "tag-changes", run)
    state = consumer.state("products", LATEST_CHANGES_SCHEMA, ["record_key"])

    def publish_batch(batch: Batch) -> None:
        changes = batch.rows.withColumn("is_applied", lit(False))
        if not state.is_new(before=batch.commit):
            last_applied = materialize(
                state.read(before=batch.commit, only=changes.select("record_key")),
                "known-products",
            )
            changes = filter_new_changes(changes, last_applied).unionByName(
                last_applied.withColumn("is_applied", lit(True))
            )
        tag_changes = changelog.extract_tag_changes(changes).filter(~col("is_applied"))
        product_id = col("record_key").alias("product_id")
        output.append(
            tag_changes.select(
                *POSITION_COLUMNS, "tag", "change_kind", product_id, "record_ts"
            ),
            batch.commit,
        )
        state.merge(changelog.get_latest_by_key(changes), batch.commit)

    consumer.process(
        changelog.filter_keyed_changes(consumer.read(products, PRODUCT_CHANGES_SCHEMA)),
        publish_batch,
    )
