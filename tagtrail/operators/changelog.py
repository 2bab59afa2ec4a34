"""Derive current state, version history and point-in-time diffs from the product changelog.

A product is identified by the record key, never by the id in the payload. Its changes are applied in log order.
A change's effective time is the running maximum of the log timestamps for its key, so a back-dated update still
supersedes the previous version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    exists,
    explode,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tagtrail.functions.tags import tag_list, tag_set
from tagtrail.functions.times import timestamp_literal
from tagtrail.operators import ordered
from tagtrail.sources.schemas import CHANGE_ORDER, ENVELOPE_COLUMNS, POSITION_COLUMNS

CHANGE_COLUMNS = (*ENVELOPE_COLUMNS, "record_key", "is_tombstone", "tags")


def filter_keyed_changes(changes: DataFrame) -> DataFrame:
    """Keep changes with a non-null record key and select the columns that determine product state."""
    return changes.filter(col("record_key").isNotNull()).select(*CHANGE_COLUMNS)


def get_latest_by_key(changes: DataFrame) -> DataFrame:
    """Return the latest change for each key, including tombstones."""
    return ordered.last_per_group(
        filter_keyed_changes(changes), ["record_key"], CHANGE_ORDER
    )


def current_products(changes: DataFrame) -> DataFrame:
    """Return the current catalogue: each active product with its tags and the log position of its latest change."""
    active = get_latest_by_key(changes).filter(~col("is_tombstone"))
    return active.select(
        col("record_key").alias("product_id"),
        tag_list().alias("tags"),
        *ENVELOPE_COLUMNS,
    )


def build_change_history(
    changes: DataFrame, increment_col: str | None = None
) -> DataFrame:
    """Deduplicate keyed changes and add a 1-based ``sequence``, ``valid_from`` and ``valid_to``.

    ``valid_to`` is exclusive, and null for a key's latest change. Tombstones and empty intervals are kept. To resume
    from an earlier history, pass ``increment_col``, the column holding the number of changes each row represents.
    """
    history = ordered.scan(
        ordered.materialize_for_scan(
            changes.filter(col("record_key").isNotNull()).distinct(), "changes"
        ),
        ["record_key"],
        CHANGE_ORDER,
        sequence=(
            ordered.RunningSum(increment_col) if increment_col else ordered.row_number()
        ),
        valid_from=ordered.RunningMax("record_ts"),
        valid_to=ordered.lead("record_ts"),
    )
    return history.withColumn(
        "valid_to",
        when(col("valid_to").isNotNull(), greatest("valid_from", "valid_to")),
    )


def build_product_versions(changes: DataFrame) -> DataFrame:
    """Return product versions with their validity intervals and tags, excluding tombstones and empty intervals."""
    has_duration = col("valid_to").isNull() | (col("valid_to") > col("valid_from"))
    versions = build_change_history(filter_keyed_changes(changes)).filter(
        ~col("is_tombstone") & has_duration
    )
    return versions.select(
        col("record_key").alias("product_id"),
        "valid_from",
        "valid_to",
        tag_list().alias("tags"),
        "log_offset",
    )


def catalog_diff(changes: DataFrame, from_ts: datetime, to_ts: datetime) -> DataFrame:
    """Return the products added, removed or retagged between two timestamps, with the tags that differ."""
    before, after = col("before"), col("after")
    snapshots = (
        build_product_versions(changes)
        .filter(_is_valid_at(from_ts) | _is_valid_at(to_ts))
        .groupBy("product_id")
        .agg(
            F.max(when(_is_valid_at(from_ts), sort_array(tag_set()))).alias("before"),
            F.max(when(_is_valid_at(to_ts), sort_array(tag_set()))).alias("after"),
        )
    )
    return snapshots.filter(~before.eqNullSafe(after)).select(
        "product_id",
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("retagged")
        .alias("change_kind"),
        array_except(tag_list(after), tag_list(before)).alias("tags_added"),
        array_except(tag_list(before), tag_list(after)).alias("tags_removed"),
    )


def compact(changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep the changes needed to replay lookups from ``cutoff``: the versions active then, and all later changes."""
    is_retained = (col("valid_from") > timestamp_literal(cutoff)) | (
        _is_valid_at(cutoff) & ~col("is_tombstone")
    )
    return build_change_history(changes).filter(is_retained).select(*changes.columns)


def extract_tag_changes(changes: DataFrame) -> DataFrame:
    """Return one row for each tag added or removed by a keyed change, with the change's columns."""

    def diff_tags(change_kind: str, left: Column, right: Column) -> Column:
        return struct(
            lit(change_kind).alias("change_kind"),
            array_except(left, right).alias("moved"),
        )

    normalized = changes.distinct().withColumn(
        "tags", tag_set(when(~col("is_tombstone"), col("tags")))
    )
    lagged = ordered.scan(
        normalized, ["record_key"], CHANGE_ORDER, earlier_tags=ordered.lag("tags")
    )
    after = col("tags")
    before = tag_list("earlier_tags")
    return (
        lagged.select(
            "*",
            inline(
                array(
                    diff_tags("added", after, before),
                    diff_tags("removed", before, after),
                )
            ),
        )
        .withColumn("tag", explode("moved"))
        .drop("tags", "earlier_tags", "moved")
    )


def find_data_quality_issues(changes: DataFrame) -> DataFrame:
    """Return one row per record and violation of the schema or of the join's assumptions."""
    key = col("record_key")
    is_upsert = ~col("is_tombstone")
    has_null = (
        col("product_id").isNull()
        | col("tags").isNull()
        | exists("tags", lambda tag: tag.isNull())
    )
    records = changes.select(
        *ENVELOPE_COLUMNS,
        "record_key",
        "is_tombstone",
        (is_upsert & has_null).alias("null_field"),
        (is_upsert & (key != col("product_id"))).alias("key_mismatch"),
    ).distinct()
    keyed_records = ordered.scan(
        records.filter(key.isNotNull()),
        ["record_key"],
        CHANGE_ORDER,
        latest_ts=ordered.RunningMax("record_ts"),
        earlier_partition=ordered.lag("log_partition"),
        was_deleted=ordered.lag("is_tombstone"),
    )
    checks = {
        "null_key": key.isNull(),
        "null_field": col("null_field"),
        "key_mismatch": col("key_mismatch"),
        "back_dated": col("record_ts") < col("latest_ts"),
        "moved_partition": col("log_partition") != col("earlier_partition"),
        "idle_delete": key.isNotNull()
        & col("is_tombstone")
        & coalesce("was_deleted", lit(True)),
    }
    violations = explode(
        array(*[when(condition, issue) for issue, condition in checks.items()])
    )
    return (
        keyed_records.unionByName(
            records.filter(key.isNull()), allowMissingColumns=True
        )
        .select(*POSITION_COLUMNS, violations.alias("issue"), "record_key")
        .filter(col("issue").isNotNull())
    )


def _is_valid_at(timestamp: datetime) -> Column:
    as_of = timestamp_literal(timestamp)
    return (col("valid_from") <= as_of) & (
        col("valid_to").isNull() | (col("valid_to") > as_of)
    )
