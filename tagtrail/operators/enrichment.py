"""Enrich lookups with product tags and diagnose unmatched lookups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tagtrail.functions.event_types import LOOKUP
from tagtrail.functions.tags import tag_list
from tagtrail.functions.times import log_date, shift_timestamp
from tagtrail.operators import changelog, ordered
from tagtrail.operators.events import (
    filter_by_type,
    rekey_by_product,
    with_lookup_flags,
    with_product_id,
)
from tagtrail.operators.timeline import Timeline
from tagtrail.sources.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from tagtrail.sources.scratch import materialize

TAGGED_LOOKUPS_SCHEMA = (
    f"{ENVELOPE_SCHEMA}, record_key string, "
    "session_id string, event_time string, product_id string, tags array<string>"
)


def build_product_timeline(
    changes: DataFrame, reaches_back: Column | None = None
) -> Timeline:
    """Build a timeline of keyed changes for point-in-time joins on ``product_id``.

    Each interval keeps its change's columns and stores its effective time in ``effective_ts``. A key's first
    interval has no lower bound if its change satisfies ``reaches_back``.
    """
    intervals = changelog.build_change_history(changes).withColumns(
        {
            "product_id": col("record_key"),
            "effective_ts": col("valid_from"),
            "tags": tag_list(),
        }
    )
    if reaches_back is not None:
        has_unbounded_start = (col("sequence") == 1) & reaches_back
        intervals = intervals.withColumn(
            "valid_from", when(~has_unbounded_start, col("valid_from"))
        )
    return Timeline(intervals.drop("record_key"), ["product_id"])


def load_catalog(changes: DataFrame) -> DataFrame:
    """Materialize the ids and tags of the products that are active after all changes, for use in joins."""
    return materialize(
        changelog.current_products(changes).select("product_id", "tags"), "catalog"
    )


def get_final_catalog(timeline: Timeline) -> DataFrame:
    """Return the versions that are active at the end of a product timeline."""
    return timeline.intervals.filter(col("valid_to").isNull() & ~col("is_tombstone"))


def attach_tags(
    lookups: DataFrame,
    timeline: Timeline,
    time_col: str = "record_ts",
    how: str = "inner",
) -> DataFrame:
    """Join each lookup to its product's ``tags`` as of ``time_col``.

    Lookups with no active product are dropped, or get null tags if ``how`` is ``"left"``.
    """
    active_tags = when(~col("is_tombstone"), col("tags")).alias("tags")
    joined = timeline.join(lookups, time_col, [active_tags], how)
    return joined if how == "left" else joined.filter(col("tags").isNotNull())


def attach_catalog_tags(
    lookups: DataFrame, catalog: DataFrame, *columns: str
) -> DataFrame:
    """Join each lookup to its product's ``tags`` and ``columns`` in a static catalogue, dropping unmatched lookups."""
    return lookups.join(catalog.select("product_id", "tags", *columns), "product_id")


def to_tagged_records(lookups: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert tagged lookups to records for the output topic, keyed by product id."""
    return lookups.select(
        *ENVELOPE_COLUMNS,
        *extra_cols,
        col("product_id").alias("record_key"),
        "session_id",
        coalesce("event_time", lit("")).alias("event_time"),
        "product_id",
        "tags",
    )


def enrich(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay both logs and return an output record for each lookup row whose product was active at lookup time."""
    return to_tagged_records(
        attach_tags(
            rekey_by_product(events),
            build_product_timeline(changelog.filter_keyed_changes(changes)),
        )
    )


def enrich_from_catalog(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Return an output record for each lookup row whose product is active after all changes."""
    return to_tagged_records(
        attach_catalog_tags(rekey_by_product(events), load_catalog(changes))
    )


def get_distinct_lookups(events: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated lookups with their log position, timestamp, product id and any extra ``columns``."""
    return rekey_by_product(events, columns).distinct()


def enriched_lookups(events: DataFrame, changes: DataFrame, *columns: str) -> DataFrame:
    """Tag the ``get_distinct_lookups`` rows of active products. Deduplication runs before the tags widen the rows."""
    return attach_tags(
        get_distinct_lookups(events, *columns),
        build_product_timeline(changelog.filter_keyed_changes(changes)),
    )


def get_session_lookups(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the enriched lookups with a non-empty ``session_id``."""
    return enriched_lookups(events, changes, "session_id").filter(
        col("session_id") != ""
    )


def get_customer_lookups(
    events: DataFrame, changes: DataFrame, *columns: str
) -> DataFrame:
    """Return the enriched lookups with a non-empty ``customer_id``."""
    return enriched_lookups(events, changes, "customer_id", *columns).filter(
        col("customer_id") != ""
    )


def unmatched_lookups(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each lookup record dropped by enrichment, with its original columns, ``product_id`` and ``reason``."""
    timeline = _build_liveness_timeline(changes, reaches_back=lit(True))
    version_cols = ["effective_ts", col("is_tombstone").alias("is_deleted")]
    reason = (
        when(col("product_id").isNull(), "no_product_id")
        .when(col("effective_ts").isNull(), "unknown_product")
        .when(col("effective_ts") > col("record_ts"), "not_yet_published")
        .when(col("is_deleted"), "deleted")
    )
    return (
        timeline.join(
            with_product_id(filter_by_type(events, LOOKUP)),
            "record_ts",
            version_cols,
            "left",
        )
        .select(*events.columns, "product_id", reason.alias("reason"))
        .filter(col("reason").isNotNull())
        .distinct()
    )


def reconcile_daily_counts(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Return daily counts of rows read, redelivered rows and distinct records by enrichment outcome."""
    records = (
        with_lookup_flags(events)
        .groupBy(*ENVELOPE_COLUMNS, "is_tombstone", "is_lookup", "product_id")
        .count()
    )
    records = materialize(records, "records")
    has_product_id = col("product_id").isNotNull()
    joined = attach_tags(
        records.filter(has_product_id), _build_liveness_timeline(changes), how="left"
    )
    stage = (
        when(col("is_tombstone"), "tombstones")
        .when(~col("is_lookup"), "other_types")
        .when(col("product_id").isNull(), "no_product_id")
        .when(col("tags").isNull(), "no_live_product")
        .otherwise("enriched")
    )
    stages = (
        "tombstones",
        "other_types",
        "no_product_id",
        "no_live_product",
        "enriched",
    )
    return (
        joined.unionByName(records.filter(~has_product_id), allowMissingColumns=True)
        .select(log_date(), "count", stage.alias("stage"))
        .groupBy("log_date")
        .agg(
            F.sum("count").alias("rows_read"),
            F.sum(col("count") - 1).alias("redelivered"),
            *[count_if(col("stage") == name).alias(name) for name in stages],
        )
    )


def racing_lookups(
    events: DataFrame, changes: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return the lookups within ``tolerance`` of a change to their product, with counts of those changes.

    The counts are step functions of time, precomputed from the changes alone, so each lookup joins to a single
    interval rather than to every nearby change.
    """

    def build_delta(offset: timedelta, before: int, after: int) -> Column:
        return struct(
            shift_timestamp("valid_from", offset).alias("valid_from"),
            lit(before).alias("before"),
            lit(after).alias("after"),
            (col("is_tombstone").cast("int") * (before + after)).alias("deletes"),
        )

    start_delta = build_delta(-tolerance, before=0, after=1)
    change_delta = build_delta(timedelta(0), before=1, after=-1)
    end_delta = build_delta(tolerance + timedelta(microseconds=1), before=-1, after=0)
    deltas = (
        changelog.build_change_history(
            changelog.filter_keyed_changes(changes).drop("tags")
        )
        .select(
            col("record_key").alias("product_id"),
            inline(array(start_delta, change_delta, end_delta)),
        )
        .groupBy("product_id", "valid_from")
        .agg(*[F.sum(name).alias(name) for name in ("before", "after", "deletes")])
    )
    running_counts = ordered.scan(
        materialize(deltas, "change-steps"),
        ["product_id"],
        ["valid_from"],
        sequence=ordered.row_number(),
        valid_to=ordered.lead("valid_from"),
        changes_before=ordered.RunningSum("before"),
        changes_after=ordered.RunningSum("after"),
        near_deletes=ordered.RunningSum("deletes"),
    )
    count_cols = [
        "changes_before",
        "changes_after",
        (col("near_deletes") > 0).alias("near_delete"),
    ]
    lookups = rekey_by_product(events, columns=())
    joined = Timeline(running_counts, ["product_id"]).join(
        lookups, "record_ts", count_cols
    )
    return (
        joined.filter(col("changes_before") + col("changes_after") > 0)
        .drop("record_ts")
        .distinct()
    )


def compute_corrections(existing: DataFrame, expected: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes that turn the ``existing`` tagged records into ``expected``.

    The result has the columns of ``expected`` plus ``correction`` and ``old_tags``. For deletes, the ``expected``
    columns are null except for log position, timestamp and product id.
    """
    old_records = existing.select(
        *ENVELOPE_COLUMNS, "product_id", col("tags").alias("old_tags")
    )
    action = (
        when(col("old_tags").isNull(), "insert")
        .when(col("tags").isNull(), "delete")
        .otherwise("update")
    )
    return (
        expected.join(old_records, [*ENVELOPE_COLUMNS, "product_id"], "full")
        .filter(~col("old_tags").eqNullSafe(col("tags")))
        .withColumn("correction", action)
    )


def count_daily_mismatches(live_output: DataFrame, replayed: DataFrame) -> DataFrame:
    """Compare a live run with ``enriched_lookups`` and count missing, extra and differently tagged lookups per day.

    Days with no mismatches are omitted.
    """
    actual = live_output.select(*ENVELOPE_COLUMNS, "product_id", "tags").distinct()
    metric_names = {"insert": "missing", "delete": "surplus", "update": "other_tags"}
    count_cols = [
        count_if(col("correction") == action).alias(name)
        for action, name in metric_names.items()
    ]
    return compute_corrections(actual, replayed).groupBy(log_date()).agg(*count_cols)


def _build_liveness_timeline(
    changes: DataFrame, reaches_back: Column | None = None
) -> Timeline:
    """Build a product timeline with empty tags, for jobs that only check whether a product existed."""
    untagged = changelog.filter_keyed_changes(changes).withColumn(
        "tags", lit(None).cast("array<string>")
    )
    return build_product_timeline(untagged, reaches_back)
