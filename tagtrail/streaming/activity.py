"""Customer activity tables, updated incrementally from the session stream.

Sessions can reach the log days late, and a watermark would drop them. These jobs instead update the stored rows
that a late record affects, so the final table contents are independent of arrival order. Rows are clustered by
hour or by customer, and each batch reads only the rows it can affect.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tagtrail.functions.event_types import CART, LOOKUP, PURCHASE, has_type
from tagtrail.functions.tags import explode_tags
from tagtrail.functions.times import epoch_hours, to_micros, shift_timestamp
from tagtrail.operators import offsets, ordered
from tagtrail.operators.enrichment import attach_tags
from tagtrail.operators.events import rekey_by_product
from tagtrail.operators.timeline import Timeline
from tagtrail.sources.schemas import (
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    EVENT_ORDER,
    POSITION_COLUMNS,
    SESSION_EVENTS_SCHEMA,
)
from tagtrail.sources.scratch import materialize
from tagtrail.sources.stored import StoredTable, cluster_by_hour
from tagtrail.sources.topics import Topic
from tagtrail.streaming.alignment import (
    AlignedJoin,
    MaterializedBatch,
    to_lookups_and_changes,
    read_typed_logs,
)
from tagtrail.streaming.copies import SeenPositions
from tagtrail.streaming.runner import Batch, Consumer, StreamRun

INTEREST_KEYS = ("session_id", "product_id")
SESSION_LOOKUPS_SCHEMA = f"{ENVELOPE_SCHEMA}, session_id string, product_id string"
VISIT_COUNT_COLUMNS = ("event_count", "lookups", "purchases")


def tag_window_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the output table of ``count_tag_windows``."""
    schema = "window_start timestamp, window_end timestamp, tag string, lookups bigint"
    return StoredTable(
        spark, path, schema, ["window_start", "tag"], cluster_by_hour("window_start")
    )


def count_tag_windows(
    spark: SparkSession,
    run: StreamRun,
    *,
    sessions: Topic,
    products: Topic,
    table: str,
    length: timedelta = timedelta(hours=2),
    slide: timedelta = timedelta(hours=1),
) -> None:
    """Count lookups per tag in sliding windows, using each product's tags as of the lookup time.

    Unless the run sets ``product_batch_limit``, each batch reads all available product changes, so a stored
    changelog does not need to be sorted.
    """
    consumer = Consumer(
        spark,
        "tag-windows",
        replace(run, product_batch_limit=run.product_batch_limit or 0),
    )
    join = AlignedJoin(consumer)
    seen_positions = SeenPositions(consumer)
    target = tag_window_table(spark, table)
    window = F.window(
        "record_ts",
        f"{to_micros(length)} microseconds",
        f"{to_micros(slide)} microseconds",
    )
    bounds = [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]

    def process_batch(batch: Batch) -> None:
        ready = join.release(MaterializedBatch.of(batch), batch.commit)
        if ready is None:
            return
        lookups = seen_positions.first_sightings(
            ready.lookups.select(*ENVELOPE_COLUMNS, "product_id"), batch.commit
        )
        tagged = attach_tags(lookups, ready.products).select(
            "record_ts", explode_tags()
        )
        counts = (
            tagged.groupBy(window, "tag")
            .agg(F.count("*").alias("lookups"))
            .select(*bounds, "tag", "lookups")
        )
        if not target.is_new(before=batch.commit):
            batch_counts = materialize(counts, "tag-counts")
            min_ts, _ = offsets.get_time_range(batch_counts, "window_start")
            existing = target.read(
                batch.commit,
                batch_counts.select(*target.keys),
                col("window_start") >= min_ts,
            )
            combined = batch_counts.unionByName(existing)
            counts = combined.groupBy("window_start", "window_end", "tag").agg(
                F.sum("lookups").alias("lookups")
            )
        target.merge(counts, batch.commit)

    consumer.process(
        to_lookups_and_changes(read_typed_logs(consumer, sessions, products)),
        process_batch,
        closes=True,
    )


def visit_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the output table of ``track_visits``, which includes visits that are still open."""
    count_fields = ", ".join(f"{name} bigint" for name in VISIT_COUNT_COLUMNS)
    schema = f"customer_id string, visit_start timestamp, visit_end timestamp, {count_fields}"
    return StoredTable(
        spark,
        path,
        schema,
        ["customer_id", "visit_start"],
        cluster_by_hour("visit_start"),
    )


def track_visits(
    spark: SparkSession,
    run: StreamRun,
    *,
    sessions: Topic,
    table: str,
    gap: timedelta = timedelta(minutes=30),
) -> None:
    """Sessionize each customer's events into visits, splitting on inactivity longer than ``gap``."""
    consumer = Consumer(spark, "visits", run)
    seen_positions = SeenPositions(consumer)
    target = visit_table(spark, table)

    def process_batch(batch: Batch) -> None:
        partials = _aggregate_partial_visits(
            seen_positions.first_sightings(batch.rows, batch.commit), gap
        )
        if target.is_new(before=batch.commit):
            target.merge(_merge_partial_visits(partials, gap), batch.commit)
            return
        partials = materialize(partials, "visit-pieces")
        min_ts, _ = offsets.get_time_range(partials, "visit_start")
        existing = target.read(
            batch.commit,
            partials.select("customer_id"),
            col("visit_end") >= shift_timestamp(min_ts, -gap),
        )
        existing = materialize(existing, "known-visits")
        visits = materialize(
            _merge_partial_visits(partials.unionByName(existing), gap), "visits"
        )
        upserts = visits.join(existing, [*target.keys, "event_count"], "anti").select(
            *visits.columns
        )
        target.merge(
            upserts, batch.commit, deletes=existing.join(visits, target.keys, "anti")
        )

    events = consumer.read(sessions, SESSION_EVENTS_SCHEMA).filter(
        ~col("is_tombstone") & (col("customer_id") != "")
    )
    type_flags = [
        has_type(LOOKUP).alias("is_lookup"),
        has_type(PURCHASE).alias("is_purchase"),
    ]
    consumer.process(
        events.select(*ENVELOPE_COLUMNS, "customer_id", *type_flags), process_batch
    )


def cart_outcome_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of lookup outcomes written by ``match_carts``."""
    schema = f"{SESSION_LOOKUPS_SCHEMA}, cart_ts timestamp, is_abandoned boolean"
    return StoredTable(
        spark, path, schema, POSITION_COLUMNS, cluster_by_hour("record_ts")
    )


def match_carts(
    spark: SparkSession,
    run: StreamRun,
    *,
    sessions: Topic,
    table: str,
    wait: timedelta = timedelta(minutes=30),
) -> None:
    """Determine for each lookup whether its session added the product to the cart within ``wait``.

    The outcome is written once stream time passes the end of the lookup's wait window, or the input ends. A
    late-arriving cart event still updates it.
    """
    consumer = Consumer(spark, "lookup-to-cart", run)
    pending_state = consumer.state("waiting", SESSION_LOOKUPS_SCHEMA)
    cart_state = consumer.state(
        "carts", SESSION_LOOKUPS_SCHEMA, POSITION_COLUMNS, cluster_by_hour("record_ts")
    )
    target = cart_outcome_table(spark, table)

    def process_batch(batch: Batch) -> None:
        pending = pending_state.read(before=batch.commit).withColumn(
            "is_cart", lit(False)
        )
        records = materialize(batch.rows.unionByName(pending).distinct(), "records")
        lookups, carts = (
            records.filter(col("is_cart") == flag).drop("is_cart")
            for flag in (False, True)
        )
        cart_state.merge(carts, batch.commit)

        _, stream_time = offsets.get_time_range(records)
        is_ready = (shift_timestamp("record_ts", wait) < stream_time) | lit(
            batch.is_closing
        )
        to_recompute = _read_matching_rows(target, carts, -wait, before=batch.commit)
        ready = lookups.filter(is_ready)
        ready = ready.unionByName(
            to_recompute.join(ready, list(POSITION_COLUMNS), "anti").select(
                *ready.columns
            )
        )
        ready = materialize(ready, "due")
        target.merge(
            _match_next_carts(
                ready, _read_matching_rows(cart_state, ready, wait), wait
            ),
            batch.commit,
        )
        pending_state.replace(lookups.filter(~is_ready), batch.commit)

    events = consumer.read(sessions, SESSION_EVENTS_SCHEMA).withColumn(
        "is_cart", has_type(CART)
    )
    product_events = rekey_by_product(events, ["session_id", "is_cart"], [LOOKUP, CART])
    consumer.process(
        product_events.filter(col("session_id") != ""), process_batch, closes=True
    )


def recent_product_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the per-customer table whose ``recent`` array has each recent product's latest lookup, newest first."""
    entry_fields = "record_ts: timestamp, log_partition: bigint, log_offset: bigint, product_id: string"
    return StoredTable(
        spark,
        path,
        f"customer_id string, recent array<struct<{entry_fields}>>",
        ["customer_id"],
    )


def track_recent_products(
    spark: SparkSession, run: StreamRun, *, sessions: Topic, table: str, count: int = 10
) -> None:
    """Track the ``count`` products that each customer has looked up most recently."""
    target = recent_product_table(spark, table)

    def process_batch(batch: Batch) -> None:
        lookups = batch.rows
        if not target.is_new(before=batch.commit):
            lookups = materialize(lookups, "lookups")
            existing = target.read(
                before=batch.commit, only=lookups.select("customer_id")
            )
            lookups = lookups.unionByName(
                existing.select("customer_id", inline("recent"))
            )
        latest_lookups = ordered.last_per_group(
            lookups, ["customer_id", "product_id"], EVENT_ORDER
        )
        top_n = ordered.top_per_group(
            latest_lookups, ["customer_id"], [desc(name) for name in EVENT_ORDER], count
        )
        recent = sort_array(collect_list(struct(*EVENT_ORDER, "product_id")), asc=False)
        target.merge(
            top_n.groupBy("customer_id").agg(recent.alias("recent")), batch.commit
        )

    consumer = Consumer(spark, "recent-products", run)
    product_events = rekey_by_product(
        consumer.read(sessions, SESSION_EVENTS_SCHEMA), ["customer_id"]
    )
    consumer.process(product_events.filter(col("customer_id") != ""), process_batch)


def _aggregate_partial_visits(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate events into time buckets of length ``gap``, which are too short to contain two visits.

    This produces at most one row per customer and bucket, regardless of event volume.
    """
    time_bucket = floor(unix_micros("record_ts") / to_micros(gap)).alias("slot")
    return (
        events.groupBy("customer_id", time_bucket)
        .agg(
            F.min("record_ts").alias("visit_start"),
            F.max("record_ts").alias("visit_end"),
            F.count("*").alias("event_count"),
            count_if("is_lookup").alias("lookups"),
            count_if("is_purchase").alias("purchases"),
        )
        .drop("slot")
    )


def _merge_partial_visits(partials: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's partial visits that overlap or are at most ``gap`` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "visit_start", "visit_end"
    )
    max_previous_end = F.max("visit_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials.withColumn(
            "is_fresh", col("visit_start") > shift_timestamp(max_previous_end, gap)
        )
        .withColumn("visit", count_if("is_fresh").over(customer_window))
        .groupBy("customer_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            *[F.sum(name).alias(name) for name in VISIT_COUNT_COLUMNS],
        )
        .drop("visit")
    )


def _read_matching_rows(
    table: StoredTable, df: DataFrame, interval: timedelta, before: str | None = None
) -> DataFrame:
    """Read stored rows that match ``df`` on session and product.

    The result covers at least the range from each input row's timestamp to that timestamp plus ``interval``. The
    scan is pruned to the relevant hours, so a single late row does not force a read of everything after it.
    """
    if table.is_new(before):
        return table.read(before)
    hours = sequence(
        epoch_hours("record_ts"), epoch_hours(shift_timestamp("record_ts", interval))
    )
    return table.read(
        before, df.select(*INTEREST_KEYS), table.in_slots(df.select(explode(hours)))
    )


def _match_next_carts(
    lookups: DataFrame, carts: DataFrame, wait: timedelta
) -> DataFrame:
    """Add ``cart_ts`` and ``is_abandoned`` using a forward as-of join to each lookup's next cart event."""
    interval_ends = carts.select(
        *INTEREST_KEYS,
        shift_timestamp("record_ts", timedelta(microseconds=1)).alias("valid_to"),
    ).distinct()
    intervals = ordered.scan(
        interval_ends,
        INTEREST_KEYS,
        ["valid_to"],
        sequence=ordered.row_number(),
        valid_from=ordered.lag("valid_to"),
    )
    next_cart_ts = shift_timestamp("valid_to", timedelta(microseconds=-1)).alias(
        "cart_ts"
    )
    return (
        Timeline(intervals, INTEREST_KEYS)
        .join(lookups, "record_ts", [next_cart_ts], "left")
        .withColumn(
            "cart_ts",
            when(col("cart_ts") <= shift_timestamp("record_ts", wait), col("cart_ts")),
        )
        .withColumn("is_abandoned", col("cart_ts").isNull())
    )
