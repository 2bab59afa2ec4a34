"""Session log operations: offset audits, consumer lag, archiving, deduplication and erasure."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from tagtrail.analytics import sketches
from tagtrail.functions.times import log_date
from tagtrail.operators import enrichment, erasure, offsets
from tagtrail.operators.sizing import estimate_task_count
from tagtrail.plans.streams import (
    replay_ordered,
    create_output_folder,
    create_output_topic,
)
from tagtrail.sources.files import Folder
from tagtrail.sources.schemas import POSITION_COLUMNS, SESSION_EVENTS_SCHEMA
from tagtrail.sources.scratch import materialize, new_path
from tagtrail.sources.tables import DataLocation, Tables
from tagtrail.streaming import copies


def audit_log_offsets(
    spark: SparkSession,
    data: DataLocation,
    *,
    late_after: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Audit each partition for redelivered records, offset gaps and out-of-order log timestamps."""
    return offsets.audit(Tables(spark, data).events, late_after)


def consumer_lag(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report each consumer group's lag per partition, i.e. how much it would have to read after a restart."""
    tables = Tables(spark, data)
    return offsets.consumer_lag(tables.events, tables.read("offset_commits"))


def approx_event_delay(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate daily quantiles of the delay between client time and log time, for tuning grace periods."""
    return sketches.summarize_event_delays(Tables(spark, data).events)


def archive_session_log(
    spark: SparkSession,
    data: DataLocation,
    *,
    output: str | None = None,
    deliveries: int = 1,
) -> DataFrame:
    """Stream the log into a deduplicated, date-partitioned archive and return its summary statistics."""
    archive = create_output_folder(spark, output, "archive")
    for run, sessions in replay_ordered(
        Tables(spark, data), "session_events", unix_micros("record_ts"), deliveries
    ):
        copies.archive_events(spark, run, sessions=sessions, archive=archive)
    return (
        copies.read_archive(spark, archive)
        .groupBy("log_date", "log_partition")
        .agg(
            count("*").alias("records"),
            count_if("is_tombstone").alias("tombstones"),
            count_if(col("record_key").isNull()).alias("null_keys"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
    )


def stream_drop_retries(
    spark: SparkSession,
    data: DataLocation,
    *,
    span: timedelta = timedelta(minutes=10),
    output: str | None = None,
    deliveries: int = 1,
) -> DataFrame:
    """Deduplicate the event stream by dropping redeliveries, as well as retries sent within ``span``."""
    topic = create_output_topic(spark, output, "unique-events")
    for run, sessions in replay_ordered(
        Tables(spark, data), "session_events", unix_micros("record_ts"), deliveries
    ):
        copies.drop_retries(spark, run, sessions=sessions, output=topic, span=span)
    return topic.read(spark, SESSION_EVENTS_SCHEMA).drop("is_tombstone")


def prepare_erasure(
    spark: SparkSession, data: DataLocation, *, archive: str, enriched: str
) -> DataFrame:
    """Rewrite files without the requested customers' rows and return the original files in deletion order.

    Covers both date-partitioned tables, ``archive`` and ``enriched``. Requests come from the ``customer_id`` column
    of ``erasure_requests``. Erasure is complete only after the owner of the tables has deleted the returned files.
    """
    requests_df = spark.read.parquet(Tables(spark, data).location("erasure_requests"))
    return erasure.prepare(archive, enriched, requests_df).orderBy("step", "path")


def erase_customers(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build archive and enriched tables, erase tombstoned customers, and return daily row counts before and after."""
    tables = Tables(spark, data)
    archive, enriched = (
        Folder(spark, new_path(spark, label)) for label in ("archive", "enriched")
    )
    lookups_df = enrichment.enriched_lookups(
        tables.events, tables.changes, "session_id", "event_time"
    )
    # A single range shuffle co-locates duplicates, clusters records by date and splits large dates across tasks.
    # A task holds each record three times: in two hash tables and in the sort by date.
    num_tasks = estimate_task_count(tables.events, lit(3))
    deduped_df = (
        tables.events.select("*", log_date())
        .repartitionByRange(num_tasks, "log_date", *POSITION_COLUMNS)
        .distinct()
    )
    tagged_df = (
        enrichment.to_tagged_records(lookups_df)
        .select("*", log_date())
        .hint("rebalance", "log_date")
    )
    for df, folder in ((deduped_df, archive), (tagged_df, enriched)):
        df.write.parquet(folder.path, partitionBy="log_date")

    def count_rows_by_date(
        suffix: str, table_dfs: list[DataFrame], count_expr: Column
    ) -> DataFrame:
        counts = [
            table_df.groupBy("log_date").agg(count_expr.alias(f"{name}_{suffix}"))
            for name, table_df in zip(("archived", "enriched"), table_dfs)
        ]
        return counts[0].join(counts[1], "log_date", "outer")

    paths = archive.path, enriched.path
    bitmap_dfs = [
        materialize(erasure.read_position_bitmaps(spark, path), "stored-blocks")
        for path in paths
    ]
    before_df = materialize(
        count_rows_by_date("before", bitmap_dfs, F.sum("rows")), "day-counts"
    )
    requests_df = tables.events.filter(col("is_tombstone") & (col("record_key") != ""))
    obsolete_files_df = erasure.prepare(
        *paths, requests_df.select(col("record_key").alias("customer_id")), bitmap_dfs
    )
    # This function created both tables, so it is responsible for deleting their obsolete files.
    folders_by_step = {erasure.ENRICHED_STEP: enriched, erasure.ARCHIVE_STEP: archive}
    for file in obsolete_files_df.orderBy("step").toLocalIterator():
        (
            folders_by_step[file.step] / f"log_date={file.log_date}" / file.file_name
        ).remove()
    after_df = count_rows_by_date(
        "after",
        [erasure.read_daily_partitions(spark, path) for path in paths],
        count("*"),
    )
    count_columns = [
        "archived_before",
        "archived_after",
        "enriched_before",
        "enriched_after",
    ]
    return (
        before_df.join(after_df, "log_date", "left")
        .select("log_date", *count_columns)
        .fillna(0)
    )
