"""Maintain the enriched table with scheduled batch runs: incremental loads by period, and later restatements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, lit, size

from tagtrail.functions.times import timestamp_literal, log_date
from tagtrail.operators import changelog, enrichment, offsets
from tagtrail.operators.enrichment import TAGGED_LOOKUPS_SCHEMA
from tagtrail.sources.files import Folder
from tagtrail.sources.schemas import POSITION_COLUMNS
from tagtrail.sources.scratch import materialize, scope
from tagtrail.sources.stored import StoredTable, new_commit_id
from tagtrail.streaming.products import LATEST_CHANGES_SCHEMA, versions_to_changes

# Hidden marker in a daily partition for which a rerun produced no rows. Overwriting the partition removes it.
EMPTIED_MARKER = "_emptied"


def enrich_period(
    events: DataFrame,
    changes: DataFrame,
    start: date | None,
    end: date | None,
    output_path: str,
    state_path: str,
    run_number: int,
) -> None:
    """Enrich the lookups in ``[start, end)`` and write them partitioned by day.

    Only the period's events are read. The changelog is read from the offsets saved by the previous period up to
    the last change logged before ``end``. Everything else comes from the previous period's state: each product's
    latest version, and the changes read but not yet effective. A bound of None is unbounded, and no state is saved
    if ``end`` is None. A rerun overwrites only the period's own partitions, including those that now have no rows.
    """
    spark = events.sparkSession
    previous_products, previous_offsets = _period_state_tables(spark, state_path, start)
    if start is not None and previous_offsets.is_new():
        raise ValueError(
            f"no product state has been saved for {start}; run the period before it first"
        )
    lookups = enrichment.get_distinct_lookups(
        events.filter(_is_in_period(start, end)), "session_id", "event_time"
    )
    with scope():
        changes = changelog.filter_keyed_changes(changes)
        if start is not None:
            changes = offsets.filter_from_offsets(changes, previous_offsets.read())
        if end is not None:
            (last_offset,) = (
                changes.filter(_is_in_period(None, end))
                .agg(F.max("log_offset"))
                .first()
            )
            changes = changes.filter(col("log_offset") <= lit(last_offset))
        timeline = enrichment.build_product_timeline(
            changes.unionByName(previous_products.read())
        )
        tagged = enrichment.attach_tags(lookups, timeline)
        records = enrichment.to_tagged_records(
            tagged, log_date(), lit(run_number).alias("run_number")
        )
        _overwrite_daily_partitions(records, output_path, start, end)
        if end is not None:
            next_products, next_offsets = _period_state_tables(spark, state_path, end)
            unexpired_versions = timeline.intervals.filter(
                col("valid_to").isNull() | (col("valid_to") > timestamp_literal(end))
            )
            next_products.replace(
                versions_to_changes(
                    unexpired_versions.withColumnRenamed("product_id", "record_key")
                ),
                new_commit_id(),
            )
            combined_offsets = previous_offsets.read().union(
                changes.select("log_partition", col("log_offset") + 1)
            )
            next_offsets.replace(
                combined_offsets.groupBy("log_partition").agg(
                    F.max("next_offset").alias("next_offset")
                ),
                new_commit_id(),
            )


def read_periods(
    spark: SparkSession,
    output_path: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the records written by ``enrich_period``, optionally limited to ``[start, end)``."""
    partitions = _list_daily_partitions(spark, output_path, start, end).values()
    non_empty_paths = [
        folder.path for folder in partitions if not (folder / EMPTIED_MARKER).exists()
    ]
    reader = spark.read.schema(
        f"{TAGGED_LOOKUPS_SCHEMA}, run_number int, log_date date"
    )
    return (
        reader.option("basePath", output_path).parquet(*non_empty_paths)
        if non_empty_paths
        else reader.parquet()
    )


def summarize_days(records: DataFrame) -> DataFrame:
    """Count the lookups, products, sessions and tag entries in ``read_periods`` output, by day and run number."""
    return records.groupBy("log_date", "run_number").agg(
        count("*").alias("lookups"),
        count_distinct("product_id").alias("products"),
        count_distinct("session_id").alias("sessions"),
        F.sum(size("tags")).alias("tag_entries"),
    )


def enriched_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the stored table of tagged records, with one row per lookup record."""
    return StoredTable(spark, path, TAGGED_LOOKUPS_SCHEMA, POSITION_COLUMNS)


def restate(table: StoredTable, target: DataFrame) -> DataFrame:
    """Apply the upserts and deletes that make an enriched table match ``target``, and return those corrections."""
    corrections = materialize(
        enrichment.compute_corrections(table.read(), target), "corrections"
    )
    is_delete = col("correction") == "delete"
    table.merge(
        corrections.filter(~is_delete).select(*target.columns),
        new_commit_id(),
        corrections.filter(is_delete),
    )
    return corrections.select(
        *POSITION_COLUMNS,
        "product_id",
        "correction",
        "old_tags",
        col("tags").alias("new_tags"),
    )


def _overwrite_daily_partitions(
    records: DataFrame, output_path: str, start: date | None, end: date | None
) -> None:
    """Overwrite the period's partitions. Dynamic overwrite skips those with no new rows, so mark them as emptied."""
    if existing_partitions := _list_daily_partitions(
        records.sparkSession, output_path, start, end
    ):
        records = materialize(records, "period")
        (non_empty_days,) = records.agg(collect_set("log_date")).first()
        for day in existing_partitions.keys() - set(non_empty_days):
            (existing_partitions[day] / EMPTIED_MARKER).create()
    records.write.option("partitionOverwriteMode", "dynamic").parquet(
        output_path, mode="overwrite", partitionBy="log_date"
    )


def _list_daily_partitions(
    spark: SparkSession, output_path: str, start: date | None, end: date | None
) -> dict[date, Folder]:
    folder = Folder(spark, output_path)
    partitions = {
        date.fromisoformat(name.removeprefix("log_date=")): folder / name
        for name in folder.names()
    }
    return {
        day: path
        for day, path in partitions.items()
        if (start or date.min) <= day and (end is None or day < end)
    }


def _period_state_tables(
    spark: SparkSession, state_path: str, day: date | None
) -> tuple[StoredTable, StoredTable]:
    """Return the state tables of product changes and changelog offsets for the period starting on ``day``."""
    products = StoredTable(
        spark, f"{state_path}/products-before-{day}", LATEST_CHANGES_SCHEMA
    )
    return products, StoredTable(
        spark, f"{state_path}/positions-before-{day}", offsets.POSITIONS_SCHEMA
    )


def _is_in_period(start: date | None, end: date | None) -> Column:
    is_on_or_after_start = (
        lit(True) if start is None else col("record_ts") >= timestamp_literal(start)
    )
    return (
        is_on_or_after_start
        if end is None
        else is_on_or_after_start & (col("record_ts") < timestamp_literal(end))
    )
