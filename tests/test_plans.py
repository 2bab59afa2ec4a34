"""Test the physical plan properties that scalability depends on."""

import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tagtrail.analytics import demand
from tagtrail.operators import enrichment, frames, itemsets, offsets, rankings
from tagtrail.operators.events import rekey_by_product
from tagtrail.plans.catalog.queries import current_products
from tagtrail.sources.schemas import SESSION_EVENT
from tagtrail.sources.tables import Tables
from tests.support.logs import (
    InputDataset,
    make_event,
    count_result_and_scanned_rows,
    collect_sorted_rows,
    make_upsert,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tables(spark, configure, small_shop):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    return Tables(spark, small_shop.path)


def test_enrichment_scans_events_once_without_shuffle_or_python_udfs(tables):
    plan = get_executed_plan(enrichment.enrich(tables.events, tables.changes))
    assert plan.count("session_events.parquet") == 1
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan


def test_filters_on_extracted_ids_do_not_duplicate_regexp_extract(tables):
    assert (
        get_executed_plan(
            rekey_by_product(tables.events).filter("session_id != ''")
        ).count("regexp_extract(")
        == 4
    )


def test_rekey_prunes_unused_columns_and_pushes_down_time_filters(tables):
    plan = get_executed_plan(
        rekey_by_product(tables.events, columns=()).filter("record_ts >= '2025-03-20'")
    )
    assert plan.count("regexp_extract(") == 2
    assert "customer_id" not in plan and "event_time" not in plan
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(record_ts", plan)


def test_filters_do_not_duplicate_frame_decoding(tables):
    decoded_df = frames.decode(
        tables.read("session_frames"), tables.read("writer_schemas"), SESSION_EVENT
    )
    assert (
        get_executed_plan(
            rekey_by_product(decoded_df.filter(col("reason").isNull()))
        ).count("ArrowEvalPython")
        == 1
    )


def test_superseded_changes_are_dropped_before_the_shuffle(spark, small_shop):
    assert re.search(
        r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial",
        get_executed_plan(current_products(spark, small_shop.path)),
    )


@pytest.mark.parametrize("enrich", [enrichment.enrich, enrichment.enrich_from_catalog])
def test_skewed_product_key_is_split_across_tasks_without_broadcast(
    spark, configure, tmp_path, enrich
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    dataset = InputDataset.write(
        tmp_path, product_changes=[make_upsert(n, 0, ["a"], str(n)) for n in range(200)]
    )
    for partition in range(8):
        products = [0 if offset % 2 else offset // 2 % 200 for offset in range(2_000)]
        dataset.append(
            session_events=[
                make_event(n, n, str(p), log_partition=partition)
                for n, p in enumerate(products)
            ]
        )
    tables = Tables(spark, dataset.path)
    partition_sizes_df = (
        enrich(tables.events, tables.changes).groupBy(spark_partition_id()).count()
    )
    total_rows, max_partition_rows = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 16_000 and max_partition_rows < total_rows / 4


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.parametrize("max_bounds", [2, 128])
def test_offset_filter_pushdown_skips_consumed_records(
    spark, configure, monkeypatch, tmp_path, max_bounds
):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )
    monkeypatch.setattr(offsets, "MAX_PUSHED_BOUNDS", max_bounds)
    dataset = InputDataset.write(
        tmp_path,
        session_events=[make_event(n // 3, 0, log_partition=n % 3) for n in range(900)],
    )
    dataset.append(
        session_events=[
            make_event(n, 0, log_partition=p) for n in (300, 301) for p in (0, 1, 2, 7)
        ]
    )
    positions_df = spark.createDataFrame(
        [(0, 300), (1, 301), (2, 302)], offsets.POSITIONS_SCHEMA
    )
    unread_df = offsets.filter_from_offsets(
        Tables(spark, dataset.path).events, positions_df
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(log_offset,300",
        get_executed_plan(unread_df),
    )
    assert count_result_and_scanned_rows(unread_df) == (5, 8)


@pytest.mark.usefixtures("no_broadcasts", "tiny_chunks")
def test_reports_avoid_expand_repeated_scans_and_null_join_keys(tables):
    daily_df = demand.aggregate_daily_demand(
        enrichment.enriched_lookups(tables.events, tables.changes, "session_id")
    )
    assert daily_df.collect() and "Expand" not in get_executed_plan(daily_df)
    assert (
        get_executed_plan(daily_df)
        .split("== Initial Plan ==")[0]
        .count("session_events.parquet")
        == 1
    )
    assert "session_events.parquet" not in get_executed_plan(
        offsets.audit(tables.events, timedelta(0))
    )
    assert "IsNotNull(product_id)], ReadSchema: struct<record_ts" in get_executed_plan(
        enrichment.reconcile_daily_counts(tables.events, tables.changes)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_join_to_global_ranking_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(rankings, "HEAD_ENTRIES", 4)
    entries_df = spark.range(9).selectExpr("string(id) AS item", "id AS votes")
    requests_df = spark.range(800, numPartitions=8).selectExpr(
        "id", "IF(id = 0, 20, IF(id = 1, 5, 3)) AS depth"
    )
    joined_df = rankings.join_top_ranked(
        requests_df, entries_df, [], "votes", "item"
    ).withColumn("task", spark_partition_id())
    rows = collect_sorted_rows(joined_df, "id", "votes", "task")
    depths = [20, 5, *[3] * 798]
    assert [row[:2] for row in rows] == [
        (n, votes) for n, depth in enumerate(depths) for votes in range(9)[-depth:]
    ]
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 6


@pytest.mark.usefixtures("no_broadcasts")
def test_wide_basket_pair_generation_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "WIDE_BASKET", 8)
    rows = [("crawler", ["x"], str(n)) for n in range(400)]
    items_df = spark.createDataFrame(
        rows, "basket string, prefix array<string>, item string"
    )
    wide_baskets_df = items_df.groupBy("basket", "prefix").agg(
        count("*").alias("width")
    )
    pairs_df = itemsets.pair_in_blocks(
        items_df, items_df.withColumnRenamed("item", "partner"), wide_baskets_df
    )
    total_rows, max_partition_rows = (
        pairs_df.groupBy(spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    assert total_rows == 400 * 399 // 2 and max_partition_rows < total_rows / 3
