"""Erase customer records from the session archive, along with the enriched rows derived from them.

Both tables are plain Parquet, partitioned by ``log_date``, with one row per log position. Only files that contain a
row to erase are rewritten: their retained rows are appended to the same partition, and the files are listed for
deletion. Deleting them is the table owner's responsibility. Until then, the rows to erase are still present and the
retained rows are duplicated, like redelivered records.

Progress is derived from the tables alone, so a run can be interrupted and retried at any point.

Sets of log positions are stored as bitmaps, one per block of consecutive offsets. This usually makes them small enough
to broadcast, so files can be rewritten without shuffling their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    pmod,
    shiftright,
)

from tagtrail.session import configured
from tagtrail.sources.schemas import (
    ENVELOPE_SCHEMA,
    POSITION_COLUMNS,
    SESSION_EVENTS_SCHEMA,
)
from tagtrail.sources.scratch import materialize

ENRICHED_STEP, ARCHIVE_STEP = 1, 2
FILE_KEYS = ["log_date", "file_name"]
BLOCK_KEYS = ["log_partition", "_block"]
BLOCK_BITS = 6


def prepare(
    archive_path: str,
    enriched_path: str,
    requests: DataFrame,
    bitmaps: Sequence[DataFrame] = (),
) -> DataFrame:
    """Rewrite the retained rows and return the files to delete: ``step``, ``log_date``, ``file_name`` and ``path``.

    A record is erased if its customer id or record key matches a ``customer_id`` in ``requests``, which can be of any
    size. Nulls never match. Delete all step 1 (enriched) files before any step 2 (archive) files, because only the
    archive links enriched rows to customers. Once all are deleted, a rerun writes nothing and returns no files.

    If up-to-date ``read_position_bitmaps`` results are available for the archive and the enriched table, pass them
    as ``bitmaps``, in that order, to avoid scanning the tables to rebuild them.
    """
    spark = requests.sparkSession
    with configured(spark):
        archive_bitmaps, enriched_bitmaps = bitmaps or (
            read_position_bitmaps(spark, path) for path in (archive_path, enriched_path)
        )
        requested_ids = materialize(
            requests.select(col("customer_id").alias("id")).dropna().distinct(),
            "requests",
        )
        ids = explode(
            array_distinct(array_compact(array("customer_id", "record_key")))
        ).alias("id")
        archive_ids = read_daily_partitions(
            spark, archive_path, SESSION_EVENTS_SCHEMA
        ).select(*POSITION_COLUMNS, ids)
        erasure_bitmaps = materialize(
            _build_position_bitmaps(
                _with_block_and_bit(archive_ids.join(requested_ids, "id", "semi"))
            ),
            "erased",
        )
        enriched_files = _rewrite_affected_files(
            enriched_path, enriched_bitmaps, erasure_bitmaps, ENRICHED_STEP
        )
        return enriched_files.union(
            _rewrite_affected_files(
                archive_path, archive_bitmaps, erasure_bitmaps, ARCHIVE_STEP
            )
        )


def read_daily_partitions(
    spark: SparkSession, table_path: str, schema: str = ENVELOPE_SCHEMA
) -> DataFrame:
    """Read the columns in ``schema``, plus ``log_date``, from a date-partitioned Parquet table."""
    return spark.read.schema(f"{schema}, log_date date").parquet(table_path)


def read_position_bitmaps(spark: SparkSession, table_path: str) -> DataFrame:
    """Return a bitmap of the table's log positions and a row count (``rows``) for each ``log_date`` and block."""
    positions = _with_block_and_bit(read_daily_partitions(spark, table_path))
    return positions.groupBy("log_date", *BLOCK_KEYS).agg(
        bit_or("_bit").alias("_bits"), count("*").alias("rows")
    )


def _rewrite_affected_files(
    table_path: str, bitmaps: DataFrame, erasure_bitmaps: DataFrame, step: int
) -> DataFrame:
    """Return the files with positions in ``erasure_bitmaps``, after appending any rows to retain found only in them."""
    spark, table_path = erasure_bitmaps.sparkSession, table_path.rstrip("/")
    positions = _with_block_and_bit(
        read_daily_partitions(spark, table_path).select(
            *POSITION_COLUMNS, "log_date", _file_name()
        )
    )
    files = materialize(
        positions.join(erasure_bitmaps, BLOCK_KEYS)
        .filter(_is_bit_set())
        .select(*FILE_KEYS)
        .distinct(),
        "superseded-files",
    )
    (dates,) = files.agg(collect_set(col("log_date").cast("string"))).first()
    if dates:
        partitions = [f"{table_path}/log_date={date}" for date in dates]
        df = (
            spark.read.option("basePath", table_path)
            .parquet(*partitions, mergeSchema=True)
            .select("*", _file_name())
        )
        superseded, unaffected = (
            _with_block_and_bit(df).join(files, FILE_KEYS, how)
            for how in ("semi", "anti")
        )
        # Rows rewritten by an earlier run appear as duplicates, so only check for them if there may be duplicates.
        if _may_have_duplicates(
            bitmaps.filter(col("log_date").cast("string").isin(dates))
        ):
            skip_bitmaps = materialize(
                _build_position_bitmaps(
                    unaffected.select(*BLOCK_KEYS, "_bit").union(erasure_bitmaps)
                ),
                "settled",
            )
            to_append = _exclude_positions(superseded, skip_bitmaps).dropDuplicates(
                list(POSITION_COLUMNS)
            )
        else:
            to_append = _exclude_positions(superseded, erasure_bitmaps)
        to_append.select(*df.columns).drop("file_name").write.parquet(
            table_path, mode="append", partitionBy="log_date"
        )
    path = concat(
        lit(f"{table_path}/log_date="),
        col("log_date").cast("string"),
        lit("/"),
        "file_name",
    )
    return files.select(lit(step).alias("step"), *FILE_KEYS, path.alias("path"))


def _with_block_and_bit(df: DataFrame) -> DataFrame:
    """Add the block index (``_block``) of each row's offset and its bit mask within that block (``_bit``)."""
    bit_mask = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        pmod("log_offset", 1 << BLOCK_BITS).cast("int"),
    )
    return df.withColumns(
        {"_block": shiftright("log_offset", BLOCK_BITS), "_bit": bit_mask}
    )


def _build_position_bitmaps(df: DataFrame) -> DataFrame:
    """Aggregate the rows' log positions into one ``_bits`` bitmap per block."""
    return df.groupBy(*BLOCK_KEYS).agg(bit_or("_bit").alias("_bits"))


def _exclude_positions(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    return df.join(bitmaps, BLOCK_KEYS, "left").filter(~_is_bit_set())


def _is_bit_set() -> Column:
    return coalesce(col("_bits").bitwiseAND(col("_bit")), lit(0)) != 0


def _may_have_duplicates(bitmaps: DataFrame) -> bool:
    """Return whether any log position may be duplicated, as happens after an interrupted erasure."""
    num_duplicates = F.sum("rows") - coalesce(bit_count(bit_or("_bits")), lit(0))
    return (
        not bitmaps.groupBy(*BLOCK_KEYS)
        .agg(num_duplicates.alias("copies"))
        .filter(col("copies") > 0)
        .isEmpty()
    )


def _file_name() -> Column:
    return col("_metadata.file_name").alias("file_name")
