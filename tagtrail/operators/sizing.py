"""Estimate task counts for stages that generate far more data than their shuffle input.

Adaptive query execution sizes tasks by compressed shuffle bytes, so it does not account for row fan-out in a task.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000


def estimate_task_count(df: DataFrame, fan_out: Column) -> int:
    """Estimate the tasks needed if each row of ``df`` produces about ``fan_out`` rows, with at least one per core."""
    total_rows = df.agg(F.sum(fan_out)).first()[0] or 0
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(total_rows / ROWS_PER_TASK),
    )
