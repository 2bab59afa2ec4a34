"""Forecast daily lookups per tag."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from tagtrail.functions.tags import explode_tags
from tagtrail.functions.times import log_date
from tagtrail.sources.scratch import materialize

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 14
# At this many lookups on a weekday, a tag's own weekly seasonality has the same weight as the shop's.
PRIOR_LOOKUPS = 100
# History starts on the first day with this fraction of typical daily traffic. Earlier records are outliers.
OPENING_SHARE = 0.05


def forecast_week(lookups: DataFrame, start: date) -> DataFrame:
    """Return a ``forecast`` for the seven days from ``start``, for every tag with earlier lookups.

    A high-volume tag is forecast at its recency-weighted average for that weekday. Low-volume tags are too noisy
    for that, so their weekly seasonality is shrunk towards the shop-wide seasonality. For comparison, each row
    includes the ``actual`` lookups and a ``baseline`` of the lookups one week earlier.
    """
    daily = (
        lookups.select(log_date(), explode_tags())
        .groupBy("tag", "log_date")
        .agg(count("*").alias("lookups"))
    )
    daily = materialize(daily, "daily-lookups")
    baseline = daily.withColumn("log_date", date_add("log_date", DAYS_PER_WEEK))
    return (
        _forecast(daily.filter(col("log_date") < lit(start)), start)
        .join(daily.withColumnRenamed("lookups", "actual"), ["tag", "log_date"], "left")
        .join(
            baseline.withColumnRenamed("lookups", "baseline"),
            ["tag", "log_date"],
            "left",
        )
        .fillna(0, ["actual", "baseline"])
    )


def _forecast(training: DataFrame, start: date) -> DataFrame:
    age = datediff(lit(start), "log_date")
    history_days = _days_of_history(training, age)
    weighted = when(
        age <= history_days, col("lookups") * F.pow(0.5, age / HALF_LIFE_DAYS)
    ).otherwise(0)
    by_weekday = array(
        *[
            F.sum(when(pmod(-age, DAYS_PER_WEEK) == day, weighted).otherwise(0))
            for day in range(DAYS_PER_WEEK)
        ]
    )
    traffic_aggs = [F.sum(weighted).alias("total"), by_weekday.alias("by_weekday")]
    shop_traffic = training.agg(*traffic_aggs).first()
    weights = {
        days_ago: 0.5 ** (days_ago / HALF_LIFE_DAYS)
        for days_ago in range(1, history_days + 1)
    }

    def forecast_day(day: int) -> Column:
        exposure = sum(
            weight
            for days_ago, weight in weights.items()
            if -days_ago % DAYS_PER_WEEK == day
        )
        if not exposure or not shop_traffic.total:
            return col("total") / sum(weights.values())
        expected = col("total") * (shop_traffic.by_weekday[day] / shop_traffic.total)
        tag_lift = (col("by_weekday")[day] + PRIOR_LOOKUPS) / (expected + PRIOR_LOOKUPS)
        return expected * tag_lift / exposure

    forecasts = [
        struct(
            lit(start + timedelta(days=day)).alias("log_date"),
            forecast_day(day).alias("forecast"),
        )
        for day in range(DAYS_PER_WEEK)
    ]
    return (
        training.groupBy("tag")
        .agg(*traffic_aggs)
        .select("tag", inline(array(*forecasts)))
    )


def _days_of_history(training: DataFrame, age: Column) -> int:
    """Return the number of days since shop traffic first reached ``OPENING_SHARE`` of its typical daily volume.

    The typical volume is a traffic-weighted mean, so nearly empty days do not lower it.
    """
    daily_totals = training.groupBy(age.alias("age")).agg(
        F.sum("lookups").cast("double").alias("lookups")
    )
    typical_volume = daily_totals.agg(
        F.sum(col("lookups") ** 2) / F.sum("lookups")
    ).scalar()
    return (
        daily_totals.filter(col("lookups") >= OPENING_SHARE * typical_volume)
        .agg(F.max("age"))
        .first()[0]
        or 1
    )
