"""Day and month ranges, calendar tables and daily running totals."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DAY = timedelta(days=1)


def days_between(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end` inclusive, or an empty list if `end` is before `start`."""
    return [start + DAY * offset for offset in range((end - start).days + 1)]


def next_month(day: date) -> date:
    """Return the first day of the month following `day`."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def months_between(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of `start` through the month of `end`."""
    return [day for day in days_between(start.replace(day=1), end) if day.day == 1]


def days_of_month(month: date) -> list[date]:
    return days_between(month.replace(day=1), next_month(month) - DAY)


def build_calendar(
    spark: SparkSession, start: date, end: date, column_name: str
) -> DataFrame:
    """Build a single-column DataFrame of the dates from `start` to `end` inclusive."""
    day_offsets = spark.range(0, max(0, (end - start).days + 1), numPartitions=1)
    return day_offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(column_name)
    )


def compute_daily_running_totals(
    changes: DataFrame,
    keys: Sequence[str],
    day: str,
    deltas: Mapping[str, Column],
    start: date,
    end: date,
) -> DataFrame:
    """Compute running totals of `deltas` per key, forward-filled for every day through `end`.

    Counting active intervals this way takes two rows per interval instead of one per covered day.
    Deltas before `start` are applied on `start`; each key's series begins at its first delta.
    """
    daily_deltas = (
        changes.filter(F.col(day) <= F.lit(end))
        .groupBy(*keys, F.greatest(day, F.lit(start)).alias(day))
        .agg(*(F.sum(delta).alias(name) for name, delta in deltas.items()))
    )
    window = Window.partitionBy(*keys).orderBy(day)
    running_totals = daily_deltas.select(
        *keys,
        day,
        F.coalesce(F.date_sub(F.lead(day).over(window), 1), F.lit(end)).alias("_until"),
        *(F.sum(name).over(window).alias(name) for name in deltas),
    )
    return running_totals.select(
        *keys, F.explode(F.sequence(day, "_until")).alias(day), *deltas
    )
