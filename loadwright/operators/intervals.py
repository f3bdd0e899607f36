"""Merge overlapping or nearby time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.times import time_bucket


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that are at most `max_gap` apart, summing `sum_cols`.

    Intervals that start in the same time bucket of width `max_gap` always merge. They are
    pre-aggregated, so the window processes one row per bucket however many rows a key has.
    """

    def merge_groups(intervals: DataFrame, group_id: Column) -> DataFrame:
        aggregates = [
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(F.sum(name).alias(name) for name in sum_cols),
        ]
        return (
            intervals.withColumn("_group", group_id)
            .groupBy(*keys, "_group")
            .agg(*aggregates)
            .drop("_group")
        )

    window = Window.partitionBy(*keys).orderBy(start)
    merge_cutoff = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(max_gap)
    buckets = merge_groups(df, time_bucket(start, max_gap)).withColumn(
        "_opens", F.col(start) > merge_cutoff
    )
    return merge_groups(
        buckets,
        F.count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
