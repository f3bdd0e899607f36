"""Select the latest records for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.operators.joins import lookup_join


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the top row per key by `order_by`, where column names sort descending with nulls last.

    Sort expressions in `order_by` are used as given. Spark also applies the limit before the
    shuffle, so a hot key shuffles only one row per task.
    """
    sort_exprs = [
        F.desc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]
    window = Window.partitionBy(*keys).orderBy(*sort_exprs)
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def get_latest_records_with_ties(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return all rows with the maximum `time_col` per key. Keys and times must not be null.

    Uses a join instead of a rank window, because the tied rows alone can be too many for one task.
    """
    max_times = df.groupBy(*keys).agg(F.max(time_col).alias(time_col))
    return lookup_join(df, max_times, [*keys, time_col], "left_semi").select(
        *df.columns
    )
