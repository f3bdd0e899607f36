"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 14


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the lower median of each key's n integers: the value at rank ceil(n/2) in ascending order.

    Spark's built-in `median` holds all of a group's distinct values in memory. This builds a histogram
    with buckets of width 2**BUCKET_BITS, then searches only the bucket containing the median. Keys
    and values must not be null. `df` is evaluated twice.
    """
    bucketed = df.select(
        *keys, value_col, F.shiftright(value_col, BUCKET_BITS).alias("_bucket")
    )
    median_rank = F.shiftright(F.sum("count").over(Window.partitionBy(*keys)) + 1, 1)
    median_buckets = _find_bucket_at_rank(
        bucketed.groupBy(*keys, "_bucket").count(), keys, "_bucket", median_rank
    ).drop("count")
    value_counts = (
        bucketed.groupBy(*keys, "_bucket", value_col)
        .count()
        .join(median_buckets, [*keys, "_bucket"])
    )
    return _find_bucket_at_rank(value_counts, keys, value_col, F.col("_place")).select(
        *keys, F.col(value_col).alias(output_col)
    )


def _find_bucket_at_rank(
    histogram: DataFrame, keys: Sequence[str], order_col: str, rank: Column
) -> DataFrame:
    """Return each key's histogram bucket containing `rank`, with the rank within that bucket as `_place`."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(order_col)
    ) - F.col("count")
    return histogram.withColumn("_place", rank - preceding_count).filter(
        F.col("_place").between(1, F.col("count"))
    )
