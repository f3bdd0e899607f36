"""Stream agent messages into a table with the latest record per agent, partition and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadwright.operators.merges import merge_into_partitions
from loadwright.plans.agents.history import STAGING_GRAIN
from loadwright.plans.agents.messages import (
    get_latest_messages,
    quarantine_invalid_messages,
    parse_valid_messages,
)
from loadwright.sources.datasets import SCHEMAS
from loadwright.sources.tables import Marks, Partitioning, Table
from loadwright.streaming.feeds import FileFeed


def track_daily_records(
    spark: SparkSession, feed: FileFeed, target: str, partition_by: str = "day"
) -> StreamingQuery:
    """Upsert the latest message per agent, partition and day. Late-arriving older messages are ignored.

    Each batch rewrites the days it affects. For low-volume feeds, set `partition_by` to "month" to write fewer files.
    """

    def upsert_batch(batch_df: DataFrame, table: Table, marks: Marks) -> None:
        quarantine_invalid_messages(table, batch_df, seen_before=False)
        merge_into_partitions(
            table,
            parse_valid_messages(batch_df),
            lambda df: get_latest_messages(df, *STAGING_GRAIN),
            marks,
        )

    raw_df = feed.rows(spark, SCHEMAS["raw_sales_agent"])
    partitioning = Partitioning.by_period("date_start", partition_by)
    return feed.load(
        raw_df, lambda: Table(spark, target, partitioning=partitioning), upsert_batch
    )
