"""Data quality reports for the landed agent messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.latest import get_latest_records
from loadwright.operators.ordered import Ordering
from loadwright.plans.agents.history import STAGING_GRAIN
from loadwright.plans.agents.messages import parse_message_time, parse_valid_messages

TOPIC_PARTITION = ["kafka_topic", "k_partition"]


def find_duplicate_agent_days(landed: DataFrame) -> DataFrame:
    """Return the (agent, day) pairs with multiple rows in the staging table, with a flag for each cause."""
    by_timestamp = parse_valid_messages(landed).groupBy(*STAGING_GRAIN, "k_timestamp")
    timestamp_counts = by_timestamp.agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("kafka_topic", "kafka_offset").alias("messages"),
    )
    by_day = get_latest_records(
        timestamp_counts, STAGING_GRAIN, ["k_timestamp"]
    ).groupBy("id", "date_start")
    daily_counts = by_day.agg(
        F.sum("deliveries").alias("kept_rows"),
        F.sum("messages").alias("messages"),
        F.count("*").alias("partition_count"),
    )
    return daily_counts.filter("kept_rows > 1").selectExpr(
        "*",
        "kept_rows > messages AS has_redelivery",
        "messages > partition_count AS has_time_tie",
        "partition_count > 1 AS spans_partitions",
    )


def audit_offsets(landed: DataFrame) -> DataFrame:
    """Count redeliveries, offset gaps, and invalid or out-of-order timestamps per topic partition.

    Large partitions are split into offset ranges, so no single task has to process one in full.
    """
    offset = F.col("kafka_offset")
    messages = landed.groupBy(*TOPIC_PARTITION, offset).agg(
        F.count("*").alias("deliveries"), F.max(parse_message_time()).alias("time")
    )
    offset_ordering = Ordering.of(landed, TOPIC_PARTITION, ["kafka_offset"])
    with_running_max = offset_ordering.with_earlier(
        messages, maxima={"previous_offset": offset, "latest_time": "time"}
    )
    return with_running_max.groupBy(*TOPIC_PARTITION).agg(
        F.count("*").alias("messages"),
        (F.sum("deliveries") - F.count("*")).alias("redeliveries"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) - F.count("*") + 1).alias("missing_offsets"),
        F.count_if(offset > F.col("previous_offset") + 1).alias("gaps"),
        F.count_if(F.col("time").isNull()).alias("unreadable_times"),
        F.count_if(F.col("time") < F.col("latest_time")).alias("out_of_order"),
    )
