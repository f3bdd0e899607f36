"""Stream lead messages to maintain the metrics table and track time to first contact."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwright.functions.times import seconds_between
from loadwright.operators.joins import asof_join, prefilter_by_keys
from loadwright.operators.merges import merge_into_partitions, rebuild_keys
from loadwright.plans.leads.journeys import filter_timestamped_messages
from loadwright.plans.leads.metrics import (
    aggregate_and_cluster_metrics,
    build_kpi_matrix,
    open_partitioned_metrics,
    get_message_periods,
)
from loadwright.sources.datasets import SCHEMAS
from loadwright.sources.scratch import Scratch
from loadwright.sources.tables import Marks, Partitioning, Table
from loadwright.streaming.feeds import FileFeed

# Contact events are stored alongside open events because a late-arriving open may match a contact already processed.
CONTACT_EVENTS_SCHEMA = "lead_id bigint, made_at timestamp_ntz, is_opening boolean, contacted_at timestamp_ntz"


def track_metrics(feed: FileFeed, persons_df: DataFrame, target: str) -> StreamingQuery:
    """Incrementally add each batch's counts to the affected weeks and months of the metrics table."""
    spark = persons_df.sparkSession

    def merge_counts(batch_df: DataFrame, table: Table, marks: Marks) -> None:
        with Scratch(spark) as scratch:
            merge_into_partitions(
                table,
                build_kpi_matrix(
                    batch_df,
                    prefilter_by_keys(persons_df, batch_df, ["person_id"]),
                    partial=True,
                ),
                lambda df: aggregate_and_cluster_metrics(table, df, scratch),
                marks,
                clustered=True,
                origin=get_message_periods(batch_df),
            )

    return feed.load(
        feed.rows(spark, SCHEMAS["fact_leads"]),
        lambda: open_partitioned_metrics(spark, target),
        merge_counts,
    )


def track_first_contacts(
    spark: SparkSession,
    feed: FileFeed,
    target: str,
    deadline: timedelta = timedelta(hours=24),
    partition_by: str = "day",
) -> StreamingQuery:
    """Match each open event to the lead's first contact within `deadline`, regardless of arrival order.

    Each batch rewrites the days in its lookback window that hold events for its leads.
    For low-volume feeds, set `partition_by` to "month".
    """

    def match_contacts(events_df: DataFrame) -> DataFrame:
        opens_df = events_df.filter("is_opening")
        contacts_df = events_df.filter("NOT is_opening")
        joined_df = asof_join(
            opens_df,
            contacts_df.drop("is_opening"),
            ["lead_id"],
            "made_at",
            "next",
            forward=True,
        )
        contacted_at = F.when(
            F.col("next.made_at") <= F.col("made_at") + F.lit(deadline),
            F.col("next.made_at"),
        )
        return (
            joined_df.withColumn("contacted_at", contacted_at)
            .drop("next")
            .unionByName(contacts_df, allowMissingColumns=True)
        )

    def upsert_batch(batch_df: DataFrame, table: Table, marks: Marks) -> None:
        lookback_start = F.col("made_at") - F.lit(deadline)
        with Scratch(spark) as scratch:
            rebuild_keys(
                table,
                batch_df.groupBy("lead_id").agg(F.min(lookback_start).alias("reach")),
                ["lead_id"],
                lambda existing_df: match_contacts(
                    scratch.keep(
                        existing_df.drop("contacted_at")
                        .unionByName(batch_df)
                        .distinct()
                    )
                ),
                condition=F.col("made_at") >= F.col("reach"),
                partitions=table.partitions_since(
                    batch_df.select(lookback_start.alias("made_at"))
                ),
                marks=marks,
            )

    messages_df = filter_timestamped_messages(
        feed.rows(spark, SCHEMAS["fact_leads"])
    ).filter("status IN ('OPEN', 'CONTACTED')")
    events_df = messages_df.selectExpr(
        "lead_id", "kafka_created AS made_at", "status = 'OPEN' AS is_opening"
    )
    partitioning = Partitioning.by_period("made_at", partition_by)
    return feed.load(
        events_df,
        lambda: Table(spark, target, CONTACT_EVENTS_SCHEMA, partitioning),
        upsert_batch,
    )


def read_first_contacts(spark: SparkSession, target: str) -> DataFrame:
    """Read open events from `track_first_contacts` with their wait times. Those not contacted in time are overdue."""
    opens_df = Table(spark, target, CONTACT_EVENTS_SCHEMA).read().filter("is_opening")
    return opens_df.select(
        "lead_id",
        F.col("made_at").alias("opened_at"),
        "contacted_at",
        seconds_between("made_at", "contacted_at").alias("wait_seconds"),
        F.col("contacted_at").isNull().alias("is_overdue"),
    )
