"""Full-refresh builds of the agent tables: staging, daily history and current snapshot."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.operators.constraints import repeated_keys, require_unique
from loadwright.operators.latest import get_latest_records_with_ties
from loadwright.plans.agents.messages import (
    KAFKA_POSITION_COLUMNS,
    RECENCY_ORDER,
    parse_message_time,
    get_latest_messages,
    quarantine_invalid_messages,
    parse_valid_messages,
)
from loadwright.sources.scratch import Scratch
from loadwright.sources.small import MAX_DAYS, collect_small, create_local_df
from loadwright.sources.tables import Table

STAGING_GRAIN = ["id", "k_partition", "date_start"]
DECLARED_KEY = ["id", "date_start", "date_end"]


def build_staging(landed: DataFrame, target: str, view: str | None = None) -> Table:
    """Overwrite staging with the latest records per agent, partition and day, including ties and redeliveries.

    date_end is the date_start of the next row across all agents, ordered by day and Kafka position. For
    per-agent validity periods, see `build_daily_history`. Duplicates of DECLARED_KEY do not fail the build;
    they are written to the side table 'repeated_keys'. `view` publishes the table in the catalog.
    """
    table = Table(landed.sparkSession, target).publish_as(view)

    def report_duplicate_keys(stored: DataFrame) -> None:
        table.set_aside("repeated_keys", repeated_keys(stored, DECLARED_KEY))

    with Scratch(landed.sparkSession) as scratch:
        landed = scratch.steady(landed)
        day_boundaries = _collect_day_boundaries(parse_valid_messages(landed))
        # Materialize the few reused rows in one scan: those with invalid timestamps and day boundary candidates.
        reused_rows = scratch.keep(
            landed.filter(
                parse_message_time().isNull()
                | F.col("kafka_offset").isin(
                    [boundary[1] for boundary in day_boundaries]
                )
            )
        )
        quarantine_invalid_messages(table, reused_rows)
        latest = get_latest_records_with_ties(
            parse_valid_messages(landed), STAGING_GRAIN, "k_timestamp"
        )
        table.overwrite(
            _with_next_row_date(
                latest, parse_valid_messages(reused_rows), day_boundaries
            ),
            check=report_duplicate_keys,
        )
    return table


def _collect_day_boundaries(messages: DataFrame) -> list[tuple]:
    """Collect each day's last staged Kafka position and the next day with data, reading only key and sort columns."""
    latest = messages.groupBy(*STAGING_GRAIN).agg(
        F.max(F.struct(*RECENCY_ORDER)).alias("newest")
    )
    last_positions = (
        latest.select("date_start", "newest.*")
        .groupBy("date_start")
        .agg(F.max(F.struct(*KAFKA_POSITION_COLUMNS)))
    )
    sorted_rows = [
        *sorted(collect_small(last_positions, MAX_DAYS, "days")),
        (None, None),
    ]
    return [
        (day, *position, next_day)
        for (day, position), (next_day, _) in pairwise(sorted_rows)
    ]


def _with_next_row_date(
    latest: DataFrame, candidates: DataFrame, day_boundaries: list[tuple]
) -> DataFrame:
    """Add date_end as a table-wide lead of date_start without a global sort: only each day's last row differs.

    `candidates` contains every delivery of that row. They are exact duplicates, and only one gets the next day.
    """
    schema = "date_start date, kafka_offset bigint, k_partition bigint, kafka_topic string, date_end date"
    boundaries_df = F.broadcast(
        create_local_df(latest.sparkSession, day_boundaries, schema)
    )
    join_keys = ["date_start", *KAFKA_POSITION_COLUMNS]
    boundary_rows = candidates.join(boundaries_df, join_keys)
    duplicates = boundary_rows.exceptAll(boundary_rows.distinct()).drop("date_end")
    within_day = (
        latest.join(boundaries_df, join_keys, "left_anti")
        .unionByName(duplicates)
        .withColumn("date_end", F.col("date_start"))
    )
    return within_day.unionByName(boundary_rows.distinct()).select(
        *latest.columns, "date_end"
    )


def compute_daily_history(messages: DataFrame) -> DataFrame:
    """Return the latest message per agent and day, valid until date_end, the agent's next day with a message."""
    next_day = F.lead("date_start").over(Window.partitionBy("id").orderBy("date_start"))
    return get_latest_messages(messages, "id", "date_start").withColumn(
        "date_end", next_day
    )


def build_daily_history(landed: DataFrame, target: str) -> Table:
    """Overwrite the per-agent history, aborting if DECLARED_KEY is not unique."""
    table = Table(landed.sparkSession, target)
    quarantine_invalid_messages(table, landed)
    table.overwrite(
        compute_daily_history(parse_valid_messages(landed)),
        check=lambda stored: require_unique(stored, DECLARED_KEY),
    )
    return table


def compute_current_snapshot(messages: DataFrame) -> DataFrame:
    """Return each agent's latest record, with its first-seen timestamp and distinct message count."""
    agent_stats = messages.groupBy("id").agg(
        F.min("k_timestamp").alias("first_seen"),
        F.count_distinct(*KAFKA_POSITION_COLUMNS).alias("messages"),
    )
    return get_latest_messages(messages.drop("date_start"), "id").join(
        agent_stats, "id"
    )


def build_snapshot(landed: DataFrame, target: str) -> Table:
    """Overwrite the snapshot table with each agent's current record."""
    table = Table(landed.sparkSession, target)
    table.overwrite(compute_current_snapshot(parse_valid_messages(landed)))
    return table
