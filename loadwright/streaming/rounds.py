"""Streaming jobs that load game rounds into the round table and aggregate them into five-minute totals and visits."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwright.functions.amounts import AMOUNT_TYPE, total
from loadwright.functions.times import timestamp
from loadwright.operators.constraints import violates_any_rule
from loadwright.operators.intervals import merge_intervals
from loadwright.operators.merges import merge_into_partitions, rebuild_keys
from loadwright.plans.rounds.sessions import SESSION
from loadwright.plans.rounds.table import (
    to_target_schema,
    load_rules,
    open_rounds,
    quarantine,
)
from loadwright.plans.rounds.tenants import Tenant, is_listed
from loadwright.sources.datasets import SCHEMAS
from loadwright.sources.small import MAX_DAYS, collect_small
from loadwright.sources.tables import Marks, Partitioning, Table
from loadwright.streaming.feeds import FileFeed

# Largest batch, in rounds, whose timestamps are broadcast to filter the stored rounds down to duplicate candidates.
MAX_BROADCAST_ROUNDS = 2_000_000
# Maximum number of time ranges pushed down to a scan. With more days than this, adjacent days share a range.
MAX_PUSHDOWN_RANGES = 32

VISITS_SCHEMA = f"""
    tenant string, session_id binary, started_at timestamp_ntz, ended_at timestamp_ntz, rounds bigint,
    credits {AMOUNT_TYPE}, debits {AMOUNT_TYPE}"""


def ingest_rounds(
    spark: SparkSession, feed: FileFeed, target_path: str, tenants: Sequence[Tenant]
) -> StreamingQuery:
    """Append the tenants' rounds to the round table, dropping duplicates regardless of how late they arrive."""

    def append_new_rounds(batch_df: DataFrame, table: Table, marks: Marks) -> None:
        quarantine(table, batch_df, load_rules())
        incoming_df = to_target_schema(
            batch_df.filter(~violates_any_rule(load_rules()))
        )
        existing_df = read_duplicate_candidates(table, incoming_df)
        combined_df = incoming_df.withColumn("seen", F.lit(False)).unionByName(
            existing_df.withColumn("seen", F.lit(True))
        )
        table.write(
            combined_df.groupBy(*incoming_df.columns)
            .agg(F.max("seen").alias("seen"))
            .filter("NOT seen"),
            marks=marks,
        )

    rounds_df = feed.rows(spark, SCHEMAS["tenant_rounds"]).filter(is_listed(tenants))
    return feed.load(
        rounds_df, lambda: open_rounds(spark, target_path), append_new_rounds
    )


def read_duplicate_candidates(table: Table, incoming_df: DataFrame) -> DataFrame:
    """Return a superset of the stored rounds duplicated in `incoming_df`, pruning the scan to each day's time range."""
    daily_stats_df = incoming_df.groupBy("round_date").agg(
        F.count("*").alias("rounds"), F.min("created_at"), F.max("created_at")
    )
    daily_stats = sorted(collect_small(daily_stats_df, MAX_DAYS, "days"))
    range_filter = F.lit(False)
    for day_group in batched(daily_stats, len(daily_stats) // MAX_PUSHDOWN_RANGES + 1):
        range_filter |= F.col("created_at").between(
            timestamp(day_group[0][2]), timestamp(day_group[-1][3])
        )
    existing_df = table.read(day.round_date for day in daily_stats).filter(range_filter)
    if sum(day.rounds for day in daily_stats) <= MAX_BROADCAST_ROUNDS:
        return existing_df.join(
            F.broadcast(incoming_df.select("created_at")), "created_at", "left_semi"
        )
    return existing_df


def track_totals(
    spark: SparkSession,
    feed: FileFeed,
    target_path: str,
    window_duration: str = "5 minutes",
) -> StreamingQuery:
    """Maintain round, bet and win totals per tenant and time window, updating them when late rounds arrive.

    Each micro-batch is aggregated and merged into the daily partitions it affects, so the table is the only state.
    """

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sums = (
            total(name).alias(name)
            for name in ("rounds", "bonus_rounds", "credits", "debits")
        )
        return df.groupBy("tenant", "window_start", "window_end").agg(
            *sums, F.max("max_win").alias("max_win")
        )

    def merge_totals(batch_df: DataFrame, table: Table, marks: Marks) -> None:
        merge_into_partitions(table, batch_df, aggregate_totals, marks)

    rounds_df = feed.rows(spark, SCHEMAS["tenant_rounds"]).withColumn(
        "window", F.window("created_at", window_duration)
    )
    per_round_totals_df = rounds_df.selectExpr(
        "tenant",
        "window.start AS window_start",
        "window.end AS window_end",
        "1L AS rounds",
        "bigint(bonus) AS bonus_rounds",
        "total_bet AS credits",
        "win AS debits",
        "win AS max_win",
    )
    daily_partitioning = Partitioning.by_period("window_start", "day")
    return feed.load(
        per_round_totals_df,
        lambda: Table(
            spark, target_path, per_round_totals_df.schema, daily_partitioning
        ),
        merge_totals,
    )


def open_visits(spark: SparkSession, target_path: str) -> Table:
    return Table(
        spark, target_path, VISITS_SCHEMA, Partitioning.by_period("ended_at", "day")
    )


def track_visits(
    spark: SparkSession,
    feed: FileFeed,
    target_path: str,
    max_gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain each session's visits, split by inactivity longer than `max_gap`. A late round may merge two visits."""

    def merge_visits(batch_df: DataFrame, table: Table, marks: Marks) -> None:
        lookback_start = F.col("started_at") - F.lit(max_gap)
        rebuild_keys(
            table,
            batch_df.groupBy(*SESSION).agg(F.min(lookback_start).alias("reach")),
            SESSION,
            lambda existing_df: merge_intervals(
                existing_df.unionByName(batch_df),
                SESSION,
                "started_at",
                "ended_at",
                max_gap,
                ["rounds", "credits", "debits"],
            ),
            condition=F.col("ended_at") >= F.col("reach"),
            partitions=table.partitions_since(
                batch_df.select(lookback_start.alias("ended_at"))
            ),
            marks=marks,
        )

    rounds_df = feed.rows(spark, SCHEMAS["tenant_rounds"]).filter(
        "session_id IS NOT NULL AND created_at IS NOT NULL"
    )
    per_round_visits_df = rounds_df.selectExpr(
        *SESSION,
        "created_at AS started_at",
        "created_at AS ended_at",
        "1L AS rounds",
        "zeroifnull(total_bet) AS credits",
        "zeroifnull(win) AS debits",
    )
    return feed.load(
        per_round_visits_df, lambda: open_visits(spark, target_path), merge_visits
    )
