"""Data quality and reconciliation reports that show where the round table needs repair."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.amounts import subtract_amounts, safe_divide, total
from loadwright.functions.times import start_of_day, seconds_between, timestamp
from loadwright.operators.constraints import repeated_keys
from loadwright.operators.joins import lookup_join
from loadwright.operators.sequences import find_sequence_gaps
from loadwright.plans.rounds.table import KEY_COLUMNS, SOURCE_COLUMNS, to_target_schema
from loadwright.sources.scratch import Scratch
from loadwright.sources.small import union_all
from loadwright.sources.tables import Table


def find_duplicate_ids(target_df: DataFrame) -> DataFrame:
    """Return the ids that are duplicated within a day, with their row and distinct version counts.

    Keys are counted first so that full rows are shuffled only for duplicate keys.
    """
    with_id_df = target_df.filter(F.col("id").isNotNull())
    duplicate_keys_df = Scratch(target_df.sparkSession).keep(
        repeated_keys(with_id_df, KEY_COLUMNS).select(*KEY_COLUMNS)
    )
    by_version = lookup_join(
        with_id_df, duplicate_keys_df, KEY_COLUMNS, "left_semi"
    ).groupBy(*target_df.columns)
    versions_df = by_version.agg(
        F.count("*").alias("copies"), F.sum("total_credit").alias("credit")
    )
    return versions_df.groupBy(*KEY_COLUMNS).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.count_distinct("setup").alias("setups"),
        F.coalesce(
            subtract_amounts(F.sum("credit"), F.max("total_credit")), F.lit(0)
        ).alias("surplus_credit"),
    )


def _union_source_and_target(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Tag and union source and target rows so they can be compared with one aggregation instead of a join."""
    tagged_source_df = to_target_schema(source_df).withColumn("in_source", F.lit(True))
    return tagged_source_df.unionByName(target_df.withColumn("in_source", F.lit(False)))


def reconcile(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compare source and target row counts and amounts per day and setup."""
    side_filters = {"source": F.col("in_source"), "staged": ~F.col("in_source")}
    measures = {
        "rows": F.lit(1),
        "credit": F.col("total_credit"),
        "debit": F.col("debit"),
    }
    agg_exprs = [
        total(F.when(condition, value)).alias(f"{side}_{measure}")
        for measure, value in measures.items()
        for side, condition in side_filters.items()
    ]
    in_sync = F.expr(
        " AND ".join(f"source_{measure} = staged_{measure}" for measure in measures)
    )
    return (
        _union_source_and_target(source_df, target_df)
        .groupBy("round_date", "setup")
        .agg(*agg_exprs)
        .withColumn("in_sync", in_sync)
    )


def find_row_differences(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ between source and target, from the target's earliest date on."""
    min_date = target_df.agg(F.min("round_date")).first()[0]
    in_range = (
        F.col("created_at") >= timestamp(start_of_day(min_date))
        if min_date
        else F.lit(False)
    )
    counts_df = (
        _union_source_and_target(source_df.filter(in_range), target_df)
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.count_if("in_source").alias("source_copies"),
            F.count_if(~F.col("in_source")).alias("staged_copies"),
        )
    )
    return counts_df.filter("source_copies <> staged_copies")


def measure_lookback_loss(
    source_df: DataFrame, lookback_minutes: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Measure the late-arriving rounds that a reload could miss, per tenant and lookback window."""
    commit_delay = F.col("committed_at") - F.col("created_at")

    def aggregate_late_rows(minutes: int) -> Column:
        is_late = commit_delay > F.lit(timedelta(minutes=minutes))
        return F.struct(
            F.lit(minutes).alias("lookback_minutes"),
            F.count_if(is_late).alias("late_rows"),
            total(F.when(is_late, F.col("total_bet"))).alias("late_bet"),
        )

    tenant_stats_df = (
        source_df.filter(F.col("created_at").isNotNull())
        .groupBy("tenant")
        .agg(
            F.count("*").alias("row_count"),
            F.max(seconds_between("created_at", "committed_at")).alias(
                "max_delay_seconds"
            ),
            F.array(*map(aggregate_late_rows, lookback_minutes)).alias("missed"),
        )
    )
    return tenant_stats_df.select("*", F.inline("missed")).select(
        "tenant",
        "lookback_minutes",
        "row_count",
        "late_rows",
        "late_bet",
        safe_divide("late_rows", "row_count").alias("late_share"),
        "max_delay_seconds",
    )


def sequence_gaps(source_df: DataFrame) -> DataFrame:
    """Find gaps in each session's round numbers, which indicate rounds lost upstream of the load."""
    gaps_df = find_sequence_gaps(
        source_df.filter(F.col("session_id").isNotNull()),
        ["tenant", "session_id"],
        "round_no",
    )
    return gaps_df.withColumn(
        "missing_rounds", F.col("gap_end") - F.col("gap_start") + 1
    )


def summarize_deletion(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return row counts before and after a deletion, and the remaining credit, per day and setup."""
    combined_df = before_df.withColumn("is_left", F.lit(False)).unionByName(
        after_df.withColumn("is_left", F.lit(True))
    )
    return combined_df.groupBy("round_date", "setup").agg(
        F.count_if(~F.col("is_left")).alias("rows_before"),
        F.count_if("is_left").alias("rows_after"),
        total(F.when(F.col("is_left"), F.col("total_credit"))).alias("credit_after"),
    )


def aggregate_by_validity(target_df: DataFrame) -> DataFrame:
    """Return the row count and total credit per day and validity flag."""
    return target_df.groupBy("round_date", "is_valid").agg(
        F.count("*").alias("row_count"), total("total_credit").alias("total_credit")
    )


def audit_storage(loaded_df: DataFrame, table: Table) -> DataFrame:
    """Compare daily row counts across `loaded_df`, the current table and all versions on disk, active or not."""
    dfs_by_name = {
        "loaded": loaded_df,
        "current": table.read(),
        "disk": table.read_all_versions(),
    }
    columns = ["round_date", "is_valid", "total_credit"]
    combined_df = union_all(
        df.select(*columns, F.lit(name).alias("copy"))
        for name, df in dfs_by_name.items()
    )
    is_current = F.col("copy") == "current"
    return combined_df.groupBy("round_date").agg(
        F.count_if(F.col("copy") == "loaded").alias("rows_loaded"),
        F.count_if(is_current).alias("row_count"),
        F.count_if(is_current & ~F.col("is_valid")).alias("invalid_rows"),
        total(F.when(is_current, F.col("total_credit"))).alias("total_credit"),
        F.count_if(F.col("copy") == "disk").alias("rows_on_disk"),
    )
