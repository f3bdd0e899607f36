"""Dry-run previews of a reload, as counts or row-level changes. Nothing is written."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import to_date, timestamp
from loadwright.plans.rounds.table import to_target_schema, has_long_type
from loadwright.plans.rounds.tenants import Tenant
from loadwright.plans.rounds.windows import (
    DAYS_BACK,
    ReloadWindows,
    end_of_day,
    get_resume_points,
)
from loadwright.sources.small import create_local_df


def preview_reload_plan(
    source_df: DataFrame,
    target_df: DataFrame,
    tenants: Sequence[Tenant],
    start: date,
    today: date,
) -> DataFrame:
    """Count the rows that today's reload would delete and insert, per tenant and partition."""
    windows = ReloadWindows(
        get_resume_points(target_df, tenants, start, today),
        end_of_day(today),
        today - DAYS_BACK,
    )
    partitions_df = create_local_df(
        source_df.sparkSession,
        [
            (*tenant, day, start_ts)
            for tenant, start_ts in windows.starts.items()
            for day in windows.days
            if day >= start_ts.date()
        ],
        "tenant string, setup bigint, round_date date, start_created_at timestamp_ntz",
    )
    incoming_df = (
        windows.extract(source_df)
        .filter(~has_long_type())
        .withColumn("round_date", to_date("created_at"))
    )
    delete_counts_df = (
        windows.inside(target_df)
        .groupBy("setup", "round_date")
        .agg(F.count("*").alias("deleted"))
    )
    insert_counts_df = incoming_df.groupBy("tenant", "round_date").agg(
        F.count("*").alias("inserted")
    )
    plan_df = partitions_df.join(
        delete_counts_df, ["setup", "round_date"], "left"
    ).join(insert_counts_df, ["tenant", "round_date"], "left")
    return plan_df.select(
        *partitions_df.columns,
        timestamp(windows.end).alias("end_created_at"),
        F.zeroifnull("deleted").alias("rows_to_delete"),
        F.zeroifnull("inserted").alias("rows_to_insert"),
    )


def preview_reload_changes(
    source_df: DataFrame, target_df: DataFrame, windows: ReloadWindows
) -> DataFrame:
    """Return the rows that reloading `windows` would insert or delete, with the net count in `change`.

    Rows that would be deleted and reinserted unchanged are omitted, so the result is the minimal
    changeset to apply to a replica of the table.
    """
    inserts_df = to_target_schema(
        windows.extract(source_df).filter(~has_long_type())
    ).withColumn("change", F.lit(1))
    deletes_df = windows.inside(target_df).withColumn("change", F.lit(-1))
    changes_df = (
        inserts_df.unionByName(deletes_df)
        .groupBy(*target_df.columns)
        .agg(F.sum("change").alias("change"))
    )
    return changes_df.filter("change <> 0")
