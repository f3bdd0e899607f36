"""Repair only the (day, setup) slices of the round table that have drifted from their sources."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import in_date_range
from loadwright.operators.calendars import days_between
from loadwright.operators.checksums import find_mismatched_groups
from loadwright.plans.modes import check_range
from loadwright.plans.rounds.table import (
    SOURCE_COLUMNS,
    to_target_schema,
    has_long_type,
    open_rounds,
)
from loadwright.plans.rounds.tenants import Tenant, is_listed
from loadwright.sources.small import collect_small, create_local_df

SLICE_KEYS = ["round_date", "setup"]
MAX_SLICES = 1_000_000


def repair_drift(
    source: DataFrame, target: str, tenants: Sequence[Tenant], start: date, end: date
) -> list[tuple[date, int]]:
    """Replace and return the tenants' (day, setup) slices from `start` to `end` that differ from the source.

    This picks up late-arriving rounds that the lookback missed, as well as later corrections. Unlike
    a range reload, it preserves matching data: even within a drifted slice, a row that equals its
    source row stays flagged as invalid if it was before.
    """
    check_range(start, end)
    table = open_rounds(source.sparkSession, target)
    has_listed_setup = F.col("setup").isin([tenant.setup for tenant in tenants])
    is_loadable = (
        is_listed(tenants) & in_date_range("created_at", start, end) & ~has_long_type()
    )
    expected_df = to_target_schema(source.filter(is_loadable & has_listed_setup))
    loaded_df = table.read(days_between(start, end)).filter(has_listed_setup)

    mismatches = collect_small(
        find_mismatched_groups(
            expected_df, loaded_df, SLICE_KEYS, list(SOURCE_COLUMNS)
        ),
        MAX_SLICES,
        "drifted days",
    )
    drifted_slices = sorted(map(tuple, mismatches))
    if drifted_slices:
        slices_df = F.broadcast(
            create_local_df(
                table.spark, drifted_slices, "round_date date, setup bigint"
            )
        )
        days = {day for day, _ in drifted_slices}
        retained_df = table.read(days).join(slices_df, SLICE_KEYS, "left_anti")
        replacement_df = expected_df.join(slices_df, SLICE_KEYS, "left_semi").drop(
            "is_valid"
        )
        flagged_df = (
            table.read(days).filter("NOT is_valid").select(*replacement_df.columns)
        )
        still_invalid_df = replacement_df.intersectAll(flagged_df).withColumn(
            "is_valid", F.lit(False)
        )
        valid_df = replacement_df.exceptAll(flagged_df).withColumn(
            "is_valid", F.lit(True)
        )
        table.write(
            valid_df.unionByName(still_invalid_df),
            clustered=retained_df,
            replacing=days,
        )
    return drifted_slices
