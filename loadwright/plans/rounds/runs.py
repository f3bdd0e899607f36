"""Point-in-time reloads with a run log, for scheduled runs and for catching up on missed ones."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.times import in_date_range, timestamp
from loadwright.plans.rounds.reload import (
    TenantReloadReport,
    get_next_windows,
    replace_windows,
)
from loadwright.plans.rounds.table import open_rounds
from loadwright.plans.rounds.tenants import Tenant, listed_setup
from loadwright.plans.rounds.windows import DAYS_BACK
from loadwright.sources.scratch import Scratch
from loadwright.sources.small import create_local_df
from loadwright.sources.tables import Table

LOG_SCHEMA = """
    run_at timestamp_ntz, tenant string, window_start timestamp_ntz,
    rows_deleted bigint, rows_inserted bigint, rows_after bigint"""
LAST_RUN = "last_run"
COUNTED_FOLDERS = "counted_folders"


def open_run_log(spark: SparkSession, target: str) -> Table:
    """Open the 'runs' side table of the round table at `target`."""
    return Table(spark, f"{target}/runs", LOG_SCHEMA)


def run_pending_reloads(
    source: DataFrame,
    target: str,
    tenants: Sequence[Tenant],
    start: date,
    run_times: Iterable[datetime],
) -> list[datetime]:
    """Reload as of each of the `run_times` after the last logged run, and return the times processed.

    Each run reads only rows committed by its run time whose setup matches their tenant's, so it is
    deterministic and safe to rerun. It resumes from the table state left by the previous run.
    """
    spark = source.sparkSession
    last_run = open_run_log(spark, target).marks.get(LAST_RUN)
    pending = sorted(
        time
        for time in run_times
        if not last_run or time > datetime.fromisoformat(last_run)
    )
    if not pending:
        return []
    in_reload_range = in_date_range(
        "created_at", pending[0].date() - DAYS_BACK, pending[-1].date()
    )
    with Scratch(spark) as scratch:
        # Read the source once for all runs.
        rounds_df = scratch.keep(
            source.filter(in_reload_range & (F.col("setup") == listed_setup(tenants)))
        )
        for run_at in pending:
            table, snapshot_df = open_rounds(spark, target), rounds_df.filter(
                F.col("committed_at") <= timestamp(run_at)
            )
            log_reload(
                table,
                run_at,
                replace_windows(
                    table,
                    snapshot_df,
                    get_next_windows(table, tenants, start, run_at.date()),
                ),
            )
    return pending


def log_reload(
    table: Table, run_at: datetime, report: Sequence[TenantReloadReport]
) -> None:
    """Append each tenant's deleted, inserted and resulting row counts to the run log."""
    daily_counts_df = get_daily_row_counts(table).filter(
        F.col("setup").isin([r.setup for r in report])
    )
    row_counts = dict(daily_counts_df.groupBy("setup").sum("count").collect())
    entries = [
        (
            run_at,
            r.tenant,
            r.window_start,
            r.deleted,
            r.inserted,
            row_counts.get(r.setup, 0),
        )
        for r in report
    ]
    run_log = open_run_log(table.spark, table.path)
    run_log.write(
        create_local_df(table.spark, entries, LOG_SCHEMA).coalesce(1),
        marks={LAST_RUN: run_at.isoformat()},
    )
    run_log.compact()


def get_daily_row_counts(table: Table) -> DataFrame:
    """Return the row `count` per day and setup. Counts are cached in a side table, so only changed days are read."""
    counts_table = Table(
        table.spark,
        f"{table.path}/sizes",
        "round_date date, setup bigint, count bigint",
    )
    counted_folders = counts_table.marks.get(COUNTED_FOLDERS, {})
    current_folders = {day: table.folders([day]) for day in table.partitions}
    if changed_days := [
        day
        for day in counted_folders | current_folders
        if counted_folders.get(day) != current_folders.get(day)
    ]:
        unchanged_df = counts_table.read().filter(
            ~F.col("round_date").cast("string").isin(changed_days)
        )
        recounted_df = table.read(changed_days).groupBy("round_date", "setup").count()
        counts_table.overwrite(
            unchanged_df.unionByName(recounted_df).hint("rebalance"),
            marks={COUNTED_FOLDERS: current_folders},
        )
    return counts_table.read()
