"""Flatten the saves in a time window, evolve the wide table's schema, and upsert into it by id."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.names import named, quoted
from loadwright.functions.times import start_of_day, timestamp
from loadwright.operators.calendars import DAY, months_between, next_month
from loadwright.operators.constraints import enforce_constraints
from loadwright.operators.joins import lookup_join
from loadwright.operators.merges import find_partitions_with_keys, rebuild_keys
from loadwright.plans.calculations import pivot
from loadwright.plans.calculations.changes import classify_changes, stage_change_feed
from loadwright.plans.calculations.documents import stage_documents
from loadwright.plans.calculations.parsing import FIXED_COLUMNS, MODIFIED, OID
from loadwright.plans.calculations.table import (
    add_input_columns,
    open_wide,
    check_wide_constraints,
)
from loadwright.plans.modes import Mode, check_range, utc_today
from loadwright.plans.progress import Progress
from loadwright.sources.scratch import Scratch
from loadwright.sources.tables import Marks, Table

log = logging.getLogger(__name__)


class MergeWindow(NamedTuple):
    """Range of modification dates to merge, from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def covers(self) -> Column:
        return (F.col(MODIFIED) >= timestamp(start_of_day(self.start))) & (
            F.col(MODIFIED) < self.end_time()
        )

    def end_time(self) -> Column:
        return timestamp(start_of_day(self.end))


class MergeReport(NamedTuple):
    window: MergeWindow
    new_columns: list[str]
    quarantined: int

    @property
    def status(self) -> str:
        return f"Update from {self.window.start} to {self.window.end} Completed"


def get_auto_window(wide_df: DataFrame, start: date, today: date) -> MergeWindow:
    """Return the window from the date of the latest merged save (or `start` if there is none) through `today`."""
    return MergeWindow(
        wide_df.agg(F.max(MODIFIED).cast("date")).first()[0] or start, today + DAY
    )


def merge_calculations(
    documents: DataFrame,
    target: str,
    *,
    mode: Mode | str,
    start: date,
    end: date | None = None,
    today: date | None = None,
    run_no: int | None = None,
) -> MergeReport:
    """Upsert each calculation's latest save within a window into the wide table at `target`.

    In auto mode the window resumes from the date of the latest merged save; in range mode it covers
    `start` through `end`. New inputs become new columns. A stored row is updated with the save's timestamps
    and all columns in the batch, unless it was modified after the window; columns absent from the whole
    batch keep their values. Only monthly partitions with changed rows are rewritten, and rows and
    new columns are committed atomically. If `run_no` is given, the same commit records each written row
    in the change feed.
    """
    table = open_wide(documents.sparkSession, target)
    if Mode(mode) is Mode.AUTO:
        latest_month_df = table.read(
            sorted(filter(str.isdigit, table.partitions), key=int)[-1:]
        )
        window = get_auto_window(latest_month_df, start, today or utc_today())
    else:
        check_range(start, end)
        window = MergeWindow(start, end + DAY)
    with Scratch(table.spark) as scratch:
        staged = stage_documents(documents, scratch, window.covers())
        staged.quarantine(table)
        new_columns = _merge_saves(table, staged.saves, window, scratch, run_no=run_no)
    report = MergeReport(window, new_columns, staged.flawed_count)
    log.info(report.status)
    return report


def backfill_calculations(
    documents: DataFrame,
    target: str,
    start: date,
    end: date,
    max_months: int | None = None,
) -> list[date]:
    """Merge the pending months from `start` to `end` in order, and return them.

    Each month is committed together with its progress checkpoint, so a run can safely stop or fail
    at any point, and an incomplete month is merged again by a run that covers later dates.
    `max_months` limits the months per run, to fit a maintenance window.
    """
    check_range(start, end)
    table = open_wide(documents.sparkSession, target)
    progress = Progress(table, next_month, min(end, utc_today()))
    months = progress.pending(months_between(start, end))[:max_months]
    if not months:
        return []
    with Scratch(table.spark) as scratch:
        staged = stage_documents(
            documents,
            scratch,
            MergeWindow(months[0], next_month(months[-1])).covers(),
            by_month=True,
        )
        staged.quarantine(table)
        for month in months:
            saves, window = staged.saves.filter(F.col("month") == month), MergeWindow(
                month, next_month(month)
            )
            _merge_saves(table, saves, window, scratch, progress.marks([month]))
    return months


def _merge_saves(
    table: Table,
    saves: DataFrame,
    window: MergeWindow,
    scratch: Scratch,
    marks: Marks = None,
    run_no: int | None = None,
) -> list[str]:
    """Merge the saves into the table and return the newly added columns."""
    columns = pivot.get_batch_columns(saves)
    batch_df = pivot.get_latest_sparse_rows(saves).drop(pivot.RAW_INPUTS)
    if not columns:
        if marks:
            table.write(marks=marks)
        return []
    if not table.partitions and run_no is None:
        new_columns = add_input_columns(table, columns)
        wide_df = table.gather(batch_df).selectExpr(
            *FIXED_COLUMNS,
            *pivot.build_cell_exprs(pivot.get_input_columns(table.schema.names)),
        )
        table.write(clustered=wide_df, check=_validate_keys, marks=marks)
        return new_columns

    batch_df = scratch.keep(batch_df)
    classified_df = classify_changes(
        table.read(find_partitions_with_keys(table, batch_df, [OID])),
        batch_df,
        columns,
        window.end_time(),
    )
    changes_df, metrics = scratch.keep_and_measure(
        classified_df.filter("merge_action IN ('insert', 'update')"), rows=F.count("*")
    )
    new_columns = add_input_columns(table, columns)
    if metrics["rows"]:
        feed_marks = (
            {} if run_no is None else stage_change_feed(table, changes_df, run_no)
        )
        _write_changes(
            table, batch_df, changes_df, columns, {**(marks or {}), **feed_marks}
        )
    elif marks or new_columns:
        table.write(marks=marks)
    return new_columns


def _validate_keys(stored: DataFrame) -> None:
    """Enforce constraints on the fixed columns. Input columns cannot be null, so they are not read back."""
    enforce_constraints(check_wide_constraints(stored.select(*FIXED_COLUMNS)))


def _write_changes(
    table: Table,
    batch_df: DataFrame,
    changes_df: DataFrame,
    columns: list[str],
    marks: Marks,
) -> None:
    updates_df = changes_df.filter("merge_action = 'update'")
    inserts_df = changes_df.filter("merge_action = 'insert'").select(
        *map(named, batch_df.columns)
    )
    target_only_columns = sorted(
        set(pivot.get_input_columns(table.schema.names)) - set(columns)
    )

    def build_upsert_rows(outdated_df: DataFrame) -> DataFrame:
        updated_df = lookup_join(
            outdated_df.selectExpr(OID, *map(quoted, target_only_columns)),
            batch_df,
            [OID],
            shuffle=True,
        )
        target_only_exprs = (
            f"coalesce({quoted(name)}, '{pivot.NOT_APPLICABLE}') AS {quoted(name)}"
            for name in target_only_columns
        )
        upserts_df = updated_df.unionByName(inserts_df, allowMissingColumns=True)
        return upserts_df.selectExpr(
            *FIXED_COLUMNS, *target_only_exprs, *pivot.build_cell_exprs(columns)
        )

    affected_partitions = table.partitions_of(
        updates_df.select(F.col("old_modified").alias(MODIFIED))
    )
    update_keys_df = updates_df.groupBy(OID).agg(
        F.max("old_modified").alias("last-outdated")
    )
    is_outdated = F.col(MODIFIED) <= named("last-outdated")
    rebuild_keys(
        table,
        update_keys_df,
        [OID],
        build_upsert_rows,
        condition=is_outdated,
        partitions=affected_partitions,
        marks=marks,
    )
