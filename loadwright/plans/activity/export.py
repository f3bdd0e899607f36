"""Export the daily activity tables to one output per month, using display names for the columns."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from itertools import batched, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConstraintError
from loadwright.operators.calendars import days_of_month, months_between, next_month
from loadwright.operators.checksums import find_mismatched_groups
from loadwright.plans.activity.outputs import DAYS_LOADED, MonthlyOutputs, yyyymm
from loadwright.plans.modes import Mode, check_range, utc_today
from loadwright.plans.progress import Progress
from loadwright.sources.datasets import DAILY_ACTIVITY_SCHEMA
from loadwright.sources.shards import Shards
from loadwright.sources.small import union_all

log = logging.getLogger(__name__)

# A month is re-exported for this long after it ends, to pick up late-arriving rows.
LOOKBACK = timedelta(days=5)

DailyTables = Mapping[date, Sequence[str]]


def get_months_to_export(
    mode: Mode | str,
    start: date | None = None,
    end: date | None = None,
    today: date | None = None,
) -> list[date]:
    """Return the months from `start` to `end`, or in auto mode those overlapping the LOOKBACK window up to today."""
    if Mode(mode) is Mode.AUTO:
        today = today or utc_today()
        return months_between(today - LOOKBACK, today)
    check_range(start, end)
    return months_between(start, end)


def export_activity(
    days: Shards,
    outputs: MonthlyOutputs,
    *,
    mode: Mode | str,
    start: date | None = None,
    end: date | None = None,
    today: date | None = None,
) -> list[date]:
    """Overwrite whole months from their daily tables (named by yyyyMMdd) and return the exported months.

    Days without a table are skipped. A month with no daily tables keeps its existing output, as do
    all months that are not exported. Rows are copied without a shuffle.
    """
    today = today or utc_today()
    months = get_months_to_export(mode, start, end, today)
    cutoff_date = today if Mode(mode) is Mode.AUTO else min(end, today)
    return _export_months(
        days,
        outputs,
        Progress(outputs.open(days.spark), next_month, cutoff_date),
        months,
    )


def export_history(
    days: Shards,
    outputs: MonthlyOutputs,
    start: date,
    end: date,
    months_per_step: int = 6,
    max_steps: int | None = None,
) -> list[date]:
    """Backfill the incomplete months from `start` to `end` and return those exported.

    Each step commits its months together with a progress checkpoint, so a run can safely stop
    or fail at any point. Incomplete months are overwritten, and a month that was still
    open is re-exported by a run with a later cutoff date.
    """
    months = get_months_to_export(Mode.RANGE, start, end)
    progress = Progress(outputs.open(days.spark), next_month, min(end, utc_today()))
    steps = islice(batched(progress.pending(months), months_per_step), max_steps)
    return [
        month
        for step in steps
        for month in _export_months(days, outputs, progress, step)
    ]


def export_stale_months(
    days: Shards, outputs: MonthlyOutputs, start: date, end: date
) -> list[date]:
    """Re-export and return the months from `start` to `end` whose output differs from their daily tables.

    This picks up rows that arrived or were corrected after the LOOKBACK window, without rewriting up-to-date months.
    """
    table = outputs.open(days.spark)
    sources = _list_daily_tables(days, get_months_to_export(Mode.RANGE, start, end))
    if not sources:
        return []
    stored = table.read(map(outputs.name, sources))
    mismatches = find_mismatched_groups(
        _read_in_output_schema(days, outputs, sources),
        stored,
        ["output"],
        stored.columns,
    )
    stale_outputs = {row.output for row in mismatches.collect()}
    progress = Progress(table, next_month, min(end, utc_today()))
    return _export_months(
        days,
        outputs,
        progress,
        [month for month in sources if outputs.name(month) in stale_outputs],
    )


def _list_daily_tables(days: Shards, months: Iterable[date]) -> DailyTables:
    """Map each month to the names of its existing daily tables, omitting months that have none."""
    tables_by_month = {}
    for month in months:
        expected = [f"{yyyymm(month)}{day.day:02d}" for day in days_of_month(month)]
        existing = [name for name in expected if days.exists(name)]
        if existing != expected:
            missing_days = ", ".join(
                name[-2:] for name in expected if name not in existing
            )
            log.info(
                "%s has no daily table for the days %s", yyyymm(month), missing_days
            )
        if existing:
            tables_by_month[month] = existing
    return tables_by_month


def _read_in_output_schema(
    days: Shards, outputs: MonthlyOutputs, sources: DailyTables
) -> DataFrame:
    return union_all(
        outputs.as_stored(days.read(names, DAILY_ACTIVITY_SCHEMA), F.lit(yyyymm(month)))
        for month, names in sources.items()
    )


def _export_months(
    days: Shards, outputs: MonthlyOutputs, progress: Progress, months: Iterable[date]
) -> list[date]:
    sources = _list_daily_tables(days, months)
    if not sources:
        return []
    table = progress.table
    source_df = _read_in_output_schema(days, outputs, sources)
    days_loaded = table.marks.get(DAYS_LOADED, {}) | {
        yyyymm(month): len(names) for month, names in sources.items()
    }
    table.write(
        clustered=source_df,
        replacing=map(outputs.name, sources),
        check=lambda stored: _require_equal_counts(source_df, stored),
        marks={**progress.marks(sources), DAYS_LOADED: days_loaded},
    )
    return list(sources)


def _require_equal_counts(source: DataFrame, stored: DataFrame) -> None:
    """Raise ConstraintError if row counts differ, which indicates that a daily table changed during the copy."""
    signed_rows = stored.selectExpr("output", "1 AS n").unionByName(
        source.selectExpr("output", "-1 AS n")
    )
    count_diffs = dict(
        signed_rows.groupBy("output")
        .agg(F.sum("n").alias("n"))
        .filter("n <> 0")
        .collect()
    )
    if count_diffs:
        raise ConstraintError(
            f"stored row counts differ from those of the daily tables by {count_diffs}"
        )
