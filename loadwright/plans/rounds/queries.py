"""Entry points for running the round jobs and reports on a directory of extracts.

Jobs that modify the round table run on a copy of staged_rounds in the shared scratch directory and
return the data they wrote.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loadwright.plans.modes import Mode
from loadwright.plans.rounds import audits, estimates, previews, reload, runs, windows
from loadwright.plans.rounds.repair import repair_drift
from loadwright.plans.rounds.table import append_rounds, open_rounds, with_hex_ids
from loadwright.plans.rounds.tenants import Tenant, to_comma_lists, collect_tenants
from loadwright.plans.rounds.upsert import upsert_rounds
from loadwright.plans.rounds.validation import validate_sources
from loadwright.sources.datasets import EXTRACT_DAY, load
from loadwright.sources.scratch import new_scratch_path

FIRST_DAY = date(2025, 2, 1)
REPAIR_DAYS = (date(2025, 2, 10), date(2025, 2, 20))
CHECKED_DAYS = (date(2025, 2, 14), date(2025, 2, 28))
DELETED_SPAN = (datetime(2025, 2, 15, 12), datetime(2025, 2, 24, 11, 59, 59, 999_000))
RUN_TIMES = [datetime(2025, 3, day, hour) for day in (1, 2, 3) for hour in (6, 18)]


def _load_tenants(spark: SparkSession, data_dir: str) -> list[Tenant]:
    return collect_tenants(load(spark, data_dir, "tenants"))


def _load_source_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tenant_rounds")


def _load_staged_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "staged_rounds")


def _read_target(spark: SparkSession, target: str) -> DataFrame:
    return with_hex_ids(open_rounds(spark, target).read())


def _create_working_copy(spark: SparkSession, data_dir: str) -> str:
    return append_rounds(
        _load_staged_rounds(spark, data_dir), new_scratch_path(spark, "rounds")
    ).path


def _reload_and_read(
    spark: SparkSession, data_dir: str, mode: Mode, start: date, end: date | None = None
) -> DataFrame:
    source_df = _load_source_rounds(spark, data_dir)
    target = _create_working_copy(spark, data_dir)
    tenant_names, setups = to_comma_lists(_load_tenants(spark, data_dir))
    window_kwargs = {"mode": mode, "start": start, "end": end, "today": EXTRACT_DAY}
    reload.reload_rounds(
        source_df, target, tenants=tenant_names, setups=setups, **window_kwargs
    )
    return _read_target(spark, target)


def reload_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload each tenant from five minutes before its latest loaded round and return the round table."""
    return _reload_and_read(spark, data_dir, Mode.AUTO, FIRST_DAY)


def reload_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and reinsert the REPAIR_DAYS range and return the round table."""
    return _reload_and_read(spark, data_dir, Mode.RANGE, *REPAIR_DAYS)


def scheduled_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload an initially empty table as of each of the RUN_TIMES and return the run log."""
    target = new_scratch_path(spark, "rounds")
    runs.run_pending_reloads(
        _load_source_rounds(spark, data_dir),
        target,
        _load_tenants(spark, data_dir),
        FIRST_DAY,
        RUN_TIMES,
    )
    return runs.open_run_log(spark, target).read()


def upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each source round, keyed by id and day, and return the round table."""
    target = _create_working_copy(spark, data_dir)
    upsert_rounds(
        _load_source_rounds(spark, data_dir), target, _load_tenants(spark, data_dir)
    )
    return _read_target(spark, target)


def drift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload each setup's days within CHECKED_DAYS that differ from the sources and return the round table."""
    source_df = _load_source_rounds(spark, data_dir)
    target = _create_working_copy(spark, data_dir)
    repair_drift(source_df, target, _load_tenants(spark, data_dir), *CHECKED_DAYS)
    return _read_target(spark, target)


def range_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the listed tenants' rounds in DELETED_SPAN and return before and after counts per day and setup."""
    target = _create_working_copy(spark, data_dir)
    reload.delete_rounds(spark, target, _load_tenants(spark, data_dir), *DELETED_SPAN)
    return audits.summarize_deletion(
        _load_staged_rounds(spark, data_dir), open_rounds(spark, target).read()
    )


def partition_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily partitions with their row counts and reload eligibility."""
    return windows.build_partition_catalog(
        _load_staged_rounds(spark, data_dir), FIRST_DAY, EXTRACT_DAY, REPAIR_DAYS
    )


def watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark from which each tenant's next reload resumes."""
    target_df = _load_staged_rounds(spark, data_dir)
    return windows.compute_watermarks(
        target_df, _load_tenants(spark, data_dir), FIRST_DAY, EXTRACT_DAY
    )


def reload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delete and insert counts from a dry run of the next reload."""
    source_df = _load_source_rounds(spark, data_dir)
    target_df = _load_staged_rounds(spark, data_dir)
    return previews.preview_reload_plan(
        source_df, target_df, _load_tenants(spark, data_dir), FIRST_DAY, EXTRACT_DAY
    )


def reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net row-level changes that the next reload would make."""
    source_df = _load_source_rounds(spark, data_dir)
    target_df = _load_staged_rounds(spark, data_dir)
    recent_windows = windows.ReloadWindows.recent(
        target_df, _load_tenants(spark, data_dir), FIRST_DAY, EXTRACT_DAY
    )
    return with_hex_ids(
        previews.preview_reload_changes(source_df, target_df, recent_windows)
    )


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source into valid and quarantined rows and return violation counts per tenant and rule."""
    source_df = _load_source_rounds(spark, data_dir)
    return validate_sources(
        source_df,
        _load_tenants(spark, data_dir),
        new_scratch_path(spark, "checked-rounds"),
        EXTRACT_DAY,
    )


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rounds that would violate a unique constraint on id and day."""
    return with_hex_ids(audits.find_duplicate_ids(_load_staged_rounds(spark, data_dir)))


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between the sources and the round table per day and setup."""
    return audits.reconcile(
        _load_source_rounds(spark, data_dir), _load_staged_rounds(spark, data_dir)
    )


def row_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rounds that are missing, stale or duplicated in the round table, or deleted from the sources."""
    source_df = _load_source_rounds(spark, data_dir)
    target_df = _load_staged_rounds(spark, data_dir)
    return with_hex_ids(audits.find_row_differences(source_df, target_df))


def lookback_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the late-arriving rounds that five-minute, one-hour and one-day lookback windows could miss."""
    return audits.measure_lookback_loss(_load_source_rounds(spark, data_dir))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each session's round numbers."""
    return with_hex_ids(audits.sequence_gaps(_load_source_rounds(spark, data_dir)))


def stake_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of bets and wins per tenant."""
    return estimates.estimate_stake_quantiles(_load_source_rounds(spark, data_dir))


def heavy_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter sessions that account for at least 1% of a day's rounds."""
    return estimates.find_heavy_hitter_sessions(_load_source_rounds(spark, data_dir))
