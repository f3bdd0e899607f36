"""Reload the round table: delete each tenant's time window and reinsert it from the source."""

import logging
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.errors import ConstraintError
from loadwright.functions.times import to_date, start_of_day
from loadwright.operators.calendars import days_between
from loadwright.plans.modes import Mode, check_range, utc_today
from loadwright.plans.rounds.table import (
    to_target_schema,
    has_long_type,
    load_rules,
    open_rounds,
    quarantine,
)
from loadwright.plans.rounds.tenants import Tenant, pair_tenants, read_sources
from loadwright.plans.rounds.windows import DAYS_BACK, ReloadWindows, end_of_day
from loadwright.sources.scratch import Scratch
from loadwright.sources.shards import Shards
from loadwright.sources.tables import Table

log = logging.getLogger(__name__)


class TenantReloadReport(NamedTuple):
    """Reload window and row counts for one tenant. foreign_setup counts inserted rows with a mismatched setup."""

    tenant: str
    setup: int
    window_start: datetime
    window_end: datetime
    deleted: int = 0
    inserted: int = 0
    quarantined: int = 0
    foreign_setup: int = 0


def reload_rounds(
    source: DataFrame | Shards,
    target: str,
    *,
    tenants: str | Sequence[Tenant],
    setups: str = "",
    mode: Mode | str,
    start: date,
    end: date | None = None,
    today: date | None = None,
    strict: bool = False,
) -> list[TenantReloadReport]:
    """Reload the table at `target` from `source`: a DataFrame with a tenant column, or one table per tenant.

    `tenants` may be a comma-separated list of names, in which case `setups` lists their setup IDs.

    In auto mode, each tenant resumes five minutes before its latest loaded round of the last three
    days; a day with no rounds uses `start` as its watermark. In range mode, the days from `start`
    to `end` are replaced. Only affected partitions are rewritten, in a single commit.

    Rows whose round_type is too long go to the 'quarantine' side table. A row whose setup differs
    from its tenant's is loaded unchanged, but later reloads of that tenant will not delete it. It is
    recorded in the 'foreign_setup' side table, or fails the run if `strict` is set.
    """
    tenant_list = pair_tenants(tenants, setups) if isinstance(tenants, str) else tenants
    if not isinstance(source, DataFrame):
        source = read_sources(source, tenant_list)
    table = open_rounds(source.sparkSession, target)
    if Mode(mode) is Mode.AUTO:
        windows = get_next_windows(table, tenant_list, start, today or utc_today())
    else:
        check_range(start, end)
        windows = ReloadWindows.between(
            tenant_list, start_of_day(start), end_of_day(end)
        )
    return replace_windows(table, source, windows, strict)


def get_next_windows(
    table: Table, tenants: Sequence[Tenant], start: date, today: date
) -> ReloadWindows:
    """Compute today's reload windows from the table's recent partitions."""
    return ReloadWindows.recent(
        table.read(days_between(today - DAYS_BACK, today)), tenants, start, today
    )


def replace_windows(
    table: Table, source: DataFrame, windows: ReloadWindows, strict: bool = False
) -> list[TenantReloadReport]:
    """Replace the rows inside the windows with source rows. Retained rows are copied without a shuffle."""
    with Scratch(table.spark) as scratch:
        incoming_df = scratch.steady(windows.extract(source))
        report, changed_days = _summarize_reload(
            windows.inside(table.read(windows.days)), incoming_df, windows
        )
        _record_violations(table, incoming_df, report, strict, scratch)
        if changed_days:
            retained_df = windows.outside(table.read(changed_days))
            table.write(
                to_target_schema(incoming_df.filter(~has_long_type())),
                clustered=retained_df,
                replacing=changed_days,
            )
        else:
            table.write()
    return report


def delete_rounds(
    spark: SparkSession,
    target: str,
    tenants: Sequence[Tenant],
    start: datetime,
    end: datetime,
) -> int:
    """Delete the tenants' rounds created from `start` to `end` inclusive and return the deleted row count."""
    table = open_rounds(spark, target)
    windows = ReloadWindows.between(tenants, start, end)
    deleted_by_day = dict(
        windows.inside(table.read(windows.days)).groupBy("round_date").count().collect()
    )
    if deleted_by_day:
        table.write(
            clustered=windows.outside(table.read(deleted_by_day)),
            replacing=deleted_by_day,
        )
    return sum(deleted_by_day.values())


def _has_foreign_setup() -> Column:
    return ~has_long_type() & ~F.col("setup").eqNullSafe(F.col("listed_setup"))


def _summarize_reload(
    deleted_df: DataFrame, incoming_df: DataFrame, windows: ReloadWindows
) -> tuple[list[TenantReloadReport], set[date]]:
    """Return the report and the days with deletes or inserts. Collects only a few counts per tenant and day."""
    status = (
        F.when(has_long_type(), "quarantined")
        .when(_has_foreign_setup(), "foreign")
        .otherwise("own")
    )
    changes_df = incoming_df.select(
        "tenant", to_date("created_at").alias("round_date"), status.alias("fate")
    ).unionByName(
        deleted_df.selectExpr("setup", "round_date", "'deleted' AS fate"),
        allowMissingColumns=True,
    )
    counts_by_tenant = defaultdict(Counter)
    deleted_by_setup = Counter()
    changed_days = set()
    for tenant, setup, day, status, count in (
        changes_df.groupBy("tenant", "setup", "round_date", "fate").count().collect()
    ):
        if status == "deleted":
            deleted_by_setup[setup] += count
        else:
            counts_by_tenant[tenant][status] += count
        if status != "quarantined":
            changed_days.add(day)

    def build_report(tenant: Tenant, start: datetime) -> TenantReloadReport:
        own, foreign, quarantined = (
            counts_by_tenant[tenant.name][status]
            for status in ("own", "foreign", "quarantined")
        )
        return TenantReloadReport(
            *tenant,
            start,
            windows.end,
            deleted_by_setup[tenant.setup],
            own + foreign,
            quarantined,
            foreign,
        )

    return [
        build_report(tenant, start) for tenant, start in windows.starts.items()
    ], changed_days


def _record_violations(
    table: Table,
    incoming_df: DataFrame,
    report: Sequence[TenantReloadReport],
    strict: bool,
    scratch: Scratch,
) -> None:
    foreign_setup_counts = {
        r.tenant: r.foreign_setup for r in report if r.foreign_setup
    }
    any_quarantined = any(r.quarantined for r in report)
    message = f"rows claim a setup that is not their tenant's: {foreign_setup_counts}"
    if foreign_setup_counts and strict:
        raise ConstraintError(message)
    if foreign_setup_counts and any_quarantined:
        # Materialize the violations so both side tables share one source scan.
        incoming_df = scratch.keep(
            incoming_df.filter(_has_foreign_setup() | has_long_type())
        )
    if foreign_setup_counts:
        log.warning(message)
        table.set_aside(
            "foreign_setup", incoming_df.filter(_has_foreign_setup()), seen_before=True
        )
    if any_quarantined:
        quarantine(table, incoming_df, load_rules(), seen_before=True)
