"""Initial backfill of historical rounds in resumable batches."""

from collections.abc import Sequence
from datetime import date
from itertools import batched, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import to_date, in_date_range, timestamp
from loadwright.operators.calendars import DAY, days_between
from loadwright.operators.constraints import violates_any_rule
from loadwright.plans.modes import check_range, utc_today
from loadwright.plans.progress import Progress
from loadwright.plans.rounds.table import (
    to_target_schema,
    load_rules,
    open_rounds,
    quarantine,
)
from loadwright.plans.rounds.tenants import Tenant, is_listed
from loadwright.plans.rounds.windows import end_of_day

BACKFILLED_TENANTS = "backfilled_tenants"


def backfill_rounds(
    source_df: DataFrame,
    target_path: str,
    tenants: Sequence[Tenant],
    start: date,
    end: date,
    days_per_step: int = 30,
    max_steps: int | None = None,
) -> list[date]:
    """Backfill the pending days from `start` to `end` and return the days loaded.

    Each batch commits its rows together with a checkpoint, so a run can safely stop or fail at any
    point. The `end` date and any day that has not ended yet are reloaded by a run that covers later
    dates. `max_steps` limits the number of batches so that a run fits a maintenance window.
    """
    check_range(start, end)
    table = open_rounds(source_df.sparkSession, target_path)
    progress = Progress(table, lambda day: day + DAY, min(end, utc_today()))
    if table.partitions and not progress.covered:
        raise ValueError(
            f"{target_path} holds rounds that no backfill loaded; reload a range instead"
        )
    tenant_names = sorted(tenant.name for tenant in tenants)
    if table.marks.get(BACKFILLED_TENANTS, tenant_names) != tenant_names:
        raise ValueError(
            f"the backfill of {target_path} was begun for other tenants; reload a range instead"
        )
    pending_days = progress.pending(days_between(start, end))
    source_df = source_df.filter(is_listed(tenants))
    created_at = F.col("created_at")

    loaded_days = []
    for batch_days in islice(batched(pending_days, days_per_step), max_steps):
        in_batch = (
            in_date_range(created_at, batch_days[0], batch_days[-1])
            & (created_at <= timestamp(end_of_day(end)))
            & to_date(created_at).isin(list(batch_days))
        )
        # Rows with a null created_at belong to no partition, so the very first batch quarantines them.
        batch_df = source_df.filter(
            in_batch if progress.covered else in_batch | created_at.isNull()
        )
        quarantine(
            table,
            batch_df,
            load_rules(),
            seen_before=any(str(day) in progress.covered for day in batch_days),
        )
        valid_df = to_target_schema(
            source_df.filter(in_batch & ~violates_any_rule(load_rules()))
        )
        table.write(
            valid_df,
            replacing=batch_days,
            marks={**progress.marks(batch_days), BACKFILLED_TENANTS: tenant_names},
        )
        loaded_days += batch_days
    return loaded_days
