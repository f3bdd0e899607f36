"""Daily refresh: run all five loads in one call, logging progress so that a failed run can be resumed."""

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.plans.activity.export import export_activity
from loadwright.plans.activity.outputs import MonthlyOutputs
from loadwright.plans.agents.history import build_staging
from loadwright.plans.calculations.merge import merge_calculations
from loadwright.plans.leads.metrics import build_metrics
from loadwright.plans.modes import Mode
from loadwright.plans.rounds.reload import reload_rounds
from loadwright.plans.rounds.tenants import collect_tenants
from loadwright.sources import datasets
from loadwright.sources.shards import DaySlices, Shards
from loadwright.sources.small import create_local_df
from loadwright.sources.tables import Table

log = logging.getLogger(__name__)

LOG_TABLE = "refresh_log"
LOG_SCHEMA = """
    run_id string, attempt int, target string, status string, detail string, rows_stored bigint, seconds double"""
CURRENT_RUN = "current_run"


@dataclass(frozen=True)
class Sources:
    """Inputs for the loads. Sources are opened lazily, so a missing one fails only the load that reads it."""

    spark: SparkSession
    table: Callable[[str], DataFrame]
    activity_days: Callable[[], Shards]

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Sources":
        read_table = partial(datasets.load, spark, data_dir)
        return cls(
            spark,
            read_table,
            lambda: DaySlices(read_table("fact_overview"), "table_date"),
        )


class Outcome(NamedTuple):
    """Result of one load, as recorded in the run log."""

    status: str
    detail: str
    rows_stored: int | None


def refresh_warehouse(
    sources: Sources,
    warehouse_path: str,
    start: date,
    today: date,
    run_id: str | None = None,
    views: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the loads that have not yet succeeded for `run_id` (default: `today`) and return the run's log.

    Each load runs in auto mode on its table under `warehouse_path`. `start` is the first date loaded
    into an empty wide table; older rounds and months require a backfill. The loads are independent,
    so they run concurrently, and all are attempted before any failures are raised as an ExceptionGroup.
    `views`, such as STANDARD_VIEWS, maps targets to catalog views, which later loads keep up to date.
    """
    spark = sources.spark
    run_id = run_id or today.isoformat()
    run_log = Table(spark, f"{warehouse_path}/{LOG_TABLE}", LOG_SCHEMA)
    last_run = run_log.marks.get(CURRENT_RUN, {})
    attempt, finished = (
        (last_run["attempt"] + 1, last_run["finished"])
        if last_run.get("id") == run_id
        else (1, [])
    )
    loaders = _build_loaders(sources, start, today)
    failures = []
    start_time = time.monotonic()

    def run_load(name: str) -> Outcome:
        target = f"{warehouse_path}/{name}"
        try:
            detail = loaders[name](target)
            table = Table(spark, target)
            if not table.exists:
                return Outcome("succeeded", detail, 0)
            if views and name in views and not table.is_published_as(views[name]):
                table.publish_as(views[name]).write()
            return Outcome("succeeded", detail, table.read().count())
        except Exception as error:
            error.add_note(f"while loading {name}")
            failures.append(error)
            return Outcome("failed", f"{type(error).__name__}: {error}", None)

    with ThreadPoolExecutor(len(loaders)) as pool:
        pending = [name for name in loaders if name not in finished]
        futures = {
            pool.submit(inheritable_thread_target(spark)(run_load), name): name
            for name in pending
        }
        for future in as_completed(futures):
            name, outcome = futures[future], future.result()
            log.info("%s %s: %s", name, outcome.status, outcome.detail)
            if outcome.status == "succeeded":
                finished = [*finished, name]
            entry_df = create_local_df(
                spark,
                [(run_id, attempt, name, *outcome, time.monotonic() - start_time)],
                LOG_SCHEMA,
            )
            run_log.write(
                entry_df,
                marks={
                    CURRENT_RUN: {
                        "id": run_id,
                        "attempt": attempt,
                        "finished": finished,
                    }
                },
            )
    if failures:
        raise ExceptionGroup(
            f"run {run_id} is incomplete; start it again to resume", failures
        )
    run_log.compact()
    return run_log.read().filter(F.col("run_id") == run_id)


def _build_loaders(
    sources: Sources, start: date, today: date
) -> dict[str, Callable[[str], str]]:
    """Map each target name to a loader that takes the target path and returns a summary message."""

    def rounds(target: str) -> str:
        source = sources.table("tenant_rounds")
        tenants = collect_tenants(sources.table("tenants"))
        report = reload_rounds(
            source, target, tenants=tenants, mode=Mode.AUTO, start=start, today=today
        )
        return f"deleted {sum(r.deleted for r in report)} rounds, inserted {sum(r.inserted for r in report)}"

    def activity_months(target: str) -> str:
        months = export_activity(
            sources.activity_days(), MonthlyOutputs(target), mode=Mode.AUTO, today=today
        )
        return (
            f"exported {', '.join(f'{month:%Y-%m}' for month in months) or 'no month'}"
        )

    def calculation_inputs(target: str) -> str:
        documents_df = sources.table("calculations")
        return merge_calculations(
            documents_df, target, mode=Mode.AUTO, start=start, today=today
        ).status

    def lead_metrics(target: str) -> str:
        table = build_metrics(
            sources.table("fact_leads"), sources.table("dim_persons"), target
        )
        return f"rebuilt as version {table.version}"

    def agent_staging(target: str) -> str:
        return f"rebuilt as version {build_staging(sources.table('raw_sales_agent'), target).version}"

    return {
        loader.__name__: loader
        for loader in (
            rounds,
            activity_months,
            calculation_inputs,
            lead_metrics,
            agent_staging,
        )
    }
