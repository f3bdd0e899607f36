"""Run a warehouse load or report. A source is a Parquet path, or table:NAME for a catalog table."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from loadwright.plans.activity.export import (
    export_activity,
    export_history,
    export_stale_months,
)
from loadwright.plans.activity.outputs import MonthlyOutputs
from loadwright.plans.agents.history import (
    build_daily_history,
    build_snapshot,
    build_staging,
)
from loadwright.plans.agents.incremental import merge_messages
from loadwright.plans.calculations.documents import read_documents
from loadwright.plans.calculations.merge import (
    backfill_calculations,
    merge_calculations,
)
from loadwright.plans.leads.metrics import build_metrics
from loadwright.plans.modes import Mode, utc_today
from loadwright.plans.rounds.backfill import backfill_rounds
from loadwright.plans.rounds.reload import reload_rounds
from loadwright.plans.rounds.repair import repair_drift
from loadwright.plans.rounds.tenants import pair_tenants, read_sources
from loadwright.plans.warehouse.published import STANDARD_VIEWS
from loadwright.plans.warehouse.refresh import Sources, refresh_warehouse
from loadwright.session import build_session
from loadwright.sources import maintenance
from loadwright.sources.datasets import read_source
from loadwright.sources.shards import open_shards
from loadwright.sources.tables import Table

BACKFILL, REPAIR = "backfill", "repair"
MODE_HELP = {
    Mode.AUTO: "continues up to today",
    Mode.RANGE: "loads start to end again",
    BACKFILL: "loads start to end in resumable steps",
    REPAIR: "replaces what differs from the source from start to end",
}
AGENT_TABLE_BUILDERS = {
    "staging": build_staging,
    "history": build_daily_history,
    "snapshot": build_snapshot,
    "merge": merge_messages,
}
QUERY_MODULES = {
    "rounds": "loadwright.plans.rounds.queries",
    "activity": "loadwright.plans.activity.queries",
    "calculations": "loadwright.plans.calculations.queries",
    "leads": "loadwright.plans.leads.queries",
    "agents": "loadwright.plans.agents.queries",
    "warehouse": "loadwright.plans.warehouse.queries",
    "models": "loadwright.models.queries",
}

Command = Callable[[SparkSession, Namespace], list[str]]
Query = Callable[[SparkSession, str], DataFrame]


def rounds(spark: SparkSession, args: Namespace) -> list[str]:
    """Reload the round table from one source per tenant."""
    tenants = pair_tenants(args.tenants, args.setups)
    source = read_sources(open_shards(spark, args.sources), tenants)
    if args.mode == BACKFILL:
        return [
            f"loaded {day}"
            for day in backfill_rounds(
                source, args.target, tenants, args.start, args.end
            )
        ]
    if args.mode == REPAIR:
        drifted = repair_drift(source, args.target, tenants, args.start, args.end)
        return [f"replaced {day} of setup {setup}" for day, setup in drifted]
    report = reload_rounds(
        source,
        args.target,
        tenants=tenants,
        strict=args.strict,
        **_get_window_kwargs(args),
    )
    return [
        f"{r.tenant}: from {r.window_start} deleted {r.deleted}, inserted {r.inserted}"
        for r in report
    ]


def activity(spark: SparkSession, args: Namespace) -> list[str]:
    """Export the daily activity tables to monthly outputs."""
    days = open_shards(spark, args.days)
    outputs = MonthlyOutputs(args.target)
    if args.mode == BACKFILL:
        months = export_history(days, outputs, args.start, args.end)
    elif args.mode == REPAIR:
        months = export_stale_months(days, outputs, args.start, args.end)
    else:
        months = export_activity(days, outputs, **_get_window_kwargs(args))
    return [f"exported {month:%Y-%m}" for month in months]


def calculations(spark: SparkSession, args: Namespace) -> list[str]:
    """Merge JSON calculations into the wide table."""
    if args.text:
        documents = read_documents(spark, args.documents)
    else:
        documents = read_source(spark, args.documents, "calculations")
    if args.mode == BACKFILL:
        months = backfill_calculations(documents, args.target, args.start, args.end)
        return [f"merged {month:%Y-%m}" for month in months]
    return [
        merge_calculations(
            documents, args.target, run_no=args.run_no, **_get_window_kwargs(args)
        ).status
    ]


def leads(spark: SparkSession, args: Namespace) -> list[str]:
    """Rebuild the lead metrics table."""
    messages = read_source(spark, args.leads, "fact_leads")
    persons = read_source(spark, args.persons, "dim_persons")
    return [f"stored version {build_metrics(messages, persons, args.target).version}"]


def agents(spark: SparkSession, args: Namespace) -> list[str]:
    """Rebuild an agent table from landed messages, or merge a batch of them into the history."""
    table = AGENT_TABLE_BUILDERS[args.kind](
        read_source(spark, args.messages, "raw_sales_agent"), args.target
    )
    return [f"stored version {table.version}"]


def refresh(spark: SparkSession, args: Namespace) -> list[str]:
    """Run all five loads on a folder of extracts; run it again to resume after a failure."""
    sources = Sources.in_folder(spark, args.extracts)
    views = STANDARD_VIEWS if args.publish else None
    run_log = refresh_warehouse(
        sources, args.target, args.start, args.today or utc_today(), args.run_id, views
    )
    return [
        f"{entry.target} {entry.status}: {entry.detail}"
        for entry in run_log.sort("attempt", "target").collect()
    ]


def query(spark: SparkSession, args: Namespace) -> list[str]:
    """Write the result of a ready-made query on a folder of extracts to a new Parquet folder."""
    discover_queries()[args.name](spark, args.extracts).write.parquet(args.target)
    return [f"wrote {args.target}"]


def publish(spark: SparkSession, args: Namespace) -> list[str]:
    """Show a table in the catalog as a view, which every later load moves along."""
    table = _open_table(spark, args.target)
    table.publish_as(args.view).write()
    return [f"{args.view} shows version {table.version}"]


def folders(spark: SparkSession, args: Namespace) -> list[str]:
    """List the Parquet folders that make up a table, or those that it no longer uses."""
    table = _open_table(spark, args.target)
    return table.superseded_folders() if args.superseded else table.folders()


def maintain(spark: SparkSession, args: Namespace) -> list[str]:
    """Drop a table's old days, merge its small files, and list the folders whose grace period is over."""
    table = _open_table(spark, args.target)
    report = maintenance.maintain(
        table, args.keep_from, timedelta(hours=args.grace_hours)
    )
    outcomes = {
        "dropped": report.dropped,
        "merged": report.merged,
        "expired": report.left,
    }
    return [
        f"{outcome} {name}" for outcome, names in outcomes.items() for name in names
    ]


def discover_queries() -> dict[str, Query]:
    """The public functions of the QUERY_MODULES, under names such as 'rounds.reconciliation'."""
    return {
        f"{subject}.{name}": function
        for subject, module in QUERY_MODULES.items()
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="loadwright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    extracts = "the folder with one Parquet dataset per source table"

    def command(run: Command, **required: str) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        options.add_argument("target", help="the folder of the table")
        for name, description in required.items():
            options.add_argument(f"--{name}", required=True, help=description)
        return options

    options = command(
        rounds,
        sources="the tenants' sources, with {} for the tenant",
        tenants="comma list of tenant names",
        setups="comma list of their setup numbers",
    )
    _add_window_arguments(options, [BACKFILL, REPAIR], start_required=True)
    options.add_argument(
        "--strict",
        action="store_true",
        help="fail on rounds that claim another tenant's setup",
    )

    options = command(activity, days="the daily tables, with {} for yyyyMMdd")
    _add_window_arguments(options, [BACKFILL, REPAIR], start_required=False)

    options = command(calculations, documents="the source with the column json_string")
    _add_window_arguments(options, [BACKFILL], start_required=True)
    options.add_argument(
        "--text",
        action="store_true",
        help="the source is text files with a document per line",
    )
    options.add_argument(
        "--run-no",
        type=int,
        help="record the written rows in the change feed under this number",
    )

    command(leads, leads="the lead messages", persons="the persons")
    command(agents, messages="the landed messages").add_argument(
        "--kind", choices=AGENT_TABLE_BUILDERS, default="staging"
    )

    options = command(refresh, extracts=extracts)
    options.add_argument(
        "--start",
        type=date.fromisoformat,
        required=True,
        help="where an empty wide table begins",
    )
    options.add_argument(
        "--today", type=date.fromisoformat, help="default: today in UTC"
    )
    options.add_argument("--run-id", help="default: the date")
    options.add_argument(
        "--publish",
        action="store_true",
        help="show the targets in the catalog, by their usual names",
    )

    options = command(query, extracts=extracts)
    options.add_argument(
        "--name",
        choices=discover_queries(),
        required=True,
        metavar="NAME",
        help="see below",
    )
    options.formatter_class = RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}\n    {function.__doc__}"
        for name, function in discover_queries().items()
    )

    command(publish, view="the view's name, such as staging.rounds")
    command(folders).add_argument("--superseded", action="store_true")
    options = command(maintain)
    options.add_argument(
        "--keep-from",
        type=date.fromisoformat,
        help="the first day to keep; default: all",
    )
    options.add_argument(
        "--grace-hours",
        type=float,
        default=168,
        help="how long readers may use a replaced version",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadwright").setLevel(logging.INFO)
    for line in args.run(build_session(), args):
        print(line)


def _open_table(spark: SparkSession, path: str) -> Table:
    table = Table(spark, path)
    if not table.exists:
        raise FileNotFoundError(f"no table at {path}")
    return table


def _add_window_arguments(
    options: ArgumentParser, more_modes: Sequence[str], start_required: bool
) -> None:
    modes = [*map(str, Mode), *more_modes]
    described = "; ".join(f"{mode} {MODE_HELP[mode]}" for mode in modes)
    options.add_argument(
        "--mode", choices=modes, default=str(Mode.AUTO), help=described
    )
    options.add_argument("--start", type=date.fromisoformat, required=start_required)
    options.add_argument("--end", type=date.fromisoformat)
    options.add_argument(
        "--today", type=date.fromisoformat, help="default: today in UTC"
    )


def _get_window_kwargs(args: Namespace) -> dict:
    return {
        "mode": args.mode,
        "start": args.start,
        "end": args.end,
        "today": args.today,
    }
