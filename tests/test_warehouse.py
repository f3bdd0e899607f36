import shutil
from datetime import date

import pytest

from loadwright.cli import main
from loadwright.errors import ConstraintError
from loadwright.plans.warehouse.constraints import check_constraints
from loadwright.plans.warehouse.expected_sql import ROWS_AFTER_REFRESH
from loadwright.plans.warehouse.queries import refresh_all
from loadwright.plans.warehouse.refresh import Sources, refresh_warehouse
from loadwright.sources.datasets import (
    DAILY_ACTIVITY_SCHEMA,
    SOURCE_ROUNDS_SCHEMA,
    load,
)
from loadwright.sources.tables import Table
from tests.extracts import WIDE_SCHEMA
from tests.support import at, make_document, create_df, run_sql, values


@pytest.fixture
def run(spark, capsys):
    def run_cli(command):
        main(command.split())
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_refresh_logs_row_counts_matching_standalone_loads(spark, awkward_dir):
    logged_counts = values(refresh_all(spark, awkward_dir), "target", "rows_stored")
    assert logged_counts == sorted(run_sql(awkward_dir, ROWS_AFTER_REFRESH)[1])


def test_second_refresh_retries_only_failed_load(
    spark, awkward_dir, target, tmp_path, run
):
    extracts = shutil.copytree(
        awkward_dir,
        tmp_path / "extracts",
        ignore=shutil.ignore_patterns("dim_persons*"),
    )
    with pytest.raises(ExceptionGroup) as exc_info:
        refresh_warehouse(
            Sources.in_folder(spark, str(extracts)),
            target,
            date(2024, 11, 1),
            date(2025, 3, 3),
        )
    assert [error.__notes__ for error in exc_info.value.exceptions] == [
        ["while loading lead_metrics"]
    ]

    shutil.copy(f"{awkward_dir}/dim_persons.parquet", extracts)
    output_lines = run(
        f"refresh {target} --extracts {extracts} --start 2024-11-01 --today 2025-03-03 --publish"
    )
    assert (
        spark.table("lead_metric.leads").count()
        == Table(spark, f"{target}/lead_metrics").read().count()
        > 0
    )
    assert output_lines[-1] == "lead_metrics succeeded: rebuilt as version 1"
    assert values(
        Table(spark, f"{target}/refresh_log").read(), "attempt", "target", "status"
    ) == [
        (1, "activity_months", "succeeded"),
        (1, "agent_staging", "succeeded"),
        (1, "calculation_inputs", "succeeded"),
        (1, "lead_metrics", "failed"),
        (1, "rounds", "succeeded"),
        (2, "lead_metrics", "succeeded"),
    ]
    assert Table(spark, f"{target}/rounds").version == 1


def test_strict_constraint_error_includes_table_and_rule(spark):
    rounds_df = create_df(spark, "staged_rounds", [])
    wide_df = create_df(spark, WIDE_SCHEMA, [])
    check_constraints(
        rounds_df,
        wide_df,
        create_df(spark, "dim_persons", [{"person_id": 1}]),
        strict=True,
    )
    with pytest.raises(
        ConstraintError, match="^dim_persons breaks unique_key in 2 rows$"
    ):
        check_constraints(
            rounds_df,
            wide_df,
            create_df(spark, "dim_persons", [{"person_id": 1}] * 2),
            strict=True,
        )


def test_round_commands(spark, target, tmp_path, run):
    create_df(
        spark, SOURCE_ROUNDS_SCHEMA, [{"setup": 1, "created_at": at("2025-03-02")}]
    ).write.parquet(f"{tmp_path}/north")
    rounds_cmd = f"rounds {target} --sources {tmp_path}/{{}} --tenants north --setups 1 --start 2025-03-02"
    assert run(f"{rounds_cmd} --mode backfill --end 2025-03-02") == [
        "loaded 2025-03-02"
    ]
    assert run(f"{rounds_cmd} --today 2025-03-03") == [
        "north: from 2025-03-02 00:00:00 deleted 1, inserted 1"
    ]
    assert run(f"{rounds_cmd} --mode repair --end 2025-03-03") == []
    assert spark.read.parquet(*run(f"folders {target}")).count() == 1
    assert len(run(f"folders {target} --superseded")) == 1
    assert run(f"publish {target} --view rounds") == ["rounds shows version 3"]
    assert values(spark.table("rounds"), "round_date", "is_valid") == [
        (date(2025, 3, 2), True)
    ]
    assert run(f"maintain {target} --keep-from 2025-03-03") == ["dropped 2025-03-02"]
    assert spark.table("rounds").isEmpty()


def test_activity_command(spark, target, tmp_path, run):
    create_df(spark, DAILY_ACTIVITY_SCHEMA, [{}]).write.parquet(
        f"{tmp_path}/day_20250214"
    )
    assert run(f"activity {target} --days {tmp_path}/day_{{}} --today 2025-03-03") == [
        "exported 2025-02"
    ]


def test_calculations_command(target, tmp_path, run):
    (tmp_path / "export.json").write_text(make_document("a", "2025-01-01", {"x": 1}))
    range_args = "--mode range --start 2025-01-01 --end 2025-01-31"
    output_lines = run(
        f"calculations {target} --documents {tmp_path}/export.json --text {range_args}"
    )
    assert output_lines == ["Update from 2025-01-01 to 2025-02-01 Completed"]


def test_lead_and_agent_commands_read_paths_and_catalog_tables(
    spark, awkward_dir, target, run
):
    load(spark, awkward_dir, "dim_persons").createOrReplaceTempView("persons")
    leads_cmd = f"leads {target}/leads --leads {awkward_dir}/fact_leads.parquet --persons table:persons"
    agents_cmd = f"agents {target}/agents --messages {awkward_dir}/raw_sales_agent.parquet --kind snapshot"
    assert run(leads_cmd) == run(agents_cmd) == ["stored version 1"]
    run(f"publish {target}/leads --view lead_metrics")
    assert (
        spark.table("lead_metrics").count()
        == Table(spark, f"{target}/leads").read().count()
        > 0
    )


def test_query_command(spark, awkward_dir, target, run):
    assert run(
        f"query {target} --name warehouse.constraint_report --extracts {awkward_dir}"
    ) == [f"wrote {target}"]
    assert spark.read.parquet(target).count() == 7
