"""Entry points for running the warehouse-wide jobs on a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadwright.plans.calculations.table import create_wide_from_rows
from loadwright.plans.rounds.table import append_rounds
from loadwright.plans.warehouse.constraints import check_constraints
from loadwright.plans.warehouse.refresh import Sources, refresh_warehouse
from loadwright.sources.datasets import EXTRACT_DAY, load
from loadwright.sources.scratch import new_scratch_path

FIRST_DAY = date(2024, 11, 1)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a scratch warehouse with staged_rounds and calculation_inputs, refresh it and return the run log."""
    warehouse_path = new_scratch_path(spark, "warehouse")
    append_rounds(load(spark, data_dir, "staged_rounds"), f"{warehouse_path}/rounds")
    create_wide_from_rows(
        load(spark, data_dir, "calculation_inputs"),
        f"{warehouse_path}/calculation_inputs",
    )
    return refresh_warehouse(
        Sources.in_folder(spark, data_dir), warehouse_path, FIRST_DAY, EXTRACT_DAY
    ).drop("seconds")


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count for each declared constraint."""
    tables = ("staged_rounds", "calculation_inputs", "dim_persons")
    return check_constraints(*(load(spark, data_dir, table) for table in tables))
