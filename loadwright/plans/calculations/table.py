"""The wide table: one row per calculation, with a string column for every input ever seen."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from loadwright.errors import TooManyRowsError
from loadwright.operators.constraints import any_null, constraint_report
from loadwright.plans.calculations.parsing import CREATED, MODIFIED, OID
from loadwright.plans.calculations.pivot import (
    MAX_INPUT_NAMES,
    NOT_APPLICABLE,
    get_input_columns,
)
from loadwright.sources.tables import Partitioning, Table

FIXED_SCHEMA = f"{OID} string, {CREATED} timestamp_ntz, {MODIFIED} timestamp_ntz"
# Calculations are edited soon after creation, so a merge mostly rewrites the latest monthly partitions.
BY_MODIFIED_MONTH = Partitioning(
    "modified-month", f"year({MODIFIED}) * 100 + month({MODIFIED})", salts=16
)


def open_wide(spark: SparkSession, path: str) -> Table:
    """Open the wide table at `path`. If it does not exist yet, it reads as empty with only the fixed columns."""
    return Table(spark, path, FIXED_SCHEMA, BY_MODIFIED_MONTH)


def create_wide_from_rows(df: DataFrame, path: str) -> Table:
    """Create or overwrite the wide table at `path` from `df`, e.g. to migrate an existing table."""
    table = open_wide(df.sparkSession, path)
    table.overwrite(df)
    return table


def add_input_columns(table: Table, columns: Sequence[str]) -> list[str]:
    """Add any of `columns` missing from the table's schema and return the names added."""
    if len({*get_input_columns(table.schema.names), *columns}) > MAX_INPUT_NAMES:
        raise TooManyRowsError(
            f"{table.path} would have more than {MAX_INPUT_NAMES:,} input columns"
        )
    default = f"'{NOT_APPLICABLE}'" if table.partitions else None
    return [name for name in columns if table.add_column(name, StringType(), default)]


def check_wide_constraints(wide_df: DataFrame) -> DataFrame:
    """Report on the wide table's constraints: no nulls, and one row per calculation."""
    return constraint_report(
        wide_df, "calculation_inputs", {"not_null": any_null(wide_df.columns)}, [OID]
    )
