"""Schema, constraints and source-to-target mapping of the round table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from loadwright.functions.times import to_date
from loadwright.operators.constraints import find_violations
from loadwright.sources.datasets import LOADED_ROUNDS_SCHEMA
from loadwright.sources.tables import Partitioning, Table

BY_DAY = Partitioning("round_date")
KEY_COLUMNS = ["id", "round_date"]
MAX_TYPE_LENGTH = 30

# Maps each target column to its source column.
SOURCE_COLUMNS = {
    "id": "id",
    "round_type": "round_type",
    "bonus": "bonus",
    "round_no": "round_no",
    "total_credit": "total_bet",
    "pay_lines": "pay_lines",
    "debit": "win",
    "session_id": "session_id",
    "created_at": "created_at",
    "setup": "setup",
}


def open_rounds(spark: SparkSession, path: str) -> Table:
    """Open the round table at `path`. The next write creates the table or its is_valid column if missing."""
    table = Table(spark, path, LOADED_ROUNDS_SCHEMA, BY_DAY)
    _declare_validity_flag(table)
    return table


def add_validity_flag(spark: SparkSession, path: str) -> bool:
    """Add the is_valid column if missing, defaulting to true for existing rows. Return whether it was added."""
    table = Table(spark, path, LOADED_ROUNDS_SCHEMA, BY_DAY)
    added = _declare_validity_flag(table)
    if added:
        table.write()
    return added


def _declare_validity_flag(table: Table) -> bool:
    return table.add_column("is_valid", BooleanType(), default="true")


def append_rounds(df: DataFrame, path: str) -> Table:
    """Append rows that already match the target schema, for example when migrating a table."""
    table = open_rounds(df.sparkSession, path)
    table.write(df)
    return table


def to_target_schema(source: DataFrame) -> DataFrame:
    """Map source rows to the round table's schema."""
    return source.select(
        *(
            F.col(source_col).alias(target_col)
            for target_col, source_col in SOURCE_COLUMNS.items()
        ),
        to_date("created_at").alias("round_date"),
        F.lit(True).alias("is_valid"),
    )


def has_long_type() -> Column:
    return F.coalesce(F.length("round_type") > MAX_TYPE_LENGTH, F.lit(False))


def load_rules() -> dict[str, Column]:
    """Return the conditions that reject a source row, keyed by rule name."""
    return {
        "null_created_at": F.col("created_at").isNull(),
        "long_type": has_long_type(),
    }


def quarantine(
    table: Table,
    source: DataFrame,
    rules: Mapping[str, Column],
    seen_before: bool = False,
) -> None:
    """Write rows that violate a rule to the 'quarantine' side table. With `seen_before`, skip rows already there."""
    table.set_aside(
        "quarantine",
        find_violations(source.select("tenant", *SOURCE_COLUMNS.values()), rules),
        seen_before,
    )


def with_hex_ids(df: DataFrame) -> DataFrame:
    """Encode binary IDs as uppercase hex, for readability and for tools that cannot display bytes."""
    return df.withColumns(
        {name: F.hex(name) for name in ("id", "session_id") if name in df.columns}
    )
