"""Check the declared constraints of the warehouse tables, which Parquet does not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import to_date
from loadwright.operators.constraints import (
    any_null,
    constraint_report,
    enforce_constraints,
)
from loadwright.plans.calculations.table import check_wide_constraints
from loadwright.plans.rounds.table import KEY_COLUMNS, has_long_type
from loadwright.sources.small import union_all


def check_constraints(
    rounds_df: DataFrame,
    wide_df: DataFrame,
    persons_df: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Return the violation count for each table and rule. With `strict`, raise on any violation."""
    in_wrong_partition = ~to_date("created_at").eqNullSafe(F.col("round_date"))
    round_rules = {
        "type_length": has_long_type(),
        "partition_range": in_wrong_partition,
    }
    report_df = union_all(
        [
            constraint_report(rounds_df, "staged_rounds", round_rules, KEY_COLUMNS),
            check_wide_constraints(wide_df),
            constraint_report(
                persons_df,
                "dim_persons",
                {"not_null": any_null(["person_id"])},
                ["person_id"],
            ),
        ]
    )
    if strict:
        enforce_constraints(report_df)
    return report_df
