"""Checks for the constraints that a database enforces and file storage does not."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConstraintError
from loadwright.functions.amounts import total
from loadwright.functions.names import quoted


def any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of the rule names a row violates. Each rule is a predicate that is true on violation."""
    return F.array_compact(
        F.array(
            *(F.when(is_violated, F.lit(name)) for name, is_violated in rules.items())
        )
    )


def violates_any_rule(rules: Mapping[str, Column]) -> Column:
    """Return a non-null boolean column that is true if the row violates any rule."""
    return F.coalesce(reduce(or_, rules.values()), F.lit(False))


def find_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the rows that violate any rule, with the violated rule names in `broken_rules`."""
    return df.filter(violates_any_rule(rules)).withColumn(
        "broken_rules", broken_rules(rules)
    )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts. Nulls compare as equal."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).filter("copies > 1")


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ConstraintError if there are duplicate keys."""
    duplicate_count = repeated_keys(df, keys).count()
    if duplicate_count:
        raise ConstraintError(
            f"{duplicate_count} values of the key ({', '.join(keys)}) occur more than once"
        )


def constraint_report(
    df: DataFrame, table_name: str, rules: Mapping[str, Column], keys: Sequence[str]
) -> DataFrame:
    """Count violating rows in a single pass, returning one row per rule and one for 'unique_key'.

    As with a SQL UNIQUE constraint, keys containing a null never count as duplicates.
    """
    per_key = df.groupBy(*keys).agg(
        F.count("*").alias("_copies"),
        *(
            F.count_if(is_violated).alias(f"_{name}")
            for name, is_violated in rules.items()
        ),
    )
    totals = per_key.agg(
        total("_copies").alias("rows_checked"),
        *(total(f"_{name}").alias(name) for name in rules),
        total(F.when((F.col("_copies") > 1) & ~any_null(keys), F.col("_copies"))).alias(
            "unique_key"
        ),
    )
    return totals.unpivot(
        "rows_checked", [*rules, "unique_key"], "rule_name", "violations"
    ).select(
        F.lit(table_name).alias("table_name"),
        "rule_name",
        "rows_checked",
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def enforce_constraints(report: DataFrame) -> None:
    """Raise ConstraintError if any rule in the report failed, listing each failing table and rule."""
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        raise ConstraintError(
            "; ".join(
                f"{r.table_name} breaks {r.rule_name} in {r.violations} rows"
                for r in failed
            )
        )
