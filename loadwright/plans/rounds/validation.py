"""Validate tenant source data before loading."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConstraintError
from loadwright.functions.times import start_of_day, timestamp
from loadwright.operators.calendars import DAY
from loadwright.operators.constraints import broken_rules
from loadwright.plans.rounds.table import load_rules
from loadwright.plans.rounds.tenants import Tenant, listed_setup


def source_rules(today: date) -> dict[str, Column]:
    """Return violation conditions by rule name. Rows must have their tenant's setup ID in listed_setup."""
    return {
        "unlisted_tenant": F.col("listed_setup").isNull(),
        "null_id": F.col("id").isNull(),
        "null_setup": F.col("setup").isNull(),
        "foreign_setup": F.col("setup") != F.col("listed_setup"),
        "future_created_at": F.col("created_at")
        >= timestamp(start_of_day(today + DAY)),
        **load_rules(),
    }


def validate_sources(
    source: DataFrame,
    tenants: Sequence[Tenant],
    output_path: str,
    today: date,
    strict: bool = False,
) -> DataFrame:
    """Split valid from invalid rows in one pass and return violation counts per tenant and rule.

    Valid rows go to `output_path`/verdict=clean; invalid rows go to `output_path`/verdict=quarantine
    with their broken_rules. `output_path` must not exist. With `strict`, any violation raises
    ConstraintError after the write.
    """
    spark = source.sparkSession
    rules = source_rules(today)
    checked_df = (
        source.withColumn("listed_setup", listed_setup(tenants))
        .select(*source.columns, broken_rules(rules).alias("broken_rules"))
        .withColumn(
            "verdict",
            F.when(F.size("broken_rules") > 0, "quarantine").otherwise("clean"),
        )
    )
    checked_df.write.partitionBy("verdict").parquet(output_path)

    stored_df = spark.read.schema(checked_df.schema).parquet(output_path)
    tenant_counts_df = stored_df.groupBy("tenant").agg(
        F.count("*").alias("rows_checked"),
        *(
            F.count_if(F.array_contains("broken_rules", name)).alias(name)
            for name in rules
        ),
        F.count_if(F.col("verdict") == "quarantine").alias("any"),
    )
    summary_df = tenant_counts_df.unpivot(
        ["tenant", "rows_checked"], [*rules, "any"], "rule_name", "violations"
    )
    if strict:
        violation_counts = dict(
            summary_df.filter("violations > 0")
            .groupBy("rule_name")
            .sum("violations")
            .collect()
        )
        if violation_counts:
            raise ConstraintError(
                f"source rounds break rules {violation_counts}; see {output_path}/verdict=quarantine"
            )
    return summary_df.select("tenant", "rule_name", "rows_checked", "violations")
