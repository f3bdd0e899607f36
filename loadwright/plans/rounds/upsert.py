"""Upsert into the round table by key, including late-arriving rounds that a reload would miss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import to_date
from loadwright.operators.constraints import violates_any_rule
from loadwright.operators.joins import lookup_join
from loadwright.operators.latest import get_latest_records
from loadwright.plans.rounds.table import (
    KEY_COLUMNS,
    SOURCE_COLUMNS,
    to_target_schema,
    load_rules,
    open_rounds,
    quarantine,
)
from loadwright.plans.rounds.tenants import Tenant, is_listed


def upsert_rounds(source: DataFrame, target: str, tenants: Sequence[Tenant]) -> None:
    """Upsert the latest committed version of each source round, replacing all rows with its id and round_date.

    Ties on committed_at are broken by column values, which keeps the upsert idempotent.
    """
    table = open_rounds(source.sparkSession, target)
    rules = {"null_id": F.col("id").isNull(), **load_rules()}
    source = source.filter(is_listed(tenants))
    quarantine(table, source, rules)

    valid_df = source.filter(~violates_any_rule(rules)).withColumn(
        "round_date", to_date("created_at")
    )
    days = table.partitions_of(valid_df)
    latest_df = get_latest_records(
        valid_df, KEY_COLUMNS, ["committed_at", *SOURCE_COLUMNS.values()]
    )
    retained_df = lookup_join(
        table.read(days),
        valid_df.select(*KEY_COLUMNS).distinct(),
        KEY_COLUMNS,
        "left_anti",
    )
    table.write(to_target_schema(latest_df).unionByName(retained_df), replacing=days)
