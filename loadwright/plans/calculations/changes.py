"""Change detection for a batch against the wide table, and the change feed for downstream consumers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.literals import array_literal
from loadwright.functions.names import named, quoted
from loadwright.operators.joins import lookup_join
from loadwright.operators.merges import exclude_existing_keys
from loadwright.operators.projections import with_columns_evaluated_once
from loadwright.plans.calculations.parsing import CREATED, MODIFIED, OID
from loadwright.plans.calculations.pivot import CELLS, NOT_APPLICABLE
from loadwright.sources.tables import Partitioning, Table

CHANGE_FEED_SCHEMA = f"""
    run_no int, {OID} string, merge_action string, {CREATED} timestamp_ntz, {MODIFIED} timestamp_ntz,
    changed_columns string, batch_no int"""
# Key of the wide table's mark that holds the number of committed change feed batches.
FEED_BATCHES = "feed_batches"


def join_stored_rows(
    wide_df: DataFrame, batch_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join the batch's sparse rows to the stored rows by id, adding stored timestamps and cells as the `old` struct."""
    stored_columns = set(wide_df.columns)
    values_sql = ", ".join(
        quoted(name) if name in stored_columns else f"'{NOT_APPLICABLE}'"
        for name in columns
    )
    old_struct_sql = f"struct({CREATED}, {MODIFIED}, CAST(array({values_sql}) AS array<string>) AS cells) AS old"
    return lookup_join(
        wide_df.selectExpr(OID, old_struct_sql), batch_df, [OID], shuffle=True
    )


def classify_changes(
    wide_df: DataFrame, batch_df: DataFrame, columns: Sequence[str], cutoff_time: Column
) -> DataFrame:
    """Compare the batch with the stored rows, adding merge_action, old_modified and changed_columns.

    The action is insert, update or unchanged, or held if the stored row was modified at or after `cutoff_time`.
    """
    unmatched_df = exclude_existing_keys(wide_df, batch_df, [OID])
    joined_df = join_stored_rows(wide_df, batch_df, columns).unionByName(
        unmatched_df, allowMissingColumns=True
    )
    timestamps_changed = F.expr(
        f"old.{CREATED} <> {CREATED} OR old.{MODIFIED} <> {MODIFIED}"
    )

    def is_cell_changed(name: Column, index: Column) -> Column:
        old, new = (
            F.coalesce(cell, F.lit(NOT_APPLICABLE))
            for cell in (F.col("old.cells")[index], named(CELLS)[name])
        )
        return old != new

    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col(f"old.{MODIFIED}") >= cutoff_time, "held")
        .when(timestamps_changed | (F.size("changed_columns") > 0), "update")
        .otherwise("unchanged")
    )
    compared_df = with_columns_evaluated_once(
        joined_df,
        changed_columns=F.filter(array_literal(columns, "string"), is_cell_changed),
    )
    return compared_df.withColumns(
        {"merge_action": action, "old_modified": F.col(f"old.{MODIFIED}")}
    ).drop("old")


def stage_change_feed(
    table: Table, changes_df: DataFrame, run_no: int
) -> dict[str, int]:
    """Stage changes in the feed. They become visible only once the table is written with the returned marks."""
    batch_no = table.marks.get(FEED_BATCHES, 0) + 1
    metadata_columns = {"run_no": F.lit(run_no), "batch_no": F.lit(batch_no)}
    changes_df = changes_df.withColumn(
        "changed_columns", F.array_join("changed_columns", ",")
    )
    _open_change_feed(table).write(
        clustered=changes_df.withColumns(metadata_columns), replacing=[batch_no]
    )
    return {FEED_BATCHES: batch_no}


def read_change_feed(table: Table, after_batch: int = 0) -> DataFrame:
    """Read the changes written by merges with a run_no, after `after_batch` and up to this version of the wide table."""
    return _open_change_feed(table).read(
        range(after_batch + 1, table.marks.get(FEED_BATCHES, 0) + 1)
    )


def _open_change_feed(table: Table) -> Table:
    return Table(
        table.spark,
        f"{table.path}/change_feed",
        CHANGE_FEED_SCHEMA,
        Partitioning("batch_no"),
    )
