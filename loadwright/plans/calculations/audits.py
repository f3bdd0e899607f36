"""Read-only reconciliation of the wide table against the source documents, by column, calculation and cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.literals import array_literal
from loadwright.functions.names import named, quoted
from loadwright.operators.joins import lookup_join
from loadwright.plans.calculations.changes import join_stored_rows, classify_changes
from loadwright.plans.calculations.documents import explode_entries
from loadwright.plans.calculations.merge import MergeWindow
from loadwright.plans.calculations.parsing import CREATED, FIXED_COLUMNS, MODIFIED, OID
from loadwright.plans.calculations.pivot import (
    CELLS,
    NOT_APPLICABLE,
    RAW_INPUTS,
    get_batch_columns,
    get_input_columns,
    get_latest_sparse_rows,
)
from loadwright.sources.scratch import Scratch


def preview_merge(saves: DataFrame, wide: DataFrame, window: MergeWindow) -> DataFrame:
    """What a merge would do to each stored row of the batch's calculations, and to those that have none."""
    scratch = Scratch(saves.sparkSession)
    saves = scratch.keep(saves.filter(window.covers()))
    batch = scratch.keep(get_latest_sparse_rows(saves).drop(RAW_INPUTS))
    changed_cells = (
        "if(merge_action = 'insert', NULL, size(changed_columns)) AS changed_cells"
    )
    return classify_changes(
        wide, batch, get_batch_columns(saves), window.end_time()
    ).selectExpr(OID, "merge_action", changed_cells)


def find_mismatched_cells(saves: DataFrame, wide: DataFrame) -> DataFrame:
    """Find cells that differ from the source save with the same timestamps; incremental merges never revisit them.

    If a calculation has multiple rows, the latest one with a matching save is checked. Columns that
    are empty in the save are skipped, since a merge may have correctly retained an older value.
    """
    scratch = Scratch(saves.sparkSession)
    target_keys = wide.select(*FIXED_COLUMNS).distinct()
    matched_saves = scratch.keep(
        lookup_join(scratch.keep(saves), target_keys, FIXED_COLUMNS, "left_semi")
    )
    columns = get_input_columns(wide.columns)
    joined = join_stored_rows(wide, get_latest_sparse_rows(matched_saves), columns)
    matched_rows = joined.filter(
        f"old.{CREATED} = {CREATED} AND old.{MODIFIED} = {MODIFIED}"
    )
    stored_cells = F.inline(F.arrays_zip(array_literal(columns, "string"), "old.cells"))
    cells = matched_rows.select(
        OID, MODIFIED, named(CELLS), stored_cells.alias("input_name", "stored_value")
    )
    cells = cells.withColumn("source_value", named(CELLS)[F.col("input_name")]).drop(
        CELLS
    )
    return cells.filter(f"source_value NOT IN (stored_value, '{NOT_APPLICABLE}')")


def detect_schema_drift(
    saves: DataFrame, wide: DataFrame, window: MergeWindow
) -> DataFrame:
    """Classify each input in the window's batch or the wide table as new, kept or target_only."""
    by_input = explode_entries(saves.filter(window.covers())).groupBy("input_name")
    batch_stats = by_input.agg(
        F.count_distinct(OID).alias("batch_oids"),
        F.min(MODIFIED).alias("first_modified"),
    )
    drift = F.when(F.col("target_filled").isNull(), "new").when(
        F.col("batch_oids").isNull(), "target_only"
    )
    return batch_stats.join(
        _count_filled_per_column(wide), "input_name", "full"
    ).select(
        "input_name",
        drift.otherwise("kept").alias("drift"),
        F.zeroifnull("batch_oids").alias("batch_oids"),
        "first_modified",
        F.zeroifnull("target_filled").alias("target_filled"),
    )


def _count_filled_per_column(wide: DataFrame) -> DataFrame:
    columns = get_input_columns(wide.columns)
    counts_sql = ", ".join(
        f"count_if({quoted(name)} <> '{NOT_APPLICABLE}')" for name in columns
    )
    totals = wide.groupBy().agg(
        F.expr(f"CAST(array({counts_sql}) AS array<bigint>) AS filled")
    )
    per_column = F.inline(F.arrays_zip(array_literal(columns, "string"), "filled"))
    return totals.select(per_column.alias("input_name", "target_filled"))


def audit_target(saves: DataFrame, wide: DataFrame) -> DataFrame:
    """Classify each calculation in the source or the wide table as missing, purged, behind, current or ahead."""
    source = saves.select(OID, F.col(MODIFIED).alias("saved")).distinct()
    combined = source.unionByName(
        wide.select(OID, F.col(MODIFIED).alias("stored")), allowMissingColumns=True
    )
    comparison = combined.groupBy(OID).agg(
        F.max("saved").alias("source_modified"),
        F.max("stored").alias("target_modified"),
        F.count("saved").alias("saves"),
        F.count("stored").alias("target_rows"),
    )
    audit_result = (
        F.when(F.col("target_rows") == 0, "missing")
        .when(F.col("saves") == 0, "purged")
        .when(F.col("target_modified") < F.col("source_modified"), "behind")
        .when(F.col("target_modified") > F.col("source_modified"), "ahead")
        .otherwise("current")
    )
    return comparison.withColumn("audit_result", audit_result)
