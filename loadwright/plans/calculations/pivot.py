"""Select the latest saves, pivot their values into wide rows, and unpivot them again.

Rows stay sparse until written, each holding a map of only its own cells, so their cost is independent of table width.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.errors import ConstraintError
from loadwright.functions.names import column_name, named, quoted, sql_string_literal
from loadwright.operators.latest import get_latest_records
from loadwright.operators.skew import HotKeys
from loadwright.plans.calculations.documents import explode_entries_with_defaults
from loadwright.plans.calculations.parsing import CREATED, FIXED_COLUMNS, MODIFIED, OID
from loadwright.sources.small import collect_small

# Placeholder for a cell whose input is empty or missing.
NOT_APPLICABLE = "not applicable"
# Sparse row columns: the map from column name to value, and the entries it was built from.
CELLS, RAW_INPUTS = "input-cells", "raw-inputs"

MAX_INPUT_NAMES = 10_000


def get_batch_columns(saves: DataFrame) -> list[str]:
    """Return the sorted column names that the saves' inputs map to."""
    names_df = saves.select(F.explode("inputs.name").alias("name")).distinct()
    column_rows = collect_small(
        names_df.select(column_name(F.col("name"))).distinct(),
        MAX_INPUT_NAMES,
        "input columns",
    )
    columns = sorted(column for (column,) in column_rows)
    if collisions := set(columns) & set(FIXED_COLUMNS):
        raise ConstraintError(
            f"inputs would overwrite the fixed columns {sorted(collisions)}"
        )
    return columns


def rejection_reason() -> Column:
    """Return the reason `get_batch_columns` would raise for this save alone, or null if it would not."""
    has_reserved_name = F.exists(
        "inputs.name", lambda name: column_name(name).isin(FIXED_COLUMNS)
    )
    has_too_many_inputs = F.size(F.array_distinct("inputs.name")) > MAX_INPUT_NAMES
    return F.when(has_reserved_name, "reserved_input_name").when(
        has_too_many_inputs, "too_many_inputs"
    )


def get_latest_saves(saves: DataFrame) -> DataFrame:
    """Return the latest save for each calculation, including ties.

    Each task drops locally superseded saves before the shuffle. Saves of hot keys (calculations
    with very many saves) are not shuffled at all, since all of them might tie.
    """
    saves, hot_keys = saves.select(*FIXED_COLUMNS, "inputs"), HotKeys.of(saves, [OID])
    recency_rank = F.rank().over(
        Window.partitionBy(OID).orderBy(F.desc(MODIFIED), F.desc(CREATED))
    )
    non_hot_df = saves.filter(~hot_keys.include([OID])) if hot_keys else saves
    latest_df = (
        non_hot_df.withColumn("place", recency_rank).filter("place = 1").drop("place")
    )
    if not hot_keys:
        return latest_df
    hot_df = saves.filter(hot_keys.include([OID]))
    latest_timestamps_df = get_latest_records(
        hot_df.select(*FIXED_COLUMNS), [OID], [MODIFIED, CREATED]
    )
    return latest_df.unionByName(
        hot_df.join(F.broadcast(latest_timestamps_df), FIXED_COLUMNS, "left_semi")
    )


def get_latest_sparse_rows(saves: DataFrame) -> DataFrame:
    """Return each calculation's latest save as a sparse row, taking the smallest value for ties or duplicate names."""
    grouped_entries = explode_entries_with_defaults(get_latest_saves(saves)).groupBy(
        *FIXED_COLUMNS, "raw_name"
    )
    return to_sparse_rows(grouped_entries.agg(F.min("value").alias("value")))


def to_sparse_rows(entries_df: DataFrame) -> DataFrame:
    """Aggregate entries into CELLS and RAW_INPUTS per id and timestamps. Raw names must be unique within each group.

    If several raw names map to the same column, their distinct values are concatenated in ascending order.
    """
    grouped_by_column = entries_df.groupBy(
        *FIXED_COLUMNS, column_name(F.col("raw_name")).alias("input_name")
    )
    column_entries_df = grouped_by_column.agg(
        F.expr("collect_list(struct(raw_name AS name, value)) AS inputs")
    )
    cell_value_sql = (
        "nullif(array_join(sort_array(array_distinct(inputs.value)), ''), '')"
    )
    return column_entries_df.groupBy(*FIXED_COLUMNS).agg(
        F.expr(
            f"map_from_entries(collect_list(struct(input_name, {cell_value_sql})))"
        ).alias(CELLS),
        F.flatten(F.collect_list("inputs")).alias(RAW_INPUTS),
    )


def build_cell_exprs(columns: Sequence[str]) -> list[str]:
    """Build SQL expressions that project the given columns from a sparse row."""
    return [
        f"coalesce({quoted(CELLS)}[{sql_string_literal(name)}], '{NOT_APPLICABLE}') AS {quoted(name)}"
        for name in columns
    ]


def get_input_columns(columns: Sequence[str]) -> list[str]:
    """Return the wide table columns that hold inputs. Input column names never contain a hyphen."""
    return [name for name in columns if name not in FIXED_COLUMNS and "-" not in name]


def unpivot_wide(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide table to one row per cell, giving the same schema regardless of its input columns."""
    columns = get_input_columns(wide_df.columns)
    if not columns:
        return wide_df.selectExpr(
            *FIXED_COLUMNS, "'' AS input_name", "'' AS input_value"
        ).filter("false")
    return wide_df.unpivot(
        FIXED_COLUMNS, [named(name) for name in columns], "input_name", "input_value"
    )


def filled_cells(wide_df: DataFrame) -> DataFrame:
    return unpivot_wide(wide_df).filter(F.col("input_value") != NOT_APPLICABLE)
