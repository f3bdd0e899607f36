"""Compute the latest saved value of every input, including inputs that later saves of a calculation dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.names import column_name, quoted
from loadwright.operators.latest import get_latest_records
from loadwright.operators.skew import HotKeys
from loadwright.plans.calculations.documents import (
    stage_documents,
    explode_entries_with_defaults,
)
from loadwright.plans.calculations.parsing import CREATED, FIXED_COLUMNS, MODIFIED, OID
from loadwright.plans.calculations.pivot import (
    NOT_APPLICABLE,
    get_batch_columns,
    build_cell_exprs,
    get_input_columns,
    to_sparse_rows,
)
from loadwright.sources.scratch import Scratch
from loadwright.sources.tables import Table


def get_latest_entries(saves: DataFrame) -> DataFrame:
    """Return the latest entry per calculation and raw name, breaking ties by smallest value.

    Saves are repartitioned by calculation before exploding, so the id and timestamps are shuffled once per save
    rather than per entry, and grouping within a calculation needs no further shuffle. To avoid skew, hot keys
    (calculations with very many entries) are first reduced to their latest entries.
    """
    saves = saves.select(*FIXED_COLUMNS, "inputs")
    if hot_keys := HotKeys.of(saves.select(OID, F.explode("inputs.name")), [OID]):
        hot_entries_df = _get_latest_per_name(saves.filter(hot_keys.include([OID])))
        reduced_df = hot_entries_df.selectExpr(
            *FIXED_COLUMNS, "array(struct(raw_name AS name, value)) AS inputs"
        )
        saves = saves.filter(~hot_keys.include([OID])).unionByName(
            reduced_df, allowMissingColumns=True
        )
    return _get_latest_per_name(saves.repartition(OID))


def build_long(documents: DataFrame, target: str) -> Table:
    """Overwrite the table with one row per calculation, input column and latest value."""
    table = Table(documents.sparkSession, target)
    with Scratch(documents.sparkSession) as scratch:
        staged = stage_documents(documents, scratch)
        staged.quarantine(table)
        name = column_name(F.col("raw_name")).alias("input_name")
        value = F.col("value").alias("input_value")
        table.overwrite(
            get_latest_entries(staged.saves)
            .select(*FIXED_COLUMNS, name, value)
            .distinct()
        )
    return table


def build_wide(documents: DataFrame, target: str) -> Table:
    """Overwrite the table with one column per input. Inputs last seen in different saves go in separate rows."""
    table = Table(documents.sparkSession, target)
    with Scratch(documents.sparkSession) as scratch:
        staged = stage_documents(documents, scratch)
        staged.quarantine(table)
        cell_exprs = build_cell_exprs(get_batch_columns(staged.saves))
        table.overwrite(
            to_sparse_rows(get_latest_entries(staged.saves)).selectExpr(
                *FIXED_COLUMNS, *cell_exprs
            )
        )
    return table


def build_split_report(wide_df: DataFrame, report_columns: Sequence[str]) -> DataFrame:
    """Return each row with `report_columns`, its count of populated cells, and its calculation's row count.

    A calculation has at most one row per input name, which bounds the window partition size.
    """
    columns = get_input_columns(wide_df.columns)
    placeholder = f"'{NOT_APPLICABLE}'"
    return wide_df.selectExpr(
        *FIXED_COLUMNS,
        *(
            f"{quoted(name) if name in columns else placeholder} AS {quoted(name)}"
            for name in report_columns
        ),
        f"size(array_remove(array({', '.join([placeholder, *map(quoted, columns)])}), {placeholder})) AS filled_cells",
    ).withColumn("oid_rows", F.count("*").over(Window.partitionBy(OID)))


def _get_latest_per_name(saves: DataFrame) -> DataFrame:
    return get_latest_records(
        explode_entries_with_defaults(saves),
        [OID, "raw_name"],
        [MODIFIED, F.asc("value"), CREATED],
    )
