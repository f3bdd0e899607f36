"""Prevent the optimizer from re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.names import named


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns via a generator expression. Regular columns would be recomputed in every filter."""
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(named(name) for name in df.columns if name not in columns),
        F.inline(F.array(values))
    )
