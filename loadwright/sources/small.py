"""Helpers for moving small datasets, such as tenants, days and column names, between the driver and Spark."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright.errors import TooManyRowsError

MAX_DAYS = 100_000

_parse_ddl = cache(StructType.fromDDL)


def as_schema(schema: StructType | str) -> StructType:
    return _parse_ddl(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Convert Python rows to a local relation, which has size statistics and needs no Python worker."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_small(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raises TooManyRowsError rather than truncating if they exceed `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"more than {limit:,} {description}")
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)
