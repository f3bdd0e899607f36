"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb

from loadwright.functions.times import EPOCH, MILLISECOND
from loadwright.sources.datasets import SCHEMAS
from loadwright.sources.small import as_schema, create_local_df

at = datetime.fromisoformat

# Map DuckDB type names to Spark's where they differ. DuckDB sums integers as 128-bit hugeint.
SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}


def create_df(spark, schema, records):
    """Create a DataFrame from dicts, given a schema or a source table name. Omitted columns are null."""
    schema = as_schema(SCHEMAS.get(schema, schema))
    assert all(set(record) <= set(schema.names) for record in records)
    return create_local_df(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats to 11 significant digits for cross-engine comparison."""
    return Counter(
        tuple(float(f"{v:.11g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def values(df, *columns):
    """Collect the values of one column, or tuples for multiple columns, sorted with nulls first."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def run_sql(data_dir, sql):
    """Run `sql` in DuckDB over the Parquet files in `data_dir` and return (column, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        types = (str(dtype).lower() for dtype in result.types)
        return [
            (name, SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, types)
        ], result.fetchall()


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def make_document(oid, modified, inputs, created="2024-11-01"):
    """Build a synthetic calculation document as JSON. `inputs` is a dict, or a list of pairs to allow duplicate names."""
    pairs = inputs.items() if isinstance(inputs, dict) else inputs
    return json.dumps(
        {
            "_id": {"$oid": oid},
            "created_date": {"$date": (at(created) - EPOCH) // MILLISECOND},
            "last_modified_date": {"$date": (at(modified) - EPOCH) // MILLISECOND},
            "inputs": [{"name": name, "value": value} for name, value in pairs],
        },
        ensure_ascii=False,
    )


def documents(spark, json_strings):
    return create_df(
        spark,
        "calculations",
        [{"json_string": json_string} for json_string in json_strings],
    )
