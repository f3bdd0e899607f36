"""Publish stored tables as catalog views for dashboards and other SQL clients."""

from collections.abc import Mapping, Sequence
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from loadwright.functions.names import quoted, sql_string_literal

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableFiles(NamedTuple):
    """Layout of a table's Parquet files.

    `schema` includes the partition columns (`folder_columns`); `columns` maps table columns to SQL expressions.
    """

    base_path: str
    folder_columns: list[str]
    schema: StructType
    columns: Mapping[str, str]


def create_or_replace_views(
    spark: SparkSession, files: TableFiles, views: Mapping[str, Sequence[str]]
) -> None:
    """Create or atomically replace each view over its partition folders. Paths must be absolute.

    Each view selects its partitions from an external table that covers all folders. That table is
    created in the view's database, once per schema version.
    """
    databases = {name: tuple(name.split(".")[:-1]) for name in views}
    external_tables = {
        database: _ensure_external_table(spark, files, database)
        for database in set(databases.values())
    }
    path_segments = [
        f"{sql_string_literal(f'/{c}=')} || coalesce(string({quoted(c)}), '{NULL_PARTITION}')"
        for c in files.folder_columns
    ]
    for name, folders in views.items():
        partition_paths = (
            sql_string_literal(unquote(folder.removeprefix(files.base_path)))
            for folder in folders
        )
        spark.sql(
            f"""CREATE OR REPLACE VIEW {_quote_identifier(name.split("."))} AS
                SELECT {", ".join(files.columns.values())} FROM {external_tables[databases[name]]}
                WHERE {" || ".join(path_segments)} IN ({", ".join(partition_paths) or "NULL"})"""
        )


def _ensure_external_table(
    spark: SparkSession, files: TableFiles, database: Sequence[str]
) -> str:
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    schema_ddl = StructType(
        [StructField(field.name, field.dataType) for field in files.schema]
    ).toDDL()
    name = _quote_identifier(
        [
            *database,
            f"files_{sha256(f'{files.base_path} {schema_ddl}'.encode()).hexdigest()[:16]}",
        ]
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet
            PARTITIONED BY ({", ".join(map(quoted, files.folder_columns))}) LOCATION {sql_string_literal(files.base_path)}"""
    )
    spark.catalog.recoverPartitions(name)
    return name


def _quote_identifier(parts: Sequence[str]) -> str:
    return ".".join(map(quoted, parts))
