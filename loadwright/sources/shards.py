"""Readers for logical tables that are sharded by tenant or by day."""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from functools import cached_property
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.names import quoted
from loadwright.sources.filesystem import FileSystem
from loadwright.sources.small import MAX_DAYS, as_schema, collect_small, union_all

CATALOG_PREFIX = "table:"


class Shards(ABC):
    """Tables that share a schema and whose locations differ only by shard name."""

    spark: SparkSession

    @abstractmethod
    def exists(self, name: str) -> bool: ...

    @abstractmethod
    def read(self, names: Sequence[str], schema: str) -> DataFrame:
        """Read the named shards, raising an error if any is missing."""

    def read_labelled(
        self, names: Sequence[str], schema: str, shard_col: str
    ) -> DataFrame:
        """Read the named shards, adding each row's shard name as `shard_col`."""
        return union_all(
            self.read([name], schema).withColumn(shard_col, F.lit(name))
            for name in names
        )


class FileShards(Shards):
    """Parquet directories, located by a template such as 's3a://lake/{}/round' or 's3a://lake/round/tenant={}'."""

    def __init__(self, spark: SparkSession, template: str):
        self.spark = spark
        self._template = template
        self._files = FileSystem(spark, _resolve_location(template, "any"))

    def exists(self, name: str) -> bool:
        return self._files.exists(_resolve_location(self._template, name))

    def read(self, names: Sequence[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(_resolve_location(self._template, name) for name in names)
        )

    def read_labelled(
        self, names: Sequence[str], schema: str, shard_col: str
    ) -> DataFrame:
        """Read and label the shards, using a single scan if they are Hive-style partitions on `shard_col`."""
        base_path, _, dir_template = self._template.rpartition("/")
        if dir_template != f"{shard_col}={{}}":
            return super().read_labelled(names, schema, shard_col)
        reader = self.spark.read.schema(f"{schema}, {shard_col} string").option(
            "basePath", base_path
        )
        return reader.parquet(
            *(_resolve_location(self._template, name) for name in names)
        )


class CatalogShards(Shards):
    """Catalog tables, located by a template such as 'dwh.{}.round'. Use a JDBC catalog to read from a database."""

    def __init__(self, spark: SparkSession, template: str):
        self.spark = spark
        self._template = template

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(
            _resolve_location(self._template, name).partition("?")[0]
        )

    def read(self, names: Sequence[str], schema: str) -> DataFrame:
        shard_dfs = (
            read_catalog_table(self.spark, _resolve_location(self._template, name))
            for name in names
        )
        return union_all(conform_to_schema(df, schema) for df in shard_dfs)


class DaySlices(Shards):
    """Daily shards consolidated into one table, selected by a date column and named in yyyyMMdd format."""

    def __init__(self, rows: DataFrame, day: str):
        self.spark = rows.sparkSession
        self._rows = rows
        self._day = day

    def exists(self, name: str) -> bool:
        return date.fromisoformat(name) in self._days

    def read(self, names: Sequence[str], schema: str) -> DataFrame:
        return conform_to_schema(
            self._rows.filter(
                self._rows[self._day].isin(list(map(date.fromisoformat, names)))
            ),
            schema,
        )

    @cached_property
    def _days(self) -> set[date]:
        return {
            row[0]
            for row in collect_small(
                self._rows.select(self._day).distinct(), MAX_DAYS, "days"
            )
        }


def open_shards(spark: SparkSession, template: str) -> Shards:
    """Return `CatalogShards` if the template starts with 'table:', otherwise `FileShards`."""
    if "{}" not in template:
        raise ValueError(f"{template!r} has no '{{}}' for the shard's name")
    if template.startswith(CATALOG_PREFIX):
        return CatalogShards(spark, template.removeprefix(CATALOG_PREFIX))
    return FileShards(spark, template)


def read_catalog_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalog table by name, with optional reader options appended as a URL query string.

    A JDBC table is read in a single task unless partitioning options are given, for example
    'dwh.north.round?partitionColumn=created_at&lowerBound=2025-01-01&upperBound=2026-01-01&numPartitions=64'.
    """
    table_name, _, query_string = location.partition("?")
    return spark.read.options(**dict(parse_qsl(query_string))).table(table_name)


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select the columns in `schema` and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST({quoted(f.name)} AS {f.dataType.simpleString()})"
            for f in as_schema(schema)
        )
    )


def _resolve_location(template: str, name: str) -> str:
    if not re.fullmatch(r"[\w-]+", name):
        raise ValueError(f"{name!r} is not a plain name")
    return template.replace("{}", name)
