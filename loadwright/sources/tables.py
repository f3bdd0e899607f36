"""Partitioned Parquet tables with atomic commits.

Overwriting Parquet in place leaves stale data in partitions that should become empty, and a partially
updated target if the job fails. Instead, each load writes to a new directory with Spark's standard
writer, then commits a small JSON manifest that lists the active directories:

    <table>/data/write-id=<id>/<partition column>=<value>/*.parquet
    <table>/manifests/<version>.json

The manifest also stores the job's progress markers, keeping data and progress consistent, and the
table's catalog view names. Only one writer at a time is supported. This module never deletes files;
`superseded_folders` lists the directories that can be vacuumed.
"""

import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any, Literal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from loadwright.functions.names import named, quoted
from loadwright.operators.sizes import estimate_input_bytes, get_bytes_per_task
from loadwright.sources import manifests
from loadwright.sources.catalog import (
    NULL_PARTITION,
    TableFiles,
    create_or_replace_views,
)
from loadwright.sources.filesystem import FileSystem
from loadwright.sources.small import (
    as_schema,
    collect_small,
    create_local_df,
    union_all,
)

WRITE_ID = "write-id"
MAX_PARTITIONS = 100_000
# Number of appends above which a partition is worth compacting.
MAX_APPENDS = 200
# Inputs of at least this size are salted to spread each partition across several tasks.
SALTED_BYTES = 4 * 2**20

Check = Callable[[DataFrame], None]
Marks = Mapping[str, Any] | None


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: either the column `name` or the SQL expression `derived`, which is hidden from readers.

    Large writes split each partition into at least `salts` parts. Increase it for tables with few, large partitions.
    """

    name: str
    derived: str | None = None
    salts: int = field(default=4, compare=False)

    @classmethod
    def by_period(
        cls, time_col: str, period: Literal["day", "month"]
    ) -> "Partitioning":
        """Partition by the day or month of `time_col`, using the period's start date as the partition value."""
        return cls(
            period,
            {"day": f"date({time_col})", "month": f"trunc(date({time_col}), 'month')"}[
                period
            ],
        )

    @classmethod
    def by_hash(cls, key: str, buckets: int) -> "Partitioning":
        """Partition by a hash of `key`, so a batch can prune partitions using its keys alone."""
        return cls("key-bucket", f"pmod(xxhash64({key}), {buckets})")

    @property
    def value(self) -> Column:
        """Each row's partition value, in the string form that `Table` methods accept."""
        return F.coalesce(
            F.expr(self.derived or quoted(self.name)).cast("string"),
            F.lit(NULL_PARTITION),
        )


class Table:
    """A table snapshot. Reads see one version; each write advances this object to the next.

    If the table does not exist yet, it reads as empty when `schema` is given, and the first write
    creates it. Partitions are identified by their string value, such as '2025-03-01'.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._data = f"{self.path}/data"
        self._files = FileSystem(spark, path)
        self.version, manifest = manifests.read_latest(self._files, self.path)
        self.schema = (
            StructType.fromJson(manifest["schema"])
            if manifest
            else schema and as_schema(schema)
        )
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._defaults: dict[str, str] = manifest.get("defaults", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._view_names: list[str] = manifest.get("views", [])
        stored_partitioning = (
            Partitioning(*manifest["partitioning"])
            if manifest.get("partitioning")
            else None
        )
        if manifest and partitioning and partitioning != stored_partitioning:
            raise ValueError(
                f"{path} has the layout {stored_partitioning}, not {partitioning}"
            )
        self.partitioning = partitioning or stored_partitioning

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def partitions(self) -> list[str]:
        """The sorted values of all non-empty partitions."""
        return sorted(self._folders)

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        """Return the active Parquet directories of the table, or of the given partitions."""
        selected = (
            self.partitions if partitions is None else sorted(set(map(str, partitions)))
        )
        return [
            f"{self._data}/{path}"
            for name in selected
            for path in self._folders.get(name, [])
        ]

    def superseded_folders(self, grace: timedelta = timedelta(0)) -> list[str]:
        """Return directories orphaned by failed runs or superseded at least `grace` ago."""
        candidates = {
            f"{self._data}/{name}"
            for name in self._files.children(self._data)
            if name.startswith(WRITE_ID)
        }
        if self.partitioning:
            candidates = {
                f"{path}/{name}"
                for path in candidates
                for name in self._files.children(path)
                if "=" in name
            }
        latest_version, _ = manifests.read_latest(self._files, self.path)
        for manifest in manifests.read_history(self._files, self.path, latest_version):
            candidates -= {
                f"{self._data}/{path}"
                for paths in manifest["folders"].values()
                for path in paths
            }
            if manifest.get("published_at", 0) <= time.time() - grace.total_seconds():
                break
        return sorted(candidates)

    def read_all_versions(self) -> DataFrame:
        """Read every row still in storage, including unreferenced rows that have not been vacuumed."""
        return self._scan(
            [*self.folders(), *self.superseded_folders()],
            self._known_schema(),
            self._defaults,
        )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self._scan(
            self.folders(partitions), self._known_schema(), self._defaults
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of `rows`."""
        partitions_df = rows.select(self.partitioning.value).distinct()
        return sorted(
            row[0] for row in collect_small(partitions_df, MAX_PARTITIONS, "partitions")
        )

    def partitions_since(self, rows: DataFrame) -> list[str]:
        """Return existing date partitions from the earliest one in `rows` onward, including the null partition."""
        min_partition = self.partitions and min(self.partitions_of(rows), default=None)
        return [
            name for name in self.partitions if min_partition and name >= min_partition
        ]

    def add_column(self, name: str, data_type: DataType, default: str | None) -> bool:
        """Add a non-nullable column if it does not exist, and return whether it was added.

        No files are rewritten: existing rows return `default`, a SQL literal that is optional for
        an empty table. The schema change is committed with the next write.
        """
        if name in self.schema.names:
            return False
        self.schema = StructType(
            [*self.schema.fields, StructField(name, data_type, nullable=False)]
        )
        if default:
            self._defaults = {**self._defaults, name: default}
        return True

    def write(
        self,
        rows: DataFrame | None = None,
        *,
        clustered: DataFrame | None = None,
        replacing: Iterable = (),
        check: Check | None = None,
        marks: Marks = None,
    ) -> None:
        """Atomically truncate the partitions in `replacing`, append rows and update the progress markers.

        `rows` is shuffled by partition. `clustered` skips the shuffle, as each of its tasks already
        covers few partitions, for example when read from this table. `check` validates the new
        rows as written and may raise to abort the commit.
        """
        schema = self.schema or (clustered if rows is None else rows).schema
        replaced_partitions = set(map(str, replacing))
        partition_dirs = {
            name: paths
            for name, paths in self._folders.items()
            if name not in replaced_partitions
        }
        for name, path in self._store(rows, clustered, schema, check).items():
            partition_dirs[name] = [*partition_dirs.get(name, []), path]
        self._publish(schema, self._defaults, partition_dirs, marks)

    def gather(self, rows: DataFrame, widened_bytes: Column | None = None) -> DataFrame:
        """Shuffle narrow rows by partition so they can be widened afterwards and written as `clustered`.

        Each task sorts its entire output, so pass the final row size as `widened_bytes` if rows grow significantly.
        Tasks are then sized by output bytes rather than shuffle bytes, at the cost of evaluating `rows` twice.
        """
        if self.partitioning and self.partitioning.derived:
            rows = rows.withColumn(
                self.partitioning.name, F.expr(self.partitioning.derived)
            )
        return self._gathered(rows, widened_bytes)

    def overwrite(
        self,
        rows: DataFrame | None = None,
        *,
        clustered: DataFrame | None = None,
        check: Check | None = None,
        marks: Marks = None,
    ) -> None:
        """Overwrite the table's data and schema. As in `write`, `clustered` rows are not shuffled."""
        schema = (clustered if rows is None else rows).schema
        partition_dirs = self._store(rows, clustered, schema, check)
        self._publish(
            schema, {}, {name: [path] for name, path in partition_dirs.items()}, marks
        )

    def compact(self, max_folders: int = MAX_APPENDS) -> None:
        """Compact partitions that appends have fragmented across more than `max_folders` directories."""
        if to_compact := [
            name for name, paths in self._folders.items() if len(paths) > max_folders
        ]:
            self.write(clustered=self.read(to_compact), replacing=to_compact)

    def side_table(self, name: str) -> "Table":
        """Open one of this table's audit tables, such as its quarantine table."""
        return Table(self.spark, f"{self.path}/{name}")

    def set_aside(self, name: str, rows: DataFrame, seen_before: bool = False) -> None:
        """Write `rows` to an audit table, tagged with this table's next version.

        If a run fails before committing to this table, the retry overwrites its audit rows. Set `seen_before`
        if earlier runs may have recorded some of the rows, so that only new ones are appended.
        """
        next_version = self.version + 1
        audit_table = Table(
            self.spark,
            f"{self.path}/{name}",
            partitioning=Partitioning("table_version"),
        )
        if not seen_before or not audit_table.partitions:
            audit_table.write(
                rows.withColumn("table_version", F.lit(next_version)),
                replacing=[next_version],
            )
        elif not (
            new_df := rows.exceptAll(audit_table.read().drop("table_version"))
        ).isEmpty():
            audit_table.write(new_df.withColumn("table_version", F.lit(next_version)))

    def publish_as(self, name: str | None) -> "Table":
        """Register the catalog view `name`, which every subsequent write updates to the new version.

        A name containing {} creates one view per partition, without the partition column. None is a no-op.
        """
        if name and not self.is_published_as(name):
            self._view_names = [*self._view_names, name]
        return self

    def is_published_as(self, name: str) -> bool:
        return name in self._view_names

    def views(self) -> list[str]:
        """Return the names of the catalog views over this table or its individual partitions."""
        names = self._view_names
        return [
            name.replace("{}", part)
            for name in names
            for part in (self.partitions if "{}" in name else [""])
        ]

    def _known_schema(self) -> StructType:
        if self.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.schema

    def _describe(self, schema: StructType, defaults: Mapping[str, str]) -> TableFiles:
        partition_cols = (
            [WRITE_ID, self.partitioning.name] if self.partitioning else [WRITE_ID]
        )
        hidden_fields = [
            StructField(name, StringType())
            for name in partition_cols
            if name not in schema.names
        ]
        columns = {name: quoted(name) for name in schema.names}
        columns |= {
            name: f"coalesce({columns[name]}, {value}) AS {columns[name]}"
            for name, value in defaults.items()
        }
        return TableFiles(
            self._data, partition_cols, StructType([*schema, *hidden_fields]), columns
        )

    def _scan(
        self, folders: list[str], schema: StructType, defaults: Mapping[str, str]
    ) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        table_files = self._describe(schema, defaults)
        reader = self.spark.read.schema(table_files.schema).option(
            "basePath", table_files.base_path
        )
        return reader.parquet(*folders).selectExpr(*table_files.columns.values())

    def _store(
        self,
        rows: DataFrame | None,
        clustered: DataFrame | None,
        schema: StructType,
        check: Check | None,
    ) -> dict[str, str]:
        """Write to a new directory and return a mapping from partition value to relative path."""
        dfs = [] if clustered is None else [self._laid_out(clustered, schema)]
        if rows is not None:
            dfs.append(self._gathered(self._laid_out(rows, schema)))
        if not dfs:
            return {}
        write_dir = self._files.own_folder(f"{self._data}/{WRITE_ID}=").rpartition("/")[
            2
        ]
        if self.partitioning:
            union_all(dfs).write.partitionBy(self.partitioning.name).parquet(
                f"{self._data}/{write_dir}"
            )
            subdirs = (
                child
                for child in self._files.children(f"{self._data}/{write_dir}")
                if "=" in child
            )
            partition_dirs = {
                unquote(child.partition("=")[2]): f"{write_dir}/{child}"
                for child in subdirs
            }
        else:
            union_all(dfs).write.parquet(f"{self._data}/{write_dir}")
            partition_dirs = {"": write_dir}
        if check:
            check(
                self._scan(
                    [f"{self._data}/{path}" for path in partition_dirs.values()],
                    schema,
                    {},
                )
            )
        return partition_dirs

    def _laid_out(self, rows: DataFrame, schema: StructType) -> DataFrame:
        columns = [quoted(name) for name in schema.names]
        if self.partitioning and self.partitioning.derived:
            columns.append(
                f"{self.partitioning.derived} AS {quoted(self.partitioning.name)}"
            )
        return rows.selectExpr(*columns)

    def _gathered(self, rows: DataFrame, row_bytes: Column | None = None) -> DataFrame:
        """Rebalance by partition, so small partitions produce few files and large ones are split across tasks."""
        if not self.partitioning:
            return rows
        if row_bytes is not None:
            return self._dealt_by_size(rows, row_bytes)
        partition = named(self.partitioning.name)
        if estimate_input_bytes(rows) < SALTED_BYTES:
            return rows.hint("rebalance", partition)
        # Salting with the Spark partition ID also spreads duplicate rows. Unlike rand(), it is stable across retries.
        salt = F.pmod(
            F.hash(named(rows.columns[0])).bitwiseXOR(F.spark_partition_id()),
            F.lit(self.partitioning.salts),
        )
        return (
            rows.withColumn("write-salt", salt)
            .hint("rebalance", partition, named("write-salt"))
            .drop("write-salt")
        )

    def _dealt_by_size(self, rows: DataFrame, row_bytes: Column) -> DataFrame:
        """Allocate dedicated tasks to each partition based on its size. Only one row per partition is broadcast."""
        partition = self.partitioning.value
        columns = [named(name) for name in rows.columns]
        sizes = dict(
            collect_small(
                rows.groupBy(partition).agg(F.sum(row_bytes)),
                MAX_PARTITIONS,
                "partitions",
            )
        )
        bytes_per_task = get_bytes_per_task(self.spark, sum(sizes.values()))
        task_ranges, total_tasks = [], 0
        for name, size in sizes.items():
            task_count = size // bytes_per_task + 1
            task_ranges.append((name, total_tasks, task_count))
            total_tasks += task_count
        ranges_df = F.broadcast(
            create_local_df(
                self.spark,
                task_ranges,
                "`share-of` string, `first-task` int, `task-count` int",
            )
        )
        task_id = named("first-task") + F.pmod(
            F.xxhash64(*columns), named("task-count")
        ).cast("int")
        assigned_df = rows.join(
            ranges_df, partition == named("share-of"), "left"
        ).select(*columns, task_id.alias("write-task"))
        return assigned_df.repartitionById(
            max(total_tasks, 1), named("write-task")
        ).drop("write-task")

    def _publish(
        self, schema: StructType, defaults: dict, folders: dict, marks: Marks
    ) -> None:
        marks = {**self.marks, **(marks or {})}
        manifest = {
            "schema": schema.jsonValue(),
            "defaults": defaults,
            "partitioning": self.partitioning
            and [self.partitioning.name, self.partitioning.derived],
            "folders": folders,
            "marks": marks,
            "views": self._view_names,
            "published_at": time.time(),
        }
        manifests.publish(self._files, self.path, self.version + 1, manifest)
        self.version, partitions = self.version + 1, {*self._folders, *folders}
        self.schema, self._defaults, self._folders, self.marks = (
            schema,
            defaults,
            folders,
            marks,
        )
        for name in self._view_names:
            self._move_views(name, partitions)

    def _move_views(self, name: str, partitions: Iterable[str]) -> None:
        table_files, views = self._describe(self.schema, self._defaults), {
            name: self.folders()
        }
        if "{}" in name:
            columns = {
                column: sql
                for column, sql in table_files.columns.items()
                if column != self.partitioning.name
            }
            table_files = table_files._replace(columns=columns)
            views = {
                name.replace("{}", partition): self.folders([partition])
                for partition in partitions
            }
        create_or_replace_views(self.spark, table_files, views)
