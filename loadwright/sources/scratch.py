"""Materialize intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from loadwright.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/loadwright/{prefix}-{uuid4().hex}"


class Scratch:
    """A private temporary directory for materializing DataFrames, to reuse them or truncate their lineage.

    As a context manager, it deletes the directory it created on exit. Otherwise the directory remains
    until the application ends, as required by operators that return a lazily evaluated result.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        shared_dir = get_shared_folder(spark)
        self._folder, self._remove = FileSystem(spark, shared_dir).temporary_folder(
            shared_dir
        )

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame that reads the files."""
        path = f"{self._folder}/{uuid4().hex}"
        rows.write.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(rows.schema).parquet(path)

    def steady(self, rows: DataFrame) -> DataFrame:
        """Ensure repeatable reads by materializing input that is not file-backed, such as a live database table."""
        return rows if rows.inputFiles() else self.keep(rows)

    def keep_and_measure(
        self, rows: DataFrame, /, partition_by: str | None = None, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize `rows` like `keep`, and also return aggregate metrics observed during the write."""
        observation = Observation()
        observed_df = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        return self.keep(observed_df, partition_by), observation.get

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._remove()
