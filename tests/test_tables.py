from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loadwright.errors import ConcurrentWriteError, ConstraintError, TooManyRowsError
from loadwright.operators.constraints import require_unique
from loadwright.sources import filesystem
from loadwright.sources.maintenance import maintain
from loadwright.sources.scratch import Scratch, get_shared_folder
from loadwright.sources.shards import DaySlices, open_shards
from loadwright.sources.small import collect_small, create_local_df
from loadwright.sources.tables import NULL_PARTITION, Partitioning, Table
from tests.conditions import session_settings
from tests.support import values

SCHEMA = "part string, n int"


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(spark, records, SCHEMA)


@pytest.fixture
def table(spark, target, rows):
    table = Table(spark, target, SCHEMA, Partitioning("part"))
    table.write(rows(("a", 1), ("b", 2)), marks={"step": 1})
    return table


def test_missing_table_reads_as_empty_only_with_schema(spark, target):
    assert Table(spark, target, SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(spark, target).read()


def test_replacing_partition_without_new_rows_truncates_it(spark, table, rows):
    unchanged_folders = table.folders(["b"])
    table.write(rows(("c", 3)), replacing=["a"])
    reopened_table = Table(spark, table.path)
    assert values(reopened_table.read(), "part", "n") == [("b", 2), ("c", 3)]
    assert reopened_table.folders(["b"]) == unchanged_folders


def test_special_partition_values_round_trip(table, rows):
    special_df = rows((None, 3), ("a/b=c %", 4), ("007", 5))
    table.write(special_df)
    assert table.partitions_of(special_df) == ["007", NULL_PARTITION, "a/b=c %"]
    assert values(table.read(table.partitions_of(special_df)), "part", "n") == values(
        special_df, "part", "n"
    )


def test_task_failure_during_write_leaves_rows_and_marks_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "n", F.when(F.col("n") == 2, F.raise_error("lost")).otherwise(9)
    )
    with pytest.raises(Exception, match="lost"):
        table.write(clustered=failing_df, replacing=["a", "b"], marks={"step": 2})
    reopened_table = Table(spark, table.path)
    assert (values(reopened_table.read(), "n"), reopened_table.marks) == (
        [1, 2],
        {"step": 1},
    )


def test_failed_check_aborts_overwrite(spark, table, rows):
    with pytest.raises(ConstraintError):
        table.overwrite(
            rows(("a", 7), ("a", 7)), check=lambda df: require_unique(df, ["n"])
        )
    assert values(Table(spark, table.path).read(), "n") == [1, 2]


def test_concurrent_write_is_rejected(spark, table, rows):
    concurrent_writer = Table(spark, table.path)
    table.write(rows(("a", 3)))
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.write(rows(("a", 4)))
    assert values(concurrent_writer.read(), "n") == [1, 2]
    assert values(Table(spark, table.path).read(), "n") == [1, 2, 3]


def test_added_column_uses_default_for_existing_rows(spark, table):
    assert table.add_column("note (%)", StringType(), "'none'")
    assert not table.add_column("note (%)", StringType(), "'other'")
    table.write()
    assert values(Table(spark, table.path).read(), "note (%)") == ["none", "none"]


def test_published_view_reflects_each_successful_write(spark, table, rows):
    table.publish_as("shown.published").write()
    assert values(spark.table("shown.published"), "part", "n") == [("a", 1), ("b", 2)]
    reopened_table = Table(spark, table.path)
    reopened_table.write(rows((None, 3), ("it's a/b", 4)), replacing=["a"])
    with pytest.raises(ConstraintError):
        reopened_table.write(
            rows(("a", 7), ("a", 7)), check=lambda df: require_unique(df, ["n"])
        )
    assert values(spark.table("shown.published"), "n") == [2, 3, 4]
    reopened_table.add_column("Note (%)", StringType(), "'none'")
    reopened_table.write()
    assert values(spark.table("shown.published"), "part", "n", "Note (%)") == [
        (None, 3, "none"),
        ("b", 2, "none"),
        ("it's a/b", 4, "none"),
    ]
    reopened_table.write(replacing=reopened_table.partitions)
    assert spark.table("shown.published").isEmpty()


def test_table_works_after_oldest_manifests_are_deleted(spark, table, rows):
    stale_table = Table(spark, table.path)
    for n in (3, 4):
        table.write(rows(("a", n)))
    for version in (1, 2):
        Path(f"{table.path}/manifests/{version:08d}.json").unlink()
    Table(spark, table.path).write(rows(("a", 5)))
    with pytest.raises(ConcurrentWriteError):
        stale_table.write(rows(("a", 6)))
    assert values(Table(spark, table.path).read(), "n") == [1, 2, 3, 4, 5]


@pytest.fixture
def days(spark, target, rows):
    table = Table(spark, target, SCHEMA, Partitioning("part"))
    table.write(
        rows(("2025-03-01", 1), ("2025-03-02", 2), ("2025-03-03", 3), (None, 0))
    )
    table.write(rows(("2025-03-02", 4)))
    return table


def test_maintenance_deletes_superseded_files_only_after_grace_period(
    spark, days, rows
):
    unchanged_folders = days.folders(["2025-03-03"])
    snapshot_df = days.read()
    assert maintain(days, date(2025, 3, 2), timedelta(hours=1)) == (
        ["2025-03-01"],
        ["2025-03-02"],
        0,
        0,
        [],
    )
    assert (snapshot_df.count(), days.read_all_versions().count()) == (5, 7)
    report = maintain(days, date(2025, 3, 2), timedelta(0))
    assert report[:3] == ([], [], 3) and report.bytes_freed > 0
    Table(spark, days.path).write(rows(("2025-03-02", 5)))
    assert values(Table(spark, days.path).read_all_versions(), "n") == [0, 2, 3, 4, 5]
    assert days.folders(["2025-03-03"]) == unchanged_folders


def test_maintenance_reports_but_does_not_delete_folders_from_other_runs(
    spark, days, monkeypatch
):
    monkeypatch.setattr(filesystem, "_OWN_FOLDERS", set())
    report = maintain(days, date(2025, 3, 2), timedelta(0))
    assert (report.files_freed, len(report.left)) == (0, 3) and all(
        Path(folder).is_dir() for folder in report.left
    )
    with pytest.raises(PermissionError):
        filesystem.FileSystem(spark, days.path).remove_own(days.path)


def test_table_opens_at_latest_version(spark, table):
    for version in range(2, 12):
        table.write(marks={"step": version})
        assert Table(spark, table.path).marks == {"step": version}


def test_mismatched_partitioning_is_rejected(spark, table):
    with pytest.raises(ValueError, match="layout"):
        Table(spark, table.path, partitioning=Partitioning("n"))


def test_compaction_preserves_rows_and_superseded_folders(table, rows):
    table.write(rows(("a", 3)))
    original_folders = table.folders(["a"])
    table.compact(max_folders=1)
    assert len(table.folders(["a"])) == 1
    assert values(table.read(), "n") == [1, 2, 3]
    assert table.superseded_folders() == sorted(original_folders)
    assert all(Path(folder).is_dir() for folder in original_folders)


def test_repartitioning_by_estimated_size_bounds_task_size_and_splits_only_large_partitions(
    spark, target
):
    table = Table(spark, target, SCHEMA, Partitioning("part"))
    df = spark.range(10_000).selectExpr(
        "CASE WHEN id >= 20 THEN 'a' WHEN id >= 10 THEN 'b' END part", "int(id) n"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        table.write(clustered=table.gather(df, widened_bytes=F.lit(1024)))
    rows_per_file_df = table.read().groupBy("part", F.input_file_name()).count()
    assert values(
        rows_per_file_df.filter("part IS DISTINCT FROM 'a'"), "part", "count"
    ) == [(None, 10), ("b", 10)]
    split_row_counts = values(rows_per_file_df.filter("part = 'a'"), "count")
    assert (len(split_row_counts), sum(split_row_counts)) == (10, 9_980) and max(
        split_row_counts
    ) < 1_200


def test_scratch_removes_its_own_folder_only(spark, rows):
    other_scratch_df = Scratch(spark).keep(rows(("a", 1)))
    with Scratch(spark) as scratch:
        materialized_df, metrics = scratch.keep_and_measure(
            rows(("a", 1), ("b", 2)), total=F.sum("n")
        )
        data_file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert metrics == {"total": 3} and data_file.exists()
    assert not data_file.exists()
    assert other_scratch_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(3), 3, "things")) == 3
    with pytest.raises(TooManyRowsError):
        collect_small(spark.range(4), 3, "things")


def test_file_shards(spark, tmp_path, rows):
    rows(("a", 1)).write.parquet(str(tmp_path / "north"))
    shards = open_shards(spark, f"{tmp_path}/{{}}")
    assert shards.exists("north") and not shards.exists("south")
    assert values(shards.read(["north"], "n int"), "n") == [1]
    with pytest.raises(AnalysisException):
        shards.read(["south"], SCHEMA)
    with pytest.raises(ValueError, match="plain name"):
        shards.read(["../north"], SCHEMA)


@pytest.mark.parametrize("template", ["{}/rows", "shard={}"])
def test_read_labelled_preserves_shard_names_as_strings(
    spark, tmp_path, rows, template
):
    for n, name in enumerate(["007", "north", "unread"]):
        rows(("a", n)).write.parquet(f"{tmp_path}/{template.format(name)}")
    shards = open_shards(spark, f"{tmp_path}/{template}")
    assert values(
        shards.read_labelled(["007", "north"], "n int", "shard"), "shard", "n"
    ) == [("007", 0), ("north", 1)]
    with pytest.raises(AnalysisException):
        shards.read_labelled(["north", "south"], "n int", "shard")


def test_catalog_shards_conform_to_declared_schema(spark, rows):
    rows(("a", 1)).createOrReplaceTempView("shard_north")
    shards = open_shards(spark, "table:shard_{}?numPartitions=4")
    assert shards.exists("north") and not shards.exists("south")
    assert shards.read(["north"], "n bigint").dtypes == [("n", "bigint")]


def test_day_slices(spark):
    days = DaySlices(
        create_local_df(
            spark, [(date(2025, 3, 1), 1), (date(2025, 3, 3), 3)], "day date, n int"
        ),
        "day",
    )
    assert days.exists("20250301") and not days.exists("20250302")
    assert values(days.read(["20250303"], "n int"), "n") == [3]
