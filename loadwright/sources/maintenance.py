"""Table maintenance: partition retention, small-file compaction and vacuuming of superseded files."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import functions as F

from loadwright.functions.names import named
from loadwright.sources.filesystem import FileSystem
from loadwright.sources.tables import NULL_PARTITION, Table

SMALL_FILE_BYTES = 8 * 2**20


class MaintenanceReport(NamedTuple):
    """Maintenance results. `left` lists expired directories from other runs, for the storage owner's retention job."""

    dropped: list[str]
    merged: list[str]
    files_freed: int
    bytes_freed: int
    left: list[str]


def maintain(
    table: Table, cutoff_date: date | None, grace_period: timedelta
) -> MaintenanceReport:
    """Drop partitions before `cutoff_date`, compact small files, and vacuum superseded files after `grace_period`.

    Partitions with at most one small file are not compacted. Drops and compaction are committed atomically before
    any file is deleted, so an interrupted run loses no data and is safe to retry.
    """
    fs = FileSystem(table.spark, table.path)

    def needs_compaction(partition: str) -> bool:
        return (
            sum(
                size < SMALL_FILE_BYTES
                for size in _list_data_file_sizes(fs, table.folders([partition]))
            )
            > 1
        )

    date_partitions = [
        name for name in table.partitions if cutoff_date and name != NULL_PARTITION
    ]
    to_drop = [
        name for name in date_partitions if date.fromisoformat(name) < cutoff_date
    ]
    to_compact = [
        name
        for name in table.partitions
        if name not in to_drop and needs_compaction(name)
    ]
    if to_drop or to_compact:
        partition = table.partitioning.value if table.partitioning else F.lit("")
        df = table.read(to_compact).withColumn("own-partition", partition)
        table.write(
            clustered=df.hint("rebalance", named("own-partition")),
            replacing=[*to_drop, *to_compact],
        )
    return MaintenanceReport(
        to_drop, to_compact, *vacuum_expired_folders(table, grace_period)
    )


def vacuum_expired_folders(
    table: Table, grace_period: timedelta
) -> tuple[int, int, list[str]]:
    """Delete directories written by this process that no version current within `grace_period` references.

    Returns the number of files and bytes deleted, and the expired directories written by other processes.
    """
    fs = FileSystem(table.spark, table.path)
    expired_dirs = table.superseded_folders(grace_period)
    owned_dirs = [path for path in expired_dirs if fs.is_own(path)]
    file_sizes = _list_data_file_sizes(fs, owned_dirs)
    for path in owned_dirs:
        fs.remove_own(path)
    return len(file_sizes), sum(file_sizes), sorted(set(expired_dirs) - set(owned_dirs))


def _list_data_file_sizes(fs: FileSystem, directories: list[str]) -> list[int]:
    return [
        size
        for directory in directories
        for size in fs.file_sizes(directory, ".parquet")
    ]
