"""Merge a batch into a stored table, rewriting only the affected partitions.

Helper column names contain a hyphen so that they cannot collide with data columns.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.names import named
from loadwright.operators.joins import lookup_join
from loadwright.operators.sizes import can_broadcast
from loadwright.operators.skew import HotKeys
from loadwright.sources.tables import Marks, Table

PartitionTransform = Callable[[DataFrame], DataFrame]


def merge_into_partitions(
    table: Table,
    df: DataFrame,
    merge_fn: PartitionTransform,
    marks: Marks = None,
    *,
    clustered: bool = False,
    origin: DataFrame | None = None,
) -> None:
    """Overwrite the partitions affected by `df` with `merge_fn` applied to their existing and new rows.

    Rows that `merge_fn` merges must share a partition. `df` is evaluated twice, unless a cheaper
    `origin` covering exactly the same partitions is provided to identify them.
    With `clustered`, `merge_fn` clusters its own result for the table, so the write skips the shuffle.
    """
    affected_partitions = []
    if table.partitions:
        affected_partitions = table.partitions_of(df if origin is None else origin)
        df = table.read(affected_partitions).unionByName(df)
    if clustered:
        table.write(clustered=merge_fn(df), replacing=affected_partitions, marks=marks)
    else:
        table.write(merge_fn(df), replacing=affected_partitions, marks=marks)


def rebuild_keys(
    table: Table,
    scope_df: DataFrame,
    keys: Sequence[str],
    rebuild_fn: PartitionTransform,
    *,
    condition: Column | None = None,
    partitions: Iterable[str] | None = None,
    marks: Marks = None,
) -> None:
    """Replace the stored rows whose key is in `scope_df` with the result of applying `rebuild_fn` to them.

    `scope_df` has one narrow row per key. `condition` further filters the matches using columns from
    either side, and `partitions` limits the search. An initial scan of the key columns finds the
    partitions with matching rows; only those are rewritten. Rebuilt rows may go to any partition.

    A small `scope_df` is broadcast, and unchanged rows are then copied without a shuffle.
    The stored rows are never broadcast.
    """
    candidate_partitions = table.partitions if partitions is None else list(partitions)
    if not candidate_partitions:
        table.write(rebuild_fn(table.read([])), marks=marks)
        return
    use_broadcast = can_broadcast(scope_df)
    hot_keys = (
        HotKeys()
        if use_broadcast
        else HotKeys.of(table.read(candidate_partitions), keys)
    )
    scope_df = (F.broadcast(scope_df) if use_broadcast else scope_df).withColumn(
        "in-scope", F.lit(True)
    )
    scope_cols = [name for name in scope_df.columns if name not in keys]
    is_matched = (
        named("in-scope") if condition is None else named("in-scope") & condition
    )

    def read_with_scope(partition_names: list[str]) -> DataFrame:
        return lookup_join(
            table.read(partition_names),
            scope_df,
            keys,
            "left",
            hot_keys,
            shuffle=not use_broadcast,
        )

    affected_partitions = table.partitions_of(
        read_with_scope(candidate_partitions).filter(is_matched)
    )
    existing = read_with_scope(affected_partitions)
    unchanged = existing.filter(~F.coalesce(is_matched, F.lit(False))).drop(*scope_cols)
    rebuilt = rebuild_fn(existing.filter(is_matched).drop(*scope_cols))
    if use_broadcast:
        table.write(
            rebuilt, clustered=unchanged, replacing=affected_partitions, marks=marks
        )
    else:
        table.write(
            unchanged.unionByName(rebuilt), replacing=affected_partitions, marks=marks
        )


def find_partitions_with_keys(
    table: Table, df: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return the partitions containing any key in `df`, which must be unique by key. Reads only key columns."""
    keys_df = df.select(*keys)
    existing_df = table.read()
    if can_broadcast(keys_df):
        return table.partitions_of(
            existing_df.join(F.broadcast(keys_df), list(keys), "left_semi")
        )
    return table.partitions_of(
        lookup_join(existing_df, keys_df, keys, "left_semi", shuffle=True)
    )


def exclude_existing_keys(
    existing_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join `df` to the keys in `existing_df`. These grow with the table, so they are never broadcast."""
    return df.join(
        existing_df.select(*keys).distinct().hint("merge"), list(keys), "left_anti"
    )
