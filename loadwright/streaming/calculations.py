"""The stream of JSON calculations, into a wide table that grows a column with each new input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadwright.functions.names import quoted
from loadwright.operators.merges import rebuild_keys
from loadwright.plans.calculations import pivot
from loadwright.plans.calculations.documents import stage_documents
from loadwright.plans.calculations.parsing import FIXED_COLUMNS, OID
from loadwright.plans.calculations.table import FIXED_SCHEMA, add_input_columns
from loadwright.sources.scratch import Scratch
from loadwright.sources.tables import Marks, Partitioning, Table
from loadwright.streaming.feeds import FileFeed

# Each row retains its raw inputs because another save with the same millisecond timestamp may arrive later.
RAW_INPUTS = quoted(pivot.RAW_INPUTS)


def open_streamed_wide(
    spark: SparkSession, target: str, partitioning: Partitioning | None = None
) -> Table:
    return Table(
        spark,
        target,
        f"{FIXED_SCHEMA}, {RAW_INPUTS} array<struct<name: string, value: string>>",
        partitioning,
    )


def track_calculations(
    spark: SparkSession,
    feed: FileFeed,
    target: str,
    separator: str | None = None,
    buckets: int = 32,
) -> StreamingQuery:
    """Upsert one wide row per calculation, built only from its latest save. Older saves are ignored.

    Each batch reads and rewrites only the buckets containing its IDs, so set `buckets` high enough to keep each small.
    Invalid saves, such as those whose input names collide with a fixed column, are quarantined and the query continues.
    """
    documents = feed.lines(spark, separator).toDF("json_string")
    partitioning = Partitioning.by_hash(OID, buckets)
    return feed.load(
        documents,
        lambda: open_streamed_wide(spark, target, partitioning),
        _upsert_saves,
    )


def _upsert_saves(documents: DataFrame, table: Table, marks: Marks) -> None:
    with Scratch(table.spark) as scratch:
        staged = stage_documents(documents, scratch, refusal=pivot.rejection_reason())
        staged.quarantine(table, seen_before=False)
        add_input_columns(table, pivot.get_batch_columns(staged.saves))

        def merge_saves(existing_df: DataFrame) -> DataFrame:
            existing_saves_df = existing_df.selectExpr(
                *FIXED_COLUMNS, f"{RAW_INPUTS} AS inputs"
            )
            latest_df = pivot.get_latest_sparse_rows(
                existing_saves_df.unionByName(staged.saves.drop("month"))
            )
            return latest_df.selectExpr(
                *FIXED_COLUMNS,
                RAW_INPUTS,
                *pivot.build_cell_exprs(pivot.get_input_columns(existing_df.columns)),
            )

        keys_df = staged.saves.select(OID).distinct()
        affected_buckets = table.partitions_of(keys_df) if table.partitions else []
        rebuild_keys(
            table, keys_df, [OID], merge_saves, partitions=affected_buckets, marks=marks
        )
