"""Incremental updates to the daily agent history, with support for out-of-order messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.merges import rebuild_keys
from loadwright.plans.agents.history import compute_daily_history
from loadwright.plans.agents.messages import (
    quarantine_invalid_messages,
    parse_valid_messages,
)
from loadwright.sources.tables import Partitioning, Table

# Open periods share the null partition, so a batch without late messages rewrites only that partition.
BY_END_MONTH = Partitioning("end_month", "date_format(date_end, 'yyyyMM')", salts=16)


def merge_messages(landed: DataFrame, target: str) -> Table:
    """Merge a batch of landed rows into the history at `target`, with the same result as a full refresh.

    Only an agent's periods that end after its earliest day in the batch can change. They are
    recomputed together with the batch, which replaces a day's record, splits a period or closes
    the open period as needed. Rows with an invalid timestamp are quarantined. The merge is
    idempotent.
    """
    messages = parse_valid_messages(landed).withColumn(
        "date_end", F.lit(None).cast("date")
    )
    table = Table(landed.sparkSession, target, messages.schema, BY_END_MONTH)
    quarantine_invalid_messages(table, landed)
    rebuild_keys(
        table,
        messages.groupBy("id").agg(F.min("date_start").alias("earliest_day")),
        ["id"],
        lambda stored: compute_daily_history(stored.unionByName(messages)),
        condition=F.col("date_end").isNull()
        | (F.col("date_end") > F.col("earliest_day")),
        partitions=table.partitions_since(
            messages.selectExpr("date_start AS date_end")
        ),
    )
    return table
