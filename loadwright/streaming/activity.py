"""Stream daily activity tables into the monthly outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwright.plans.activity.outputs import MonthlyOutputs
from loadwright.sources.datasets import DAILY_ACTIVITY_SCHEMA
from loadwright.sources.tables import Marks, Table
from loadwright.streaming.feeds import FileFeed


def ingest_daily_tables(
    spark: SparkSession, feed: FileFeed, outputs: MonthlyOutputs
) -> StreamingQuery:
    """Append each daily table to its monthly output. Tables may arrive out of order.

    The feed path is a glob matching table directories whose names end in yyyyMMdd, such as
    's3a://lake/fact_overview_*'.
    """

    def append_batch(batch_df: DataFrame, table: Table, marks: Marks) -> None:
        table.write(clustered=batch_df, marks=marks)

    path = F.col("_metadata.file_path")
    day = F.right(F.substring_index(F.substring_index(path, "/", -2), "/", 1), F.lit(8))
    month = F.when(day.try_cast("int") >= 10_000_000, F.left(day, F.lit(6))).otherwise(
        F.raise_error(F.concat(path, F.lit(" is not in a daily table")))
    )
    return feed.load(
        outputs.as_stored(feed.rows(spark, DAILY_ACTIVITY_SCHEMA), month),
        lambda: outputs.open(spark),
        append_batch,
    )
