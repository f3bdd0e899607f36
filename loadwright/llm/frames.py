"""Spark helpers shared by the operators: document column expressions, sampling and intermediate tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators.sizes import spread
from loadwright.sources.scratch import Scratch

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def row_key() -> Column:
    """Hash `doc_id` and `text` into a key that distinguishes different texts with a duplicate or null `doc_id`."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), text_bytes())


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Distribute rows across all cores and set a small Arrow batch size, unless the session already configures one."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return spread(df)


def sample_by_hash(df: DataFrame, key: str, row_count: int, limit: int) -> DataFrame:
    """Sample at most `limit` of the `row_count` rows by lowest hash of `key`, independent of partitioning."""
    hash_fraction = F.pmod(F.xxhash64(key), F.lit(2**53)) / 2**53
    return (
        df.filter(hash_fraction <= (1.2 * limit + 100) / max(row_count, 1))
        .orderBy(hash_fraction, key)
        .limit(limit)
    )


class IntermediateTables(Scratch):
    """Intermediate tables for a single job. Each step's shuffle files are cleaned up as soon as its table is written."""

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        conf = df.sparkSession.conf
        if conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
            return super().keep(df, partition_by)
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return super().keep(df, partition_by)
        finally:
            conf.unset(SHUFFLE_CLEANUP_SETTING)
