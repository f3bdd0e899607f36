"""Compare two tables using per-group checksums, without shuffling their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.names import quoted


def find_mismatched_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the `keys` of groups whose `columns` values differ between the two sides, counting duplicates.

    Each task shuffles only one count and one sum of 64-bit row hashes per group. Row order is ignored.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns)

    def hash_rows(df: DataFrame, sign: str) -> DataFrame:
        return df.selectExpr(
            *keys,
            f"{sign}1 AS size",
            f"{sign}CAST(xxhash64({hash_args}) AS decimal(28)) AS checksum",
        )

    by_key = hash_rows(left, "+").unionByName(hash_rows(right, "-")).groupBy(*keys)
    is_mismatch = (F.sum("size") != 0) | (F.sum("checksum") != 0)
    return by_key.agg(is_mismatch.alias("differs")).filter("differs").select(*keys)
