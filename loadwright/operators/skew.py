"""Detect hot keys that are too large for one task, and choose split points for them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.names import quoted
from loadwright.operators.sizes import estimate_input_bytes
from loadwright.sources.small import collect_small

# A key is hot if it reaches TASK_ROWS rows, or both HOT_KEY_ROWS rows and 1/MAX_HOT_KEYS of all rows.
TASK_ROWS = 2_000_000
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 5_000
# Expected number of sampled rows for a key with HOT_KEY_ROWS rows.
PROBE_HITS = 20
# Inputs below this size are not sampled: processing them in a single task is faster.
PROBED_BYTES = 2**20
# Target rows per block when splitting hot keys. Blocks grow if there would be more than MAX_BLOCKS.
BLOCK_ROWS = 2_000
MAX_BLOCKS = 20_000


@dataclass(frozen=True)
class HotKeys:
    """The hashes of at most MAX_HOT_KEYS hot keys, and their estimated total row count.

    These only determine a key's execution strategy and never affect results.
    """

    hashes: Sequence[int] = ()
    row_count: float = 0

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate the hot keys from a small sample of the key columns."""
        if estimate_input_bytes(rows) < PROBED_BYTES:
            return cls()
        fraction = min(1.0, PROBE_HITS / HOT_KEY_ROWS)
        sample = (
            rows.select(*keys)
            .sample(fraction=fraction, seed=0)
            .select(F.xxhash64(*keys).alias("key"))
        )
        frequent_keys = (
            sample.rollup("key")
            .count()
            .filter(F.col("count") >= HOT_KEY_ROWS * fraction)
        )
        key_counts = dict(frequent_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
        min_count = min(TASK_ROWS * fraction, key_counts.pop(None, 0) / MAX_HOT_KEYS)
        hot_key_counts = {
            key: count for key, count in key_counts.items() if count >= min_count
        }
        return cls(list(hot_key_counts), sum(hot_key_counts.values()) / fraction)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, keys: Sequence[str]) -> Column:
        """Return a predicate matching the hot keys. Requires at least one, and the same key types as were sampled."""
        return F.expr(
            f"xxhash64({', '.join(map(quoted, keys))}) IN ({', '.join(map(str, self.hashes))})"
        )

    def cut_points(
        self, rows: DataFrame, keys: Sequence[str], place: Column
    ) -> list[float]:
        """Sample values of `place` that split the hot keys' rows into small blocks, even in dense ranges."""
        fraction = min(1 / BLOCK_ROWS, MAX_BLOCKS / self.row_count)
        sample = (
            rows.filter(self.include(keys))
            .select(place.alias("place"))
            .sample(fraction=fraction, seed=1)
            .dropna()
        )
        return sorted(
            row.place
            for row in collect_small(sample.distinct(), 2 * MAX_BLOCKS, "cut points")
        )
