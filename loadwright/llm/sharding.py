"""Shuffle a corpus into shards with a two-pass external shuffle, using only built-in Spark functions.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. The concatenated buckets form a uniform permutation of all rows, which is split into shards.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loadwright.functions.names import named
from loadwright.llm.frames import row_key
from loadwright.sources.scratch import Scratch

# Estimated memory overhead per row, excluding its values.
ROW_BYTES = 128
# Caps the size of the broadcast table of bucket offsets. A corpus that would need more buckets gets larger ones.
MAX_BUCKETS = 2**20
BUCKETS_PER_TASK = 4


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in memory, counting numbers as eight bytes and other values by their size as strings."""
    sizes = (
        (
            F.lit(8)
            if isinstance(field.dataType, NumericType)
            else F.octet_length(named(field.name).cast("string"))
        )
        for field in df.schema
    )
    return F.aggregate(
        F.array(*sizes),
        F.lit(ROW_BYTES).cast("bigint"),
        lambda total, size: total + F.zeroifnull(size),
    )


def write_shuffled_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Write `docs` in random order to the new directory `path`, partitioned by shard, and return the written data.

    Adds `shard` (zero-based) and `slot`, the row's consecutive index within its shard. Shard sizes differ by at most
    one row. The order depends on the rows, the seed and `bucket_bytes`, but not on how the input is partitioned.

    Null text is treated as empty, and rows with null ids are shuffled like any other. Duplicate rows are preserved;
    if there are enough to overflow a bucket, rows are hashed by their input position instead. With fewer rows than
    shards, some shards have no directory. Empty input returns an empty DataFrame.
    """
    if shards < 1:
        raise ValueError("there is at least one shard")
    docs, scratch = docs.drop("shard", "slot"), Scratch(docs.sparkSession)
    num_rows, total_bytes = docs.agg(
        F.count("*"), F.sum(estimate_row_bytes(docs))
    ).first()
    num_buckets = min(MAX_BUCKETS, math.ceil((total_bytes or 1) / bucket_bytes))
    keyed = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    seeded_hash = F.xxhash64(F.lit(seed), "key").alias("draw")
    bucket = F.pmod(seeded_hash, F.lit(num_buckets)).alias("bucket")
    counts, largest_bucket = scratch.keep_and_measure(
        keyed.groupBy(bucket).count(), rows=F.max("count")
    )
    if (largest_bucket["rows"] or 0) > 2 * num_rows / num_buckets + 50:
        keyed = scratch.keep(keyed.withColumn("key", F.monotonically_increasing_id()))
        counts = scratch.keep(keyed.groupBy(bucket).count())
    offsets = counts.select(
        "bucket",
        (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias(
            "offset"
        ),
    )

    bucketed = keyed.select(bucket, seeded_hash, "doc").repartition(
        math.ceil(num_buckets / BUCKETS_PER_TASK), "bucket"
    )
    # Spark's shuffle() is Fisher-Yates. Each task uses a single seeded RNG, so sort its buckets and their rows
    # first to ensure that a retried task produces the same permutations.
    sorted_rows = bucketed.sortWithinPartitions("bucket", "draw")
    grouped = sorted_rows.groupBy("bucket").agg(F.collect_list("doc").alias("docs"))
    permuted = grouped.sortWithinPartitions("bucket").select(
        "bucket", F.shuffle("docs", seed).alias("docs")
    )
    indexed = permuted.join(F.broadcast(offsets), "bucket").select(
        "offset", F.posexplode("docs").alias("place", "doc")
    )
    indexed = indexed.selectExpr(
        "doc",
        "offset + place AS position",
        f"int(position * {shards} div {num_rows}) AS shard",
    )
    result = indexed.selectExpr(
        "doc.*",
        f"position - (shard * {num_rows}L + {shards - 1}) div {shards} AS slot",
        "shard",
    )
    result.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    return docs.sparkSession.read.schema(result.schema).parquet(path)
