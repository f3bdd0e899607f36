"""Choose execution strategies based on input size. These choices never affect results."""

from pyspark.sql import DataFrame, SparkSession

# Below this much stored data per core, a scan may have fewer Parquet row groups than there are cores.
BYTES_PER_CORE = 8 * 2**20
# Slightly below Spark's default auto-broadcast join threshold.
BROADCAST_BYTES = 8 * 2**20


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the source file size of `rows` without running a job. An unknown size yields a very large value."""
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is small enough to broadcast. It must be no larger than its source data."""
    return estimate_input_bytes(rows) < BROADCAST_BYTES


def get_bytes_per_task(spark: SparkSession, total: int) -> int:
    """Return `total` bytes divided by the core count, clamped to the AQE minimum and advisory partition sizes."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    min_bytes = parse_bytes(
        spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    )
    max_bytes = parse_bytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    return max(
        min_bytes, min(total // spark.sparkContext.defaultParallelism, max_bytes)
    )


def spread(rows: DataFrame, *, as_read: bool = False) -> DataFrame:
    """Repartition a small input across all cores, before work that costs much more per row than a shuffle.

    Set `as_read` if `rows` comes straight from a scan; the shuffle is then skipped given at least one file per core.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimate_input_bytes(rows) >= num_cores * BYTES_PER_CORE or (
        as_read and len(rows.inputFiles()) >= num_cores
    ):
        return rows
    return rows.repartition(num_cores)
