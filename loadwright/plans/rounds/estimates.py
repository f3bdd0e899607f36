"""Approximate statistics over all rounds, using sketches to shuffle summaries instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import to_date
from loadwright.operators.sizes import can_broadcast
from loadwright.sources.scratch import Scratch

STAKE_MEASURES = ["total_bet", "win"]


def estimate_stake_quantiles(
    source_df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate bet and win percentiles per tenant, with a relative rank error of at most `rank_error`."""
    amounts_df = source_df.unpivot(
        "tenant", STAKE_MEASURES, "measure_name", "amount"
    ).filter(F.col("amount").isNotNull())
    amounts_df = amounts_df.withColumn("rounded", F.col("amount").cast("double"))
    quantiles_expr = F.percentile_approx(
        "rounded", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    summary_df = amounts_df.groupBy("tenant", "measure_name").agg(
        F.count("*").alias("value_count"), quantiles_expr.alias("at")
    )
    quantiles_df = summary_df.select(
        "tenant",
        "measure_name",
        "value_count",
        F.inline(F.arrays_zip(F.lit(list(percentiles)), "at")).alias(
            "percent_level", "rounded"
        ),
    )
    # The sketch operates on doubles, so a second pass recovers the exact amount for each estimate.
    quantiles_df = Scratch(source_df.sparkSession).keep(quantiles_df)
    join_keys = ["tenant", "measure_name", "rounded"]
    if can_broadcast(quantiles_df):
        amounts_df = amounts_df.join(F.broadcast(quantiles_df), join_keys, "left_semi")
    return quantiles_df.join(
        amounts_df.groupBy(*join_keys).agg(F.min("amount").alias("estimate")), join_keys
    ).select("tenant", "measure_name", "percent_level", "value_count", "estimate")


def find_heavy_hitter_sessions(
    source_df: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every session with at least `min_share` of a day's rounds, and none with less than half that share.

    The daily frequent-items sketch has an error of at most `min_share / 5`, so a threshold of
    `0.75 * min_share` separates the two groups.
    """
    max_items_tracked = round(20 / min_share)
    rounds_df = source_df.filter(
        F.col("session_id").isNotNull() & F.col("created_at").isNotNull()
    )
    top_k = F.call_function(
        "approx_top_k",
        F.hex("session_id"),
        F.lit(round(2 / min_share)),
        F.lit(max_items_tracked),
    )
    daily_df = rounds_df.groupBy(to_date("created_at").alias("round_date")).agg(
        F.count("*").alias("day_rounds"), top_k.alias("largest")
    )
    sessions_df = daily_df.select(
        "round_date",
        "day_rounds",
        F.inline("largest").alias("session_id", "estimated_rounds"),
    )
    return sessions_df.filter(
        F.col("estimated_rounds") >= 0.75 * min_share * F.col("day_rounds")
    ).select("round_date", "session_id", "day_rounds", "estimated_rounds")
