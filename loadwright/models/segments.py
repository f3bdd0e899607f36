"""Player segmentation by active days, rounds played and amount bet."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.amounts import EURO_TOTAL_TYPE
from loadwright.sources.scratch import Scratch

MEASURES = ["active_days", "rounds", "bets"]


def compute_player_totals(activity: DataFrame) -> DataFrame:
    """Aggregate MEASURES per player, clamping at zero so that corrections cannot make a total negative."""
    by_player = activity.filter(F.col("player_id").isNotNull()).groupBy("player_id")
    return by_player.agg(
        F.count_distinct("table_date").alias("active_days"),
        F.greatest(F.sum("rounds"), F.lit(0)).alias("rounds"),
        F.greatest(F.sum("bets_eur"), F.lit(0)).cast(EURO_TOTAL_TYPE).alias("bets"),
    )


def segment_players(
    activity: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each player a segment, numbered in ascending order of activity.

    Runs k-means on the log-transformed, standardised MEASURES with `num_runs` seeds and keeps the
    lowest-cost model, because a single run can waste a cluster on one outlier.
    """
    log_measures = {name: F.log1p(name) for name in MEASURES}
    players, stats = Scratch(activity.sparkSession).keep_and_measure(
        compute_player_totals(activity),
        players=F.count("*"),
        **{f"{name}_mean": F.avg(col) for name, col in log_measures.items()},
        **{f"{name}_spread": F.stddev_pop(col) for name, col in log_measures.items()},
    )
    if not stats["players"]:
        return players.withColumn("segment", F.lit(0))
    scaled = [
        (col - stats[f"{name}_mean"]) / (stats[f"{name}_spread"] or 1.0)
        for name, col in log_measures.items()
    ]
    features_df = players.withColumn("features", array_to_vector(F.array(*scaled)))
    models = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.003).fit(features_df)
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    return best_model.transform(features_df).select(
        *players.columns, segment.cast("int").alias("segment")
    )
