"""Churn prediction for recently active players."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.models.scoring import with_score
from loadwright.sources.scratch import Scratch


def score_churn(
    activity: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    training_snapshots: int = 4,
) -> DataFrame:
    """Predict the churn probability of players active in the `horizon_days` before `cutoff`.

    Churn means no activity in the `horizon_days` starting at `cutoff`. The model is trained on
    snapshots at earlier cutoffs, 14 days apart, whose labels were known by `cutoff`. Later rows
    only populate has_churned, for evaluation.
    """
    training_cutoffs = [
        cutoff - timedelta(days=horizon_days + 14 * i)
        for i in range(training_snapshots)
    ]
    snapshots = Scratch(activity.sparkSession).keep(
        _build_player_snapshots(activity, [cutoff, *training_cutoffs], horizon_days)
    )
    features_df = snapshots.withColumn("features", _build_features())
    is_current = F.col("cutoff") == cutoff
    scored = with_score(
        features_df.filter(~is_current),
        features_df.filter(is_current),
        "has_churned",
        penalty=1.0,
    )
    return scored.select("player_id", "idle_days", "has_churned", "score")


def _build_player_snapshots(
    activity: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time activity metrics and the churn label for each recently active player at each cutoff."""
    player_days = (
        activity.filter(F.col("player_id").isNotNull())
        .select("player_id", "table_date")
        .distinct()
    )
    age_days = F.datediff("cutoff", "table_date")
    days_before_cutoff = F.when(age_days > 0, age_days)
    by_snapshot = player_days.withColumn(
        "cutoff", F.explode(F.lit(list(cutoffs)))
    ).groupBy("player_id", "cutoff")
    return by_snapshot.agg(
        F.min(days_before_cutoff).alias("idle_days"),
        F.max(days_before_cutoff).alias("known_days"),
        F.count(days_before_cutoff).alias("active_days"),
        F.count_if(days_before_cutoff <= horizon_days).alias("recent_days"),
        (F.count_if(age_days.between(1 - horizon_days, 0)) == 0).alias("has_churned"),
    ).filter(F.col("idle_days") <= horizon_days)


def _build_features() -> Column:
    """Build log-scaled features: recency, tenure, frequency and visits missed at the player's usual visit rate."""
    visit_rate = F.col("active_days") / (F.col("known_days") - F.col("idle_days") + 14)
    count_columns = ["idle_days", "known_days", "active_days", "recent_days"]
    return array_to_vector(
        F.array(
            *map(F.log1p, count_columns),
            F.log(visit_rate),
            F.log1p(visit_rate * F.col("idle_days"))
        )
    )
