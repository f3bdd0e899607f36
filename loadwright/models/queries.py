"""Entry points that run the models on a directory of extracts, holding out the last weeks for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from loadwright.models.churn import score_churn
from loadwright.models.forecast import forecast_players
from loadwright.models.qualification import score_leads
from loadwright.models.recommendations import recommend_games
from loadwright.models.segments import segment_players
from loadwright.plans.rounds.table import with_hex_ids
from loadwright.sources.datasets import load

LEAD_CUTOFF = date(2025, 1, 1)
RECOMMENDATION_CUTOFF = date(2025, 2, 1)
CHURN_CUTOFF = date(2025, 2, 3)
FORECAST_CUTOFF = date(2025, 2, 18)


def lead_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualification probability of each labelled lead opened on or after LEAD_CUTOFF."""
    return score_leads(
        load(spark, data_dir, "fact_leads"),
        load(spark, data_dir, "dim_persons"),
        LEAD_CUTOFF,
    )


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recently active player's probability of being inactive for four weeks from CHURN_CUTOFF."""
    return score_churn(load(spark, data_dir, "fact_overview"), CHURN_CUTOFF)


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player to one of four segments."""
    return segment_players(load(spark, data_dir, "fact_overview"))


def game_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed games per player, based on activity before RECOMMENDATION_CUTOFF."""
    return recommend_games(
        load(spark, data_dir, "fact_overview").filter(
            F.col("table_date") < RECOMMENDATION_CUTOFF
        )
    )


def activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each setup's daily active players for the 14 days starting at FORECAST_CUTOFF."""
    return forecast_players(load(spark, data_dir, "fact_overview"), FORECAST_CUTOFF)
