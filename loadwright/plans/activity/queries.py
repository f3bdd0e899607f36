"""Entry points that run the activity jobs and reports on a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.plans.activity import audits, players, revenue
from loadwright.plans.activity.export import export_history, export_stale_months
from loadwright.plans.activity.outputs import (
    MonthlyOutputs,
    compute_control_totals,
    yyyymm,
)
from loadwright.sources.datasets import EXTRACT_DAY, load
from loadwright.sources.scratch import new_scratch_path
from loadwright.sources.shards import DaySlices

FIRST_DAY = date(2024, 9, 1)
LAST_EXPORT_DAY = date(2025, 1, 20)


def _load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "fact_overview")


def stale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as of LAST_EXPORT_DAY, re-export the stale months and return the control totals."""
    activity = _load_activity(spark, data_dir)
    outputs = MonthlyOutputs(new_scratch_path(spark, "activity-months"))
    initial_slices = DaySlices(
        activity.filter(F.col("table_date") <= LAST_EXPORT_DAY), "table_date"
    )
    export_history(initial_slices, outputs, FIRST_DAY, LAST_EXPORT_DAY)
    stale = export_stale_months(
        DaySlices(activity, "table_date"), outputs, FIRST_DAY, EXTRACT_DAY
    )
    return compute_control_totals(spark, outputs).withColumn(
        "was_stale", F.col("file_month").isin(list(map(yyyymm, stale)))
    )


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every expected daily table and flag those that an export would skip."""
    return audits.audit_missing_days(
        _load_activity(spark, data_dir), FIRST_DAY, EXTRACT_DAY
    )


def measure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistent measures, missing euro amounts and duplicate rows per month."""
    return audits.audit_measures(_load_activity(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the activity months in each monthly output and how late their rows arrived."""
    return audits.late_rows(_load_activity(spark, data_dir))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cash players, rounds and revenue by month, setup and site, with subtotals."""
    return revenue.compute_monthly_rollup(_load_activity(spark, data_dir))


def missing_euros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much the euro reports are understated due to missing euro amounts."""
    return revenue.estimate_missing_euros(_load_activity(spark, data_dir))


def top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten games by revenue per site and month."""
    return revenue.rank_top_games(_load_activity(spark, data_dir))


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player retention by monthly cohort."""
    return players.retention(_load_activity(spark, data_dir))


def rolling_actives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 30-day active player counts per setup."""
    return players.count_rolling_active_players(
        _load_activity(spark, data_dir), FIRST_DAY, EXTRACT_DAY
    )


def estimated_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HLL sketches and use them to estimate distinct players per period and site."""
    sketches = players.store_player_sketches(
        _load_activity(spark, data_dir), new_scratch_path(spark, "player-sketches")
    )
    return players.estimate_distinct_players(sketches.read())
