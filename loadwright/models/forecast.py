"""Forecast daily active players per setup."""

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.sources.scratch import Scratch
from loadwright.sources.small import MAX_DAYS, collect_small


def forecast_players(
    activity: DataFrame, cutoff: date, horizon_days: int = 14, half_life_days: int = 14
) -> DataFrame:
    """Forecast each setup's daily active players from `cutoff` using earlier data, with actuals where available.

    The forecast is the setup's exponentially weighted level, with a half-life of `half_life_days`,
    times a weekday seasonality factor computed across all setups. Dates with no data at all are
    treated as missing and excluded; on other dates, a setup with no rows counts as 0.
    """
    date_col = F.col("table_date")
    counts = activity.groupBy("setup", date_col).agg(
        F.count_distinct("player_id").alias("players")
    )
    counts = Scratch(activity.sparkSession).keep(counts)
    daily_totals = counts.groupBy(date_col).agg(
        F.sum(F.when(F.col("setup").isNotNull(), F.col("players")).otherwise(0))
    )
    observed = dict(collect_small(daily_totals, MAX_DAYS, "days"))
    history = {
        day: players for day, players in sorted(observed.items()) if day < cutoff
    }

    factors = compute_weekday_factors(history)
    total_weight = sum(
        0.5 ** ((cutoff - day).days / half_life_days) * factors[day.weekday()]
        for day in history
    )
    weighted_players = F.col("players") * F.pow(
        0.5, F.datediff(F.lit(cutoff), date_col) / half_life_days
    )
    by_setup = counts.filter(F.col("setup").isNotNull() & (date_col < cutoff)).groupBy(
        "setup"
    )
    levels = by_setup.agg(
        (F.sum(weighted_players) / (total_weight or 1.0)).alias("level")
    )

    forecast_dates = [cutoff + timedelta(days=offset) for offset in range(horizon_days)]
    forecast_df = levels.withColumn(
        "table_date", F.explode(F.lit(forecast_dates))
    ).join(counts, ["setup", "table_date"], "left")
    return forecast_df.select(
        "setup",
        date_col.alias("forecast_date"),
        F.when(
            date_col.isin([d for d in forecast_dates if d in observed]),
            F.zeroifnull("players"),
        ).alias("actual_players"),
        F.round(F.col("level") * F.lit(factors)[F.weekday(date_col)], 6).alias(
            "forecast_players"
        ),
    )


def compute_weekday_factors(daily_counts: Mapping[date, int]) -> list[float]:
    """Return each weekday's mean divided by the overall mean, starting with Monday.

    Factors are smoothed towards 1 by adding one pseudo-observation at the overall mean.
    """
    overall_mean = fmean(daily_counts.values()) if daily_counts else 0.0
    if not overall_mean:
        return [1.0] * 7
    per_weekday = (
        [count for day, count in daily_counts.items() if day.weekday() == weekday]
        for weekday in range(7)
    )
    return [fmean([overall_mean, *counts]) / overall_mean for counts in per_weekday]
