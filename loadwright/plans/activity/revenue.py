"""Gaming revenue reports for cash play, in euros."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.amounts import sum_euros, safe_divide, total
from loadwright.functions.times import month_start

AMOUNT_COLUMNS = ["bets", "wins", "ggr"]
# Rollup level names, indexed by how many of the grouping keys (month, setup, site) are rolled up.
ROLLUP_LEVELS = ["site", "setup", "month", "total"]


def _filter_cash_activity(activity: DataFrame) -> DataFrame:
    return activity.filter("is_cash").withColumn(
        "month_start", month_start("table_date")
    )


def compute_monthly_rollup(activity: DataFrame) -> DataFrame:
    """Aggregate players, rounds and amounts by month, setup and site, with subtotals and a grand total."""
    keys = ["month_start", "setup", "site_id"]
    # Pre-aggregate per player so that the rollup expands the player totals instead of the daily rows.
    by_player = _filter_cash_activity(activity).groupBy(*keys, "player_id")
    player_totals = by_player.agg(
        F.sum("rounds").alias("rounds"),
        *(F.sum(f"{name}_eur").alias(name) for name in AMOUNT_COLUMNS),
    )
    rollup = player_totals.rollup(*keys).agg(
        F.lit(ROLLUP_LEVELS)[F.bit_count(F.grouping_id())].alias("rollup_level"),
        F.count_distinct("player_id").alias("players"),
        total("rounds").alias("rounds"),
        *(sum_euros(name).alias(name) for name in AMOUNT_COLUMNS),
    )
    return rollup.select(
        "rollup_level",
        *keys,
        "players",
        "rounds",
        *AMOUNT_COLUMNS,
        safe_divide("ggr", "bets").alias("hold_rate"),
    )


def rank_top_games(activity: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` games by revenue per month and site, with their rank in the previous month.

    The window functions run on per-game aggregates, so their input scales with the catalogue, not activity volume.
    """
    game_activity = _filter_cash_activity(activity).filter(
        "site_id IS NOT NULL AND game_id IS NOT NULL"
    )
    game_totals = game_activity.groupBy("month_start", "site_id", "game_id").agg(
        sum_euros("ggr_eur").alias("ggr"),
        F.count_distinct("player_id").alias("players"),
    )
    rank_window = Window.partitionBy("month_start", "site_id").orderBy(
        F.desc("ggr"), "game_id"
    )
    game_window = Window.partitionBy("site_id", "game_id").orderBy("month_start")
    played_last_month = F.lag("month_start").over(game_window) == F.add_months(
        "month_start", -1
    )
    ranked = game_totals.withColumn(
        "game_rank", F.row_number().over(rank_window)
    ).withColumn(
        "previous_rank", F.when(played_last_month, F.lag("game_rank").over(game_window))
    )
    return ranked.filter(F.col("game_rank") <= top_n).select(
        "month_start",
        "site_id",
        "game_rank",
        "game_id",
        "ggr",
        "players",
        "previous_rank",
    )


def estimate_missing_euros(activity: DataFrame) -> DataFrame:
    """Estimate the euro value of cash activity that has local bets but no euro bets, per month and currency.

    Euro reports omit these rows. They are converted at the exchange rate implied by the day's other bets in
    that currency, falling back to the last known rate. unvalued_rows counts those with no rate yet.
    """
    is_missing = F.expr("bets IS NOT NULL AND bets_eur IS NULL")
    rate_filter = "FILTER (WHERE currency_id IS NOT NULL AND bets > 0 AND bets_eur > 0)"
    eur_sum, local_sum = (f"sum({name}) {rate_filter}" for name in ("bets_eur", "bets"))
    by_day = _filter_cash_activity(activity).groupBy(
        "currency_id", "month_start", "table_date"
    )
    daily_totals = by_day.agg(
        # Subtract the remainder first to truncate the rate to six decimals, since division would round it.
        F.expr(
            f"({eur_sum} - {eur_sum} % ({local_sum} * 0.000001)) / {local_sum} AS rate"
        ),
        F.count_if(is_missing).alias("missing_rows"),
        *(
            F.sum(F.when(is_missing, F.col(name))).alias(name)
            for name in AMOUNT_COLUMNS
        ),
    )
    # Forward-fill the rate. Each window partition has only one row per day.
    last_rate = F.last("rate", ignorenulls=True).over(
        Window.partitionBy("currency_id").orderBy("table_date")
    )
    by_month = (
        daily_totals.withColumn("rate", last_rate)
        .filter("missing_rows > 0")
        .groupBy("month_start", "currency_id")
    )
    return by_month.agg(
        F.sum("missing_rows").alias("missing_rows"),
        total(F.when(F.col("rate").isNull(), F.col("missing_rows"))).alias(
            "unvalued_rows"
        ),
        *(
            total(F.col(name) * F.col("rate")).cast("decimal(38,2)").alias(name)
            for name in AMOUNT_COLUMNS
        ),
    )
