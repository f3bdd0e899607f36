"""Distinct player counts over time, both exact and estimated from stored HyperLogLog (HLL) sketches."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.amounts import sum_euros, safe_divide
from loadwright.functions.times import month_start, week_start
from loadwright.operators.calendars import compute_daily_running_totals
from loadwright.sources.tables import Table

# An HLL sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def retention(activity: DataFrame) -> DataFrame:
    """Return active players, retention rate and revenue per monthly cohort and months since first activity."""
    player_activity = activity.filter(F.col("player_id").isNotNull())
    monthly = player_activity.groupBy(
        "player_id", month_start("table_date").alias("month")
    ).agg(F.sum("ggr_eur").alias("ggr"))
    with_cohort = monthly.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("player_id"))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    by_cohort = with_cohort.groupBy("cohort_month", months_since)
    cohort_totals = by_cohort.agg(
        F.count("*").alias("active_players"), sum_euros("ggr").alias("ggr")
    )
    cohort_size = F.max("active_players").over(Window.partitionBy("cohort_month"))
    return cohort_totals.withColumn("cohort_players", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_players",
        "active_players",
        safe_divide("active_players", "cohort_players").alias("retention"),
        "ggr",
    )


def count_rolling_active_players(
    activity: DataFrame,
    start_date: date,
    end_date: date,
    window_sizes: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Return exact active player counts per setup and calendar day for each trailing window size, in days.

    A player counts from an active day until the window expires or their next active day, whichever is first.
    A running total of these start and end deltas gives the daily counts without exploding to a row per covered day.
    """
    player_days = activity.filter("setup IS NOT NULL AND player_id IS NOT NULL").select(
        "setup", "player_id", "table_date"
    )
    next_day = F.lead("table_date").over(
        Window.partitionBy("setup", "player_id").orderBy("table_date")
    )
    gap_days = F.least(F.datediff(next_day, "table_date"), F.lit(max(window_sizes)))
    gap_counts = (
        player_days.distinct()
        .withColumn("pause", gap_days)
        .groupBy("setup", "table_date", "pause")
        .count()
    )

    # The zero delta ensures that every setup's series begins on start_date.
    delta_exprs = [f"DATE '{start_date}', 0, 0L"]
    for size in window_sizes:
        delta_exprs += [
            f"table_date, {size}, count",
            f"date_add(table_date, least(pause, {size})), {size}, -count",
        ]
    deltas = gap_counts.selectExpr(
        "setup",
        f"stack({len(delta_exprs)}, {', '.join(delta_exprs)}) AS (activity_date, span, step)",
    )
    measures = {
        f"players_{size}d": F.when(F.col("span") == size, F.col("step")).otherwise(0)
        for size in window_sizes
    }
    return compute_daily_running_totals(
        deltas, ["setup"], "activity_date", measures, start_date, end_date
    )


def store_player_sketches(
    activity: DataFrame, target: str, days: Iterable[date] | None = None
) -> Table:
    """Store a row count and an HLL sketch of the players per day and site, refreshing only `days` if given."""
    table = Table(activity.sparkSession, target)
    should_refresh = (
        F.lit(True) if days is None else F.col("table_date").isin(list(days))
    )
    player_activity = activity.filter(
        "player_id IS NOT NULL AND site_id IS NOT NULL"
    ).filter(should_refresh)
    sketches = player_activity.groupBy("table_date", "site_id").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("player_id", SKETCH_BITS).alias("players"),
    )
    table.overwrite(
        sketches.unionByName(table.read().filter(~should_refresh))
        if table.exists
        else sketches
    )
    return table


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct players by day, week, month and all time, per site and overall."""
    day = F.col("table_date")
    periods = {
        "day": day,
        "week": week_start(day),
        "month": month_start(day),
        "all": F.lit(None).cast("date"),
    }
    period = F.explode(
        F.map_from_arrays(F.lit(list(periods)), F.array(*periods.values()))
    )
    keys = ["period_type", "period_date"]
    groups = sketches.select("*", period.alias(*keys)).groupingSets(
        [[*keys, "site_id"], keys], *keys, "site_id"
    )
    return groups.agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"),
    )
