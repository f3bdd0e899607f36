"""Data quality checks on the union of the daily activity tables, where table_date identifies the source table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.amounts import sum_euros, total
from loadwright.functions.times import day_key, month_key, month_start
from loadwright.operators.calendars import build_calendar
from loadwright.plans.activity.export import LOOKBACK

# Predicates that flag invalid rows; a comparison with null is not a violation.
MEASURE_RULES = {
    "ggr_mismatch": "ggr <> bets - wins",
    "ggr_eur_mismatch": "ggr_eur <> bets_eur - wins_eur",
    "eur_missing": "bets IS NOT NULL AND bets_eur IS NULL",
    "bounce_over_played": "bounce_sessions > played_sessions",
    "mode_conflict": "is_cash = is_demo",
}


def audit_missing_days(
    activity: DataFrame, start: date, end: date, table_prefix: str = "fact_overview"
) -> DataFrame:
    """Report each expected daily table's row count and, if it is missing, the length of the gap it belongs to."""
    day = F.col("table_date")
    is_missing = F.col("row_count") == 0
    expected = build_calendar(
        activity.sparkSession, start, end, "table_date"
    ).withColumn("n", F.lit(0))
    actual = activity.filter(day.between(start, end)).select(day, F.lit(1).alias("n"))
    daily_counts = (
        actual.unionByName(expected).groupBy(day).agg(F.sum("n").alias("row_count"))
    )
    # Gaps and islands: date minus row number is constant within a run. The windows process one row per day.
    run_id = F.date_sub(
        day, F.row_number().over(Window.partitionBy(is_missing).orderBy(day))
    )
    run_length = F.count_if(is_missing).over(Window.partitionBy(is_missing, "run"))
    return daily_counts.withColumn("run", run_id).select(
        day,
        day_key(day).cast("int").alias("day_key"),
        F.concat(F.lit(f"{table_prefix}_"), day_key(day)).alias("table_name"),
        month_key(day).alias("file_month"),
        "row_count",
        is_missing.alias("is_missing"),
        run_length.cast("int").alias("missing_run"),
    )


def audit_measures(activity: DataFrame) -> DataFrame:
    """Count duplicate rows and violations of each of the MEASURE_RULES per month."""
    distinct_rows = activity.groupBy(*activity.columns).agg(
        F.count("*").alias("copies")
    )
    monthly_counts = distinct_rows.groupBy(
        month_start("table_date").alias("file_month")
    ).agg(
        F.sum("copies").alias("row_count"),
        *(
            total(F.when(F.expr(predicate), F.col("copies"))).alias(name)
            for name, predicate in MEASURE_RULES.items()
        ),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
    )
    return monthly_counts.withColumn("file_month", month_key("file_month"))


def late_rows(activity: DataFrame) -> DataFrame:
    """Count all rows and those arriving after the export's lookback window, per output month and activity month."""
    daily_totals = activity.groupBy("table_date", "rounds_date_id").agg(
        F.count("*").alias("n"), F.sum("bets_eur").alias("bets")
    )
    date_id = F.col("rounds_date_id")
    activity_date = F.when(
        date_id.between(10_000_000, 99_999_999),
        F.regexp_replace(
            date_id.cast("string"), r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"
        ).try_cast("date"),
    )
    lag_days = F.datediff("table_date", activity_date)
    by_month = daily_totals.groupBy(
        month_key("table_date").alias("file_month"),
        month_key(activity_date).alias("activity_month"),
    )
    return by_month.agg(
        F.sum("n").alias("row_count"),
        total(F.when(lag_days > LOOKBACK.days, F.col("n"))).alias("late_rows"),
        F.max(lag_days).alias("max_lag_days"),
        sum_euros("bets").alias("bets"),
    )
