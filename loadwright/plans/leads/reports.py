"""Lead reports: weekly trends, person join quality and agent attribution."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.amounts import safe_divide, total
from loadwright.functions.times import month_start
from loadwright.operators.joins import asof_join
from loadwright.plans.agents.messages import get_latest_messages, parse_valid_messages
from loadwright.plans.leads.metrics import compute_partial_counts

WEEK = timedelta(weeks=1)
SERIES_KEYS = ["source_id", "country"]


def build_weekly_trend(
    leads: DataFrame, persons: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Count generated and qualified leads per channel, country and week.

    Includes the week-over-week change and rolling four-week totals. Both dates must be Mondays.
    A series whose messages all fall outside the range is still returned, filled with zeros.
    """
    if first_week.weekday() or last_week.weekday() or last_week < first_week:
        raise ValueError(
            f"{first_week} to {last_week} is no range from Monday to Monday"
        )
    in_range = F.col("week").between(first_week, last_week)
    counts = F.struct(
        total(F.when(in_range, F.col("count_leads_generated"))).alias("generated"),
        total(F.when(in_range, F.col("count_leads_qualified"))).alias("qualified"),
    )
    week_start = (
        F.when(in_range, F.col("week")).otherwise(first_week).alias("week_start")
    )
    weekly_df = (
        compute_partial_counts(leads, persons, SERIES_KEYS)
        .groupBy(*SERIES_KEYS, week_start)
        .agg(counts.alias("counts"))
    )
    # The collected map is bounded: each series has at most one entry per week in the range.
    counts_by_week = F.map_from_entries(
        F.collect_list(F.struct("week_start", "counts"))
    )
    series_df = weekly_df.groupBy(*SERIES_KEYS).agg(counts_by_week.alias("at"))
    week_counts = F.col("at")[F.col("week_start")]
    filled_df = series_df.withColumn(
        "week_start",
        F.explode(F.sequence(F.lit(first_week), F.lit(last_week), F.lit(WEEK))),
    )
    filled_df = filled_df.select(
        *SERIES_KEYS,
        "week_start",
        F.zeroifnull(week_counts["generated"]).alias("leads_generated"),
        F.zeroifnull(week_counts["qualified"]).alias("leads_qualified"),
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("week_start")
    return filled_df.withColumns(
        {
            "generated_change": F.col("leads_generated")
            - F.lag("leads_generated").over(series_window),
            "generated_4w": F.sum("leads_generated").over(
                series_window.rowsBetween(-3, 0)
            ),
            "qualified_4w": F.sum("leads_qualified").over(
                series_window.rowsBetween(-3, 0)
            ),
        }
    ).withColumn("qualified_rate_4w", safe_divide("qualified_4w", "generated_4w"))


def audit_person_join(leads: DataFrame, persons: DataFrame) -> DataFrame:
    """Count messages per month that match zero, one or multiple persons, and the joined rows the metrics use."""
    lead_counts_df = leads.groupBy(
        "person_id", month_start("kafka_created").alias("month_start")
    ).count()
    match_counts_df = persons.groupBy("person_id").agg(F.count("*").alias("matches"))
    message_count = F.col("count")
    has_id = F.col("person_id").isNotNull()
    is_unmatched = has_id & F.col("matches").isNull()
    by_month = lead_counts_df.join(match_counts_df, "person_id", "left").groupBy(
        "month_start"
    )
    return by_month.agg(
        total(message_count).alias("lead_rows"),
        total(F.when(~has_id, message_count)).alias("null_person"),
        total(F.when(is_unmatched, message_count)).alias("unknown_person"),
        total(F.when(F.col("matches") == 1, message_count)).alias("single_match"),
        total(F.when(F.col("matches") > 1, message_count)).alias("multiple_match"),
        total(message_count * F.coalesce("matches", F.lit(1))).alias("joined_rows"),
        F.count_if(is_unmatched).alias("unknown_ids"),
    )


def attribute_to_agents(leads: DataFrame, agent_messages: DataFrame) -> DataFrame:
    """Count lead messages per month by the agent's area and status as of each message's creation time."""
    lead_counts_df = leads.groupBy("agent_id", "kafka_created").agg(
        F.count("*").alias("lead_rows"),
        F.count_if(F.col("status") == "QUALIFIED").alias("qualified_rows"),
    )
    agent_history_df = get_latest_messages(
        parse_valid_messages(agent_messages), "id", "k_timestamp"
    ).selectExpr("id AS agent_id", "k_timestamp AS kafka_created", "area", "status")
    has_join_keys = F.col("agent_id").isNotNull() & F.col("kafka_created").isNotNull()
    origin_df = leads.select("agent_id", "kafka_created").union(
        parse_valid_messages(agent_messages).select("id", "k_timestamp")
    )
    joined_df = asof_join(
        lead_counts_df.filter(has_join_keys),
        agent_history_df,
        ["agent_id"],
        "kafka_created",
        "agent",
        origin=origin_df,
    )
    grouped = joined_df.unionByName(
        lead_counts_df.filter(~has_join_keys), allowMissingColumns=True
    ).groupBy(
        month_start("kafka_created").alias("month_start"),
        F.col("agent").isNotNull().alias("agent_found"),
        F.col("agent.area").alias("area"),
        F.col("agent.status").alias("agent_status"),
    )
    return grouped.agg(
        F.sum("lead_rows").alias("lead_rows"),
        F.sum("qualified_rows").alias("qualified_rows"),
        F.count_distinct("agent_id").alias("agents"),
    )
