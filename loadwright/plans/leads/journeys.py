"""Lead status history and funnel analysis. Messages may be heavily skewed toward a single lead or person."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.amounts import safe_divide
from loadwright.functions.times import month_start, seconds_between
from loadwright.operators.joins import lookup_join
from loadwright.operators.ordered import Ordering
from loadwright.operators.quantiles import lower_median
from loadwright.plans.leads.metrics import STATUSES
from loadwright.sources.scratch import Scratch

TRANSITION_COLUMNS = ["from_status", "to_status"]


def filter_timestamped_messages(leads: DataFrame) -> DataFrame:
    """Return the messages that have both a lead id and a timestamp."""
    return leads.filter(
        F.col("lead_id").isNotNull() & F.col("kafka_created").isNotNull()
    )


def deduplicate_persons(persons: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row per person, resolving conflicts by taking the minimum of each attribute."""
    return persons.groupBy("person_id").agg(
        *(F.min(name).alias(name) for name in attributes)
    )


def count_by_current_status(leads: DataFrame, persons: DataFrame) -> DataFrame:
    """Count leads by latest status, grouped by the month of their first message and their latest person's channel."""
    latest_message = F.max(F.struct("kafka_created", "status", "person_id"))
    per_lead = (
        filter_timestamped_messages(leads)
        .groupBy("lead_id")
        .agg(F.min("kafka_created").alias("opened_at"), latest_message.alias("last"))
    )
    status = F.col("status")
    count_conditions = {
        "leads_generated": F.lit(True),
        **{f"leads_{name.lower()}": status == name for name in STATUSES},
        "leads_unknown": ~status.isin(STATUSES),
        "leads_without_status": status.isNull(),
    }
    return _count_by_channel(
        per_lead.select("opened_at", "last.status", "last.person_id"),
        persons,
        count_conditions,
    )


def build_funnel(
    leads: DataFrame,
    persons: DataFrame,
    conversion_window: timedelta = timedelta(days=30),
) -> DataFrame:
    """Count leads opened, then contacted, then qualified within `conversion_window`, per month and channel."""
    messages = filter_timestamped_messages(leads)
    event_time = F.col("kafka_created")

    def event_time_for(status: str) -> Column:
        return F.when(F.col("status") == status, event_time)

    opened_leads = (
        messages.filter("status = 'OPEN'")
        .groupBy("lead_id")
        .agg(F.min(event_time).alias("opened_at"))
    )
    in_window = event_time.between(
        F.col("opened_at"), F.col("opened_at") + F.lit(conversion_window)
    )
    per_lead = lookup_join(messages, opened_leads, ["lead_id"]).groupBy(
        "lead_id", "opened_at"
    )
    stages = per_lead.agg(
        F.min("person_id").alias("person_id"),
        F.min(F.when(in_window, event_time_for("CONTACTED"))).alias("first_contact"),
        F.max(F.when(in_window, event_time_for("QUALIFIED"))).alias(
            "last_qualification"
        ),
    )
    count_conditions = {
        "opened": F.lit(True),
        "contacted": F.col("first_contact").isNotNull(),
        "qualified": F.col("last_qualification") >= F.col("first_contact"),
    }
    return _count_by_channel(stages, persons, count_conditions).withColumn(
        "conversion", safe_divide("qualified", "opened")
    )


def _count_by_channel(
    per_lead: DataFrame, persons: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    """Count leads per month and channel, pre-aggregating by person and month to avoid join skew."""
    per_person = per_lead.groupBy(
        "person_id", month_start("opened_at").alias("opened_month")
    ).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    joined_df = per_person.join(
        deduplicate_persons(persons, ["source_id"]), "person_id", "left"
    )
    return joined_df.groupBy("opened_month", "source_id").agg(
        *(F.sum(name).alias(name) for name in conditions)
    )


def summarize_status_transitions(leads: DataFrame) -> DataFrame:
    """Return the frequency, distinct lead count and exact median wait for each pair of consecutive statuses."""
    status_events = (
        filter_timestamped_messages(leads)
        .filter(F.col("status").isNotNull())
        .select("lead_id", "kafka_created", "status")
    )
    ordering = Ordering.of(status_events, ["lead_id"], ["kafka_created", "status"])
    lagged_df = ordering.with_previous(
        status_events.distinct(), {"from_status": "status", "since": "kafka_created"}
    )
    transitions = Scratch(leads.sparkSession).keep(
        lagged_df.filter(F.col("since").isNotNull()).select(
            "lead_id",
            "from_status",
            F.col("status").alias("to_status"),
            seconds_between("since", "kafka_created").alias("wait"),
        )
    )
    counts = transitions.groupBy(*TRANSITION_COLUMNS).agg(
        F.count("*").alias("transitions"), F.count_distinct("lead_id").alias("leads")
    )
    share = safe_divide(
        "transitions", F.sum("transitions").over(Window.partitionBy("from_status"))
    )
    medians = lower_median(
        transitions, TRANSITION_COLUMNS, "wait", "median_wait_seconds"
    )
    return counts.withColumn("transition_share", share).join(
        medians, TRANSITION_COLUMNS
    )
