"""Agent change history (SCD Type 2) and daily headcount."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.operators.calendars import compute_daily_running_totals
from loadwright.operators.ordered import Ordering
from loadwright.plans.agents.history import compute_daily_history
from loadwright.plans.agents.messages import (
    RECENCY_ORDER,
    get_latest_messages,
    parse_valid_messages,
)
from loadwright.sources.scratch import Scratch

UNTRACKED_COLUMNS = ["id", "date_start", *RECENCY_ORDER]
REPORTED_COLUMNS = ["status", "area", "dis_id"]


def compute_change_history(landed: DataFrame) -> DataFrame:
    """Collapse each agent's consecutive unchanged messages into versions, listing the fields changed by each."""
    messages = get_latest_messages(parse_valid_messages(landed), "id", "k_timestamp")
    tracked_columns = sorted(set(messages.columns) - set(UNTRACKED_COLUMNS))
    time_ordering = Ordering.of(parse_valid_messages(landed), ["id"], ["k_timestamp"])

    with_previous = time_ordering.with_previous(
        messages, {"before": F.struct(*tracked_columns)}
    )
    diff_sql = ", ".join(
        f"if({name} <=> before.{name}, NULL, '{name}')" for name in tracked_columns
    )
    changed_fields = F.when(
        F.col("before").isNotNull(), F.expr(f"concat_ws(',', {diff_sql})")
    )
    diffs = Scratch(landed.sparkSession).keep(
        with_previous.select(
            "id",
            "k_timestamp",
            *REPORTED_COLUMNS,
            changed_fields.alias("changed_fields"),
        )
    )

    is_new_version = ~F.col("changed_fields").eqNullSafe("")
    counts = {"position": F.lit(1), "versions": is_new_version.cast("int")}
    version_starts = time_ordering.with_earlier(diffs, counts=counts).filter(
        is_new_version
    )
    versions = time_ordering.with_next(
        version_starts, {"valid_to": "k_timestamp", "next_position": "position"}
    )
    return versions.select(
        "id",
        (F.col("versions") + 1).cast("int").alias("version_no"),
        F.col("k_timestamp").alias("valid_from"),
        "valid_to",
        *REPORTED_COLUMNS,
        (F.coalesce("next_position", "position_total") - F.col("position")).alias(
            "messages"
        ),
        "changed_fields",
    )


def compute_daily_headcount(
    landed: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count total and new agents per country and status at the end of each day."""
    is_first = (
        F.lag("date_start")
        .over(Window.partitionBy("id").orderBy("date_start"))
        .isNull()
    )
    periods = compute_daily_history(parse_valid_messages(landed)).withColumn(
        "joins", is_first.cast("int")
    )
    deltas = periods.selectExpr(
        "country",
        "status",
        """stack(3, date_start, 1, joins, date_add(date_start, 1), 0, -joins, date_end, -1, 0)
           AS (as_of_date, agents, new_agents)""",
    )
    measures = {name: F.col(name) for name in ("agents", "new_agents")}
    headcount = compute_daily_running_totals(
        deltas, ["country", "status"], "as_of_date", measures, start_date, end_date
    )
    return headcount.filter("agents > 0").select(
        "as_of_date", "country", "status", *measures
    )
