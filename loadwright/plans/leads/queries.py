"""Entry points that run the lead jobs and reports on a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.times import start_of_day, timestamp
from loadwright.plans.leads import journeys, metrics, reports
from loadwright.sources.datasets import EXTRACT_DAY, load
from loadwright.sources.scratch import new_scratch_path
from loadwright.sources.tables import Table

FIRST_WEEK = date(2024, 7, 1)
FIRST_BUILD_DAY = date(2025, 2, 12)
LEVELS = [
    [],
    ["source_id"],
    ["country"],
    ["source_id", "country"],
    ["age_group", "gender"],
]


def _load_leads_and_persons(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "fact_leads"), load(spark, data_dir, "dim_persons")


def kpi_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the metrics table: six KPIs by week and month for all seven person attributes."""
    return metrics.build_metrics(
        *_load_leads_and_persons(spark, data_dir),
        new_scratch_path(spark, "lead-metrics")
    ).read()


def kpi_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the KPIs for each aggregation level in LEVELS, from the grand total to attribute pairs."""
    table = Table(spark, new_scratch_path(spark, "lead-levels"))
    table.overwrite(
        metrics.aggregate_kpi_levels(*_load_leads_and_persons(spark, data_dir), LEVELS)
    )
    return table.read()


def kpi_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six KPIs per campaign by day, quarter and year."""
    return metrics.compute_kpi_counts(
        *_load_leads_and_persons(spark, data_dir),
        ["acquisition_id"],
        ["day", "quarter", "year"]
    )


def kpi_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metrics as of FIRST_BUILD_DAY, then refresh them incrementally with the messages created since."""
    leads, persons = _load_leads_and_persons(spark, data_dir)
    is_new = F.coalesce(
        F.col("kafka_created") >= timestamp(start_of_day(FIRST_BUILD_DAY)), F.lit(False)
    )
    target_path = metrics.build_partitioned_metrics(
        leads.filter(~is_new), persons, new_scratch_path(spark, "lead-metrics")
    ).path
    table = metrics.refresh_periods(leads, persons, leads.filter(is_new), target_path)
    return metrics.read_with_refresh_flag(table).drop("aggregation_level")


def kpi_person_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metrics from one snapshot of the person dimension, then refresh them with the next."""
    leads, persons = _load_leads_and_persons(spark, data_dir)
    target_path = metrics.build_partitioned_metrics(
        leads, persons, new_scratch_path(spark, "lead-metrics")
    ).path
    table = metrics.refresh_persons(
        leads, persons, load(spark, data_dir, "dim_persons_next"), target_path
    )
    return metrics.read_with_refresh_flag(table).drop("aggregation_level")


def current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads by current status, per opening month and channel."""
    return journeys.count_by_current_status(*_load_leads_and_persons(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly time series per channel and country."""
    return reports.build_weekly_trend(
        *_load_leads_and_persons(spark, data_dir), FIRST_WEEK, EXTRACT_DAY
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and duration of lead status transitions."""
    return journeys.summarize_status_transitions(load(spark, data_dir, "fact_leads"))


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads opened, contacted and qualified within 30 days, per opening month and channel."""
    return journeys.build_funnel(*_load_leads_and_persons(spark, data_dir))


def person_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per month that match zero or multiple person rows."""
    return reports.audit_person_join(*_load_leads_and_persons(spark, data_dir))


def agent_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per month by their agent's area and status as of the message timestamp."""
    return reports.attribute_to_agents(
        load(spark, data_dir, "fact_leads"), load(spark, data_dir, "raw_sales_agent")
    )
