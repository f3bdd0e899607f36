"""Entry points that run the agent jobs and reports on a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadwright.plans.agents import audits, changes, history, networks
from loadwright.sources.datasets import EXTRACT_DAY, load
from loadwright.sources.scratch import new_scratch_path

FIRST_DAY = date(2024, 7, 1)


def _load_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_sales_agent")


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the staging table: the latest records per agent, partition and day, with start and end dates."""
    return history.build_staging(
        _load_raw_messages(spark, data_dir), new_scratch_path(spark, "agent-staging")
    ).read()


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the history table: one record per agent and day, valid until the agent's next record."""
    return history.build_daily_history(
        _load_raw_messages(spark, data_dir), new_scratch_path(spark, "agent-history")
    ).read()


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the snapshot of each agent's current record."""
    return history.build_snapshot(
        _load_raw_messages(spark, data_dir), new_scratch_path(spark, "agent-snapshot")
    ).read()


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's version history, with a new version only when a tracked field changes."""
    return changes.compute_change_history(_load_raw_messages(spark, data_dir))


def daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count agents per country and status at the end of each day."""
    return changes.compute_daily_headcount(
        _load_raw_messages(spark, data_dir), FIRST_DAY, EXTRACT_DAY
    )


def repeated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (agent, day) pairs with multiple rows in the staging table, with a flag for each cause."""
    return audits.find_duplicate_agent_days(_load_raw_messages(spark, data_dir))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, missing offsets and out-of-order messages per topic partition."""
    return audits.audit_offsets(_load_raw_messages(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the agent ids that belong to the same entity."""
    return networks.find_identity_clusters(_load_raw_messages(spark, data_dir))


def distributor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each agent's root distributor and flag chains that lead to a cycle."""
    return networks.resolve_distributor_chains(_load_raw_messages(spark, data_dir))
