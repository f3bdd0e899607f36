"""Verify that loads produce the same table when Spark retries failed tasks."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from loadwright.plans.agents.history import build_staging
from loadwright.plans.rounds.table import append_rounds
from loadwright.sources.datasets import load
from loadwright.sources.scratch import Scratch
from tests.support import to_multiset


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.repartition(2).mapInArrow(yield_then_fail_once, df.schema)


def test_salted_write_stores_rows_exactly_once_on_retry(
    spark, awkward_dir, as_if_large, target
):
    rounds_df = load(spark, awkward_dir, "staged_rounds")
    assert to_multiset(
        append_rounds(fail_first_task_attempt(rounds_df), target).read().collect()
    ) == to_multiset(rounds_df.collect())


def test_end_of_day_message_selection_is_stable_on_retry(spark, awkward_dir, target):
    raw_df = load(spark, awkward_dir, "raw_sales_agent")
    retried_table = build_staging(fail_first_task_attempt(raw_df), f"{target}/a")
    baseline_table = build_staging(raw_df, f"{target}/b")
    assert to_multiset(retried_table.read().collect()) == to_multiset(
        baseline_table.read().collect()
    )


def test_metrics_exclude_failed_task_attempts(spark):
    materialized_df, metrics = Scratch(spark).keep_and_measure(
        fail_first_task_attempt(spark.range(10)), rows=F.count("*")
    )
    assert materialized_df.count() == metrics["rows"] == 10
