"""Entry points that run the calculation jobs and reports on a directory of extracts.

Merges run against a copy of calculation_inputs in the shared scratch directory and return the
result unpivoted to one row per cell.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.calendars import DAY
from loadwright.plans.calculations import audits, merge, pivot, reports
from loadwright.plans.calculations.changes import read_change_feed
from loadwright.plans.calculations.documents import parse_saves
from loadwright.plans.calculations.last_values import (
    build_long,
    build_wide,
    build_split_report,
)
from loadwright.plans.calculations.parsing import FIXED_COLUMNS
from loadwright.plans.calculations.purge import purge_deleted
from loadwright.plans.calculations.table import create_wide_from_rows, open_wide
from loadwright.plans.calculations.validation import validate_documents
from loadwright.plans.modes import Mode
from loadwright.sources.datasets import EXTRACT_DAY, load
from loadwright.sources.scratch import new_scratch_path

FIRST_DAY = date(2024, 11, 1)
REPAIR_DAYS = (date(2024, 12, 1), date(2025, 1, 10))
FEED_RUNS = [
    (FIRST_DAY, date(2025, 1, 31)),
    (date(2025, 1, 20), EXTRACT_DAY),
    (date(2025, 1, 20), EXTRACT_DAY),
]
SHOWN_INPUTS = [
    "product",
    "channel",
    "sum_insured",
    "driver_age",
    "post__code",
    "telematics_score",
]


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "calculations")


def _load_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_saves(_load_documents(spark, data_dir))


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "calculation_inputs")


def _create_working_copy(spark: SparkSession, data_dir: str) -> str:
    return create_wide_from_rows(
        _wide(spark, data_dir), new_scratch_path(spark, "calculation-inputs")
    ).path


def _merged(
    spark: SparkSession, data_dir: str, mode: Mode, start: date, end: date | None = None
) -> DataFrame:
    target_path = _create_working_copy(spark, data_dir)
    merge.merge_calculations(
        _load_documents(spark, data_dir),
        target_path,
        mode=mode,
        start=start,
        end=end,
        today=EXTRACT_DAY,
    )
    return pivot.unpivot_wide(open_wide(spark, target_path).read())


def merge_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all saves since the last merge and return the wide table, unpivoted."""
    return _merged(spark, data_dir, Mode.AUTO, FIRST_DAY)


def merge_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the saves in the REPAIR_DAYS range and return the wide table, unpivoted."""
    return _merged(spark, data_dir, Mode.RANGE, *REPAIR_DAYS)


def merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental merge and return one row with its status, new columns, quarantined count and final row count."""
    documents = _load_documents(spark, data_dir)
    target_path = _create_working_copy(spark, data_dir)
    report = merge.merge_calculations(
        documents, target_path, mode=Mode.AUTO, start=FIRST_DAY, today=EXTRACT_DAY
    )
    merged_df = open_wide(spark, target_path).read()
    return merged_df.agg(
        F.lit(report.status).alias("status"),
        F.lit(",".join(report.new_columns)).alias("new_columns"),
        F.lit(report.quarantined).cast("bigint").alias("quarantined"),
        F.count("*").alias("rows_after"),
    )


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each date range in FEED_RUNS and return the rows actually written, with their changed columns."""
    documents = _load_documents(spark, data_dir)
    target_path = _create_working_copy(spark, data_dir)
    for run_no, (start, end) in enumerate(FEED_RUNS, 1):
        merge.merge_calculations(
            documents, target_path, mode=Mode.RANGE, start=start, end=end, run_no=run_no
        )
    return read_change_feed(open_wide(spark, target_path)).drop("batch_no")


def purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids and times in the wide table after the calculations that the source has deleted were removed."""
    target_path = _create_working_copy(spark, data_dir)
    purge_deleted(_load_documents(spark, data_dir), target_path, EXTRACT_DAY)
    return open_wide(spark, target_path).read().select(*FIXED_COLUMNS)


def backfill_in_two_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two months, resume to completion in a second run, and return the wide table's populated cells."""
    documents = _load_documents(spark, data_dir)
    target_path = new_scratch_path(spark, "calculation-inputs")
    merge.backfill_calculations(
        documents, target_path, FIRST_DAY, EXTRACT_DAY, max_months=2
    )
    merge.backfill_calculations(documents, target_path, FIRST_DAY, EXTRACT_DAY)
    return pivot.filled_cells(open_wide(spark, target_path).read())


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge of the REPAIR_DAYS range."""
    window = merge.MergeWindow(REPAIR_DAYS[0], REPAIR_DAYS[1] + DAY)
    return audits.preview_merge(
        _load_saves(spark, data_dir), _wide(spark, data_dir), window
    )


def last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the long-format table of the last saved value of every input."""
    return build_long(
        _load_documents(spark, data_dir), new_scratch_path(spark, "last-values")
    ).read()


def last_values_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored wide form of the last values, showing the calculations that split over several rows."""
    table = build_wide(
        _load_documents(spark, data_dir), new_scratch_path(spark, "last-values-wide")
    )
    return build_split_report(table.read(), SHOWN_INPUTS)


def document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into usable and quarantined, and return the counts per validation outcome."""
    return validate_documents(
        _load_documents(spark, data_dir), new_scratch_path(spark, "checked-documents")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the next batch's inputs with the wide table's columns."""
    wide_df = _wide(spark, data_dir)
    return audits.detect_schema_drift(
        _load_saves(spark, data_dir),
        wide_df,
        merge.get_auto_window(wide_df, FIRST_DAY, EXTRACT_DAY),
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw input names that normalize to the same column name."""
    return reports.find_name_collisions(_load_saves(spark, data_dir))


def input_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calculations per set of inputs that they currently carry."""
    return reports.count_input_sets(_load_saves(spark, data_dir))


def input_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change log for every input."""
    return reports.build_input_change_log(_load_saves(spark, data_dir))


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types and lengths of every input's values."""
    return reports.profile_inputs(_load_documents(spark, data_dir))


def input_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated distinct values and calculations per input and month."""
    return reports.estimate_input_cardinality(_load_saves(spark, data_dir))


def target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calculations that are missing, outdated, doubled or gone from the source."""
    return audits.audit_target(_load_saves(spark, data_dir), _wide(spark, data_dir))


def wrong_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored cells that do not match the save they were loaded from."""
    return audits.find_mismatched_cells(
        _load_saves(spark, data_dir), _wide(spark, data_dir)
    )
