"""The exported JSON documents as saves of calculations, and as one row per input."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.names import column_name
from loadwright.functions.times import month_start
from loadwright.operators.projections import with_columns_evaluated_once
from loadwright.plans.calculations.parsing import (
    FIXED_COLUMNS,
    MODIFIED,
    parse_documents,
)
from loadwright.sources.scratch import Scratch
from loadwright.sources.tables import Table

log = logging.getLogger(__name__)

# Placeholder for an input that was sent without a value.
UNKNOWN = "unknown"


class StagedDocuments(NamedTuple):
    """Parsed documents, split into valid saves (with their modification month) and invalid documents."""

    saves: DataFrame
    flawed: DataFrame
    flawed_count: int

    def quarantine(self, table: Table, seen_before: bool = True) -> None:
        """Write invalid documents to the 'quarantine' side table. If `seen_before`, skip those already there."""
        if self.flawed_count:
            log.warning(
                "%d documents are not usable; see %s/quarantine",
                self.flawed_count,
                table.path,
            )
            table.set_aside("quarantine", self.flawed, seen_before)


def read_documents(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read text files with one document per line, or delimited by `separator` for multiline documents."""
    return spark.read.text(path, lineSep=separator).toDF("json_string")


def parse_saves(documents: DataFrame, with_types: bool = False) -> DataFrame:
    """Return the id, timestamps and inputs of each well-formed document that has entries."""
    saves = (
        parse_documents(documents, with_types)
        .filter("flaw IS NULL AND has_entries")
        .select(*FIXED_COLUMNS, "inputs")
    )
    return with_columns_evaluated_once(saves, inputs=F.col("inputs"))


def explode_entries(saves: DataFrame) -> DataFrame:
    """Return one row per entry, with its save's id and timestamps, raw_name, value and input_name (its target column)."""
    entries_df = saves.select(*FIXED_COLUMNS, F.inline("inputs")).withColumnRenamed(
        "name", "raw_name"
    )
    return entries_df.withColumn("input_name", column_name(F.col("raw_name")))


def explode_entries_with_defaults(saves: DataFrame) -> DataFrame:
    """Return one row per entry with its raw name, replacing null values with UNKNOWN."""
    return explode_entries(saves).selectExpr(
        *FIXED_COLUMNS, "raw_name", f"coalesce(value, '{UNKNOWN}') AS value"
    )


def stage_documents(
    documents: DataFrame,
    scratch: Scratch,
    save_filter: Column | None = None,
    by_month: bool = False,
    refusal: Column | None = None,
) -> StagedDocuments:
    """Parse the documents once and materialize them in `scratch`, for jobs that read them several times.

    Every document is validated, but inputs are read and stored only for saves matching `save_filter`. `by_month`
    enables partition pruning on month. `refusal` gives an additional reason to reject a well-formed save, or null.
    """
    is_selected = F.col("has_entries") & (True if save_filter is None else save_filter)
    is_invalid = F.col("flaw").isNotNull()
    parsed_df = (
        parse_documents(documents, as_read=True)
        .filter(is_invalid | is_selected)
        .drop("has_entries")
    )
    if refusal is not None:
        parsed_df = with_columns_evaluated_once(
            parsed_df, inputs=F.col("inputs")
        ).withColumn("flaw", F.coalesce("flaw", refusal))
    parsed_df = parsed_df.withColumns(
        {
            "json_string": F.when(is_invalid, F.col("json_string")),
            "month": F.when(~is_invalid, month_start(MODIFIED)),
        }
    )
    staged_df, metrics = scratch.keep_and_measure(
        parsed_df, "month" if by_month else None, flawed=F.count("flaw")
    )
    return StagedDocuments(
        saves=staged_df.filter("month IS NOT NULL").select(
            *FIXED_COLUMNS, "inputs", "month"
        ),
        flawed=staged_df.filter("month IS NULL").select("json_string", "flaw"),
        flawed_count=metrics["flawed"],
    )
