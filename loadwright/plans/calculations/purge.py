"""Removing from the wide table the calculations that the source has deleted, which no merge notices."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConstraintError
from loadwright.functions.times import start_of_day, timestamp
from loadwright.operators.merges import rebuild_keys, exclude_existing_keys
from loadwright.plans.calculations.parsing import MODIFIED, OID, parse_documents
from loadwright.plans.calculations.table import open_wide
from loadwright.sources.scratch import Scratch


def purge_deleted(
    documents: DataFrame, target: str, export_date: date, at_most: int | None = None
) -> int:
    """Remove the calculations whose id is in none of the `documents`, a full export, and return their number.

    A flawed document whose id can be read keeps its calculation, and so does a row modified on or
    after `exported_on`. To guard against an incomplete export, the run fails and changes nothing
    if more than `at_most` calculations would go.
    """
    table = open_wide(documents.sparkSession, target)
    last_modified_df = table.read().groupBy(OID).agg(F.max(MODIFIED).alias(MODIFIED))
    candidate_keys_df = last_modified_df.filter(
        F.col(MODIFIED) < timestamp(start_of_day(export_date))
    ).select(OID)
    with Scratch(table.spark) as scratch:
        deleted_keys_df = scratch.keep(
            exclude_existing_keys(parse_documents(documents), candidate_keys_df, [OID])
        )
        delete_count = deleted_keys_df.count()
        if at_most is not None and delete_count > at_most:
            raise ConstraintError(
                f"{delete_count} calculations are not in the export; at most {at_most} may be purged"
            )
        if delete_count:
            rebuild_keys(
                table,
                deleted_keys_df,
                [OID],
                lambda matched_df: matched_df.filter("false"),
            )
    return delete_count
