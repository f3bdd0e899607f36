"""Reports on the inputs of the calculations: their names, types, values and changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.names import column_name
from loadwright.functions.times import month_start
from loadwright.operators.joins import prefilter_by_keys
from loadwright.operators.ordered import Ordering
from loadwright.plans.calculations.documents import (
    explode_entries,
    parse_saves,
    explode_entries_with_defaults,
)
from loadwright.plans.calculations.parsing import MODIFIED, OID
from loadwright.plans.calculations.pivot import get_latest_saves
from loadwright.sources.scratch import Scratch

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8%.
SKETCH_BITS = 14


def find_name_collisions(saves: DataFrame) -> DataFrame:
    """Find columns that multiple raw names normalize to, and count the saves in which those names collide.

    The colliding names are identified first, so usually only their entries are shuffled.
    """
    scratch = Scratch(saves.sparkSession)
    entries = explode_entries(scratch.keep(saves))
    names_by_column = (
        entries.select("input_name", "raw_name").distinct().groupBy("input_name")
    )
    raw_names = F.array_join(F.sort_array(F.collect_list("raw_name")), "|")
    collisions = names_by_column.agg(
        F.count("*").alias("spellings"), raw_names.alias("raw_names")
    )
    collisions = scratch.keep(collisions.filter("spellings > 1"))
    per_save = prefilter_by_keys(entries, collisions, ["input_name"]).groupBy(
        "input_name", OID, MODIFIED
    )
    per_column = per_save.agg(
        (F.min("raw_name") < F.max("raw_name")).alias("collides")
    ).groupBy("input_name")
    usage_counts = per_column.agg(
        F.count_distinct(OID).alias("oids"),
        F.count_if("collides").alias("colliding_saves"),
    )
    return collisions.join(usage_counts, "input_name")


def count_input_sets(saves: DataFrame) -> DataFrame:
    """The calculations per set of columns that their newest save fills."""
    latest_saves = get_latest_saves(
        Scratch(saves.sparkSession).keep(
            saves.withColumn("inputs", F.col("inputs.name"))
        )
    )
    per_save = latest_saves.select(
        OID, MODIFIED, F.explode("inputs").alias("raw_name")
    ).groupBy(OID, MODIFIED)
    input_columns = F.sort_array(F.collect_set(column_name(F.col("raw_name"))))
    return (
        per_save.agg(F.array_join(input_columns, ",").alias("column_list"))
        .groupBy("column_list")
        .agg(
            F.count("*").alias("calculations"),
            F.min(MODIFIED).alias("first_modified"),
            F.max(MODIFIED).alias("last_modified"),
        )
    )


def build_input_change_log(saves: DataFrame) -> DataFrame:
    """Return one row per change in an input's value, relative to the previous save containing that input."""
    saves = Scratch(saves.sparkSession).keep(saves)
    entries = explode_entries_with_defaults(saves).withColumnRenamed(
        MODIFIED, "changed_at"
    )
    keys = [OID, "raw_name"]
    ordering = Ordering.of(entries, keys, ["changed_at"])
    values = entries.groupBy(*keys, "changed_at").agg(F.min("value").alias("new_value"))
    lagged_df = ordering.with_previous(
        values, {"previous_saved_at": "changed_at", "old_value": "new_value"}
    )
    changes = lagged_df.filter("old_value <> new_value")
    return changes.select(
        OID, "raw_name", "changed_at", "previous_saved_at", "old_value", "new_value"
    )


def profile_inputs(documents: DataFrame) -> DataFrame:
    """Return each column's entry counts by JSON type and maximum string length, to show which columns could be typed."""
    count_conditions = {
        "null_values": "type = 'null'",
        "empty_strings": "type = 'string' AND value = ''",
        "other_strings": "type = 'string' AND value <> ''",
        "numbers": "type = 'number'",
        "booleans": "type = 'boolean'",
        "nested": "type = 'nested'",
    }
    per_column = explode_entries(parse_saves(documents, with_types=True)).groupBy(
        "input_name"
    )
    return per_column.agg(
        F.count("*").alias("entries"),
        F.count_distinct(OID).alias("oids"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
        F.expr("max(if(type = 'string', length(value), NULL)) AS max_string_length"),
    )


def estimate_input_cardinality(saves: DataFrame) -> DataFrame:
    """Per column and month, sketch estimates of its distinct values and calculations."""

    def estimate_distinct(name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))

    per_column_month = explode_entries(saves).groupBy(
        "input_name", month_start(MODIFIED).alias("month_start")
    )
    return per_column_month.agg(
        F.count("*").alias("entries"),
        estimate_distinct("value").alias("distinct_values"),
        estimate_distinct(OID).alias("distinct_oids"),
    )
