"""Gap detection for integer sequences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators.ordered import Ordering


def find_sequence_gaps(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return each key's ranges of missing numbers between its observed values.

    Numbers are packed into 64-bit bitmaps before the shuffle, which deduplicates them and shrinks
    dense sequences 64-fold. Output columns: the keys, gap_start and gap_end, both inclusive.
    """
    value = F.col(sequence_col).cast("bigint")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    bitmaps = (
        df.filter(value.isNotNull())
        .groupBy(*keys, F.shiftright(value, 6).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
    )
    bits = F.col("bits")
    run_starts = _decode_bitmap(bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1))))
    run_ends = _decode_bitmap(
        bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1)))
    )
    runs = bitmaps.select(
        *keys,
        F.inline(F.arrays_zip(run_starts, run_ends)).alias("run_start", "run_end")
    )
    ordering = Ordering.of(df.withColumn("run_start", value), keys, ["run_start"])
    lagged = ordering.with_previous(runs, {"previous_end": "run_end"})
    gaps = lagged.selectExpr(
        *keys, "previous_end + 1 AS gap_start", "run_start - 1 AS gap_end"
    )
    return gaps.filter("gap_start <= gap_end")


def _decode_bitmap(bits: Column) -> Column:
    """Decode the set bits into an ascending array of numbers, using the row's `word` index as the base."""
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda offset: F.bit_get(bits, offset) == 1
    )
    return F.transform(offsets, lambda offset: F.shiftleft("word", 6) + offset)
