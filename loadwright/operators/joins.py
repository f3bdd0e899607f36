"""Skew-aware joins that avoid sending all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import epoch_micros
from loadwright.operators.ordered import Ordering
from loadwright.operators.sizes import can_broadcast
from loadwright.operators.skew import HotKeys


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
    *,
    shuffle: bool = False,
) -> DataFrame:
    """Join `df` to a `lookup_df` of any size that has at most one row per key and matching key types.

    Lookup rows for hot keys (at most MAX_HOT_KEYS) are broadcast, so those keys are never
    shuffled; all other keys use a regular join. `how` is inner, left, left_semi or left_anti.
    Pass `hot_keys` to skip detection if they are already known.

    With `shuffle`, the regular join broadcasts neither side. Spark estimates size from compressed
    files, so it could otherwise broadcast far more data through the driver than it expects.
    """
    keys = list(keys)
    hot_keys = HotKeys.of(df, keys) if hot_keys is None else hot_keys
    regular_lookup = lookup_df.hint("merge") if shuffle else lookup_df
    if not hot_keys:
        return df.join(regular_lookup, keys, how)
    is_hot = hot_keys.include(keys)
    hot_joined = df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), keys, how
    )
    return hot_joined.unionByName(df.filter(~is_hot).join(regular_lookup, keys, how))


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to the keys in `batch_df` if only the batch can be broadcast; otherwise return `df` unchanged."""
    if can_broadcast(batch_df) and not can_broadcast(df):
        return df.join(
            F.broadcast(batch_df.select(*keys).distinct()), list(keys), "left_semi"
        )
    return df


def asof_join(
    df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    forward: bool = False,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add the struct `output_col`: the key's latest `states_df` row at or before each row's time, or null.

    With `forward`, match the earliest row at or after. Both sides are unioned into one timeline per
    key, avoiding a range join. Keys and times must be non-null and together unique on each side.
    If the inputs are expensive, pass the source of their keys and times as `origin` to sample for skew instead.
    """
    sort_key = -epoch_micros(time_col) if forward else epoch_micros(time_col)
    state = F.struct(*(column for column in states_df.columns if column not in keys))
    timeline = df.withColumns({"_tick": sort_key, "_is_row": F.lit(True)}).unionByName(
        states_df.select(
            *keys,
            time_col,
            sort_key.alias("_tick"),
            F.lit(False).alias("_is_row"),
            state.alias("_state"),
        ),
        allowMissingColumns=True,
    )
    ordering = Ordering.of(
        timeline if origin is None else origin.withColumn("_tick", sort_key),
        keys,
        ["_tick", "_is_row"],
    )
    filled = ordering.with_earlier(
        timeline,
        maxima={"_nearest": F.when(~F.col("_is_row"), F.struct("_tick", "_state"))},
    )
    return filled.filter("_is_row").select(
        *df.columns, F.col("_nearest._state").alias(output_col)
    )
