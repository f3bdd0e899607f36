"""Skew-aware lag, lead and running aggregates that support keys too large for one task.

A regular window sends all rows of a key to one task. Here a hot key's rows are split into blocks, the
window runs within each block, and cross-block values are computed from one summary row per
block. Every other key is a single block, and without hot keys the plan is just a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from loadwright.functions.names import as_column
from loadwright.functions.times import epoch_micros
from loadwright.operators.skew import HotKeys

ColumnMapping = Mapping[str, Column | str]

BLOCK_COLUMN = "_block"
PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by non-null `keys` and sorted by `order`, which must be unique per key.

    The `hot` keys are split into blocks at the boundaries `cuts` on the first `order` column, which
    must be a non-null number or timestamp. Rows of hot keys are evaluated twice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys = HotKeys()
    cuts: Sequence[float] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Ordering":
        """Build an ordering for `df`, reusable for any data whose keys and first `order` column derive from it."""
        hot_keys = HotKeys.of(df, keys)
        return cls(
            keys,
            order,
            hot_keys,
            (
                hot_keys.cut_points(df, keys, _cast_to_double(df, order[0]))
                if hot_keys
                else ()
            ),
        )

    def with_previous(self, df: DataFrame, columns: ColumnMapping) -> DataFrame:
        """Add the value of each of `columns` from the key's previous row (lag)."""
        return self._with_neighbour(df, columns, F.lag, F.max_by)

    def with_next(self, df: DataFrame, columns: ColumnMapping) -> DataFrame:
        """Add the value of each of `columns` from the key's next row (lead)."""
        return self._with_neighbour(df, columns, F.lead, F.min_by)

    def with_earlier(
        self,
        df: DataFrame,
        *,
        counts: ColumnMapping | None = None,
        maxima: ColumnMapping | None = None,
    ) -> DataFrame:
        """Add running aggregates over the key's preceding rows, excluding the current row.

        `counts` are integers to sum, giving 0 in the first row; each also adds `<name>_total`, its
        sum over all of the key's rows. `maxima` are null in the first row.
        """
        counts, maxima = counts or {}, maxima or {}

        def build_running_aggs(
            window: WindowSpec, columns: ColumnMapping
        ) -> dict[str, Column]:
            preceding = window.rowsBetween(*PRECEDING_ROWS_FRAME)
            unbounded = window.rowsBetween(*UNBOUNDED_FRAME)
            return {
                **{
                    name: F.zeroifnull(F.sum(columns[name]).over(preceding))
                    for name in counts
                },
                **{
                    f"{name}_total": F.zeroifnull(F.sum(columns[name]).over(unbounded))
                    for name in counts
                },
                **{name: F.max(columns[name]).over(preceding) for name in maxima},
            }

        windowed = self.in_blocks(df).withColumns(
            build_running_aggs(self.inside_block, {**counts, **maxima})
        )
        if not self.hot:
            return windowed.drop(BLOCK_COLUMN)
        block_summaries = self.hot_blocks(self.in_blocks(df)).agg(
            *(F.sum(column).alias(name) for name, column in counts.items()),
            *(F.max(column).alias(name) for name, column in maxima.items()),
        )
        cross_block_aggs = build_running_aggs(
            self.across_blocks, {name: name for name in [*counts, *maxima]}
        )
        carried = F.col("carried")
        combined = {
            **{name: F.col(name) + F.zeroifnull(carried[name]) for name in counts},
            **{
                f"{name}_total": F.coalesce(carried[f"{name}_total"], f"{name}_total")
                for name in counts
            },
            **{name: F.greatest(name, carried[name]) for name in maxima},
        }
        return (
            self.with_carried(windowed, block_summaries, _to_struct(cross_block_aggs))
            .withColumns(combined)
            .drop(BLOCK_COLUMN, "carried")
        )

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Add a block ID column if there are hot keys. It is null for all other keys."""
        if not self.hot:
            return df
        with_sort_value = df.withColumn(
            "_place",
            F.when(self.hot.include(self.keys), _cast_to_double(df, self.order[0])),
        )
        bucketizer = Bucketizer(
            splits=sorted({-inf, 0.0, inf, *self.cuts}),
            inputCol="_place",
            outputCol=BLOCK_COLUMN,
        )
        return bucketizer.transform(with_sort_value).select(
            *df.columns, F.col(BLOCK_COLUMN).cast("int").alias(BLOCK_COLUMN)
        )

    @property
    def inside_block(self) -> WindowSpec:
        """The per-block window for the output of `in_blocks`."""
        return Window.partitionBy(
            *self.keys, *([BLOCK_COLUMN] if self.hot else [])
        ).orderBy(*self.order)

    def hot_blocks(self, blocked_df: DataFrame) -> GroupedData:
        """Group the rows of hot keys by key and block."""
        return blocked_df.filter(self.hot.include(self.keys)).groupBy(
            *self.keys, BLOCK_COLUMN
        )

    @property
    def across_blocks(self) -> WindowSpec:
        """The cross-block window for an aggregate of `hot_blocks`."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)

    def with_carried(
        self, blocked_df: DataFrame, block_summaries: DataFrame, value: Column
    ) -> DataFrame:
        """Join each block's `value` from `block_summaries` as the column `carried`, null for non-hot keys."""
        carried = block_summaries.select(
            *self.keys, BLOCK_COLUMN, value.alias("carried")
        )
        return blocked_df.join(carried, [*self.keys, BLOCK_COLUMN], "left").select(
            *blocked_df.columns, "carried"
        )

    def _with_neighbour(
        self,
        df: DataFrame,
        columns: ColumnMapping,
        offset_fn: Callable[..., Column],
        boundary_agg: Callable[..., Column],
    ) -> DataFrame:
        blocked_df, neighbour = self.in_blocks(df), F.col("_neighbour")
        windowed = blocked_df.withColumn(
            "_neighbour", offset_fn(_to_struct(columns)).over(self.inside_block)
        )
        if self.hot:
            boundaries = self.hot_blocks(blocked_df).agg(
                boundary_agg(_to_struct(columns), F.struct(*self.order)).alias("edge")
            )
            windowed = self.with_carried(
                windowed, boundaries, offset_fn("edge").over(self.across_blocks)
            )
            neighbour = F.coalesce(neighbour, "carried")
        return windowed.select(
            *df.columns, *(neighbour[name].alias(name) for name in columns)
        )


def _cast_to_double(df: DataFrame, col_name: str) -> Column:
    return (
        epoch_micros(col_name)
        if dict(df.dtypes)[col_name] == "timestamp_ntz"
        else F.col(col_name)
    ).cast("double")


def _to_struct(columns: ColumnMapping) -> Column:
    return F.struct(
        *(as_column(column).alias(name) for name, column in columns.items())
    )
