"""Lead metrics: six status counts by week and by month for each combination of person attributes."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.times import in_date_range, period_start
from loadwright.operators.skew import HotKeys
from loadwright.sources.scratch import Scratch
from loadwright.sources.tables import Partitioning, Table

ATTRIBUTES = [
    "acquisition_id",
    "source_id",
    "country",
    "nationality",
    "age_group",
    "gender",
    "locale",
]
STATUSES = ["OPEN", "CONTACTED", "QUALIFIED", "UNQUALIFIED"]

# Maps each KPI to the SQL predicate that selects its messages. A null status does not count as unknown.
KPIS = {
    "count_leads_generated": "true",
    **{f"count_leads_{status.lower()}": f"status = '{status}'" for status in STATUSES},
    "count_unknown": f"status NOT IN {tuple(STATUSES)}",
}

# Time grains of the metrics table, stored as period_type 'year-week' and 'year-month'.
PERIODS = ("week", "month")
PERIOD_COLUMNS = ["period_type", "period_date"]
LONGEST_PERIOD = timedelta(days=31)
# Maximum number of weeks that can start in one month.
WEEKS_PER_MONTH = 5

# Dashboards filter on this label to select the aggregation level with all seven attributes.
FULL_AGGREGATION_LEVEL = "kpiName, aggregationLevel, periodType, date, acquisitionId, sourceId, country, nationality, ageGroup, gender, locale"
# Estimated uncompressed size of a metrics row: the label above plus eight bytes for each other column.
ROW_BYTES = len(FULL_AGGREGATION_LEVEL) + 8 * len(
    ["kpi_name", "kpi_value", *PERIOD_COLUMNS, *ATTRIBUTES]
)

BY_PERIOD = Partitioning("period", "concat_ws('_', period_type, period_date)")
# Key in `Table.marks` that lists the partitions recomputed by the last refresh.
REFRESHED_PERIODS = "refreshed_periods"

LayoutTransform = Callable[[DataFrame], DataFrame] | None


def compute_partial_counts(
    leads: DataFrame,
    persons: DataFrame,
    attributes: Sequence[str],
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Return partial counts with period start dates, attributes and one column per KPI (null if no message matches).

    A message is counted once per matching person row, or once with null attributes if unmatched.
    To limit join skew, messages are pre-aggregated to one row per person and period, and duplicate
    person rows for hot keys are collapsed into a multiplier.
    """
    per_person = leads.groupBy("person_id", *_period_starts(periods)).agg(
        *(
            F.expr(f"sum(int(lead_id IS NOT NULL)) FILTER (WHERE {predicate}) AS {kpi}")
            for kpi, predicate in KPIS.items()
        )
    )
    return per_person.join(
        _preaggregate_hot_persons(persons, attributes), "person_id", "left"
    ).selectExpr(
        *periods,
        *attributes,
        *(f"{kpi} * coalesce(copies, 1) AS {kpi}" for kpi in KPIS),
    )


def compute_kpi_counts(
    leads: DataFrame,
    persons: DataFrame,
    attributes: Sequence[str],
    periods: Sequence[str] = PERIODS,
    arrange: LayoutTransform = None,
    partial: bool = False,
) -> DataFrame:
    """Return a numeric kpi_value for each combination of KPI, period and attributes that has messages.

    `periods` may include day, week, month, quarter and year. `arrange` can filter or repartition the counts
    before the unpivot, when there are up to six times fewer rows. With `partial`, a count may be split
    across multiple rows, which saves a shuffle when the caller aggregates them again anyway.
    """
    counts = _explode_periods(
        compute_partial_counts(leads, persons, attributes, periods), periods
    )
    if not partial:
        counts = counts.groupBy(*PERIOD_COLUMNS, *attributes).agg(*_kpi_sums())
    return _unpivot_kpis(arrange(counts) if arrange else counts)


def to_metrics_schema(counts: DataFrame) -> DataFrame:
    """Convert counts to the metrics table schema, which stores kpi_value as a string."""
    level = F.lit(FULL_AGGREGATION_LEVEL).alias("aggregation_level")
    return counts.select(
        "kpi_name",
        F.col("kpi_value").cast("string"),
        level,
        *PERIOD_COLUMNS,
        *ATTRIBUTES,
    )


def build_kpi_matrix(
    leads: DataFrame,
    persons: DataFrame,
    arrange: LayoutTransform = None,
    partial: bool = False,
) -> DataFrame:
    """Compute the metrics table from one scan of each input instead of one per KPI and period type."""
    return to_metrics_schema(
        compute_kpi_counts(leads, persons, ATTRIBUTES, arrange=arrange, partial=partial)
    )


def aggregate_kpi_levels(
    leads: DataFrame, persons: DataFrame, levels: Sequence[Sequence[str]]
) -> DataFrame:
    """Aggregate the KPIs over multiple grouping sets of attributes; the empty set is labeled 'total'."""
    attributes = [name for name in ATTRIBUTES if any(name in level for level in levels)]
    label = F.lit(None)
    for level in levels:
        grouping_mask = sum(
            1 << bit
            for bit, name in enumerate(reversed(attributes))
            if name not in level
        )
        label = F.when(
            F.grouping_id() == grouping_mask, ", ".join(level) or "total"
        ).otherwise(label)
    base_counts = (
        compute_partial_counts(leads, persons, attributes)
        .groupBy(*PERIODS, *attributes)
        .agg(*_kpi_sums())
    )
    groups = _explode_periods(base_counts).groupingSets(
        [[*PERIOD_COLUMNS, *level] for level in levels], *PERIOD_COLUMNS, *attributes
    )
    counts = _unpivot_kpis(groups.agg(label.alias("aggregation_level"), *_kpi_sums()))
    return counts.select(
        "aggregation_level", "kpi_name", *PERIOD_COLUMNS, *attributes, "kpi_value"
    )


def build_metrics(
    leads: DataFrame, persons: DataFrame, target_path: str, view_name: str | None = None
) -> Table:
    """Fully overwrite the metrics table at `target_path` and publish it in the catalog as `view_name`."""
    table = Table(leads.sparkSession, target_path).publish_as(view_name)
    table.overwrite(build_kpi_matrix(leads, persons))
    return table


def open_partitioned_metrics(spark: SparkSession, target_path: str) -> Table:
    """Open a metrics table with one partition per week and per month, which supports incremental refresh."""
    return Table(spark, target_path, partitioning=BY_PERIOD)


def get_message_periods(leads: DataFrame) -> DataFrame:
    """Return the week and month that each message falls in, regardless of its person."""
    return _explode_periods(leads.select(*_period_starts(PERIODS)))


def aggregate_and_cluster_metrics(
    table: Table, metrics_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Sum `metrics_df` by KPI, period and attributes, and cluster the result for a period-partitioned table.

    KPIs are pivoted to columns so that the period and attributes are shuffled once rather than once per KPI.
    An initial load also pivots each month's periods. Later loads skip this because stored rows are read
    period by period, so it would only widen them.
    """
    value = F.col("kpi_value").cast("bigint")
    pivoted_df = metrics_df.withColumns(
        {kpi: F.when(F.col("kpi_name") == kpi, value) for kpi in KPIS}
    )
    if table.partitions:
        counts = pivoted_df.groupBy(*PERIOD_COLUMNS, *ATTRIBUTES).agg(*_kpi_sums())
    else:
        counts = _sum_kpis_by_month(pivoted_df)
    return to_metrics_schema(
        _unpivot_kpis(_repartition_by_period(table, counts, scratch))
    )


def build_partitioned_metrics(
    leads: DataFrame, persons: DataFrame, target_path: str
) -> Table:
    """Run the initial load of a table that `refresh_periods` and `refresh_persons` update incrementally."""
    table = open_partitioned_metrics(leads.sparkSession, target_path)
    with Scratch(table.spark) as scratch:
        table.overwrite(
            clustered=_compute_clustered_metrics(table, leads, persons, scratch),
            marks={REFRESHED_PERIODS: []},
        )
    return table


def refresh_periods(
    leads: DataFrame, persons: DataFrame, new_messages: DataFrame, target_path: str
) -> Table:
    """Recompute the weeks and months affected by `new_messages`.

    `leads` must contain all messages, including the new ones. Recomputing the counts instead of
    incrementing them makes the refresh idempotent.
    """
    return _recompute_periods(
        leads, persons, new_messages.select(*_period_starts(PERIODS)), target_path
    )


def refresh_persons(
    leads: DataFrame, old_snapshot: DataFrame, new_snapshot: DataFrame, target_path: str
) -> Table:
    """Use `new_snapshot` to recompute the weeks and months with messages for persons changed since `old_snapshot`."""
    person_periods = leads.select("person_id", *_period_starts(PERIODS)).distinct()
    return _recompute_periods(
        leads,
        new_snapshot,
        person_periods.join(
            find_changed_persons(old_snapshot, new_snapshot), "person_id", "left_semi"
        ),
        target_path,
    )


def find_changed_persons(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the person ids whose attribute values or row counts differ between two snapshots."""
    signed_rows = old_snapshot.withColumn("copies", F.lit(-1)).unionByName(
        new_snapshot.withColumn("copies", F.lit(1))
    )
    count_deltas = signed_rows.groupBy("person_id", *ATTRIBUTES).agg(
        F.sum("copies").alias("copies")
    )
    return (
        count_deltas.filter("copies <> 0 AND person_id IS NOT NULL")
        .select("person_id")
        .distinct()
    )


def read_with_refresh_flag(table: Table) -> DataFrame:
    """Read the metrics with a `refreshed` flag showing whether the last refresh recomputed the row's period."""
    return table.read().withColumn(
        "refreshed", BY_PERIOD.value.isin(table.marks.get(REFRESHED_PERIODS, []))
    )


def _preaggregate_hot_persons(
    persons: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return person rows with a `copies` count. Collapsing duplicates needs a shuffle, so it is limited to hot keys."""
    projected_df = persons.select("person_id", *attributes)
    hot_keys = HotKeys.of(persons, ["person_id"])
    unaggregated_df = projected_df.withColumn("copies", F.lit(1))
    if not hot_keys:
        return unaggregated_df
    is_hot_key = hot_keys.include(["person_id"])
    aggregated_df = (
        projected_df.filter(is_hot_key)
        .groupBy(*projected_df.columns)
        .agg(F.count("*").alias("copies"))
    )
    return unaggregated_df.filter(~is_hot_key).unionByName(aggregated_df)


def _recompute_periods(
    leads: DataFrame, persons: DataFrame, period_starts: DataFrame, target_path: str
) -> Table:
    table = open_partitioned_metrics(leads.sparkSession, target_path)
    affected_partitions = table.partitions_of(_explode_periods(period_starts))
    if affected_partitions:
        leads = leads.filter(_period_pruning_filter(affected_partitions))
        is_affected = BY_PERIOD.value.isin(affected_partitions)
        with Scratch(table.spark) as scratch:
            metrics_df = _compute_clustered_metrics(
                table, leads, persons, scratch, is_affected
            )
            table.write(
                clustered=metrics_df,
                replacing=affected_partitions,
                marks={REFRESHED_PERIODS: affected_partitions},
            )
    elif table.marks.get(REFRESHED_PERIODS):
        table.write(marks={REFRESHED_PERIODS: []})
    return table


def _compute_clustered_metrics(
    table: Table,
    leads: DataFrame,
    persons: DataFrame,
    scratch: Scratch,
    period_filter: Column | None = None,
) -> DataFrame:
    """Compute metrics clustered for a period-partitioned table, optionally restricted by `period_filter`."""

    def cluster_counts(counts: DataFrame) -> DataFrame:
        return _repartition_by_period(
            table,
            _sum_kpis_by_month(
                counts if period_filter is None else counts.filter(period_filter)
            ),
            scratch,
        )

    return build_kpi_matrix(leads, persons, cluster_counts, partial=True)


def _sum_kpis_by_month(counts: DataFrame) -> DataFrame:
    """Sum each KPI by period and attributes, for counts that come as pairs of weekly and monthly rows.

    A month and the weeks that start in it are aggregated in one row, so their attributes are shuffled only once.
    """
    # Index 0 is the month, followed by its weeks. A week with a null date gets index 1 in the null month.
    period_index = F.expr(
        "if(period_type = 'year-month', 0, coalesce(ceil(day(period_date) / 7), 1))"
    )
    indexed_counts = counts.withColumns(
        {"place": period_index, "period_date": F.trunc("period_date", "month")}
    )
    week_exprs = [
        f"'year-week', next_day(period_date - 1, 'Monday') + {7 * week}"
        for week in range(WEEKS_PER_MONTH)
    ]
    sum_exprs, stack_rows = [], []
    for index, period_expr in enumerate(["'year-month', period_date", *week_exprs]):
        sum_exprs += [
            F.expr(f"sum({kpi}) FILTER (WHERE place = {index}) AS {kpi}_{index}")
            for kpi in KPIS
        ]
        stack_rows.append(", ".join([period_expr, *(f"{kpi}_{index}" for kpi in KPIS)]))
    per_month = indexed_counts.groupBy("period_date", *ATTRIBUTES).agg(*sum_exprs)
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join([*PERIOD_COLUMNS, *KPIS])})"
    return per_month.selectExpr(*ATTRIBUTES, stack_expr).dropna(
        how="all", subset=list(KPIS)
    )


def _repartition_by_period(
    table: Table, counts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Repartition wide-format KPI counts by period, sizing tasks for the data volume after the unpivot."""
    unpivoted_row_count = sum(F.col(kpi).isNotNull().cast("int") for kpi in KPIS)
    return table.gather(
        scratch.keep(counts), widened_bytes=unpivoted_row_count * ROW_BYTES
    )


def _period_pruning_filter(partitions: Iterable[str]) -> Column:
    """Build a time-range predicate that covers the periods and can be pushed down to skip files."""
    event_time = F.col("kafka_created")
    date_ranges = []
    start_dates = sorted(name.partition("_")[2] for name in partitions)
    for start in (date.fromisoformat(iso_date) for iso_date in start_dates if iso_date):
        range_start = (
            date_ranges.pop()[0]
            if date_ranges and start <= date_ranges[-1][1]
            else start
        )
        date_ranges.append(
            (range_start, min(start, date.max - LONGEST_PERIOD) + LONGEST_PERIOD)
        )
    predicate = event_time.isNull() if "" in start_dates else F.lit(False)
    for range_start, range_end in date_ranges:
        predicate |= in_date_range(event_time, range_start, range_end)
    return predicate


def _kpi_sums() -> list[Column]:
    return [F.sum(kpi).alias(kpi) for kpi in KPIS]


def _period_starts(periods: Sequence[str]) -> list[Column]:
    return [period_start("kafka_created", period).alias(period) for period in periods]


def _explode_periods(df: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Explode each row into one row per period, replacing the period start columns with period_type and period_date."""
    stack_args = ", ".join(f"'year-{period}', {period}" for period in periods)
    return df.selectExpr(
        "*", f"stack({len(periods)}, {stack_args}) AS (period_type, period_date)"
    ).drop(*periods)


def _unpivot_kpis(counts: DataFrame) -> DataFrame:
    id_columns = [name for name in counts.columns if name not in KPIS]
    return counts.unpivot(id_columns, list(KPIS), "kpi_name", "kpi_value").filter(
        F.col("kpi_value").isNotNull()
    )
