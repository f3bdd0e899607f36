"""Watermarks and time windows that determine which rows of the round table a reload replaces."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.literals import map_literal
from loadwright.functions.times import MILLISECOND, day_key, start_of_day, timestamp
from loadwright.operators.calendars import DAY, build_calendar, days_between
from loadwright.plans.rounds.tenants import (
    Tenant,
    listed_setup,
    create_tenants_df,
    tenant_names_for_setup,
)

# A reload covers today and the previous two days and resumes five minutes before the latest
# loaded round. The partition catalog extends three days ahead.
DAYS_BACK = timedelta(days=2)
LOOKBACK = timedelta(minutes=5)
DAYS_AHEAD = timedelta(days=3)


@dataclass(frozen=True)
class ReloadWindows:
    """Time windows from each tenant's start to `end` inclusive, limited to partitions from `first_day` onward."""

    starts: Mapping[Tenant, datetime]
    end: datetime
    first_day: date

    @classmethod
    def between(
        cls, tenants: Sequence[Tenant], start: datetime, end: datetime
    ) -> "ReloadWindows":
        return cls(dict.fromkeys(tenants, start), end, start.date())

    @classmethod
    def recent(
        cls, loaded_df: DataFrame, tenants: Sequence[Tenant], start: date, today: date
    ) -> "ReloadWindows":
        """Build windows from each tenant's watermark to the end of today, going back at most DAYS_BACK."""
        first_day = today - DAYS_BACK
        watermarks = get_resume_points(loaded_df, tenants, start, today)
        return cls(
            {t: max(watermarks[t], start_of_day(first_day)) for t in tenants},
            end_of_day(today),
            first_day,
        )

    @property
    def days(self) -> list[date]:
        return days_between(self.first_day, self.end.date())

    def inside(self, loaded_df: DataFrame) -> DataFrame:
        """Return the loaded rows inside their setup's window."""
        return loaded_df.filter(self._covers_loaded())

    def outside(self, loaded_df: DataFrame) -> DataFrame:
        """Return the loaded rows outside the windows, including those with a null setup or created_at."""
        return loaded_df.filter(~F.coalesce(self._covers_loaded(), F.lit(False)))

    def extract(self, source: DataFrame) -> DataFrame:
        """Filter source rows to their tenant's window and add the tenant's setup ID as listed_setup.

        A per-tenant source gets that tenant's bounds pushed down to its scan; a shared source gets the widest bounds.
        """
        starts = map_literal(
            {t.name: start for t, start in self.starts.items()},
            "string",
            "timestamp_ntz",
        )
        earliest = max(
            min(self.starts.values(), default=self.end), start_of_day(self.first_day)
        )
        created_at = F.col("created_at")
        in_window = created_at.between(timestamp(earliest), timestamp(self.end)) & (
            created_at >= starts[F.col("tenant")]
        )
        return source.filter(in_window).withColumn(
            "listed_setup", listed_setup(self.starts)
        )

    def _covers_loaded(self) -> Column:
        starts = map_literal(
            {t.setup: start for t, start in self.starts.items()},
            "bigint",
            "timestamp_ntz",
        )
        in_partitions = F.col("round_date").between(self.first_day, self.end.date())
        return in_partitions & F.col("created_at").between(
            starts[F.col("setup")], timestamp(self.end)
        )


def end_of_day(day: date) -> datetime:
    """Return the window end for `day`, 23:59:59.999. Later rounds are picked up by the next day's window."""
    return start_of_day(day + DAY) - MILLISECOND


def build_partition_catalog(
    loaded_df: DataFrame, start: date, today: date, repair_range: tuple[date, date]
) -> DataFrame:
    """List the expected and existing partitions with their row counts and reload eligibility.

    executable_auto applies to today's reload, executable_range to a repair of `repair_range`.
    """
    expected_df = build_calendar(
        loaded_df.sparkSession, start, today + DAYS_AHEAD, "round_date"
    ).withColumn("n", F.lit(0))
    grouped_by_day = (
        loaded_df.select("round_date", F.lit(1).alias("n"))
        .unionByName(expected_df)
        .groupBy("round_date")
    )
    day = F.col("round_date")
    return grouped_by_day.agg(F.sum("n").alias("row_count")).select(
        F.concat(F.lit("round_"), day_key(day)).alias("partition_name"),
        day.alias("partition_start"),
        F.date_add(day, 1).alias("partition_end"),
        "row_count",
        day.between(today - DAYS_BACK, today).alias("executable_auto"),
        day.between(repair_range[0] - DAYS_BACK, repair_range[1]).alias(
            "executable_range"
        ),
    )


def compute_watermarks(
    loaded_df: DataFrame, tenants: Sequence[Tenant], start: date, today: date
) -> DataFrame:
    """Compute the watermark for each tenant and recent partition, plus the latest watermark per tenant.

    The watermark defaults to `start` for a partition with no rounds for the tenant.
    """
    first_day = today - DAYS_BACK
    recent_day = F.explode(F.sequence(F.lit(first_day), F.lit(today))).alias(
        "round_date"
    )
    expected_df = create_tenants_df(loaded_df.sparkSession, tenants).select(
        "setup", recent_day
    )
    recent_df = loaded_df.filter(
        F.col("round_date").between(first_day, today)
    ).withColumn("is_loaded", F.lit(True))
    partition_stats_df = (
        recent_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("setup", "round_date")
        .agg(
            F.count("is_loaded").alias("row_count"),
            F.max("created_at").alias("last_created_at"),
        )
    )
    watermark = F.coalesce(
        F.col("last_created_at") - F.lit(LOOKBACK), timestamp(start_of_day(start))
    )
    return partition_stats_df.select(
        F.explode(tenant_names_for_setup(tenants)).alias("tenant"), "*"
    ).withColumns(
        {
            "partition_watermark": watermark,
            "tenant_watermark": F.max(watermark).over(Window.partitionBy("tenant")),
        }
    )


def get_resume_points(
    loaded_df: DataFrame, tenants: Sequence[Tenant], start: date, today: date
) -> dict[Tenant, datetime]:
    """Return the latest partition watermark for each tenant."""
    rows = (
        compute_watermarks(loaded_df, tenants, start, today)
        .select("tenant", "partition_watermark")
        .collect()
    )
    latest_by_tenant = dict(sorted(rows))
    return {tenant: latest_by_tenant[tenant.name] for tenant in tenants}
