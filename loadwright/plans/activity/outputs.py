"""Monthly outputs of the activity export: naming, column mapping and control totals."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadwright.functions.amounts import sum_euros, total
from loadwright.functions.names import quoted
from loadwright.operators.calendars import days_of_month
from loadwright.sources.datasets import DAILY_ACTIVITY_SCHEMA
from loadwright.sources.small import as_schema, create_local_df
from loadwright.sources.tables import Partitioning, Table

# Column display names used in reports. The seven id columns are not renamed.
DISPLAY_NAMES = {
    "is_cash": "Is Cash",
    "is_demo": "Is Demo",
    "new_active_players": "New Active Players",
    "active_players": "Active Players",
    "bounce_players": "Bounce Players",
    "played_sessions": "Played Sessions",
    "bounce_sessions": "Bounce Sessions",
    "sessions_duration": "Sessions Duration",
    "rounds": "Rounds Local",
    "credits": "Credits Local",
    "debits": "Debits Local",
    "bets": "Bets Local",
    "wins": "Wins Local",
    "ggr": "GGR Local",
    "credits_eur": "Credits",
    "debits_eur": "Debits",
    "bets_eur": "Bets",
    "wins_eur": "Wins",
    "ggr_eur": "GGR",
    "setup": "Setup",
    "source_system": "Source",
}

# Table metadata key for the number of daily tables loaded into each exported month.
DAYS_LOADED = "days_loaded"


def yyyymm(month: date) -> str:
    return f"{month.year:04d}{month.month:02d}"


@dataclass(frozen=True)
class MonthlyOutputs:
    """Storage location of the monthly outputs, each named <schema>_<table>_<yyyyMM>.

    `views` is a name template, such as 'reports.{}', that publishes each month in the catalog by its output name.
    """

    path: str
    schema: str = "common"
    table: str = "fact_overview"
    views: str | None = None

    def name(self, month: date) -> str:
        return self._prefix + yyyymm(month)

    def open(self, spark: SparkSession) -> Table:
        fields = [
            StructField(DISPLAY_NAMES.get(f.name, f.name), f.dataType)
            for f in as_schema(DAILY_ACTIVITY_SCHEMA)
        ]
        schema = StructType(fields).add("output", StringType())
        return Table(spark, self.path, schema, Partitioning("output")).publish_as(
            self.views
        )

    def as_stored(self, daily_rows: DataFrame, month_key: Column) -> DataFrame:
        """Rename the daily table columns to their display names and add the `output` partition column."""
        output = F.concat(F.lit(self._prefix), month_key)
        return daily_rows.withColumn("output", output).withColumnsRenamed(DISPLAY_NAMES)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all months, with file_month as yyyyMM and the display names converted to snake_case."""
        stored = self.open(spark).read()
        columns = (
            f"{quoted(name)} AS {name.lower().replace(' ', '_')}"
            for name in stored.drop("output").columns
        )
        return stored.selectExpr("right(output, 6) AS file_month", *columns)

    @property
    def _prefix(self) -> str:
        return f"{self.schema}_{self.table}_"


def compute_control_totals(spark: SparkSession, outputs: MonthlyOutputs) -> DataFrame:
    """Return the loaded and missing day counts, row count, distinct players and euro totals per exported month."""
    days_loaded = outputs.open(spark).marks.get(DAYS_LOADED, {})
    coverage = create_local_df(
        spark,
        [
            (key, days, len(days_of_month(date.fromisoformat(f"{key}01"))) - days)
            for key, days in days_loaded.items()
        ],
        "file_month string, days_loaded int, days_missing int",
    )
    by_month = outputs.read(spark).groupBy("file_month")
    totals = by_month.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("player_id").alias("players"),
        *(sum_euros(name).alias(name) for name in ("bets", "wins", "ggr")),
    )
    return coverage.join(totals, "file_month")


def compute_site_totals(spark: SparkSession, outputs: MonthlyOutputs) -> DataFrame:
    """Return the row count, distinct players, rounds and euro totals per exported month and site."""
    by_site = outputs.read(spark).groupBy("file_month", "site_id")
    return by_site.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("player_id").alias("players"),
        total("rounds_local").alias("rounds"),
        *(sum_euros(name).alias(name) for name in ("bets", "ggr")),
    )
