"""Published warehouse views for dashboards and reports, with control totals to verify them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.sources.small import create_local_df, union_all
from loadwright.sources.tables import Table

# View name for each target. The activity export has one view per month.
STANDARD_VIEWS = {
    "rounds": "staging.round",
    "activity_months": "_{}",
    "calculation_inputs": "staging.calculation_inputs",
    "lead_metrics": "lead_metric.leads",
    "agent_staging": "staging.sales_agent",
}
GENERATED_LEADS = """
    zeroifnull(sum(if(kpi_name = 'count_leads_generated' AND period_type = 'year-month', bigint(kpi_value), 0)))"""


def read_published_totals(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Query each view by name for its control total: generated leads for lead metrics, otherwise the row count."""
    totals = [create_local_df(spark, [], "output_name string, control_total bigint")]
    for target in STANDARD_VIEWS:
        control_total = F.expr(
            GENERATED_LEADS if target == "lead_metrics" else "count(*)"
        ).alias("control_total")
        for view_name in Table(spark, f"{warehouse_path}/{target}").views():
            totals.append(
                spark.table(view_name).agg(
                    F.lit(view_name).alias("output_name"), control_total
                )
            )
    return union_all(totals)
