"""Schemas and readers for the source extracts, stored as one Parquet dataset per table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadwright.sources.shards import (
    CATALOG_PREFIX,
    conform_to_schema,
    read_catalog_table,
)

# The date the extracts were taken; the predefined queries use it as the current date.
EXTRACT_DAY = date(2025, 3, 3)

SOURCE_ROUNDS_SCHEMA = """
    id binary, round_type string, bonus boolean, round_no int, total_bet decimal(38,10),
    pay_lines smallint, win decimal(38,10), session_id binary, created_at timestamp_ntz, setup bigint"""

LOADED_ROUNDS_SCHEMA = """
    id binary, round_type string, bonus boolean, round_no int, total_credit decimal(38,10),
    pay_lines smallint, debit decimal(38,10), session_id binary, created_at timestamp_ntz, setup bigint,
    round_date date"""

DAILY_ACTIVITY_SCHEMA = """
    site_id bigint, game_id bigint, player_id bigint, country_id bigint, currency_id bigint,
    sessions_date_id int, rounds_date_id int, is_cash boolean, is_demo boolean,
    new_active_players int, active_players int, bounce_players int,
    played_sessions int, bounce_sessions int, sessions_duration int, rounds int,
    credits decimal(18,2), debits decimal(18,2), bets decimal(18,2), wins decimal(18,2), ggr decimal(18,2),
    credits_eur decimal(18,2), debits_eur decimal(18,2), bets_eur decimal(18,2), wins_eur decimal(18,2),
    ggr_eur decimal(18,2), setup bigint, source_system string"""

PERSONS_SCHEMA = """
    person_id bigint, acquisition_id bigint, source_id string, country string, nationality string,
    age_group string, gender string, locale string"""

# The wide table is omitted: its schema evolves with the data, so it is inferred from the files.
SCHEMAS = {
    "tenants": "tenant string, setup bigint",
    "tenant_rounds": f"{SOURCE_ROUNDS_SCHEMA}, tenant string, committed_at timestamp_ntz",
    "staged_rounds": f"{LOADED_ROUNDS_SCHEMA}, is_valid boolean",
    "calculations": "json_string string",
    "fact_overview": f"{DAILY_ACTIVITY_SCHEMA}, table_date date",
    "fact_leads": "lead_id bigint, person_id bigint, status string, kafka_created timestamp_ntz, agent_id bigint",
    "dim_persons": PERSONS_SCHEMA,
    "dim_persons_next": PERSONS_SCHEMA,
    "raw_sales_agent": """
        id bigint, post_code string, area string, source_system string, status string, street string,
        s_name string, dis_id bigint, external_id string, human_code string, city string, country string,
        tax_id string, source_id string, kafka_topic string, k_partition bigint, kafka_offset bigint,
        k_timestamp string, email string, landline_num string, license_num string, mobile_num string,
        agent_name string, street_number string""",
}


def read_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read the source `table` from a Parquet path, or from the catalog if `location` starts with 'table:'."""
    schema = SCHEMAS.get(table)
    if location.startswith(CATALOG_PREFIX):
        df = read_catalog_table(spark, location.removeprefix(CATALOG_PREFIX))
        return conform_to_schema(df, schema) if schema else df
    return (spark.read.schema(schema) if schema else spark.read).parquet(location)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_source(spark, f"{data_dir}/{table}.parquet", table)
