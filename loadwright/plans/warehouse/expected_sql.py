"""The constraint report restated in plain DuckDB SQL. The tests compare the two."""

from loadwright.plans.agents.expected_sql import STAGING
from loadwright.plans.calculations.expected_sql import MERGE_SUMMARY
from loadwright.plans.leads.expected_sql import KPI_MATRIX
from loadwright.plans.rounds.expected_sql import RELOAD_RECENT

RULES = [
    ("staged_rounds", "type_length", "length(round_type) > 30"),
    (
        "staged_rounds",
        "partition_range",
        "created_at::DATE IS DISTINCT FROM round_date",
    ),
    ("staged_rounds", "unique_key", "count(id) OVER (PARTITION BY id, round_date) > 1"),
    (
        "calculation_inputs",
        "not_null",
        "list_count([*COLUMNS(*)]::VARCHAR[]) < len([*COLUMNS(*)])",
    ),
    (
        "calculation_inputs",
        "unique_key",
        "count(calculation_oid) OVER (PARTITION BY calculation_oid) > 1",
    ),
    ("dim_persons", "not_null", "person_id IS NULL"),
    ("dim_persons", "unique_key", "count(person_id) OVER (PARTITION BY person_id) > 1"),
]
AS_TEXT = {"calculation_inputs": "(SELECT COLUMNS(*)::VARCHAR FROM calculation_inputs)"}

CONSTRAINT_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS rows_checked,
           count(*) FILTER (broken) AS violations, violations = 0 AS passed
    FROM (SELECT {broken} AS broken FROM {AS_TEXT.get(table, table)})"""
    for table, rule, broken in RULES
)

ROWS_AFTER_REFRESH = f"""
    SELECT 'rounds', count(*) FROM ({RELOAD_RECENT})
    UNION ALL SELECT 'activity_months', count(*) FROM fact_overview
              WHERE table_date BETWEEN '2025-02-01' AND '2025-03-31'
    UNION ALL SELECT 'calculation_inputs', rows_after FROM ({MERGE_SUMMARY})
    UNION ALL SELECT 'lead_metrics', count(*) FROM ({KPI_MATRIX})
    UNION ALL SELECT 'agent_staging', count(*) FROM ({STAGING})"""
