"""Compare each deterministic query with its reference SQL."""

import pytest

from loadwright.plans.activity import expected_sql as activity_sql
from loadwright.plans.activity import queries as activity
from loadwright.plans.agents import expected_sql as agents_sql
from loadwright.plans.agents import queries as agents
from loadwright.plans.calculations import expected_sql as calculations_sql
from loadwright.plans.calculations import queries as calculations
from loadwright.plans.leads import expected_sql as leads_sql
from loadwright.plans.leads import queries as leads
from loadwright.plans.rounds import expected_sql as rounds_sql
from loadwright.plans.rounds import queries as rounds
from loadwright.plans.warehouse import expected_sql as warehouse_sql
from loadwright.plans.warehouse import queries as warehouse
from tests.comparisons import QueriesAgainstSql

QUERY_MODULE_PAIRS = [
    (rounds, rounds_sql),
    (calculations, calculations_sql),
    (activity, activity_sql),
    (leads, leads_sql),
    (agents, agents_sql),
    (warehouse, warehouse_sql),
]

# These reports return rows for calendar days, columns, rules or a run even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    rounds.partition_catalog: 34,
    calculations.merge_summary: 1,
    calculations.schema_drift: 4,
    activity.missing_days: 184,
    warehouse.constraint_report: 7,
}

# Each query's reference SQL is the constant with the same name in uppercase.
CASES = [
    pytest.param(
        query,
        getattr(sql_module, name.upper()),
        EMPTY_INPUT_ROW_COUNTS.get(query, 0),
        id=f"{query_module.__name__.split('.')[-2]}.{name}",
    )
    for query_module, sql_module in QUERY_MODULE_PAIRS
    for name, query in vars(query_module).items()
    if getattr(query, "__module__", None) == query_module.__name__
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize("query, sql, rows_without_input", CASES)
class TestQueries(QueriesAgainstSql):
    pass
