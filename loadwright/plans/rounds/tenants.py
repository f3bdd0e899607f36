"""Parse tenant lists and read per-tenant sources."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.errors import TooManyRowsError
from loadwright.functions.literals import map_literal
from loadwright.sources.datasets import SCHEMAS, SOURCE_ROUNDS_SCHEMA
from loadwright.sources.shards import Shards
from loadwright.sources.small import collect_small, create_local_df

# Tenants are sent to tasks as literals in the query plan, so their number is capped.
MAX_TENANTS = 1_000
LIST_ITEM = re.compile(r'((?:"[^"]*"|[^,])*),')


class Tenant(NamedTuple):
    name: str  # source schema name
    setup: int  # tenant's ID in the warehouse


def pair_tenants(name_list: str, setup_list: str) -> list[Tenant]:
    """Pair the trimmed items of two comma-separated lists by position. Double quotes preserve commas and spaces."""
    names = _items(name_list)
    setups = _items(setup_list)
    if len(names) != len(setups):
        raise ValueError(f"{len(names)} tenants do not pair with {len(setups)} setups")
    if len(set(names)) != len(names):
        raise ValueError("a tenant is listed twice")
    if len(names) > MAX_TENANTS:
        raise TooManyRowsError(f"more than {MAX_TENANTS:,} tenants")
    return [Tenant(name, int(setup)) for name, setup in zip(names, setups)]


def to_comma_lists(tenants: Sequence[Tenant]) -> tuple[str, str]:
    """Serialize tenants to the lists that `pair_tenants` parses, for use as scheduled job parameters."""
    quoted_names = ('"' + tenant.name.replace('"', '""') + '"' for tenant in tenants)
    return ", ".join(quoted_names), ", ".join(str(tenant.setup) for tenant in tenants)


def _items(comma_list: str) -> list[str]:
    items = (
        [item.strip() for item in LIST_ITEM.findall(f"{comma_list},")]
        if comma_list
        else []
    )
    if "" in items:
        raise ValueError(f"{comma_list!r} has an empty item")
    return [
        item[1:-1].replace('""', '"') if item[0] == item[-1] == '"' else item
        for item in items
    ]


def collect_tenants(tenants_df: DataFrame) -> list[Tenant]:
    """Collect a (tenant, setup) DataFrame into a sorted list of tenants."""
    return sorted(
        Tenant(*row)
        for row in collect_small(
            tenants_df.select("tenant", "setup"), MAX_TENANTS, "tenants"
        )
    )


def create_tenants_df(spark: SparkSession, tenants: Sequence[Tenant]) -> DataFrame:
    return create_local_df(spark, tenants, SCHEMAS["tenants"])


def is_listed(tenants: Sequence[Tenant]) -> Column:
    """Return a predicate matching the tenants' source rows. It can be pushed down to skip files."""
    return F.col("tenant").isin([tenant.name for tenant in tenants])


def listed_setup(tenants: Iterable[Tenant]) -> Column:
    """Look up the setup ID of a source row's tenant; null if the tenant is not listed."""
    return map_literal(dict(list(tenants)), "string", "bigint")[F.col("tenant")]


def tenant_names_for_setup(tenants: Sequence[Tenant]) -> Column:
    """Look up the tenant names for a row's setup; null if no tenant matches."""
    names_by_setup = {
        setup: [tenant.name for tenant in tenants if tenant.setup == setup]
        for _, setup in tenants
    }
    return map_literal(names_by_setup, "bigint", "array<string>")[F.col("setup")]


def read_sources(sources: Shards, tenants: Sequence[Tenant]) -> DataFrame:
    """Read the rounds from each tenant's source, adding the tenant's name as the tenant column.

    A missing source is an error: treating it as empty would let a reload delete that tenant's rows.
    """
    if not tenants:
        return create_local_df(
            sources.spark, [], f"{SOURCE_ROUNDS_SCHEMA}, tenant string"
        )
    return sources.read_labelled(
        [tenant.name for tenant in tenants], SOURCE_ROUNDS_SCHEMA, "tenant"
    )
