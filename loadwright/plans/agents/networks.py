"""Agent graphs: identity resolution across ids, and distributor hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.graphs import connected_components, find_roots
from loadwright.operators.joins import lookup_join
from loadwright.plans.agents.messages import get_latest_messages, parse_valid_messages
from loadwright.sources.scratch import Scratch

# Identifier columns and the SQL expressions that normalize them for matching.
IDENTIFIERS = {
    "tax_id": "trim(tax_id)",
    "email": "lower(trim(email))",
    "mobile_num": "trim(mobile_num)",
}


def find_identity_clusters(landed: DataFrame) -> DataFrame:
    """Cluster agents that ever shared an identifier, directly or transitively, using the minimum id as cluster_id.

    Each agent is linked only to the minimum id with the same identifier value, so a value shared
    by n agents produces n edges instead of all pairs.
    """
    agents = landed.filter(F.col("id").isNotNull())
    normalized = agents.selectExpr(
        "id", *(f"{expr} AS {name}" for name, expr in IDENTIFIERS.items())
    )
    identifiers = (
        normalized.unpivot("id", list(IDENTIFIERS), "field", "value")
        .filter("value <> ''")
        .distinct()
    )
    identifiers = Scratch(landed.sparkSession).keep(identifiers)
    value_stats = identifiers.groupBy("field", "value").agg(
        F.min("id").alias("right"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        identifiers, value_stats.filter("holders > 1"), ["field", "value"]
    ).withColumnRenamed("id", "left")

    clusters = connected_components(edges).toDF("id", "cluster_id")
    clusters_with_size = _with_group_size(clusters, "cluster_id", "cluster_size")
    all_agents = agents.select("id").distinct().join(clusters_with_size, "id", "left")
    return all_agents.selectExpr(
        "id",
        "coalesce(cluster_id, id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def resolve_distributor_chains(landed: DataFrame) -> DataFrame:
    """Return each agent's root distributor, hierarchy depth and network size, based on the latest records."""
    parents = get_latest_messages(parse_valid_messages(landed), "id").selectExpr(
        "id AS node", "dis_id AS parent"
    )
    chains = _with_group_size(find_roots(parents), "root", "network_size")
    return chains.selectExpr(
        "node AS id",
        "root AS root_id",
        "int(depth) AS depth",
        "network_size",
        "root IS NULL AS reaches_ring",
    )


def _with_group_size(df: DataFrame, group_key: str, size_column: str) -> DataFrame:
    return lookup_join(
        df,
        df.groupBy(group_key).agg(F.count("*").alias(size_column)),
        [group_key],
        "left",
    )
