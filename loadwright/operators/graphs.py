"""Graph algorithms whose iteration count grows logarithmically with path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.joins import lookup_join
from loadwright.sources.scratch import Scratch
from loadwright.sources.small import union_all


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node linked to another by a (left, right) edge with the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the edge count, until each component is a
    star around its smallest node. Output columns: node and component.
    """
    scratch = Scratch(edges_df.sparkSession)
    directed_edges = edges_df.select(
        F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low")
    )
    edges = scratch.keep(directed_edges.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(scratch.keep(_large_star(edges))))
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(
        members.select(F.col("component").alias("node"), "component").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either the centre or a leaf of a star."""
    endpoints = edges.selectExpr("stack(2, high, 1, 0, low, 0, 1) AS (node, down, up)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("down"), F.sum("up").alias("up")
    )
    return degrees.filter("down > 1 OR (down = 1 AND up > 0)").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = lookup_join(edges, min_neighbours, ["high"])
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the root and depth of each node in a (node, parent) hierarchy.

    A node is a root if its parent is null or not a known node. Root and depth are null for a node
    whose ancestor chain enters a cycle. Uses pointer jumping, so each iteration doubles the
    distance covered. Output columns: node, root and depth.
    """
    scratch = Scratch(parents.sparkSession)
    parents = scratch.keep(parents.selectExpr("node", "parent AS ancestor"))
    nodes = parents.select(
        F.col("node").alias("ancestor"), F.lit(True).alias("is_node")
    )
    pending = lookup_join(parents, nodes, ["ancestor"], "left").select(
        "node",
        F.when(F.col("is_node"), F.col("ancestor"))
        .otherwise(F.col("node"))
        .alias("ancestor"),
        F.when(F.col("is_node"), 1).otherwise(0).cast("bigint").alias("depth"),
        F.col("is_node").isNull().alias("at_root"),
    )
    resolved = []
    while True:
        state, metrics = scratch.keep_and_measure(
            pending, nodes=F.count("*"), arrived=F.count_if("at_root")
        )
        resolved.append(state.filter("at_root"))
        pending = state.filter("NOT at_root")
        # Depths in a tree are contiguous, so if an iteration resolves no nodes, the rest all lead into cycles.
        if metrics["arrived"] in (0, metrics["nodes"]):
            break
        ancestors = union_all([*resolved[:-1], state]).toDF(
            "ancestor", "further", "further_depth", "at_root"
        )
        pending = lookup_join(pending.drop("at_root"), ancestors, ["ancestor"])
        pending = pending.selectExpr(
            "node", "further AS ancestor", "depth + further_depth AS depth", "at_root"
        )
    return union_all([*resolved, pending]).select(
        "node",
        F.when(F.col("at_root"), F.col("ancestor")).alias("root"),
        F.when(F.col("at_root"), F.col("depth")).alias("depth"),
    )
