"""Detect large cliques of near-duplicates from an overlap bound, without pairwise comparisons.

A group's core is the shingles present in a majority of its sets. Two sets containing a and b of the c core shingles
share at least a + b - c. The sets for which 2a - c meets the required overlap for their size therefore form a clique.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.frames import IntermediateTables
from loadwright.operators.joins import lookup_join


def find_clique_links(
    sets: DataFrame, groups: DataFrame, threshold: Fraction, tables: IntermediateTables
) -> DataFrame:
    """Return each clique node's `root` (the clique's smallest node) and its `links` count to other nodes' documents.

    `groups` assigns some nodes of `sets` to one candidate group (`crowd`) each, and a group yields at most one clique.
    Any such grouping produces valid links; keeping near-duplicates together finds more of them.
    """
    with IntermediateTables(sets.sparkSession) as temp_tables:
        groups = temp_tables.keep(groups)
        group_sizes = groups.groupBy("crowd").agg(F.count("*").alias("nodes"))
        members = temp_tables.keep(
            sets.join(lookup_join(groups, group_sizes, ["crowd"]), "node")
        )
        postings = members.withColumn("shingle", F.explode("shingles")).drop("shingles")
        shingle_counts = postings.groupBy("crowd", "nodes", "shingle").count()
        cores = temp_tables.keep(
            shingle_counts.filter("2 * count > nodes").select("crowd", "shingle")
        )

        in_core = lookup_join(postings, cores, ["crowd", "shingle"], "left_semi")
        core_counts = temp_tables.keep(
            in_core.groupBy("crowd", "node", "copies", "n_shingles").agg(
                F.count("*").alias("held")
            )
        )
        node_stats = lookup_join(
            core_counts,
            cores.groupBy("crowd").agg(F.count("*").alias("core")),
            ["crowd"],
        )
        min_overlap = 2 * F.col("held") - F.col("core")
        max_union = 2 * F.col("n_shingles") - min_overlap
        clique_nodes = temp_tables.keep(
            node_stats.filter(
                min_overlap * threshold.denominator >= max_union * threshold.numerator
            )
        )

        cliques = clique_nodes.groupBy("crowd").agg(
            F.min("node").alias("root"), F.sum("copies").alias("documents")
        )
        linked = lookup_join(clique_nodes, cliques, ["crowd"]).selectExpr(
            "node", "root", "documents - copies AS links"
        )
        return tables.keep(linked.filter("links > 0"))
