"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical sets are deduplicated into one node. Prefix filtering then assigns nodes to cells so that every similar
pair shares a cell. Large cells are split into tiles of bounded size, and each tile is searched with DivideSkip.
A tile returns one row per node, never one per pair.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.arrays import lengths_to_parent_indices
from loadwright.llm.batches import flatten_lists
from loadwright.llm.frames import IntermediateTables, row_key
from loadwright.llm.similarity.cliques import find_clique_links
from loadwright.llm.similarity.divide_skip import InvertedIndex
from loadwright.llm.similarity.shingles import build_prefiltered_sets
from loadwright.operators.graphs import connected_components
from loadwright.operators.joins import lookup_join
from loadwright.operators.skew import HotKeys

# When sizing blocks, this many shingles add the load of one extra set.
SHINGLES_PER_SET = 1_000
# Widen size bands by this factor so that no pair is missed due to rounding.
BAND_MARGIN = 1.001
# Cells with more blocks than this are checked for a clique before their pairs are counted.
CROWDED_BLOCKS = 2

LinkSearch = Callable[[DataFrame], DataFrame]


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_sets: int = 300,
) -> DataFrame:
    """Link documents whose shingle sets have a similarity of at least `threshold`, and find the connected components.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hash, and the threshold is
    applied as an exact fraction. Returns for each input row: doc_id, row_key, n_shingles, component_id (the smallest
    doc_id in its connected component) and n_links. A task holds two blocks of about `block_sets` sets.

    In a large group of distinct near-duplicates, links among members close to its core are counted without pairwise
    comparison, and each remaining member is searched against the whole group. If `count_links` is false, n_links is
    omitted, and members of a large group are no longer compared once they are known to be connected.

    Text shorter than a shingle forms a single shingle. Rows with null or blank text or a null id have no links.
    Rows with duplicate ids are separate documents. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold lies in (0, 1], and a shingle has at least one word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    spark = docs.sparkSession
    columns = [
        "doc_id",
        "row_key",
        "n_shingles",
        "component_id",
        *["n_links"] * count_links,
    ]
    with IntermediateTables(spark) as tables:
        rows = build_prefiltered_sets(docs, shingle_words, exact_threshold, tables)
        with_digest = rows.filter("digest IS NOT NULL")
        distinct_sets = tables.keep(_group_identical_sets(with_digest))
        sets = distinct_sets.filter("shingles IS NOT NULL").select(
            "node", "copies", "n_shingles", "shingles"
        )
        members = tables.keep(
            _get_cell_members(
                tables.keep(_assign_prefix_cells(sets, exact_threshold)),
                exact_threshold,
            )
        )

        def search(tiles: DataFrame) -> DataFrame:
            return tables.keep(_search_tiles(tiles, sets, exact_threshold))

        if count_links:
            links = _find_all_links(
                members, sets, exact_threshold, block_sets, search, tables
            )
        else:
            links = _find_spanning_links(members, block_sets, search, tables)
        linked = lookup_join(
            with_digest.drop("shingles"),
            tables.keep(_assign_groups(distinct_sets, links, tables)),
            ["digest"],
        )
        singletons = rows.filter("digest IS NULL").withColumns(
            {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
        )
        return IntermediateTables(spark).keep(
            linked.select(columns).unionByName(singletons.select(columns))
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component found by `jaccard_join`, with all its columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    components = jaccard_join(docs, shingle_words, threshold, count_links=False)
    near_duplicates = components.filter("doc_id <> component_id").select(
        "doc_id", "row_key"
    )
    keyed = docs.select(
        F.struct("*").alias("doc"),
        F.col("doc_id").cast("bigint"),
        row_key().alias("row_key"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "row_key").orderBy("row_key")
    )
    deduplicated = keyed.withColumn("copy", row_number).filter("copy = 1")
    return deduplicated.join(
        near_duplicates, ["doc_id", "row_key"], "left_anti"
    ).select("doc.*")


def _group_identical_sets(rows: DataFrame) -> DataFrame:
    """Return one row per distinct set, with a `node` id, its smallest doc_id and its number of copies."""
    distinct_sets = rows.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.any_value("shingles", True).alias("shingles"),
    )
    return distinct_sets.withColumn("node", F.monotonically_increasing_id())


def _assign_prefix_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Apply prefix filtering, returning one row per node and `cell` in which it may have a match.

    With shingles ordered from rare to common, two similar sets share a shingle that has at least a `threshold`
    fraction of each set at or after it. That shingle's cell id is the smallest node containing it. Near-duplicates of
    any length thus fall into one or two cells, and boilerplate creates no cell unless it makes up most of a text.
    """
    postings = sets.select("node", "n_shingles", F.explode("shingles").alias("shingle"))
    shared_counts = (
        _with_posting_list_stats(postings)
        .filter("holders > 1")
        .groupBy("node", "n_shingles", "holders", "cell")
        .count()
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("cell"))
    )
    in_prefix = (
        suffix_size * threshold.denominator >= F.col("n_shingles") * threshold.numerator
    )
    return (
        shared_counts.withColumn("in_prefix", in_prefix)
        .filter("in_prefix")
        .select("node", "n_shingles", "cell")
        .distinct()
    )


def _with_posting_list_stats(postings: DataFrame) -> DataFrame:
    """Add `holders`, the number of nodes containing each posting's shingle, and `cell`, the smallest of those nodes.

    Postings are shuffled once. Those of hot shingles skip the shuffle; their few aggregates are broadcast instead.
    """
    aggs = {"holders": F.count("*"), "cell": F.min("node")}
    hot_keys = HotKeys.of(postings, ["shingle"])
    per_shingle = {
        name: agg.over(Window.partitionBy("shingle")) for name, agg in aggs.items()
    }
    if not hot_keys:
        return postings.withColumns(per_shingle)
    skewed = postings.filter(hot_keys.include(["shingle"]))
    non_skewed = postings.filter(~hot_keys.include(["shingle"]))
    skewed_stats = skewed.groupBy("shingle").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return non_skewed.withColumns(per_shingle).unionByName(
        skewed.join(F.broadcast(skewed_stats), "shingle")
    )


def _get_cell_members(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per node and cell containing another node of similar size, with all such `cells` and its `load`.

    The sizes of similar sets differ by at most a factor of `threshold`, so they fall in the same or adjacent bands.
    This length filter prevents a long text that quotes many short ones from being replicated to each of their cells.
    """
    banded = prefixes.withColumn(
        "band", F.floor(F.log(BAND_MARGIN / threshold, "n_shingles"))
    )
    nearby_count = F.sum("count").over(
        Window.partitionBy("cell").orderBy("band").rangeBetween(-1, 1)
    )
    bands = (
        banded.groupBy("cell", "band")
        .count()
        .withColumn("nearby", nearby_count)
        .filter("nearby > 1")
    )
    matched = lookup_join(banded, bands, ["cell", "band"], "left_semi")
    cells = matched.groupBy("node", "n_shingles").agg(
        F.collect_list("cell").alias("cells")
    )
    load = 1 + F.col("n_shingles") / SHINGLES_PER_SET
    return cells.select(
        "node", "cells", load.alias("load"), F.explode("cells").alias("cell")
    )


def _blocks(members: DataFrame, block_sets: int, settled: str = "false") -> DataFrame:
    """Hash-partition each cell into `blocks`. Members matching `settled` get block ids starting at `open_blocks`."""
    members = members.withColumn("settled", F.expr(settled))

    def count_blocks(condition: str):
        return F.ceil(
            F.sum(F.when(F.expr(condition), F.col("load")).otherwise(0)) / block_sets
        )

    sizes = members.groupBy("cell").agg(
        F.count("*").alias("members"),
        count_blocks("NOT settled").alias("open_blocks"),
        (count_blocks("NOT settled") + count_blocks("settled")).alias("blocks"),
    )
    with_sizes = lookup_join(
        members, sizes.filter("members > 1 AND open_blocks > 0"), ["cell"]
    )
    block_expr = "IF(settled, open_blocks + pmod(xxhash64(node), blocks - open_blocks), pmod(xxhash64(node), open_blocks))"
    return with_sizes.withColumn("block", F.expr(block_expr))


def _build_all_tiles(blocks: DataFrame) -> DataFrame:
    """Pair each block with every block in its cell, unless both are marked `settled`."""
    return blocks.withColumn(
        "partners", F.expr("sequence(0, IF(settled, open_blocks, blocks) - 1)")
    )


def _find_all_links(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_sets: int,
    search: LinkSearch,
    tables: IntermediateTables,
) -> DataFrame:
    """Find every link exactly once. Members of a cell's largest clique are compared only with nodes outside it."""
    loads = members.groupBy("cell").agg(F.sum("load").alias("cell_load"))
    large_cells = tables.keep(
        loads.filter(F.col("cell_load") > CROWDED_BLOCKS * block_sets)
    )
    if large_cells.isEmpty():
        return search(_build_all_tiles(_blocks(members, block_sets)))
    largest_cell = F.max(F.struct("cell_load", "cell"))["cell"].alias("crowd")
    candidate_groups = (
        lookup_join(members, large_cells, ["cell"]).groupBy("node").agg(largest_cell)
    )
    cliques = find_clique_links(sets, candidate_groups, threshold, tables)
    # Treat each clique as a cell that sorts before all others, so that no tile double-counts its pairs.
    cells = F.array_compact(F.array_append("cells", -1 - F.col("root")))
    labelled = members.join(cliques, "node", "left").withColumns(
        {"cells": cells, "component": F.col("root")}
    )
    return cliques.unionByName(
        search(_build_tiles_outside_largest_component(labelled, block_sets, tables))
    )


def _build_tiles_outside_largest_component(
    members: DataFrame, block_sets: int, tables: IntermediateTables
) -> DataFrame:
    """Build tiles for all pairs except those within each cell's largest `component`. Nulls are singletons."""
    labelled = tables.keep(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    sizes = labelled.groupBy("cell", "component").count()
    largest = sizes.groupBy("cell").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    with_largest = tables.keep(lookup_join(labelled, largest, ["cell"]))
    return _build_all_tiles(
        _blocks(with_largest, block_sets, settled="component = largest")
    )


def _find_spanning_links(
    members: DataFrame, block_sets: int, search: LinkSearch, tables: IntermediateTables
) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full set.

    The first pass compares each block only with itself and adjacent blocks, which connects a large group of
    near-duplicates at linear cost. Only members outside a cell's largest component are then compared with the rest.
    """
    blocks = _blocks(members, block_sets)
    adjacent_blocks = F.expr(
        "sequence(greatest(block - 1, 0), least(block + 1, blocks - 1))"
    )
    links = search(blocks.withColumn("partners", adjacent_blocks))
    pending = blocks.filter("blocks > 2").select(members.columns)
    if pending.isEmpty():
        return links
    components = _find_components(links)
    remaining_tiles = _build_tiles_outside_largest_component(
        pending.join(components, "node", "left"), block_sets, tables
    )
    return components.selectExpr(
        "node", "component AS root", "0L AS links"
    ).unionByName(search(remaining_tiles))


def _search_tiles(blocks: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per tile and linked node, with its tile-local component `root` and its linked document count."""
    with_sets = blocks.select("node", "cell", "cells", "block", "partners").join(
        sets.drop("n_shingles"), "node"
    )
    tiles = with_sets.withColumn("partner", F.explode("partners")).select(
        *(
            "cell",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
        ),
        *(
            "block",
            "node",
            "copies",
            "shingles",
            F.expr("filter(cells, other -> other < cell)").alias("earlier"),
        ),
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(
            tile.sort_by([("block", "ascending"), ("node", "ascending")]), threshold
        )

    return tiles.groupBy("cell", "low", "high").applyInArrow(
        search_tile, "node bigint, root bigint, links bigint"
    )


def _find_links_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    shingles, offsets = flatten_lists(tile["shingles"])
    sizes = np.diff(offsets)
    index = InvertedIndex(shingles, offsets)
    earlier_cells, cell_offsets = flatten_lists(tile["earlier"])
    parent_rows = lengths_to_parent_indices(np.diff(cell_offsets))
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    num_indexed = int(np.count_nonzero(tile["block"].to_numpy() == low))
    roots = nodes.copy()
    links = np.zeros(len(nodes), np.int64)
    for query in range(1 if low == high else num_indexed, len(nodes)):
        # An overlap o gives Jaccard similarity o / (a + b - o). Compute the smallest o that meets the threshold.
        min_overlaps = -(
            -(sizes + sizes[query])
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        # Count each pair only in the first cell that contains both nodes.
        query_cells = earlier_cells[cell_offsets[query] : cell_offsets[query + 1]]
        if len(query_cells):
            min_overlaps[parent_rows[np.isin(earlier_cells, query_cells)]] = (
                sizes[query] + 1
            )
        matches = index.search(query, min_overlaps[: min(query, num_indexed)])
        if len(matches):
            links[query] += copies[matches].sum()
            links[matches] += copies[query]
            merged_roots = np.unique(np.append(roots[matches], roots[query]))
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"node": nodes, "root": roots, "links": links}).filter(links > 0)


def _find_components(found: DataFrame) -> DataFrame:
    return connected_components(found.selectExpr("node AS left", "root AS right"))


def _assign_groups(
    distinct_sets: DataFrame, found: DataFrame, tables: IntermediateTables
) -> DataFrame:
    """Return, for each digest, the smallest doc_id in its component and the link count per document."""
    link_counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = tables.keep(
        distinct_sets.join(link_counts, "node").join(_find_components(found), "node")
    )
    component_ids = tables.keep(
        linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    labelled = lookup_join(linked, component_ids, ["component"]).select(
        "node", "component_id", "links"
    )
    return distinct_sets.join(labelled, "node", "left").selectExpr(
        "digest",
        "coalesce(component_id, first_id) AS component_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
