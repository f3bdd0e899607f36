"""Gradient-boosted trees with logistic loss, trained on histograms aggregated in Spark and scored in SQL.

Trees are embedded in the query plan as a single literal rather than as generated code, so all aggregations in a
training run reuse one compiled plan.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.literals import array_literal
from loadwright.sources.scratch import Scratch

TREE_SCHEMA = "struct<features: array<int>, cuts: array<double>, values: array<double>>"
NO_SPLIT_THRESHOLD = sys.float_info.max


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters: number of trees, tree depth, bins per feature, learning rate and L2 penalty on leaf values."""

    trees: int = 10
    depth: int = 3
    bins: int = 32
    rate: float = 0.5
    penalty: float = 1.0


@dataclass
class Tree:
    """A complete binary tree. Node n routes a row to 2n + 2 if its feature exceeds threshold `cuts[n]`, else to 2n + 1."""

    features: list[int]
    cuts: list[float]
    values: list[float]

    @classmethod
    def constant(cls, depth: int, value: float = 0.0) -> "Tree":
        node_count = 2 ** (depth + 1) - 1
        return cls(
            [0] * node_count, [NO_SPLIT_THRESHOLD] * node_count, [value] * node_count
        )


@dataclass(frozen=True)
class BoostedTrees:
    features: Sequence[str]
    depth: int
    trees: list[Tree]

    def probability(self, vector_col: str) -> Column:
        """Predict the probability of label 1 from `vector_col`, a column built with `feature_vector`."""
        leaf_values = F.transform(
            _trees_to_literal(self.trees),
            lambda tree: tree["values"][_get_node_index(tree, vector_col, self.depth)],
        )
        return 1 / (
            1
            + F.exp(
                -F.aggregate(leaf_values, F.lit(0.0), lambda acc, value: acc + value)
            )
        )

    def feature_vector(self) -> Column:
        return F.array(*(F.col(name).cast("double") for name in self.features))


def fit_trees(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit a classifier for `label` (0 or 1) on non-null numeric `feature_cols`, with one aggregation per tree level.

    Only histograms are collected to the driver: at most leaves x features x bins rows. Returns a constant
    model unless both classes are present.
    """
    model = BoostedTrees(feature_cols, settings.depth, [])
    with Scratch(train_df.sparkSession) as scratch:
        train_df = scratch.keep(
            train_df.select("label", model.feature_vector().alias("vector"))
        )
        quantile_levels = [i / (settings.bins - 1) for i in range(settings.bins)]
        quantile_exprs = (
            F.percentile_approx(F.col("vector")[index], quantile_levels)
            for index in range(len(feature_cols))
        )
        row_count, positive_count, *feature_quantiles = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1), *quantile_exprs
        ).first()
        model.trees.append(
            Tree.constant(
                settings.depth,
                math.log((positive_count + 0.5) / (row_count - positive_count + 0.5)),
            )
        )
        if positive_count in (0, row_count):
            return model
        cuts = [
            [(low + high) / 2 for low, high in pairwise(sorted(set(quantiles)))]
            for quantiles in feature_quantiles
        ]
        bins = F.zip_with(
            "vector", array_literal(cuts, "array<double>"), _get_bin_index
        )
        train_df = scratch.keep(train_df.withColumn("bins", bins))
        for _ in range(settings.trees):
            model.trees.append(
                _grow_tree(
                    train_df.withColumn("p", model.probability("vector")),
                    cuts,
                    settings,
                )
            )
    return model


def _trees_to_literal(trees: Sequence[Tree]) -> Column:
    return array_literal(map(asdict, trees), TREE_SCHEMA)


def _get_node_index(tree: Column, vector_col: str, level: int) -> Column:
    """Return the index of the node that a row reaches at depth `level`."""

    def get_child_index(node: Column, _: Column) -> Column:
        return (
            2 * node
            + 1
            + (F.col(vector_col)[tree["features"][node]] > tree["cuts"][node]).cast(
                "int"
            )
        )

    return F.aggregate(F.array_repeat(F.lit(0), level), F.lit(0), get_child_index)


def _get_bin_index(value: Column, cuts: Column) -> Column:
    return F.size(F.filter(cuts, lambda threshold: threshold < value))


def _grow_tree(
    train_df: DataFrame, cuts: list[list[float]], settings: BoostingSettings
) -> Tree:
    tree = Tree.constant(settings.depth)
    # Decimal sums are exact and independent of row order, so the same data produces the same trees.
    derivative_exprs = {"gradient": "label - p", "curvature": "p * (1 - p)"}
    train_df = train_df.withColumns(
        {
            name: F.expr(expr).cast("decimal(8,7)")
            for name, expr in derivative_exprs.items()
        }
    )
    for level in range(settings.depth):
        with_node_df = train_df.withColumn(
            "node", _get_node_index(_trees_to_literal([tree])[0], "vector", level)
        )
        grouped_bins = with_node_df.selectExpr(
            "*", "posexplode(bins) AS (feature, bin)"
        ).groupBy("node", "feature", "bin")
        histograms = defaultdict(list)
        best_gains = defaultdict(float)
        for node, feature, bin_index, *sums in sorted(
            grouped_bins.sum(*derivative_exprs).collect()
        ):
            histograms[node, feature].append((bin_index, *map(float, sums)))
            tree.values[2 * node + 1] = tree.values[node]
        for (node, feature), histogram in histograms.items():
            for gain, bin_index, child_values in _iter_candidate_splits(
                histogram, settings
            ):
                if gain > best_gains[node]:
                    best_gains[node], tree.features[node], tree.cuts[node] = (
                        gain,
                        feature,
                        cuts[feature][bin_index],
                    )
                    tree.values[2 * node + 1 : 2 * node + 3] = child_values
    return tree


def _iter_candidate_splits(
    histogram: list[tuple[int, float, float]], settings: BoostingSettings
) -> Iterator[tuple[float, int, list[float]]]:
    """Yield (gain, last left bin, child Newton steps) for each split of a leaf's (bin, gradient, hessian) histogram."""
    gradient = sum(entry[1] for entry in histogram)
    hessian = sum(entry[2] for entry in histogram)
    left_gradient = left_hessian = 0.0
    for bin_index, bin_gradient, bin_hessian in histogram[:-1]:
        left_gradient = left_gradient + bin_gradient
        left_hessian = left_hessian + bin_hessian
        child_stats = [
            (left_gradient, left_hessian),
            (gradient - left_gradient, hessian - left_hessian),
        ]
        gain = sum(
            g * g / (h + settings.penalty) for g, h in child_stats
        ) - gradient**2 / (hessian + settings.penalty)
        yield gain, bin_index, [
            settings.rate * g / (h + settings.penalty) for g, h in child_stats
        ]
