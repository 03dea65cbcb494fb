"""A random forest (Breiman, 2001) trained with aggregations and evaluated as one expression."""

import json
import math
from dataclasses import dataclass
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from palitan.llm.frames import let
from palitan.runtime import cached


@dataclass(frozen=True)
class RandomForest:
    """Decision trees in heap layout: the root is 1, and ``n`` has children ``2n`` and ``2n + 1``.

    A row goes right if its ``feature`` value exceeds the node's ``threshold``. ``share`` is the
    fraction of a node's examples that are positive; descendants of an unsplit node inherit it.
    """

    feature: list[list[int]]
    threshold: list[list[int]]
    share: list[list[float]]

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf."""
        return len(self.feature[0]).bit_length() - 1

    def leaf(self, features: Column, tree: Column) -> Column:
        """Return the index of the leaf that a row reaches in the given tree."""
        feature = _array_literal(self.feature, "int")
        threshold = _array_literal(self.threshold, "int")

        def descend(node: Column, _: Column) -> Column:
            goes_right = get(features, feature[tree][node]) > threshold[tree][node]
            return 2 * node + goes_right.cast("int")

        return aggregate(array_repeat(lit(0), self.depth), lit(1), descend)

    def probability(self, features: Column) -> Column:
        """Return the positive rate of the row's leaf, averaged over all trees."""
        rates = _array_literal(self.share, "double")
        n_trees = len(self.share)

        def sum_leaf_rates(values: Column) -> Column:
            trees = sequence(lit(0), lit(n_trees - 1))
            return aggregate(
                trees, lit(0.0), lambda acc, t: acc + rates[t][self.leaf(values, t)]
            )

        return let(features, sum_leaf_rates) / n_trees


def fit_forest(
    examples: DataFrame,
    n_features: int,
    n_trees: int = 24,
    depth: int = 8,
    seed: int = 0,
) -> RandomForest:
    """Fit a forest on rows with a ``key``, a boolean ``label`` and small integer ``features``.

    Each tree weights rows with a Poisson bootstrap derived from their keys. Each node takes the
    best Gini split over a random feature subset; ties go to the lowest feature and threshold.
    Each job adds one level to all trees and returns one row per node. A tree's rows share a single
    partition, so the caller must limit the row count. With empty input, every probability is 0.5.
    """
    trees = explode(sequence(lit(0), lit(n_trees - 1)))
    bootstrap_df = (
        examples.select("key", "label", "features", trees.alias("tree"))
        .withColumn("weight", _poisson_from_hash(xxhash64(lit(seed), "tree", "key")))
        .filter("weight > 0")
        .repartition(examples.sparkSession.sparkContext.defaultParallelism, "tree")
    )
    forest = RandomForest([[0]] * n_trees, [[0]] * n_trees, [[0.5, 0.5]] * n_trees)
    rng = Random(seed)
    with cached(bootstrap_df):
        for _ in range(depth):
            candidates = _sample_split_features(forest, n_features, rng)
            forest = _apply_splits(
                forest, _find_best_splits(bootstrap_df, forest, candidates).collect()
            )
    return forest


def _array_literal(values: list[list], element_type: str) -> Column:
    """Encode nested lists as one literal, which is much faster to plan than a literal per value."""
    return from_json(lit(json.dumps(values)), f"array<array<{element_type}>>")


def _poisson_from_hash(hashed: Column) -> Column:
    """Map a hash to a Poisson(1) count using inverse transform sampling."""
    uniform = pmod(hashed, lit(2**30)) / 2**30
    count = lit(0)
    cdf = 0.0
    for n in range(8):
        cdf += math.exp(-1) / math.factorial(n)
        count += (uniform >= cdf).cast("int")
    return count


def _sample_split_features(
    forest: RandomForest, n_features: int, rng: Random
) -> list[list[list[int]]]:
    """Sample candidate split features for each leaf. Pure leaves get no candidates."""
    n_candidates = math.ceil(math.sqrt(n_features))
    return [
        [
            rng.sample(range(n_features), n_candidates if 0 < rate < 1 else 0)
            for rate in leaf_rates
        ]
        for leaf_rates in (rates[2**forest.depth :] for rates in forest.share)
    ]


def _find_best_splits(
    bootstrap_df: DataFrame, forest: RandomForest, candidates: list[list[list[int]]]
) -> DataFrame:
    """Return the best split and both children's positive rates for each node with candidates."""
    features = _array_literal(candidates, "array<int>")[col("tree")][
        col("node") - 2**forest.depth
    ]
    histograms = (
        bootstrap_df.withColumn("node", forest.leaf(col("features"), col("tree")))
        .withColumn("feature", explode(features))
        .groupBy("tree", "node", "feature", expr("features[feature] AS value"))
        .agg(F.sum("weight").alias("n"), expr("sum(if(label, weight, 0)) AS hits"))
    )
    window = Window.partitionBy("tree", "node", "feature")
    n_left, n_pos_left = (
        F.sum(name).over(window.orderBy("value")) for name in ("n", "hits")
    )
    n_right = F.sum("n").over(window) - n_left
    n_pos_right = F.sum("hits").over(window) - n_pos_left
    left_rate = n_pos_left / n_left
    right_rate = coalesce(try_divide(n_pos_right, n_right), left_rate)
    split = struct(
        (n_pos_left * (1 - left_rate) + n_pos_right * (1 - right_rate)).alias(
            "impurity"
        ),
        "feature",
        col("value").alias("threshold"),
        left_rate.alias("left"),
        right_rate.alias("right"),
    )
    splits_by_node = histograms.withColumn("split", split).groupBy("tree", "node")
    return splits_by_node.agg(F.min("split").alias("split"))


def _apply_splits(forest: RandomForest, splits: list) -> RandomForest:
    split_by_node = {(tree, node): split for tree, node, split in splits}
    features, thresholds, positive_rates = (
        [list(tree) for tree in table]
        for table in (forest.feature, forest.threshold, forest.share)
    )
    for tree, rates in enumerate(positive_rates):
        for node in range(2**forest.depth, 2 ** (forest.depth + 1)):
            split = split_by_node.get((tree, node))
            features[tree].append(split.feature if split else 0)
            thresholds[tree].append(split.threshold if split else 0)
            rates += [split.left, split.right] if split else [rates[node]] * 2
    return RandomForest(features, thresholds, positive_rates)
