"""Small synthetic models and tables for tests, with slow but simple reference implementations."""

import math
import random
from datetime import datetime
from itertools import combinations

from hearthline.columns import SensorChannels
from hearthline.functions.ensemble import Model, Node, Tree
from hearthline.operators.distribution import create_small_df
from hearthline.sources.store import ExperimentStore

NAN = float("nan")
CHANNELS = SensorChannels(required=("a",), optional=("b",))
LOTS_SCHEMA = (
    "row_id bigint, lot_no string, split_name string, defect_rate double, "
    "a double, b double, c double"
)


def leaf(value, cover):
    return Node(None, None, None, None, None, float(value), float(cover), None)


def split(feature, threshold, left_id, right_id, cover, missing_left=True):
    return Node(
        feature,
        float(threshold),
        left_id,
        right_id,
        missing_left,
        None,
        float(cover),
        1.0,
    )


def make_model(
    *trees, features="abc", base_score=0.0, scale_factor=1.0, experiment_id="toy"
):
    numbered_trees = tuple(
        Tree(tree_no, tuple(nodes)) for tree_no, nodes in enumerate(trees, start=1)
    )
    return Model(
        experiment_id,
        "m",
        tuple(features),
        {},
        base_score,
        scale_factor,
        numbered_trees,
    )


# Predicts 10, 30, 20 and 60 for (low a, low b), (low, high), (high, low) and (high, high).
TWO_BY_TWO = make_model(
    [
        split("a", 100, 1, 2, 10),
        split("b", 860, 3, 4, 6),
        split("b", 860, 5, 6, 4, missing_left=False),
        *(leaf(10, 4), leaf(30, 2), leaf(20, 1), leaf(60, 3)),
    ]
)


def make_lot_per_leaf(spark):
    """Create one lot per leaf of ``TWO_BY_TWO`` in each dataset split."""
    feature_values = [(99.0, 859.0), (99.0, 861.0), (101.0, 859.0), (101.0, 861.0)]
    rows = [
        (10 * split_index + i, f"{name}-{i}", name, 10.0 + 15 * i, a, b, 0.0)
        for split_index, name in enumerate(("train", "validation", "test"))
        for i, (a, b) in enumerate(feature_values)
    ]
    return create_small_df(spark, rows, LOTS_SCHEMA)


def make_store(spark, root, *models):
    store = ExperimentStore(spark, str(root))
    for model in models:
        store.publish(model, datetime(2025, 1, 1))
    return store


def make_random_model(seed, features="abcdefg", depth=6, n_trees=4):
    """Build an ensemble of random unbalanced trees over [0, 1], plus one single-leaf tree.

    Features can repeat along a path, and the last feature is never used.
    """
    rng = random.Random(seed)

    def grow_subtree(nodes, remaining_depth):
        node_id = len(nodes)
        nodes.append(leaf(rng.uniform(-5, 5), rng.randint(1, 40)))
        if remaining_depth and (node_id == 0 or rng.random() < 0.8):
            left = grow_subtree(nodes, remaining_depth - 1)
            right = grow_subtree(nodes, remaining_depth - 1)
            cover = nodes[left].cover + nodes[right].cover
            condition = (rng.choice(features[:-1]), rng.randint(1, 9) / 10)
            nodes[node_id] = split(*condition, left, right, cover, rng.random() < 0.5)
        return node_id

    trees = [[] for _ in range(n_trees)]
    for nodes in trees:
        grow_subtree(nodes, depth)
    return make_model(
        *trees, [leaf(2, 7)], features=features, base_score=40.0, scale_factor=100.0
    )


def coalition_value(model, row, coalition=None):
    """Return the expected model output given only the features in ``coalition``.

    By default all features are included, which gives the ordinary prediction.
    """

    def evaluate_subtree(nodes, node_id):
        node = nodes[node_id]
        if node.feature is None:
            return node.leaf_value
        if coalition is not None and node.feature not in coalition:
            children = (node.left_id, node.right_id)
            return (
                sum(
                    nodes[child].cover * evaluate_subtree(nodes, child)
                    for child in children
                )
                / node.cover
            )
        value = row[node.feature]
        go_left = (
            node.missing_left
            if value is None or math.isnan(value)
            else value <= node.threshold
        )
        return evaluate_subtree(nodes, node.left_id if go_left else node.right_id)

    total = sum(evaluate_subtree(tree.nodes, 0) for tree in model.trees)
    return (model.base_score + total) / model.scale_factor


def shapley_index(model, row, features):
    """Compute a feature's Shapley value, or a pair's interaction index, over all coalitions."""
    other_features = [name for name in model.features if name not in features]
    return sum(
        (-1) ** (len(features) - subset_size)
        * coalition_value(model, row, {*coalition, *subset})
        / ((len(other_features) + 1) * math.comb(len(other_features), coalition_size))
        for coalition_size in range(len(other_features) + 1)
        for coalition in combinations(other_features, coalition_size)
        for subset_size in range(len(features) + 1)
        for subset in combinations(features, subset_size)
    )
