"""Search for one line-wide set of settings that minimizes the mean prediction over all lots.

A recipe fixes every setting, so a lot reaches a leaf if and only if the recipe satisfies the path's
splits on settings and the lot satisfies its splits on other features. The fraction of lots that do
the latter is independent of the recipe and is computed for every leaf in one aggregation. The exact
cost of any recipe is then a sum over leaves, so coordinate descent never has to rescan the lots.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthline.functions import model_columns
from hearthline.functions.ensemble import Model, Path
from hearthline.functions.model_columns import Bounds
from hearthline.functions.sql import to_columns, literal, unpivot_arrays
from hearthline.operators.distribution import collect_small
from hearthline.operators.what_if import TIE_TOLERANCE, levels
from hearthline.session import materialize


def optimize_line_recipe(
    baseline_df: DataFrame, model: Model, bounds: Bounds, n_levels: int = 5
) -> DataFrame:
    """Return each setting's ``value`` in a recipe that no single-setting level change improves.

    The search starts from the middle levels. ``mean_predicted`` and ``mean_baseline`` are the mean
    predictions over ``baseline_df`` with and without the recipe.
    """
    baseline_df = materialize(baseline_df)
    grid = {name: np.array(levels(limits, n_levels)) for name, limits in bounds.items()}
    leaves = [
        (tree.nodes[leaf], path) for tree in model.trees for leaf, path in tree.paths()
    ]
    paths = tuple(path for _, path in leaves)
    leaf_rates = np.array([leaf.leaf_value for leaf, _ in leaves]) / model.scale_factor
    leaf_costs = leaf_rates * _leaf_reach_fractions(baseline_df, model, paths, grid)
    best_levels = _descend(leaf_costs, _allowed_level_mask(paths, grid))
    recipe = {name: float(grid[name][level]) for name, level in zip(grid, best_levels)}
    lows, highs = zip(*bounds.values())
    unpivot_expr = unpivot_arrays(
        feature=literal(list(recipe)),
        lo=literal(lows),
        hi=literal(highs),
        value=literal(list(recipe.values())),
    )
    return (
        baseline_df.withColumn(
            "both", model_columns.variant_predictions(model, [recipe])
        )
        .agg(
            *to_columns(
                "avg(both[1]) AS mean_predicted", "avg(both[0]) AS mean_baseline"
            )
        )
        .selectExpr(unpivot_expr, "*")
    )


def _leaf_reach_fractions(
    baseline_df: DataFrame, model: Model, paths: tuple[Path, ...], grid: dict
) -> np.ndarray:
    """Return, per leaf, the fraction of lots that satisfy all its splits on non-recipe features."""
    leaf_splits = [
        [split for split in path if split[0].feature not in grid] for path in paths
    ]

    def count_matching_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        match_counts = np.zeros(len(leaf_splits), dtype=np.int64)
        n_rows = 0
        for batch in batches:
            feature_batch = model_columns.to_feature_batch(model, batch.column(0))
            n_rows += batch.num_rows
            for leaf, splits in enumerate(leaf_splits):
                mask = np.ones(batch.num_rows, dtype=bool)
                for node, is_left in splits:
                    mask &= node.goes_left(feature_batch[node.feature]) == is_left
                match_counts[leaf] += np.count_nonzero(mask)
        leaf_ids = np.arange(len(leaf_splits))
        totals = np.full(len(leaf_splits), n_rows)
        yield pa.record_batch({"leaf": leaf_ids, "passing": match_counts, "n": totals})

    fractions_df = (
        baseline_df.selectExpr(
            f"{model_columns.feature_array_expr(model, model.features)} AS features"
        )
        .mapInArrow(count_matching_rows, "leaf bigint, passing bigint, n bigint")
        .groupBy("leaf")
        .agg(*to_columns("sum(passing) / greatest(sum(n), 1) AS share"))
    )
    fractions = np.zeros(len(paths))
    for row in collect_small(fractions_df, "the leaf list", max_rows=len(paths)):
        fractions[row["leaf"]] = row["share"]
    return fractions


def _allowed_level_mask(paths: tuple[Path, ...], grid: dict) -> np.ndarray:
    """Return a (settings, levels, leaves) mask of levels that satisfy a leaf's splits on the setting."""
    allowed = {
        name: np.ones((len(values), len(paths)), bool) for name, values in grid.items()
    }
    for leaf, path in enumerate(paths):
        for node, is_left in path:
            if node.feature in grid:
                allowed[node.feature][:, leaf] &= (
                    node.goes_left(grid[node.feature]) == is_left
                )
    return np.stack(list(allowed.values()))


def _descend(leaf_costs: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Run greedy coordinate descent from the middle levels until no single change lowers the cost."""
    setting_indices = np.arange(len(allowed))
    current_levels = np.full(len(allowed), allowed.shape[1] // 2)
    while True:
        blocked = ~allowed[setting_indices, current_levels]
        allowed_by_others = blocked.sum(axis=0) == blocked
        candidate_costs = (allowed & allowed_by_others[:, None]) @ leaf_costs
        setting, level = np.unravel_index(
            candidate_costs.argmin(), candidate_costs.shape
        )
        if (
            candidate_costs[setting, level]
            >= candidate_costs[setting, current_levels[setting]] - TIE_TOLERANCE
        ):
            return current_levels
        current_levels[setting] = level
