"""Branch-and-bound search for the best point of a grid that is too large to enumerate.

The frontier is one DataFrame of boxes (ranges of grid levels) for all lots. Each iteration computes
a guaranteed lower bound and a candidate point per box. Each lot's incumbent (best prediction so far)
is joined back to its boxes; those whose bound is within the allowed gap of it are pruned, and the
rest are bisected. A lot's pruned boxes cover its entire grid, so the minimum of their bounds is a
lower bound for every point.
"""

from bisect import bisect_left
from functools import reduce

from pyspark.sql import DataFrame

from hearthline.functions import box_columns, model_columns
from hearthline.functions.ensemble import Model
from hearthline.functions.model_columns import Bounds
from hearthline.functions.sql import to_columns, literal, unpack_array
from hearthline.operators.distribution import deal, join_salted
from hearthline.operators.what_if import IMPROVEMENT_EXPR, TIE_TOLERANCE, levels
from hearthline.session import materialize

ALLOWED_GAP = 0.00003


def distinct_levels(
    model: Model, bounds: Bounds, n_levels: int
) -> dict[str, list[float]]:
    """Deduplicate each setting's levels, keeping the lowest between consecutive split thresholds."""
    thresholds = {name: set() for name in bounds}
    for node in (
        node for tree in model.trees for node in tree.nodes if node.feature in bounds
    ):
        thresholds[node.feature].add(node.threshold)

    def deduplicate_levels(name: str) -> list[float]:
        split_points = sorted(thresholds[name])
        levels_desc = levels(bounds[name], n_levels)[::-1]
        return sorted(
            {bisect_left(split_points, level): level for level in levels_desc}.values()
        )

    return {name: deduplicate_levels(name) for name in bounds}


def find_best_grid_points(
    baseline_df: DataFrame,
    model: Model,
    bounds: Bounds,
    n_levels: int = 5,
    allowed_gap: float = ALLOWED_GAP,
) -> DataFrame:
    """Find each lot's best point on the grid over ``bounds``, within ``allowed_gap`` of the optimum.

    Along with the prediction and settings, each lot gets a ``lower_bound`` over its entire grid and
    the ``gap`` between that bound and its prediction. An ``allowed_gap`` of 0 requests the optimum.
    """
    if n_levels < 2 or allowed_gap < 0:
        raise ValueError(
            "a grid needs at least two levels, and the gap cannot be negative"
        )
    grid = distinct_levels(model, bounds, n_levels)
    lots_df = materialize(
        baseline_df.withColumn(
            "baseline_prediction", model_columns.prediction_column(model)
        ).selectExpr(
            # Wrap the join key in a struct so that joins on a null lot number are null-safe.
            "struct(lot_no) AS lot",
            f"{model_columns.feature_array_expr(model, model.features)} AS inputs",
            "baseline_prediction",
        )
    )
    frontier_df = lots_df.selectExpr(
        "lot",
        "inputs",
        f"array_repeat(0, {len(grid)}) AS lows",
        f"{literal([len(setting_levels) - 1 for setting_levels in grid.values()])} AS highs",
        "double('-inf') AS bound",
        "double('inf') AS best",
    )
    relaxation_col = box_columns.box_relaxation_column(
        model, grid, ["inputs", "lows", "highs"]
    )
    iteration_dfs = []
    n_boxes = frontier_df.count()
    while n_boxes or not iteration_dfs:
        repartitioned_df = deal(frontier_df, n_boxes, ["lot", "lows", "highs"])
        boxes_df = materialize(repartitioned_df.withColumn("found", relaxation_col))
        iteration_dfs.append(materialize(_with_pruning_status(boxes_df, allowed_gap)))
        frontier_df = _bisect_boxes(iteration_dfs[-1].filter("is_open"))
        n_boxes = frontier_df.count()

    agg_exprs = (
        "min(struct(prediction, point)) AS best",
        "min(if(is_open, NULL, bound)) AS bound",
    )
    return (
        reduce(DataFrame.union, iteration_dfs)
        .groupBy("lot")
        .agg(*to_columns(*agg_exprs))
        .join(lots_df, "lot")
        .selectExpr("*", "best.prediction AS predicted_defect_rate")
        .selectExpr(
            *(
                "lot.lot_no",
                "predicted_defect_rate",
                "baseline_prediction",
                IMPROVEMENT_EXPR,
            ),
            "least(bound, predicted_defect_rate) AS lower_bound",
            "greatest(predicted_defect_rate - bound, 0) AS gap",
            *unpack_array("best.point", grid),
        )
    )


def _with_pruning_status(boxes_df: DataFrame, allowed_gap: float) -> DataFrame:
    """Add each lot's incumbent prediction as ``best`` and flag unpruned boxes with ``is_open``."""
    incumbents_df = boxes_df.groupBy("lot").agg(
        *to_columns("min(least(best, found.prediction)) AS best")
    )
    is_open_expr = f"slot >= 0 AND bound < best - {literal(max(allowed_gap, TIE_TOLERANCE / 1000))} AS is_open"
    return (
        join_salted(boxes_df.drop("best"), incumbents_df, ["lot"])
        .selectExpr(
            *(
                "lot",
                "inputs",
                "lows",
                "highs",
                "best",
                "greatest(bound, found.bound) AS bound",
            ),
            *("found.prediction", "found.point", "found.slot", "found.cut"),
        )
        .selectExpr("*", is_open_expr)
    )


def _bisect_boxes(boxes_df: DataFrame) -> DataFrame:
    lower_expr = "struct(lows, transform(highs, (level, at) -> if(at = slot, cut, level)) AS highs)"
    upper_expr = "struct(transform(lows, (level, at) -> if(at = slot, cut + 1, level)) AS lows, highs)"
    return boxes_df.selectExpr(
        "lot", "inputs", f"inline(array({lower_expr}, {upper_expr}))", "bound", "best"
    )
