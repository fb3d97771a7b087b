"""Column functions for prediction bounds over boxes of settings and mean predictions over lots."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from hearthline.functions import boxes
from hearthline.functions.arrow import (
    matrix_to_lists,
    lists_to_matrix,
    struct_column,
    to_struct_array,
    sum_per_partition,
)
from hearthline.functions.ensemble import Batch, Model
from hearthline.functions.model_columns import (
    Bounds,
    to_feature_batch,
    feature_array_expr,
)
from hearthline.functions.sql import array_expr, nan_to_null

# Blocks are sized so that their leaves x rows arrays have roughly this many entries.
_MAX_LEAF_ENTRIES = 250_000


def box_relaxation_column(
    model: Model, grid: Mapping[str, Sequence[float]], inputs: Sequence[str]
) -> Column:
    """Apply ``GridLeaves.relax`` to one box per row and add the ``prediction`` at its point.

    ``inputs`` are the lot's ``feature_array_expr`` and the box's lowest and highest level indices.
    """
    leaves, grid = boxes.LeafTable(model), {
        name: np.array(levels) for name, levels in grid.items()
    }
    grid_leaves = boxes.GridLeaves(leaves, grid)

    def relax_boxes(vectors: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
        batch = to_feature_batch(model, vectors)
        result = grid_leaves.relax(
            batch, lists_to_matrix(lows).T, lists_to_matrix(highs).T
        )
        point = {
            name: levels[indices]
            for (name, levels), indices in zip(grid.items(), result.point)
        }
        return to_struct_array(
            bound=(model.base_score + result.bound) / model.scale_factor,
            prediction=model.predict({**batch, **point}),
            point=matrix_to_lists(np.stack(list(point.values()), axis=1)),
            slot=result.slot.astype(np.int32),
            cut=result.cut.astype(np.int32),
        )

    fields = "bound double, prediction double, point array<double>, slot int, cut int"
    return struct_column(
        relax_boxes, inputs, fields, 3 * _MAX_LEAF_ENTRIES // leaves.values.size
    )


def widest_box_column(model: Model, limits: Bounds, tolerance: float) -> Column:
    """Apply ``boxes.widen`` to each row's settings, giving ``lows``, ``highs``, ``worst_case``."""
    leaves = boxes.LeafTable(model)

    def widen_boxes(vectors: pa.Array) -> pa.Array:
        batch = to_feature_batch(model, vectors)
        lows, highs, worst_sum = boxes.widen(
            leaves, batch, limits, tolerance * model.scale_factor
        )
        worst_case = (model.base_score + worst_sum) / model.scale_factor
        return to_struct_array(
            lows=matrix_to_lists(lows.T),
            highs=matrix_to_lists(highs.T),
            worst_case=worst_case,
        )

    fields = "lows array<double>, highs array<double>, worst_case double"
    inputs = [feature_array_expr(model, model.features)]
    return struct_column(
        widen_boxes, inputs, fields, _MAX_LEAF_ENTRIES // leaves.values.size
    )


class LeafCountAggregator:
    """Compute each recipe's mean prediction over many lots without a cross join.

    A lot reaches a leaf under a recipe if the recipe satisfies the leaf's split conditions on the
    settings it specifies, and the lot satisfies all the others. It is therefore enough to count
    lots by leaf and by the subset of settings whose conditions they fail. The count table has
    ``size`` entries regardless of the number of lots. Each subset is a bitmask over the settings
    that the leaf tests.
    """

    def __init__(self, model: Model, settings: Sequence[str]):
        self._model = model
        self._leaves = boxes.LeafTable(model)
        self._bits = {}
        next_bit = np.ones((*self._leaves.values.shape, 1), np.int64)
        for name in settings:
            conditions = self._leaves.tests[name]
            is_tested = np.isfinite(conditions.above) | np.isfinite(conditions.up_to)
            self._bits[name] = next_bit[conditions.trees] * is_tested
            next_bit[conditions.trees] += self._bits[name]
        self._n_sets = int(next_bit.max())
        self._starts = np.arange(next_bit.size).reshape(next_bit.shape) * self._n_sets
        self.size = next_bit.size * self._n_sets

    def task_counts(self, lots: DataFrame) -> DataFrame:
        """Return the lot count ``n_lots`` per partition and ``slot`` of the count table."""

        def count_lots(vectors: pa.Array) -> Iterator[np.ndarray]:
            batch = to_feature_batch(self._model, vectors)
            slots = self._starts + self._masks(batch, failed=True)
            yield np.bincount(
                slots[self._leaves.open_to(batch, self._bits)], minlength=self.size
            )

        inputs = [feature_array_expr(self._model, self._model.features)]
        return sum_per_partition(
            lots, inputs, count_lots, self._starts.size, n_lots="bigint"
        )

    def mean_prediction(self, counts: np.ndarray, n_lots: int) -> Column:
        """Return the mean prediction over the counted lots with each row's settings applied."""
        model = self._model
        subsets = np.arange(self._n_sets)
        fractions = counts.reshape(-1, self._n_sets) / n_lots
        for bit in 1 << np.arange(self._n_sets.bit_length() - 1):
            fractions[:, subsets & bit > 0] += fractions[:, subsets & bit == 0]
        contributions = (
            fractions * np.nan_to_num(self._leaves.values).reshape(-1, 1)
        ).ravel()

        def predict(recipes: pa.Array) -> pa.Array:
            overrides = dict(zip(self._bits, lists_to_matrix(recipes).T))
            specified = self._masks(overrides, failed=False)
            failed = self._masks(overrides, failed=True)
            total = sum(
                sum(
                    np.where(
                        specified & failed, 0, contributions[self._starts + specified]
                    )
                )
            )
            return to_struct_array(mean=(model.base_score + total) / model.scale_factor)

        recipe_expr = (
            f"CAST({array_expr(map(nan_to_null, self._bits))} AS array<double>)"
        )
        return struct_column(
            predict, [recipe_expr], "mean double", _MAX_LEAF_ENTRIES // len(fractions)
        ).mean

    def _masks(self, batch: Batch, failed: bool) -> np.ndarray:
        """Return a bitmask of settings per leaf and row.

        If ``failed``, flag settings that fail the leaf's condition; otherwise flag non-missing ones.
        """
        n_rows = max(map(len, batch.values()))
        masks = np.zeros((*self._leaves.values.shape, n_rows), np.int64)
        for name, bits in self._bits.items():
            conditions = self._leaves.tests[name]
            values = batch[name]
            is_unset = conditions.met_by(values, values) if failed else np.isnan(values)
            masks[conditions.trees] += bits * ~is_unset
        return masks
