"""Bounds on a model's prediction over a box of settings, vectorized across a batch of lots.

Every leaf is itself a box, with one interval per feature on its decision path. A box of settings
can reach exactly the leaves it overlaps, so these helpers need no other tree structure. Arrays have
shape trees x leaves x lots, and values are in the model's scaled units.
"""

import math
from collections import defaultdict
from collections.abc import Container, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from hearthline.functions.ensemble import Batch, Model

_SWEEPS, _MAX_DESCENTS = 32, 8
# Cost of a level outside the box. Exceeds any real cost but is finite, so subtraction stays valid.
_BLOCKED_COST = 1e300
# Fraction of the remaining slack that an endpoint may use in each pass. The last pass allows all.
_STEP_FRACTIONS = (1 / 48, 1 / 16, 1 / 4, 1)


class Tests(NamedTuple):
    """Per-leaf conditions (above, up_to] on one feature, for the ``trees`` that split on it."""

    trees: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    take_missing: np.ndarray

    def met_by(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Return a mask of the leaves that overlap each inclusive range. NaN means missing."""
        overlap = (lows <= self.up_to) & (
            (highs > self.above) | np.isneginf(self.above)
        )
        return np.where(
            np.isnan(lows), self.take_missing, overlap & (self.above < self.up_to)
        )


class LeafTable:
    """A model's NaN-padded leaf ``values`` and per-feature split conditions (``tests``)."""

    def __init__(self, model: Model):
        paths = [list(tree.paths()) for tree in model.trees]
        self.values = np.full((len(paths), max(map(len, paths))), np.nan)
        unbounded = np.array([[-np.inf], [np.inf], [1]]).repeat(
            self.values.shape[1], axis=1
        )
        limits = {name: defaultdict(unbounded.copy) for name in model.features}
        for tree_idx, tree in enumerate(model.trees):
            for leaf_idx, (leaf, path) in enumerate(paths[tree_idx]):
                self.values[tree_idx, leaf_idx] = tree.nodes[leaf].leaf_value
                for node, is_left in path:
                    bounds = limits[node.feature][tree_idx][:, leaf_idx]
                    bounds[int(is_left)] = (max, min)[is_left](
                        bounds[int(is_left)], node.threshold
                    )
                    bounds[2] *= bool(node.missing_left) == is_left
        self.tests = {}
        for name, by_tree in limits.items():
            stacked = np.reshape(list(by_tree.values()), (-1, *unbounded.shape, 1))
            above, up_to, take_missing = stacked.swapaxes(0, 1)
            self.tests[name] = Tests(
                np.array(list(by_tree), int), above, up_to, take_missing > 0
            )

    def open_to(self, batch: Batch, free_features: Container[str]) -> np.ndarray:
        """Return a mask of the leaves each lot can reach, ignoring splits on ``free_features``."""
        n_lots = len(next(iter(batch.values())))
        reachable = ~np.isnan(self.values)[:, :, None].repeat(n_lots, axis=2)
        for name, conditions in self.tests.items():
            if name not in free_features:
                reachable[conditions.trees] &= conditions.met_by(
                    batch[name], batch[name]
                )
        return reachable


class RelaxationResult(NamedTuple):
    """A lower ``bound``, a candidate ``point`` and a branching position for each box.

    Split the box after level ``cut`` of the setting at index ``slot``, which is -1 if the box is a
    single point.
    """

    bound: np.ndarray
    point: np.ndarray
    slot: np.ndarray
    cut: np.ndarray


def relax(
    leaves: LeafTable, batch: Batch, grid: Batch, lows: np.ndarray, highs: np.ndarray
) -> RelaxationResult:
    """Run ``GridLeaves.relax`` on a grid that is only used once."""
    return GridLeaves(leaves, grid).relax(batch, lows, highs)


class _RowGroups:
    """Groups of row indices, arranged so that per-group minimums take only a few slices."""

    def __init__(self, groups: Sequence[Sequence[int]]):
        order = sorted(range(len(groups)), key=lambda group: -len(groups[group]))
        layers = [
            [
                (groups[group][depth], group)
                for group in order
                if len(groups[group]) > depth
            ]
            for depth in range(len(groups[order[0]]))
        ]
        self.rows, self.owners = np.concatenate(layers).T.copy()
        self._sizes = [*map(len, layers)]
        self._places = np.argsort(order)

    def least(self, matrix: np.ndarray) -> np.ndarray:
        rows = matrix.take(self.rows, axis=0)
        start = self._sizes[0]
        for size in self._sizes[1:]:
            np.minimum(rows[:size], rows[start : start + size], out=rows[:size])
            start += size
        return rows.take(self._places, axis=0)


class _SettingIndex:
    """Index of the trees that distinguish one setting's levels, built from a cells x levels mask.

    Cells of a tree that allow the same levels form an equivalence class and share a multiplier.
    """

    def __init__(self, trees: np.ndarray, allowed: np.ndarray):
        self.testing = np.flatnonzero(~allowed.all(axis=1))
        self.allows = allowed[self.testing]
        classes = defaultdict(list)
        for cell in np.flatnonzero(np.isin(trees, trees[self.testing])):
            classes[trees[cell], tuple(np.flatnonzero(allowed[cell]))].append(cell)
        tree_index = {
            tree: index for index, tree in enumerate(np.unique(trees[self.testing]))
        }
        self.shape = len(tree_index), allowed.shape[1]
        entries_by_class = [
            [tree_index[tree] * self.shape[1] + level for level in levels]
            for tree, levels in classes
        ]
        classes_by_entry = [[] for _ in range(math.prod(self.shape))]
        for class_idx, entries in enumerate(entries_by_class):
            for entry in entries:
                classes_by_entry[entry].append(class_idx)
        self._cells = _RowGroups(list(classes.values()))
        self._offered = _RowGroups(entries_by_class)
        self._offering = _RowGroups(classes_by_entry)

    def offers(self, costs: np.ndarray, offsets: np.ndarray | float) -> np.ndarray:
        """Return each tree's minimum cost per level (trees x levels x lots), net of ``offsets``."""
        return self._offering.least(self._cells.least(costs) - offsets).reshape(
            *self.shape, -1
        )

    def charge(
        self, costs: np.ndarray, offsets: np.ndarray | float, multipliers: np.ndarray
    ) -> np.ndarray:
        """Replace each class's offset in ``costs`` with its lowest multiplier; return the offsets."""
        new_offsets = self._offered.least(multipliers.reshape(-1, costs.shape[1]))
        costs[self._cells.rows] += (new_offsets - offsets).take(
            self._cells.owners, axis=0
        )
        return new_offsets


class GridLeaves:
    """A model on a settings grid. A *cell* groups a tree's leaves that allow the same points."""

    def __init__(self, leaves: LeafTable, grid: Batch):
        self._leaves, self._names = leaves, set(grid)
        level_masks = [
            np.ones((*leaves.values.shape, len(levels)), bool)
            for levels in grid.values()
        ]
        on_grid, cells = ~np.isnan(leaves.values), defaultdict(list)
        for mask, (name, levels) in zip(level_masks, grid.items()):
            mask[leaves.tests[name].trees] = leaves.tests[name].met_by(levels, levels)
            on_grid &= mask.any(axis=2)
        joint_mask = np.concatenate(level_masks, axis=2)
        max_leaves = leaves.values.shape[1]
        for tree, leaf in np.argwhere(on_grid):
            cells[tree, joint_mask[tree, leaf].tobytes()].append(
                tree * max_leaves + leaf
            )
        trees, first_leaves = np.divmod(
            [members[0] for members in cells.values()], max_leaves
        )
        self._cells = _RowGroups(list(cells.values()))
        self._trees = _RowGroups(
            [np.flatnonzero(trees == tree) for tree in range(len(on_grid))]
        )
        self._settings = {
            slot: _SettingIndex(trees, mask[trees, first_leaves])
            for slot, mask in enumerate(level_masks)
            if not mask[trees, first_leaves].all()
        }

    def relax(
        self, batch: Batch, lows: np.ndarray, highs: np.ndarray
    ) -> RelaxationResult:
        """Lower-bound the sum of the trees over levels ``lows`` to ``highs`` (settings x lots).

        Summing each tree's minimum reachable leaf gives a valid but loose bound, because the trees
        can pick different levels. To tighten it, each level gets a Lagrange multiplier in every
        tree. A level's multipliers sum to zero, so every grid point keeps its value and the bound
        holds for any multipliers. They are updated one setting at a time so that the trees agree on
        each level's cost. This is dual decomposition, as in Sontag, Globerson and Jaakkola,
        "Introduction to Dual Decomposition for Inference" (2011).
        """
        leaves, n_lots = self._leaves, lows.shape[1]
        if n_lots == 1:
            # NumPy sums a single column in a different order, which would change tie-breaking.
            padded_batch = {name: values.repeat(2) for name, values in batch.items()}
            result = self.relax(
                padded_batch, lows.repeat(2, axis=1), highs.repeat(2, axis=1)
            )
            return RelaxationResult(*(field[..., :1] for field in result))
        leaf_values = np.where(
            leaves.open_to(batch, self._names), leaves.values[..., None], np.inf
        )
        values = self._cells.least(leaf_values.reshape(-1, n_lots))
        costs = values.copy()
        blocked = {}
        offsets = dict.fromkeys(self._settings, 0.0)
        for slot, setting in self._settings.items():
            level_indices = np.arange(setting.shape[1])[:, None]
            blocked[slot] = (level_indices < lows[slot]) | (level_indices > highs[slot])
            overlap = (setting.allows[..., None] & ~blocked[slot]).any(axis=1)
            costs[setting.testing] += np.where(overlap, 0, np.inf)

        def compute_min_marginals(slot: int) -> tuple[np.ndarray, np.ndarray]:
            """Return per-tree minimum level costs, net of this setting's offsets, and their sum."""
            min_costs = self._settings[slot].offers(costs, offsets[slot])
            if blocked[slot].any():
                min_costs = np.where(blocked[slot], 0, min_costs)
            return min_costs, np.where(
                blocked[slot], _BLOCKED_COST, min_costs.sum(axis=0)
            )

        beliefs = {}
        for slot, setting in [*self._settings.items()] * _SWEEPS:
            min_costs, beliefs[slot] = compute_min_marginals(slot)
            offsets[slot] = setting.charge(
                costs, offsets[slot], beliefs[slot] / len(min_costs) - min_costs
            )
        bound = sum(self._trees.least(costs))

        # Branch between a setting's two best levels, favoring settings with many trees and a small margin.
        point = lows.copy()
        branch_scores = np.where(lows < highs, 0.0, -1.0)
        cuts = lows.copy()
        epsilon = np.nanstd(leaves.values) / 10 + 1e-300
        for slot, setting in self._settings.items():
            best_two = beliefs[slot].argsort(axis=0, kind="stable")[:2]
            margin = np.diff(
                np.take_along_axis(beliefs[slot], best_two, axis=0), axis=0
            )[0]
            branch_scores[slot] += setting.shape[0] / (margin + epsilon)
            cuts[slot] = best_two.min(axis=0)
            point[slot] = compute_min_marginals(slot)[1].argmin(axis=0)
            costs[setting.testing] += np.where(
                setting.allows[:, point[slot]], 0, np.inf
            )
        slots = np.where((lows < highs).any(axis=0), branch_scores.argmax(axis=0), -1)
        self._descend(values, blocked, point)
        return RelaxationResult(bound, point, slots, cuts[slots, np.arange(n_lots)])

    def _descend(self, values: np.ndarray, blocked: dict, point: np.ndarray) -> None:
        """Improve ``point`` in place by coordinate descent, optimizing one setting at a time."""
        violations = np.zeros(values.shape, np.int16)
        for slot, setting in self._settings.items():
            violations[setting.testing] += ~setting.allows[:, point[slot]]
        values = np.where(values < np.inf, values, 0)
        for _ in range(_MAX_DESCENTS):
            previous_point = point.copy()
            for slot, setting in self._settings.items():
                other_violations = (
                    violations[setting.testing] - ~setting.allows[:, point[slot]]
                )
                contributions = values[setting.testing] * (other_violations == 0)
                totals = np.einsum(
                    "cl,cn->ln", setting.allows.astype(float), contributions
                )
                point[slot] = np.where(blocked[slot], np.inf, totals).argmin(axis=0)
                violations[setting.testing] = (
                    other_violations + ~setting.allows[:, point[slot]]
                )
            if (point == previous_point).all():
                return


def widen(
    leaves: LeafTable, batch: Batch, limits: Mapping[str, Sequence[float]], rise: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand a box around each lot's settings, increasing its worst case by at most ``rise``.

    The worst case is the sum of each tree's maximum reachable leaf. Endpoints expand round-robin,
    each stopping at its limit or just before the first threshold that would exceed its budget. The
    worst case never decreases as the box grows, so no endpoint can move further after the last
    pass. Returns the lows and highs (settings x lots) and the worst case.
    """
    intervals = {name: [batch[name], batch[name]] for name in limits}
    violations = (~leaves.open_to(batch, limits)).astype(np.int16)
    for name, interval in intervals.items():
        violations[leaves.tests[name].trees] += ~leaves.tests[name].met_by(*interval)
    tree_max = np.where(violations == 0, leaves.values[..., None], -np.inf).max(axis=1)
    max_allowed = sum(tree_max) + rise

    def expand_endpoint(name: str, is_upper: bool, fraction: float) -> None:
        conditions = leaves.tests[name]
        value = batch[name]
        stop = np.full(len(value), np.inf)
        other_violations = violations[conditions.trees] - ~conditions.met_by(
            *intervals[name]
        )
        values = leaves.values[conditions.trees, :, None]
        if len(conditions.trees):
            # A leaf becomes reachable once the endpoint crosses its threshold. Thresholds are
            # negated for the lower endpoint so that both directions use the same search.
            thresholds = conditions.above if is_upper else -conditions.up_to
            in_direction = conditions.met_by(
                *((value, value + np.inf) if is_upper else (value - np.inf, value))
            )
            candidate_values = np.where(
                in_direction & (other_violations == 0), values, -np.inf
            )
            budget = fraction * (max_allowed - sum(tree_max)).clip(0)
            stop = _first_over_budget(
                thresholds[..., 0], candidate_values, tree_max[conditions.trees], budget
            )
        if is_upper:
            intervals[name][1] = np.maximum(
                intervals[name][1], np.minimum(stop, limits[name][1])
            )
        else:
            inclusive_low = np.nextafter(-stop, np.inf)
            intervals[name][0] = np.minimum(
                intervals[name][0], np.maximum(inclusive_low, limits[name][0])
            )
        violations[conditions.trees] = other_violations + ~conditions.met_by(
            *intervals[name]
        )
        tree_max[conditions.trees] = np.where(
            violations[conditions.trees] == 0, values, -np.inf
        ).max(axis=1)

    for fraction in _STEP_FRACTIONS:
        for name in limits:
            expand_endpoint(name, False, fraction)
            expand_endpoint(name, True, fraction)
    return *np.array(list(intervals.values())).swapaxes(0, 1), sum(tree_max)


def _first_over_budget(
    thresholds: np.ndarray, values: np.ndarray, tree_max: np.ndarray, budget: np.ndarray
) -> np.ndarray:
    """Return each lot's lowest threshold past which total ``tree_max`` grows by over ``budget``."""
    leaf_order = thresholds.argsort(axis=1, kind="stable")
    thresholds = np.take_along_axis(thresholds, leaf_order, axis=1).ravel()
    steps = np.concatenate(
        [tree_max[:, None], values[np.arange(len(values))[:, None], leaf_order]], 1
    )
    increases = np.diff(np.maximum.accumulate(steps, axis=1), axis=1).reshape(
        len(thresholds), -1
    )
    order = thresholds.argsort(kind="stable")
    over_budget = increases[order].cumsum(axis=0) > budget
    return np.where(
        over_budget[-1], thresholds[order][over_budget.argmax(axis=0)], np.inf
    )
