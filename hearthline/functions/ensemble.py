"""Data structures for a boosted-tree model, with vectorized batch inference."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Maps feature names to values (NaN if missing). The arrays only need to be broadcast-compatible.
Batch = Mapping[str, np.ndarray]


class Node(NamedTuple):
    """A split node, or a leaf if ``feature`` is None. ``cover`` is its training row count."""

    feature: str | None = None
    threshold: float | None = None
    left_id: int | None = None
    right_id: int | None = None
    missing_left: bool | None = None
    leaf_value: float | None = None
    cover: float | None = None
    gain: float | None = None

    def goes_left(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the values that take the left branch. NaN always compares false."""
        return (
            ~(values > self.threshold)
            if self.missing_left
            else values <= self.threshold
        )


# The splits from the root to a leaf, each paired with whether the path takes the left branch.
Path = tuple[tuple[Node, bool], ...]


class Tree(NamedTuple):
    """A decision tree. A node's id is its index in ``nodes``, with the root at index 0."""

    round_no: int
    nodes: tuple[Node, ...]

    def leaf_ids(self, batch: Batch, node_id: int = 0) -> np.ndarray:
        """Return the id of the leaf that each row reaches."""
        node = self.nodes[node_id]
        if node.feature is None:
            return np.uint8(node_id) if node_id < 256 else np.uint32(node_id)
        left = self.leaf_ids(batch, node.left_id)
        right = self.leaf_ids(batch, node.right_id)
        # Branchless np.where: byte arithmetic is several times faster on mixed masks.
        return right ^ (
            node.goes_left(batch[node.feature]).view(np.uint8) * (left ^ right)
        )

    def output(self, batch: Batch) -> np.ndarray:
        """Return the leaf value for each row."""
        return np.array([node.leaf_value or 0.0 for node in self.nodes]).take(
            self.leaf_ids(batch)
        )

    def paths(self, node_id: int = 0, prefix: Path = ()) -> Iterator[tuple[int, Path]]:
        """Yield each leaf id with its decision path."""
        node = self.nodes[node_id]
        if node.feature is None:
            yield node_id, prefix
        else:
            yield from self.paths(node.left_id, (*prefix, (node, True)))
            yield from self.paths(node.right_id, (*prefix, (node, False)))


class Model(NamedTuple):
    """A defect-rate model: (``base_score`` + one leaf value per tree) / ``scale_factor``.

    ``trees`` are ordered by boosting round. ``formulas`` maps each derived feature in ``features``
    to its SQL expression, so the model can be applied directly to a lot table.
    ``label`` is the name of the target column the model was trained on.
    """

    experiment_id: str
    model_name: str
    features: tuple[str, ...]
    formulas: Mapping[str, str]
    base_score: float
    scale_factor: float
    trees: tuple[Tree, ...]
    label: str = "defect_rate"

    def scores(self, batch: Batch) -> np.ndarray:
        """Return each row's raw score, in the scaled units used for training."""
        shape = np.broadcast_shapes(*{values.shape for values in batch.values()})
        total = np.full(shape, self.base_score, dtype=float)
        for tree in self.trees:
            total += tree.output(batch)
        return total

    def predict(self, batch: Batch) -> np.ndarray:
        """Return each row's predicted defect rate."""
        return self.scores(batch) / self.scale_factor

    def round_numbers(self) -> list[int]:
        """Return the distinct boosting rounds in ascending order."""
        return sorted({tree.round_no for tree in self.trees})

    def predict_by_round(self, batch: Batch) -> np.ndarray:
        """Return the predictions after each boosting round, one matrix row per round."""
        total = self._replace(trees=()).scores(batch)
        scores_by_round = {}
        for tree in self.trees:
            total = scores_by_round[tree.round_no] = total + tree.output(batch)
        return np.stack(list(scores_by_round.values())) / self.scale_factor


def assemble_trees(node_rows: Iterable[dict]) -> tuple[Tree, ...]:
    """Build trees from node table rows, in boosting order and with contiguous node ids."""
    rows_by_tree = defaultdict(list)
    for row in node_rows:
        rows_by_tree[row["round_no"], row["tree_id"]].append(row)
    return tuple(
        _build_tree(round_no, rows)
        for (round_no, _), rows in sorted(rows_by_tree.items())
    )


def _build_tree(round_no: int, rows: list[dict]) -> Tree:
    rows = sorted(rows, key=lambda row: (row["node_id"] != 0, row["node_id"]))
    index_by_id = {row["node_id"]: index for index, row in enumerate(rows)}
    nodes = (Node(*(row[field] for field in Node._fields)) for row in rows)
    renumbered = (
        node._replace(
            left_id=index_by_id.get(node.left_id),
            right_id=index_by_id.get(node.right_id),
        )
        for node in nodes
    )
    return Tree(round_no, tuple(renumbered))
