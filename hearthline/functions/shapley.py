"""Compute exact path-dependent Shapley values of a tree model for a batch of rows.

The value function follows Lundberg et al., "Consistent Individualized Feature Attribution for Tree
Ensembles" (2018): known features take the row's branch, unknown ones average both by cover.
It decomposes into one product game per leaf, whose Shapley values are integrals of a polynomial
(Owen, "Multilinear Extensions of Games", 1972). For each feature j on the path to a leaf of
value v, let z_j be the fraction of cover that follows the path at j's splits, o_j indicate whether
the row follows it, and g_j(t) = z_j + t (o_j - z_j). Then

    phi_i  = v (o_i - z_i) * integral over [0, 1] of the product of g_j, j != i
    phi_ik = v (o_i - z_i) (o_k - z_k) / 2 * the same integral without i and k

The result depends on a row only through its bits o_j, so each leaf precomputes a lookup table over
all bit patterns, and the rows of a batch index into it.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np

from hearthline.functions.ensemble import Batch, Model, Tree

Pair = tuple[str, str]


def base_value(model: Model) -> float:
    """Return the expected value with no features known: the cover-weighted mean prediction."""
    expected_leaf_sum = sum(
        node.leaf_value * node.cover / tree.nodes[0].cover
        for tree in model.trees
        for node in tree.nodes
        if node.feature is None
    )
    return (model.base_score + expected_leaf_sum) / model.scale_factor


def path_pairs(model: Model) -> list[Pair]:
    """Return the sorted feature pairs that share a tree path, including self-pairs."""
    paths = {
        tuple(sorted({node.feature for node, _ in path}))
        for tree in model.trees
        for _, path in tree.paths()
    }
    return sorted(
        {pair for path in paths for pair in combinations_with_replacement(path, 2)}
    )


def compute_shapley_values(model: Model, batch: Batch) -> np.ndarray:
    """Compute Shapley values in defect-rate units, one matrix row per model feature."""
    totals = {name: np.zeros_like(batch[name]) for name in model.features}
    for names, patterns, integrand, slopes in _iter_leaf_integrands(model, batch):
        for name, phi_by_pattern in zip(
            names, np.einsum("pt,ipt->ip", integrand, slopes)
        ):
            totals[name] += phi_by_pattern.take(patterns)
    return np.stack(list(totals.values()))


def compute_interaction_values(
    model: Model, pairs: Sequence[Pair], batch: Batch
) -> np.ndarray:
    """Compute half the Shapley interaction index of each sorted pair, one matrix row per pair.

    A self-pair gets the feature's main effect: its Shapley value minus all its interaction values.
    """
    values = np.zeros((len(pairs), len(batch[model.features[0]])))
    totals = dict(zip(pairs, values))
    for names, patterns, integrand, slopes in _iter_leaf_integrands(model, batch):
        indices = np.arange(len(names))
        lookup = np.einsum("pt,ipt,kpt->ikp", integrand / 2, slopes, slopes)
        lookup[indices, indices] = 0.0
        lookup[indices, indices] = np.einsum(
            "pt,ipt->ip", integrand, slopes
        ) - lookup.sum(axis=1)
        for i, k in combinations_with_replacement(
            sorted(indices, key=names.__getitem__), 2
        ):
            if (names[i], names[k]) in totals:
                totals[names[i], names[k]] += lookup[i, k].take(patterns)
    return values


def _iter_leaf_integrands(model: Model, batch: Batch) -> Iterator[tuple]:
    """Yield each leaf's features, per-row bit patterns, and integrand terms at the Gauss points.

    ``integrand[pattern, point]`` is v times the product of all g_j times the quadrature weight.
    ``slopes[j, pattern, point]`` is (o_j - z_j) / g_j; multiplying by it replaces g_j with its slope.
    """
    grid_cache = {}
    for tree in model.trees:
        for leaf_value, cover_fractions, off_path_bits in _walk_leaves(
            tree, batch, 0, {}, np.uint16(0)
        ):
            if len(cover_fractions) not in grid_cache:
                grid_cache[len(cover_fractions)] = _quadrature_grid(
                    len(cover_fractions)
                )
            on_path, points, weights = grid_cache[len(cover_fractions)]
            z = np.array(list(cover_fractions.values()))[:, None, None]
            delta = on_path - z
            factors = z + points * delta
            integrand = factors.prod(axis=0) * (
                weights * (leaf_value / model.scale_factor)
            )
            yield list(cover_fractions), off_path_bits.astype(
                np.intp
            ), integrand, delta / factors


def _walk_leaves(
    tree: Tree,
    batch: Batch,
    node_id: int,
    cover_fractions: dict[str, float],
    off_path_bits: np.ndarray,
) -> Iterator[tuple]:
    """Yield the leaves below a node. Bit j of ``off_path_bits`` flags rows diverging at feature j."""
    node = tree.nodes[node_id]
    if node.feature is None:
        if cover_fractions:
            yield node.leaf_value, cover_fractions, off_path_bits
        return
    bit = np.uint16(1 << [*cover_fractions, node.feature].index(node.feature))
    goes_left = node.goes_left(batch[node.feature])
    for child_id, off_path in ((node.left_id, ~goes_left), (node.right_id, goes_left)):
        fraction = (
            cover_fractions.get(node.feature, 1.0)
            * tree.nodes[child_id].cover
            / node.cover
        )
        child_fractions = {**cover_fractions, node.feature: fraction}
        yield from _walk_leaves(
            tree, batch, child_id, child_fractions, off_path_bits | off_path * bit
        )


def _quadrature_grid(n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return o_j for all bit patterns, and a Gauss-Legendre rule on [0, 1] exact for them."""
    on_path = 1.0 - ((np.arange(1 << n_features) >> np.arange(n_features)[:, None]) & 1)
    points, weights = np.polynomial.legendre.leggauss((n_features + 1) // 2)
    return on_path[:, :, None], (points + 1) / 2, weights / 2
