"""Link 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the
thresholds sum to ``distance - m + 1``. Any two fingerprints within the distance then differ by no
more than the threshold in at least one partition (Qin et al., "GPH: Similarity Search in Hamming
Space", 2018). Every such allocation gives exact results, so each fingerprint uses its cheapest one:
it skips partitions where it has many candidates and searches a larger radius in the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hearthline.llm.batches import (
    expand_runs,
    broadcast_model,
    slices_by_weight,
    sum_over_rows,
    rebatch_by_key,
)
from hearthline.llm.components import EDGE_SCHEMA, compute_star_edges
from hearthline.session import materialize

BITS = 64
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 50
_HISTOGRAM_BITS = 16
_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions, with statistics for estimating candidate counts.

    The positions are split into parts small enough for a histogram. ``shells[p][d, v]`` is the
    fraction of all fingerprints whose part ``p`` is at Hamming distance ``d`` from the value ``v``.
    """

    bits: np.ndarray
    shells: list[np.ndarray]

    def shares_within(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate, in row ``t``, the fraction of fingerprints within ``t`` bits of each input."""
        parts = zip(self.shells, _histogram_parts(self.bits))
        pmf, *part_pmfs = (
            shell[:, _project_bits(fingerprints, part)] for shell, part in parts
        )
        for part_pmf in part_pmfs:
            pmf = np.stack(
                [(pmf[: d + 1] * part_pmf[d::-1]).sum(0) for d in range(len(pmf))]
            )
        return pmf.cumsum(axis=0)

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``threshold`` of this partition's bits."""
        bit_masks = [1 << int(bit) for bit in self.bits]
        masks = [
            sum(subset)
            for n in range(threshold + 1)
            for subset in combinations(bit_masks, n)
        ]
        return np.array(masks, np.uint64).view(np.int64)

    @property
    def mask(self) -> np.int64:
        return np.bitwise_or.reduce(self.flips(1))


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile: int = 512
) -> DataFrame:
    """Return edges (``node``, smaller ``parent``) linking fingerprints within ``max_distance``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Buckets with
    more than ``tile`` index entries or probes are split into tiles of about that size and spread
    across tasks. Each task keeps only a spanning forest of its verified pairs, which yields the
    same connected components as keeping every pair.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    n, correlation = _bit_correlation(fingerprints)
    groups = group_correlated_bits(correlation, partition_count(n, max_distance))
    get_partitions = broadcast_model(
        fingerprints.sparkSession,
        _build_bit_partitions(fingerprints, groups, n, max_distance),
    )

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_signatures(
                batch["fingerprint"].to_numpy(), get_partitions(), n
            )

    buckets_df = fingerprints.mapInArrow(
        emit_signatures, "part long, signature long, probe boolean, fingerprint long"
    ).select(xxhash64("part", "signature").alias("bucket"), "probe", "fingerprint")
    cells_df = (
        _tile_skewed_buckets(buckets_df, tile)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells_df.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), EDGE_SCHEMA
    )


def partition_count(n: int, max_distance: int) -> int:
    """Return the cheapest number of bit partitions for ``n`` uniformly distributed fingerprints.

    Larger inputs favour fewer, wider partitions, which need more probes but have smaller buckets.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        budgets = map(len, np.array_split(range(max_distance + 1), n_partitions))
        return sum(_hamming_ball_size(width, budget - 1) for budget in budgets) * (
            PROBE_COST + n / 2**width
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(correlation: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Split the bits into ``n_groups`` groups, greedily adding the most correlated unassigned bit.

    Correlated bits have low selectivity. Grouping them confines the effect to one partition, which
    the threshold allocation can then skip, instead of degrading every partition.
    """
    abs_corr = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for width in map(len, np.array_split(range(BITS), n_groups)):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, with one row per partition and one column per query.

    ``costs[i, u, q]`` is the cost to query ``q`` of threshold ``u - 1`` in partition ``i``. Uses
    dynamic programming to allocate exactly ``costs.shape[1] - 1`` units across the partitions.
    """
    n_partitions, n_options, n_queries = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = [
            min_costs[units::-1] + cost[: units + 1] for units in range(n_options)
        ]
        choices.append(np.stack([total.argmin(axis=0) for total in totals]))
        min_costs = np.stack([total.min(axis=0) for total in totals])
    units = np.empty((n_partitions, n_queries), np.int64)
    units[0] = n_options - 1
    for partition in range(n_partitions - 1, 0, -1):
        units[partition] = choices[partition - 1][units[0], np.arange(n_queries)]
        units[0] -= units[partition]
    return units - 1


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))


def _project_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return ((fingerprints[:, None] >> bits) & 1) @ (1 << np.arange(len(bits)))


def _histogram_parts(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))


def _bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the correlation matrix of their bits."""

    def add_products(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = np.ones((len(batch), BITS + 1))
        bits[:, :BITS] = (
            batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS)
        ) & 1
        acc += bits.T @ bits

    products = sum_over_rows(fingerprints, add_products, (BITS + 1, BITS + 1))
    n = int(products[BITS, BITS])
    moments = products[:BITS, :BITS] / max(n, 1)
    covariance = moments - np.outer(moments.diagonal(), moments.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return n, covariance / np.outer(stddev, stddev)


def _build_bit_partitions(
    fingerprints: DataFrame, groups: list[np.ndarray], n: int, max_distance: int
) -> list[BitPartition]:
    parts = [part for group in groups for part in _histogram_parts(group)]

    def add_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for counts, part in zip(acc, parts):
            np.add.at(counts, _project_bits(batch["fingerprint"].to_numpy(), part), 1.0)

    def compute_distance_pmf(counts: np.ndarray, width: int) -> np.ndarray:
        values = np.arange(1 << width)
        pmf = np.zeros((max_distance + 1, len(values)), np.float32)
        pmf[0] = counts[values] / max(n, 1)
        for bit in range(width):
            pmf[1:] += pmf[:-1, values ^ (1 << bit)]
        return pmf

    histograms = iter(
        sum_over_rows(fingerprints, add_counts, (len(parts), 1 << _HISTOGRAM_BITS))
    )
    return [
        BitPartition(
            group,
            [
                compute_distance_pmf(next(histograms), len(part))
                for part in _histogram_parts(group)
            ],
        )
        for group in groups
    ]


def _generate_signatures(
    fingerprints: np.ndarray, partitions: list[BitPartition], n: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's index entry for every partition, plus its allocated probes."""

    def estimate_costs(partition: BitPartition) -> np.ndarray:
        n_candidates = n * partition.shares_within(fingerprints)
        n_probes = np.array(
            [
                [_hamming_ball_size(len(partition.bits), t)]
                for t in range(len(n_candidates))
            ],
            float,
        )
        return np.vstack(
            [np.zeros(len(fingerprints)), n_candidates + PROBE_COST * n_probes]
        )

    def emit_batches(part: int, selected: np.ndarray, threshold: int, is_probe: bool):
        flip_masks = partitions[part].flips(threshold)
        for chunk in slices_by_weight(
            np.full(len(selected), len(flip_masks)), _BATCH_SIZE
        ):
            signature = (
                (selected[chunk, None] & partitions[part].mask) ^ flip_masks
            ).ravel()
            yield pa.record_batch(
                {
                    "part": np.full(len(signature), part),
                    "signature": signature,
                    "probe": np.full(len(signature), is_probe),
                    "fingerprint": np.repeat(selected[chunk], len(flip_masks)),
                }
            )

    allocation = allocate_thresholds(
        np.stack([estimate_costs(partition) for partition in partitions])
    )
    for part, thresholds in enumerate(allocation):
        yield from emit_batches(part, fingerprints, 0, is_probe=False)
        for threshold in np.unique(thresholds[thresholds >= 0]):
            yield from emit_batches(
                part, fingerprints[thresholds == threshold], threshold, is_probe=True
            )


def _tile_skewed_buckets(buckets_df: DataFrame, tile: int) -> DataFrame:
    """Assign ``cell`` keys so each probe shares exactly one cell with each entry in its bucket.

    A skewed bucket is salted into a grid: index entries are replicated along their grid row and
    probes along their grid column.
    """
    is_probe = col("probe")
    grid_sizes_df = buckets_df.groupBy("bucket").agg(
        ceil(count_if(~is_probe) / tile).alias("lines"),
        ceil(count_if(is_probe) / tile).alias("columns"),
    )
    skewed_df = materialize(grid_sizes_df.filter("lines > 1 OR columns > 1"))

    def get_tile_count(probe_column: str, entry_column: str) -> Column:
        return coalesce(
            when(is_probe, col(probe_column)).otherwise(col(entry_column)), lit(1)
        )

    salt = 1 + pmod(xxhash64("fingerprint"), get_tile_count("columns", "lines"))
    n_replicas = get_tile_count("lines", "columns")
    replica = col("other")
    cell = when(is_probe, xxhash64("bucket", replica, salt)).otherwise(
        xxhash64("bucket", salt, replica)
    )
    return (
        buckets_df.join(skewed_df, "bucket", "left")
        .withColumn(
            "other", explode(when(n_replicas > 0, sequence(lit(1), n_replicas)))
        )
        .select(cell.alias("cell"), "probe", "fingerprint")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each cell's probes with its index entries and yield a spanning forest of matches."""
    for batch in rebatch_by_key(batches, "cell"):
        cell, is_probe, fingerprint = (
            column.to_numpy(False) for column in batch.columns
        )
        entries = fingerprint[~is_probe]
        queries = fingerprint[is_probe]
        starts = np.searchsorted(cell[~is_probe], cell[is_probe], "left")
        n_candidates = (
            np.searchsorted(cell[~is_probe], cell[is_probe], "right") - starts
        )
        node = parent = np.empty(0, np.int64)
        for chunk in slices_by_weight(n_candidates, _BATCH_SIZE):
            query_idx, offsets = expand_runs(n_candidates[chunk])
            left = queries[chunk][query_idx]
            right = entries[starts[chunk][query_idx] + offsets]
            distance = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (distance <= max_distance) & (left > right)
            node, parent = compute_star_edges(
                np.r_[node, left[is_match]], np.r_[parent, right[is_match]]
            )
        yield pa.record_batch({"node": node, "parent": parent})
