"""Cosine similarity search over short passage embeddings, using a cluster-based (IVF) index.

Benchmark items are indexed with one passage starting at each word. Documents are split into
passages with 50% overlap, so any verbatim copy at least 1.5 passages long contains an exact match
for an indexed passage: it has cosine similarity 1 and the same nearest cluster, regardless of
benchmark size. An edited copy yields several similar passages. Each passage is compared only with
those in its few nearest clusters, so its cost grows with the square root of the benchmark size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from hearthline.llm.batches import sizes_to_offsets, expand_runs
from hearthline.llm.latent import NO_TERM, LatentSpace, hash_terms, normalize_rows
from hearthline.llm.words import Words

# Passage widths in words. Each item uses the largest that guarantees a match for any verbatim copy.
PASSAGE_WIDTHS = (8, 4, 2, 1)

# ``owner`` identifies the passage's source text, and ``place`` is its starting word offset.
PASSAGE_DTYPE = np.dtype(
    [("owner", np.int64), ("place", np.int32), ("terms", np.uint16, PASSAGE_WIDTHS[0])]
)

_KMEANS_ITERATIONS = 6
_SAMPLE_PER_CLUSTER = 64
_MAX_PRODUCT_VALUES = 1 << 20


def item_widths(words: Words) -> np.ndarray:
    """Return the passage width for each item, or 0 for items with no words."""
    return np.select(
        [words.counts >= width + _stride(width) - 1 for width in PASSAGE_WIDTHS],
        PASSAGE_WIDTHS,
    )


def item_passages(words: Words) -> np.ndarray:
    """Return each item's passages using a sliding window with a stride of one word."""
    widths = item_widths(words)
    text_idx, starts = expand_runs(np.where(widths, words.counts - widths + 1, 0))
    return _build_passages(words, text_idx, starts, widths[text_idx])


def text_passages(words: Words, width: int) -> np.ndarray:
    """Split texts into passages with 50% overlap, aligning the last one to the end of its text."""
    last_starts = words.counts - width
    text_idx, passage_idx = expand_runs(
        np.where(last_starts < 0, 0, 1 - -last_starts // _stride(width))
    )
    starts = np.minimum(passage_idx * _stride(width), last_starts[text_idx])
    return _build_passages(words, text_idx, starts, np.full(len(text_idx), width))


@dataclass(frozen=True)
class Clusters:
    """A latent space partitioned into clusters by the centroids in ``centres``."""

    space: LatentSpace
    centres: np.ndarray

    @classmethod
    def fit(
        cls, space: LatentSpace, passages: np.ndarray, n_clusters: int
    ) -> "Clusters":
        """Fit spherical k-means on a sample of passages."""
        order = np.random.default_rng(0).permutation(len(passages))
        vectors = space.embed(
            passages["terms"][order[: _SAMPLE_PER_CLUSTER * n_clusters]]
        )
        centroids = (
            vectors[:n_clusters] if len(vectors) else np.ones_like(space.directions[:1])
        )
        for _ in range(_KMEANS_ITERATIONS):
            sums = centroids / 2
            np.add.at(sums, _nearest_centroids(vectors, centroids, 1)[:, 0], vectors)
            centroids = normalize_rows(sums)
        return cls(space, centroids)

    def deal(
        self, passages: np.ndarray, n_probes: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Assign each passage to its ``n_probes`` nearest clusters.

        Yields (cluster id, passages, vectors) for each non-empty cluster.
        """
        vectors = self.space.embed(passages["terms"])
        nearest = _nearest_centroids(vectors, self.centres, n_probes)
        sorted_idx = np.argsort(nearest, axis=None, kind="stable") // nearest.shape[1]
        offsets = sizes_to_offsets(np.bincount(nearest.ravel()))
        for cluster in np.flatnonzero(np.diff(offsets)).tolist():
            member_idx = sorted_idx[offsets[cluster] : offsets[cluster + 1]]
            yield cluster, passages.take(member_idx), vectors.take(member_idx, axis=0)


def find_similar_pairs(
    vectors: np.ndarray, indexed_vectors: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of both row indices and the cosine for pairs at or above ``min_cosine``."""
    batch_size = 1 + _MAX_PRODUCT_VALUES // len(indexed_vectors)
    for start in range(0, len(vectors), batch_size):
        cosines = vectors[start : start + batch_size] @ indexed_vectors.T
        if len(matches := np.flatnonzero(cosines >= min_cosine)):
            yield start + matches // len(indexed_vectors), matches % len(
                indexed_vectors
            ), cosines.take(matches)


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    nearest = np.empty((len(vectors), min(k, len(centroids))), np.uint16)
    batch_size = 1 + _MAX_PRODUCT_VALUES // 8 // len(centroids)
    for start in range(0, len(vectors), batch_size):
        cosines = vectors[start : start + batch_size] @ centroids.T
        for cluster_ids in nearest[start : start + batch_size].T:
            cluster_ids[:] = cosines.argmax(axis=1)
            cosines[np.arange(len(cosines)), cluster_ids] = -np.inf
    return nearest


def _stride(width: int) -> int:
    return (width + 1) // 2


def _build_passages(
    words: Words, text_idx: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    passages = np.empty(len(text_idx), PASSAGE_DTYPE)
    offsets = np.arange(PASSAGE_WIDTHS[0])
    terms = hash_terms(words).take(
        (words.bounds[text_idx] + starts)[:, None] + offsets, mode="clip"
    )
    passages["owner"], passages["place"] = text_idx, starts
    passages["terms"] = np.where(offsets < widths[:, None], terms, NO_TERM)
    return passages
