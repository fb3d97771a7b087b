"""NumPy routines for bucketing the suffixes of a batch and finding their matches."""

import numpy as np

from hearthline.llm.batches import Texts, expand_runs

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BATCH_SIZE = 1 << 13


def find_anchored_runs(
    texts: Texts, length: int, max_run: int
) -> tuple[np.ndarray, ...]:
    """Find runs of adjacent suffixes that share an anchor, as (text index, start, size, anchor).

    A suffix's *anchor* is its minimizer: the minimum hash of the short substrings in its first
    ``length`` bytes. Suffixes that share those bytes therefore share an anchor. Suffixes shorter
    than ``length`` are skipped, all others belong to exactly one run, and no run has more than
    ``max_run`` suffixes. Periodic text can match within a run, so a run in which the anchor recurs
    is split into at least two. This ensures that a suffix with a match always has an anchor shared
    by multiple runs.
    """
    n_windows = len(texts.data) - length + 1
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    recurrences = [np.empty(0, np.int64)]
    prev_anchor = None
    for offset in range(0, n_windows, _WINDOW_BATCH_SIZE):
        min_hashes, last_hashes = _window_hashes(
            texts.data[offset : offset + _WINDOW_BATCH_SIZE + length - 1], length
        )
        changed = np.concatenate(
            [[min_hashes[0] != prev_anchor], min_hashes[1:] != min_hashes[:-1]]
        )
        change_points.append(offset + np.flatnonzero(changed))
        anchors.append(min_hashes[changed])
        recurrences.append(
            offset + np.flatnonzero((last_hashes == min_hashes) & ~changed)
        )
        prev_anchor = min_hashes[-1]
    change_points = np.concatenate([*change_points, [n_windows]])
    anchors = np.concatenate(anchors)
    has_recurrence = (
        np.diff(np.searchsorted(np.concatenate(recurrences), change_points)) > 0
    )

    eligible_rows = np.flatnonzero(texts.sizes >= length)
    text_start = texts.bounds[eligible_rows]
    suffix_end = texts.bounds[eligible_rows + 1] - length + 1
    first_run = np.searchsorted(change_points, text_start, "right") - 1
    text_idx, run_offset = expand_runs(
        np.searchsorted(change_points, suffix_end) - first_run
    )
    run_idx = first_run[text_idx] + run_offset
    start = np.maximum(change_points[run_idx], text_start[text_idx])
    size = np.minimum(change_points[run_idx + 1], suffix_end[text_idx]) - start

    chunk_size = np.minimum(
        np.where(has_recurrence[run_idx], (size + 1) // 2, size), max_run
    )
    parent_run, chunk_idx = expand_runs(-(-size // chunk_size))
    return (
        eligible_rows[text_idx][parent_run],
        (start - text_start[text_idx])[parent_run] + chunk_idx * chunk_size[parent_run],
        np.minimum(
            size[parent_run] - chunk_idx * chunk_size[parent_run],
            chunk_size[parent_run],
        ),
        anchors[run_idx][parent_run].view(np.int64),
    )


def longest_previous_factors(prefixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest common prefix (LCP) with any earlier suffix.

    Row ``i`` of ``prefixes`` holds the first bytes of the suffix at ``positions[i]``, and match
    lengths are capped at the row width. In suffix array order, the LCP never grows with distance,
    so the best earlier match is the nearest smaller position on either side (Crochemore and
    Ilie, "Computing Longest Previous Factor in linear time and applications", 2008).
    """
    n, width = prefixes.shape
    suffix_array = np.argsort(prefixes.view(f"S{width}").ravel(), kind="stable")
    prefixes = prefixes.take(suffix_array, axis=0)
    positions = positions[suffix_array]
    max_lcp = np.zeros(n, np.int64)
    for nearest in (
        previous_smaller_indices(positions),
        n - 1 - previous_smaller_indices(positions[::-1])[::-1],
    ):
        mismatches = prefixes != prefixes.take(nearest, axis=0, mode="clip")
        lcp = mismatches.argmax(axis=1)
        lcp[(lcp == 0) & ~mismatches[:, 0]] = width
        max_lcp = np.maximum(max_lcp, lcp * ((nearest >= 0) & (nearest < n)))
    factors = np.empty(n, np.int64)
    factors[suffix_array] = max_lcp
    return factors


def previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each non-negative value, or -1 if none."""
    # Sparse table: minima[k][j] is the minimum of the 2**k values before index j, with a leading
    # -1 as a sentinel.
    minima = [np.concatenate([[-1], values], dtype=values.dtype)]
    values = minima[0][1:]
    while (step := 1 << (len(minima) - 1)) * 2 <= len(values):
        prev_level = minima[-1]
        minima.append(
            np.concatenate(
                [prev_level[:step], np.minimum(prev_level[step:], prev_level[:-step])]
            )
        )
    indices = np.arange(len(values))
    for level in reversed(range(len(minima))):
        indices[np.flatnonzero(minima[level].take(indices) >= values)] -= 1 << level
    return indices - 1


def _window_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and last hash of each ``length``-byte sliding window, using doubling."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes *= _MULTIPLIER
    hashed_bytes = 8
    while 2 * hashed_bytes <= length // 3:
        hashes = (hashes[:-hashed_bytes] ^ (hashes[:-hashed_bytes] >> 29)) + hashes[
            hashed_bytes:
        ]
        hashes *= _MULTIPLIER
        hashed_bytes *= 2
    min_hashes = hashes
    n_covered = 1
    hashes_per_window = length - hashed_bytes + 1
    while step := min(n_covered, hashes_per_window - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    return min_hashes, hashes[hashes_per_window - 1 :]
