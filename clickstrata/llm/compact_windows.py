"""Compact windows: intervals that group the subsequences of a text sharing a min-hash.

In the Cartesian tree of a text's shingle hashes, the node at c whose subtree spans [l, r] holds
the minimum hash of every subsequence within [l, r] that contains c (Feng and Deng, Allign,
SIGMOD 2021). Only subtrees with at least t shingles are needed, and there are about 2n / t.
"""

from itertools import combinations

import numpy as np

from clickstrata.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    ranges,
    is_run_start,
)


def cartesian_windows(
    values: np.ndarray, text_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each compact window's first start, last start and anchor, sorted by anchor.

    Every subsequence of `width` values within a text starts in exactly one window, whose anchor
    is the position of its leftmost minimum. The trees for all texts are built together, level by
    level. Tied minima are split in one step, so repetitive text does not produce deep trees.
    Values that cannot be the root of a subtree of at least `width` values are filtered out first
    to avoid scanning them at each level.
    """
    nodes = _find_root_candidates(values, width)
    node_values = values[nodes]
    starts, ends = text_offsets[:-1], text_offsets[1:]
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide_enough := ends - starts >= width).any():
        starts = starts[is_wide_enough]
        ends = ends[is_wide_enough]
        node_starts = nodes.searchsorted(starts)
        sizes = nodes.searchsorted(ends) - node_starts
        offsets = lengths_to_offsets(sizes)[:-1]
        node_idx = ranges(node_starts, sizes)
        subtree_values = node_values[node_idx]
        minima = np.minimum.reduceat(subtree_values, offsets)
        roots = np.flatnonzero(subtree_values == np.repeat(minima, sizes))
        anchors = nodes[node_idx[roots]]
        subtree_ids = np.searchsorted(offsets, roots, "right") - 1
        is_first_root = is_run_start(subtree_ids)
        left_bounds = np.where(
            is_first_root, starts[subtree_ids], np.append(0, anchors[:-1]) + 1
        )
        first_starts = np.maximum(left_bounds, anchors - width + 1)
        last_starts = np.minimum(anchors, ends[subtree_ids] - width)
        levels.append(
            np.stack([first_starts, last_starts, anchors])[
                :, first_starts <= last_starts
            ]
        )
        starts = np.concatenate(
            [left_bounds, anchors[np.append(is_first_root[1:], True)] + 1]
        )
        ends = np.concatenate([anchors, ends])
    windows = np.hstack(levels)
    return tuple(windows[:, np.argsort(windows[2])])


def merge_tied_windows(
    values: np.ndarray, text_offsets: np.ndarray, windows: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    """Merge adjacent windows with the same minimum value, keeping the first anchor.

    Repetitive text would otherwise produce a window at every position. Only merged windows can
    have start positions after their anchor.
    """
    first, last, anchor = windows
    is_group_start = is_run_start(values[anchor]) | np.isin(first, text_offsets)
    return (
        first[is_group_start],
        last[np.roll(is_group_start, -1)],
        anchor[is_group_start],
    )


def intersect_windows(
    windows: dict[str, np.ndarray], hashes: int, band_size: int
) -> dict[str, np.ndarray]:
    """Intersect `windows` for every combination of `band_size` out of `hashes` hash functions.

    Each window has a `function`, a `signature`, `first` and `last` start positions and an
    `anchor`. Windows from the same hash function must not overlap. The signature of an
    intersection combines the signatures of its windows.
    """
    by_function = []
    for function_id in range(hashes):
        indices = np.flatnonzero(windows["function"] == function_id)
        indices = indices[np.argsort(windows["first"][indices])]
        by_function.append({name: column[indices] for name, column in windows.items()})
    intersections = []
    for acc, *others in combinations(by_function, band_size):
        for other in others:
            low = np.searchsorted(other["last"], acc["first"])
            overlaps = np.searchsorted(other["first"], acc["last"], "right") - low
            acc_idx = np.repeat(np.arange(len(low)), overlaps)
            other_idx = ranges(low, overlaps)
            acc = {
                "signature": combine_hashes(
                    acc["signature"][acc_idx], other["signature"][other_idx]
                ),
                "first": np.maximum(acc["first"][acc_idx], other["first"][other_idx]),
                "last": np.minimum(acc["last"][acc_idx], other["last"][other_idx]),
                "anchor": acc["anchor"][acc_idx],
            }
        intersections.append(acc)
    names = ("signature", "first", "last", "anchor")
    return {
        name: np.concatenate([acc[name] for acc in intersections]) for name in names
    }


def hash_shingle_windows(shingles: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-independent hash of each sliding window of `width` shingles."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    return prefix_sums[width:] - prefix_sums[: max(len(prefix_sums) - width, 0)]


def window_jaccard(
    a: np.ndarray, b: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Compute the Jaccard similarity of `a` and `b` over `width` shingles at each of `starts`."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        rows = np.sort(rows, axis=1)
        return 1 + np.count_nonzero(rows[:, 1:] != rows[:, :-1], axis=1)

    indices = starts[:, None] + np.arange(width)
    union_size = count_distinct(np.hstack([a[indices], b[indices]]))
    return (
        count_distinct(a[indices]) + count_distinct(b[indices]) - union_size
    ) / union_size


def sliding_jaccard(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Compute `window_jaccard` at every start of equal-length arrays, without per-window sorts."""

    def count_distinct(shingles: np.ndarray, size: int) -> np.ndarray:
        return sliding_distinct_counts(
            np.ones(len(shingles), bool), first_occurrence_starts(shingles, size), size
        )

    union_size = count_distinct(np.column_stack([a, b]).ravel(), 2 * width)[::2]
    return (
        count_distinct(a, width) + count_distinct(b, width) - union_size
    ) / union_size


def first_occurrence_starts(shingles: np.ndarray, width: int) -> np.ndarray:
    """For each shingle, return the start of the earliest window where it is a first occurrence."""
    order = np.argsort(shingles, kind="stable")
    since = np.zeros(len(shingles), np.int64)
    since[order[1:]] = np.where(is_run_start(shingles[order])[1:], 0, order[:-1] + 1)
    return np.maximum(since, np.arange(len(shingles)) - width + 1)


def sliding_distinct_counts(
    mask: np.ndarray, since: np.ndarray, width: int
) -> np.ndarray:
    """Count the distinct shingles selected by `mask` in each sliding window."""
    entry_counts = np.bincount(since[mask], minlength=len(mask))
    return ((entry_counts - mask).cumsum() + mask)[: len(mask) - width + 1]


def _find_root_candidates(values: np.ndarray, width: int) -> np.ndarray:
    """Return the indices of unsigned `values` that are the minimum of some `width`-long window."""
    if len(values) < width:
        return np.empty(0, np.int64)
    padding = np.zeros(width - 1, values.dtype)
    minima = np.concatenate(
        [padding, _sliding_extreme(np.minimum, values, width), padding]
    )
    return np.flatnonzero(values == _sliding_extreme(np.maximum, minima, width))


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over `width` values by doubling the window size."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = ufunc(values[:-step], values[step:])
        current_width += step
    return values
