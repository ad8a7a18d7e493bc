"""NumPy helpers for code that runs on executors."""

import numpy as np

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 `values`."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(*hashes: np.ndarray | np.uint64) -> np.ndarray:
    """Combine `hashes` element-wise. Order matters, and the first argument must be an array."""
    combined = hashes[0]
    for next_hash in hashes[1:]:
        combined = combined * _GOLDEN_RATIO + next_hash
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert group `lengths` to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal `values`."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct `values` and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(is_run_start(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))
