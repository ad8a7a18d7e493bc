"""Search all segments sharing a signature for near-duplicates missed by checking only the earliest.

A pair of subsequences is pruned only if it provably cannot match, or if its match could cover no
new word. Both conditions follow from the shingles of the remaining candidates, so the rarest
shingles are probed first and most searches end after a few candidates.
"""

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from clickstrata.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    offsets_to_group_ids,
    ranges,
    is_run_start,
    count_values,
)
from clickstrata.llm.compact_windows import (
    sliding_distinct_counts,
    first_occurrence_starts,
    window_jaccard,
)

if TYPE_CHECKING:
    from clickstrata.llm.passages import Matching

# A segment is `size` shingles starting at word `first`, at index `at` of the document's region and
# `offset` words from its anchor. `uncovered` is set only for segments that may gain a match.
SEGMENT_TYPE = pa.struct(
    [
        *((name, pa.int64()) for name in ("signature", "content")),
        *((name, pa.int32()) for name in ("first", "at", "size", "offset", "fewest")),
        ("uncovered", pa.binary()),
    ]
)
MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.int32(),
        "first": pa.int64(),
        "end": pa.int64(),
        "similarity": pa.float64(),
        "source_id": pa.int64(),
    }
)

# Maximum window starts per segment, and maximum candidates compared with a segment per batch.
_PIECE_STARTS, _AT_ONCE = 512, 128


def extract_segments(
    doc: dict[str, np.ndarray], config: "Matching"
) -> list[np.ndarray]:
    """Return `SEGMENT_TYPE` columns for the parts of `doc`'s intervals that could match elsewhere.

    `doc` contains its region's `shingles`, their positions in the text (`places`), the shingles
    absent from earlier documents (`new`) and from all other documents (`lone`), the `signature`,
    `first`, `last` and `anchor` of each interval, and the word range `match_first` to `match_end`
    of each existing match.
    """
    shingles = doc["shingles"]
    positions = doc["places"]
    width = config.width
    trailing_words = config.shingle_words - 1
    uncovered = np.ones(positions[-1] + trailing_words + 1, bool)
    for start, end in zip(doc["match_first"].tolist(), doc["match_end"].tolist()):
        uncovered[start:end] = False
    is_shared, is_seen = np.zeros((2, positions[-1] + 1), bool)
    is_shared[positions], is_seen[positions] = _not_in(shingles, doc["lone"]), _not_in(
        shingles, doc["new"]
    )
    dense_shingles = np.zeros(len(is_shared), np.int64)
    dense_shingles[positions] = shingles
    occurrence_starts = first_occurrence_starts(dense_shingles, width)
    distinct_counts = np.append(
        sliding_distinct_counts(np.ones_like(is_shared), occurrence_starts, width),
        width,
    )
    is_candidate = np.zeros(len(is_shared), bool)
    is_candidate[
        _find_candidate_starts(is_seen, occurrence_starts, uncovered, 1, config)
    ] = True
    n_matchable = lengths_to_offsets(
        _may_match(is_shared, occurrence_starts, 1, config)
    )
    n_candidates = lengths_to_offsets(is_candidate)

    _, starts, stops, _ = segments = _split_intervals(doc, width)
    signatures, starts, stops, anchors = segments[
        :, n_matchable[stops] > n_matchable[starts]
    ]
    region_offsets = positions.searchsorted(starts)
    sizes = stops - starts + width - 1
    shingle_bytes = shingles.tobytes()
    byte_ranges = zip(
        (8 * region_offsets).tolist(), (8 * (region_offsets + sizes)).tolist()
    )
    content_hashes = np.array(
        [xxh64_intdigest(shingle_bytes[a:b]) - (1 << 63) for a, b in byte_ranges],
        np.int64,
    )
    min_distinct = np.minimum.reduceat(
        distinct_counts, np.column_stack([starts, stops]).ravel()
    )[::2]
    uncovered_masks = np.full(len(starts), None)
    word_ends = starts + sizes + trailing_words
    for index in np.flatnonzero(n_candidates[stops] > n_candidates[starts]).tolist():
        uncovered_masks[index] = uncovered[starts[index] : word_ends[index]].tobytes()
    return [
        signatures,
        content_hashes,
        starts,
        region_offsets,
        sizes,
        starts - anchors,
        min_distinct,
        uncovered_masks,
    ]


def find_additional_matches(segments: pa.Table, config: "Matching") -> pa.Table:
    """Match segments with `uncovered` words against earlier `listed` segments in the same `tile`."""
    segments = segments.sort_by(
        [(name, "ascending") for name in ("tile", "doc_id", "digest", "first")]
    )
    shingle_index = _ShingleIndex(segments, config)
    matches = []
    doc_ids, digests, segment_starts = (
        segments[name].to_pylist() for name in ("doc_id", "digest", "first")
    )
    for row, uncovered_mask in enumerate(segments["uncovered"].to_pylist()):
        if uncovered_mask is not None:
            for start, end, similarity, source in shingle_index.search(
                row, np.frombuffer(uncovered_mask, bool)
            ):
                span = segment_starts[row] + start, segment_starts[row] + end
                matches.append(
                    (doc_ids[row], digests[row], *span, similarity, doc_ids[source])
                )
    return pa.Table.from_struct_array(pa.array(matches, pa.struct(MATCH_SCHEMA)))


class _ShingleIndex:
    """Inverted index over sorted segments, from each shingle to earlier documents' segments."""

    def __init__(self, segments: pa.Table, config: "Matching"):
        column_names = (
            "tile",
            "doc_id",
            "digest",
            "listed",
            "fewest",
            "size",
            "offset",
        )
        (
            tiles,
            doc_ids,
            digests,
            is_indexed,
            min_distinct,
            self._sizes,
            self._offsets,
        ) = (segments[name].to_numpy() for name in column_names)
        self._matching, self._bounds = config, lengths_to_offsets(self._sizes)
        self._shingles = segments["shingles"].combine_chunks().flatten().to_numpy()
        is_group_start = is_run_start(tiles)
        self._fewest = np.minimum.reduceat(
            min_distinct, np.flatnonzero(is_group_start)
        )[np.cumsum(is_group_start) - 1]

        is_group_start |= is_run_start(doc_ids) | is_run_start(digests)
        rows = offsets_to_group_ids(self._bounds)
        doc_starts = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
        terms = combine_hashes(
            self._shingles.view(np.uint64), tiles.view(np.uint64)[rows]
        )
        terms = np.unique(terms, return_inverse=True)[1] * len(segments)
        keys, _ = count_values((terms + rows)[is_indexed[rows]])
        self._postings = keys % len(segments)
        self._lows = keys.searchsorted(terms)
        self._counts = keys.searchsorted(terms + doc_starts[rows]) - self._lows

    def search(
        self, row: int, uncovered: np.ndarray
    ) -> Iterator[tuple[int, int, float, int]]:
        """Yield (start word, end, similarity, source) matches until no more words can be covered."""
        row_slice = slice(self._bounds[row], self._bounds[row + 1])
        cursors = self._lows[row_slice].copy()
        remaining = self._counts[row_slice].copy()
        uncovered = uncovered.copy()
        shingles = self._shingles[row_slice]
        occurrence_starts = first_occurrence_starts(shingles, self._matching.width)
        min_distinct = self._fewest[row]
        visited = set()
        batch_size = 2
        while len(
            starts := _find_candidate_starts(
                remaining > 0,
                occurrence_starts,
                uncovered,
                min_distinct,
                self._matching,
            )
        ):
            active_positions = np.flatnonzero(remaining)
            rarest = active_positions[remaining[active_positions].argmin()]
            n_postings = min(remaining[rarest], batch_size)
            sources = (
                set(
                    self._postings[
                        cursors[rarest] : cursors[rarest] + n_postings
                    ].tolist()
                )
                - visited
            )
            is_rarest = shingles == shingles[rarest]
            cursors[is_rarest] += n_postings
            remaining[is_rarest] -= n_postings
            visited |= sources
            batch_size = min(4 * batch_size, _AT_ONCE)
            if sources:
                yield from self._cover(
                    row, starts, np.array(sorted(sources)), uncovered
                )

    def _cover(
        self, row: int, starts: np.ndarray, sources: np.ndarray, uncovered: np.ndarray
    ) -> Iterator[tuple[int, int, float, int]]:
        """Yield matches with `sources` at `starts` that cover new words, updating `uncovered`."""
        width = self._matching.width
        source_starts = starts + (self._offsets[row] - self._offsets[sources])[:, None]
        pairs = np.nonzero(
            (source_starts >= 0)
            & (source_starts + width <= self._sizes[sources][:, None])
        )
        sources = sources[pairs[0]]
        starts = starts[pairs[1]]
        window_offsets = np.arange(width)
        windows = self._shingles[(self._bounds[row] + starts)[:, None] + window_offsets]
        source_windows = self._shingles[
            (self._bounds[sources] + source_starts[pairs])[:, None] + window_offsets
        ]
        similarity = window_jaccard(
            windows.ravel(),
            source_windows.ravel(),
            np.arange(len(windows)) * width,
            width,
        )
        matched_pairs = np.flatnonzero(similarity >= self._matching.min_similarity)
        is_shared = (
            windows[matched_pairs, :, None] == source_windows[matched_pairs, None, :]
        ).any(axis=2)
        match_starts = starts[matched_pairs] + is_shared.argmax(axis=1)
        match_ends = (
            starts[matched_pairs]
            + self._matching.min_words
            - is_shared[:, ::-1].argmax(axis=1)
        )
        for pair, start, end in zip(
            matched_pairs.tolist(), match_starts.tolist(), match_ends.tolist()
        ):
            if uncovered[start:end].any():
                uncovered[start:end] = False
                yield start, end, similarity[pair], sources[pair]


def _not_in(shingles: np.ndarray, excluded: np.ndarray) -> np.ndarray:
    """Return a mask of the `shingles` not in `excluded`; faster than `np.isin` on short arrays."""
    excluded = np.sort(excluded)
    return excluded.searchsorted(shingles) == excluded.searchsorted(shingles, "right")


def _split_intervals(intervals: dict[str, np.ndarray], width: int) -> np.ndarray:
    """Split `intervals` and return each segment's signature, start, stop and anchor, in start order."""
    first, last, anchor = (intervals[name] for name in ("first", "last", "anchor"))
    first_bucket, last_bucket = (
        (bound - anchor + width) // _PIECE_STARTS for bound in (first, last)
    )
    interval_ids = np.arange(len(first_bucket)).repeat(last_bucket - first_bucket + 1)
    buckets = ranges(first_bucket, last_bucket - first_bucket + 1)
    bucket_starts = anchor[interval_ids] - width + buckets * _PIECE_STARTS
    starts = np.maximum(first[interval_ids], bucket_starts)
    stops = np.minimum(last[interval_ids] + 1, bucket_starts + _PIECE_STARTS)
    segments = np.array(
        [
            intervals["signature"][interval_ids] ^ buckets,
            starts,
            stops,
            anchor[interval_ids],
        ]
    )
    return segments[:, starts.argsort()]


def _may_match(
    is_shared: np.ndarray,
    occurrence_starts: np.ndarray,
    min_distinct: int,
    config: "Matching",
) -> np.ndarray:
    """Check whether each window could match a source that shares only the `is_shared` shingles.

    A source's subsequence is known to have at least `min_distinct` distinct shingles.
    """
    n_shared, n_missing = (
        sliding_distinct_counts(mask, occurrence_starts, config.width)
        for mask in (is_shared, ~is_shared)
    )
    return (
        n_shared / (n_missing + np.maximum(n_shared, min_distinct))
        >= config.min_similarity
    )


def _find_candidate_starts(
    is_shared: np.ndarray,
    occurrence_starts: np.ndarray,
    uncovered: np.ndarray,
    min_distinct: int,
    config: "Matching",
) -> np.ndarray:
    """Return starts of windows that may match and whose shared shingles span an `uncovered` word."""
    starts = _may_match(is_shared, occurrence_starts, min_distinct, config).nonzero()[0]
    positions = is_shared.nonzero()[0]
    span_starts = positions[positions.searchsorted(starts)]
    span_ends = (
        positions[positions.searchsorted(starts + config.width) - 1]
        + config.shingle_words
    )
    prefix_sums = lengths_to_offsets(uncovered)
    return starts[prefix_sums[span_ends] > prefix_sums[span_starts]]
