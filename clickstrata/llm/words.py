"""Vectorized word tokenization and hashing over batches of UTF-8 encoded text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickstrata.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    mix64,
    offsets_to_group_ids,
    ranges,
)

# Default word pattern, unless an operator overrides it: a run of anything but ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def _byte_classes(separators: bytes, punctuation: bytes = b"") -> bytes:
    """Build a translation table: 0 for separators, 2 for punctuation and 1 for all other bytes."""
    return bytes(
        0 if byte in separators else 2 if byte in punctuation else 1
        for byte in range(256)
    )


_SPACES = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Tokenization modes. A word is a maximal run of bytes in the same non-zero class.
SPLIT_ON_WHITESPACE = _byte_classes(_SPACES)
DROP_PUNCTUATION = _byte_classes(_NOT_ALPHANUMERIC)
ISOLATE_PUNCTUATION = _byte_classes(_SPACES, _NOT_ALPHANUMERIC)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Hashed:
    """The 64-bit word or n-gram hashes of a batch of texts, with per-text offsets in `bounds`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def ngrams(self, n: int) -> "Hashed":
        """Hash every window of `n` consecutive elements within each text."""
        counts = np.maximum(np.diff(self.bounds) - n + 1, 0)
        n_windows = max(len(self.hashes) - n + 1, 0)
        window_hashes = combine_hashes(
            *(self.hashes[shift : shift + n_windows] for shift in range(n))
        )
        return Hashed(
            window_hashes[ranges(self.bounds[:-1], counts)], lengths_to_offsets(counts)
        )

    def of_text(self, index: int) -> np.ndarray:
        """Return the hashes of the text at `index`."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def text_buckets(self, bits: int) -> np.ndarray:
        """Pack each element's text index (high bits) and low `bits` of its hash into an integer."""
        return offsets_to_group_ids(self.bounds) << bits | self.hashes.view(
            np.int64
        ) & ((1 << bits) - 1)


def utf8_chunks(
    texts: pa.Array | pa.ChunkedArray, size: int = 1 << 18
) -> Iterator[list[bytes]]:
    """Yield whole texts in order, in chunks of about `size` bytes, treating nulls as empty.

    Chunking bounds the memory used by array operations and keeps their data in the CPU cache.
    Always yields at least one chunk.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    chunk_bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // size)) + 1).tolist(),
        len(texts),
    ]
    for start, end in zip(chunk_bounds, chunk_bounds[1:]):
        yield texts[start:end].cast(pa.large_binary()).fill_null(b"").to_pylist()


def hash_words(
    texts: list[bytes], class_table: bytes = SPLIT_ON_WHITESPACE, lower: bool = True
) -> Hashed:
    """Split `texts` into words using `class_table` and hash them, lowercasing A-Z by default."""
    # Trailing padding allows the last word to be read eight bytes at a time.
    data = b" ".join([b"", *texts, b" " * 8])
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    run_starts = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    is_word = byte_classes[run_starts[:-1]] != 0
    starts = run_starts[:-1][is_word]
    lengths = np.diff(run_starts)[is_word]
    bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return Hashed(_hash_spans(data.lower() if lower else data, starts, lengths), bounds)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte block hashes, each keyed by the remaining length."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine_hashes(
            mix64(uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]),
            remaining.view(np.uint64),
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_blocks)
    block_offsets = 8 * ranges(np.ones_like(extra_blocks), extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(
            starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        ),
    )
    return hashes
