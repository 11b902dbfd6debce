"""Vectorized NumPy and Arrow helpers for processing batches of text."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_BYTES_PER_ROW = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given consecutive segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return segment_ids, np.arange(len(segment_ids)) - np.repeat(
        sizes_to_offsets(sizes)[:-1], sizes
    )


def batch_slices(sizes: np.ndarray, target_bytes: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the last row, is less than ``target_bytes``."""
    sizes = sizes.astype(np.int64) + _BYTES_PER_ROW
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def text_batch_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split texts into slices of about ``target_bytes`` to bound memory use per batch."""
    return batch_slices(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Invert ``to_byte_buffer`` without copying. ``data_type`` must be ``large_string`` or ``large_binary``."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def keep_low_bytes(values: np.ndarray, byte_counts: np.ndarray | int) -> np.ndarray:
    """Mask each value from ``sliding_uint64`` to its lowest ``byte_counts`` bytes."""
    return values & _LOW_BYTES[np.minimum(byte_counts, 8)]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def to_space_delimited_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_byte_buffer``, but append a space to each text so that words never span two texts."""
    return to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2] - boundaries[::2]


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range."""
    windows = sliding_uint64(data)
    hashes = (
        keep_low_bytes(windows[starts], lengths)
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_ranges = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_ranges] - 1) // 8
    segment_ids, positions = segment_indices(extra_chunk_counts)
    range_indices = long_ranges[segment_ids]
    chunk_offsets = 8 * positions + 8
    chunks = keep_low_bytes(
        windows[starts[range_indices] + chunk_offsets],
        lengths[range_indices] - chunk_offsets,
    )
    hashes[long_ranges] += np.add.reduceat(
        mix64(chunks + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(extra_chunk_counts)[:-1],
    )
    return mix64(hashes)


def hash_text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    data, offsets = to_space_delimited_buffer(texts)
    starts, lengths = find_true_runs(~is_space(data))
    return hash_byte_ranges(data, starts, lengths), np.diff(
        np.searchsorted(starts, offsets)
    )


def hash_ngrams(
    word_hashes: np.ndarray, positions: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram ending at each word. N-grams at the start of a text may have fewer than ``ngram_size`` words."""
    ngram_hashes = word_hashes.copy()
    text_starts = np.flatnonzero(positions == 0)
    for _ in range(ngram_size - 1):
        ngram_hashes[1:] = ngram_hashes[:-1] * GOLDEN_GAMMA
        ngram_hashes[text_starts] = 0
        ngram_hashes += word_hashes
    return mix64(ngram_hashes)
