"""NumPy helpers for ragged arrays, stored as a flat array of values and an array of segment boundaries."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 whose output bits appear independent."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian integer in bytes ``i`` to ``i + 7``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span. ``data`` must have eight bytes of padding after the last span."""
    chunks = sliding_uint64_view(data)
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    offsets = 8 * (positions_in_segments(tail_counts) + 1)
    tail_chunks = chunks[np.repeat(starts[long_spans], tail_counts) + offsets]
    bounds = segment_bounds(tail_counts)
    tail_chunks[bounds[1:] - 1] &= _LOW_BYTE_MASKS[
        lengths[long_spans] - 8 * tail_counts
    ]
    hashes[long_spans] += segment_sums(
        mix64(tail_chunks - offsets.view(np.uint64) * GOLDEN_GAMMA), bounds
    )
    return hashes


def segment_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_segments(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its segment."""
    bounds = segment_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. The last segment must end where ``values`` ends."""
    is_nonempty = np.diff(bounds) > 0
    nonempty_sums = np.add.reduceat(values, bounds[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundaries of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))
