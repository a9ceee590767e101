"""Shared NumPy helpers for run-length encoding, ranges and hashing."""

from collections.abc import Iterator, Sequence

import numpy as np

# Odd multipliers: 2^64 divided by the golden ratio, and the two SplitMix64 finalizer constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable `argsort` of non-negative integers.

    Sorting values is several times faster than `argsort`, so each key's high bits are packed above
    its index and sorted. If bits were dropped, the nearly sorted keys are sorted again as needed.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys.astype(np.uint64, copy=False) >> dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    if (
        dropped_bits
        and ((nearly_sorted := keys.take(order))[1:] < nearly_sorted[:-1]).any()
    ):
        return order.take(np.argsort(nearly_sorted, kind="stable"))
    return order


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    lengths = lengths.astype(np.int64, copy=False)
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n contiguous segments to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit each text."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. The segments must cover all of `values`."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each run of integers, given the start indices. Fast when most runs are short."""
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, dtype=np.int64, out=prefix_sums[1:])
    return np.diff(prefix_sums.take(starts), append=prefix_sums[-1])


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Reinterpret values as unsigned and downcast to the smallest dtype that fits."""
    unsigned = values.view(f"<u{values.itemsize}")
    return unsigned.astype(np.min_scalar_type(unsigned.max(initial=0)), copy=False)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight <= `limit`. An oversized element gets its own."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that evenly mixes the bits of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def rolling_hashes(
    values: np.ndarray, window_size: int, base: int = GOLDEN_RATIO_64
) -> np.ndarray:
    """Compute the polynomial hash of each window of unsigned values in log(window_size) passes."""
    if len(values) < window_size:
        return values[:0]
    modulus = 1 << 8 * values.itemsize
    hashes = values
    span = 1
    for bit in f"{window_size:b}"[1:]:
        hashes = hashes[:-span] * pow(base, span, modulus) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * (base % modulus) + values[span:]
            span += 1
    return hashes
