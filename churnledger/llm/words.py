"""Vectorized word splitting that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa
import xxhash

from churnledger.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64

# Longer words are rare and are hashed individually.
_MAX_VECTORIZED_WORD_BYTES = 64
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class WordSpans:
    """The words of a text column, stored as byte ranges in a single buffer.

    Words are delimited by ASCII whitespace. Text `i` starts at byte `text_bounds[i]` of `data`
    and is followed by one space; its word indices run from `bounds[i]` up to `bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad with spaces so an eight-byte read at the start of any word stays in bounds.
        joined = b" ".join([b"", *raw, b" " * 8])
        self.buffer = joined.lower() if lower else joined
        self.data = np.frombuffer(self.buffer, np.uint8)
        self.text_bounds = 1 + lengths_to_offsets(
            np.fromiter(map(len, raw), np.int64, len(raw)) + 1
        )

        is_whitespace = (self.data == 0x20) | (self.data - 0x09 <= 0x0D - 0x09)
        edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at the given indices."""
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.buffer[start:end] for start, end in spans]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.buffer, strides=(1,))
        lengths = self.ends - self.starts

        def read_lane(indices, offset: int) -> np.ndarray:
            masks = _BYTE_MASKS.take(lengths[indices] - offset, mode="clip")
            return lanes[self.starts[indices] + offset] & masks

        hashes = mix64(
            lengths.view(np.uint64) * GOLDEN_RATIO_64 ^ read_lane(slice(None), 0)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_WORD_BYTES, 8):
            hashes[pending] = mix64(hashes[pending] ^ read_lane(pending, offset))
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh64_intdigest, self.spelled(pending)), np.uint64
        )
        return hashes
