"""Split texts at tokenizer-safe boundaries so that each distinct segment is processed once."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnledger.llm.arrays import lengths_to_offsets, segment_sums
from churnledger.llm.tasks import decode_texts

# A worker evicts cache entries once segments and results exceed this many bytes. Usage counts
# decay on each eviction, so the cache adapts when the language of the corpus changes.
_REMEMBERED_BYTES, _DECAY = 64 << 20, 0.9
_PROBE_TEXT = " It's  one,\ttwo of the\n\n3 4;\r\nfive.\n(six) \u0301é \xa0 😀\n  end. "


class Segments:
    """A text column, split before each space or line feed that follows a visible character.

    `distinct` holds the segments, deduplicated bytewise, and `kinds[bounds[i]:bounds[i + 1]]`
    holds the segment indices of text `i`. If `split` is false, each text is a single segment.
    """

    def __init__(self, texts: pa.Array, split: bool = True):
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b"".join(raw)
        text_offsets = lengths_to_offsets(
            np.fromiter(map(len, raw), np.int64, len(raw))
        )
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[text_offsets] = True
        if split:
            is_boundary[_find_split_points(np.frombuffer(joined, np.uint8))] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        encoded = segments.dictionary_encode()
        self.distinct = encoded.dictionary
        self.kinds = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(offsets, text_offsets)

    def sums(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum over each text's segments, given one value per distinct segment."""
        return segment_sums(np.asarray(values).take(self.kinds), self.bounds)

    def clear(self, mask: np.ndarray) -> None:
        """Remove all segments from the texts selected by `mask`."""
        counts = np.diff(self.bounds)
        self.kinds, self.bounds = self.kinds[
            np.repeat(~mask, counts)
        ], lengths_to_offsets(counts * ~mask)


class SegmentCache:
    """A memory-bounded LFU cache of one result row per segment, computed on a cache miss."""

    def __init__(self, compute: Callable[[pa.Array], pa.RecordBatch]):
        self._compute = compute
        self._segments = pa.array([], pa.large_binary())
        self._results = compute(self._segments)
        self._uses = np.empty(0)

    def __call__(self, segments: pa.Array, columns: Sequence[str]) -> pa.RecordBatch:
        """Return the requested result columns for `segments`, which must be distinct."""
        while (
            len(self._uses)
            and self._segments.nbytes + self._results.nbytes > _REMEMBERED_BYTES
        ):
            self._forget_the_rarer_half()
        slots = np.array(pc.index_in(segments, self._segments).fill_null(-1))
        if len(misses := np.flatnonzero(slots < 0)):
            slots[misses], uncached = len(self._segments) + np.arange(
                len(misses)
            ), segments.take(misses)
            self._results = pa.concat_batches([self._results, self._compute(uncached)])
            self._segments = pa.concat_arrays([self._segments, uncached])
            self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[slots] += 1
        return self._results.select(columns).take(slots)

    def _forget_the_rarer_half(self) -> None:
        retained = np.sort(
            np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        )
        self._segments, self._results = self._segments.take(
            retained
        ), self._results.take(retained)
        self._uses = self._uses[retained] * _DECAY


def allows_cuts(tokenize: Callable[[str], Sequence]) -> bool:
    """Check that a probe text with varied whitespace gives the same tokens whole and segmented."""
    segments = Segments(pa.array([_PROBE_TEXT]))
    parts = decode_texts(segments.distinct.take(segments.kinds))
    return list(tokenize(_PROBE_TEXT)) == list(
        chain.from_iterable(map(tokenize, parts))
    )


def merge_segments(segments: pa.Array, max_segments: int) -> pa.Array:
    """Concatenate runs of up to `max_segments` adjacent segments, only at valid split points."""
    separator = pa.scalar(b"", pa.large_binary())
    [joined] = pc.binary_join(
        pa.ListArray.from_arrays([0, len(segments)], segments), separator
    )
    starts = lengths_to_offsets(pc.binary_length(segments).to_numpy())[:-1]
    can_merge = np.isin(
        starts, _find_split_points(np.frombuffer(joined.as_buffer(), np.uint8))
    )
    can_merge[::max_segments] = False
    run_offsets = np.append(np.flatnonzero(~can_merge), len(segments))
    return pc.binary_join(pa.ListArray.from_arrays(run_offsets, segments), separator)


def _find_split_points(data: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    maybe_whitespace = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    return candidates[(prev1 > 0x20) & ~maybe_whitespace]
