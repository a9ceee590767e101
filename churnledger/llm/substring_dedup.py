"""Substring deduplication: remove later copies of long word sequences using fixed-block anchors.

Any window of words contains a complete block of half its length that starts at a multiple of the
block length. Only those blocks (anchors) are indexed, and every block-sized rolling window probes
the index. Both sides of a match are then extended with the surrounding words: the full windows
that contain the block are compared, and the matching ones are merged into maximal duplicate spans.

Occurrences are grouped by hash rather than compared pairwise. Each chunk resolves its duplicates
locally and emits each hash once, so a passage found in most documents does not cause shard skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnledger.llm.arrays import (
    SPLITMIX_MULTIPLIERS,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    rolling_hashes,
    find_runs,
)
from churnledger.llm.blocks import Shard, ShardPartitioner
from churnledger.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    settle,
    select_texts,
)
from churnledger.llm.words import WordSpans

_OCCURRENCES, _SPANS = range(2)
_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a lower position in the
    same document. Words are compared exactly, using 64-bit hashes, and all windows are evaluated
    against the original input.

    Returns one row per row of `docs`: `doc_id`, `n_words`, `n_removed`, `repeats` (the removed
    word ranges, zero-based with an exclusive `stop`) and `text`, with those words and their
    trailing whitespace removed. Nothing is removed from null, empty or short texts.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = select_texts(docs)
    shards = ShardPartitioner.for_texts(texts)
    block = (window + 1) // 2

    def find_spans(df: DataFrame, emit_fn, compare_fn, **options) -> DataFrame:
        occurrences = shards.scatter(df, emit_fn, **options)
        matches = shards.gather(occurrences, compare_fn, shards=shards, **options)
        return shards.gather(
            matches, _group_spans_by_document, f"doc_id long, spans {_SPANS_SCHEMA}"
        )

    candidate_spans = settle(
        find_spans(texts, _emit_probes, _probe_anchors, block=block)
    )
    candidate_texts = texts.join(candidate_spans, "doc_id")
    duplicate_spans = find_spans(
        candidate_texts, _emit_extensions, _compare_extensions, window=window
    )
    schema = f"doc_id long, n_words long, n_removed long, repeats {_SPANS_SCHEMA}, text string"
    return map_batches(texts.join(duplicate_spans, "doc_id", "left"), _cut, schema)


def _emit_probes(batches: Batches, shards: ShardPartitioner, block: int) -> Batches:
    """Emit each distinct rolling window once per chunk, flagged if any occurrence is an anchor."""
    for chunk in iter_chunks(batches):
        words = WordSpans(chunk["text"])
        counts = (words.counts - block + 1).clip(min=0)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
        starts = concat_ranges(np.zeros_like(counts), counts)
        hashes = mix64(
            rolling_hashes(words.hashes(), block)[
                concat_ranges(words.bounds[:-1], counts)
            ]
        )

        order = np.argsort(hashes)
        run_starts, run_lengths = find_runs(hashes[order])
        is_probe, has_anchor = np.zeros((2, len(hashes)), bool)
        is_probe[order[run_starts]] = True
        has_anchor[order[run_starts]] = np.logical_or.reduceat(
            (starts % block == 0)[order], run_starts
        )
        # 31 hash bits are enough within a shard, because the extension step rejects false positives.
        probes = hashes[is_probe] >> 33 << 1 | has_anchor[is_probe]
        columns = [doc_ids[is_probe], starts[is_probe], probes]
        yield shards.deal(_OCCURRENCES, hashes[is_probe], columns, ordered=2)

        matches = order[np.repeat(run_lengths > 1, run_lengths)]
        yield _emit_spans(
            doc_ids[matches], starts[matches] - block + 1, starts[matches] + 1, shards
        )


def _probe_anchors(shard: Shard, shards: ShardPartitioner, block: int) -> Batches:
    """Emit the start positions of candidate windows around each matching anchor and probe."""
    yield shards.forward(shard, _SPANS, 3)
    doc_ids, starts, probes = shard.columns(_OCCURRENCES, 3)
    anchors = np.sort(probes[probes & 1 == 1])
    if len(anchors):
        anchor_indices = np.searchsorted(anchors, probes | 1).clip(max=len(anchors) - 1)
        found = np.flatnonzero(anchors[anchor_indices] == probes | 1)
        # Every anchor matches itself, so a real match requires at least two occurrences.
        matches = found[np.bincount(anchor_indices[found])[anchor_indices[found]] > 1]
        yield _emit_spans(
            doc_ids[matches], starts[matches] - block + 1, starts[matches] + 1, shards
        )


def _emit_extensions(
    batches: Batches, shards: ShardPartitioner, window: int
) -> Batches:
    for chunk in iter_chunks(batches):
        words = WordSpans(chunk["text"])
        rows, starts, stops = _clip_spans(chunk["spans"], words.counts - window + 1)
        rows = np.repeat(rows, stops - starts)
        starts = concat_ranges(starts, stops - starts)
        doc_ids = chunk["doc_id"].to_numpy()[rows]
        positions = words.bounds[rows] + starts
        word_hashes = words.hashes()
        hashes = rolling_hashes(word_hashes, window)[positions]

        first, duplicates = _split_first_and_duplicates(hashes, doc_ids, starts)
        # Partition by a second hash, so the collision risk stays that of a single shard.
        shard_keys = mix64(
            rolling_hashes(word_hashes, window, SPLITMIX_MULTIPLIERS[0])[
                positions[first]
            ]
        )
        columns = [doc_ids[first], starts[first], hashes[first]]
        yield shards.deal(_OCCURRENCES, shard_keys, columns, ordered=2)
        yield _emit_spans(
            doc_ids[duplicates], starts[duplicates], starts[duplicates] + window, shards
        )


def _compare_extensions(shard: Shard, shards: ShardPartitioner, window: int) -> Batches:
    yield shards.forward(shard, _SPANS, 3)
    doc_ids, starts, hashes = shard.columns(_OCCURRENCES, 3)
    _, duplicates = _split_first_and_duplicates(hashes, doc_ids, starts)
    yield _emit_spans(
        doc_ids[duplicates], starts[duplicates], starts[duplicates] + window, shards
    )


def _split_first_and_duplicates(
    hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each hash's first occurrence and of duplicates at other positions."""
    order = np.lexsort((starts, doc_ids, hashes))
    run_starts, run_lengths = find_runs(hashes[order])
    earliest = np.repeat(order[run_starts], run_lengths)
    is_duplicate = (doc_ids[order] != doc_ids[earliest]) | (
        starts[order] != starts[earliest]
    )
    return np.sort(order[run_starts]), order[is_duplicate]


def _merged(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[np.ndarray]:
    """Sort spans and merge adjacent or overlapping ones within each document."""
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order]
    stops = stops[order]
    doc_offsets = np.repeat(*find_runs(doc_ids)) << 32
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts + doc_offsets)[1:] > np.maximum.accumulate(
        stops + doc_offsets
    )[:-1]
    return [
        doc_ids[is_new_span],
        starts[is_new_span],
        np.maximum.reduceat(stops, np.flatnonzero(is_new_span)),
    ]


def _emit_spans(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray, shards: ShardPartitioner
) -> pa.RecordBatch:
    doc_ids, starts, stops = _merged(doc_ids, starts.clip(min=0), stops)
    return shards.deal(
        _SPANS, mix64(doc_ids), [doc_ids, starts, stops - starts], ordered=2
    )


def _group_spans_by_document(shard: Shard) -> Batches:
    doc_ids, starts, lengths = shard.columns(_SPANS, 3)
    doc_ids, starts, stops = _merged(doc_ids, starts, starts + lengths)
    run_starts, counts = find_runs(doc_ids)
    yield pa.record_batch(
        {
            "doc_id": doc_ids[run_starts],
            "spans": _build_span_lists(counts, starts, stops),
        }
    )


def _build_span_lists(
    counts: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), spans)


def _clip_spans(span_lists: pa.Array, limits: np.ndarray) -> list[np.ndarray]:
    """Clip spans to their row's limit and return the row, start and stop of each non-empty one."""
    rows = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (field.to_numpy() for field in span_lists.flatten().flatten())
    stops = np.minimum(stops, limits[rows])
    return [column[starts < stops] for column in (rows, starts, stops)]


def _cut(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        words, num_rows = WordSpans(chunk["text"]), len(chunk)
        rows, starts, stops = _clip_spans(chunk["spans"], words.counts)
        text_ends = words.text_bounds[1:] - 1
        drop_starts = words.starts[words.bounds[rows] + starts]
        next_word_starts = words.starts.take(words.bounds[rows] + stops, mode="clip")
        drop_stops = np.where(
            stops < words.counts[rows], next_word_starts, text_ends[rows]
        )

        keep_starts = np.sort(
            np.concatenate([words.text_bounds[:-1], drop_stops])
        ).tolist()
        keep_stops = np.sort(np.concatenate([drop_starts, text_ends])).tolist()
        deduped_bytes = b"".join(
            words.buffer[start:stop] for start, stop in zip(keep_starts, keep_stops)
        )
        sizes = (
            text_ends
            - words.text_bounds[:-1]
            - np.bincount(rows, drop_stops - drop_starts, num_rows)
        )
        offsets = pa.py_buffer(lengths_to_offsets(sizes).astype(np.int32))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(rows, stops - starts, num_rows).astype(
                    np.int64
                ),
                "repeats": _build_span_lists(
                    np.bincount(rows, minlength=num_rows), starts, stops
                ),
                "text": pa.StringArray.from_buffers(
                    num_rows, offsets, pa.py_buffer(deduped_bytes)
                ),
            }
        )
