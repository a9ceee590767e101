"""Detect benchmark contamination in documents using approximate string matching.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m + 1 - q(k + 1) q-grams with the text, on at most k + 1 neighbouring diagonals (Rasmussen, Stoye
and Myers, 2006). Shared q-grams are counted in a sliding window over overlapping diagonal bands,
and candidates reaching that bound are verified by banded alignment. The filter is lossless.

Tasks index the benchmark in bounded-size blocks and write them to the shared folder. The corpus
is then read once and never shuffled: each task matches its text against one block at a time.
"""

import io
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    find_runs,
    slices_by_weight,
)
from churnledger.llm.shared_files import distribute, get_executor_path
from churnledger.llm.tasks import (
    Batches,
    iter_chunks,
    decode_texts,
    map_batches,
    settle,
    text_bytes,
    select_texts,
)
from churnledger.sources.folders import Folder
from churnledger.sources.workspace import new_folder_path

_MATCH_SCHEMA = "doc_id long, item_id long, coverage double, edits long"
_SPACE, _BORDER = ord(" "), 0
_TEXT_CHUNK_BYTES = 1 << 20
_HITS_AT_ONCE = 1 << 18
_ALIGNMENT_BATCH_SIZE = 1 << 12
# Number of text chunks a task matches against one index block before loading the next block.
_SLICES_PER_LOAD = 8
_STORED_ROW_BYTES = 1 << 18


@dataclass(frozen=True)
class MatchRule:
    """Matching criteria for benchmark leaks.

    Matching ignores case and collapses each run of non-alphanumeric characters to one space. Each
    item is split into passages of `passage_chars` that start every `stride` characters, and a
    passage leaks if a document contains it with at most `max_edits` insertions, deletions or
    substitutions. A shorter item is one passage with a proportionally smaller edit budget. An item
    shorter than a q-gram must match exactly and, if also shorter than `min_chars`, must match the
    whole document to avoid chance matches. Only a `stride` of 1 finds every excerpt.
    """

    passage_chars: int = 64
    stride: int = 1
    max_edits: int = 4
    q: int = 11
    min_chars: int = 8

    def __post_init__(self):
        if (
            min(self.stride, self.q) < 1
            or not 0 <= self.max_edits < self.passage_chars // self.q
        ):
            raise ValueError("a passage must hold max_edits + 1 q-grams side by side")

    @property
    def band_step(self) -> int:
        """Distance between band starts. Bands are twice this wide, so any alignment fits in one."""
        return self.max_edits + 1


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (`item_id`, `text`).

    Columns are `doc_id`, `item_id`, `coverage` (the fraction of the item's passages found) and
    `edits` (the minimum edit distance). Null and empty texts never match, results are
    deduplicated, and null item ids are preserved. Each task loads the index for about
    `block_bytes` of benchmark text at a time; the block size does not affect the result.
    """
    options = {"index_folder": _write_index(benchmark, rule, block_bytes), "rule": rule}
    return settle(
        map_batches(
            select_texts(docs), _search_index, _MATCH_SCHEMA, **options
        ).distinct()
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, leaked `items` and maximum `coverage` per row of `docs`."""
    leaks_by_doc = (
        find_leaks(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("items"),
            F.max("coverage").alias("best"),
        )
    )
    return (
        select_texts(docs)
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("items", F.array()).alias("items"),
            F.coalesce("best", F.lit(0.0)).alias("coverage"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows of `docs` that are contaminated or have a null id, preserving all columns."""
    contaminated_ids = find_leaks(docs, benchmark, rule).select("doc_id")
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    return docs_with_id.join(
        contaminated_ids,
        docs_with_id["doc_id"] == contaminated_ids["doc_id"],
        "left_anti",
    )


class PreprocessedTexts:
    """Normalized texts and their q-gram hashes, computed once for reuse across indexes."""

    def __init__(self, texts: Sequence[str], rule: MatchRule):
        self.chars, self.ends = _normalize_texts(texts, border=rule.band_step)
        self.starts, self.sizes = _trimmed_spans(self.chars, self.ends, rule.band_step)
        self.grams = _qgram_hashes(self.chars, rule.q)


class PassageIndex:
    """An inverted q-gram index over the passages of a set of benchmark items."""

    def __init__(self, items: Sequence[tuple[int | None, str]], rule: MatchRule):
        self.rule = rule
        self.ids = np.array([item_id or 0 for item_id, _ in items], np.int64)
        self.nameless = np.array([item_id is None for item_id, _ in items])
        self.chars, ends = _normalize_texts([text for _, text in items], border=1)
        starts, sizes = _trimmed_spans(self.chars, ends, border=1)

        max_offsets = (sizes - rule.passage_chars).clip(min=0)
        self.passage_counts = np.where(sizes == 0, 0, 1 - -max_offsets // rule.stride)
        self.items = np.repeat(
            np.arange(len(items), dtype=np.int32), self.passage_counts
        )
        offsets = rule.stride * concat_ranges(np.zeros_like(sizes), self.passage_counts)
        self.starts = (
            starts[self.items] + np.minimum(offsets, max_offsets[self.items])
        ).astype(np.int32)
        # An item's passages share a size, edit budget and q-gram bound, so store these per item.
        self.sizes = sizes.clip(max=rule.passage_chars).astype(np.int32)
        self.stops = self.starts + self.sizes[self.items]
        scaled_budgets = self.sizes * rule.max_edits // rule.passage_chars
        self.budgets = np.minimum(scaled_budgets, self.sizes // rule.q - 1).clip(min=0)
        self.bounds = self.sizes + 1 - rule.q * (self.budgets + 1)
        self.least_bound = self.bounds[sizes >= rule.q].min(initial=rule.passage_chars)

        positions = concat_ranges(starts, (sizes - rule.q + 1).clip(min=0))
        gram_hashes = _qgram_hashes(self.chars, rule.q)[positions]
        order = np.argsort(gram_hashes, kind="stable")
        self.places = positions[order].astype(np.int32)
        self.first_places, self.copies = (
            a.astype(np.int32) for a in find_runs(gram_hashes[order])
        )
        self.grams = gram_hashes[order[self.first_places]]
        # A prefilter on the hashes' leading bits rejects most q-grams without a binary search.
        self.sieve_shift = 32 - min(len(self.grams).bit_length() + 5, 25)
        self.sieve = np.zeros(1 << 32 - self.sieve_shift, bool)
        self.sieve[self.grams >> self.sieve_shift] = True

    def to_bytes(self) -> bytes:
        """Serialize the index as plain arrays, so loading it cannot execute arbitrary code."""
        arrays = {name: value for name, value in vars(self).items() if name != "rule"}
        np.savez(buffer := io.BytesIO(), **arrays)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes, rule: MatchRule) -> "PassageIndex":
        """Deserialize the output of `to_bytes`. `rule` must be the one used to build the index."""
        index = cls.__new__(cls)
        arrays = np.load(io.BytesIO(data), allow_pickle=False).items()
        vars(index).update(
            {name: a if a.ndim else a.item() for name, a in arrays}, rule=rule
        )
        return index

    def search(self, texts: PreprocessedTexts) -> np.ndarray:
        """Return all matches as sorted rows of (text index, passage index, min edit distance)."""
        return np.unique(np.concatenate(list(self.search_in_parts(texts))), axis=0)

    def search_in_parts(self, texts: PreprocessedTexts) -> Iterator[np.ndarray]:
        """Yield the rows of `search` in batches, a few whole texts at a time."""
        padded_chars = np.pad(texts.chars, 1, constant_values=_BORDER)
        ends = texts.ends + self.rule.band_step
        pending = [np.empty((0, 3), np.int64)]
        for text_positions, item_positions in self._shared_grams(texts.grams):
            candidates = np.stack(
                self._bands_meeting_bound(text_positions, item_positions)
            )
            for start in range(0, candidates.shape[1], _ALIGNMENT_BATCH_SIZE):
                passages, diagonals = candidates[
                    :, start : start + _ALIGNMENT_BATCH_SIZE
                ]
                edits, stops = self._align(padded_chars, passages, diagonals)
                matches = np.stack(
                    [np.searchsorted(ends, stops), passages, edits], axis=1
                )
                pending.append(matches[edits <= self.budgets[self.items[passages]]])
            matches = np.concatenate(pending)
            keys = matches[:, 0] * len(self.starts) + matches[:, 1]
            order = np.lexsort([matches[:, 2], keys])
            matches = matches[order[find_runs(keys[order])[0]]]
            # No later match can end more than one band width before this batch's first hit.
            first_pending_text = np.searchsorted(
                ends, text_positions[0] - 2 * self.rule.band_step
            )
            num_finalized = np.searchsorted(matches[:, 0], first_pending_text)
            yield matches[:num_finalized]
            pending = [matches[num_finalized:]]
        yield pending[0]
        for size in np.unique(
            self.sizes[(self.sizes > 0) & (self.sizes < self.rule.q)]
        ):
            yield from self._exact_matches(texts, int(size))

    def _exact_matches(
        self, texts: PreprocessedTexts, size: int
    ) -> Iterator[np.ndarray]:
        """Yield `search` rows for items of length `size` < q, hashing each as a single gram."""
        passages = lengths_to_offsets(self.passage_counts)[:-1][self.sizes == size]
        item_chars = sliding_window_view(self.chars, size)[self.starts[passages]]
        item_hashes = _qgram_hashes(item_chars.ravel(), size)[::size]
        order = np.argsort(item_hashes)
        text_hashes = _qgram_hashes(texts.chars, size)
        if size < self.rule.min_chars:
            positions = texts.starts[texts.sizes == size]
        else:
            positions = np.flatnonzero(pc.is_in(text_hashes, pa.array(item_hashes)))
        starts, stops = (
            np.searchsorted(item_hashes[order], text_hashes[positions], side)
            for side in ("left", "right")
        )
        if len(positions):
            hit_positions = np.repeat(positions, stops - starts)
            items = order[concat_ranges(starts, stops - starts)]
            is_match = (
                sliding_window_view(texts.chars, size)[hit_positions]
                == item_chars[items]
            ).all(axis=1)
            text_indices = np.searchsorted(texts.ends, hit_positions[is_match])
            yield np.unique(
                np.stack(
                    [text_indices, passages[items[is_match]], 0 * text_indices], axis=1
                ),
                axis=0,
            )

    def _shared_grams(
        self, gram_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of shared q-grams in batches.

        Consecutive batches overlap by the maximum match length.
        """
        text_positions = np.flatnonzero(
            self.sieve.take(gram_hashes >> self.sieve_shift)
        )
        slots = np.searchsorted(self.grams, gram_hashes[text_positions]).clip(
            max=len(self.grams) - 1
        )
        is_shared = self.grams[slots] == gram_hashes[text_positions]
        text_positions = text_positions[is_shared]
        slots = slots[is_shared]
        max_match_length = self.rule.passage_chars + self.rule.max_edits
        for batch in slices_by_weight(self.copies[slots], _HITS_AT_ONCE):
            batch = slice(
                batch.start,
                np.searchsorted(
                    text_positions, text_positions[batch.stop - 1] + max_match_length
                ),
            )
            hit_counts = self.copies[slots[batch]]
            item_positions = self.places[
                concat_ranges(self.first_places[slots[batch]], hit_counts)
            ]
            yield np.repeat(text_positions[batch], hit_counts), item_positions.astype(
                np.int64
            )

    def _bands_meeting_bound(
        self, text_positions: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and lowest diagonal for each band that meets the q-gram bound."""
        step = self.rule.band_step
        origin = len(self.chars) + step
        diagonal_bins = (text_positions - item_positions + origin) // step
        # Prefilter on counts across all passages to discard isolated chance hits.
        bin_counts = np.append(np.bincount(diagonal_bins), 0)
        max_band_counts = bin_counts[diagonal_bins] + np.maximum(
            bin_counts[diagonal_bins - 1], bin_counts[diagonal_bins + 1]
        )
        is_candidate = max_band_counts >= self.least_bound
        diagonal_bins = diagonal_bins[is_candidate]
        item_positions = item_positions[is_candidate].astype(np.int32)

        # Each hit covers a range of passages, so a band's count changes only at range boundaries.
        first_passages = np.searchsorted(self.stops, item_positions + self.rule.q)
        stop_passages = np.searchsorted(self.starts, item_positions, "right").clip(
            min=first_passages
        )
        keys_per_band = len(self.starts) + 1
        offsets = np.stack([diagonal_bins, diagonal_bins - 1]) * keys_per_band
        range_starts = np.sort(offsets + first_passages, axis=None)
        range_stops = np.sort(offsets + stop_passages, axis=None)
        boundaries = np.union1d(range_starts, range_stops)
        hit_counts = np.searchsorted(
            range_starts, boundaries, "right"
        ) - np.searchsorted(range_stops, boundaries, "right")
        nonempty = np.flatnonzero(hit_counts)
        bands, passages = np.divmod(boundaries[nonempty], keys_per_band)
        meets_bound = hit_counts[nonempty] >= self.bounds[self.items[passages]]
        lengths = np.diff(boundaries)[nonempty[meets_bound]]
        return concat_ranges(passages[meets_bound], lengths), np.repeat(
            bands[meets_bound] * step - origin, lengths
        )

    def _align(
        self, padded_chars: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum edit distance within its band and match end position."""
        starts = self.starts[passages]
        sizes = self.sizes[self.items[passages]]
        band_offsets = np.arange(2 * self.rule.band_step, dtype=np.int32)[:, None]
        text_starts = starts + diagonals
        costs = np.zeros((len(band_offsets), len(passages)), np.int32)
        for row in range(sizes.max()):
            text_chars = padded_chars.take(
                text_starts + (row + 1) + band_offsets, mode="clip"
            )
            next_costs = costs + (
                text_chars != self.chars.take(starts + row, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            costs = np.where(row < sizes, next_costs, costs)
        return costs.min(axis=0), text_starts + sizes + costs.argmin(axis=0)


def _write_index(benchmark: DataFrame, rule: MatchRule, block_bytes: int) -> str:
    """Write one index file per benchmark block and return the folder path."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    items = items.where(F.col("text") != "")
    num_blocks = text_bytes(items) // block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)).cast("int")
    partitioned = items.distinct().repartitionById(num_blocks, block_id)
    folder = Folder(spark, new_folder_path(spark, "benchmark-index")).full_path()
    serialized = map_batches(partitioned, _index_block, "part binary", rule=rule)
    serialized.write.option("maxRecordsPerFile", 0).parquet(folder, compression="none")
    distribute(spark, folder)
    return folder


def _index_block(batches: Batches, rule: MatchRule) -> Batches:
    items = []
    for batch in batches:
        items += zip(batch["item_id"].to_pylist(), decode_texts(batch["text"]))
    serialized = PassageIndex(items, rule).to_bytes() if items else b""
    for start in range(0, len(serialized), _STORED_ROW_BYTES):
        yield pa.record_batch({"part": [serialized[start : start + _STORED_ROW_BYTES]]})


def _load_block(file: Path, rule: MatchRule) -> PassageIndex:
    return PassageIndex.from_bytes(
        b"".join(pq.ParquetFile(file).read()["part"].to_pylist()), rule
    )


def _search_index(batches: Batches, index_folder: str, rule: MatchRule) -> Batches:
    # iterdir() raises if the folder is inaccessible; glob() would make every document look clean.
    files = [
        file
        for file in Path(get_executor_path(index_folder)).iterdir()
        if file.match("part-*")
    ]
    block_files = sorted(file for file in files if pq.read_metadata(file).num_rows)
    load_cached = lru_cache(maxsize=1)(_load_block)
    chunks = iter_chunks(batches, _TEXT_CHUNK_BYTES)
    while buffered_chunks := [
        (chunk["doc_id"], PreprocessedTexts(decode_texts(chunk["text"]), rule))
        for chunk in islice(chunks, _SLICES_PER_LOAD)
    ]:
        for index in (load_cached(block_file, rule) for block_file in block_files):
            for doc_ids, texts in buffered_chunks:
                for matches in index.search_in_parts(texts):
                    yield _build_leak_batch(doc_ids, matches, index)


def _build_leak_batch(
    doc_ids: pa.Array, matches: np.ndarray, index: PassageIndex
) -> pa.RecordBatch:
    text_indices, passages, edits = matches.T
    items = index.items[passages]
    run_starts, counts = find_runs(text_indices * len(index.ids) + items)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(text_indices[run_starts]),
            "item_id": pa.array(
                index.ids[items[run_starts]], mask=index.nameless[items[run_starts]]
            ),
            "coverage": counts / index.passage_counts[items[run_starts]],
            "edits": np.minimum.reduceat(edits, run_starts),
        }
    )


@cache
def _alphanumeric_table() -> np.ndarray:
    """Return a lookup table that keeps alphanumeric code points and maps the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.char.isalnum(code_points.view("U1")), code_points, _SPACE)


def _normalize_texts(
    texts: Sequence[str], border: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points, with `border` separators after each text, and end offsets."""
    texts = [text.lower() + " " * border for text in texts]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), "<u4")
    chars = _alphanumeric_table().take(code_points)
    stops = np.cumsum([len(text) for text in texts])
    chars[stops[:, None] - np.arange(1, border + 1)] = _BORDER
    keep_mask = chars != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    chars = chars[keep_mask]
    return chars, np.flatnonzero(chars == _BORDER)[::border]


def _trimmed_spans(
    chars: np.ndarray, ends: np.ndarray, border: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each normalized text's start and length, excluding leading and trailing spaces."""
    starts = np.concatenate([[0], ends[:-1] + border])
    starts += chars[starts] == _SPACE
    return starts, (ends - (chars[ends - 1] == _SPACE) - starts).clip(min=0)


def _qgram_hashes(chars: np.ndarray, q: int) -> np.ndarray:
    return rolling_hashes(chars, q) * (GOLDEN_RATIO_64 >> 32)
