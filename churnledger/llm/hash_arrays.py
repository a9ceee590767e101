"""Lookup tables from 64-bit hashes to rows of counts, stored as sorted, memory-mapped arrays.

In each shard, a directory indexed by hash prefix points into a sorted array of the following
bits, so a lookup touches few pages and the prefix need not be stored. Most entries share a few
common rows, which are dictionary-encoded in one byte. Shards are written by separate tasks and
then merged into volumes, so a large table has few files and supports large vectorized lookups.
"""

from collections.abc import Iterable, Sequence
from contextlib import ExitStack

import numpy as np
import pandas as pd
import pyarrow as pa

from churnledger.llm.arrays import GOLDEN_RATIO_64, mix64, find_runs, stable_argsort
from churnledger.llm.blocks import assign_shards
from churnledger.llm.shared_files import created, resolve_filesystem

SHARDS_PER_VOLUME = 256

_BUCKET_BITS = 4
# Sentinel code for an entry whose row is not in its shard's dictionary of common rows.
_UNCOMMON_CODE = 255
# Batch sizes for lookups and hashing, chosen to keep the working set in the CPU cache.
_LOOKUPS_AT_ONCE, _HASHES_AT_ONCE = 8192, 16384
# Number of leading hash bits used to sort lookups within a shard.
_ORDERED_BITS = 24
_ARRAY_NAMES = (
    "shards",
    "directory",
    "hashes",
    "codes",
    "common_rows",
    "uncommon",
    "uncommon_rows",
)


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one hash per row across equal-length integer columns."""
    hashes = np.full(len(columns[0]), GOLDEN_RATIO_64, np.uint64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        batch = slice(start, start + _HASHES_AT_ONCE)
        for column in columns:
            hashes[batch] = mix64(hashes[batch] + column[batch].astype(np.uint64))
    return hashes


def write_shard(
    folder: str,
    shard: int,
    hashes: np.ndarray,
    counts: np.ndarray,
    whole_hashes: bool = False,
) -> None:
    """Write ascending `hashes`, each with one column of `counts`, as a shard for `merge_volume`.

    Unless `whole_hashes` is set, only the 32 bits after the directory prefix are stored, giving a
    false positive rate of about one in 300 million lookups.
    """
    prefix_bits = max(len(hashes).bit_length() - _BUCKET_BITS, 1)
    buckets = (hashes >> 64 - prefix_bits).astype(np.int64)
    row_ids, _ = pd.factorize(hash_columns(counts))
    frequencies = np.bincount(row_ids)
    entry_by_row_id = np.empty_like(frequencies)
    entry_by_row_id[row_ids] = np.arange(len(row_ids))
    common_row_ids = np.argsort(-frequencies, kind="stable")[:_UNCOMMON_CODE]
    code_by_row_id = np.full(len(frequencies), _UNCOMMON_CODE, np.uint8)
    code_by_row_id[common_row_ids] = np.arange(len(common_row_ids))
    codes = code_by_row_id[row_ids]
    count_dtype = np.min_scalar_type(counts.max())
    arrays = {
        "directory": np.searchsorted(buckets, np.arange(2**prefix_bits + 1)).astype(
            np.uint32
        ),
        "hashes": (
            hashes if whole_hashes else (hashes >> 32 - prefix_bits).astype(np.uint32)
        ),
        "codes": codes,
        "common_rows": counts.T[
            entry_by_row_id[np.resize(common_row_ids, _UNCOMMON_CODE + 1)]
        ]
        .astype(count_dtype)
        .ravel(),
        "uncommon_rows": counts.T[codes == _UNCOMMON_CODE].astype(count_dtype).ravel(),
    }
    list_arrays = {
        name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in arrays.items()
    }
    batch = pa.record_batch(list_arrays)
    with created(folder, str(shard)) as stream, pa.ipc.new_stream(
        stream, batch.schema
    ) as writer:
        writer.write(batch)


def merge_volume(
    shard_folder: str, table_folder: str, volume: int, shards: Sequence[int]
) -> None:
    """Merge a volume's written `shards`, one at a time, into one flat file per array."""
    filesystem, shard_folder = resolve_filesystem(shard_folder)

    def read_count_itemsize(shard: int) -> int:
        with filesystem.open_input_stream(f"{shard_folder}/{shard}") as stream:
            return (
                pa.ipc.open_stream(stream)
                .schema.field("common_rows")
                .type.value_type.byte_width
            )

    count_dtype = np.dtype(f"<u{max(map(read_count_itemsize, shards))}")
    # Per shard: prefix bit count (0 for an empty shard), directory offset and entry offset.
    index = np.zeros((3, SHARDS_PER_VOLUME), np.int64)
    bucket_offset = entry_offset = 0
    with ExitStack() as stack:
        streams = {
            n: stack.enter_context(created(table_folder, f"{volume}.{n}"))
            for n in _ARRAY_NAMES
        }
        common_rows = {}
        for shard in sorted(shards):
            with filesystem.open_input_stream(f"{shard_folder}/{shard}") as stream:
                batch = pa.ipc.open_stream(stream).read_next_batch()
            arrays = {
                name: batch[name].values.to_numpy() for name in batch.schema.names
            }
            shard_slot = shard % SHARDS_PER_VOLUME
            index[:, shard_slot] = (
                len(arrays["directory"]).bit_length() - 1,
                bucket_offset,
                entry_offset,
            )
            common_rows[shard_slot] = arrays.pop("common_rows").astype(count_dtype)
            arrays["uncommon"] = entry_offset + np.flatnonzero(
                arrays["codes"] == _UNCOMMON_CODE
            )
            arrays["uncommon_rows"] = arrays["uncommon_rows"].astype(count_dtype)
            for name, array in arrays.items():
                streams[name].write(array)
            bucket_offset, entry_offset = bucket_offset + len(
                arrays["directory"]
            ), entry_offset + len(arrays["codes"])
        for slot in range(shard_slot + 1):
            streams["common_rows"].write(
                common_rows.get(slot, 0 * common_rows[shard_slot])
            )
        streams["shards"].write(np.append(index, count_dtype.itemsize))


class HashTable:
    """A merged table in a local or mounted folder. Volumes are memory-mapped lazily."""

    def __init__(self, folder: str, shards: int, volumes: Iterable[int], width: int):
        self._folder = folder
        self._shards = shards
        self._width = width
        self._mapped: dict[int, _Volume | None] = dict.fromkeys(volumes)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if the hash is missing.

        Hashes are looked up in storage order, which improves page locality and lets duplicates
        share one lookup.
        """
        shards = assign_shards(hashes, self._shards).astype(np.uint64)
        order = stable_argsort(shards << _ORDERED_BITS | hashes >> 64 - _ORDERED_BITS)
        run_starts, run_lengths = find_runs(sorted_hashes := hashes.take(order))
        inverse = np.empty_like(order)
        inverse[order] = np.repeat(np.arange(len(run_starts)), run_lengths)
        return self._rows_in_order(sorted_hashes.take(run_starts)).take(inverse, axis=0)

    def _rows_in_order(self, hashes: np.ndarray) -> np.ndarray:
        volumes, shards = np.divmod(
            assign_shards(hashes, self._shards), SHARDS_PER_VOLUME
        )
        rows = np.zeros((len(hashes), self._width), np.uint32)
        for start, size in zip(*find_runs(volumes)):
            if (volume := int(volumes[start])) not in self._mapped:
                continue
            if self._mapped[volume] is None:
                self._mapped[volume] = _Volume(f"{self._folder}/{volume}", self._width)
            for batch_start in range(start, start + size, _LOOKUPS_AT_ONCE):
                batch = slice(
                    batch_start, min(batch_start + _LOOKUPS_AT_ONCE, start + size)
                )
                matched_indices, matched_rows = self._mapped[volume].find(
                    hashes[batch], shards[batch]
                )
                if matched_rows.itemsize > rows.itemsize:
                    rows = rows.astype(np.int64)
                rows[batch_start + matched_indices] = matched_rows
        return rows


class _Volume:
    def __init__(self, prefix: str, width: int):
        def mmap_array(name: str, dtype) -> np.ndarray:
            with pa.memory_map(f"{prefix}.{name}") as file:
                return np.frombuffer(file.read_buffer(), dtype)

        index = mmap_array("shards", np.int64)
        self.shards = index[:-1].reshape(3, -1)
        count_dtype = f"<u{index[-1]}"
        self.directory = mmap_array("directory", np.uint32)
        self.codes = mmap_array("codes", np.uint8)
        hashes = mmap_array("hashes", np.uint32)
        self.hashes = (
            hashes if len(hashes) == len(self.codes) else hashes.view(np.uint64)
        )
        self.uncommon = mmap_array("uncommon", np.int64)
        self.common_rows = mmap_array("common_rows", count_dtype).reshape(-1, width)
        self.uncommon_rows = mmap_array("uncommon_rows", count_dtype).reshape(-1, width)

    def find(
        self, hashes: np.ndarray, shards: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and rows of the hashes found, using a vectorized binary search."""
        prefix_bits, bucket_offsets, entry_offsets = self.shards.take(shards, axis=1)
        truncated_hashes = hashes >> (32 - prefix_bits).view(np.uint64)
        search_keys = (
            hashes if self.hashes.itemsize == 8 else truncated_hashes.astype(np.uint32)
        )
        buckets = bucket_offsets + (truncated_hashes >> 32).view(np.int64)
        positions = entry_offsets + self.directory.take(buckets)
        remaining = (entry_offsets + self.directory.take(buckets + 1) - positions) * (
            prefix_bits > 0
        )
        is_occupied = remaining > 0
        for _ in range(int(remaining.max() - 1).bit_length()):
            half = remaining >> 1
            positions += half * (
                self.hashes.take(positions + half, mode="clip") <= search_keys
            )
            remaining -= half
        matched_indices = np.flatnonzero(
            is_occupied & (self.hashes.take(positions, mode="clip") == search_keys)
        )

        positions = positions[matched_indices]
        codes = self.codes.take(positions)
        rows = self.common_rows.take(
            shards[matched_indices] * (_UNCOMMON_CODE + 1) + codes, axis=0
        )
        uncommon_indices = np.flatnonzero(codes == _UNCOMMON_CODE)
        uncommon_indices = uncommon_indices[np.argsort(positions[uncommon_indices])]
        rows[uncommon_indices] = self.uncommon_rows.take(
            np.searchsorted(self.uncommon, positions[uncommon_indices]), axis=0
        )
        return matched_indices, rows
