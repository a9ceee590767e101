"""Shuffle per-word records in compressed blocks to avoid one Spark row per word.

Records are partitioned into shards. The shard count scales with the input size so that a shard
always fits in memory, and each task handles many shards. The map side packs the records for each
target task into one compressed block, which Spark shuffles as an ordinary row. The reduce side
decodes the blocks, has Spark sort the parts by shard (spilling if needed), and processes one shard
at a time. This takes a single shuffle and uses the same plan for any input size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from churnledger.llm.arrays import (
    lengths_to_offsets,
    downcast_unsigned,
    find_runs,
    slices_by_weight,
)
from churnledger.llm.tasks import Batches, map_batches, text_bytes

BLOCK_SCHEMA = "task int, kind int, records long, layout binary, block binary"
SHARD_BYTES_SETTING = "spark.churnledger.llm.shardBytes"
SHARDS_PER_TASK_SETTING = "spark.churnledger.llm.shardsPerTask"

_PART_SCHEMA = "shard int, kind int, records long, columns array<binary>"
_COMMON_FIELDS = {"kind": pa.int32(), "records": pa.int64()}
_ARROW_BLOCK_SCHEMA = pa.schema(
    {"task": pa.int32(), **_COMMON_FIELDS, "layout": pa.binary(), "block": pa.binary()}
)
_ARROW_PART_SCHEMA = pa.schema(
    {"shard": pa.int32(), **_COMMON_FIELDS, "columns": pa.list_(pa.binary())}
)

_SHARD_BYTES, _SHARDS_PER_TASK = 6 << 20, 1024
# When splitting small inputs for parallelism, create at most this many shards per full shard.
_MAX_SPLIT_FACTOR = 32
_DECODE_BATCH_SIZE = 1 << 18
# Below this many records, a separate entropy table per byte plane costs more than it saves.
_SMALL_BLOCK_THRESHOLD = 128
# Byte planes have skewed values but few repeats, so only long matches are worth encoding.
_COMPRESSION_OPTIONS = {"min_match": 7, "window_log": 15, "hash_log": 10}


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each unsigned hash to a shard ID in [0, num_shards)."""
    return (hashes - hashes // num_shards * num_shards).astype(np.int32)


@dataclass(frozen=True)
class ShardPartitioner:
    """Hash partitioner that assigns `count` shards to `tasks` tasks in round-robin order."""

    count: int
    tasks: int

    @classmethod
    def for_texts(cls, texts_df: DataFrame) -> ShardPartitioner:
        """Create a partitioner sized for the per-word records of these texts.

        Uses one task per shuffle partition, or more if the shards-per-task limit requires it.
        """
        conf = texts_df.sparkSession.conf
        total_bytes = text_bytes(texts_df)
        shard_bytes = int(conf.get(SHARD_BYTES_SETTING, str(_SHARD_BYTES)))
        shards_per_task = int(conf.get(SHARDS_PER_TASK_SETTING, str(_SHARDS_PER_TASK)))
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        num_shards = max(
            total_bytes // shard_bytes + 1,
            min(num_partitions, total_bytes * _MAX_SPLIT_FACTOR // shard_bytes),
        )
        return cls(
            num_shards,
            max(min(num_shards, num_partitions), -(-num_shards // shards_per_task)),
        )

    def deal(
        self,
        kind: int,
        hashes: np.ndarray,
        columns: Sequence[np.ndarray],
        ordered: int = 0,
    ) -> pa.RecordBatch:
        """Hash-partition records into shards and encode one block per target task.

        The first `ordered` columns are delta-encoded, so they should change little between
        consecutive records.
        """
        local_shard_ids, task_ids = np.divmod(
            assign_shards(hashes, self.count), self.tasks
        )
        order = np.argsort(downcast_unsigned(task_ids), kind="stable")
        starts, sizes = find_runs(task_ids := task_ids.take(order))
        sorted_columns = (
            column.take(order)
            for column in [*columns, downcast_unsigned(local_shard_ids)]
        )
        layout, blocks = _encode_blocks(sorted_columns, starts, sizes, ordered)
        fields = [
            task_ids[starts],
            [kind] * len(sizes),
            sizes,
            [layout] * len(sizes),
            blocks,
        ]
        return pa.record_batch(fields, _ARROW_BLOCK_SCHEMA)

    def forward(self, shard: Shard, kind: int, num_columns: int) -> pa.RecordBatch:
        """Encode a shard's records of one kind for the same shard in the next shuffle."""
        records = shard.columns(kind, num_columns)
        return self.deal(kind, np.full(records.shape[1], shard.number), records)

    def scatter(
        self, texts_df: DataFrame, step: Callable[..., Batches], **options
    ) -> DataFrame:
        """Apply `step(batches, shards, **options)` to each partition of texts to produce blocks.

        After a task retry, some shards keep the original blocks while others get the new ones.
        Rows are sorted so that both attempts match, even if the input comes from a shuffle.
        """
        sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
        return map_batches(sorted_df, step, BLOCK_SCHEMA, shards=self, **options)

    def gather(
        self,
        blocks_df: DataFrame,
        step: Callable[..., Batches],
        schema: str = BLOCK_SCHEMA,
        **options,
    ) -> DataFrame:
        """Shuffle the blocks to their tasks, and apply `step(shard, **options)` to each shard.

        Records arrive in arbitrary order. For task retries to be safe, the step's output for each
        target shard must not depend on that order.
        """

        def process_shards(batches: Batches) -> Batches:
            for shard_id, parts in groupby(
                _iter_rows(batches), key=itemgetter("shard")
            ):
                yield from step(Shard(shard_id, list(parts)), **options)

        parts_df = map_batches(
            blocks_df.repartitionById(self.tasks, "task"), self.open, _PART_SCHEMA
        )
        return map_batches(
            parts_df.sortWithinPartitions("shard"), process_shards, schema
        )

    def open(self, blocks: Batches) -> Batches:
        """Decode blocks into parts that each contain records from a single shard."""
        for batch in blocks:
            for row_slice in slices_by_weight(
                batch["records"].to_numpy(), _DECODE_BATCH_SIZE
            ):
                grouped_blocks = defaultdict(list)
                for task_id, kind, size, layout, block in zip(
                    *batch[row_slice].to_pydict().values()
                ):
                    grouped_blocks[task_id, kind, layout].append((block, size))
                for (
                    task_id,
                    kind,
                    layout,
                ), blocks_with_sizes in grouped_blocks.items():
                    yield self._parts(
                        task_id, kind, _decode_blocks(layout, *zip(*blocks_with_sizes))
                    )

    def _parts(
        self, task_id: int, kind: int, records: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        order = np.argsort(records[-1], kind="stable")
        *columns, local_shard_ids = (column.take(order) for column in records)
        starts, sizes = find_runs(local_shard_ids)
        shard_slices = map(slice, starts.tolist(), (starts + sizes).tolist())
        parts = [
            [column[shard_slice].tobytes() for column in columns]
            for shard_slice in shard_slices
        ]
        shard_ids = local_shard_ids[starts].astype(np.int32) * self.tasks + task_id
        return pa.record_batch(
            [shard_ids, [kind] * len(sizes), sizes, parts], _ARROW_PART_SCHEMA
        )


@dataclass(frozen=True)
class Shard:
    """The decoded records of one shard."""

    number: int
    parts: Sequence[dict]

    def columns(self, kind: int, num_columns: int) -> np.ndarray:
        """Return the first `num_columns` columns of one record kind as rows of an int64 matrix."""
        return np.array(
            [
                column.astype(np.int64)
                for column in self.narrow_columns(kind, num_columns)
            ]
        )

    def narrow_columns(self, kind: int, num_columns: int) -> list[np.ndarray]:
        """Return the same data as `columns`, using the smallest unsigned dtype for each column."""
        return read_columns(
            [part for part in self.parts if part["kind"] == kind], num_columns
        )


def read_columns(parts: Sequence[dict], num_columns: int) -> list[np.ndarray]:
    """Read the first `num_columns` columns of decoded parts as unsigned; zero-fill missing ones."""
    column_chunks = [[np.empty(0, np.uint8)] for _ in range(num_columns)]
    for part in parts:
        num_records = part["records"]
        for chunks, data in zip(
            column_chunks, chain(part["columns"], repeat(bytes(num_records)))
        ):
            chunks.append(np.frombuffer(data, f"<u{len(data) // num_records}"))
    return [np.concatenate(chunks) for chunks in column_chunks]


def _iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows one at a time to avoid copying an entire batch."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _encode_blocks(
    columns: Iterable[np.ndarray], starts: np.ndarray, sizes: np.ndarray, ordered: int
) -> tuple[bytes, list[bytes]]:
    """Compress the columns' significant byte planes, returning a layout and one block per run."""
    planes, byte_positions, num_columns = [], [], 0
    for values in columns:
        if num_columns < ordered:
            values = values.astype("<i8", copy=False)
            deltas = np.diff(values, prepend=0)
            deltas[starts] = values[starts]
            values = (deltas << 1) ^ (deltas >> 63)
        if values.dtype.kind != "u":
            values = values.astype("<i8", copy=False).view("<u8")
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        as_bytes = values.view(np.uint8)
        planes.extend(
            as_bytes[byte :: values.itemsize].copy() for byte in range(byte_width)
        )
        byte_positions.extend(range(8 * num_columns, 8 * num_columns + byte_width))
        num_columns += 1

    planes = np.array(planes, np.uint8).reshape(len(byte_positions), sizes.sum())
    parameters = zstandard.ZstdCompressionParameters.from_level(
        1, **_COMPRESSION_OPTIONS
    )
    compressor = zstandard.ZstdCompressor(compression_params=parameters)

    def compress_block(start: int, size: int) -> bytes:
        block_planes = planes[:, start : start + size]
        if size < _SMALL_BLOCK_THRESHOLD:
            return compressor.compress(block_planes.tobytes())
        stream = compressor.compressobj(block_planes.size)
        chunks = []
        for plane in block_planes:
            chunks += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        return b"".join([*chunks, stream.flush()])

    return bytes([num_columns, ordered, *byte_positions]), list(
        map(compress_block, starts.tolist(), sizes.tolist())
    )


def _decode_blocks(
    layout: bytes, blocks: Sequence[bytes], sizes: Sequence[int]
) -> list[np.ndarray]:
    """Decode blocks that share a layout into downcast unsigned columns."""
    num_columns, num_delta_columns, *byte_positions = layout
    decompressed = zip(map(zstandard.ZstdDecompressor().decompress, blocks), sizes)
    planes = [
        np.frombuffer(data, np.uint8).reshape(len(byte_positions), size)
        for data, size in decompressed
    ]
    byte_widths = Counter(position // 8 for position in byte_positions)
    columns = [
        np.zeros(sum(sizes), np.min_scalar_type(256 ** byte_widths[i] - 1))
        for i in range(num_columns)
    ]
    for position, plane in zip(byte_positions, np.hstack(planes)):
        column = columns[position // 8]
        column.view(np.uint8)[position % 8 :: column.itemsize] = plane
    starts = lengths_to_offsets(sizes)[:-1]
    for index, column in enumerate(columns[:num_delta_columns]):
        deltas = (column >> 1).astype("<i8") ^ -(column & 1).astype("<i8")
        values = np.cumsum(deltas)
        values -= np.repeat(values[starts] - deltas[starts], sizes)
        columns[index] = downcast_unsigned(values)
    return columns
