"""Pack tokenized documents into full sequences with balanced compute cost.

Attention is restricted to each piece of a sequence, so one long piece costs more than many short
ones, and a training step waits for its most expensive sequence. Documents are hash-partitioned by
id into pools of bounded size. Each pool is packed independently and greedily: longest document
first, into the lowest-cost sequence that fits it. The result is independent of input partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.llm.arrays import lengths_to_offsets, concat_ranges, find_runs
from churnledger.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    text_bytes,
    select_texts,
)
from churnledger.llm.tokenization import Encoder, encoder_for
from churnledger.operators.skew import get_shuffle_partitions

POOL_BYTES = 4 << 20

_POOLS_PER_TASK = 32
_TEXT_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class SequenceShape:
    """The sequence capacity in tokens and the hidden size of the target model."""

    capacity: int = 4096
    hidden_size: int = 4096

    def __post_init__(self):
        if min(self.capacity, self.hidden_size) < 1:
            raise ValueError("capacity and hidden_size must be positive")

    def cost(self, num_tokens):
        """Estimate the per-layer FLOPs for n tokens and hidden size d, normalized by 24nd^2 / n.

        A layer takes 24nd^2 operations, plus 2n^2d for causal attention.
        """
        return num_tokens + num_tokens * num_tokens / (12 * self.hidden_size)


class Piece(NamedTuple):
    """A slice of a document and its position in a packed sequence."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    shape: SequenceShape = SequenceShape(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and assign every token to exactly one piece.

    Returns one row per piece: `doc_id`, `start` (in the document), `length`, `doc_tokens`,
    `sequence_id`, `offset` (in the sequence, contiguous from 0), `cost`, and `ids` as little-endian
    unsigned 32-bit integers. A sequence's pieces are consecutive, ordered rows in one partition.

    Each pool has about `pool_bytes` of text and less than one sequence of padding. A null or empty
    text is encoded as just `end_id`, and duplicate rows are packed once.
    """
    schema = (
        "doc_id long, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, cost double, ids binary"
    )
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    options = {"tokenizer": tokenizer, "end_id": end_id, "shape": shape}
    return map_batches(
        _repartition_by_pool(docs, pool_bytes), _pack_batches, schema, **options
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    pad_id: int,
    shape: SequenceShape = SequenceShape(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Build training rows with the same packing and edge-case handling as `pack_documents`.

    Returns one row per sequence: `sequence_id`, `input_ids` padded to capacity with `pad_id`, and
    its pieces' `doc_ids` and `piece_lengths`. The lengths mark attention boundaries and position
    resets, and their sum is the offset where padding begins. No additional shuffle is needed.
    """
    schema = "sequence_id long, input_ids array<int>, doc_ids array<long>, piece_lengths array<int>"
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    options = {
        "tokenizer": tokenizer,
        "end_id": end_id,
        "pad_id": pad_id,
        "shape": shape,
    }
    return map_batches(
        _repartition_by_pool(docs, pool_bytes), _pack_and_pad, schema, **options
    )


def assign_to_sequences(
    lengths: Sequence[int], shape: SequenceShape
) -> Iterator[Piece]:
    """Pack documents of the given lengths into the minimum number of sequences.

    The longest document is assigned first, to the lowest-cost sequence that fits it. If none does,
    it fills the sequence with the most free space and its remainder is requeued. Ties are broken
    by lowest index.
    """
    num_sequences = -(-sum(lengths) // shape.capacity)
    pending = [
        (-length, document, 0) for document, length in enumerate(lengths) if length
    ]
    heapify(pending)
    free_space = [shape.capacity] * num_sequences
    costs = [0.0] * num_sequences
    cost_heap = [(0.0, sequence) for sequence in range(num_sequences)]
    # Holds sequences too full for the current length until a short enough piece comes up.
    space_heap = []
    while pending:
        neg_remaining, document, start = heappop(pending)
        required_space = min(-neg_remaining, shape.capacity)
        while space_heap and -space_heap[0][0] >= required_space:
            _, sequence = heappop(space_heap)
            heappush(cost_heap, (costs[sequence], sequence))
        while cost_heap and free_space[cost_heap[0][1]] < required_space:
            _, sequence = heappop(cost_heap)
            heappush(space_heap, (-free_space[sequence], sequence))

        _, sequence = heappop(cost_heap or space_heap)
        length = min(required_space, free_space[sequence])
        yield Piece(
            sequence, shape.capacity - free_space[sequence], document, start, length
        )
        free_space[sequence] -= length
        costs[sequence] += shape.cost(length)
        if free_space[sequence]:
            heappush(cost_heap, (costs[sequence], sequence))
        if neg_remaining + length:
            heappush(pending, (neg_remaining + length, document, start + length))


def _repartition_by_pool(docs: DataFrame, pool_bytes: int) -> DataFrame:
    texts = select_texts(docs)
    num_pools = text_bytes(texts) // pool_bytes + 1
    pooled_texts = texts.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id"), F.lit(num_pools)).cast("int")
    )
    num_partitions = max(
        num_pools // _POOLS_PER_TASK,
        min(num_pools, get_shuffle_partitions(docs.sparkSession)),
    )
    return pooled_texts.repartitionById(num_partitions, "pool").sortWithinPartitions(
        "pool", "doc_id", "text"
    )


def _pack_and_pad(
    batches: Batches, tokenizer: str, end_id: int, pad_id: int, shape: SequenceShape
) -> Batches:
    for pieces in _pack_batches(batches, tokenizer, end_id, shape):
        starts, counts = find_runs(pieces["sequence_id"].to_numpy())
        row_offsets = np.arange(len(starts) + 1) * shape.capacity
        lengths = pieces["length"].to_numpy()
        positions = concat_ranges(
            np.repeat(row_offsets[:-1], counts) + pieces["offset"].to_numpy(), lengths
        )
        ids = np.full(row_offsets[-1], pad_id, np.int32)
        ids[positions] = np.frombuffer(b"".join(pieces["ids"].to_pylist()), "<u4")
        piece_offsets = lengths_to_offsets(counts)
        yield pa.record_batch(
            {
                "sequence_id": pieces["sequence_id"].take(starts),
                "input_ids": pa.ListArray.from_arrays(row_offsets, ids),
                "doc_ids": pa.ListArray.from_arrays(piece_offsets, pieces["doc_id"]),
                "piece_lengths": pa.ListArray.from_arrays(
                    piece_offsets, lengths.astype(np.int32)
                ),
            }
        )


def _pack_batches(
    batches: Batches, tokenizer: str, end_id: int, shape: SequenceShape
) -> Batches:
    pool_slices = (
        batch.slice(start, size)
        for batch in _deduplicate_by_doc_id(batches)
        for start, size in zip(*find_runs(batch["pool"].to_numpy()))
    )
    for pool_id, pool_batches in groupby(
        pool_slices, key=lambda batch: batch["pool"][0].as_py()
    ):
        yield _pack_pool(pool_id, pool_batches, encoder_for(tokenizer), end_id, shape)


def _pack_pool(
    pool_id: int,
    pool_batches: Batches,
    encoder: Encoder,
    end_id: int,
    shape: SequenceShape,
) -> pa.RecordBatch:
    encoded_chunks = []
    for chunk in iter_chunks(pool_batches, _TEXT_CHUNK_BYTES):
        ids, counts = encoder.encode(chunk["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id)
        encoded_chunks.append((chunk["doc_id"].to_numpy(), ids, counts + 1))
    doc_ids, ids, counts = map(np.concatenate, zip(*encoded_chunks))

    sequence, offset, document, start, length = np.array(
        sorted(assign_to_sequences(counts.tolist(), shape))
    ).T
    token_spans = zip(
        (lengths_to_offsets(counts)[document] + start).tolist(), length.tolist()
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[document],
            "start": start,
            "length": length,
            "doc_tokens": counts[document],
            "sequence_id": (pool_id << 32) + sequence,
            "offset": offset,
            "cost": shape.cost(length),
            "ids": [ids[first : first + size].tobytes() for first, size in token_spans],
        }
    )


def _deduplicate_by_doc_id(batches: Batches) -> Batches:
    previous_id = None
    for batch in filter(len, batches):
        ids = batch["doc_id"].to_numpy()
        yield batch.filter(
            np.concatenate([[ids[0] != previous_id], ids[1:] != ids[:-1]])
        )
        previous_id = ids[-1]
