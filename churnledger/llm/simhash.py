"""Group near-duplicate documents by SimHash, using bit-sliced fingerprint comparison.

Fingerprints are deduplicated first, so a large group of copies is compared once. They are then
bucketed on subsets of their bits such that any two within the Hamming radius share a bucket
(Manku, Jain and Das Sarma, 2007). Oversized buckets are split on more bits without losing edges.
Within a bucket, one fingerprint is compared with 64 others per machine word.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.llm.arrays import concat_ranges, find_runs
from churnledger.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from churnledger.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    salt,
    settle,
    select_texts,
)

BITS = 64
SEED = 42

_LANES = 64
_PLANES_BETWEEN_CHECKS = 8
_LOW_LANE_MASKS = np.array([(1 << lanes) - 1 for lanes in range(_LANES + 1)], np.uint64)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A-Z are lowercased, and a bit is set if it is set in over half of the XXH64 hashes of the
    space-joined shingles. A text shorter than a shingle is one shingle; one with no words gives 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest id in the connected component. Null and empty texts have fingerprint zero and are
    linked like any other.
    """
    # Rebalance to avoid one small file per input split, as each row is only 16 bytes.
    fingerprints = _fingerprint_documents(docs, shingle_words).hint("rebalance")
    return group_fingerprints(settle(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest `doc_id` in each group.

    Texts are joined only against ids with rows to drop, and grouped only for duplicate ids.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id"))
    id_stats = groups.groupBy("doc_id").agg(
        is_canonical.alias("stays"), F.count("*").alias("copies")
    )
    affected_ids = settle(
        id_stats.where("NOT stays OR copies > 1").select("doc_id", "stays")
    )
    docs = docs.where(F.col("doc_id").isNotNull())
    same_id = docs["doc_id"] == affected_ids["doc_id"]
    duplicates = docs.join(affected_ids.where("stays"), same_id, "left_semi")
    return docs.join(affected_ids, same_id, "left_anti").union(
        duplicates.dropDuplicates(["doc_id"])
    )


def drop_shortened_copies(
    docs: DataFrame, originals: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Drop documents that were near-duplicates of an earlier one before lines were removed.

    Removing shared lines leaves a near-duplicate with only its unique lines, which no longer
    match anything, so documents are grouped by their text in `originals`. A document is kept if
    it is missing from `originals` or has a line that its original lacks.
    """

    def hash_lines(df: DataFrame, output_col: str) -> DataFrame:
        hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
        return select_texts(df).select("doc_id", hashes.alias(output_col)).distinct()

    joined = hash_lines(docs, "left").join(hash_lines(originals, "had"), "doc_id")
    derived = joined.where(F.size(F.array_except("left", "had")) == 0)
    fingerprints = _fingerprint_documents(originals, shingle_words).join(
        derived, "doc_id", "left_semi"
    )
    groups = group_fingerprints(settle(fingerprints), max_distance)
    duplicate_ids = settle(
        groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 4096
) -> DataFrame:
    """Add `component_id` to rows of `doc_id` and `fingerprint`.

    Buckets over `max_bucket_size` distinct fingerprints are split without affecting the result.
    """
    if not 0 <= max_distance <= BITS - 2:
        raise ValueError(f"max_distance must be from 0 to {BITS - 2}")
    salted = fingerprints.select("doc_id", "fingerprint", salt("doc_id").alias("salt"))
    distinct = settle(
        salted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.collect_set("salt").alias("salts")
        )
    )
    components = connected_components(
        _build_edges(distinct, max_distance, max_bucket_size)
    )
    labels = distinct.join(components, "node", "left").select(
        "fingerprint",
        F.coalesce("parent", "node").alias("component_id"),
        F.explode("salts").alias("salt"),
    )
    labelled = salted.join(labels, ["fingerprint", "salt"])
    return labelled.select("doc_id", "fingerprint", "component_id")


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find all index pairs i < j < stops[i] whose fingerprints differ in at most `radius` bits.

    Fingerprints are stored as bit planes in blocks of 64. A vertical counter per fingerprint and
    block accumulates two planes at a time through a carry-save adder. It is preset to overflow
    when the distance exceeds the radius, and a block is pruned once all its lanes have overflowed.
    """
    planes = _bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(
        starts < stops, (stops - 1) // _LANES - starts // _LANES + 1, 0
    )
    rows, blocks = np.repeat(starts - 1, block_counts), concat_ranges(
        starts // _LANES, block_counts
    )
    active_lanes = _LOW_LANE_MASKS.take(stops[rows] - blocks * _LANES, mode="clip")
    active_lanes &= ~_LOW_LANE_MASKS.take(starts[rows] - blocks * _LANES, mode="clip")

    digits = max(radius.bit_length(), 1)
    preset = (1 << digits) - 1 - radius
    counter = [
        np.full(len(rows), _LOW_LANE_MASKS[_LANES * (preset >> d & 1)])
        for d in range(digits)
    ]
    for first_bit in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        queries = fingerprints[rows]
        for bit in range(first_bit, first_bit + _PLANES_BETWEEN_CHECKS, 2):
            a, b = (
                planes[i].take(blocks) ^ (-(queries >> i & 1)).view("<u8")
                for i in (bit, bit + 1)
            )
            parity = a ^ b
            counter[0], carry = counter[0] ^ parity, a & b | counter[0] & parity
            for digit in range(1, digits):
                counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
            active_lanes &= ~carry
        remaining = np.flatnonzero(active_lanes)
        rows, blocks, active_lanes, *counter = (
            a[remaining] for a in (rows, blocks, active_lanes, *counter)
        )

    matches = np.flatnonzero(
        np.unpackbits(active_lanes.view(np.uint8), bitorder="little")
    )
    return (
        rows[matches // _LANES],
        blocks[matches // _LANES] * _LANES + matches % _LANES,
    )


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry [bit, block] packs that bit of the block's 64 fingerprints."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.packbits(bits.T.ravel(), bitorder="little").view("<u8").reshape(BITS, -1)


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    schema = "doc_id long, fingerprint long"
    return map_batches(
        select_texts(docs), _fingerprint_batches, schema, shingle_words=shingle_words
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for chunk in iter_chunks(batches):
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "fingerprint": fingerprints})


def _refine_masks(mask: int, radius: int) -> list[int]:
    """Return wider masks such that close fingerprints equal under `mask` match under at least one.

    The unmasked bits are split round-robin into radius + 2 parts, at least two of which must match.
    """
    free_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    parts = [
        sum(1 << bit for bit in free_bits[i :: radius + 2]) for i in range(radius + 2)
    ]
    unsigned_masks = (mask % 2**BITS | a | b for a, b in combinations(parts, 2))
    return [refined - (refined >> BITS - 1 << BITS) for refined in unsigned_masks]


def _build_edges(distinct: DataFrame, radius: int, max_bucket_size: int) -> DataFrame:
    pending = distinct.select(
        "node", "fingerprint", F.lit(0).cast("long").alias("mask")
    )
    masks, assigned = [0], None
    while masks:
        refined_masks = F.map_from_arrays(
            F.lit(masks).cast("array<long>"),
            F.array(
                *(
                    F.lit(_refine_masks(mask, radius)).cast("array<long>")
                    for mask in masks
                )
            ),
        )
        bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        bucketed = pending.select(
            "node", "fingerprint", F.explode(refined_masks[F.col("mask")]).alias("mask")
        )
        bucketed = bucketed.withColumn("bucket", bucket)
        splittable = bucketed.where(BITS - F.bit_count("mask") >= radius + 2)
        oversized = (
            splittable.groupBy("bucket", "mask")
            .count()
            .where(F.col("count") > max_bucket_size)
        )
        masks = oversized.agg(F.collect_set("mask")).first()[0]
        if masks:
            oversized = settle(oversized)
            pending = settle(bucketed.join(oversized, ["bucket", "mask"], "left_semi"))
            bucketed = bucketed.join(oversized, ["bucket", "mask"], "left_anti")
        assigned = bucketed if assigned is None else assigned.unionByName(bucketed)

    buckets = assigned.select("bucket", "node", "fingerprint").repartition("bucket")
    sorted_buckets = buckets.sortWithinPartitions("bucket", "node", "fingerprint")
    return map_batches(sorted_buckets, _build_bucket_edges, EDGE_SCHEMA, radius=radius)


def _build_bucket_edges(batches: Batches, radius: int) -> Batches:
    """Yield spanning edges for each bucket's close pairs. A bucket may cross batch boundaries."""
    buffer = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield from _build_spanning_edges(*buffer[:, :last_bucket_start], radius)
        buffer = buffer[:, last_bucket_start:]
    yield from _build_spanning_edges(*buffer, radius)


def _build_spanning_edges(
    buckets: np.ndarray, nodes: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Batches:
    if len(buckets):
        starts, sizes = find_runs(buckets)
        left, right = find_close_pairs(
            fingerprints, np.repeat(starts + sizes, sizes), radius
        )
        yield build_star_edges(nodes[left], nodes[right])
