"""Tests for word splitting, block shuffles, hash arrays and connected components."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from churnledger.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    rolling_hashes,
    stable_argsort,
)
from churnledger.llm.blocks import (
    BLOCK_SCHEMA,
    SHARD_BYTES_SETTING,
    SHARDS_PER_TASK_SETTING,
    Shard,
    ShardPartitioner,
    assign_shards,
)
from churnledger.llm.components import EDGE_SCHEMA, connected_components
from churnledger.llm.hash_arrays import (
    SHARDS_PER_VOLUME,
    HashTable,
    merge_volume,
    write_shard,
)
from churnledger.llm.tasks import bounded_sample, iter_chunks, map_batches
from churnledger.llm.words import WordSpans
from tests.llm.corpora import split_words
from tests.support import physical_plan, collect_sorted_rows

deterministic_settings = example_settings(
    deadline=None, derandomize=True, database=None
)
LONGS = st.integers(-(2**63), 2**63 - 1)


@deterministic_settings
@given(
    st.lists(
        st.none() | st.text(" \t\n\x0b\x0c\r\x00\x1c\xa0abé", max_size=30), max_size=8
    )
)
def test_word_spans_match_split_and_hash_without_collisions(texts):
    texts += [
        "q" * size + tail
        for size in (7, 8, 63, 64, 65, 500)
        for tail in ("", "\x00", "a")
    ]
    spans = WordSpans(pa.array(texts, pa.string()))
    words = spans.spelled(np.arange(len(spans.starts)))
    assert words == [word for text in texts for word in split_words(text)]
    assert spans.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = spans.hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@deterministic_settings
@given(
    st.lists(
        st.integers(0, 2**64 - 1)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 5)
    )
)
def test_stable_argsort_matches_builtin_sort(keys):
    expected = sorted(range(len(keys)), key=keys.__getitem__)
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == expected


def test_rolling_hashes_match_polynomial_definition():
    values = mix64(np.arange(40))
    for width in (1, 2, 7, 10, 20, 40, 41):
        windows = [
            values[start : start + width].tolist() for start in range(41 - width)
        ]
        sums = [
            sum(v * GOLDEN_RATIO_64**power for power, v in enumerate(w[::-1]))
            for w in windows
        ]
        assert rolling_hashes(values, width).tolist() == [
            total % 2**64 for total in sums
        ]


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 2), LONGS, LONGS, st.just(0))), st.integers(0, 3)
)
def test_blocks_round_trip_any_records(records, ordered):
    partitioner = ShardPartitioner(3, tasks=2)
    for input_rows in (records, records * 200):
        shard_ids, *columns = np.array(input_rows, np.int64).reshape(-1, 4).T
        duplicated = pa.concat_batches(
            [partitioner.deal(0, shard_ids, columns, ordered)] * 2
        )
        parts = [
            part
            for batch in partitioner.open([duplicated])
            for part in batch.to_pylist()
        ]
        parts.sort(key=lambda part: part["shard"])
        shards = [Shard(part["shard"], [part]) for part in parts]
        actual = [
            (s.number, *row) for s in shards for row in s.columns(0, 3).T.tolist()
        ]
        assert actual == sorted(input_rows * 2, key=lambda record: record[0])


@pytest.mark.parametrize("count", [3, 23, 5000])
def test_gather_returns_complete_shards_with_one_block_shuffle(spark, count):
    partitioner = ShardPartitioner(count, tasks=3)

    def to_blocks(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield partitioner.deal(0, mix64(ids), [ids, -ids], ordered=1)

    def read_shard(shard):
        ids, negated = shard.columns(0, 2)
        metadata = {"shard": 0 * ids + shard.number, "size": 0 * ids + len(ids)}
        yield pa.record_batch({"id": ids, "negated": negated, **metadata})

    blocks = map_batches(spark.range(3000, numPartitions=4), to_blocks, BLOCK_SCHEMA)
    shard_ids = assign_shards(mix64(np.arange(3000)), count).tolist()
    result = partitioner.gather(
        blocks, read_shard, "id long, negated long, shard long, size long"
    )
    assert physical_plan(result).count("Exchange") == 1 and blocks.count() == 4 * 3
    assert collect_sorted_rows(result) == [
        (n, -n, s, shard_ids.count(s)) for n, s in enumerate(shard_ids)
    ]


def test_task_count_matches_shuffle_partitions_unless_shard_limit_is_exceeded(
    spark, settings
):
    texts = spark.range(1).selectExpr("repeat('a', 999) AS text")
    settings(SHARD_BYTES_SETTING, "10")
    assert ShardPartitioner.for_texts(texts) == ShardPartitioner(100, tasks=8)
    settings(SHARDS_PER_TASK_SETTING, "7")
    assert ShardPartitioner.for_texts(texts) == ShardPartitioner(100, tasks=15)


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = ["aaaa", None, "bbbb", "c" * 50, "", "dd"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], 8)
    ]
    assert chunks == [["aaaa", None, "bbbb"], ["c" * 50], ["", "dd"]]


@pytest.mark.parametrize("shards, whole_hashes", [(4, False), (4, True), (600, False)])
def test_hash_lookup_returns_stored_counts_and_zero_for_misses(
    tmp_path, shards, whole_hashes
):
    hashes = np.sort(mix64(np.arange(20_000)))
    counts = np.stack(
        [np.random.default_rng(1).zipf(1.3, len(hashes)), np.arange(20_000) % 2]
    )
    shard_ids = assign_shards(hashes, shards)
    staging_dir = f"file:{tmp_path}/drafts"
    volumes = defaultdict(list)
    is_stored = (shard_ids % 3 != 0) & (shard_ids // SHARDS_PER_VOLUME != 1)
    for shard in np.unique(shard_ids[is_stored]).tolist():
        write_shard(
            staging_dir,
            shard,
            hashes[shard_ids == shard],
            counts[:, shard_ids == shard],
            whole_hashes,
        )
        volumes[shard // SHARDS_PER_VOLUME].append(shard)
    for volume, volume_shards in volumes.items():
        merge_volume(staging_dir, f"file:{tmp_path}/a table", volume, volume_shards)

    table = HashTable(f"{tmp_path}/a table", shards, volumes, width=2)
    assert np.array_equal(table.lookup(hashes), (counts * is_stored).T)
    assert not table.lookup(mix64(np.arange(20_000, 60_000))).any()


def test_hash_arrays_preserve_counts_beyond_32_bits(tmp_path):
    hashes = np.sort(mix64(np.arange(1, 4)))
    counts = np.array([[1, 2**40, 7]])
    write_shard(f"file:{tmp_path}/drafts", 0, hashes, counts)
    merge_volume(f"file:{tmp_path}/drafts", f"file:{tmp_path}/table", 0, [0])
    table = HashTable(f"{tmp_path}/table", 1, [0], width=1)
    assert table.lookup(hashes).tolist() == [[1], [2**40], [7]]


def test_connected_components_of_chain_star_and_triangle(spark):
    chain = random.Random(2).sample(range(1000, 1300), 300)
    pairs = [*zip(chain, chain[1:]), *((n, 9999) for n in range(5000, 5500))]
    pairs += [(1, 2), (2, 3), (3, 1), (1, 2)]
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], EDGE_SCHEMA
    )
    assert dict(collect_sorted_rows(connected_components(edges))) == {
        **dict.fromkeys([2, 3], 1),
        **dict.fromkeys(range(1001, 1300), 1000),
        **dict.fromkeys([*range(5001, 5500), 9999], 5000),
    }


def test_connected_components_converge_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(3).sample(range(40), 40)
    edges = spark.createDataFrame(
        [(max(p), min(p)) for p in zip(chain, chain[1:])], EDGE_SCHEMA
    )
    assert collect_sorted_rows(connected_components(edges)) == [
        (node, 0) for node in range(1, 40)
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(500).union(spark.range(500))
    sample = collect_sorted_rows(bounded_sample(df, "id", 40))
    assert 0 < len(set(sample)) == len(sample) <= 40
    assert collect_sorted_rows(bounded_sample(df.repartition(5), "id", 40)) == sample
