"""Tests for SimHash fingerprints, bit-sliced Hamming distances and grouping against brute force."""

import random

import numpy as np
import pytest
import xxhash

from churnledger.llm import simhash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text):
    words = [word.lower() for word in split_words(text)]
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bits = (2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64))
    return signed(sum(is_set << bit for bit, is_set in enumerate(bits)))


def reference_groups(fingerprints, radius):
    component_ids = {}
    for doc_id, fingerprint in sorted(fingerprints):
        frontier = [] if doc_id in component_ids else [fingerprint]
        while frontier:
            current = frontier.pop()
            neighbours = {
                i: fp
                for i, fp in fingerprints
                if i not in component_ids and hamming_distance(fp, current) <= radius
            }
            component_ids |= dict.fromkeys(neighbours, doc_id)
            frontier += neighbours.values()
    return sorted(
        (doc_id, bits, component_ids[doc_id]) for doc_id, bits in fingerprints
    )


def generate_clustered_fingerprints(seed, count):
    """Generate clustered fingerprints by flipping up to four bits of an earlier fingerprint."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        fingerprints.append(rng.choice(fingerprints[:40]) ^ flip_mask)
    return list(map(signed, rng.sample(fingerprints, count)))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_find_close_pairs_matches_brute_force_within_each_bucket(radius):
    fingerprints = generate_clustered_fingerprints(radius, 330)
    bucket_sizes = [1, 63, 1, 130, 7, 128]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = zip(
        *(
            indices.tolist()
            for indices in simhash.find_close_pairs(
                np.array(fingerprints), bucket_ends, radius
            )
        )
    )
    pairs = ((i, j) for i, end in enumerate(bucket_ends) for j in range(i + 1, end))
    assert sorted(actual) == [
        (i, j)
        for i, j in pairs
        if hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]


@pytest.mark.parametrize("radius, bucket_rows", [(2, 4096), (2, 12), (3, 30)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, bucket_rows
):
    fingerprints = list(enumerate(generate_clustered_fingerprints("groups", 500)))
    fingerprints_df = spark.createDataFrame(
        fingerprints, "doc_id long, fingerprint long"
    )
    groups = collect_sorted_rows(
        simhash.group_fingerprints(fingerprints_df, radius, bucket_rows)
    )
    assert groups == reference_groups(fingerprints, radius)
    assert 3 < len({row[2] for row in groups}) < 400


def test_groups_near_duplicates_and_keeps_one_document_per_group(spark):
    base_text = generate_text("base", 900)
    rows = [(n, f"{base_text} {generate_text(n, n)}") for n in range(12)] + [
        (40, base_text.upper()),
        *EDGE_CASE_ROWS,
    ]
    rows += [(n, "The very same words") for n in range(100, 200)]
    fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    expected = reference_groups(fingerprints, 2)
    docs = make_documents_df(spark, rows)
    assert collect_sorted_rows(simhash.near_duplicate_groups(docs)) == expected

    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduped_df)] == sorted(
        {row[2] for row in expected}
    )


def test_keeps_repeated_row_once_unless_it_duplicates_an_earlier_document(spark):
    first, second, third = (
        generate_text(seed, 60) for seed in ("first", "second", "third")
    )
    rows = [
        (1, first),
        (2, first),
        (2, first),
        (3, second),
        (3, second),
        (4, third),
        (None, "x"),
    ]
    deduped_df = simhash.drop_near_duplicates(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(deduped_df) == [(1, first), (3, second), (4, third)]


def test_handles_empty_table(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
