"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from churnledger.llm.blocks import SHARD_BYTES_SETTING, ShardPartitioner
from churnledger.llm.substring_dedup import _emit_probes, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        retained_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        results[doc_id] = (len(words), len(removed), sorted(removed), retained_words)
    return sorted(
        (doc_id, *results[doc_id]) for doc_id, _ in rows if doc_id is not None
    )


@pytest.mark.parametrize("window, tasks", [(1, "8"), (7, "1"), (20, "3")])
def test_finds_repeats_at_any_length_and_alignment(spark, settings, window, tasks):
    settings("spark.sql.shuffle.partitions", tasks)
    settings(SHARD_BYTES_SETTING, "1500")
    rng = random.Random(window)
    source_words = generate_text("source", 900).split()
    rows = [
        (500, " ".join(source_words)),
        (501, "la " * 60),
        (502, "a b c " * 30),
        *EDGE_CASE_ROWS,
    ]
    for doc_id in rng.sample([*range(500), *range(510, 900)], 150):
        start = rng.randrange(870)
        quoted_words = source_words[start : start + window + rng.choice([-1, 0, 1, 9])]
        prefix = generate_text(doc_id, rng.randrange(12))
        suffix = generate_text(-doc_id - 0.5, rng.randrange(3))
        rows.append((doc_id, f"{prefix}\n{'  '.join(quoted_words)}\t{suffix}"))
    rng.shuffle(rows)

    actual = [
        (
            *row[:3],
            [n for span in row.repeats for n in range(*span)],
            split_words(row.text),
        )
        for row in remove_repeats(make_documents_df(spark, rows), window).collect()
    ]
    assert sorted(actual) == reference_dedup(rows, window)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d e"),
        (2, " é\ta b\nc d  f\n\nc d e\n"),
        (3, "a b c d e"),
        (4, None),
    ]
    assert collect_sorted_rows(
        remove_repeats(make_documents_df(spark, rows), window=3)
    ) == [
        (1, 5, 0, [], "a b c d e"),
        (2, 9, 7, [(1, 5), (6, 9)], " é\tf\n\n"),
        (3, 5, 5, [(0, 5)], ""),
        (4, 0, 0, [], ""),
    ]


def test_handles_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_emitted_blocks_are_independent_of_input_row_order(spark):
    rows = [(n, generate_text(n % 7, 40)) for n in range(30)]

    def collect_emitted_blocks(rows):
        docs = make_documents_df(spark, rows, partitions=1)
        return (
            ShardPartitioner(9, tasks=3).scatter(docs, _emit_probes, block=10).collect()
        )

    assert collect_emitted_blocks(rows) == collect_emitted_blocks(rows[::-1])
