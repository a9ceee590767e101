"""Tests for patience diff and the removal of duplicate line blocks from later documents."""

import random
from itertools import combinations

import pytest

from churnledger.llm import line_dedup
from churnledger.llm.line_dedup import (
    OverlapRule,
    drop_shared_blocks,
    patience_diff,
    remove_shared_blocks,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_sorted_rows


def lines(*seeds):
    return "\n".join(generate_text(seed, 12) for seed in seeds)


def get_removed_lines(spark, rows, **rule_options):
    result = remove_shared_blocks(
        make_documents_df(spark, rows), OverlapRule(**rule_options)
    ).collect()
    texts = dict(rows)
    for row in result:
        input_lines = (texts[row.doc_id] or "").split("\n")
        retained_lines = [
            line
            for n, line in enumerate(input_lines, start=1)
            if n not in row.removed_lines
        ]
        assert row[1:] == (
            len(input_lines),
            len(row.removed_lines),
            row.removed_lines,
            "\n".join(retained_lines),
        )
    assert len(result) == sum(doc_id is not None for doc_id, _ in rows)
    return {row.doc_id: row.removed_lines for row in result if row.removed_lines}


def test_patience_diff_anchors_on_unique_lines_and_extends_to_repeated_lines():
    assert patience_diff("xA}B}y", "zA}B}w") == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert patience_diff("x}}y", "z}}w") == []
    assert patience_diff("CAB", "ABC") == [(1, 0), (2, 1)]
    assert patience_diff("", "abc") == []


def test_patience_diff_finds_longest_common_subsequence_of_distinct_lines():
    rng = random.Random(4)
    for _ in range(100):
        earlier, later = list(range(9)), rng.sample(range(12), 8)
        common = [line for line in later if line in earlier]
        increasing_subsequences = (
            c for n in range(9) for c in combinations(common, n) if list(c) == sorted(c)
        )
        aligned = patience_diff(earlier, later)
        assert len(aligned) == max(map(len, increasing_subsequences))
        assert all(earlier[i] == later[j] for i, j in aligned)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(aligned, aligned[1:]))


def test_common_block_search_is_exhaustive_and_depends_on_patience_diff(monkeypatch):
    def get_covered_positions(blocks):
        """Return the positions the blocks cover: even for lines, odd for the gaps between lines."""
        return {
            position
            for first, last in blocks
            for position in range(2 * first, 2 * last + 1)
        }

    rng = random.Random(9)
    for _ in range(500):
        earlier, later = (
            rng.choices([1, 2, 4, 5, 12], k=rng.randrange(1, 16)) for _ in "ab"
        )
        earlier_runs = {
            tuple(earlier[a:b]) for a, b in combinations(range(len(earlier) + 1), 2)
        }
        spans = combinations(range(len(later) + 1), 2)
        common = [
            (a, b - 1)
            for a, b in spans
            if tuple(later[a:b]) in earlier_runs and sum(later[a:b]) > 9
        ]
        pair = {
            "earlier": earlier,
            "hashes": later,
            "sizes": later,
            "numbers": range(len(later)),
        }
        assert get_covered_positions(
            line_dedup._find_common_blocks(pair, 10)
        ) == get_covered_positions(common)
    monkeypatch.setattr(line_dedup, "patience_diff", lambda *args: [])
    assert not list(line_dedup._find_common_blocks(pair | {"earlier": later}, 1))


def test_removed_blocks_match_hand_computed_example(spark):
    rows = [
        (1, f"{lines('a', 'b')}\nYes.\n{lines('c')}\nNo."),
        (2, lines("d", "e")),
        (3, f"{lines('f')}\n  {lines('b')}\r\n\nYes.\n\n{lines('g', 'd', 'e')}"),
        (4, f"No.\n{lines('h', 'h')}"),
        (5, "Tiny."),
        (6, "Tiny."),
        *EDGE_CASE_ROWS,
    ]
    assert get_removed_lines(spark, rows) == {3: [2, 3, 4, 7, 8], 6: [1]}


def test_removes_reordered_and_repeated_blocks(spark):
    rows = [
        (1, lines("a", "b", "c", "d", "e") + "\nYes."),
        (2, "Yes.\n" + lines("f", "d", "e", "g", "a", "b", "c")),
        (3, lines("h", "b", "c", "i", "b", "c", "j")),
        (4, lines("e", "d", "c", "b", "a")),
    ]
    assert get_removed_lines(spark, rows) == {
        2: [3, 4, 6, 7, 8],
        3: [2, 3, 5, 6],
        4: [1, 2, 3, 4, 5],
    }


def test_removes_shared_footers_duplicate_documents_and_quotes(spark):
    footer_rows = [(n, lines(n, n + 0.1, n + 0.2, "footer")) for n in range(20)]
    duplicate_rows = [(n, lines("copy", "footer")) for n in range(100, 160)]
    quote_rows = [
        (n, f"{generate_text(n, 200)}\n{generate_text('quote', 50)}")
        for n in range(200, 230)
    ]
    assert get_removed_lines(spark, footer_rows + duplicate_rows + quote_rows) == {
        **dict.fromkeys(range(1, 20), [4]),
        100: [2],
        **dict.fromkeys(range(101, 160), [1, 2]),
        **dict.fromkeys(range(201, 230), [2]),
    }


@pytest.mark.parametrize("holders", [10, 17, 1000])
def test_removes_block_regardless_of_document_frequency(spark, holders):
    rows = [
        (n, f"{'x' * 50}\n{generate_text(n, 60)}\n{'y' * 49}") for n in range(holders)
    ]
    assert get_removed_lines(spark, rows) == dict.fromkeys(range(1, holders), [1])


@pytest.mark.parametrize("width", [5, 20, 100])
def test_removes_duplicates_whose_lines_first_occur_in_different_documents(
    spark, width
):
    block = [letter * width for letter in "abcd"]
    line_source_rows = [
        (n, f"{generate_text(n, 60)}\n{line}") for n, line in enumerate(block)
    ]
    duplicate_rows = [(n, "\n\n".join(block)) for n in range(11, 1011)]
    first_block_row = (10, "\n".join([*block, generate_text(10, 60)]))
    assert get_removed_lines(
        spark, [*line_source_rows, first_block_row, *duplicate_rows]
    ) == {
        **({10: [1, 2, 3, 4]} if width == 100 else {}),
        **dict.fromkeys(range(11, 1011), [1, 2, 3, 4, 5, 6, 7]),
    }


def test_block_matching_ignores_blank_lines(spark):
    rows = [
        (1, "a" * 30 + "\n" * 1000 + "b" * 30),
        (2, f"{'a' * 30}\n{'b' * 30}\n{lines('c')}"),
    ]
    assert get_removed_lines(spark, rows) == {2: [1, 2]}


@pytest.mark.parametrize("section_lines", [4, 256])
def test_frequent_line_removal_matches_brute_force(spark, section_lines):
    rng = random.Random(7)
    rows = []
    seen = set()
    expected = {}
    line_pool = ["x" * size for size in (0, 0, 1, 2, 7, 12, 19, 24, 25, 26, 49, 50, 80)]
    for doc_id in range(150):
        input_lines = rng.choices(line_pool, k=rng.choice([1, 2, 3, 4, 10, 30, 200]))
        rows.append((doc_id, "\n".join(input_lines)))
        line_numbers = [n for n, line in enumerate(input_lines, start=1) if line]
        sizes = tuple(len(line) for line in input_lines if line)
        runs = {(a, b): sizes[a:b] for a, b in combinations(range(len(sizes) + 1), 2)}
        min_chars = min(50, sum(sizes))
        blocks = [
            span for span, run in runs.items() if run in seen and sum(run) >= min_chars
        ]
        if removed_lines := {
            n
            for a, b in blocks
            for n in range(line_numbers[a], line_numbers[b - 1] + 1)
        }:
            expected[doc_id] = sorted(removed_lines)
        seen.update(runs.values())
    assert get_removed_lines(spark, rows, section_lines=section_lines) == expected


def test_section_comparison_matches_pairwise_whole_document_comparison(spark):
    rng = random.Random(6)
    rows = []
    seen = set()
    expected = {}
    for doc_id in range(40):
        start = rng.randrange(500)
        seeds = [
            n if rng.random() < 0.8 else rng.random() for n in range(start, start + 30)
        ]
        rows.append((doc_id, lines(*seeds)))
        if repeated := [
            line_number
            for line_number, seed in enumerate(seeds, start=1)
            if seed in seen
        ]:
            expected[doc_id] = repeated
        seen.update(seeds)
    assert get_removed_lines(spark, rows, block_chars=1, section_lines=4) == expected


def test_drop_shared_blocks_preserves_schema_and_drops_emptied_documents(spark):
    rows = [
        (1, lines("a", "b")),
        (2, lines("a", "b") + "\n"),
        (3, lines("b", "c")),
        (4, None),
    ]
    docs = make_documents_df(spark, [*rows, (5, ""), (None, "nameless")])
    deduped_df = drop_shared_blocks(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df.select("doc_id", "text", "row")) == [
        (1, lines("a", "b"), "extra"),
        (3, lines("c"), "extra"),
        (4, None, "extra"),
        (5, "", "extra"),
    ]


def test_handles_empty_table(spark):
    assert get_removed_lines(spark, []) == {}
