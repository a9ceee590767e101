"""Tests for the q-gram filter and banded alignment, with full edit distance as the reference."""

import random
import re

import numpy as np
import pytest

from churnledger.llm import decontamination
from churnledger.llm.decontamination import MatchRule, PassageIndex, PreprocessedTexts
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", text.lower())


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between the passage and any substring of the text."""
    chars = np.array(list(text), "U1")
    columns = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs[1:], costs[0] = (
            np.minimum(costs[1:] + 1, costs[:-1] + (chars != char)),
            costs[0] + 1,
        )
        costs = np.minimum.accumulate(costs - columns) + columns
    return costs.min()


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [50, 10**6])
@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(30, 7, 4, 6), MatchRule(20, 20, 0, 20)]
)
def test_search_matches_brute_force_edit_distance(monkeypatch, rule, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(5)
    items = [
        *(generate_text(n, 3 + 4 * n) for n in range(7)),
        "ha " * 30,
        "?! short",
        " ... ",
    ]
    texts = ["", "ha " * 80]
    for n in range(60):
        excerpt = apply_random_edits(
            rng.choice(items[:7])[rng.randrange(6) :], rng.randrange(9), rng
        )
        texts.append(
            generate_text(n + 0.5, rng.randrange(3))
            + excerpt
            + generate_text(-n, rng.randrange(3))
        )

    passages = []
    for item in (normalize_text(item).strip() for item in items):
        last_start = max(len(item) - rule.passage_chars, 0)
        starts = (
            [*range(0, last_start, rule.stride), last_start]
            if len(item) >= rule.q
            else []
        )
        passages += [item[start : start + rule.passage_chars] for start in starts]
    edit_limits = [
        min(len(p) * rule.max_edits // rule.passage_chars, len(p) // rule.q - 1)
        for p in passages
    ]
    expected = [
        [row, passage_id, edits]
        for row, text in enumerate(texts)
        for passage_id, passage in enumerate(passages)
        if (edits := substring_edit_distance(passage, normalize_text(text)))
        <= edit_limits[passage_id]
    ]
    assert {edits for _, _, edits in expected} == set(range(rule.max_edits + 1))
    index = PassageIndex(list(enumerate(items)), rule)
    assert index.search(PreprocessedTexts(texts, rule)).tolist() == expected


@pytest.mark.parametrize("edits", [0, 4])
def test_finds_excerpt_at_any_item_offset(edits):
    item = "".join(random.Random(8).choices("abcdefghijklmnop", k=200))
    excerpts = [list(item[start : start + 64]) for start in range(137)]
    # Synthetic data: random letters, some deliberately corrupted.
    for excerpt in excerpts:
        excerpt[10 : 11 * edits : 11] = "z" * edits
    texts = PreprocessedTexts(["".join(excerpt) for excerpt in excerpts], MatchRule())
    matches = PassageIndex([(1, item)], MatchRule()).search(texts)
    assert set(matches[:, 0]) == set(range(137))


def test_items_shorter_than_qgram_are_matched_exactly():
    items = list(
        enumerate(["17*23=391?", "天空为什么是蓝色？", "Yes", "17 23 391", "?"])
    )
    texts = [
        "So 17*23=391? Yes.",
        "17*23=392?",
        "他问天空为什么是蓝色呢",
        " yes! ",
        "",
        "?",
    ]

    def find_matches(rule):
        index = PassageIndex.from_bytes(PassageIndex(items, rule).to_bytes(), rule)
        return [
            (row, index.items[n])
            for row, n, _ in index.search(PreprocessedTexts(texts, rule))
        ]

    assert find_matches(MatchRule()) == [(0, 0), (0, 3), (2, 1), (3, 2)]
    assert find_matches(MatchRule(min_chars=1)) == [
        (0, 0),
        (0, 2),
        (0, 3),
        (2, 1),
        (3, 2),
    ]


def test_passage_split_across_documents_does_not_match():
    item = generate_text("split", 12)[:64].strip()
    halves = PreprocessedTexts([item[:32], item[32:]], MatchRule())
    assert not len(PassageIndex([(1, item)], MatchRule()).search(halves))


def test_leaks_are_flagged_and_dropped_regardless_of_block_size(spark):
    first, second, null_id_text = (
        generate_text(seed, 40) for seed in ("first", "second", "nameless")
    )
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, null_id_text),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    benchmark = spark.createDataFrame([*items, (6, "-" * 300)], BENCHMARK_SCHEMA)
    rows = [
        (1, f"{generate_text(1, 50)} {first} {generate_text(2, 20_000)} {second}"),
        (2, first.upper().replace(" ", " -\n")),
        (2, first.upper().replace(" ", " -\n")),
        (3, second[:100]),
        (4, second[:45]),
        (5, null_id_text),
        (None, first),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, rows)
    flags = collect_sorted_rows(decontamination.flag_contaminated(docs, benchmark))
    assert [(row[0], row[2], row[3] == 1) for row in flags if row[1]] == [
        (1, [1, 2], True),
        (2, [1], True),
        (2, [1], True),
        (3, [2], False),
        (5, [], True),
        (901, [5], True),
    ]
    clean_ids = sorted(
        doc_id for doc_id, _ in rows if doc_id not in (None, 1, 2, 3, 5, 901)
    )
    assert [row for row in flags if not row[1]] == [
        (doc_id, False, [], 0.0) for doc_id in clean_ids
    ]

    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert (
        clean_df.columns == docs.columns
        and [row[0] for row in collect_sorted_rows(clean_df)] == clean_ids
    )
    multi_block_leaks = decontamination.find_leaks(docs, benchmark, block_bytes=100)
    assert collect_sorted_rows(multi_block_leaks) == collect_sorted_rows(
        decontamination.find_leaks(docs, benchmark)
    )


def test_corpus_is_scanned_once_with_multiple_benchmark_blocks(spark):
    items = [(n, generate_text(f"item {n}", 30)) for n in range(60)]
    # Give a single task more text chunks than it buffers at once.
    rows = [(n, "0 " * 300_000 + items[3 * n][1]) for n in range(20)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents_df(spark, rows, partitions=1)
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    leaks = decontamination.find_leaks(
        docs.mapInArrow(count_rows, docs.schema), benchmark, block_bytes=1000
    )
    assert collect_sorted_rows(leaks) == [(n, 3 * n, 1.0, 0) for n in range(20)]
    assert rows_read.value == len(rows)


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, generate_text(1, 30))], BENCHMARK_SCHEMA)
    docs = make_documents_df(spark, [(1, generate_text(1, 30))])
    flags = decontamination.flag_contaminated(docs, benchmark.limit(0))
    assert collect_sorted_rows(flags) == [(1, False, [], 0)]
    assert (
        decontamination.flag_contaminated(
            make_documents_df(spark, []), benchmark
        ).collect()
        == []
    )


def test_rejects_rule_incompatible_with_qgram_lemma():
    with pytest.raises(ValueError):
        MatchRule(passage_chars=64, max_edits=5, q=11)
