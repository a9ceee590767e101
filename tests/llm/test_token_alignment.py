"""Test pointer jumping and corpus-wide link counts against a plain Python reference."""

import random
from collections import Counter
from functools import cache
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnledger.llm import jobs, token_alignment
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_edge_case_text
from tests.support import connect_duckdb, collect_sorted_rows

TOKENIZER_FILES = [
    jobs.default_tokenizer_path(name)
    for name in (jobs.A_TOKENIZER_NAME, jobs.B_TOKENIZER_NAME)
]
ROWS = [
    *((n, generate_edge_case_text(n, n % 50)) for n in range(800)),
    (800, "no ▁ round trip"),
    *EDGE_CASE_ROWS,
]


@cache
def tokenizers():
    byte_level = Tokenizer.from_file(TOKENIZER_FILES[0])
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=TOKENIZER_FILES[1])


def reference_alignment(text):
    """Return a text's alignment groups and links by mapping each byte to its A and B tokens."""
    byte_level, sentence_piece = tokenizers()
    a, b = byte_level.encode(
        f" {text}", add_special_tokens=False
    ), sentence_piece.encode(text or "")
    piece_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if sentence_piece.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in zip(b, map(sentence_piece.id_to_piece, b))
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], []
    byte_to_token = (
        [n for n, token in enumerate(tokens) for _ in token]
        for tokens in (a.tokens, piece_bytes)
    )
    a, links, groups = a.ids, list(dict.fromkeys(zip(*byte_to_token, strict=True))), []
    for (prev_i, prev_j), (i, j) in zip([(-1, -1), *links], links):
        if i != prev_i and j != prev_j:
            groups.append(([], []))
        groups[-1][0].extend([a[i]] * (i != prev_i))
        groups[-1][1].extend([b[j]] * (j != prev_j))
    return groups, [(a[i], b[j]) for i, j in links]


def reference_scores(rows):
    aligned = [
        (doc_id, *reference_alignment(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    counts = Counter(link for _, _, links in aligned for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return sorted(
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for doc_id, groups, links in aligned
    )


def test_groups_and_links_match_brute_force_byte_range_comparison():
    rng = random.Random(2)
    for size in range(1, 80):
        a, b = (
            sorted({size, *rng.choices(range(1, size + 1), k=size // 3)}) for _ in "ab"
        )
        alignment = token_alignment.align(np.array(a), np.array(b))
        assert list(zip(alignment.a_linked, alignment.b_linked)) == [
            (i, j)
            for i, (a_start, a_end) in enumerate(zip([0, *a], a))
            for j, (b_start, b_end) in enumerate(zip([0, *b], b))
            if a_start < b_end and b_start < a_end
        ]
        for ends, groups in ((a, alignment.a_groups), (b, alignment.b_groups)):
            assert groups.tolist() == [
                sum(boundary < end for boundary in {*a} & {*b}) for end in ends
            ]


def test_tokens_without_shared_inner_boundaries_form_one_group():
    alignment = token_alignment.align(
        np.arange(2, 10**6 + 1, 2), np.r_[1 : 10**6 : 2, 10**6]
    )
    assert (
        not alignment.a_groups.any()
        and not alignment.b_groups.any()
        and len(alignment.a_linked) == 10**6
    )


@pytest.mark.parametrize(
    "broadcast_pairs", [token_alignment.MAX_BROADCAST_PAIRS, 300, 1]
)
def test_edge_case_scores_are_independent_of_broadcast_limit(spark, broadcast_pairs):
    scores_df = token_alignment.score_alignments(
        make_documents_df(spark, ROWS), *TOKENIZER_FILES, broadcast_pairs
    )
    assert collect_sorted_rows(scores_df) == reference_scores(ROWS)


def test_align_documents_returns_groups_as_token_id_lists(spark):
    rows = [(n, generate_edge_case_text(n + 0.5, n % 90)) for n in range(2000)]
    expected = [(doc_id, reference_alignment(text)[0]) for doc_id, text in rows]
    assert (
        collect_sorted_rows(
            token_alignment.align_documents(
                make_documents_df(spark, rows), *TOKENIZER_FILES
            )
        )
        == expected
    )


def test_all_tied_pairs_for_a_b_id_are_flagged_best(spark):
    _, links = reference_alignment("😀")
    assert len({b_id for _, b_id in links}) < len(set(links)) == len(links)
    counts_df = token_alignment.count_links(
        make_documents_df(spark, [(1, "😀"), (1, "😀")]), *TOKENIZER_FILES
    )
    assert collect_sorted_rows(counts_df) == sorted((*link, 2, True) for link in links)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_handles_empty_input_and_documents_without_tokens(spark, rows):
    scores_df = token_alignment.score_alignments(
        make_documents_df(spark, rows), *TOKENIZER_FILES
    )
    assert collect_sorted_rows(scores_df) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]


def test_job_matches_reference_on_sample_data(spark, sample_data):
    expected = reference_scores(
        connect_duckdb(sample_data).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    expected_hashed = [
        (*row, text and sha256(text.encode()).hexdigest()) for *row, text in expected
    ]
    assert (
        collect_sorted_rows(jobs.tokenizer_alignments(spark, sample_data))
        == expected_hashed
    )
