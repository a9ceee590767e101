"""Tests for trie search and spelling variant grouping against brute-force edit enumeration."""

import random
import re
from collections import Counter
from itertools import permutations, product

import numpy as np
import pytest

from churnledger.llm import spelling
from churnledger.llm.letter_trie import Lexicon, EncodedWords, Trie
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support import collect_sorted_rows

VOCABULARY_SCHEMA = "word string, n long"


def reference_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_neighbours(words):
    """Map each word to the words one insertion, deletion or substitution away."""
    alphabet = set("".join(words))
    neighbours = {word: set() for word in words}
    for word in words:
        for position, letter in product(range(len(word)), ["", *alphabet]):
            candidate = word[:position] + letter + word[position + 1 :]
            if candidate != word and candidate in neighbours:
                neighbours[word].add(candidate)
                neighbours[candidate].add(word)
    return neighbours


def reference_groups(counts, dominance=5):
    neighbours = reference_neighbours(counts)
    parents = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = (
            best if best and counts[best] >= dominance * counts[word] else None
        )

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return sorted(
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    )


def generate_words(seed, count):
    # The letters e and ç share a group, and long words make the letter counts wrap around.
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("eeetzç😀", k=rng.randint(1, 9))) for _ in range(count)}
    )


def run_group_variants(spark, rows, **options):
    vocabulary_df = spark.createDataFrame(list(rows), VOCABULARY_SCHEMA)
    conflicting_columns_df = vocabulary_df.selectExpr(
        "*", "1 AS path", "1 AS form", "1 AS root", "1 AS other"
    )
    return collect_sorted_rows(
        spelling.group_variants(conflicting_columns_df, **options)
    )


def test_trie_search_returns_exactly_the_leaves_within_edit_budget():
    indexed_words = ["tea", "eat", "teas", "tee", "sea", "ta", "teeth", "sees", "toss"]
    paths = EncodedWords(indexed_words).paths
    matches = Trie(np.sort(paths)).search(EncodedWords(["ate"]))
    actual = {
        indexed_words[index]: length_delta
        for _, start, stop, length_delta in zip(*matches)
        for index in np.argsort(paths)[start:stop]
    }
    assert actual == {"tea": 0, "eat": 0, "teas": 1, "tee": 0}


@pytest.mark.parametrize("seed", range(3))
def test_finds_each_neighbour_pair_exactly_once(seed):
    words = generate_words(seed, 4000)
    actual = [sorted((words[a], words[b])) for a, b in zip(*Lexicon(words).near(words))]
    neighbours = reference_neighbours(words)
    assert sorted(actual) == sorted(
        [a, b] for a in words for b in neighbours[a] if a < b
    )


@pytest.mark.parametrize("block_words", [spelling.BLOCK_WORDS, 60])
def test_groups_are_independent_of_block_size(spark, block_words):
    rng = random.Random(5)
    counts = {word: 5 ** rng.randrange(6) for word in generate_words(5, 3000)}
    assert run_group_variants(
        spark, counts.items(), block_words=block_words
    ) == reference_groups(counts)


def test_finds_all_pairs_when_anagram_leaf_spans_many_blocks(spark):
    counts = dict.fromkeys(map("".join, permutations("abcdefg")), 5)
    counts |= {word[:6]: 25 + n % 3 for n, word in enumerate(counts) if n % 7 == 0}
    assert run_group_variants(
        spark, counts.items(), block_words=400
    ) == reference_groups(counts)


def test_ties_thresholds_and_long_chains_match_hand_computed_values(spark):
    chain = [("k" * (n + 1), 5**n) for n in range(20)]
    tied = [
        ("colour", 5),
        ("colouré", 25),
        ("colourz", 25),
        ("flavour", 5),
        ("flavor", 24),
    ]
    rows = {row[0]: row[1:] for row in run_group_variants(spark, chain + tied)}
    assert rows["colour"] == ("colourz", "colourz", 5, 2, 25)
    assert rows["flavour"] == (None, "flavour", 5, 1, None)
    assert {rows[word][1] for word, _ in chain} == {"k" * 20}


def test_handles_null_empty_duplicate_and_very_long_words(spark):
    long_word = "ab" * 200_000
    rows = [
        (None, 9),
        ("", 9),
        ("void", None),
        ("nil", 0),
        (long_word, 3),
        (long_word, 2),
        (long_word[1:], 1),
    ]
    assert run_group_variants(spark, rows) == [
        (long_word, None, long_word, 5, 1, None),
        (long_word[1:], long_word, long_word, 1, 1, 5),
    ]
    with pytest.raises(ValueError, match="dominance"):
        run_group_variants(spark, [], dominance=1)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (1, "ÉTÉ×Été 3rd ĀB")], []], ids=["odd", "empty"]
)
def test_counts_words_in_edge_case_documents_and_empty_table(spark, rows):
    counts = Counter(
        w for doc_id, text in rows if doc_id is not None for w in reference_words(text)
    )
    vocabulary_df = spelling.count_words(
        spelling.extract_words(make_documents_df(spark, rows)), 1, 1
    )
    assert dict(vocabulary_df.collect()) == counts
    assert spelling.group_variants(vocabulary_df).count() == len(counts)
