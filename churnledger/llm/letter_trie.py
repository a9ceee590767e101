"""Find words at edit distance 1 using a trie of their letter counts.

Letters are bucketed into 26 groups, and level g of the trie branches on a word's count for group
g. An insertion increments one count, and a substitution increments one and decrements another. A
word's neighbours therefore lie on paths that differ from its own by at most one increment and one
decrement.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from churnledger.llm.arrays import (
    lengths_to_offsets,
    code_points,
    mix64,
    concat_ranges,
    find_runs,
    slices_by_weight,
)

# The letters a to z ordered by English frequency, so the most selective levels come first.
# Any other code point is grouped with the letter that has the same value modulo 26.
LETTER_ORDER = "etaoinshrdlcumwfgypbvkjxqz"
NUM_LETTER_GROUPS = len(LETTER_ORDER)
# Counts are taken modulo 4, so each node has four branches and a full path fits in 52 bits.
_BITS, _BRANCHES = 2, 4
_LEVELS = np.argsort([ord(letter) % NUM_LETTER_GROUPS for letter in LETTER_ORDER])
_SHIFTS = _BITS * np.arange(NUM_LETTER_GROUPS)[::-1]
_LETTER_BATCH_SIZE = 1 << 20


class EncodedWords:
    """Non-empty words with their counts per letter group and their trie paths."""

    def __init__(self, words: Sequence[str]):
        self.letters, self.bounds = code_points(words)
        self.lengths = np.diff(self.bounds)
        word_ids = np.repeat(np.arange(len(words)), self.lengths)
        bins = _LEVELS[self.letters % NUM_LETTER_GROUPS] * len(words) + word_ids
        self.counts = np.bincount(
            bins, minlength=NUM_LETTER_GROUPS * len(words)
        ).reshape(NUM_LETTER_GROUPS, -1)
        self.paths = (self.counts % _BRANCHES << _SHIFTS[:, None]).sum(axis=0)

    def halves(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return prefix and suffix hashes of the selected words, each over half of `lengths`."""
        starts = self.bounds[rows]
        stops = self.bounds[rows + 1]
        forward, backward = self._running_hashes
        prefix_hashes = forward[starts + lengths // 2] - forward[starts]
        return np.stack(
            [prefix_hashes, backward[stops] - backward[stops - (lengths + 1) // 2]]
        )

    @cached_property
    def _running_hashes(self) -> np.ndarray:
        char_offsets = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        positions = np.stack(
            [char_offsets, char_offsets - np.repeat(self.lengths, self.lengths)]
        )
        return np.pad(
            mix64(positions << 32 | self.letters).cumsum(axis=1), ((0, 0), (1, 0))
        )


class SearchFrontier(NamedTuple):
    """The query index, range of sorted paths and length delta of each search branch."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    growth: np.ndarray


class Trie:
    """A trie over sorted paths, stored as one child table per level.

    A missing child is encoded as the bitwise complement of its insertion point in the paths.
    """

    def __init__(self, paths: np.ndarray):
        self._children, nodes = [], np.zeros(1, np.int64)
        for shift in _SHIFTS:
            branches = (nodes[:, None] << _BITS | np.arange(_BRANCHES)).ravel()
            starts, _ = find_runs(paths >> shift)
            nodes = paths[starts] >> shift
            self._bounds = np.append(starts, len(paths))
            positions = np.searchsorted(nodes, branches)
            exists = np.append(nodes, -1)[positions] == branches
            self._children.append(
                np.where(exists, positions, ~self._bounds[positions]).astype(np.int32)
            )

    def search(self, words: EncodedWords, dead_ends: bool = False) -> SearchFrontier:
        """Find the leaves within each word's edit budget using a vectorized depth-first search.

        The decrement is only applied at a deeper level than the increment, so two words with
        different counts match in one direction only. With `dead_ends`, a branch that reaches a
        missing child is returned as an empty range.
        """
        rows = np.arange(len(words.lengths))
        # A budget lists the remaining count deltas in the order they must be applied.
        results = [np.empty((4, 0), np.int64)]
        stack = [(0, rows, np.zeros_like(rows), (1, -1))]
        while stack:
            level, rows, nodes, budget = stack.pop()
            if level == NUM_LETTER_GROUPS:
                length_delta = np.full(len(rows), -sum(budget))
                results.append(
                    [rows, self._bounds[nodes], self._bounds[nodes + 1], length_delta]
                )
                continue
            counts = words.counts[level].take(rows)
            for delta, remaining in [
                (0, budget),
                *((delta, budget[1:]) for delta in budget[:1]),
            ]:
                target_counts = counts + delta
                children = self._children[level].take(
                    nodes * _BRANCHES + target_counts % _BRANCHES
                )
                if len(active := np.flatnonzero((children | target_counts) >= 0)):
                    stack.append((level + 1, rows[active], children[active], remaining))
                if dead_ends and len(
                    missing := np.flatnonzero((children < 0) & (target_counts >= 0))
                ):
                    positions = ~children[missing]
                    results.append(
                        [
                            rows[missing],
                            positions,
                            positions,
                            np.full(len(missing), -sum(remaining)),
                        ]
                    )
        return SearchFrontier(*np.concatenate(results, axis=1))


class Lexicon:
    """A searchable trie index of distinct words."""

    def __init__(self, words: Sequence[str]):
        self._words = EncodedWords(words)
        paths = np.sort(self._words.paths)
        self._trie = Trie(paths)
        leaves = np.searchsorted(paths, self._words.paths)
        keys = _half_keys(
            self._words, np.arange(len(words)), leaves, self._words.lengths
        )
        sort_indices = np.argsort(keys)
        self._keys = keys[sort_indices]
        self._holders = sort_indices % len(words)

    def near(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and lexicon indices of word pairs at an edit distance of exactly 1.

        Each pair matches in one direction only. A leaf may contain many anagrams, but a single
        edit leaves half of the lexicon word intact, so only words with a matching half are
        compared.
        """
        queries = EncodedWords(words)
        rows, leaves, _, length_delta = self._trie.search(queries)
        keys = _half_keys(queries, rows, leaves, queries.lengths[rows] + length_delta)
        rows = np.tile(rows, 2)
        starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - starts

        pairs = [np.empty(0, np.int64)]
        for batch in slices_by_weight(
            counts * queries.lengths[rows], _LETTER_BATCH_SIZE
        ):
            query_ids = np.repeat(rows[batch], counts[batch])
            candidate_ids = self._holders[concat_ranges(starts[batch], counts[batch])]
            pairs.append(
                (query_ids << 32 | candidate_ids)[
                    _verify_candidates(queries, query_ids, self._words, candidate_ids)
                ]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


def _half_keys(
    words: EncodedWords, rows: np.ndarray, leaves: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (words.halves(rows, lengths) + mix64(mix64(leaves << 32 | lengths))).ravel()


def _verify_candidates(
    queries: EncodedWords,
    query_ids: np.ndarray,
    words: EncodedWords,
    candidate_ids: np.ndarray,
):
    """Check whether each candidate is its query word with one letter inserted or substituted.

    Words in the same leaf find each other, so only the pair with the lexicographically smaller
    query is kept.
    """
    lengths = queries.lengths[query_ids]
    length_delta = words.lengths[candidate_ids] - lengths
    starts = lengths_to_offsets(lengths)[:-1]
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    query_letters = queries.letters[concat_ranges(queries.bounds[query_ids], lengths)]
    prefixes, suffixes = (
        words.letters.take(
            concat_ranges(words.bounds[candidate_ids] + offset, lengths), mode="clip"
        )
        for offset in (0, length_delta)
    )
    first_mismatch = np.minimum.reduceat(
        np.where(query_letters != prefixes, positions, np.repeat(lengths, lengths)),
        starts,
    )
    last_mismatch = np.maximum.reduceat(
        np.where(query_letters != suffixes, positions, -1), starts
    )
    is_smaller = np.logical_or.reduceat(query_letters < prefixes, starts)
    is_substitution = (first_mismatch == last_mismatch) & (
        is_smaller | (queries.paths[query_ids] != words.paths[candidate_ids])
    )
    return np.where(
        length_delta == 0,
        is_substitution,
        (length_delta == 1) & (last_mismatch < first_mismatch),
    )
