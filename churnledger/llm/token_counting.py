"""Count byte-level BPE tokens using vectorized, rank-ordered merges.

A batch of pre-tokens is concatenated into one array of symbols. In each pass, all pre-tokens
simultaneously merge their own lowest-ranked pair. A pre-token with no mergeable pair leaves the
active set, and its remaining symbols are its tokens. Only normalization and pre-tokenization are
delegated to the `tokenizers` library, and no text is shuffled.
"""

import json
import re
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from churnledger.llm.arrays import (
    lengths_to_offsets,
    code_points,
    concat_ranges,
    find_runs,
    segment_sums,
)
from churnledger.llm.segments import SegmentCache, Segments, allows_cuts
from churnledger.llm.tasks import (
    Batches,
    iter_chunks,
    decode_texts,
    map_batches,
    select_texts,
)

# Model and added-token options that this counter does not support.
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Terminates each sequence. It appears in no merge rule, so merges never cross sequences.
_END_SENTINEL = 2**31 - 1


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 text size) and `n_tokens` for each row of `docs`.

    Counts match the tokenizer's output without padding, truncation or added special tokens; a
    special token that appears in the text counts as one token. Null and empty texts get zeros,
    texts of any length are counted in full, and rows are not deduplicated. Rows with a null id and
    any extra columns are dropped. Raises ValueError unless the file defines a supported
    byte-level BPE tokenizer.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_byte_level_bpe(json.loads(definition))
    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_batches(
        select_texts(docs), _count_batch_tokens, schema, definition=definition
    )


class MergeTable:
    """BPE merge rules, given as (left, right, merged) symbols in ascending rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        table = pd.DataFrame(np.array(merges, np.int64).reshape(-1, 3))
        left, right, self._merged = (
            table.drop_duplicates([0, 1], keep="last").to_numpy().T
        )
        self._pairs = pd.Index(left << 32 | right)
        self._no_rank = len(left)
        last_producer_rank = np.full(self._merged.max(initial=0) + 2, -1)
        np.maximum.at(last_producer_rank, self._merged, np.arange(len(left)))
        operand_ranks = last_producer_rank.take([left, right], mode="clip")
        self._parts_come_first = bool((operand_ranks < np.arange(len(left))).all())

    def survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the length of each of the concatenated sequences after applying all merges."""
        symbols = np.insert(symbols.astype(np.int32), np.cumsum(lengths), _END_SENTINEL)
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        symbol_counts = lengths.astype(np.int64)
        active = np.arange(len(lengths))
        while len(active):
            sizes = symbol_counts[active] + 1
            starts = lengths_to_offsets(sizes)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, sizes)
            keep_mask = target_ranks < self._no_rank
            positions = self._compatible(
                np.flatnonzero(keep_mask & (ranks == target_ranks)), starts
            )

            symbols[positions], keep_mask[positions + 1] = (
                self._merged[ranks[positions]],
                False,
            )
            symbol_counts[active] -= np.diff(
                np.searchsorted(positions, starts), append=len(positions)
            )
            ranks[positions] = -1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[min_ranks < self._no_rank]
            merged_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate([merged_positions - 1, merged_positions])
            ranks[stale_positions] = self._ranks(symbols, stale_positions)
        return symbol_counts

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position."""
        pair_keys = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="wrap"
        )
        ranks = self._pairs.get_indexer(pair_keys)
        return np.where(ranks < 0, self._no_rank, ranks).astype(np.int32)

    def _compatible(self, positions: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Filter candidate positions to those that left-to-right BPE would also merge.

        For overlapping pairs, as in "aaaa", keep every other position. If a merge can create a
        lower-ranked pair, which would take priority, keep only the first position per sequence.
        """
        if not self._parts_come_first:
            return positions[find_runs(np.searchsorted(starts, positions, "right"))[0]]
        _, run_lengths = find_runs(positions - np.arange(len(positions)))
        return positions[
            concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
        ]


class TokenCounter:
    """Counts tokens for a JSON tokenizer definition, running BPE once per distinct segment."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        model = config["model"]
        vocab = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._inner = _build_symbol_table(vocab, "")
        self._final = _build_symbol_table(vocab, model.get("end_of_word_suffix") or "")

        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._cut, self._memo = allows_cuts(self._pre_tokens), SegmentCache(
            self._count_segments
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments = Segments(texts, self._cut)
        return segments.sums(self._memo(segments.distinct, ["tokens"])["tokens"])

    def _pre_tokens(self, text: str) -> list[str]:
        """Split text into pre-tokens, with a single-character placeholder for each added token."""
        parts = self._added.split(text)
        pre_tokens = [
            pre_token
            for part in parts
            for pre_token, _ in self._split(self._normalize(part))
        ]
        return pre_tokens + ["a"] * (len(parts) - 1)

    def _count_segments(self, segments: pa.Array) -> pa.RecordBatch:
        pre_token_lists = list(map(self._pre_tokens, decode_texts(segments)))
        chars, offsets = code_points(list(chain.from_iterable(pre_token_lists)))
        symbols = self._inner[chars]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final[chars[last_positions]]
        token_counts = self._merges.survivors(symbols, np.diff(offsets))
        pre_token_counts = np.fromiter(
            map(len, pre_token_lists), np.int64, len(pre_token_lists)
        )
        return pa.record_batch(
            {"tokens": segment_sums(token_counts, lengths_to_offsets(pre_token_counts))}
        )


def _build_symbol_table(vocab: Mapping[str, int], suffix: str) -> np.ndarray:
    """Build a lookup table from code point to symbol id for the 256 byte-level characters."""
    alphabet = ByteLevel.alphabet()
    table = np.zeros(ord(max(alphabet)) + 1, np.int32)
    table[list(map(ord, alphabet))] = [vocab[char + suffix] for char in alphabet]
    return table


def _require_byte_level_bpe(config: Mapping) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    step_types = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    required_tokens = {
        char + suffix for char in ByteLevel.alphabet() for suffix in suffixes
    }
    if (
        "merges" not in model
        or "ByteLevel" not in step_types
        or not required_tokens <= set(model["vocab"])
    ):
        raise ValueError("not a byte-level BPE tokenizer with all 256 bytes")
    unsupported = {option for option in _MODEL_OPTIONS if model.get(option)}
    unsupported.update(
        o for o in _ADDED_TOKEN_OPTIONS for token in config["added_tokens"] if token[o]
    )
    if not config["normalizer"]:
        unsupported.discard("normalized")
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(unsupported))}"
        )


@lru_cache(maxsize=1)
def _get_counter(definition: str) -> TokenCounter:
    """Return the worker's cached token counter, reused across tasks."""
    return TokenCounter(definition)


def _count_batch_tokens(batches: Batches, definition: str) -> Batches:
    for chunk in iter_chunks(batches):
        byte_counts = pc.binary_length(chunk["text"]).cast(pa.int64())
        token_counts = _get_counter(definition).count(chunk["text"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": byte_counts,
                "n_tokens": token_counts,
            }
        )
