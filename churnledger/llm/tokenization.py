"""Batch-encode texts to token ids using a `tokenizers` file."""

from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from churnledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    slices_by_weight,
)
from churnledger.llm.tasks import decode_texts
from churnledger.llm.words import WordSpans

# A worker clears its word cache once it holds more than this many token ids.
_REMEMBERED_IDS = 1 << 22
_CHAR_BATCH_SIZE = 1 << 16
# Uncached words are packed into lines of this many words, with the marker after each word.
_WORDS_PER_LINE, _MARKER = 24, b" | "
_SPACING_PROBE = " It's  one,\ttwo\n\n3 \r\nfour\x0bfive\x0c(six) \u0301é "


class Encoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    If the tokenizer discards whitespace and encodes words independently, each distinct word is
    encoded once and cached by its hash, which is many times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_encoding = self._encode([_SPACING_PROBE])
        word_encoding = self._encode(_SPACING_PROBE.split())
        self._by_word = np.array_equal(text_encoding[0], word_encoding[0])
        self._marker_ids, _ = self._encode([_MARKER.decode()])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return self._encode(decode_texts(texts))
        words = WordSpans(texts)
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        self._learn(words, hashes, word_indices)

        cache_indices = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_indices].take(codes)
        counts = self._counts[cache_indices].take(codes)
        return self._ids.take(concat_ranges(starts, counts)), segment_sums(
            counts, words.bounds
        )

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, "<u4")
        self._starts, self._counts = np.empty((2, 0), np.int32)

    def _learn(
        self, words: WordSpans, hashes: np.ndarray, word_indices: np.ndarray
    ) -> None:
        if len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        cache_indices = np.searchsorted(self._hashes, hashes)
        is_new = cache_indices == np.searchsorted(self._hashes, hashes, "right")
        ids, counts = self._encode_words(words.spelled(word_indices[is_new]))
        self._hashes = np.insert(self._hashes, cache_indices[is_new], hashes[is_new])
        self._starts = np.insert(
            self._starts,
            cache_indices[is_new],
            len(self._ids) + lengths_to_offsets(counts)[:-1],
        )
        self._counts = np.insert(self._counts, cache_indices[is_new], counts)
        self._ids = np.concatenate([self._ids, ids])

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words like `_encode`, packing them into lines to amortize the per-text overhead.

        If a line does not produce exactly one marker id per word, its words are encoded separately.
        """
        lines = [
            words[i : i + _WORDS_PER_LINE]
            for i in range(0, len(words), _WORDS_PER_LINE)
        ]
        word_counts = np.fromiter(map(len, lines), np.int64)
        texts = [
            (_MARKER.join(line) + _MARKER).decode(errors="replace") for line in lines
        ]
        packed_ids, lengths = self._encode(texts)
        is_marker = np.isin(packed_ids, self._marker_ids)
        is_valid_line = (
            segment_sums(is_marker, lengths_to_offsets(lengths)) == word_counts
        )
        is_valid_word = np.repeat(is_valid_line, word_counts)
        is_valid_id = np.repeat(is_valid_line, lengths)

        fallback_words = [
            words[i].decode(errors="replace") for i in np.flatnonzero(~is_valid_word)
        ]
        counts = np.empty(len(words), np.int64)
        counts[is_valid_word] = (
            np.diff(np.flatnonzero(is_marker[is_valid_id]), prepend=-1) - 1
        )
        fallback_ids, counts[~is_valid_word] = self._encode(fallback_words)
        ids = np.empty(counts.sum(), "<u4")
        is_packed = np.repeat(is_valid_word, counts)
        ids[is_packed], ids[~is_packed] = (
            packed_ids[is_valid_id & ~is_marker],
            fallback_ids,
        )
        return ids, counts

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, "<u4")], []
        for batch_slice in slices_by_weight(
            np.fromiter(map(len, texts), np.int64), _CHAR_BATCH_SIZE
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice], add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), "<u4"))
            counts.extend(map(len, id_lists))
        return np.concatenate(ids), np.array(counts, np.int64)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's cached encoder for a JSON tokenizer definition, reused across tasks."""
    return Encoder(definition)
