"""A common interface to Hugging Face and SentencePiece tokenizers: text to ids, ids to bytes."""

from collections.abc import Callable
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnledger.llm.arrays import lengths_to_offsets, slices_by_weight
from churnledger.llm.segments import Segments, allows_cuts, merge_segments
from churnledger.llm.tasks import decode_texts

# A byte-level vocabulary maps these bytes to their own code points. The remaining bytes are
# mapped, in order, to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SENTENCEPIECE_SPACE = "▁"
# Concatenated protobuf messages are merged. This is a four-byte normalizer_spec (field 3) with
# add_dummy_prefix (3) and remove_extra_whitespaces (4) disabled.
_PRESERVE_WHITESPACE_SPEC = bytes([3 << 3 | 2, 4, 3 << 3, 0, 4 << 3, 0])
_BYTES_AT_ONCE, _SEGMENTS_PER_TEXT = 1 << 16, 24
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

_Encode = Callable[[list[str]], list[list[int]]]


class TokenizerFile(NamedTuple):
    """The contents of a byte-level `tokenizers` .json or a SentencePiece .model, for workers."""

    suffix: str
    contents: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a tokenizer file. Raise ValueError unless its suffix is .json or .model."""
        if (suffix := Path(path).suffix) not in (".json", ".model"):
            raise ValueError(f"not a .json or .model tokenizer: {path}")
        return cls(suffix, Path(path).read_bytes())


class Vocabulary:
    """A tokenizer that preserves whitespace exactly and treats special tokens as plain text."""

    def __init__(self, file: TokenizerFile):
        load = (
            _load_byte_level_tokenizer
            if file.suffix == ".json"
            else _load_sentencepiece_tokenizer
        )
        self._encode, token_bytes = load(file.contents)
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self.sizes = pc.binary_length(self._spellings).to_numpy()
        spans_segments = len(Segments(self._spellings).kinds) > sum(
            map(bool, token_bytes)
        )
        self.allows_cuts = not spans_segments and allows_cuts(
            lambda text: self._encode([text])[0]
        )

    def encode(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of each segment."""
        batches = slices_by_weight(
            pc.binary_length(segments).to_numpy(), _BYTES_AT_ONCE
        )
        return pa.concat_arrays(
            [
                pa.array([], _TOKEN_IDS_TYPE),
                *(self._together(segments[b]) for b in batches),
            ]
        )

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to its concatenated bytes."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self._spellings.take(ids.values))
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))

    def _together(self, segments: pa.Array) -> pa.ListArray:
        """Encode segments, merged where safe to cut per-text overhead; split ids by byte offset."""
        if self.allows_cuts:
            texts = merge_segments(segments, _SEGMENTS_PER_TEXT)
            if self.spell(
                ids := pa.array(self._encode(decode_texts(texts)), _TOKEN_IDS_TYPE)
            ).equals(texts):
                byte_offsets = lengths_to_offsets(pc.binary_length(segments).to_numpy())
                token_offsets = np.searchsorted(
                    lengths_to_offsets(self.sizes[ids.values]), byte_offsets
                )
                return pa.ListArray.from_arrays(token_offsets, ids.values)
        return pa.array(self._encode(decode_texts(segments)), _TOKEN_IDS_TYPE)


def _load_byte_level_tokenizer(contents: bytes) -> tuple[_Encode, list[bytes]]:
    tokenizer = Tokenizer.from_buffer(contents)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    byte_decoder = dict(
        zip(count(256), sorted(set(range(256)).difference(_PRINTABLE_BYTES)))
    )
    tokens = map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return encode, [
        (t or "").translate(byte_decoder).encode("latin-1", "replace") for t in tokens
    ]


def _load_sentencepiece_tokenizer(contents: bytes) -> tuple[_Encode, list[bytes]]:
    model = SentencePieceProcessor(model_proto=contents + _PRESERVE_WHITESPACE_SPEC)

    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()

    return lambda texts: model.encode(texts, num_threads=1), list(
        map(id_to_bytes, range(len(model)))
    )
