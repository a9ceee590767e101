"""Tests that sequence packing preserves every token, limits padding and balances cost."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from churnledger.llm import tokenization
from churnledger.llm.jobs import default_tokenizer_path
from churnledger.llm.packing import (
    Piece,
    SequenceShape,
    assign_to_sequences,
    pack_documents,
    pack_sequences,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_sorted_rows


def reference_balance(lengths, shape):
    num_sequences = -(-sum(lengths) // shape.capacity)
    free_slots = [shape.capacity] * num_sequences
    costs = [0.0] * num_sequences
    pieces = []
    pending = [(-length, document, 0) for document, length in enumerate(lengths)]
    while pending := sorted(item for item in pending if item[0]):
        neg_remaining, document, start = pending[0]
        candidates = [
            n
            for n in range(num_sequences)
            if free_slots[n] >= min(-neg_remaining, shape.capacity)
        ]
        sequence = (
            min(candidates, key=costs.__getitem__)
            if candidates
            else free_slots.index(max(free_slots))
        )
        length = min(-neg_remaining, free_slots[sequence])
        pieces.append(
            Piece(
                sequence, shape.capacity - free_slots[sequence], document, start, length
            )
        )
        free_slots[sequence] -= length
        costs[sequence] += shape.cost(length)
        pending[0] = (neg_remaining + length, document, start + length)
    return pieces


def test_assigns_sequence_by_cost_not_length():
    # One 6-token piece costs 9 and two 3-token pieces cost 7.5, so the 2-token piece joins the latter.
    pieces = assign_to_sequences([3, 6, 2, 3], SequenceShape(capacity=8, hidden_size=1))
    assert [(p.document, p.sequence) for p in pieces] == [
        (1, 0),
        (0, 1),
        (3, 1),
        (2, 1),
    ]


def test_heap_assignment_matches_linear_scan():
    rng = random.Random(8)
    shape = SequenceShape(capacity=50, hidden_size=2)
    for num_docs in range(60):
        lengths = [int(rng.lognormvariate(2.7, 1)) for _ in range(num_docs)]
        assert list(assign_to_sequences(lengths, shape)) == reference_balance(
            lengths, shape
        )


def test_costs_are_more_balanced_than_concatenate_and_chunk():
    lengths = np.random.default_rng(0).integers(20, 1800, 2000)
    shape = SequenceShape()
    pieces = np.array(list(assign_to_sequences(lengths.tolist(), shape)))
    balanced_costs = np.bincount(pieces[:, 0], shape.cost(pieces[:, 4]))
    boundaries = np.union1d(
        np.cumsum(lengths), np.arange(0, lengths.sum(), shape.capacity)
    )
    baseline_costs = np.bincount(
        boundaries[:-1] // shape.capacity, shape.cost(np.diff(boundaries))
    )[:-1]
    assert balanced_costs.std() < baseline_costs.std() / 2


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_across_cache_evictions(monkeypatch, name):
    monkeypatch.setattr(tokenization, "_REMEMBERED_IDS", 400)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = tokenization.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(9)
    fragments = [*" \t\n\r\x0b\x1c\x85\xa0aSΣİé'7.字", "<|endoftext|>"]
    for _ in range(12):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(15)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_encoder_batches_uncached_words_even_if_some_contain_the_separator(monkeypatch):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    encoder = tokenization.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer_inputs = []
    original_encode = encoder._encode
    monkeypatch.setattr(
        encoder,
        "_encode",
        lambda texts: tokenizer_inputs.extend(texts) or original_encode(texts),
    )
    texts = [f"word{number}" for number in range(1000)] + ["|", "a|b", "\xa0", ""]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected
    assert len(tokenizer_inputs) < len(texts) / 10


def test_packed_pieces_reconstruct_documents_and_fill_sequences(spark, settings):
    rows = (
        [(n, generate_text(n, n * 7 % 150)) for n in range(200)]
        + EDGE_CASE_ROWS[:7]
        + EDGE_CASE_ROWS[8:]
    )
    docs = make_documents_df(spark, rows)
    shape = SequenceShape(capacity=256)
    packed_df = pack_documents(
        docs, default_tokenizer_path(), 2, shape, pool_bytes=100_000
    )
    pieces = packed_df.collect()

    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(ids_by_doc[piece.doc_id])
            and 4 * piece.length == len(piece.ids) > 0
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
        if doc_id is not None
    }
    num_pools = len({sequence_id >> 32 for sequence_id in sequence_lengths})
    assert num_pools > 1 and max(sequence_lengths.values()) == 256
    assert sum(256 - size for size in sequence_lengths.values()) < 256 * num_pools

    settings("spark.sql.shuffle.partitions", "1")
    repacked_df = pack_documents(
        docs.repartition(7), default_tokenizer_path(), 2, shape, pool_bytes=100_000
    )
    assert collect_sorted_rows(repacked_df) == sorted(map(tuple, pieces))


def test_pack_sequences_concatenates_pieces_in_order_and_pads(spark):
    rows = (
        [(n, generate_text(n, n * 7 % 150)) for n in range(60)]
        + EDGE_CASE_ROWS[:7]
        + EDGE_CASE_ROWS[8:]
    )
    docs = make_documents_df(spark, rows)
    options = {"shape": SequenceShape(256), "pool_bytes": 50_000}
    pieces = defaultdict(list)
    for piece in (
        pack_documents(docs, default_tokenizer_path(), 2, **options)
        .sort("offset")
        .collect()
    ):
        pieces[piece.sequence_id].append(piece)

    sequences = pack_sequences(
        docs, default_tokenizer_path(), 2, -1, **options
    ).collect()
    assert sorted(sequence.sequence_id for sequence in sequences) == sorted(pieces)
    for sequence_id, input_ids, doc_ids, lengths in sequences:
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces[sequence_id]), "<u4"
        ).tolist()
        assert input_ids == ids + [-1] * (256 - len(ids))
        assert list(zip(doc_ids, lengths)) == [
            (p.doc_id, p.length) for p in pieces[sequence_id]
        ]


def test_handles_empty_table(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), default_tokenizer_path(), 2
        ).collect()
        == []
    )
    assert (
        pack_sequences(
            make_documents_df(spark, []), default_tokenizer_path(), 2, 0
        ).collect()
        == []
    )
