"""Test vectorized BPE against sequential merging, and counts against the tokenizers library."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from churnledger.llm import jobs, segments
from churnledger.llm.token_counting import MergeTable, TokenCounter, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_edge_case_text,
    generate_text,
)
from tests.support import connect_duckdb, collect_sorted_rows

TOKENIZER_NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def read_tokenizer_definition(name):
    return Path(jobs.default_tokenizer_path(name)).read_text(encoding="utf-8")


def reference_token_counts(definition, texts):
    encodings = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


def reference_bpe_merge(symbols, merges):
    merge_by_pair = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }
    while candidates := [
        (merge_by_pair[p], i)
        for i, p in enumerate(zip(symbols, symbols[1:]))
        if p in merge_by_pair
    ]:
        (_, merged_id), index = min(candidates)
        symbols = [*symbols[:index], merged_id, *symbols[index + 2 :]]
    return symbols


@pytest.mark.parametrize("shuffled", [False, True])
def test_vectorized_merge_counts_match_sequential_bpe(shuffled):
    rng = random.Random(3)
    for size in range(60):
        merges = [
            (*rng.choices(range(min(merged_id, 8)), k=2), merged_id)
            for merged_id in range(2, 2 + size)
        ]
        if shuffled:
            rng.shuffle(merges)
        sequences = [rng.choices(range(2), k=rng.randrange(25)) for _ in range(50)]
        counts = MergeTable(merges).survivors(
            np.array(sum(sequences, [])), np.array(list(map(len, sequences)))
        )
        assert counts.tolist() == [
            len(reference_bpe_merge(s, merges)) for s in sequences
        ]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_counts_match_library_after_cache_overflow(name, monkeypatch):
    monkeypatch.setattr(segments, "_REMEMBERED_BYTES", 50_000)
    counter = TokenCounter(definition := read_tokenizer_definition(name))
    texts = [generate_edge_case_text(n, n % 40) for n in range(4000)]
    texts += [
        "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=8000)),
        "=" * 9999,
    ]
    counts = [
        counter.count(pa.array(texts[n : n + 500])) for n in range(0, len(texts), 500)
    ]
    assert np.concatenate(counts).tolist() == reference_token_counts(definition, texts)


def test_texts_are_not_split_when_tokenizer_merges_across_spaces():
    config = json.loads(read_tokenizer_definition("byte_bpe_50k.json")) | {
        "added_tokens": []
    }
    config["pre_tokenizer"]["use_regex"] = False
    config["model"]["vocab"]["ĠinĠa"] = len(config["model"]["vocab"])
    config["model"]["merges"].append(["Ġin", "Ġa"])
    definition = json.dumps(config)
    texts = ["once in a while", generate_text(1, 50, 7)]
    counts = TokenCounter(definition).count(pa.array(texts)).tolist()
    assert counts == reference_token_counts(definition, texts) and counts[0] == 3


@pytest.mark.parametrize(
    "part, change", [("model", {"dropout": 0.1}), ("pre_tokenizer", None)]
)
def test_rejects_unsupported_tokenizer(spark, tmp_path, part, change):
    config = json.loads(read_tokenizer_definition(TOKENIZER_NAMES[0]))
    config[part] = change and config[part] | change
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout|byte-level"):
        count_tokens(make_documents_df(spark, []), str(tmp_path / "other.json"))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_column_collisions_and_empty_input(spark, rows):
    valid_rows = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    counts = reference_token_counts(
        read_tokenizer_definition(TOKENIZER_NAMES[0]), [text for _, text in valid_rows]
    )
    expected = [
        (i, len(text.encode()), count) for (i, text), count in zip(valid_rows, counts)
    ]
    assert (
        collect_sorted_rows(
            count_tokens(make_documents_df(spark, rows), jobs.default_tokenizer_path())
        )
        == expected
    )


def test_job_matches_reference_on_sample_data_at_limit_boundary(spark, sample_data):
    rows = (
        connect_duckdb(sample_data)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    counts = reference_token_counts(
        read_tokenizer_definition(TOKENIZER_NAMES[0]), [text for _, text in rows]
    )
    expected = [
        (i, len(t.encode()), n, n > counts[0]) for (i, t), n in zip(rows, counts)
    ]
    assert (
        collect_sorted_rows(jobs.token_counts(spark, sample_data, limit=counts[0]))
        == expected
    )
