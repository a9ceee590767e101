"""Tests for the corpus jobs and pipeline on the sample tables."""

import html
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from churnledger.llm import jobs
from churnledger.llm.tasks import settle
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.llm.test_simhash import reference_fingerprint, reference_groups
from tests.support import connect_duckdb, collect_sorted_rows


def read_document_texts(data_dir):
    return dict(
        connect_duckdb(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_data
):
    scores = jobs.language_model_scores(spark, sample_data).collect()
    held_out = [row for row in scores if zlib.crc32(str(row.doc_id).encode()) % 10 == 0]
    assert held_out == [row for row in scores if row.held_out]
    assert {r.train_tokens for r in scores} == {
        sum(r.n_tokens for r in scores if not r.held_out)
    }
    assert sum(row.score > row.base_score for row in held_out) > 0.95 * len(held_out)


def test_benchmark_leaks_flags_all_quotes_with_few_false_positives(spark, sample_data):
    query = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    expected = set(connect_duckdb(sample_data).sql(query).fetchall())
    flagged_df = (
        jobs.benchmark_leaks(spark, sample_data).where("contaminated").select("doc_id")
    )
    assert expected <= set(
        collect_sorted_rows(flagged_df)
    ) and flagged_df.count() <= 1.1 * len(expected)


def test_near_duplicates_match_pairwise_fingerprint_comparison(spark, sample_data):
    fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in read_document_texts(sample_data).items()
    ]
    expected = [
        (i, f"{bits % 2**64:016x}", component_id)
        for i, bits, component_id in reference_groups(fingerprints, 2)
    ]
    assert collect_sorted_rows(jobs.near_duplicates(spark, sample_data)) == expected


def test_page_texts_extracts_article_blocks(spark, sample_data):
    expected = []
    for page_id, url, source in (
        connect_duckdb(sample_data).sql("FROM pages ORDER BY page_id").fetchall()
    ):
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(jobs.page_texts(spark, sample_data)) == expected


def test_packed_piece_checksums_match_tokenizer_ids(spark, sample_data):
    texts = read_document_texts(sample_data)
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_path())
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = {i: np.array([*e.ids, jobs.END_ID], "<u4") for i, e in zip(texts, encoded)}
    pieces = jobs.packed_pieces(spark, sample_data).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) == -(-total_tokens // 4096)


def write_corpus(spark, data_dir, rows, benchmark_texts):
    make_documents_df(spark, rows).selectExpr("*", "-1L AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark = {
        "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
        "text": pa.array(benchmark_texts, "str"),
    }
    pq.write_table(pa.table(benchmark), f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text("item", 40)
    rows = {n: generate_text(n, 150, 30) for n in range(60)}
    # Synthetic, deliberately corrupted text.
    rows |= {n: generate_text(n, 90).replace(" ", "$$$ ") for n in range(100, 112)}
    rows |= {200: rows[1], 201: f"{rows[2]}\n{generate_text(201, 80)}"}
    rows |= {
        300: rows[3].replace("\n", " "),
        400: f"{generate_text(400, 60)} {benchmark_text}",
    }
    edge_cases = [row for row in EDGE_CASE_ROWS if row[0] not in (902, 903, 904)]
    data_dir = write_corpus(
        spark, tmp_path, [*rows.items(), *edge_cases], [benchmark_text]
    )

    docs = jobs.read_table(spark, data_dir, "documents")
    dropped_ids_by_stage = [
        {None, -(2**63), -7, 900, *range(100, 112)},
        {200},
        {300},
        {400},
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        input_df, docs = docs, settle(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        assert {r.doc_id for r in input_df.collect()} - {
            r.doc_id for r in docs.collect()
        } == expected
    [shortened] = docs.where("doc_id = 201").collect()
    assert (shortened.text, shortened.n_chars) == (
        generate_text(201, 80),
        len(generate_text(201, 80)),
    )

    packed_df = corpus_pipeline.run(spark, data_dir).where("start = 0")
    assert collect_sorted_rows(packed_df.select("doc_id")) == collect_sorted_rows(
        docs.select("doc_id")
    )


def test_pipeline_drops_near_duplicates_even_after_line_dedup(spark, tmp_path):
    rows = [(n, generate_text(n, 900, 30)) for n in range(40)]
    rows += [(100 + n, text.replace(" ", " edited ", 1)) for n, text in rows]
    data_dir = write_corpus(spark, tmp_path, rows, [])
    representatives_df = (
        jobs.near_duplicates(spark, data_dir)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    packed_df = corpus_pipeline.run(spark, data_dir).where("start = 0").select("doc_id")
    assert (
        collect_sorted_rows(packed_df) == collect_sorted_rows(representatives_df)
        and packed_df.count() < 50
    )

    unrelated_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id + 0.5, 60)) for doc_id, _ in rows]
    )
    assert corpus_pipeline.dedup_documents(
        spark, unrelated_df, data_dir
    ).count() == len(rows)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, EDGE_CASE_ROWS, [None, "", generate_text("item", 30)]
    )
    docs = jobs.read_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES:
        retained_ids = {row.doc_id for row in stage(spark, docs, data_dir).collect()}
        assert {901, 905, 2**63 - 1} <= retained_ids and None not in retained_ids


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
