"""Corpus jobs, each applying one operator to a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnledger.llm import (
    chat,
    conversations,
    decontamination,
    html_extraction,
    language_model,
    line_dedup,
    packing,
    quality,
    simhash,
    spelling,
    substring_dedup,
    token_alignment,
    token_counting,
    top_k,
)
from churnledger.llm.practice_pages import generate_synthetic_pages

# Default tokenizer for packing and counting, located in TOKENIZER_DIR, and the token ID that
# packing appends to each document.
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2
# Default tokenizer pair for alignment, located in the same directory.
A_TOKENIZER_NAME = "byte_bpe_50k.json"
B_TOKENIZER_NAME = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path(name: str = TOKENIZER_NAME) -> str:
    """Return the path of a tokenizer file in TOKENIZER_DIR."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def language_model_scores(
    spark: SparkSession, data_dir: str, *, order: int = 3, model_dir: str | None = None
) -> DataFrame:
    """Score every document with a Kneser-Ney model trained on 90% of the corpus.

    `score` is the text's log10 probability, and `base_score` is the same under a unigram model with
    add-0.1 smoothing. The `held_out` 10%, selected by a checksum of the ID, measures generalisation.
    """
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model = language_model.fit(docs_df.where(~is_held_out), order, model_dir)
    return model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10_probability").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near-duplicate benchmark passage."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs_df, benchmark_df)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate blocks of lines across documents, keeping them in the earliest document."""
    return line_dedup.remove_shared_blocks(read_table(spark, data_dir, "documents"))


def near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash and the earliest document in its near-duplicate group."""
    docs_df = read_table(spark, data_dir, "documents")
    groups_df = simhash.near_duplicate_groups(docs_df, shingle_words, max_distance)
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages_df = read_table(spark, data_dir, "pages")
    weights = html_extraction.fit(generate_synthetic_pages(spark))
    texts_df = html_extraction.extract_main_text(pages_df, weights)
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = 4096,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack all documents into sequences and return each piece with a checksum of its token IDs."""
    docs_df = read_table(spark, data_dir, "documents")
    shape = packing.SequenceShape(capacity)
    pieces_df = packing.pack_documents(
        docs_df, tokenizer_file or default_tokenizer_path(), end_id, shape
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = 4096,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    pad_id: int = 0,
) -> DataFrame:
    """Pack all documents into padded sequences of token IDs, with the boundaries of each piece."""
    docs_df = read_table(spark, data_dir, "documents")
    shape = packing.SequenceShape(capacity)
    tokenizer_file = tokenizer_file or default_tokenizer_path()
    return packing.pack_sequences(docs_df, tokenizer_file, end_id, pad_id, shape)


def repeated_substrings(
    spark: SparkSession, data_dir: str, *, window: int = 20
) -> DataFrame:
    """Count the words removed from each document by substring deduplication, and hash the rest."""
    deduped_df = substring_dedup.remove_repeats(
        read_table(spark, data_dir, "documents"), window
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find top-k inner product matches for each vector whose ID is a multiple of `query_every`."""
    vectors_df = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    queries_df = vectors_df.where(F.col("vec_id") % query_every == 0)
    return top_k.top_k(queries_df, vectors_df, k, exclude_self=True)


def document_quality(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Score every document with a classifier trained on heuristic labels, and flag those to keep."""
    docs_df = read_table(spark, data_dir, "documents")
    return quality.fit(docs_df).classify(docs_df, threshold)


def formatted_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every raw transcript into turns with roles, and render them in ChatML.

    The parser is trained on the rows of `transcripts` where `openings` is not null.
    """
    transcripts_df = read_table(spark, data_dir, "transcripts")
    return chat.fit(transcripts_df).format(transcripts_df.drop("openings"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the missing roles in every conversation, and render its turns in ChatML."""
    turns_df = conversations.number_turns(read_table(spark, data_dir, "conversations"))
    chats_df = conversations.format_chats(turns_df, conversations.fit(turns_df))
    roles = F.col("turns.role").alias("roles")
    return chats_df.select(
        "conv_id", "part", F.size("turns").alias("n_turns"), roles, "text"
    )


def spelling_variants(
    spark: SparkSession,
    data_dir: str,
    *,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
) -> DataFrame:
    """Map each word to a much more frequent word at edit distance 1, if any, and its group root."""
    words_df = spelling.extract_words(read_table(spark, data_dir, "documents"))
    return spelling.group_variants(
        spelling.count_words(words_df, min_length, min_count), dominance
    )


def tokenizer_alignments(
    spark: SparkSession,
    data_dir: str,
    *,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Align two tokenizations of every document, score the links, and hash the alignment groups."""
    scored_df = token_alignment.score_alignments(
        read_table(spark, data_dir, "documents"),
        a_file or default_tokenizer_path(A_TOKENIZER_NAME),
        b_file or default_tokenizer_path(B_TOKENIZER_NAME),
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return scored_df.withColumn("groups_sha256", digest).drop("groups")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those with more tokens than `limit`."""
    docs_df = read_table(spark, data_dir, "documents")
    counts_df = token_counting.count_tokens(
        docs_df, tokenizer_file or default_tokenizer_path()
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
