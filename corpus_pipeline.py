"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. All but the last preserve the columns of `docs`, whatever their names.
Every stage drops rows with a null `doc_id`, processes texts without truncation, and returns empty
output for empty input. Among identical texts, the one with the smallest id is the original.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnledger.llm import decontamination, line_dedup, packing, quality, simhash
from churnledger.llm.jobs import END_ID, default_tokenizer_path, read_table
from churnledger.llm.tasks import shuffle_cleanup
from churnledger.sources.folders import Folder
from churnledger.sources.workspace import new_intermediate_path, save


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on `docs` and drop those it rejects, including null and empty texts.

    Duplicate rows are kept or dropped together, and a score equal to the threshold passes.
    """
    return quality.fit(docs).drop_rejected(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that occur in an earlier document, and drop documents this leaves empty.

    Null and empty texts pass through, and duplicate rows are trimmed identically. If present,
    `n_chars` is updated to the length of the remaining text.
    """
    deduplicated = line_dedup.drop_shared_blocks(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group.

    Null and empty texts form one group, as do copies of a row. Line deduplication reduces a
    near-duplicate to the lines that differ, so rows from the `documents` table in `sf_dir` are
    first compared on their original text.
    """
    simhash_params = {"shingle_words": 3, "max_distance": 2}
    if sf_dir and Folder(spark, sf_dir).has("documents.parquet"):
        docs = simhash.drop_shortened_copies(
            docs, read_table(spark, sf_dir, "documents"), **simhash_params
        )
    return simhash.drop_near_duplicates(docs, **simhash_params)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows containing a benchmark passage, including duplicates. Keep null and empty texts."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, and return the chunks with their ids.

    A null text yields only the end token, a long text is split into chunks, and other columns
    are dropped.
    """
    return packing.pack_documents(docs, default_tokenizer_path(), END_ID)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate results as Parquet to the shared directory.

    Each intermediate result is deleted as soon as the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    current_path = None
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        filtered = stage(spark, docs, sf_dir)
        previous_path = current_path
        current_path = new_intermediate_path(spark)
        with shuffle_cleanup(spark):
            docs = save(filtered.select("*"), current_path)
        if previous_path:
            Folder(spark, previous_path).remove()
    return final_stage(spark, docs, sf_dir)
