"""Group the spelling variants in a corpus under their canonical forms.

The vocabulary is indexed in a trie of letter counts (`letter_trie`), which is range-partitioned
by path into blocks of equal size regardless of skew. Each word first searches a small trie of the
block boundaries to find the blocks within its edit budget, and is routed only to those. A task
holds one block in memory at a time and streams the probe words against it.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.llm.arrays import concat_ranges
from churnledger.llm.letter_trie import Lexicon, EncodedWords, Trie
from churnledger.llm.tasks import (
    Batches,
    iter_blocks_with_probes,
    iter_chunks,
    decode_texts,
    map_batches,
    settle,
    select_texts,
)
from churnledger.operators.skew import lookup

# Word characters, as the body of a regex character class: A-Z, a-z and the upper range of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
BLOCK_WORDS = 100_000

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_CHUNK_BYTES = 1 << 20
_PAIR_SCHEMA = "word string, n long, other string, other_n long"


def extract_words(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of `letters`, lowercasing only A-Z.

    Null and empty texts yield no words, and texts and words may be of any length. Duplicate rows
    yield duplicate words. Rows with a null id and all other columns are dropped.
    """
    word_col = F.explode(F.regexp_extract_all("text", F.lit(f"[{letters}]+"), 0)).alias(
        "word"
    )
    is_ascii = F.length("word") == F.octet_length("word")
    lowercased = F.when(is_ascii, F.lower("word")).otherwise(
        F.translate("word", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return select_texts(docs).select("doc_id", word_col).withColumn("word", lowercased)


def count_words(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Count each `word` as `n`, requiring `min_length` code points and `min_count` occurrences."""
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(
        (F.length("word") >= max(min_length, 1)) & (F.col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame, dominance: float = 5, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Compute `form`, `root`, `n_near` and `form_n` for each `word` and its count `n`.

    Words are neighbours if their Levenshtein distance in code points is one, and `n_near` counts
    a word's neighbours. Its `form` is the most frequent neighbour, with ties broken in code-point
    order, if that is at least `dominance` times as frequent. Otherwise `form` and its count
    `form_n` are null. `root` is the end of the chain of forms, and may be the word itself.

    Counts of duplicate words are summed. Null or empty words, words without a positive count and
    all other columns are dropped. `block_words` bounds task memory and does not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    totals = vocabulary.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    valid_words = totals.where((F.col("word") != "") & (F.col("n") > 0))
    words = settle(
        map_batches(valid_words, _add_paths, "word string, n long, path long")
    )

    symmetric_pairs = F.expr(
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    best = F.min(F.struct(-F.col("other_n"), "other", "other_n")).alias("best")
    neighbours = (
        _find_near_pairs(words, block_words).select(symmetric_pairs).groupBy("word")
    )
    form = F.when(F.col("best.other_n") >= dominance * F.col("n"), F.col("best"))
    word_forms = settle(
        words.join(
            neighbours.agg(F.count("*").alias("n_near"), best), "word", "left"
        ).select(
            "word",
            form["other"].alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            form["other_n"].alias("form_n"),
        )
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _find_near_pairs(words: DataFrame, block_words: int) -> DataFrame:
    """Return each neighbour pair once. Word length and alphabet size bound the pairs per word."""
    parallelism = words.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(words.count() / block_words), parallelism, 2)
    boundaries = words.approxQuantile(
        "path", [n / num_blocks for n in range(1, num_blocks)], 0.05 / num_blocks
    )
    salted = words.select("word", "n", F.xxhash64("word").alias("draw"))
    schema = "word string, n long, block long, is_visitor boolean"
    routed = map_batches(
        salted, _route_to_blocks, schema, cuts=np.array(boundaries, np.int64)
    )
    partitioned = routed.repartitionById(num_blocks, F.col("block").cast("int"))
    return map_batches(
        partitioned.sortWithinPartitions("block", "is_visitor"),
        _search_blocks,
        _PAIR_SCHEMA,
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the `root` of each word with a form. Counts grow geometrically, so chains are short."""
    chains = word_forms.where(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hops = settle(lookup(chains, chains.toDF("root", "beyond"), on=["root"]))
        if next_hops.where(F.col("beyond").isNotNull()).isEmpty():
            return chains
        chains = next_hops.select("word", F.coalesce("beyond", "root").alias("root"))


def _add_paths(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, _WORD_CHUNK_BYTES, "word"):
        yield chunk.append_column(
            "path", pa.array(EncodedWords(decode_texts(chunk["word"])).paths)
        )


def _route_to_blocks(batches: Batches, cuts: np.ndarray) -> Batches:
    """Assign each word to one block, and replicate it as a probe to every candidate block.

    Words whose path equals a block boundary are hash-distributed across the adjoining blocks.
    """
    boundary_trie = Trie(cuts)
    for chunk in iter_chunks(batches, _WORD_CHUNK_BYTES, "word"):
        words = EncodedWords(decode_texts(chunk["word"]))
        first, last = (
            np.searchsorted(cuts, words.paths, side) for side in ("left", "right")
        )
        assigned_blocks = first + chunk["draw"].to_numpy() % (last - first + 1)

        ranges = boundary_trie.search(words, dead_ends=True)
        block_counts = ranges.stops - ranges.starts + 1
        probe_keys = np.unique(
            np.repeat(ranges.rows, block_counts) << 32
            | concat_ranges(ranges.starts, block_counts)
        )
        probe_rows, probe_blocks = np.divmod(probe_keys, 1 << 32)
        routed = chunk.select(["word", "n"]).take(
            np.append(np.arange(len(chunk)), probe_rows)
        )
        routed = routed.append_column(
            "block", pa.array(np.append(assigned_blocks, probe_blocks))
        )
        yield routed.append_column(
            "is_visitor", pa.array(np.arange(len(routed)) >= len(chunk))
        )


def _search_blocks(batches: Batches) -> Batches:
    for block, probes in iter_blocks_with_probes(batches):
        lexicon = Lexicon(decode_texts(block["word"]))
        for chunk in iter_chunks(probes, _WORD_CHUNK_BYTES, "word"):
            probe_rows, match_rows = lexicon.near(decode_texts(chunk["word"]))
            columns = [
                *chunk.take(probe_rows).columns[:2],
                *block.take(match_rows).columns[:2],
            ]
            yield pa.record_batch(columns, ["word", "n", "other", "other_n"])
