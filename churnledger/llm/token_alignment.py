"""Align the tokens that two tokenizers, A and B, produce for the same text, using pointer jumping.

An A token and a B token are linked if their byte ranges overlap. Linked tokens form groups, which
end at token boundaries shared by both tokenizers. Cross-vocabulary distillation compares these
groups, and corpus-wide link counts show which id in one vocabulary best replaces an id in the other.

Both tokenizers encode the full text with a prefix space, treating special tokens as plain text. A
text has no tokens if it is null or empty, or if it does not round-trip exactly through both
tokenizers. Rows are not deduplicated: each is counted and gets its own result. Rows with a null
id and any extra columns are dropped.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnledger.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from churnledger.llm.segments import SegmentCache, Segments
from churnledger.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    settle,
    select_texts,
)
from churnledger.llm.vocabularies import TokenizerFile, Vocabulary

# Maximum number of id pairs whose counts are broadcast to the workers, at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 2_000_000

_SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_SCORE_COLUMNS = ["n_best", "count_sum"]

_TokenizerFiles = tuple[TokenizerFile, TokenizerFile]


class Alignment(NamedTuple):
    """The zero-based group of each A and B token, and the token indices of each link, in order."""

    a_groups: np.ndarray
    b_groups: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
    """Align two tokenizations of the same bytes, given their increasing token end offsets.

    Every token points to the rightmost token it overlaps. Two tokens that end at the same offset
    would form a cycle, so the A token becomes the root of their group. Pointer jumping then
    resolves every token to its root in log2(longest group length) passes.
    """
    last_b = np.searchsorted(b_ends, a_ends)
    last_a = np.searchsorted(a_ends, b_ends)
    a_indices = np.arange(len(a_ends))
    is_root = b_ends[last_b] == a_ends
    successors = np.concatenate(
        [np.where(is_root, a_indices, len(a_ends) + last_b), last_a]
    )
    while not np.array_equal(next_successors := successors[successors], successors):
        successors = next_successors
    groups = (np.cumsum(is_root) - 1)[successors]

    first_b = np.concatenate([[0], last_b + is_root])[:-1]
    overlap_counts = last_b - first_b + 1
    links = np.repeat(a_indices, overlap_counts), concat_ranges(first_b, overlap_counts)
    return Alignment(groups[: len(a_ends)], groups[len(a_ends) :], *links)


def align_documents(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Return each row's `doc_id` and ordered `groups`, each holding token ids `a` and `b`."""
    schema = "doc_id long, groups array<struct<a: array<int>, b: array<int>>>"
    return map_batches(
        select_texts(docs), _list_groups, schema, files=_read(a_file, b_file)
    )


def count_links(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Count the `links` across all of `docs` for each linked (`a_id`, `b_id`) pair.

    `is_best` flags the pair with the most links for each B id, including ties.
    """
    schema = "a_id int, b_id int, links long"
    files = _read(a_file, b_file)
    partial_counts = map_batches(
        select_texts(docs), _count_batch_links, schema, files=files
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))
    # Window partitions are bounded: each B id has at most one row per A id.
    max_links = F.max("links").over(Window.partitionBy("b_id"))
    return counts.withColumn("is_best", F.col("links") == max_links)


def score_alignments(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Align each row of `docs` and score how frequent its links are in the corpus.

    `n_a`, `n_b`, `n_groups` and `n_links` count tokens, groups and links. `n_best` counts the links
    whose id pair is flagged `is_best` by `count_links`, and `count_sum` sums the corpus count of
    each link's pair. `groups` formats the ids as `a1,a2|b1;a3|b2,b3`. A row with no tokens gets
    zeros and an empty string.

    The number of pairs is bounded by the vocabulary sizes. If it exceeds `broadcast_pairs`, only
    the frequent pairs are broadcast, and the rare pairs, none of which is a hot key, are joined.
    """
    texts = select_texts(docs)
    counts = settle(count_links(docs, a_file, b_file))
    num_pairs, num_links = counts.agg(F.count("*"), F.sum("links")).first()
    is_rare = F.col("links") <= (
        num_links // broadcast_pairs if num_pairs > broadcast_pairs else 0
    )
    frequent = docs.sparkSession.sparkContext.broadcast(
        counts.where(~is_rare).toArrow()
    )
    options = {"files": _read(a_file, b_file), "frequent": frequent}

    if num_pairs > broadcast_pairs:
        schema = "doc_id long, a_id int, b_id int, times long"
        rare_links = map_batches(texts, _list_rare_links, schema, **options).distinct()
        rare_scores = (
            rare_links.join(counts, ["a_id", "b_id"])
            .groupBy("doc_id")
            .agg(
                F.sum(F.col("times") * F.col("is_best").cast("long")).alias("n_best"),
                F.sum(F.col("times") * F.col("links")).alias("count_sum"),
            )
        )
        texts = texts.join(rare_scores, "doc_id", "left").fillna(0, _SCORE_COLUMNS)
    else:
        texts = texts.withColumns(dict.fromkeys(_SCORE_COLUMNS, F.lit(0)))
    numeric_fields = ", ".join(
        f"{name} long" for name in ["doc_id", *_SIZE_COLUMNS, *_SCORE_COLUMNS]
    )
    return map_batches(texts, _score, f"{numeric_fields}, groups string", **options)


class _Aligner:
    """Aligns each distinct segment once, as both tokenizers end a token at every segment boundary."""

    def __init__(self, files: _TokenizerFiles, cached_columns: Sequence[str]):
        self._a, self._b = map(Vocabulary, files)
        columns = ["is_misspelt", *cached_columns]
        self._memo = SegmentCache(
            lambda segments: self._align_segments(segments).select(columns)
        )

    def __call__(
        self, texts: pa.Array, columns: Sequence[str]
    ) -> tuple[Segments, pa.RecordBatch]:
        prefixed_texts = pc.binary_replace_slice(
            texts.cast(pa.large_binary()), 0, 0, " "
        )
        segments = Segments(prefixed_texts, self._a.allows_cuts and self._b.allows_cuts)
        aligned = self._memo(segments.distinct, ["is_misspelt", *columns])
        is_empty = pc.binary_length(texts).to_numpy() == 0
        segments.clear(is_empty | (segments.sums(aligned["is_misspelt"]) > 0))
        return segments, aligned

    def _align_segments(self, segments: pa.Array) -> pa.RecordBatch:
        a, b = self._a.encode(segments), self._b.encode(segments)
        is_lossless = pc.and_(
            pc.equal(self._a.spell(a), segments), pc.equal(self._b.spell(b), segments)
        )
        n_a, n_b = (
            ids.value_lengths().to_numpy() * np.asarray(is_lossless) for ids in (a, b)
        )
        a, b = (ids.filter(is_lossless).flatten().to_numpy() for ids in (a, b))
        alignment = align(np.cumsum(self._a.sizes[a]), np.cumsum(self._b.sizes[b]))

        grouped_ids = {
            "a": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(alignment.a_groups)), a
            ),
            "b": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(alignment.b_groups)), b
            ),
        }
        id_strings = (
            pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
            for ids in grouped_ids.values()
        )
        group_strings = pc.binary_join_element_wise(*id_strings, "|")
        group_offsets = np.append(alignment.a_groups, len(group_strings))[
            lengths_to_offsets(n_a)
        ]
        link_offsets = np.searchsorted(alignment.a_linked, lengths_to_offsets(n_a))
        groups = pa.StructArray.from_arrays(
            list(grouped_ids.values()), list(grouped_ids)
        )
        pair_keys = _encode_pair_keys(a[alignment.a_linked], b[alignment.b_linked])
        sizes = np.array(
            [n_a, n_b, np.diff(group_offsets), np.diff(link_offsets)], np.int32
        )
        return pa.record_batch(
            {
                "is_misspelt": pc.invert(is_lossless),
                **dict(zip(_SIZE_COLUMNS, sizes)),
                "groups": pa.ListArray.from_arrays(group_offsets, groups),
                "written": pc.binary_join(
                    pa.ListArray.from_arrays(group_offsets, group_strings), ";"
                ),
                "pairs": pa.ListArray.from_arrays(link_offsets, pair_keys),
            }
        )


@lru_cache(maxsize=1)
def _get_aligner(files: _TokenizerFiles, lists_groups: bool) -> _Aligner:
    """Return the worker's cached aligner, reused across tasks for both link counting and scoring."""
    return _Aligner(
        files, ["groups"] if lists_groups else [*_SIZE_COLUMNS, "pairs", "written"]
    )


def _read(a_file: str, b_file: str) -> _TokenizerFiles:
    return TokenizerFile.read(a_file), TokenizerFile.read(b_file)


def _encode_pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _decode_pair_keys(keys: np.ndarray) -> dict[str, np.ndarray]:
    return {"a_id": (keys >> 32).astype(np.int32), "b_id": keys.astype(np.int32)}


def _build_pair_index(counts: pa.Table) -> pd.Index:
    return pd.Index(
        _encode_pair_keys(counts["a_id"].to_numpy(), counts["b_id"].to_numpy())
    )


def _align_chunks(
    batches: Batches, files: _TokenizerFiles, columns: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, Segments, pa.RecordBatch]]:
    for chunk in iter_chunks(batches):
        yield chunk, *_get_aligner(files, "groups" in columns)(chunk["text"], columns)


def _concat_by_text(segments: Segments, segment_lists: pa.ListArray) -> pa.ListArray:
    """Concatenate the per-segment lists into one list per text."""
    sizes = segments.sums(segment_lists.value_lengths())
    return pa.ListArray.from_arrays(
        lengths_to_offsets(sizes), segment_lists.take(segments.kinds).flatten()
    )


def _list_groups(batches: Batches, files: _TokenizerFiles) -> Batches:
    for chunk, segments, aligned in _align_chunks(batches, files, ["groups"]):
        groups = _concat_by_text(segments, aligned["groups"])
        yield pa.record_batch({"doc_id": chunk["doc_id"], "groups": groups})


def _count_batch_links(batches: Batches, files: _TokenizerFiles) -> Batches:
    for _, segments, aligned in _align_chunks(batches, files, ["pairs", "n_links"]):
        segment_counts = np.bincount(segments.kinds, minlength=len(aligned))
        codes, keys = pd.factorize(aligned["pairs"].flatten().to_numpy())
        pair_counts = np.bincount(
            codes, np.repeat(segment_counts, aligned["n_links"])
        ).astype(np.int64)
        yield pa.record_batch({**_decode_pair_keys(keys), "links": pair_counts}).filter(
            pair_counts > 0
        )


def _list_rare_links(
    batches: Batches, files: _TokenizerFiles, frequent: Broadcast
) -> Batches:
    frequent_index = _build_pair_index(frequent.value)
    for chunk, segments, aligned in _align_chunks(batches, files, ["pairs"]):
        pair_keys = _concat_by_text(segments, aligned["pairs"])
        links = pa.table(
            {"row": pair_keys.value_parent_indices(), "key": pair_keys.flatten()}
        )
        rare_links = links.filter(
            frequent_index.get_indexer(links["key"].to_numpy()) < 0
        )
        rare_links = rare_links.group_by(["row", "key"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        rows, keys, counts = (
            rare_links[name].to_numpy() for name in ("row", "key", "count_all")
        )
        doc_ids = chunk["doc_id"].take(rows)
        yield pa.record_batch(
            {"doc_id": doc_ids, **_decode_pair_keys(keys), "times": counts}
        )


def _score(batches: Batches, files: _TokenizerFiles, frequent: Broadcast) -> Batches:
    frequent_index = _build_pair_index(frequent.value)
    # Rare pairs map to index -1, the appended zero, because their scores were already joined in.
    lookups = [
        np.append(frequent.value[name].to_numpy(), 0) for name in ("is_best", "links")
    ]
    for chunk, segments, aligned in _align_chunks(
        batches, files, [*_SIZE_COLUMNS, "pairs", "written"]
    ):
        columns = {name: segments.sums(aligned[name]) for name in _SIZE_COLUMNS}
        pair_indices = frequent_index.get_indexer(aligned["pairs"].flatten().to_numpy())
        link_offsets = lengths_to_offsets(aligned["n_links"].to_numpy())
        for name, pair_scores in zip(_SCORE_COLUMNS, lookups):
            segment_scores = segment_sums(pair_scores[pair_indices], link_offsets)
            columns[name] = chunk[name].to_numpy() + segments.sums(segment_scores)
        segment_strings = pa.ListArray.from_arrays(
            segments.bounds, aligned["written"].take(segments.kinds)
        )
        groups = pc.binary_join(segment_strings, ";")
        yield pa.record_batch({"doc_id": chunk["doc_id"], **columns, "groups": groups})
