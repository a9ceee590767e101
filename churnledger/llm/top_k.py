"""Exact top-k inner product search over sparse integer vectors, using term-at-a-time scoring.

Candidates are shuffled once into blocks of bounded size. Each task builds an inverted index for a
block and streams all queries against it, accumulating each query term's weighted postings into a
dense score array and selecting each query's top k with a partial sort. Spark merges the per-block
results. Nothing is broadcast or collected, so the query set can be as large as the table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnledger.llm.arrays import find_runs
from churnledger.llm.tasks import Batches, iter_blocks_with_probes, map_batches, settle

# Tiles are sized so that the score matrix fits in the CPU cache.
_TILE_CANDIDATES, _TILE_QUERIES = 512, 256
# With more blocks than this, each task processes several blocks sequentially.
_MAX_TASKS = 1 << 17
_NO_SCORE = np.iinfo(np.int64).min

Postings = dict[int, tuple[np.ndarray, np.ndarray]]
Tile = tuple[np.ndarray, Postings, float]


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each `embedding` as floor(scale * x) into sparse `terms` and non-zero `weights`.

    Rows are dropped if `vec_id` or the vector is null, or if any component is null or non-finite.
    Vectors of different lengths are treated as zero-padded.
    """
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    dense = embeddings.where(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), weights.alias("weights")
    )
    return dense.select(
        "vec_id",
        F.array_compact(F.transform("weights", lambda w, i: F.when(w != 0, i))).alias(
            "terms"
        ),
        F.filter("weights", lambda w: w != 0).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = False,
    block_rows: int = 16384,
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id`, distinct integer `terms` and one integer in `weights` per term. Every
    candidate is scored, with zero if it shares no terms, and ties go to the smaller `vec_id`. With
    `exclude_self`, a query skips the candidate with its own id. Rows are deduplicated by `vec_id`,
    rows containing nulls are dropped, and the result is empty if either input is empty. Scores wrap
    on 64-bit overflow. Extra columns are ignored, regardless of their names.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    queries = settle(_filter_valid_vectors(queries))
    candidates = settle(_filter_valid_vectors(candidates))
    num_candidates = candidates.count()
    parallelism = spark.sparkContext.defaultParallelism
    num_blocks = max(
        num_candidates // block_rows + 1,
        min(parallelism, num_candidates // _TILE_CANDIDATES),
    )
    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    build_side = candidates.select(
        "*", block_id.alias("block"), F.lit(False).alias("is_visitor")
    )
    block_vectors = build_side.union(queries.select("*", all_block_ids, F.lit(True)))
    block_vectors = block_vectors.repartitionById(min(num_blocks, _MAX_TASKS), "block")

    schema = "query_id long, vec_id long, score long"
    sorted_vectors = block_vectors.sortWithinPartitions("block", "is_visitor", "vec_id")
    block_top_k = map_batches(
        sorted_vectors, _search_blocks, schema, k=k, exclude_self=exclude_self
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = block_top_k.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "terms", "weights"
    )
    has_nulls = F.exists("terms", lambda x: x.isNull()) | F.exists(
        "weights", lambda x: x.isNull()
    )
    valid_vectors = vectors.dropna().where(
        ~has_nulls & (F.size("terms") == F.size("weights"))
    )
    return valid_vectors.dropDuplicates(["vec_id"])


def _search_blocks(batches: Batches, k: int, exclude_self: bool) -> Batches:
    for candidates, queries in iter_blocks_with_probes(batches):
        index = list(_iter_tiles(candidates, _TILE_CANDIDATES))
        for batch in queries:
            for tile in _iter_tiles(batch, _TILE_QUERIES):
                yield _top_k_for_tile(tile, index, k, exclude_self)


def _top_k_for_tile(
    query_tile: Tile, index: list[Tile], k: int, exclude_self: bool
) -> pa.RecordBatch:
    query_ids, query_postings, query_norm = query_tile
    best_ids, best_scores = np.empty((2, len(query_ids), 0), np.int64)
    for vec_ids, postings, norm in index:
        # By Cauchy-Schwarz no partial sum exceeds the product of the norms.
        dtype = np.int32 if query_norm * norm < 2**30 else np.int64
        tile_scores = np.zeros((len(vec_ids), len(query_ids)), dtype)
        _accumulate_scores(tile_scores, query_postings, postings)
        ids = np.hstack([best_ids, np.broadcast_to(vec_ids, tile_scores.T.shape)])
        scores = np.hstack([best_scores, tile_scores.T])
        if exclude_self:
            scores[ids == query_ids[:, None]] = _NO_SCORE
        is_top_k = _top_k_mask(scores, k)
        best_ids, best_scores = (
            a[is_top_k].reshape(len(query_ids), -1) for a in (ids, scores)
        )
    repeated_query_ids = np.broadcast_to(query_ids[:, None], best_ids.shape)
    keep_mask = (repeated_query_ids != best_ids) | (not exclude_self)
    columns = [
        repeated_query_ids[keep_mask],
        best_ids[keep_mask],
        best_scores[keep_mask],
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _iter_tiles(vectors: pa.RecordBatch, tile_size: int) -> Iterator[Tile]:
    """Yield the vector ids, postings (rows and weights by term) and maximum norm of each tile."""
    for tile in (
        vectors.slice(start, tile_size) for start in range(0, len(vectors), tile_size)
    ):
        rows = np.repeat(np.arange(len(tile)), tile["terms"].value_lengths().to_numpy())
        terms, weights = (
            tile[name].flatten().to_numpy() for name in ("terms", "weights")
        )
        order = np.argsort(terms, kind="stable")
        term_groups = (
            order[start : start + count]
            for start, count in zip(*find_runs(terms[order]))
        )
        postings = {
            int(terms[indices[0]]): (rows[indices], weights[indices])
            for indices in term_groups
        }
        max_norm = np.bincount(rows, weights.astype(float) ** 2).max(initial=0) ** 0.5
        yield tile["vec_id"].to_numpy(), postings, max_norm


def _accumulate_scores(
    scores: np.ndarray, query_postings: Postings, postings: Postings
) -> None:
    """Add the weight products of each shared term to scores[candidate, query] in place."""
    for term in query_postings.keys() & postings.keys():
        (query_rows, query_weights), (rows, weights) = (
            query_postings[term],
            postings[term],
        )
        dense_query_weights = np.zeros(scores.shape[1], scores.dtype)
        dense_query_weights[query_rows] = query_weights
        scores[rows] += np.multiply.outer(
            weights.astype(scores.dtype), dense_query_weights
        )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's `k` highest scores, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    mask = scores >= cutoff
    excess_ties = mask.sum(axis=1) - k
    for row in np.flatnonzero(excess_ties):
        mask[row, np.flatnonzero(scores[row] == cutoff[row])[-excess_ties[row] :]] = (
            False
        )
    return mask
