"""Helpers for running vectorized code in Spark tasks on chunks of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnledger.llm.arrays import find_runs, slices_by_weight
from churnledger.session import add_package_to_worker_path
from churnledger.sources.workspace import materialize, setting

Batches = Iterable[pa.RecordBatch]

# Maximum text a task processes at once, to bound its working arrays. A larger document is
# processed on its own.
CHUNK_BYTES = 4 << 20
NUM_SALT_BUCKETS = 128


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping null ids and replacing null texts with empty strings."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def text_bytes(texts: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def bounded_sample(rows: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Sample up to `max_keys` keys with the smallest hashes and return one row per key."""
    key_hash = F.xxhash64(key)
    smallest_hashes = (
        rows.select(key_hash.alias("draw")).orderBy("draw").limit(max_keys)
    )
    cutoff = smallest_hashes.agg(F.max("draw")).first()[0]
    return rows.where(key_hash <= F.lit(cutoff)).dropDuplicates([key])


def salt(column: str) -> Column:
    """Return a salt bucket that spreads a hot key's rows and is deterministic across retries."""
    return F.pmod(F.xxhash64(column), F.lit(NUM_SALT_BUCKETS)).cast("byte")


def map_batches(
    rows: DataFrame, step: Callable[..., Batches], schema: str, **options
) -> DataFrame:
    """Apply `step(batches, **options)` to each partition."""
    add_package_to_worker_path(rows.sparkSession)
    return rows.mapInArrow(
        partial(_run_and_release_memory, partial(step, **options)), schema
    )


def _run_and_release_memory(
    step: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Run `step`, then release unused memory so reused workers don't retain their peak allocation."""
    yield from step(batches)
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_chunks(
    batches: Batches, max_bytes: int = CHUNK_BYTES, column: str = "text"
) -> Batches:
    """Split batches into chunks of at most `max_bytes` of text. A larger row gets its own chunk."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in slices_by_weight(sizes, max_bytes):
            yield batch[row_slice]


def iter_blocks_with_probes(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, Batches]]:
    """Yield each block's build-side rows and a stream of its probe-side (`is_visitor`) batches.

    The input must be sorted by `block` and `is_visitor`. Blocks missing either side are skipped.
    """
    runs = (
        batch.slice(start, length)
        for batch in batches
        for start, length in zip(
            *find_runs(2 * batch["block"].to_numpy() + batch["is_visitor"])
        )
    )
    for _, block_runs in groupby(runs, key=lambda run: run["block"][0].as_py()):
        build_batches = []
        for is_probe, side_batches in groupby(
            block_runs, key=lambda run: run["is_visitor"][0].as_py()
        ):
            if not is_probe:
                build_batches = list(side_batches)
            elif build_batches:
                yield pa.concat_batches(build_batches), side_batches


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode an Arrow column to Python strings, mapping nulls to "" and invalid bytes to U+FFFD."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return [(text or b"").decode(errors="replace") for text in raw_texts]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete the shuffle files of queries built and run in this context as soon as they finish."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage to truncate lineage, and clean up the shuffle files."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows.select("*"))
