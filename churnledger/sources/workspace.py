"""Helpers for intermediate tables, default output paths, caching and concurrent writes."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from churnledger.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_ADAPTIVE_CACHING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

Item = TypeVar("Item")
Result = TypeVar("Result")

_intermediate_folders: list[str] = []
_cache_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in spark.checkpoint.dir.

    Only a single-machine session may leave it unset; it then gets a temporary folder that
    lasts as long as this process.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="churnledger-", ignore_cleanup_errors=True
    )


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/churnledger/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, path: str | None) -> str:
    """Return the job's output folder, generating a new path if none is given.

    The path is made absolute, because the catalog would resolve a relative path differently.
    """
    return Folder(spark, path or new_folder_path(spark, "output")).full_path()


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder and register it for cleanup."""
    _intermediate_folders.append(path := new_folder_path(spark, "intermediate"))
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read them back, so they are computed only once.

    The result survives executor loss and gives the optimizer accurate size statistics.
    """
    return save(rows, new_intermediate_path(rows.sparkSession))


def materialize_in_buckets(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize `rows` bucketed and sorted by `key`, so joins on that key do not shuffle them.

    The input should already be partitioned by `key` into `num_buckets` partitions.
    """
    return _save_bucketed_table(
        rows.sparkSession, rows.write.bucketBy(num_buckets, key).sortBy(key)
    )


def copy_into_buckets(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Write `rows` bucketed by `key` to avoid a shuffle, which would use over twice the disk space.

    Every task writes one file per bucket, so use a small number of large buckets.
    """
    writer = rows.write.bucketBy(num_buckets, key).option("compression", "zstd")
    return _save_bucketed_table(rows.sparkSession, writer)


def _save_bucketed_table(spark: SparkSession, writer: DataFrameWriter) -> DataFrame:
    """Save and read back a table via a temporary catalog entry, which bucketed writes require."""
    name = f"intermediate_{uuid.uuid4().hex}"
    writer.saveAsTable(
        name, "parquet", path=Folder(spark, new_intermediate_path(spark)).full_path()
    )
    bucketed_df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


def discard_intermediates(spark: SparkSession) -> None:
    """Delete only the intermediate folders created by this process.

    Unsaved results may still depend on them, so call this last.
    """
    while _intermediate_folders:
        Folder(spark, _intermediate_folders.pop()).remove()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. AQE may coalesce small partitions."""
    if rows.is_cached:
        yield rows
        return
    with _cache_lock, setting(rows.sparkSession, _ADAPTIVE_CACHING, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to a new path, and return the written table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    action: Callable[[str, Item], Result], items: Mapping[str, Item]
) -> dict[str, Result]:
    """Run `action(name, item)` concurrently for a small number of independent Spark actions.

    This lets small tables use the cores that a large one leaves idle. The threads inherit the
    caller's job group, so cancelling the job cancels them all.
    """
    inheritable = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            name: pool.submit(inheritable(action), name, item)
            for name, item in items.items()
        }
        return {name: future.result() for name, future in futures.items()}
