"""Skew-aware joins and aggregations for tables with hot keys, including the null key.

Hot keys are detected from a bounded sample, and their rows are processed separately so they never
all land in one task. Sampling affects only the execution plan, never the results.
If the input is derived from a stored table, pass that table as `sampled`: its row count comes
from the file footers, and only its key columns are read.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnledger.sources.workspace import (
    copy_into_buckets,
    materialize,
    materialize_in_buckets,
)

# The row count is divided into equal shares, several per task. One share is the hot key threshold.
SHARES_PER_TASK = 16
MAX_SHARES = 16_384
SAMPLES_PER_SHARE = 32
MIN_SHARE_ROWS_SETTING = "spark.churnledger.minShareRows"
MIN_SHARE_ROWS = 20_000
# Spark estimates table size from compressed files. A hash table is about this many times larger.
DECOMPRESSION_FACTOR = 16
# Target rows per task when grouping or sorting a large table. The task count scales to match.
TASK_ROWS_SETTING = "spark.churnledger.taskRows"
TASK_ROWS = 500_000
MAX_TASKS = 100_000
# A key is also hot if this many keys of its size would fill a task, regardless of table size.
HOT_KEYS_PER_TASK = 2
# Each bucket holds several tasks' worth of rows, because every extra bucket adds many files.
TASKS_PER_BUCKET = 6
MAX_BUCKETS = 512


class Sample(NamedTuple):
    """A sample in which `per_share` rows represent one share of the source table."""

    rows: DataFrame
    per_share: int


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, size: int) -> int | None:
    """Return the number of tasks for `size` rows, or None if Spark's defaults are sufficient.

    Spark only coalesces partitions, based on compressed size, leaving millions of rows per task.
    """
    required_tasks = math.ceil(
        size / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    )
    if required_tasks <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return None
    return min(max(required_tasks, get_shuffle_partitions(spark)), MAX_TASKS)


def estimate_bucket_count(spark: SparkSession, size: int) -> int | None:
    """Return the number of buckets for `size` rows, or None if a shuffle is preferable.

    A shuffle suits small inputs, and inputs so large that bucketing would produce tiny files.
    """
    if (num_tasks := estimate_task_count(spark, size)) is None:
        return None
    buckets = max(
        math.ceil(num_tasks / TASKS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    return buckets if buckets <= MAX_BUCKETS else None


def repartition_by_keys(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition about `size` rows by key into partitions of bounded size. Assumes no hot keys."""
    num_tasks = estimate_task_count(rows.sparkSession, size)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows.repartition(*keys)


def sample_rows(
    rows: DataFrame, size: int | None = None, wanted: int = 0
) -> Sample | None:
    """Sample up to about MAX_SHARES x SAMPLES_PER_SHARE rows; return None if too few to split.

    `size` is the row count, if already known. `wanted` requests more shares than the number of
    shuffle partitions would give.
    """
    spark = rows.sparkSession
    size = rows.count() if size is None else size
    min_share_rows = int(spark.conf.get(MIN_SHARE_ROWS_SETTING, str(MIN_SHARE_ROWS)))
    num_shares = min(
        max(SHARES_PER_TASK * get_shuffle_partitions(spark), wanted),
        MAX_SHARES,
        size // min_share_rows,
    )
    if num_shares < 2:
        return None
    per_share = min(SAMPLES_PER_SHARE, size // num_shares)
    return Sample(rows.sample(num_shares * per_share / size, seed=0), per_share)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], size: int | None = None
) -> Column | None:
    """Return a predicate matching up to about MAX_SHARES hot keys, or None if there are none."""
    # Compare a single id by value to allow Parquet predicate pushdown. Compare other keys by hash.
    key_rows = rows.select(*keys)
    is_single_id = [dtype for _, dtype in key_rows.dtypes] == ["bigint"]
    key = F.col(keys[0]) if is_single_id else F.xxhash64(*keys)
    hot_values = find_hot_values(key_rows, key, size)
    return isin_null_safe(key, hot_values) if hot_values else None


def find_hot_values(rows: DataFrame, key: Column, size: int | None = None) -> set:
    """Return the key values that account for at least one share of rows, up to about MAX_SHARES.

    Larger tables get more shares rather than larger ones, so any other value's rows fit in a task.
    """
    size = rows.count() if size is None else size
    num_tasks = estimate_task_count(rows.sparkSession, size) or 0
    sample = sample_rows(rows, size, wanted=HOT_KEYS_PER_TASK * num_tasks)
    if sample is None:
        return set()
    counts = sample.rows.groupBy(key).count()
    return {
        row[0] for row in counts.where(F.col("count") >= sample.per_share).collect()
    }


def isin_null_safe(key: Column, values: set) -> Column:
    """Build a null-safe `isin` predicate that supports Parquet pushdown. `values` may hold None."""
    in_values = key.isin(sorted(values - {None}))
    return key.isNull() | in_values if None in values else key.isNotNull() & in_values


def lookup(
    rows: DataFrame,
    *tables: DataFrame,
    on: Sequence[str],
    sampled: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Left-join `rows` to lookup tables that have at most one row per join key.

    If all tables are small enough to broadcast, they are joined directly. Otherwise, hot keys use
    a broadcast join, whose size is bounded by the number of hot keys, and the remaining rows use
    a regular join. If the tables are bucketed on a single key, pass the bucket count as `buckets`
    to eagerly copy the remaining rows into matching buckets instead of shuffling them.
    """
    if all(map(_fits_broadcast, tables)):
        return _join_tables(rows, tables, on)
    size = (sampled or rows).count()
    is_hot = find_hot_keys(sampled or rows, on, size)
    return lookup_with_hot_keys(
        rows, *tables, on=on, is_hot=is_hot, size=size, buckets=buckets
    )


def lookup_with_hot_keys(
    rows: DataFrame,
    *tables: DataFrame,
    on: Sequence[str],
    is_hot: Column | None,
    size: int = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Like `lookup`, but with a bounded set of hot keys known in advance, as streaming requires.

    Pass the row count as `size` to bound the number of rows per join task.
    """
    non_hot_rows = rows if is_hot is None else rows.where(~is_hot)
    if buckets:
        non_hot_rows = copy_into_buckets(non_hot_rows, on[0], buckets)
    elif num_tasks := estimate_task_count(rows.sparkSession, size):
        non_hot_rows = non_hot_rows.repartition(num_tasks, *on)
    joined = left_join(non_hot_rows, *tables, on=on)
    if is_hot is None:
        return joined
    broadcast_tables = [F.broadcast(table.where(is_hot)) for table in tables]
    return joined.unionByName(_join_tables(rows.where(is_hot), broadcast_tables, on))


def shuffled_if_large(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint unless the decompressed table is small enough to broadcast.

    Millions of ids compress to a few megabytes, so Spark would otherwise collect them on the driver.
    """
    return table if _fits_broadcast(table) else table.hint("merge")


def _fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's unpacked size is within spark.sql.autoBroadcastJoinThreshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes * DECOMPRESSION_FACTOR <= threshold


def left_join(rows: DataFrame, *tables: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join several tables on the same keys, for inputs that have no hot keys."""
    return _join_tables(rows, map(shuffled_if_large, tables), on)


def _join_tables(
    rows: DataFrame, tables: Iterable[DataFrame], on: Sequence[str]
) -> DataFrame:
    for table in tables:
        rows = rows.join(table, list(on), "left")
    return rows


def assign_salt(is_hot: Column | None, lanes: int, *row_id: str) -> Column:
    """Return a salt that spreads hot-key rows over `lanes` values for a many-to-many join."""
    salt = F.pmod(F.hash(*row_id), F.lit(lanes))
    return F.lit(0) if is_hot is None else F.when(is_hot, salt).otherwise(0)


def explode_salts(is_hot: Column | None, lanes: int) -> Column:
    """Replicate hot-key rows once per salt value, for the other side of a salted join."""
    max_salt = F.lit(0) if is_hot is None else F.when(is_hot, lanes - 1).otherwise(0)
    return F.explode(F.sequence(F.lit(0), max_salt))


def transform_by_keys(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform`, a chain of distincts, aggregations and joins that never mixes keys.

    Non-hot keys are shuffled once, and every step reuses that partitioning. Hot keys are
    shuffled at each step, but only after partial aggregation has reduced their rows.
    """
    size = (sampled or rows).count()
    is_hot = find_hot_keys(sampled or rows, keys, size)
    if is_hot is None:
        return transform(repartition_by_keys(rows, keys, size))
    return transform(repartition_by_keys(rows.where(~is_hot), keys, size)).unionByName(
        transform(rows.where(is_hot))
    )


def deduplicate_and_transform_by_keys(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    row_id: str,
    sampled: DataFrame,
    joined_size: int = 0,
) -> DataFrame:
    """Like `transform_by_keys`, but drop exact duplicate rows before applying `transform`.

    Partial aggregation does not reduce mostly unique rows, so in a large table the hot-key rows
    are repartitioned by `row_id` to bound task size. `sampled` must also have that column.
    A table joined by `transform` shares the same tasks, so pass its row count as `joined_size`.
    """
    size = sampled.count()
    is_hot = find_hot_keys(sampled, keys, size)
    non_hot_rows = rows if is_hot is None else rows.where(~is_hot)
    result = transform(
        repartition_by_keys(non_hot_rows, keys, max(size, joined_size)).distinct()
    )
    if is_hot is None:
        return result
    hot_rows = rows.where(is_hot)
    if estimate_task_count(rows.sparkSession, size):
        deduplicated = transform_by_keys(
            hot_rows, [row_id], lambda df: df.distinct(), sampled.where(is_hot)
        )
    else:
        deduplicated = hot_rows.distinct()
    return result.unionByName(transform(deduplicated))


def deduplicate(rows: DataFrame) -> DataFrame:
    """Drop exact duplicate rows in tasks of bounded size. The first column must be the row id."""
    return transform_by_keys(rows, rows.columns[:1], lambda df: df.distinct())


def deduplicate_and_materialize(rows: DataFrame) -> DataFrame:
    """Deduplicate and materialize, bucketing large results by id so joins on it avoid a shuffle."""
    deduplicated = deduplicate(rows)
    num_tasks = estimate_task_count(rows.sparkSession, rows.count())
    return (
        materialize_in_buckets(deduplicated, rows.columns[0], num_tasks)
        if num_tasks
        else materialize(deduplicated)
    )


def spread_if_narrow(rows: DataFrame, row_id: str) -> DataFrame:
    """Repartition before expensive per-row work if there are too few files to use all cores."""
    spark = rows.sparkSession
    if len(rows.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(spark.sparkContext.defaultParallelism, row_id)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    row_id: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, with their `rank`.

    The limit is first applied within salted subgroups, so the final ranking processes a bounded
    number of rows regardless of group size.
    """
    salt = F.pmod(F.xxhash64(row_id), F.lit(get_shuffle_partitions(rows.sparkSession)))
    for partition_cols in ([*keys, salt], keys):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        rows = rows.withColumn("rank", rank).where(F.col("rank") <= limit)
    return rows
