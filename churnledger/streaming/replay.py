"""Replay stored tables as file streams in event-time order.

A watermark needs ordered input, but a table's files are unordered. Unprocessed rows are therefore
partitioned into consecutive time slices, and the stream reads one slice per batch. Rows are
deduplicated on write, so that duplicates cannot skew one task of a stateful operator.

Each slice also has a heartbeat per feed: a row containing only the feed's maximum event time.
Without it, Spark would stall the watermark after a restart until every feed delivered a new row.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.functions.dates import to_epoch_micros, from_epoch_micros
from churnledger.operators.series import create_literal_df, union_by_name
from churnledger.operators.skew import deduplicate
from churnledger.sources.schemas import SCHEMAS
from churnledger.sources.store import Append, Change, Store
from churnledger.sources.tables import read_parquet
from churnledger.sources.workspace import run_concurrently, materialize, setting
from churnledger.streaming.feeds import get_max_batch_bytes
from churnledger.streaming.updater import Updater

log = logging.getLogger(__name__)

_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
_PARTITIONS = "spark.sql.shuffle.partitions"
_BYTES_PER_PARTITION = 128 << 20


class Feed(NamedTuple):
    """Rows still to be streamed, their event-time column, and their `size` in bytes.

    `notes` holds bookkeeping table changes, which are committed together with the slices.
    """

    rows: DataFrame
    time: str
    size: int = 0
    notes: Mapping[str, Change] = {}


def build_incremental_feed(
    store: Store, data_dir: str, table: str, time_column: str
) -> Feed:
    """Build a feed of the new rows in a table's files that were added or modified since the last run.

    New rows older than the table's maximum event time can no longer be streamed, and are stored in
    `<table>_out_of_order`. Raises SchemaError if the table lacks a declared column.
    """
    spark = store.spark
    sources_table = f"{table}_sources"
    path = f"{data_dir}/{table}.parquet"
    files = spark.read.load(path, "binaryFile").select(
        "path", "length", "modificationTime"
    )
    if sources_table in store:
        files = files.join(store.read(sources_table), files.columns, "left_anti")
    new_files = files.toArrow()
    table_changes = {
        sources_table: Append(spark.createDataFrame(new_files).coalesce(1))
    }

    df = read_parquet(spark, path, table)
    if sources_table in store:
        file_path = F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        )
        df = df.where(file_path.isin(new_files["path"].to_pylist()))
    if (max_event_micros := get_max_event_time(store, table)) is not None and len(
        new_files
    ):
        max_event_time = from_epoch_micros(F.lit(max_event_micros))
        id_column = df.columns[0]
        overlap = df.where(F.col(time_column) <= max_event_time)
        in_overlap = F.col(time_column) >= from_epoch_micros(
            F.lit(overlap.agg(to_epoch_micros(F.min(time_column))).first()[0] or 0)
        )
        seen_ids = delivered(store, table).where(in_overlap).select(id_column)
        unseen_rows = materialize(
            overlap.distinct().join(seen_ids, id_column, "left_anti")
        )
        if late_count := (
            late_rows := unseen_rows.where(F.col(time_column) < max_event_time)
        ).count():
            log.warning(
                "%d rows of %s are behind the clock and set aside", late_count, table
            )
            table_changes[f"{table}_out_of_order"] = Append(late_rows)
        df = df.where(F.col(time_column) > max_event_time).unionByName(
            unseen_rows.where(F.col(time_column) == max_event_time)
        )
    return Feed(df, time_column, sum(new_files["length"].to_pylist()), table_changes)


def replay(
    store: Store,
    feeds: Mapping[str, Feed],
    batches: int,
    build_updater: Callable[..., Updater],
) -> None:
    """Finish any interrupted replay, then stream the feeds to `build_updater(name=stream, ...)`.

    All feeds share the same time boundaries, which split the first feed into about `batches` equal
    slices, or more if the slices would exceed the maximum batch size.
    """
    spark = store.spark
    total_bytes = sum(feed.size for feed in feeds.values())
    if total_bytes or "slices" not in store.progress:
        _split_into_slices(
            store,
            feeds,
            max(batches, math.ceil(total_bytes / get_max_batch_bytes(spark))),
        )
    # Each state partition writes files in every batch, and the first run fixes the partition count.
    target_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_PARTITION
    )
    num_partitions = min(target_partitions, int(spark.conf.get(_PARTITIONS)))
    while pending_slices := store.progress["slices"]:
        streams = {
            name: spark.readStream.schema(feed.rows.schema).parquet(
                f"{store.root}/{pending_slices[0].replace('*', name)}"
            )
            for name, feed in feeds.items()
        }
        # Timeouts fire one batch after event time advances, so only the last slice needs a no-data batch.
        is_last = str(len(pending_slices) == 1)
        with setting(spark, _NO_DATA_BATCHES_SETTING, is_last), setting(
            spark, _PARTITIONS, str(num_partitions)
        ):
            build_updater(**streams).catch_up(store)
        store.commit({}, slices=pending_slices[1:])


def get_max_event_time(store: Store, table: str) -> int | None:
    """Return the maximum event time in a table's slices, in epoch microseconds."""
    return store.progress.get("clocks", {}).get(table)


def delivered(store: Store, table: str) -> DataFrame:
    """Return every row written to a table's slices once, excluding heartbeats."""
    paths = [
        f"{store.root}/{replay_dir}/{table}" for replay_dir in store.progress["replays"]
    ]
    df = store.spark.read.schema(SCHEMAS[table]).parquet(
        *paths, recursiveFileLookup=True
    )
    return df.dropna(subset=df.columns[:1])


def _split_into_slices(
    store: Store, feeds: Mapping[str, Feed], num_slices: int
) -> None:
    first_feed = next(iter(feeds.values()))
    replay_dir = store.new_part("slices")
    fractions = [n / num_slices for n in range(num_slices)]
    quantiles = F.percentile_approx(
        to_epoch_micros(F.col(first_feed.time)), fractions, 20 * num_slices
    )
    boundaries = sorted(set(first_feed.rows.agg(quantiles).first()[0] or []))[1:]

    def write_feed(name: str, feed: Feed) -> int | None:
        return _write_slices(
            feed,
            boundaries,
            get_max_event_time(store, name),
            f"{store.root}/{replay_dir}/{name}",
        )

    # The braces make the path a glob pattern, which is allowed to match no files.
    new_slices = [
        f"{replay_dir}/*/slice={{{index}}}" for index in range(len(boundaries) + 1)
    ]
    store.commit(
        {
            name: change
            for feed in feeds.values()
            for name, change in feed.notes.items()
        },
        clocks=run_concurrently(write_feed, feeds),
        slices=[*store.progress.get("slices", []), *new_slices],
        replays=[*store.progress.get("replays", []), replay_dir],
    )


def _write_slices(
    feed: Feed, boundaries: Sequence[int], max_event_micros: int | None, path: str
) -> int | None:
    """Write a feed's slices and their heartbeats, and return its updated maximum event time."""
    event_time = F.col(feed.time).cast("timestamp_ntz")
    slice_cases = F.when(event_time.isNull(), 0)
    for index, boundary in enumerate(boundaries):
        slice_cases = slice_cases.when(
            event_time < from_epoch_micros(F.lit(boundary)), index
        )
    slice_index = slice_cases.otherwise(len(boundaries)).alias("slice")

    max_micros_by_slice = dict(
        feed.rows.groupBy(slice_index).agg(to_epoch_micros(F.max(event_time))).collect()
    )
    heartbeat_rows = []
    for index in range(len(boundaries) + 1):
        if (
            max_event_micros := max_micros_by_slice.get(index, max_event_micros)
        ) is not None:
            heartbeat_rows.append((index, max_event_micros))
    heartbeats = create_literal_df(
        feed.rows.sparkSession, heartbeat_rows, "slice int, _micros long"
    ).coalesce(1)
    heartbeat_time = from_epoch_micros(F.col("_micros")).cast(
        feed.rows.schema[feed.time].dataType
    )
    sliced = deduplicate(feed.rows).select("*", slice_index)
    df = union_by_name([sliced, heartbeats.withColumn(feed.time, heartbeat_time)])
    df.drop("_micros").write.parquet(path, partitionBy="slice")
    return max_event_micros
