"""Apply a stream to stored tables with exactly-once semantics."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from churnledger.sources.store import Change, Store, Upsert
from churnledger.sources.workspace import cached
from churnledger.streaming import repeats

SEEN_IDS_TABLE = "seen_ids"


@dataclass
class Batch:
    """One micro-batch's rows, with access to the stored tables as of the previous batch."""

    rows: DataFrame
    store: Store
    cleanup: ExitStack

    def cache(self, df: DataFrame) -> DataFrame:
        """Eagerly cache `df` until the batch is committed."""
        self.cleanup.enter_context(cached(df))
        df.select().write.format("noop").mode("append").save()
        return df

    def with_stored(self, df: DataFrame, table: str, *key_columns: str) -> DataFrame:
        """Union `df` with the stored rows matching on `key_columns`, or with all of a small table."""
        if table not in self.store:
            return df
        stored = self.store.read(table, near=df if key_columns else None).select(
            *df.columns
        )
        if key_columns:
            stored = stored.join(
                df.select(*key_columns).distinct(), list(key_columns), "left_semi"
            )
        return df.unionByName(stored)

    def with_nearby(self, df: DataFrame, table: str) -> DataFrame:
        """Union `df` with all rows in the stored table's buckets that this batch affects."""
        if table not in self.store:
            return df
        return df.unionByName(self.store.read(table, near=self.rows))


@dataclass(frozen=True)
class Updater:
    """A stream, and the function that computes each micro-batch's changes to the stored tables.

    If `identity` lists id columns (see `repeats`), rows are deduplicated before reaching `changes`.
    The ids are committed together with the changes, so a batch that Spark redelivers after a restart
    has no effect. The output of a `stateful` stream is deduplicated by batch id instead, so its
    checkpoint must stay with the store. With neither option, `changes` must be idempotent.
    """

    stream: DataFrame
    changes: Callable[[Batch], Mapping[str, Change]]
    identity: Sequence[str] = ()
    stateful: bool = False

    def start(self, store: Store, **trigger) -> StreamingQuery:
        """Start or resume the stream with a trigger such as processingTime="1 minute"."""
        apply_batch = partial(self._apply, store)
        writer = self.stream.writeStream.foreachBatch(apply_batch).trigger(**trigger)
        return writer.start(checkpointLocation=f"{store.root}/_checkpoint")

    def catch_up(self, store: Store) -> None:
        """Process all available data, then stop. The tables are created even if there is no data."""
        self.start(store, availableNow=True).awaitTermination()
        if "batch" not in store.progress:
            self._apply(store, store.spark.createDataFrame([], self.stream.schema), -1)

    def _apply(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as cleanup:
            # The stream has its own session; a global temp view shares its rows with the store's session.
            view = f"batch_{uuid.uuid4().hex}"
            batch_df.createGlobalTempView(view)
            cleanup.callback(store.spark.catalog.dropGlobalTempView, view)
            batch = Batch(store.spark.table(f"global_temp.{view}"), store, cleanup)
            seen_id_changes = {}

            if self.stateful:
                if batch_id < (last_committed_id := store.progress.get("batch", -2)):
                    raise RuntimeError(
                        f"the checkpoint of {store.root} is older than its tables"
                    )
                # Spark only saves state when a batch is evaluated, so evaluate it even if it is skipped.
                batch.cache(batch.rows)
                if batch_id == last_committed_id:
                    return
            if self.identity:
                rows_with_block = repeats.with_id_block(batch.rows, self.identity)
                seen_ids = (
                    store.read(SEEN_IDS_TABLE, rows_with_block)
                    if SEEN_IDS_TABLE in store
                    else None
                )
                new_rows = batch.cache(
                    repeats.deduplicate_against_seen(
                        batch.rows, self.identity, seen_ids
                    )
                )
                bitmap_updates = repeats.compute_bitmap_updates(new_rows, self.identity)
                seen_id_changes[SEEN_IDS_TABLE] = Upsert(
                    bitmap_updates, bitmap_updates.columns[:-1]
                )
                batch.rows = new_rows.select(*batch_df.columns)
            store.commit({**self.changes(batch), **seen_id_changes}, batch=batch_id)
        store.expire()
