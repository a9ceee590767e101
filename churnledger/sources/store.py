"""A job's output tables, stored as plain Parquet folders with atomic multi-table commits.

Spark's overwrite mode deletes existing data before writing, so a job that fails midway loses
the table. Here every write goes to a new folder, and a small versioned JSON commit file, written
last, lists the folders that make up each table. Readers use the latest commit, so after a
failure they see the last committed snapshot. A store supports only one writer at a time.

Keyed tables are partitioned into buckets of key ranges. A small change is added to a bucket as a
delta layer, which is merged with the older rows on read. A bucket is compacted only when its
layers reach a threshold, which bounds write amplification for streaming jobs.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from churnledger.functions.dates import to_month_number
from churnledger.operators.skew import shuffled_if_large
from churnledger.sources.folders import Folder
from churnledger.sources.workspace import (
    cached,
    run_concurrently,
    resolve_output_folder,
    save,
)

# Number of buckets for a new keyed table. Defaults to the number of shuffle partitions.
BUCKETS_SETTING = "spark.churnledger.storeBuckets"
# Each range of 2^12 consecutive IDs shares a bucket, so a batch of recent IDs touches few buckets.
RANGE_BITS = 12
# A bucket is compacted when it would reach this ratio of delta to base rows, or this many layers.
LAYER_SHARE, MAX_LAYERS = 0.2, 32

# Delta rows carry their commit version, and each deleted key gets a tombstone row.
_BUCKET = "key_bucket"
_LAYER = "_layer"
_IS_GONE = "_is_gone"


@dataclass(frozen=True)
class Append:
    """Rows to append to a table. Set `key` if the table will be looked up by that key."""

    rows: DataFrame
    key: Sequence[str] = ()


@dataclass(frozen=True)
class Upsert:
    """Rows that replace all stored rows with the same key. Key values must not be null.

    To delete keys, pass all affected keys in `replaced`; those absent from `rows` are deleted.
    """

    rows: DataFrame
    key: Sequence[str]
    replaced: DataFrame | None = None


Change = DataFrame | Append | Upsert


class Store:
    """Versioned tables under `root`, which defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_folder(spark, root)
        self._commits = Folder(spark, f"{self.root}/_commits")
        self.version = self._newest_version()
        self._state = self._state_of(self.version)
        self._staged: dict[DataFrame, str] = {}
        self._written: set[str] = set()

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    @property
    def progress(self) -> Mapping:
        """The job's progress metadata as of the latest commit."""
        return self._state["progress"]

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a committed table, optionally pruned to the buckets for the keys in `near`."""
        table = self._state["tables"][name]
        return self._open(
            table, table["folders"] if near is None else _folders_for_keys(table, near)
        )

    def schema(self, name: str) -> StructType:
        """Return the schema of a committed table."""
        return StructType.fromJson(self._state["tables"][name]["schema"])

    def paths(self, name: str) -> list[str]:
        """Return the folder paths of a committed table, oldest first."""
        return [
            f"{self.root}/{folder}" for folder in self._state["tables"][name]["folders"]
        ]

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` ahead of its commit, so that other changes can be derived from it.

        Committing the returned DataFrame does not write it again.
        """
        folder = self.new_part(name)
        staged_df = save(df, f"{self.root}/{folder}")
        self._staged[staged_df] = folder
        return staged_df

    def commit(self, changes: Mapping[str, Change], **progress) -> None:
        """Atomically commit `changes` and `progress`. A plain DataFrame overwrites its table."""
        state = {
            "tables": self._state["tables"] | run_concurrently(self._write, changes),
            "progress": self._state["progress"] | progress,
        }
        self._commits.create_text(
            _commit_file_name(self.version + 1), json.dumps(state)
        )
        self._written |= _referenced_folders(state) - _referenced_folders(self._state)
        self._state, self.version = state, self.version + 1

    def seed(self, **tables: Change) -> None:
        """Create tables with their initial contents, skipping any that already exist."""
        missing = {name: change for name, change in tables.items() if name not in self}
        if missing:
            self.commit(missing)

    def expire(self, retain_last: int = 2) -> None:
        """Delete folders this instance wrote that the last `retain_last` commits do not reference.

        Folders from earlier runs are never deleted; `superseded` lists them.
        """
        for folder in self._written - self._named_by(
            range(self.version, 0, -1)[: max(retain_last, 1)]
        ):
            Folder(self.spark, f"{self.root}/{folder}").remove()
            self._written.remove(folder)

    def superseded(self, retain_last: int = 2) -> list[str]:
        """List leftover folders referenced only by commits older than the last `retain_last`."""
        versions = range(self.version, 0, -1)
        retain_last = max(retain_last, 1)
        unreferenced = self._named_by(versions[retain_last:]) - self._named_by(
            versions[:retain_last]
        )
        root = Folder(self.spark, self.root)
        return [
            f"{self.root}/{folder}"
            for folder in sorted(unreferenced)
            if root.has(folder)
        ]

    def new_part(self, name: str) -> str:
        """Return a unique folder path, relative to the root, for data in the next commit."""
        return f"{name}/{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def _open(self, table: Mapping, folders: Sequence[str]) -> DataFrame:
        def read_folders(schema: StructType, selected: Iterable[str]) -> DataFrame:
            return self.spark.read.schema(schema).parquet(
                *(f"{self.root}/{f}" for f in selected)
            )

        schema = StructType.fromJson(table["schema"])
        layers = set(folders).intersection(
            table["layers"] if table.get("upserted") else ()
        )
        base_df = read_folders(
            schema, (folder for folder in folders if folder not in layers)
        )
        if not layers:
            return base_df
        key = table["key"]
        metadata_fields = StructType().add(_LAYER, "integer").add(_IS_GONE, "boolean")
        delta_df = read_folders(StructType([*schema, *metadata_fields]), sorted(layers))
        # Only upserted rows have a non-null tombstone flag. Appended rows supersede nothing.
        cutoffs = (
            delta_df.dropna(subset=_IS_GONE)
            .groupBy(*key)
            .agg(F.max(_LAYER).alias("_cut"))
        )
        cutoffs = shuffled_if_large(cutoffs)
        is_current = ~(F.col(_IS_GONE) | (F.col(_LAYER) < F.col("_cut"))).eqNullSafe(
            True
        )
        parts = base_df.join(cutoffs, key, "left_anti"), delta_df.join(
            cutoffs, key, "left"
        ).where(is_current)
        return (
            parts[0].select(*base_df.columns).union(parts[1].select(*base_df.columns))
        )

    def _write(self, name: str, change: Change) -> dict:
        is_overwrite = isinstance(change, DataFrame)
        if not is_overwrite and change.key:
            return self._write_keyed(name, change)
        df = change if is_overwrite else change.rows
        retained_folders = (
            []
            if is_overwrite or name not in self
            else self._state["tables"][name]["folders"]
        )
        folder = self._staged.pop(df, None)
        if folder is None:
            folder = self.new_part(name)
            df.write.parquet(f"{self.root}/{folder}")
        return {"schema": df.schema.jsonValue(), "folders": [*retained_folders, folder]}

    def _write_keyed(self, name: str, change: Append | Upsert) -> dict:
        if name not in self:
            shuffle_partitions = self.spark.conf.get("spark.sql.shuffle.partitions")
            table = {
                "schema": change.rows.schema.jsonValue(),
                "key": list(change.key),
                "buckets": int(
                    self.spark.conf.get(BUCKETS_SETTING, shuffle_partitions)
                ),
            }
            row_counts = self._write_buckets(name, table, change.rows)
            return table | {
                "folders": sorted(row_counts),
                "sizes": row_counts,
                "layers": [],
            }

        table = {"sizes": {}, "layers": []} | self._state["tables"][name]
        columns = change.rows.columns
        is_upsert = isinstance(change, Upsert)
        with cached(_with_layer_version(change, self.version + 1)) as delta_df:
            incoming_counts = dict(
                delta_df.groupBy(_bucket_expr(table)).count().collect()
            )
            to_compact = _buckets_to_compact(table, incoming_counts)
            old_folders = [
                folder
                for folder in table["folders"]
                if _parse_bucket_id(folder) in to_compact
            ]
            existing_df, needs_compaction = self._open(
                table, old_folders
            ), _bucket_expr(table).isin(sorted(to_compact))
            if is_upsert:
                replaced_keys = shuffled_if_large(
                    delta_df.where(needs_compaction).select(*table["key"])
                )
                existing_df = existing_df.join(replaced_keys, table["key"], "left_anti")
            inserts_df = delta_df.where(
                needs_compaction & ~F.col(_IS_GONE).eqNullSafe(True)
            ).select(*columns)
            output_df = delta_df.where(~needs_compaction).unionByName(
                inserts_df.unionByName(existing_df), True
            )
            written = (
                self._write_buckets(name, table, output_df) if incoming_counts else {}
            )

        folders = sorted({*table["folders"], *written}.difference(old_folders))
        layers, row_counts = {*table["layers"], *written}, table["sizes"] | written
        return table | {
            "folders": folders,
            "sizes": {folder: row_counts.get(folder, 0) for folder in folders},
            "layers": sorted(
                folder
                for folder in layers
                if _parse_bucket_id(folder) not in to_compact
            ),
            "upserted": is_upsert or table.get("upserted", False),
        }

    def _write_buckets(
        self, name: str, table: Mapping, df: DataFrame
    ) -> dict[str, int]:
        """Write `df` partitioned by bucket, and return the row count of each bucket folder."""
        path = f"{self.root}/{(part := self.new_part(name))}"
        bucketed_df = df.withColumn(_BUCKET, _bucket_expr(table)).hint(
            "rebalance", _BUCKET
        )
        bucketed_df.write.parquet(path, partitionBy=_BUCKET)
        counts_df = (
            self.spark.read.schema(bucketed_df.schema)
            .parquet(path)
            .groupBy(_BUCKET)
            .count()
        )
        return {
            f"{part}/{_BUCKET}={bucket}": count for bucket, count in counts_df.collect()
        }

    def _state_of(self, version: int) -> dict:
        if not version:
            return {"tables": {}, "progress": {}}
        return json.loads(self._commits.read_text(_commit_file_name(version)))

    def _named_by(self, versions: Sequence[int]) -> set[str]:
        return {
            folder
            for version in versions
            for folder in _referenced_folders(self._state_of(version))
        }

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Commit versions have no gaps."""
        version, step = 0, 1
        while step:
            if self._commits.has(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _commit_file_name(version: int) -> str:
    return f"{version:06d}.json"


def _referenced_folders(state: Mapping) -> set[str]:
    return {folder for table in state["tables"].values() for folder in table["folders"]}


def _bucket_expr(table: Mapping) -> Column:
    """Derive the bucket ID from the last key column: by ID range if integral, else by month."""
    column = table["key"][-1]
    is_integral = isinstance(
        StructType.fromJson(table["schema"])[column].dataType, IntegralType
    )
    range_index = (
        F.shiftright(column, RANGE_BITS) if is_integral else to_month_number(column)
    )
    return F.pmod(range_index, F.lit(table["buckets"]))


def _folders_for_keys(table: Mapping, keys_df: DataFrame) -> list[str]:
    """Return the table's folders that may contain the keys in `keys_df`."""
    buckets = set(keys_df.agg(F.collect_set(_bucket_expr(table))).first()[0])
    return [
        folder for folder in table["folders"] if _parse_bucket_id(folder) in buckets
    ]


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _with_layer_version(change: Append | Upsert, version: int) -> DataFrame:
    is_upsert = isinstance(change, Upsert)
    key = list(change.key)
    df = change.rows.withColumn(_IS_GONE, F.when(F.lit(is_upsert), False))
    if is_upsert and change.replaced:
        deleted_keys = (
            change.replaced.select(*key).distinct().join(change.rows, key, "left_anti")
        )
        df = df.unionByName(
            deleted_keys.withColumn(_IS_GONE, F.lit(True)), allowMissingColumns=True
        )
    return df.withColumn(_LAYER, F.lit(version))


def _buckets_to_compact(table: Mapping, incoming_counts: Mapping[int, int]) -> set[int]:
    """Return the buckets that would reach a compaction threshold with their incoming rows."""
    base_rows = Counter()
    delta_rows = Counter(incoming_counts)
    depth = Counter()
    layers = set(table["layers"])
    for folder, row_count in table["sizes"].items():
        (delta_rows if folder in layers else base_rows)[
            _parse_bucket_id(folder)
        ] += row_count
        depth[_parse_bucket_id(folder)] += 1
    return {
        b
        for b in incoming_counts
        if delta_rows[b] >= LAYER_SHARE * base_rows[b] or depth[b] >= MAX_LAYERS
    }
