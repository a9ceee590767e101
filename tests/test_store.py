"""Tests for atomic multi-table commits and the storage directory shared by all executors."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from churnledger.operators.series import create_literal_df
from churnledger.sources.partitions import replace_partitions
from churnledger.sources.store import RANGE_BITS, Append, Store, Upsert
from churnledger.sources.workspace import (
    discard_intermediates,
    materialize,
    get_shared_folder,
)
from tests.support import collect_sorted_rows

IDS_PER_RANGE = 2**RANGE_BITS


@pytest.fixture
def table(spark):
    return lambda *rows: create_literal_df(spark, rows, "key bigint, text string")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path))


def test_replace_append_and_upsert(table, reopen):
    old_df = table((1, "old"), (1, "older"), (2, "old"))
    new_df = table((1, None), (3, "new"))
    reopen().commit({"a": old_df, "b": old_df, "c": Upsert(old_df, ["key"])}, step=1)
    reopen().commit({"a": new_df, "b": Append(new_df), "c": Upsert(new_df, ["key"])})

    store = reopen()
    assert collect_sorted_rows(store.read("a")) == [(1, None), (3, "new")]
    assert store.read("b").count() == 5
    assert collect_sorted_rows(store.read("c")) == [(1, None), (2, "old"), (3, "new")]
    assert (store.version, store.progress) == (2, {"step": 1})


def test_repeated_commits_leave_one_directory_per_bucket(table, reopen):
    rows = []
    for step in range(12):
        rows.append(((step % 5 - 1) * IDS_PER_RANGE // 2, f"step {step}"))
        new_df = table(rows[-1])
        reopen().commit({"a": Upsert(new_df, ["key"]), "b": Append(new_df, ["key"])})
        assert collect_sorted_rows(reopen().read("a")) == sorted(dict(rows).items())
    assert collect_sorted_rows(reopen().read("b")) == sorted(rows)
    assert len(reopen().paths("a")) == len(reopen().paths("b")) == 3


def test_sparse_changes_are_written_as_deltas_until_compaction(spark, table, reopen):
    expected = {
        key: ["first"] for key in range(0, 4 * IDS_PER_RANGE, IDS_PER_RANGE // 64)
    }
    reopen().commit(
        {"a": Upsert(table(*((key, "first") for key in expected)), ["key"])}
    )
    rows_written = []
    for step in range(8):
        keys = [
            bucket * IDS_PER_RANGE + offset * 64
            for bucket in range(4)
            for offset in (0, step + 1)
        ]
        rows = [(key, f"step {step}") for key in keys[step % 2 :]]
        old_paths = reopen().paths("a")
        if step % 3 == 2:
            reopen().commit({"a": Append(table(*rows), ["key"])})
        else:
            expected |= {key: [] for key in keys}
            replaced_keys_df = table(*((key, None) for key in keys))
            reopen().commit({"a": Upsert(table(*rows), ["key"], replaced_keys_df)})
        for key, text in rows:
            expected[key].append(text)
        assert collect_sorted_rows(reopen().read("a")) == [
            (k, text) for k in expected for text in expected[k]
        ]
        rows_written.append(
            spark.read.parquet(*set(reopen().paths("a")) - set(old_paths)).count()
        )
    assert (
        rows_written[:6] == [8, 8, 8, 8, 8, 7]
        and rows_written[6] > 250
        and rows_written[7] == 8
    )


def test_upsert_can_delete_keys_and_empty_table(table, reopen):
    reopen().commit({"a": Upsert(table((1, "old"), (2, "old")), ["key"])})
    for key, remaining_rows in ((1, [(2, "old")]), (2, [])):
        reopen().commit({"a": Upsert(table(), ["key"], replaced=table((key, None)))})
        assert collect_sorted_rows(reopen().read("a")) == remaining_rows


def test_expire_removes_only_superseded_directories_from_current_run(table, reopen):
    reopen().commit({"a": table((0, "earlier run"))})
    store, paths = reopen(), reopen().paths("a")
    for step in (1, 2, 3):
        store.commit({"a": table((step, "this run"))})
        paths += store.paths("a")
    store.expire()
    assert [Path(urlparse(path).path).exists() for path in paths] == [
        True,
        False,
        True,
        True,
    ]
    assert store.superseded() == paths[:1]
    assert collect_sorted_rows(reopen().read("a")) == [(3, "this run")]


def test_failed_commit_leaves_all_tables_unchanged(table, reopen):
    store = reopen()
    store.commit({"a": table((1, "old")), "b": table((1, "old"))}, step=1)
    failing_df = table((2, "new")).withColumn(
        "text", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit({"a": table((2, "new")), "b": failing_df}, step=2)
    for reader in (store, reopen()):
        assert (
            collect_sorted_rows(reader.read("a"))
            == collect_sorted_rows(reader.read("b"))
            == [(1, "old")]
        )
        assert reader.progress == {"step": 1}


def test_commit_from_stale_writer_is_rejected(table, reopen):
    stale_store = reopen()
    reopen().commit({"a": table((1, "first"))})
    with pytest.raises(FileExistsError):
        stale_store.commit({"a": table((1, "second"))})
    assert collect_sorted_rows(reopen().read("a")) == [(1, "first")]


def test_seed_does_not_overwrite_existing_tables(table, reopen):
    reopen().seed(a=table((1, "first")))
    reopen().seed(a=table((1, "second")))
    assert collect_sorted_rows(reopen().read("a")) == [(1, "first")]


def test_only_listed_partitions_are_overwritten_even_with_empty_input(spark, tmp_path):
    days = [date(2024, month, 1) for month in (1, 2, 3)]

    def overwrite(rows, partitions):
        df = create_literal_df(spark, rows, "day date, text string")
        return collect_sorted_rows(
            replace_partitions(df, str(tmp_path / "table"), "day", partitions)
        )

    overwrite([(day, "old") for day in days], days)
    assert overwrite([(days[1], "new")], days[1:]) == [
        (days[0], "old"),
        (days[1], "new"),
    ]
    assert overwrite([], days[:1]) == [(days[1], "new")]


def test_materialize_writes_to_configured_checkpoint_dir(spark, table):
    files = materialize(table((1, "kept"))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_discard_intermediates_preserves_committed_outputs(spark, table):
    store = Store(spark)
    intermediate_df = materialize(table((1, "kept")))
    store.commit({"a": intermediate_df})
    discard_intermediates(spark)
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )
    assert collect_sorted_rows(store.read("a")) == [(1, "kept")]


def test_staged_rows_are_invisible_until_commit_and_written_once(table, reopen):
    store = reopen()
    staged_df = store.stage("a", table((1, "new")))
    assert "a" not in reopen()
    store.commit({"a": staged_df})
    assert reopen().read("a").inputFiles() == staged_df.inputFiles()


def session_without_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_folder(master))


def test_local_mode_creates_default_shared_directory():
    assert Path(get_shared_folder(session_without_folder("local[8]"))).is_dir()
