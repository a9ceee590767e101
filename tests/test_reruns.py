"""Tests for jobs that persist tables: their output and their behavior on rerun or restart."""

import os
from datetime import date
from pathlib import Path

import pytest

from churnledger.plans import (
    billing,
    book,
    churn,
    marketing,
    orders,
    report_pack,
    reports,
    updates,
)
from churnledger.sources.csv_files import read_csv
from churnledger.sources.schemas import SchemaError
from churnledger.sources.store import RANGE_BITS, Store
from churnledger.sources.tables import Tables
from churnledger.streaming import jobs as streams
from tests.datasets import PRICE_RULES, SMALL_DATASET
from tests.support import (
    derive_tables,
    connect_duckdb,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def out(tmp_path):
    """Return a relative output path containing a space, as a user might pass on the CLI."""
    return os.path.relpath(tmp_path / "job output")


@pytest.fixture
def stored(spark, out):
    return lambda name: Store(spark, out).read(name)


@pytest.mark.parametrize(
    "job, tables",
    [
        (orders.onboard_signups, ["customers", "subscriptions", "quarantine"]),
        (orders.book_addon_orders, ["upsells", "quarantine"]),
        (orders.apply_cancellations, ["subscriptions", "quarantine"]),
        (updates.merge_subscription_changes, ["subscriptions"]),
        (updates.merge_payment_files, ["payments", "quarantine"]),
        (updates.refresh_monthly_kpis, ["monthly_kpis", "change_log"]),
        (billing.billing_run, ["ledger"]),
        (marketing.next_best_addon, ["pair_shares"]),
    ],
)
def test_rerun_is_idempotent(spark, awkward_data, out, stored, job, tables):
    job(spark, awkward_data, output_dir=out)
    first_run = [collect_sorted_rows(stored(name)) for name in tables]
    job(spark, awkward_data, output_dir=out)
    assert all(first_run)
    assert [collect_sorted_rows(stored(name)) for name in tables] == first_run


def test_onboarding_inserts_new_customers_and_unquarantines_corrected(
    spark, tmp_path, out, stored
):
    signups = """
        1,2024-02-01,Madrid,55+,Web,24,30.00,1,1.0
        8,2024-02-01,Madrid,55+,Web,24,30.00,1,1.0
        9,2024-02-01,madrid,55+,Web,24,30.00,1,1.0
        10,,Madrid,55+,Web,24,30.00,1,1.0
    """
    input_dir = write_tables(tmp_path / "first", **SMALL_DATASET, signups=signups)
    orders.onboard_signups(spark, input_dir, output_dir=out)
    *existing, inserted = collect_sorted_rows(stored("subscriptions"))
    assert existing == collect_sorted_rows(
        Tables.from_folder(spark, input_dir).subscriptions
    )
    assert inserted == (8, 8, date(2024, 2, 1), 32, "active", None)
    rejected_df = stored("quarantine").select("customer_id", "reason")
    assert collect_sorted_rows(rejected_df) == [(9, "unpriced"), (10, "undated")]

    corrected = "9,2024-02-01,Madrid,55+,Web,24,30.00,1,1.0"
    input_dir = write_tables(
        tmp_path / "second", signups=corrected, price_rules=PRICE_RULES
    )
    orders.onboard_signups(spark, input_dir, output_dir=out)
    assert stored("customers").count() == 9
    assert collect_sorted_rows(stored("quarantine").select("customer_id")) == [(10,)]


def test_booked_orders_get_new_ids_and_same_outcomes_on_rerun(
    spark, awkward_data, out, stored
):
    outcomes = collect_sorted_rows(
        orders.book_addon_orders(spark, awkward_data, output_dir=out)
    )
    assert (
        collect_sorted_rows(
            orders.book_addon_orders(spark, awkward_data, output_dir=out)
        )
        == outcomes
    )

    booked_ids = [row[0] for row in outcomes if row[-1] == "booked"]
    [(max_id,)] = (
        connect_duckdb(awkward_data)
        .sql("SELECT max(upsell_id) FROM upsells")
        .fetchall()
    )
    inserted = stored("upsells").where("order_id IS NOT NULL").collect()
    assert sorted(row.order_id for row in inserted) == booked_ids
    assert sorted(row.upsell_id - max_id for row in inserted) == list(
        range(1, len(booked_ids) + 1)
    )
    assert stored("quarantine").count() == len(outcomes) - len(booked_ids)


def test_rejected_cancellations_are_quarantined_with_reason_and_note(
    spark, tmp_path, out, stored
):
    requests = """
        1,1,1.5,too far
        2,1,0.5,
        3,1,0.1,again
        4,2,0.5,ended
        5,6,0.5,too new
        6,7,0.5,no contract
    """
    input_dir = write_tables(
        tmp_path / "in", **SMALL_DATASET, cancellation_requests=requests
    )
    midyear = date(2024, 6, 30)
    updated_df = orders.apply_cancellations(
        spark, input_dir, output_dir=out, window_end=midyear
    )
    assert collect_sorted_rows(updated_df.where("request_id IS NOT NULL")) == [
        (1, 1, date(2024, 1, 1), 30.0, "cancelled", date(2024, 4, 15), 2)
    ]
    assert collect_sorted_rows(
        stored("quarantine").select("request_id", "reason", "note")
    ) == [
        (1, "bad_fraction", "too far"),
        (3, "superseded", "again"),
        (4, "already_cancelled", "ended"),
        (5, "no_window", "too new"),
        (6, "no_subscription", "no contract"),
    ]


def test_small_merge_rewrites_only_affected_bucket(spark, tmp_path, out):
    subscriptions = "\n".join(f"{n << RANGE_BITS},{n},,30.00,," for n in range(4))
    bucket_paths = []
    for name, change in (
        ("none", ""),
        ("one", "1,0,0,2024-01-01T00:00,False,,40.00,,"),
    ):
        tables = {"subscriptions": subscriptions, "subscription_changes": change}
        input_dir = write_tables(tmp_path / name, **tables)
        merged_df = updates.merge_subscription_changes(spark, input_dir, output_dir=out)
        bucket_paths.append(set(Store(spark, out).paths("subscriptions")))
    assert (len(bucket_paths[0] & bucket_paths[1]), len(bucket_paths[1])) == (3, 4)
    assert [row[3] for row in collect_sorted_rows(merged_df)] == [40, 30, 30, 30]


@pytest.mark.parametrize(
    "job, table, column",
    [
        (reports.kpi_snapshot, "subscriptions", "cancellation_date"),
        (streams.stream_dunning_state, "payments", "payment_status"),
        (streams.stream_failure_rate_windows, "payments", "booked_at"),
    ],
)
def test_missing_column_raises_instead_of_reading_nulls(
    spark, small_book, tmp_path, job, table, column
):
    queries = {table: f"SELECT * EXCLUDE ({column}) FROM {table}"}
    with pytest.raises(SchemaError, match=f"{table}: {column} missing"):
        job(spark, derive_tables(small_book, tmp_path / "the input", **queries))


def test_schema_is_validated_on_non_local_file_systems(
    spark, small_book, tmp_path, settings
):
    query = "SELECT * EXCLUDE (amount) FROM payments"
    input_dir = derive_tables(small_book, tmp_path, payments=query)
    settings("fs.viewfs.mounttable.remote.link./data", f"file://{input_dir}")
    tables = Tables.from_folder(spark, "viewfs://remote/data")
    assert tables.customers.count() == 7
    with pytest.raises(SchemaError, match="payments: amount missing"):
        tables["payments"]


def test_single_month_snapshot_overwrites_only_its_partition(
    spark, small_book, tmp_path, out
):
    before = collect_sorted_rows(
        churn.monthly_churn_snapshots(spark, small_book, output_dir=out)
    )
    subset_dir = derive_tables(
        small_book, tmp_path / "in", subscriptions="FROM subscriptions LIMIT 1"
    )
    march = date(2024, 3, 31)
    after_df = churn.monthly_churn_snapshots(
        spark, subset_dir, output_dir=out, first_month=march, last_month=march
    )
    assert (
        collect_sorted_rows(after_df)
        == [row for row in before if row[1] != march or row[0] == 1]
        != before
    )


def test_rerunning_completed_report_pack_rebuilds_reports(
    spark, small_book, empty_data, out
):
    for input_dir, num_customers in ((small_book, 7), (empty_data, 0)):
        manifest_df = report_pack.run_report_pack(
            spark, input_dir, output_dir=out, names=["kpi_snapshot"]
        )
        assert collect_sorted_rows(manifest_df) == [("kpi_snapshot", 1, num_customers)]


def test_book_build_assigns_ids_publishes_exports_and_is_idempotent(
    spark, awkward_data, out
):
    def build_and_collect():
        book.build_book_from_orders(
            spark, awkward_data, output_dir=out, database="built"
        )
        return {
            name: collect_sorted_rows(spark.table(f"built.{name}"))
            for name in book.BOOK_TABLES
        }

    tables = build_and_collect()
    assert build_and_collect() == tables
    for name in ("upsells", "charges"):
        ids, customer_ids, *_ = zip(*tables[name])
        assert list(ids) == list(range(1, len(ids) + 1)) and list(
            customer_ids
        ) == sorted(customer_ids)

    summary = spark.table("built.summary").first()
    for name, rows in tables.items():
        export_df = read_csv(
            spark, f"{out}/{name}.csv", spark.table(f"built.{name}").schema
        )
        assert len(export_df.collect()) == summary[name] == len(rows)
    adopter_ids = {row[1] for row in tables["upsells"]}
    assert summary.upsell_adopters == len(adopter_ids) / summary.customers
