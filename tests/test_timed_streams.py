"""Tests for event-time streams: exact time boundaries, bounded state, restarts and duplicates.

All payments and amendments are synthetic test data.
"""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from churnledger import Tables
from churnledger.operators.customers import sum_addon_fees
from churnledger.sources.store import Store
from churnledger.streaming import daily_close, fee_changes, missed_charges
from churnledger.streaming.feeds import read_file_stream
from tests.support import (
    make_arrow_table,
    assert_rows,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings("spark.sql.shuffle.partitions", "2")


class LiveFeeds:
    """Landing directories for a streaming query that is restarted after each batch of files."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def stream(self, table_name):
        (self.folder / table_name).mkdir(exist_ok=True)
        return read_file_stream(self.spark, str(self.folder / table_name), table_name)

    def land(self, updater, **tables):
        """Write one new file per table, run the query and return state row counts by operator."""
        for name, csv_text in tables.items():
            landing_dir = self.folder / name
            file_index = len(list(landing_dir.iterdir()))
            pq.write_table(
                make_arrow_table(name, csv_text), landing_dir / f"{file_index}.parquet"
            )
        query = updater.start(self.store, availableNow=True)
        query.awaitTermination()
        operators = query.lastProgress.stateOperators
        return sorted(
            (operator.operatorName, operator.numRowsTotal) for operator in operators
        )

    @property
    def store(self):
        return Store(self.spark, str(self.folder / "out"))


@pytest.fixture
def live(spark, tmp_path):
    return LiveFeeds(spark, tmp_path)


def test_day_closes_once_at_exact_cutoff_and_is_evicted_from_state(live):
    updater = daily_close.build_daily_close_updater(live.stream("payments"))
    on_time = """
        1,5,2025-03-27,10.00,paid,2025-03-20T08:00
        2,5,2025-03-27,20.00,failed,2025-03-30T02:30
        3,5,2025-03-27,1.00,paid,2025-03-30T23:59:59.999999
    """
    live.land(updater, payments=on_time)
    assert live.store.read("closed_days").isEmpty()

    same_timestamp = "4,5,2025-03-27,2.00,paid,2025-03-30T23:59:59.999999"
    state_counts = live.land(
        updater, payments=f"{on_time}{same_timestamp}\n5,,,3.00,,2025-03-31T00:00"
    )
    assert state_counts == [("dedupe", 0), ("dedupe", 1), ("stateStoreSave", 0)]
    closed_paths = live.store.paths("closed_days")

    live.land(updater, payments=f"{on_time}6,5,2025-03-27,4.00,paid,2025-03-31T00:00")
    assert_rows(live.store.read("closed_days"), "2025-03-27,4,3,13.00")
    assert live.store.paths("closed_days")[: len(closed_paths)] == closed_paths
    assert_rows(
        live.store.read("set_aside").select("payment_id", "reason"), "5,undated\n6,late"
    )


def test_missed_charge_triggers_alert_and_records_late_payment(spark, live, tmp_path):
    subscriptions = "\n".join(f"{n},{n},2025-12-01,,,2025-12-30" for n in (1, 2, 3))
    tables = Tables.from_folder(
        spark, write_tables(tmp_path / "in", subscriptions=subscriptions)
    )
    calendar = missed_charges.BillingCalendar()
    dues_dir = tmp_path / "dues"
    dues_dir.mkdir()
    dues_df = calendar.dues(tables.subscriptions)
    streams = live.stream("payments"), spark.readStream.schema(dues_df.schema).parquet(
        str(dues_dir)
    )
    updater = missed_charges.build_missed_charges_updater(
        *streams, tables.subscriptions, calendar, lanes=1
    )

    live.land(updater, payments="1,1,2025-12-01,,failed,2025-11-20T00:00")
    dues_df.write.parquet(str(dues_dir), mode="append")
    live.land(updater, payments="2,2,2025-12-08,,paid,2025-12-08T23:59:59.999999")
    assert live.store.read("alerts").isEmpty()
    [state_row] = (
        spark.read.format("statestore").load(f"{live.store.root}/_checkpoint").collect()
    )
    assert state_row.value.groupState.customers == (3).to_bytes(8, "little")

    assert [
        count for _, count in live.land(updater, payments="3,,,,,2025-12-09T00:00")
    ] == [0]
    assert_rows(live.store.read("alerts"), "3,2025-12-01,2025-12-09T00:00,")

    late_payments = """
        4,3,2025-12-09,,paid,2025-12-10T00:00
        5,2,2025-12-02,,paid,2025-12-11T00:00
        6,3,2025-12-08,,paid,2025-12-12T00:00:00.000001
        7,3,2025-12-01,,paid,2025-12-13T00:00
    """
    live.land(updater, payments=late_payments)
    resolved_alert = "3,2025-12-01,2025-12-09T00:00,2025-12-12T00:00:00.000001"
    assert_rows(live.store.read("alerts"), resolved_alert)


def test_fee_changes_expire_on_payment_event_time_regardless_of_stream_lag(
    spark, live, small_book
):
    streams = live.stream("subscription_changes"), live.stream("payments")
    fees_df = sum_addon_fees(Tables.from_folder(spark, small_book).upsells)
    updater = fee_changes.build_fee_changes_updater(
        *streams, fees_df, large_accounts=[2], lanes=3
    )

    def make_change(change_id, day, fee):
        return f"{change_id},2,2,{day}T18:00,False,,{fee},,"

    def collect_outcomes():
        stored_df = live.store.read("fee_changes")
        return collect_sorted_rows(
            stored_df.select("change_id", "payment_id", fee_changes.billing_status())
        )

    changes = "\n".join(
        [make_change(1, "2025-01-01", 30), make_change(2, "2025-01-01", 31)]
    )
    payments = """
        1,2,2025-01-02,34.49,paid,2025-01-01T23:59:59
        9,2,2025-01-02,33.49,paid,2025-01-02T00:00
        2,2,2025-02-01,34.49,paid,2025-02-01T00:00
        8,2,2025-01-31,33.49,failed,2025-04-01T23:59:59.999999
    """
    live.land(updater, subscription_changes=changes, payments=payments)
    assert collect_outcomes() == [(1, 8, "billed"), (2, None, "pending")]

    late_payment = "3,2,2025-01-09,34.49,paid,2025-04-02T00:00"
    live.land(updater, subscription_changes=changes, payments=late_payment)
    assert collect_outcomes()[1] == (2, None, "unbilled")

    lagging_changes = [
        make_change(3, "2025-01-01", 31),
        make_change(4, "2025-01-02", 31),
        make_change(5, "2026-01-01", 1),
    ]
    batch = {
        "subscription_changes": "\n".join(lagging_changes),
        "payments": "4,,,,,2026-01-01T00:00",
    }
    state_counts = live.land(updater, **batch)
    assert collect_outcomes()[2:] == [
        (3, None, "unbilled"),
        (4, 2, "billed"),
        (5, None, "pending"),
    ]
    assert collect_sorted_rows(live.store.read("unbilled").select("change_id")) == [
        (2,),
        (3,),
    ]
    assert state_counts == []
    assert collect_sorted_rows(live.store.read("open_changes").select("change_id")) == [
        (5,)
    ]
    assert collect_sorted_rows(live.store.read("held_charges")) == []


def test_buffers_only_payments_that_could_match_later_change(spark, live, empty_data):
    streams = live.stream("subscription_changes"), live.stream("payments")
    fees_df = sum_addon_fees(Tables.from_folder(spark, empty_data).upsells)
    changes = "1,2,2,2025-01-01T18:00,False,,30,,\n2,3,3,2025-01-20T08:00,True,,,,"
    payments = """
        1,2,2025-01-05,30,paid,2025-01-05T09:00
        2,4,2025-01-20,30,paid,2025-01-21T09:00
        3,4,2025-01-21,30,paid,2025-01-21T09:00
        4,4,2025-01-21,30,failed,2025-01-21T10:00
        5,4,2025-01-22,30,refunded,2025-01-22T09:00
    """
    updater = fee_changes.build_fee_changes_updater(*streams, fees_df)
    assert live.land(updater, subscription_changes=changes, payments=payments) == []
    assert collect_sorted_rows(
        live.store.read("held_charges").select("payment_id")
    ) == [(3,)]
    assert_rows(live.store.read("fee_changes"), "1,2,30,2025-01-01,1,False")


def test_payment_matches_multiple_charges_when_grace_period_exceeds_cycle(
    spark, tmp_path
):
    inputs = {
        "subscriptions": "1,1,2025-01-01,,,",
        "payments": "1,1,2025-01-09,,,2025-01-09T00:00",
    }
    tables = Tables.from_folder(spark, write_tables(tmp_path, **inputs))
    calendar = missed_charges.BillingCalendar(
        date(2025, 1, 7), cycle_days=2, grace_days=6
    )
    matched_df = calendar.answered(tables.payments, tables.subscriptions)
    assert_rows(matched_df, "1,2025-01-03\n1,2025-01-05\n1,2025-01-07")
