"""Test that driver memory, task size and disk usage stay bounded as tables grow.

Thresholds are lowered so that small tables get the same query plans as large ones.
"""

import math
import re
from pathlib import Path

import pytest

from churnledger import Tables
from churnledger.operators import intervals, skew
from churnledger.operators.views import build_bucketed_views
from churnledger.plans import (
    book,
    learning,
    service,
    views,
)
from tests.support import (
    assert_rows,
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    write_tables,
)

NUM_TASKS = 5


@pytest.fixture
def in_small_tasks(spark, awkward_data, settings, written_plans):
    """Provide a job runner that limits task size so payments span NUM_TASKS tasks.

    The runner returns the job's result and its physical plans with expression IDs removed.
    """

    def run_job(job, **options):
        payment_count = Tables.from_folder(spark, awkward_data).payments.count()
        settings("spark.sql.shuffle.partitions", "2")
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")
        settings(skew.TASK_ROWS_SETTING, str(math.ceil(payment_count / NUM_TASKS)))
        df = job(spark, awkward_data, **options)
        return df, re.sub(r"#\d+L?", "", "\n".join([*written_plans, physical_plan(df)]))

    return run_job


@pytest.fixture
def with_large_account(spark, awkward_data, settings, tiny_shares, written_plans):
    """Like `in_small_tasks`, but the largest account's payments alone span NUM_TASKS tasks."""

    def run_job(job):
        counts_df = (
            Tables.from_folder(spark, awkward_data)
            .payments.groupBy("customer_id")
            .count()
        )
        max_payments = max(payment_count for _, payment_count in counts_df.collect())
        settings("spark.sql.shuffle.partitions", "2")
        settings(skew.TASK_ROWS_SETTING, str(max_payments // NUM_TASKS))
        df = job(spark, awkward_data)
        return df, "\n".join([*written_plans, physical_plan(df)])

    return run_job


def get_shuffle_partition_counts(key, plans):
    """Return the partition counts of shuffles on `key` that AQE cannot coalesce."""
    matches = re.findall(
        rf"hashpartitioning\({key}#\d+L?, (\d+)\), REPARTITION_BY_NUM", plans
    )
    return [int(count) for count in matches]


def write_synthetic_dataset(folder, customers, payers):
    """Write `customers` synthetic customers and one payment per customer ID entry in `payers`."""
    return write_tables(
        folder,
        customers="\n".join(
            f"{n},2025-01-01,Madrid,25-34,Web,24" for n in range(customers)
        ),
        payments="\n".join(
            f"{n},{payer},2025-{n % 12 + 1:02}-15,30.00,paid,2026-01-01T00:00"
            for n, payer in enumerate(payers)
        ),
        price_rules="Madrid,region,0.00",
    )


def test_book_build_does_not_broadcast_customers(
    spark, sample_data, settings, written_plans
):
    signups_bytes = Path(sample_data, "signups.parquet").stat().st_size
    settings("spark.sql.autoBroadcastJoinThreshold", str(2 * signups_bytes))
    book.build_and_report_book(spark, sample_data, database="unbroadcast_book")
    build_plans = "\n".join(plan for plan in written_plans if "_editions." not in plan)
    assert "SortMergeJoin [customer_id" in build_plans
    assert "BroadcastHashJoin [customer_id" not in build_plans


def test_only_billing_cycles_overlapping_a_ticket_are_binned(run, monkeypatch):
    cycle_counts = []
    original_join = intervals.overlap_join

    def spy_overlap_join(tickets_df, cycles_df, keys):
        cycle_counts.append(cycles_df.count())
        return original_join(tickets_df, cycles_df, keys)

    monkeypatch.setattr(intervals, "overlap_join", spy_overlap_join)
    credits_df = run(
        service.charge_credits,
        subscriptions="1,1,2025-01-01,30.00,active,\n2,2,2025-01-01,30.00,active,",
        support_tickets="1,1,2025-01-30,Billing,True,24\n2,1,2025-04-01,Billing,True,12",
    )
    assert_rows(credits_df, "1,2025-01-01,1,24,24,1\n1,2025-04-01,1,12,12,0.5")
    assert cycle_counts == [2]


def test_payment_failure_model_bounds_task_size(spark, awkward_data, in_small_tasks):
    expected = collect_sorted_rows(learning.payment_failure_model(spark, awkward_data))
    scored_df, plans = in_small_tasks(learning.payment_failure_model)
    assert f"hashpartitioning(customer_id, {NUM_TASKS})" in plans
    assert f"hashpartitioning(customer_id, payment_date, {NUM_TASKS})" in plans
    assert collect_sorted_rows(scored_df) == expected


def test_forecast_bounds_task_size(spark, awkward_data, in_small_tasks):
    expected = learning.revenue_forecast(spark, awkward_data).collect()
    forecast_df, plans = in_small_tasks(learning.revenue_forecast)
    assert f"hashpartitioning(customer_id, {NUM_TASKS})" in plans
    assert_same_rows(forecast_df.collect(), expected)


def test_forecast_bounds_task_size_for_skewed_account(
    spark, awkward_data, with_large_account
):
    expected = learning.revenue_forecast(spark, awkward_data).collect()
    forecast_df, plans = with_large_account(learning.revenue_forecast)
    assert (
        max(get_shuffle_partition_counts("payment_id", plans), default=0) >= NUM_TASKS
    )
    assert_same_rows(forecast_df.collect(), expected)


def test_forecast_bounds_task_size_for_many_customers_with_few_payments(
    spark, settings, written_plans, tmp_path
):
    folder = write_synthetic_dataset(
        tmp_path, customers=100 * NUM_TASKS, payers=range(60)
    )
    expected = learning.revenue_forecast(spark, folder).collect()
    settings("spark.sql.shuffle.partitions", "2")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings(skew.TASK_ROWS_SETTING, "100")
    forecast = learning.revenue_forecast(spark, folder).collect()
    partition_counts = re.findall(
        r"hashpartitioning\(customer_id#\d+L, (\d+)\)", written_plans[-1]
    )
    assert partition_counts == [str(NUM_TASKS)] * 2
    assert [row.actual_revenue for row in forecast] == [150.0] * 3
    assert_same_rows(forecast, expected)


def test_large_views_are_exported_without_shuffling_source_tables(
    spark, awkward_data, in_small_tasks, tiny_shares, tmp_path
):
    def read_exported_lines(folder):
        files = [
            (file.parent.name, file.read_bytes())
            for file in folder.glob("*.csv/part-*")
        ]
        parsed = [(view, *content.split(b"\n")[:-1]) for view, content in files]
        return sorted(
            (view, header, line) for view, header, *lines in parsed for line in lines
        )

    small_dir = tmp_path / "small"
    large_dir = tmp_path / "large"
    expected = collect_sorted_rows(
        views.export_closing_views(spark, awkward_data, output_dir=str(small_dir))
    )
    totals_df, plans = in_small_tasks(
        views.export_closing_views, output_dir=str(large_dir)
    )
    assert re.findall(r"intermediate_\w+\[payment_id.*Bucketed: (\w+)", plans) == [
        "true"
    ]
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n\W*(\w+)", plans)
    assert plans.count("Bucketed: true") == 9 and set(shuffle_inputs) == {
        "HashAggregate"
    }
    assert collect_sorted_rows(totals_df) == expected
    assert read_exported_lines(large_dir) == read_exported_lines(small_dir) != []
    assert "intermediate_" not in physical_plan(spark.table("v_payments_enriched"))


def test_customer_bucketing_is_preserved_with_more_shuffle_partitions(
    spark, awkward_data, settings
):
    tables = Tables.from_folder(spark, awkward_data)
    cores = spark.sparkContext.defaultParallelism
    settings("spark.sql.shuffle.partitions", str(3 * cores))
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings(skew.TASK_ROWS_SETTING, str(tables.payments.count() // (2 * cores)))
    plan = physical_plan(build_bucketed_views(tables)["v_customer_base"])
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n\W*(\w+)", plan)
    assert plan.count("Bucketed: true") == 3 and set(shuffle_inputs) == {
        "HashAggregate"
    }
