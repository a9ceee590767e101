"""Tests with hand-computed results, to catch logic errors shared by a job and its reference SQL."""

from datetime import date, datetime

from churnledger.functions.scores import Scorecard
from churnledger.plans import (
    billing,
    orders,
    reports,
    revenue,
    risk,
    service,
    updates,
    views,
)
from tests.support import assert_same_rows, collect_sorted_rows, write_tables

MIDYEAR = date(2024, 6, 30)


def collect_in_order(df):
    return [tuple(row) for row in df.collect()]


def collect_by_customer(df, column):
    return [row[column] for row in df.orderBy("customer_id").collect()]


def test_kpi_snapshot_includes_failed_charges_unless_paid_only(spark, small_book):
    assert reports.kpi_snapshot(spark, small_book).first() == (
        7,
        33.33,
        5.17,
        57.14,
        28.57,
        233.84,
    )
    assert (
        reports.kpi_snapshot(spark, small_book, paid_only=True).first().total_revenue
        == 170.36
    )


def test_churn_reports_are_sorted_by_rate_descending(spark, small_book):
    assert collect_in_order(reports.churn_by_install_delay(spark, small_book)) == [
        ("3–5 days", 2, 100.0),
        ("0–2 days", 1, 0.0),
        ("6+ days", 3, 0.0),
    ]
    assert collect_in_order(reports.churn_by_ticket(spark, small_book)) == [
        (0, 2, 50.0),
        (1, 4, 25.0),
    ]
    assert collect_in_order(reports.churn_by_upsell(spark, small_book)) == [
        (1, 2, 50.0),
        (0, 4, 25.0),
    ]
    assert collect_in_order(reports.churn_driver_matrix(spark, small_book)) == [
        (0, 1, "3–5", 1, 100.0),
        (1, 0, "3–5", 1, 100.0),
        (0, 0, "6+", 1, 0.0),
        (1, 0, "6+", 2, 0.0),
        (1, 1, "0–2", 1, 0.0),
    ]


def test_revenue_reports(spark, small_book):
    assert collect_in_order(reports.monthly_revenue(spark, small_book)) == [
        ("2024-01", 119.45, 2),
        ("2024-02", 25.5, 1),
        ("2024-03", 88.89, 3),
    ]
    top_df = reports.top_lifetime_value(spark, small_book, limit=3)
    assert collect_in_order(top_df) == [(2, 86.98), (1, 75.96), (3, 25.5)]


def test_monthly_kpis_omit_months_without_payments(spark, small_book):
    assert collect_sorted_rows(views.monthly_kpis(spark, small_book)) == [
        ("2024-01", 81.47, 3, 2, 0),
        ("2024-02", 0.0, 1, 0, 0),
        ("2024-03", 88.89, 3, 3, 1),
    ]


def test_recent_tickets_use_60_day_lookback_with_no_upper_bound(spark, small_book):
    base_df = views.customer_base(spark, small_book, as_of=MIDYEAR)
    assert collect_by_customer(base_df, "tickets_60d") == [0, 0, 0, 2, 0, 0, 0]
    assert collect_by_customer(base_df, "avg_resolution_time_hours_60d")[2:4] == [
        None,
        12.75,
    ]
    assert collect_by_customer(base_df, "is_churned") == [0, 1, 1, 0, 0, 0, 0]


def test_early_tickets_cover_days_0_to_60_inclusive(spark, small_book):
    counts_df = service.early_ticket_counts(spark, small_book)
    assert collect_by_customer(counts_df, "tickets_first_60d") == [1, 0, 0, 0, 1, 0, 0]


def test_risk_score_treats_seven_day_delay_as_within_sla(spark, small_book):
    expected = [0.145957, 0.132964, 0.178726, 0.190002, 0.232961, 0.278885, None]
    assert (
        collect_by_customer(risk.churn_risk_score(spark, small_book), "churn_prob")
        == expected
    )


def test_risk_score_accepts_custom_scorecard(spark, small_book):
    scorecard = Scorecard(0, 0, 3, 10, 0, sla_days=5, ticket_days=61)
    scores_df = risk.churn_risk_score(spark, small_book, card=scorecard)
    assert collect_by_customer(scores_df, "churn_logit") == [2, 0, 1, 11, 11, 10, None]


def test_cancellation_window_of_exactly_30_days_is_ineligible(spark, small_book):
    windows_df = orders.cancellation_window(spark, small_book, window_end=MIDYEAR)
    assert collect_by_customer(windows_df, "max_days") == [181, 151, 122, 121, 107, 30]
    assert collect_by_customer(windows_df, "eligible") == [True] * 5 + [False]


def test_billing_includes_charges_on_cancellation_date_and_window_end(
    spark, small_book
):
    ledger_df = billing.billing_run(spark, small_book, window_end=MIDYEAR)
    assert collect_by_customer(ledger_df.groupBy("customer_id").count(), "count") == [
        7,
        2,
        2,
        5,
        4,
        2,
    ]
    assert collect_sorted_rows(ledger_df.where("customer_id IN (2, 6)")) == [
        (8, 2, date(2024, 1, 31), 43.49),
        (9, 2, date(2024, 3, 1), 43.49),
        (21, 6, date(2024, 5, 31), 35.0),
        (22, 6, MIDYEAR, 35.0),
    ]
    assert (
        billing.billing_run(
            spark, small_book, window_end=MIDYEAR, cycle_days=90
        ).count()
        == 10
    )


def test_payments_settle_oldest_charges_first(spark, small_book):
    aging_df = billing.arrears_aging(spark, small_book, as_of=MIDYEAR).where(
        "customer_id <= 3"
    )
    assert collect_sorted_rows(aging_df) == [
        (1, 227.88, date(2024, 1, 31), 37.98, 37.98, 37.98, 113.94),
        (3, 51.0, date(2024, 2, 29), 0.0, 0.0, 0.0, 51.0),
    ]


def test_mrr_movement_reconciles_month_over_month(spark, small_book):
    movement_df = revenue.mrr_movement(
        spark, small_book, window_start=date(2024, 2, 1), window_end=date(2024, 3, 31)
    )
    expected = [
        ("2024-02", 70.0, 25.5, 4.99, 0.0, 100.49, 74.99 / 70),
        ("2024-03", 100.49, 89.8, 2.99, 40.0, 153.28, 63.48 / 100.49),
    ]
    assert_same_rows(movement_df.collect(), expected)


def test_payment_can_be_recognized_across_three_months(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, payments="1,1,2025-01-31,60.00,paid,2025-01-31T09:00"
    )
    assert collect_sorted_rows(revenue.recognized_revenue(spark, input_dir)) == [
        ("2025-01", 60.0, 2.0, 58.0),
        ("2025-02", 0.0, 56.0, 2.0),
        ("2025-03", 0.0, 2.0, 0.0),
    ]


def test_install_delays_are_rounded_half_to_even_and_clamped(spark, tmp_path):
    delays = ["-2.0", "6.5", "7.5", "30.5", ""]
    signups = "\n".join(
        f"{n},2024-01-01,,,,,,2,{delay}" for n, delay in enumerate(delays)
    )
    sla_df = service.installation_sla(spark, write_tables(tmp_path, signups=signups))
    assert collect_by_customer(sla_df, "installation_delay_days") == [0, 6, 8, 30, None]
    assert collect_by_customer(sla_df, "over_sla_flag") == [
        False,
        False,
        True,
        True,
        None,
    ]


def test_history_skips_noop_changes_and_opens_new_version_after_delete(spark, tmp_path):
    changes = """
        6,1,1,2024-01-01T00:00,False,2024-01-01,30.00,active,
        1,1,1,2024-01-01T00:00,False,2024-01-01,99.00,active,
        2,1,1,2024-02-01T00:00,False,2024-02-01,30.00,active,
        3,1,1,2024-03-01T00:00,True,,,,
        4,1,1,2024-04-01T00:00,False,2024-01-01,30.00,active,
        5,1,1,2024-05-01T00:00,False,2024-01-01,,active,
    """
    input_dir = write_tables(tmp_path, subscription_changes=changes)
    history_df = updates.subscription_history(spark, input_dir)
    assert collect_sorted_rows(
        history_df.select("version", "valid_from", "valid_to", "monthly_fee")
    ) == [
        (1, datetime(2024, 1, 1), datetime(2024, 3, 1), 30.0),
        (2, datetime(2024, 4, 1), datetime(2024, 5, 1), 30.0),
        (3, datetime(2024, 5, 1), None, None),
    ]
