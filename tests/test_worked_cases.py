"""Boundary-case tests for each job, with hand-computed expected results.

All customers and payments are synthetic test data.
"""

from datetime import date

import pytest

from churnledger.plans import (
    billing,
    churn,
    learning,
    marketing,
    orders,
    reports,
    revenue,
    service,
    views,
)
from tests.datasets import PRICE_RULES
from tests.support import assert_rows, write_tables


def test_enriched_payments_use_current_state_and_keep_unmatched_rows(spark, small_book):
    enriched_df = views.payments_enriched(spark, small_book).where(
        "payment_id IN (2, 3, 7)"
    )
    expected = """
        2,1,2024-01-31,37.98,failed,Madrid,25-34,Web,24,1,30,active,,0
        3,2,2024-01-31,43.49,paid,Andalucía,35-44,Phone,36,2,40,cancelled,2024-03-01,1
        7,99,2024-03-05,25.5,paid,,,,,,,,,0
    """
    assert_rows(enriched_df, expected)


def test_row_counts_and_dataset_summary(spark, small_book):
    counts = "customers,7 subscriptions,6 installations,6 support_tickets,6 upsells,3 payments,7"
    assert_rows(reports.table_row_counts(spark, small_book), counts.replace(" ", "\n"))
    summary = f"7,6,6,6,3,7,{2 / 6},{31 / 6},{4 / 7},{2 / 7}"
    assert_rows(reports.dataset_summary(spark, small_book), summary)


def test_total_fee_is_null_without_subscription(spark, small_book):
    fees_df = billing.total_monthly_fee(spark, small_book).where(
        "customer_id IN (1, 3, 7)"
    )
    assert_rows(fees_df, "1,7.98,1,37.98\n3,0,0,25.5\n7,0,0,")
    addons_df = billing.upsell_fee_rollup(spark, small_book).where(
        "customer_id IN (2, 7)"
    )
    assert_rows(addons_df, "2,3.49,1\n7,0,0")


INSTALLATIONS = """
    1,1,,,-24,,True
    2,2,,,0,,False
    3,3,,,6,,
    4,4,,,12,,True
    5,5,,,36,,False
    6,6,,,,,
"""


def test_install_success_is_clamped_at_both_ends(run):
    scores_df = run(service.install_success_score, installations=INSTALLATIONS)
    assert_rows(scores_df, "1,1,0.97\n2,2,0.95\n3,3,0.85\n4,4,0.75\n5,5,0.75\n6,6,")


def test_ticket_probability_is_clamped_but_intensity_is_not(run):
    scores_df = run(service.ticket_propensity, installations=INSTALLATIONS)
    assert_rows(
        scores_df, "1,1,0.05,-1\n2,2,0.4,1\n3,3,,1.5\n4,4,0.37,2\n5,5,0.75,4\n6,6,,"
    )


SIGNUPS = """
    1,,Madrid,,Partner,,30.00,,
    1,,Madrid,,Partner,,30.00,,
    2,,Galicia,,Web,,20.89,,
    3,,Madrid,,Web,,67.91,,
    4,, ANDALUCIA,,Web,,30.00,,
    5,, ANDALUCIA,,Madrid,,30.00,,
"""


def test_fees_are_adjusted_clamped_and_null_without_matching_rule(run):
    quotes_df = run(
        orders.price_subscriptions, signups=SIGNUPS, price_rules=PRICE_RULES
    )
    assert_rows(
        quotes_df.select("customer_id", "monthly_fee"), "1,33.3\n2,19.9\n3,69.9\n4,\n5,"
    )


def test_unpriced_labels_get_suggestions_from_same_rule_type(run):
    labels_df = run(orders.unpriced_labels, signups=SIGNUPS, price_rules=PRICE_RULES)
    assert_rows(labels_df, "region, ANDALUCIA,2,Andalucía\nchannel,Madrid,1,")


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_prices_all_orders_with_large_rule_table(
    run, settings, tiny_shares, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rules = "\n".join(f"zone {n},region,{n % 1000 / 100}" for n in range(20_000))
    zones = [19_999] * 100 + list(range(0, 20_000, 97))
    signups = "\n".join(
        f"{n},,zone {zone},,Web,,30.00,," for n, zone in enumerate(zones)
    )
    quotes_df = run(
        orders.price_subscriptions, signups=signups, price_rules=rules + PRICE_RULES
    )
    expected = "\n".join(
        f"{n},{29.5 + zone % 1000 / 100}" for n, zone in enumerate(zones)
    )
    assert_rows(quotes_df.select("customer_id", "monthly_fee"), expected)


def test_discounts_ignore_surcharges_and_unlisted_addons(run):
    upsells = """
        1,1,Indoor Camera,2024-01-01,3.99
        1,1,Indoor Camera,2024-01-01,3.99
        2,2,Indoor Camera,2024-01-31,0.00
        3,3,Indoor Camera,2024-01-15,6.00
        4,4,Moat,2024-01-15,1.00
    """
    discounts_df = run(
        marketing.addon_discounts, upsells=upsells, price_rules=PRICE_RULES
    )
    assert_rows(discounts_df, f"2024-01,Indoor Camera,3,2,1,5.99,{5.99 / 14.97}")


def test_reconciliation_reports_first_matching_issue(run):
    issues_df = run(
        billing.billing_reconciliation,
        subscriptions="1,1,2025-09-01,30.00,,\n2,2,2025-11-01,,,2025-12-01",
        upsells="1,1,,2025-12-31,5.00",
        payments="""
            1,1,2025-09-01,35.00,paid
            1,1,2025-09-01,35.00,paid
            2,1,2025-10-01,35.00,failed
            3,1,2025-10-01,35.00,paid
            4,1,2025-10-31,34.99,paid
            5,1,2025-11-30,35.00,PAID
            6,1,2025-12-30,35.00,failed
            7,1,2025-12-31,35.00,paid
            8,2,2025-11-01,20.00,paid
        """,
    )
    expected = """
        1,2025-10-01,multiple,35,2,70
        1,2025-10-31,wrong_amount,35,1,34.99
        1,2025-11-30,missing,35,0,
        1,2025-12-31,unexpected,,1,35
        2,2025-11-01,wrong_amount,,1,20
        2,2025-12-01,missing,,0,
    """
    assert_rows(issues_df, expected)


def test_statement_90_day_window_spans_89_preceding_days_and_same_day_rows(run):
    payments = """
        2,1,2024-01-01,10.00,paid
        1,1,2024-01-02,20.00,paid
        1,1,2024-01-02,20.00,paid
        3,1,2024-03-30,5.00,failed
        4,1,2024-03-31,,paid
        5,1,2024-03-31,1.00,paid
        6,1,,7.00,paid
    """
    expected = """
        2,1,2024-01-01,1,10,10,10
        1,1,2024-01-02,2,20,30,30
        3,1,2024-03-30,3,0,30,30
        4,1,2024-03-31,4,0,30,21
        5,1,2024-03-31,5,1,31,21
    """
    assert_rows(run(billing.account_statements, payments), expected)


def test_payments_join_terms_as_of_end_of_day(run):
    terms_df = run(
        billing.payments_as_of_terms,
        subscriptions="1,1,2024-01-01,30.00,active,",
        subscription_changes="""
            8,1,1,2024-02-01T23:59,False,,41.00,paused,
            7,1,1,2024-02-01T23:59,False,,40.00,active,
            3,1,1,2024-03-01T00:00,True,,50.00,active,
        """,
        payments="1,1,2024-01-31,,\n2,1,2024-02-01,,\n3,1,2024-03-01,,\n4,1,,,\n5,2,2024-03-01,,",
    )
    expected = """
        1,1,2024-01-31,stored,,30,active
        2,1,2024-02-01,change,8,41,paused
        3,1,2024-03-01,deleted,3,,
        4,1,,stored,,30,active
        5,2,2024-03-01,none,,,
    """
    assert_rows(terms_df, expected)


FAILED_PAYMENT_CASES = """
    1,1,2024-01-01,10.00,failed
    2,1,2024-01-02,10.00,pending
    3,1,2024-01-02,10.00,failed
    4,1,2024-01-03,11.00,paid
    5,1,2024-01-16,10.00,failed
    6,1,2024-01-16,10.00,paid
    7,1,2024-01-16,10.00,failed
    7,1,2024-01-16,10.00,failed
    8,1,2024-09-01,,failed
"""


def test_streaks_ignore_other_statuses_and_require_two_failures(run):
    expected = (
        "1,1,2024-01-01,2024-01-02,2,20,False\n7,1,2024-01-16,2024-09-01,2,10,True"
    )
    assert_rows(run(billing.failed_payment_streaks, FAILED_PAYMENT_CASES), expected)


def test_recovery_requires_same_amount_within_14_days(run):
    expected = """
        1,1,2024-01-01,10,,
        3,1,2024-01-02,10,6,14
        5,1,2024-01-16,10,6,0
        7,1,2024-01-16,10,,
    """
    assert_rows(run(billing.failed_payment_recovery, FAILED_PAYMENT_CASES), expected)


def test_double_charges_chain_within_three_days_and_ignore_duplicate_rows(run):
    payments = """
        1,1,2024-01-01,10.00,paid
        1,1,2024-01-01,10.00,paid
        3,1,2024-01-04,10.00,paid
        2,1,2024-01-04,10.00,paid
        4,1,2024-01-08,10.00,paid
        5,1,2024-01-08,10.00,failed
        6,1,2024-01-08,0.00,paid
        7,1,2024-01-08,0.00,paid
    """
    expected = "2,1,2024-01-04,10,1,3\n3,1,2024-01-04,10,2,0"
    assert_rows(run(billing.double_charges, payments), expected)


def test_early_billing_counts_only_charges_strictly_before_addon_date(run):
    early_charges_df = run(
        billing.addon_early_billing,
        subscriptions="1,1,2024-01-01,30.00,,2024-03-01",
        upsells="1,1,,2024-01-01,2.00\n2,1,,2024-01-31,2.00\n3,1,,2024-06-01,2.50",
    )
    assert_rows(early_charges_df, "2,1,1,2,False\n3,1,3,7.5,True")


def test_survival_counts_subscriptions_censored_on_event_day_as_at_risk(run):
    curve_df = run(
        churn.survival_by_install_delay,
        subscriptions="""
            1,1,2025-01-01,,,2025-01-11
            2,2,2025-12-21,,,2026-01-05
            3,3,2025-01-01,,,2025-01-21
            4,4,2025-01-01,,,
            5,5,2025-01-01,,,2024-12-31
            6,6,2025-01-01,,,2025-01-01
        """,
        installations="1,1,,,2,,\n2,2,,,0,,\n3,3,,,-1,,\n4,4,,,1,,\n5,5,,,1,,\n6,6,,,,,",
    )
    assert_rows(curve_df, "0–2,10,4,1,0.75\n0–2,20,2,1,0.375\n6+,0,1,1,0")


def test_payment_state_outlook_uses_observed_transitions(run):
    # Monthly states: paid, paid, failed, cancelled for customer 1; failed, paid for customer 2.
    outlook_df = run(
        learning.payment_state_outlook,
        subscriptions="1,1,2025-09-01,,,2025-12-05\n2,2,2025-11-30,,,",
        payments="""
            1,1,2025-09-01,,paid
            2,1,2025-10-01,,paid
            3,1,2025-11-01,,failed
            4,1,2025-11-02,,paid
            5,2,2025-11-30,,failed
            6,2,2025-12-30,,paid
        """,
    )
    expected = """
        paid,1,2,0
        paid,2,2,0.25
        paid,3,2,0.375
        failed,1,2,0.5
        failed,2,2,0.5
        failed,3,2,0.625
        idle,1,0,0
        idle,2,0,0
        idle,3,0,0
    """
    assert_rows(outlook_df.where("months_ahead <= 3"), expected)


def test_cohort_retention_drops_in_cancellation_month(run):
    subscriptions = "1,1,2025-10-31,,,2025-11-30\n2,2,2025-10-01,,,2026-01-01\n3,3,,,,"
    cohorts_df = run(churn.cohort_retention, subscriptions=subscriptions)
    columns = ["cohort_month", "month_offset", "cohort_size", "retained", "retention"]
    assert_rows(
        cohorts_df.select(*columns),
        "2025-10,0,2,2,1\n2025-10,1,2,1,0.5\n2025-10,2,2,1,0.5",
    )


def test_month_is_complete_once_last_payment_is_booked(run):
    payments = """
        1,1,2024-01-05,60.00,paid,2024-01-31T23:59
        2,1,2024-01-06,30.00,paid,2024-02-03T23:59
        3,1,2024-01-07,10.00,paid,2024-02-04T00:00
        4,1,2024-01-07,99.00,failed,2024-03-01T00:00
    """
    completeness_df = run(revenue.month_close_completeness, payments).where(
        "days_waited <= 7"
    )
    assert_rows(
        completeness_df, "2024-01,0,2,60,0.6\n2024-01,3,1,90,0.9\n2024-01,7,0,100,1"
    )


def test_churn_after_fee_change_uses_merged_timeline(run):
    # 1: a first amendment, with a stored cancellation on day 90.
    # 2: a fee cut, a cancellation found only in the change feed, then a post-cancellation change.
    # 3: a fee increase, a delete, then a re-insert with no previous fee to compare against.
    # 4: an unchanged fee, a stored cancellation on day 91, then a post-cancellation change.
    # 5: no stored row, so only its second change counts; its third lacks a full follow-up window.
    result_df = run(
        churn.churn_after_fee_change,
        subscriptions="1,1,,30.00,,2024-03-31\n2,2,,30.00,,\n3,3,,30.00,,\n4,4,,30.00,,2024-04-01",
        subscription_changes="""
            1,1,1,2024-01-01T10:00,False,,35.00,,
            2,2,2,2024-01-01T10:00,False,,28.00,,
            3,2,2,2024-02-01T10:00,False,,28.00,,2024-02-15
            4,2,2,2024-03-01T10:00,False,,20.00,,
            5,3,3,2024-01-01T10:00,False,,31.00,,
            6,3,3,2024-01-02T10:00,True,,31.00,,2024-01-02
            7,3,3,2024-01-03T10:00,False,,50.00,,
            8,4,4,2024-01-01T10:00,False,,30.00,,
            9,4,4,2024-04-01T10:00,False,,60.00,,
            10,5,5,2024-01-01T10:00,False,,30.00,,
            11,5,5,2025-10-02T10:00,False,,26.00,,
            12,5,5,2025-10-03T10:00,False,,27.00,,
        """,
    )
    assert_rows(result_df, "raised,2,3,1,0.5\ncut,2,-3,1,0.5\nunchanged,1,0,0,0")


def test_offer_trial_compares_first_offers_by_assigned_arm(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        subscriptions="""
            1,1,2024-01-01,,,2024-01-11
            2,2,2024-01-01,,,2024-01-12
            3,3,2024-01-01,,,2024-01-02
            4,4,2024-01-01,,,2024-01-01
            5,5,2024-01-01,,,
            6,6,2024-01-01,,,
            7,7,2024-01-01,,,
        """,
        addon_offers="""
            1,1,2024-01-01,Camera,True,False
            2,2,2024-01-01,Camera,True,True
            3,3,2024-01-01,Camera,False,
            4,4,2024-01-01,Camera,False,
            5,5,2024-01-21,,False,
            6,6,2024-01-22,Camera,True,True
            7,7,2024-01-01,Camera,,
            8,7,2024-01-02,Camera,True,True
        """,
    )
    result_df = marketing.offer_trial_results(
        spark, input_dir, window_end=date(2024, 1, 31), days=10
    )
    margin = 1.96 * 0.125**0.5
    expected = f"""
        False,Camera,2,1,1,0.5,1,0.5,{0.5 - margin},{0.5 + margin}
        False,,0,1,0,,0,,,
        True,,2,2,1,0.5,0.5,0,-0.98,0.98
    """
    assert_rows(result_df, expected)
