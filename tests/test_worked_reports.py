"""Tests of the revenue, churn and service reports against hand-calculated results.

All customers, tickets and payments are synthetic test data.
"""

from hashlib import md5

from churnledger.plans import (
    billing,
    churn,
    marketing,
    orders,
    revenue,
    risk,
    service,
    views,
)
from churnledger.streaming import jobs as streams
from tests.datasets import PRICE_RULES
from tests.support import assert_rows, assert_same_rows

MADRID_CUSTOMER = "1,2024-01-01,Madrid,25-34,Web,24"
# Churn risk scores for installation delays of 0 and 10 days, with no tickets or add-ons.
PROMPT, LATE = 0.130108, 0.310026


def expand_line_template(numbers, template):
    """Return one line per number, substituting the number for {0} in the template."""
    return "".join(f"{template.format(number)}\n" for number in numbers)


def test_billing_schedule_runs_through_cancellation_date_or_window_end(run):
    subscriptions = """
        1,1,2025-11-01,30,active,
        2,2,2025-01-01,20,active,2025-01-31
        3,3,2025-01-01,,cancelled,2025-01-30
        4,4,2025-03-01,20,cancelled,2025-02-28
        5,5,,20,active,
    """
    upsells = "1,1,Indoor Camera,2026-01-15,4.99\n" * 2
    expected = """
        1,2025-11-01,34.99
        1,2025-12-01,34.99
        1,2025-12-31,34.99
        2,2025-01-01,20
        2,2025-01-31,20
        3,2025-01-01,
    """
    schedule_df = run(
        billing.billing_schedule, subscriptions=subscriptions, upsells=upsells
    )
    assert_rows(schedule_df, expected)


def test_assign_row_ids_sorts_nulls_last_and_deduplicates(run):
    payments = """
        5,2,2024-01-01,10,paid
        4,1,,10,paid
        3,1,2024-02-01,10,failed
        3,1,2024-02-01,10,failed
        2,1,2024-02-01,,
        1,,2023-01-01,10,paid
    """
    expected = (
        "2,1,2024-02-01,1\n3,1,2024-02-01,2\n4,1,,3\n5,2,2024-01-01,4\n1,,2023-01-01,5"
    )
    assert_rows(run(billing.assign_row_ids, payments), expected)


def test_initial_fees_are_clamped_and_null_for_unknown_labels(run):
    signups = """
        1,2024-01-01,Madrid,,Web,24,30,,
        1,2024-01-01,Madrid,,Web,24,30,,
        2,2024-01-02,Galicia,,Web,24,20.89,,
        3,,Madrid,,Partner,24,66.61,,
        4,2024-01-04,madrid,,Web,24,30,,
    """
    expected = """
        1,1,2024-01-01,32,active,
        2,2,2024-01-02,19.9,active,
        3,3,,69.9,active,
        4,4,2024-01-04,,active,
    """
    assert_rows(
        run(orders.open_subscriptions, signups=signups, price_rules=PRICE_RULES),
        expected,
    )


def test_price_upsells_uses_only_addon_rules(run):
    addon_orders = "1,1,Indoor Camera,\n1,1,Indoor Camera,\n2,1,Madrid,\n3,,,"
    priced_df = run(
        orders.price_upsells, addon_orders=addon_orders, price_rules=PRICE_RULES
    )
    assert_rows(priced_df, "1,1,Indoor Camera,,4.99\n2,1,Madrid,,\n3,,,,")


def test_active_period_includes_start_date_and_excludes_cancellation_date(run):
    customers = f"{MADRID_CUSTOMER}\n2,,,,,\n4,,Galicia,,,"
    subscriptions = """
        1,1,2023-12-31,30,active,2024-01-03
        2,2,2024-01-02,30,cancelled,
        3,3,2024-01-02,30,active,2024-01-03
        4,4,2024-01-02,30,active,2024-01-02
    """
    daily_df = run(
        churn.active_subscribers_daily, customers=customers, subscriptions=subscriptions
    )
    expected = """
        2024-01-01,Madrid,0,0,1
        2024-01-02,Madrid,0,0,1
        2024-01-03,Madrid,0,1,0
        2024-01-01,,0,0,0
        2024-01-02,,2,0,2
        2024-01-03,,0,1,1
    """
    assert_rows(daily_df.where("day <= DATE '2024-01-03'"), expected)
    assert daily_df.count() == 2 * 731


def test_cube_distinguishes_null_region_from_rolled_up_region(run):
    customers = expand_line_template(
        (1, 4), "{0},,Madrid,25-34,Web,24"
    ) + expand_line_template((2, 3), "{0},,,25-34,Web,24")
    subscriptions = (
        "1,1,,30,active,2024-05-01\n2,2,,,cancelled,2024-05-01\n3,3,,40,cancelled,"
    )
    cube_df = run(
        churn.churn_segment_cube, customers=customers, subscriptions=subscriptions
    )
    expected = f"7,Madrid,,,,1,1,1,30\n7,,,,,2,1,0.5,0\n15,,,,,3,2,{2 / 3},30"
    assert_rows(cube_df.where("rolled_up IN (7, 15)"), expected)
    assert cube_df.count() == 8 * 2 + 8


def test_driver_that_perfectly_predicts_churn_has_strength_one(spark, small_book):
    expected = """
        region,6,6,1
        age_group,5,6,1
        acquisition_channel,5,6,1
        delay_bucket,3,6,1
        contract_length_months,2,0.375,0.25
        has_ticket,2,0.375,0.25
        has_upsell,2,0.375,0.25
    """
    assert_rows(churn.churn_driver_strength(spark, small_book), expected)


def test_segment_rules_require_minimum_customer_count_and_lift(run):
    ids_by_region = {"Madrid": range(20), "Galicia": range(20, 39), "": range(39, 60)}
    customers = "".join(
        expand_line_template(ids, f"{{0}},,{region},,,")
        for region, ids in ids_by_region.items()
    )
    subscriptions = expand_line_template(range(10, 30), "{0},{0},,,,2024-05-01")
    subscriptions += expand_line_template([*range(10), *range(30, 60)], "{0},{0},,,,")
    segments_df = run(
        churn.churn_segment_rules, customers=customers, subscriptions=subscriptions
    )
    assert_rows(
        segments_df,
        expand_line_template([",", "0,", ",0", "0,0"], "Madrid,,,,,{0},20,10,1.5"),
    )


def test_adjusted_upsell_effect_weights_strata_by_buyer_count(run):
    customers = expand_line_template(
        (1, 2, 3), "{0},2024-03-31,,,Web,"
    ) + expand_line_template((4, 5), "{0},2024-01-01,,,,")
    effect_df = run(
        churn.upsell_effect_adjusted,
        customers=customers + "6,2024-04-01,,,Web,",
        subscriptions=expand_line_template((1, 3, 6), "{0},{0},,,,2024-09-01")
        + expand_line_template((2, 4, 5), "{0},{0},,,,"),
        installations=expand_line_template((1, 2, 4, 6), "{0},{0},,,6,,")
        + expand_line_template((3, 5), "{0},{0},,,,,"),
        upsells=expand_line_template((1, 1, 2, 4, 6), "{0},{0},,,"),
    )
    assert_rows(effect_df, f"2,3,0,{-1 / 3}")


def test_churn_drivers_count_duplicate_and_future_tickets_and_free_addons(run):
    tickets = """
        1,1,2025-10-31,,True,99
        2,1,2025-11-01,,True,10
        2,1,2025-11-01,,True,10
        3,1,2026-02-01,,False,40
        4,1,2025-12-01,,True,
        5,1,,,True,99
    """
    drivers_df = run(
        views.churn_drivers,
        customers=f"{MADRID_CUSTOMER}\n2,,,,,",
        subscriptions="1,1,,30,active,2025-01-01",
        installations="1,1,,,4,,",
        support_tickets=tickets,
        upsells="1,1,,,0",
    )
    assert_rows(drivers_df, "1,Madrid,25-34,Web,24,4,4,20,1,30,1\n2,,,,,,0,,0,,0")


def test_cohort_sampling_is_reproducible_from_md5_hash(run):
    installation_cases = [
        ("-40,,True", 0.05),
        ("8,,False", 0.5),
        ("80,,True", 0.75),
        ("8,,", 0),
    ]
    installations = "\n".join(
        f"{n},{n},,,{installation_cases[n % 4][0]}" for n in range(400)
    )
    expected = [
        (cohort, n, probability)
        for n in range(400)
        for cohort, probability in (
            ("addon_offer", 0.18),
            ("care_call", installation_cases[n % 4][1]),
        )
        if int(md5(f"42:{cohort}:{n}".encode()).hexdigest()[:8], 16) / 2**32
        < probability
    ]
    customers = expand_line_template(range(400), "{0},,,,,")
    sampled_df = run(
        marketing.sample_cohort, customers=customers, installations=installations
    )
    assert_same_rows(sampled_df.collect(), expected)


def test_attach_rates_use_earliest_purchase_with_exact_addon_match(run):
    upsells = """
        1,1,Indoor Camera,2024-03-01,4.99
        2,1,Indoor Camera,2024-01-06,0
        3,2,Indoor Camera,2024-02-01,4.99
        4,3,indoor camera,2024-02-01,4.99
    """
    rates_df = run(
        marketing.addon_attach_rates,
        customers="1,2024-01-10,,,Web,\n2,,,,Web,\n3,2024-01-10,,,Web,\n4,2024-01-10,,,,",
        upsells=upsells,
        price_rules="Indoor Camera,addon,4.99\nWeb,channel,0",
    )
    assert_rows(rates_df, f"Web,Indoor Camera,3,2,{2 / 3},-4\n,Indoor Camera,1,0,0,")


def test_distinct_payer_counts_are_not_additive_across_months(run):
    payments = """
        1,1,2024-01-31,10,paid
        1,1,2024-01-31,10,paid
        2,1,2024-02-01,20,paid
        3,,2024-02-02,5,paid
        4,1,2024-02-03,99,PAID
        5,1,,99,paid
    """
    expected = """
        channel,2024-01,Madrid,Web,1,10,1,10
        channel,2024-02,Madrid,Web,1,20,1,20
        channel,2024-02,,,1,5,0,
        region,2024-01,Madrid,,1,10,1,10
        region,2024-02,Madrid,,1,20,1,20
        region,2024-02,,,1,5,0,
        month,2024-01,,,1,10,1,10
        month,2024-02,,,2,25,1,25
        total,,,,3,35,1,35
    """
    assert_rows(
        run(revenue.revenue_by_segment, payments, customers=MADRID_CUSTOMER), expected
    )


def test_growth_requires_nonzero_baseline_and_ytd_resets_each_year(run):
    payments = """
        1,1,2023-12-31,99,paid
        2,1,2024-01-01,10,paid
        3,1,2024-12-31,20,paid
        4,1,2025-01-01,30,paid
    """
    growth_df = run(
        revenue.revenue_growth_by_region, payments, customers=MADRID_CUSTOMER
    )
    expected = """
        Madrid,2024-01,10,,,10
        Madrid,2024-02,0,-1,,10
        Madrid,2024-12,20,,,30
        Madrid,2025-01,30,0.5,2,30
        Madrid,2025-02,0,-1,,30
        Madrid,2025-12,0,,-1,30
    """
    assert_rows(growth_df.where("right(year_month, 2) IN ('01', '02', '12')"), expected)
    assert growth_df.count() == 24


def test_cohort_revenue_curve_fills_gaps_and_counts_non_paying_customers(run):
    customers = (
        "1,2025-10-31,,,Web,\n2,2025-10-01,,,Web,\n3,2026-01-01,,,Web,\n4,,,,Web,"
    )
    payments = """
        1,1,2025-09-30,99,paid
        2,1,2025-10-01,10,paid
        3,1,2025-12-31,30,paid
        3,1,2025-12-31,30,paid
        4,1,2026-01-01,99,paid
        5,2,2025-11-01,99,failed
    """
    expected = "2025-10,Web,0,2,10,5\n2025-10,Web,1,2,0,5\n2025-10,Web,2,2,30,20"
    assert_rows(
        run(revenue.cohort_revenue_curve, payments, customers=customers), expected
    )


def test_deciles_split_ties_and_rank_negative_lifetime_value_below_zero(run):
    payments = "1,1,,30,paid\n1,1,,30,paid\n2,2,,30,paid\n3,4,,-10,paid\n4,9,,99,paid"
    deciles_df = run(
        revenue.lifetime_value_deciles,
        payments,
        customers=expand_line_template(range(1, 5), "{0},,,,,"),
    )
    assert_rows(
        deciles_df,
        "1,1,30,30,30,0.6\n3,1,30,30,30,1.2\n6,1,0,0,0,1.2\n8,1,-10,-10,-10,1",
    )


def test_auc_counts_ties_as_half_and_is_null_for_quarter_without_churn(run):
    quality_df = run(
        risk.scorecard_quality_by_cohort,
        customers=expand_line_template((1, 2, 3), "{0},2024-03-31,,,,")
        + expand_line_template((4, 5), "{0},2024-04-01,,,,"),
        subscriptions=expand_line_template((1, 5), "{0},{0},,,,2024-09-01")
        + expand_line_template((2, 3, 4), "{0},{0},,,,"),
        installations=expand_line_template((1, 2), "{0},{0},,,10,,")
        + expand_line_template((3, 4), "{0},{0},,,0,,")
        + "5,5,,,,,",
    )
    brier_score = ((1 - LATE) ** 2 + LATE**2 + PROMPT**2) / 3
    assert_rows(quality_df, f"2024-Q1,3,1,0.75,{brier_score}\n2024-Q2,1,0,,{PROMPT**2}")


def test_retention_call_list_breaks_ties_by_id_and_keeps_top_100_per_region(run):
    ineligible_subscriptions = "103,103,,99,active,2024-05-01\n104,104,,,active,"
    call_list_df = run(
        risk.retention_call_list,
        customers=expand_line_template(range(1, 102), "{0},,Madrid,,,")
        + expand_line_template((102, 103, 104), "{0},,,,,"),
        subscriptions=expand_line_template(range(1, 103), "{0},{0},,10,active,")
        + ineligible_subscriptions,
        installations=expand_line_template(range(101), "{0},{0},,,0,,")
        + expand_line_template(range(101, 105), "{0},{0},,,10,,"),
    )
    expected = f"""
        101,Madrid,1,{LATE},10,3.10026
        1,Madrid,2,{PROMPT},10,1.30108
        99,Madrid,100,{PROMPT},10,1.30108
        102,,1,{LATE},10,3.10026
    """
    assert_rows(call_list_df.where("call_rank NOT BETWEEN 3 AND 99"), expected)


def test_sla_breaches_use_delay_instead_of_stored_flag(run):
    orphan_installations = "".join(
        f"{n + 10},{n + 10},,2024-01-31,{n},False,\n" for n in range(1, 11)
    )
    installations = """\
        1,1,,2024-02-01,7,True,True
        2,2,,2024-02-02,8,True,False
        3,3,,2024-02-29,-3,True,
        4,4,,2024-02-03,,True,True
        5,5,,,9,True,True
    """
    report_df = run(
        service.install_sla_report,
        customers=expand_line_template(range(1, 6), "{0},,Madrid,,,"),
        installations=orphan_installations + installations,
    )
    assert_rows(report_df, f"2024-01,,10,5.5,9,0.3,\n2024-02,Madrid,3,4,8,{1 / 3},0.5")


def test_repeat_contact_is_within_14_days_and_requires_non_null_customer_and_type(run):
    tickets = """
        1,1,2024-01-20,Billing,True,4
        2,1,2024-02-03,Billing,True,8
        2,1,2024-02-03,Billing,True,8
        3,1,2024-02-18,Billing,True,2
        4,1,2024-02-18,Billing,False,99
        5,1,2024-02-18,,False,1
        6,1,2024-02-18,,,1
        7,,2024-02-18,Billing,True,
        8,,2024-02-18,Billing,,
    """
    expected = "2024-01,Billing,1,1,4,4,0\n2024-02,Billing,5,3,2,8,2\n2024-02,,2,0,,,0"
    assert_rows(
        run(service.ticket_resolution_report, support_tickets=tickets), expected
    )


def test_churn_after_ticket_counts_cancellations_from_day_0_through_day_30(run):
    subscriptions = (
        expand_line_template((1, 2), "{0},{0},2024-01-01,,,2024-03-01")
        + "3,3,2024-01-01,,,"
    )
    tickets = """
        1,1,2024-01-31,Billing,True,
        1,1,2024-01-31,Billing,True,
        2,2,2024-01-01,Billing,True,
        3,2,2024-01-30,Billing,True,
        4,2,2024-03-01,,,
        5,2,2024-03-02,,,
        6,3,2023-12-31,Billing,True,
        7,3,2025-12-01,Billing,True,
        8,3,2025-12-02,Billing,True,
    """
    churn_df = run(
        service.churn_after_ticket, subscriptions=subscriptions, support_tickets=tickets
    )
    assert_rows(churn_df, f"Billing,True,4,3,1,{1 / 3}\n,,1,1,1,1")


def test_ticket_episodes_split_only_when_gap_exceeds_7_days(run):
    tickets = """
        3,1,2024-01-16,,False,
        1,1,2024-01-01,,False,
        4,,2024-01-02,,False,
        5,1,,,False,
        2,1,2024-01-08,,,
        3,1,2024-01-16,,False,
    """
    episodes_df = run(streams.stream_ticket_episodes, support_tickets=tickets)
    assert_rows(episodes_df, "1,2024-01-01,2024-01-08,2,1\n1,2024-01-16,2024-01-16,1,1")


def test_alert_uses_date_of_first_ticket_reaching_high_risk_threshold(run):
    ticket_dates = ["2024-03-02", "2024-03-01", "2024-01-31", "2024-01-01"]
    tickets = (
        expand_line_template((1, 2, 4), f"{n}{{0}},{{0}},{ticket_date},,,")
        for n, ticket_date in enumerate(ticket_dates, start=1)
    )
    alerts_df = run(
        streams.stream_churn_risk_alerts,
        customers=expand_line_template(range(1, 5), "{0},2024-01-01,,,,"),
        installations=expand_line_template((1, 2), "{0},{0},,,7,,")
        + expand_line_template((3, 4), "{0},{0},,,10,,"),
        support_tickets="".join(tickets),
        upsells="1,2,Indoor Camera,,4.99",
    )
    assert_rows(alerts_df, "1,2024-03-01,3,0.304703\n4,2024-01-01,3,0.437823")


def test_subscription_book_applies_latest_change_regardless_of_arrival_order(run):
    changes = """
        1,1,1,2024-06-01T00:00,False,,35,active,
        2,2,2,2024-06-01T00:00,True,,,,
        3,3,1,2024-06-01T00:00,False,,99,cancelled,
        4,4,9,2024-06-01T00:00,False,,,,
        5,3,1,2024-06-01T00:00,False,,20,active,
        6,1,1,2024-05-01T00:00,True,,,,
        7,2,2,2024-05-01T00:00,False,,99,active,
    """
    subscription_book_df = run(
        streams.stream_subscription_book,
        customers=f"{MADRID_CUSTOMER}\n2,,Galicia,,,",
        subscriptions="1,1,,30,active,\n2,2,,40,active,",
        subscription_changes=changes,
    )
    assert_rows(subscription_book_df, "Madrid,active,2,55\n,,1,0")
