"""Test interval overlap totals, joins, unions and differences against nested-loop references."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from churnledger.operators.intervals import (
    difference,
    overlap_join,
    add_overlap_totals,
    union,
)
from churnledger.operators.series import create_literal_df
from churnledger.plans import service
from tests.support import assert_rows, assert_same_rows


def generate_intervals(seed, count):
    """Generate random intervals, with about half on a single hot key.

    Includes adjacent, nested, duplicate, empty, reversed and very large intervals.
    """
    rng, rows = random.Random(seed), []
    for row_id in range(count):
        start = rng.choice(
            [rng.randrange(-20, 20), rng.randrange(-(10**6), 10**6), -(2**61)]
        )
        stop = start + rng.choice([-3, 0, 1, 1, 7, 8, 9, 64, 4097, 10**6, 2**62])
        key = rng.choice([0, 0, 0, 1, 2, None])
        rows.append(
            (row_id, key, *rng.choice([(start, stop)] * 30 + [(None, 5), (5, None)]))
        )
    return rows


def interval_intersection(left, right):
    if None in (*left, *right) or left[1] != right[1]:
        return None
    start = max(left[2], right[2])
    stop = min(left[3], right[3])
    return (start, stop) if start < stop else None


def reference_interval_difference(left, right=()):
    def covers(rows, key, start, stop):
        return any(interval_intersection(row, (0, key, start, stop)) for row in rows)

    merged = []
    for key in {row[1] for row in left}:
        endpoints = {
            end for row in [*left, *right] if row[1] == key for end in row[2:]
        } - {None}
        for start, stop in pairwise(sorted(endpoints)):
            if covers(left, key, start, stop) and not covers(right, key, start, stop):
                is_adjacent = merged and merged[-1][::2] == (key, start)
                merged.append((key, merged.pop()[1] if is_adjacent else start, stop))
    return merged


def generate_short_intervals(seed, count):
    """Generate short intervals with many gaps, mostly on a single hot key.

    Includes empty, reversed and open-ended intervals.
    """
    rng = random.Random(seed)
    rows = [(-1, 0, None, 5), (-2, 0, 5, None)]
    for row_id in range(count):
        start = rng.randrange(-500, 500)
        key = rng.choice([0, 0, 0, 0, 1, 2, None])
        rows.append((row_id, key, start, start + rng.choice([-3, 0, 1, 1, 2, 5, 20])))
    return rows + rows[:40]


def table(spark, id_col, rows):
    return create_literal_df(
        spark, rows, f"{id_col} long, key long, start long, stop long"
    )


@pytest.fixture(params=["small", "routed like huge"])
def route(request, settings):
    if request.param != "small":
        request.getfixturevalue("tiny_shares")
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_overlap_join_emits_each_pair_once(spark, route):
    left, right = generate_intervals(1, 400), generate_intervals(2, 150)
    left += left[:20]
    candidates = ((a, b, interval_intersection(a, b)) for a, b in product(left, right))
    expected = [(a[1], a[0], *overlap, b[0]) for a, b, overlap in candidates if overlap]
    joined_df = overlap_join(table(spark, "a", left), table(spark, "b", right), ["key"])
    assert_same_rows(
        joined_df.select("key", "a", "start", "stop", "b").collect(), expected
    )


def test_overlap_totals_match_pairwise_reference(spark, route):
    periods = generate_intervals(3, 200)
    intervals = generate_intervals(4, 400)
    expected = []
    for period in periods:
        overlaps = [
            (row[2], *overlap)
            for row in intervals
            if (overlap := interval_intersection(period, row))
        ]
        carried_in = sum(start < period[2] for start, _, _ in overlaps)
        expected.append(
            (*period, len(overlaps), carried_in, sum(b - a for _, a, b in overlaps))
        )
    duplicated_df = table(spark, "b", intervals + intervals[:1] * 200 + intervals[::9])
    totals = add_overlap_totals(
        table(spark, "a", periods), duplicated_df, ["key"], "b"
    ).collect()
    assert sorted((*row[:-1], int(row[-1])) for row in totals) == expected


def test_union_merges_overlapping_and_adjacent_intervals(spark, route):
    rows = generate_short_intervals(5, 300)
    expected = reference_interval_difference(rows)
    assert len(expected) > 50
    assert_same_rows(union(table(spark, "a", rows), ["key"]).collect(), expected)


def test_difference_returns_maximal_uncovered_intervals(spark, route):
    left = [*generate_short_intervals(6, 300), (0, 1, -(2**61), 2**62)]
    right = generate_short_intervals(7, 200)
    result_df = difference(table(spark, "a", left), table(spark, "b", right), ["key"])
    assert_same_rows(result_df.collect(), reference_interval_difference(left, right))


def test_counts_ten_billion_overlaps_on_one_key_without_materializing_pairs(spark):
    df = spark.range(100_000).selectExpr(
        "id", "0L AS key", "id AS start", "id + 200000 AS stop"
    )
    totals_df = add_overlap_totals(df, df, ["key"], "id").agg(
        F.sum("overlaps"), F.max("carried_in")
    )
    assert tuple(totals_df.first()) == (10**10, 99_999)


def test_open_tickets_match_hand_computed_values(run):
    changes = """
        1,5,7,2025-03-29T00:00,False,,30.00,active,
        2,5,8,2025-03-30T02:30,False,,30.00,active,
        3,5,7,2025-03-31T00:00,False,,35.00,active,
        4,5,7,2025-04-01T00:00,True,,,,
        5,5,7,2025-12-31T12:00,False,,35.00,active,
        6,5,7,2026-01-05T00:00,False,,40.00,active,
    """
    tickets = """
        1,7,2025-03-28,,True,24.0
        2,7,2025-03-28,,True,25.0
        2,7,2025-03-28,,True,25.0
        3,7,2025-03-30,,False,1.0
        4,7,2025-03-31,,True,0.00125
        5,7,2025-03-31,,True,0.0001
        6,7,2025-03-31,,True,
        7,7,2025-12-31,,True,1e300
        8,8,2025-03-30,,,
    """
    expected = """
        5,1,7,2025-03-29T00:00,2025-03-31T00:00,2,1,25
        5,2,7,2025-03-31T00:00,2025-04-01T00:00,2,1,24.001388888888889
        5,3,7,2025-12-31T12:00,2026-01-05T00:00,2,2,24
        5,4,7,2026-01-05T00:00,,0,0,0
    """
    tables = {"subscription_changes": changes, "support_tickets": tickets}
    assert_rows(run(service.tickets_open_by_terms, **tables), expected)


def test_ticket_is_credited_to_each_overlapping_billing_cycle(run):
    tables = {
        "subscriptions": "1,7,2025-01-01,36.00,,2025-02-05",
        "support_tickets": "1,7,2025-01-30,,True,30.0\n2,7,2025-03-01,,False,\n3,7,2025-03-02,,,",
    }
    expected = "1,7,2025-01-01,24,1.2\n1,7,2025-01-31,6,0.3\n2,7,2025-01-31,24,1.2"
    assert_rows(run(service.service_credits, **tables), expected)


def test_overlapping_tickets_are_credited_once(run):
    tickets = """
        1,7,2025-01-02,,True,30.0
        2,7,2025-01-03,,True,12.0
        3,7,2025-01-30,,False,
        4,7,2025-02-01,,False,
    """
    tables = {
        "subscriptions": "1,7,2025-01-01,36.00,,2025-02-05",
        "support_tickets": tickets,
    }
    expected = "7,2025-01-01,2,60,36,3\n7,2025-01-31,1,720,720,36"
    assert_rows(run(service.charge_credits, **tables), expected)


def test_unpaid_service_gaps_match_hand_computed_values(run):
    payments = """
        1,7,2025-01-01,30.00,paid
        2,7,2025-01-31,30.00,failed
        3,7,2025-02-04,30.00,paid
        4,7,2025-02-04,30.00,paid
        5,7,2025-03-06,-30.00,paid
    """
    tables = {"subscriptions": "1,7,2025-01-01,30.00,,2025-03-10", "payments": payments}
    expected = "7,2025-01-31,2025-02-03,4,4,True\n7,2025-03-06,2025-03-10,5,5,False"
    assert_rows(run(service.unpaid_service_gaps, **tables), expected)
