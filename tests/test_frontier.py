"""Test the Pareto frontier against brute-force pairwise dominance checks."""

import random

import pytest

from churnledger.operators.frontier import find_pareto_frontier
from churnledger.operators.series import create_literal_df
from tests.support import collect_sorted_rows

SCHEMA = "id long, region string, x double, y long"


def dominates(a, b):
    return a[1] == b[1] and a[2] >= b[2] and a[3] >= b[3] and a[2:] != b[2:]


@pytest.mark.parametrize("strips", [1, 7, 1024])
def test_handles_ties_null_groups_and_large_frontier(
    spark, tiny_shares, settings, strips
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1" if strips == 7 else "10m")
    rng = random.Random(strips)
    x_values = rng.choices(range(-60, 60), k=600)
    points = [
        (rng.choice(["a", "A", None]), x / 8, rng.randrange(9) - x) for x in x_values
    ]
    points += [("a", 99.0, -500)] * 300 + [
        ("alone", 0.0, 0),
        ("a", None, 999),
        ("a", 999.0, None),
    ]
    rows = [(row_id, *point) for row_id, point in enumerate(points)]
    valid_rows = [row for row in rows if None not in row[2:]]
    expected = [
        row
        for row in valid_rows
        if not any(dominates(other, row) for other in valid_rows)
    ]
    frontier_df = find_pareto_frontier(
        create_literal_df(spark, rows, SCHEMA), ["region"], "x", "y", strips
    )
    assert collect_sorted_rows(frontier_df) == expected


def test_constant_x_keeps_rows_with_max_y(spark):
    df = create_literal_df(
        spark, [(1, "a", 2.0, 5), (2, "b", 2.0, 5), (3, "a", 2.0, 4)], SCHEMA
    )
    assert [
        row[0] for row in collect_sorted_rows(find_pareto_frontier(df, [], "x", "y"))
    ] == [1, 2]
