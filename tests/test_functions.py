"""Test edge cases of column expressions."""

import hashlib
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from churnledger.functions import dates, draws
from churnledger.functions.numbers import clamp, percent
from churnledger.operators.series import fill_gaps, create_literal_df
from tests.support import collect_sorted_rows


def evaluate(spark, expression, values, data_type):
    df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_clamp_preserves_nulls(spark):
    assert evaluate(spark, lambda x: clamp(x, 0, 30), [-1, 7, 31, None], "int") == [
        0,
        7,
        30,
        None,
    ]


def test_percent_rounds_half_up(spark):
    numerators = range(4001)
    expected = [
        (Decimal(numerator) / 40).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for numerator in numerators
    ]
    assert (
        evaluate(spark, lambda x: percent(x, F.lit(4000)), numerators, "bigint")
        == expected
    )
    assert evaluate(spark, lambda x: percent(x, x), [0, 2**63 - 1], "bigint") == [
        None,
        100,
    ]


def test_month_numbers_convert_to_labels_and_month_ends(spark):
    def get_month_label_and_end(date_col):
        month = dates.to_month_number(date_col)
        return F.struct(dates.month_label(month), dates.month_end(month))

    assert evaluate(
        spark,
        get_month_label_and_end,
        [date(2023, 12, 31), date(2024, 2, 1), None],
        "date",
    ) == [
        ("2023-12", date(2023, 12, 31)),
        ("2024-02", date(2024, 2, 29)),
        (None, None),
    ]
    month_ends = dates.month_ends(date(2023, 12, 5), date(2024, 2, 1))
    assert month_ends == [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]


def test_uniform_draws_are_reproducible_outside_spark(spark):
    keys = [-1, 0, 2**40]
    digests = [hashlib.md5(f"7:trial:{key}".encode()).hexdigest() for key in keys]
    expected = [int(digest[:8], 16) / 2**32 for digest in digests]
    assert (
        evaluate(spark, lambda x: draws.uniform(x, "trial", 7), keys, "bigint")
        == expected
    )


def test_weighted_choice_normalizes_weights_and_skips_zero_weight(spark):
    def choose(draw):
        return draws.weighted_choice(draw, {"a": 1, "never": 0, "b": 3})

    assert evaluate(spark, choose, [0.0, 0.2499, 0.25, 1 - 2**-32], "double") == list(
        "aabb"
    )


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_weighted_choice_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        draws.weighted_choice(F.lit(0.5), weights)


def test_fills_leading_interior_and_trailing_gaps(spark):
    observed = [(None, 2, 5), (None, 4, 7), ("a", 1, 9)]
    series_df = create_literal_df(spark, observed, "key string, step int, n int")
    filled = collect_sorted_rows(
        fill_gaps(series_df, ["key"], "step", F.lit(1), F.lit(5))
    )
    assert [row[1] for row in filled] == [1, 2, 3, 4, 5] * 2
    assert [row[2] for row in filled] == [9, 0, 0, 0, 0, 0, 5, 0, 7, 0]
