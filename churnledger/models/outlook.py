"""A Markov chain over monthly payment states."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.dates import month_number, to_month_number
from churnledger.functions.numbers import bitmap_word_index, bitmap_bit_mask
from churnledger.functions.terms import is_completed_attempt, is_failed, is_paid
from churnledger.operators.series import create_literal_df, explode_range

STATES = ("paid", "failed", "idle", "cancelled")


def count_monthly_transitions(
    subscriptions: DataFrame, payments: DataFrame, window_end: date = rules.WINDOW_END
) -> DataFrame:
    """Count month-to-month state transitions across all subscriptions.

    A month is 'cancelled' if the subscription ends in it, else 'failed' if any payment failed,
    else 'paid' if any was paid, else 'idle'. Each account's payments are aggregated into
    bitmaps, one bit per month and outcome, before the shuffle.
    """
    month = F.col("month")
    end_month = to_month_number("cancellation_date")
    bitmap_aggs = [
        F.bit_or(F.when(outcome, bitmap_bit_mask(month))).alias(name)
        for name, outcome in (("failed", is_failed()), ("paid", is_paid()))
    ]
    payment_bitmaps = (
        payments.where(is_completed_attempt())
        .withColumn("month", to_month_number("payment_date"))
        .groupBy("customer_id", bitmap_word_index(month).alias("block"))
        .agg(F.struct(*bitmap_aggs).alias("bits"))
        .groupBy("customer_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias(
                "calendar"
            )
        )
    )

    def state_at(month_index: Column) -> Column:
        bits = F.try_element_at("calendar", bitmap_word_index(month_index))
        return (
            F.when(month_index == F.col("end_month"), "cancelled")
            .when(
                bits["failed"].bitwiseAND(bitmap_bit_mask(month_index)) != 0, "failed"
            )
            .when(bits["paid"].bitwiseAND(bitmap_bit_mask(month_index)) != 0, "paid")
            .otherwise("idle")
        )

    last_month = F.least(end_month, F.lit(month_number(window_end)))
    return (
        subscriptions.withColumn("end_month", end_month)
        .join(payment_bitmaps, "customer_id", "left")
        .withColumn(
            "month", explode_range(to_month_number("start_date"), last_month - 1)
        )
        .groupBy(state_at(month).alias("origin"), state_at(month + 1).alias("target"))
        .agg(F.count("*").alias("moves"))
    )


def forecast_cancellation_probability(
    transitions: DataFrame, months: int = 12
) -> DataFrame:
    """Return the cumulative cancellation probability per active state, 1 to `months` months ahead.

    `transitions` has at most twelve rows. A state with no outgoing transitions is absorbing.
    """
    counts = np.zeros((len(STATES), len(STATES)), dtype=np.int64)
    for row in transitions.collect():
        counts[STATES.index(row.origin), STATES.index(row.target)] = row.moves
    totals = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        totals > 0, counts / np.maximum(totals, 1), np.eye(len(STATES))
    )

    forecasts, state_probs = [], np.eye(len(STATES))
    for months_ahead in range(1, months + 1):
        state_probs = state_probs @ transition_matrix
        forecasts += [
            (state, months_ahead, totals[i].item(), state_probs[i, -1].item())
            for i, state in enumerate(STATES[:-1])
        ]
    schema = "state string, months_ahead int, moves bigint, cancel_prob double"
    return create_literal_df(transitions.sparkSession, forecasts, schema)
