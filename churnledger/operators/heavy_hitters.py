"""Find the accounts with the most failed payments using mergeable, bounded-size summaries.

A summary is a row with the exact `failures_total` and a list of at most `capacity` `accounts`. It
is a Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012): counters are
summed, then decremented by the largest evicted counter. Alongside its `counter`, each account
tracks its observed `failures`, which are never decremented. In any merge order, `failures`
underestimates the true count by at most failures_total / (capacity + 1). The same bound holds for
unlisted accounts, whose estimate is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnledger.functions.dates import month_label, to_month_number
from churnledger.functions.numbers import null_to_zero
from churnledger.functions.terms import all_not_null, is_failed
from churnledger.operators.series import explode_range
from churnledger.operators.skew import top_n_per_group
from churnledger.sources.workspace import materialize

CAPACITY = 10_000


def summarize_monthly_failures(
    payments: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Build one summary for each `month` with failed payments, ignoring null customer IDs."""
    counts = materialize(
        payments.where(is_failed() & all_not_null("customer_id", "payment_date"))
        .groupBy(to_month_number("payment_date").alias("month"), "customer_id")
        .agg(F.count_distinct("payment_id").alias("failures"))
        .withColumn("counter", F.col("failures"))
    )
    totals = counts.groupBy("month").agg(F.sum("failures").alias("failures_total"))
    return totals.join(_prune_to_capacity(counts, ["month"], capacity), "month")


def merge_summaries(
    summaries: DataFrame, key: str, capacity: int = CAPACITY
) -> DataFrame:
    """Merge summaries of disjoint sets of payments into one per value of `key`, such as a year."""
    counts = (
        summaries.select(key, F.inline("accounts"))
        .groupBy(key, "customer_id")
        .agg(F.sum("failures").alias("failures"), F.sum("counter").alias("counter"))
    )
    totals = summaries.groupBy(key).agg(F.sum("failures_total").alias("failures_total"))
    return totals.join(_prune_to_capacity(counts, [key], capacity), key)


def get_top_accounts_by_range(summaries: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` accounts for every range of summarized months, padded with nulls.

    Only months are paired, so the month count and summary capacity bound the work. Estimates never
    decrease as a range is extended, so a top account also ranked in the top N among the accounts
    of its last month with a failure. Only those candidates are carried forward to longer ranges.
    """
    range_keys = ["from_month", "to_month"]
    month_window = Window.orderBy("month")
    forward_window = month_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    cumulative_window = Window.partitionBy("from_month").orderBy("to_month")
    ranges = materialize(
        summaries.select(
            "month",
            F.collect_list(F.struct("month", "failures_total")).over(forward_window),
        )
        .toDF("from_month", "ends")
        .select("from_month", F.inline("ends").alias("to_month", "added"))
        .select(
            *range_keys, F.sum("added").over(cumulative_window).alias("failures_total")
        )
    )
    customer_window = Window.partitionBy("from_month", "customer_id").orderBy("month")
    estimates = (
        summaries.select("month", F.inline("accounts"))
        .repartition("customer_id")
        .join(ranges.select("from_month", F.col("to_month").alias("month")), "month")
        .withColumn("failures", F.sum("failures").over(customer_window))
    )
    candidates = (
        _get_top_accounts(estimates, ["from_month", "month"], top_n)
        .join(ranges, "from_month")
        .where(F.col("month") <= F.col("to_month"))
        .groupBy(*range_keys, "customer_id")
        .agg(F.max("failures").alias("failures"))
    )
    rank_spine = ranges.withColumn("position", explode_range(F.lit(1), F.lit(top_n)))
    return rank_spine.join(
        _get_top_accounts(candidates, range_keys, top_n),
        [*range_keys, "position"],
        "left",
    ).select(
        *(month_label(F.col(name)).alias(name) for name in range_keys),
        "position",
        "customer_id",
        "failures",
        "failures_total",
    )


def _prune_to_capacity(
    counts: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    top_counters = top_n_per_group(
        counts, keys, _order_by_count_desc("counter"), capacity + 1, "customer_id"
    )
    within_capacity = F.col("rank") <= capacity
    decrement = null_to_zero(
        F.max(F.when(~within_capacity, F.col("counter"))).over(
            Window.partitionBy(*keys)
        )
    )
    pruned = top_counters.withColumn("counter", F.col("counter") - decrement).where(
        within_capacity
    )
    accounts = F.collect_list(F.struct("customer_id", "failures", "counter"))
    return pruned.groupBy(*keys).agg(F.sort_array(accounts).alias("accounts"))


def _get_top_accounts(
    estimates: DataFrame, keys: Sequence[str], top_n: int
) -> DataFrame:
    position = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*_order_by_count_desc("failures"))
    )
    return estimates.withColumn("position", position).where(F.col("position") <= top_n)


def _order_by_count_desc(count_col: str) -> list[Column]:
    return [F.desc(count_col), F.asc("customer_id")]
