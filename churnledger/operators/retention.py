"""Retention metrics: MRR movement, active subscriptions, cohorts and survival curves.

A subscription is active from its start date through the day before its cancellation date. It is
modelled as a start event and an end event, which are aggregated and then cumulatively summed,
rather than exploded into one row per period.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.dates import month_label, month_number, to_month_number
from churnledger.functions.numbers import safe_divide, total
from churnledger.functions.terms import delay_bucket, all_not_null, is_churned
from churnledger.operators.series import fill_gaps, union_by_name


def compute_mrr_movement(
    subscriptions: DataFrame,
    upsells: DataFrame,
    window_start: date = rules.WINDOW_START,
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Compute the monthly MRR bridge: opening, new, expansion, churned and closing MRR."""
    first_month = month_number(window_start)
    last_month = month_number(window_end)
    fee = F.col("fee")
    effective_month = F.col("since")
    movement_type = F.when(effective_month == F.col("opened"), "new").otherwise(
        "expansion"
    )
    events = F.explode(
        F.create_map(movement_type, effective_month, F.lit("churned"), F.col("closed"))
    )
    movements = _get_recurring_fees(subscriptions, upsells).select(
        fee, events.alias("kind", "month")
    )
    month_spine = subscriptions.sparkSession.range(
        first_month, last_month + 1, numPartitions=1
    ).toDF("month")

    # Group all movements before the reporting window into one month for the opening balance.
    monthly_movements = (
        union_by_name([movements.where(F.col("month") <= last_month), month_spine])
        .groupBy(F.greatest("month", F.lit(first_month - 1)).cast("int").alias("month"))
        .agg(
            *[
                total(F.when(F.col("kind") == kind, fee)).alias(f"{kind}_mrr")
                for kind in ("new", "expansion", "churned")
            ]
        )
    )
    net_change = F.col("new_mrr") + F.col("expansion_mrr") - F.col("churned_mrr")
    closing_mrr = F.col("closing_mrr")
    month_window = Window.orderBy("month")
    return (
        monthly_movements.withColumn(
            "closing_mrr", F.sum(net_change).over(month_window)
        )
        .where(F.col("month") >= first_month)
        .select(
            month_label(F.col("month")).alias("year_month"),
            (closing_mrr - net_change).alias("opening_mrr"),
            "new_mrr",
            "expansion_mrr",
            "churned_mrr",
            closing_mrr,
            safe_divide(closing_mrr - F.col("new_mrr"), closing_mrr - net_change).alias(
                "net_retention"
            ),
        )
    )


def _get_recurring_fees(subscriptions: DataFrame, upsells: DataFrame) -> DataFrame:
    """Return base and add-on fees, each active at month end for months in [`since`, `closed`)."""
    subscription_periods = subscriptions.where(all_not_null("start_date")).withColumns(
        {
            "opened": to_month_number("start_date"),
            "closed": to_month_number("cancellation_date"),
        }
    )
    base_fees = subscription_periods.withColumn("fee", F.col("monthly_fee"))
    addon_fees = (
        upsells.where(all_not_null("upsell_date"))
        .drop("upsell_type")
        .distinct()
        .groupBy("customer_id", to_month_number("upsell_date").alias("bought"))
        .agg(F.sum("upsell_monthly_fee").alias("fee"))
    )
    return (
        union_by_name([base_fees, subscription_periods.join(addon_fees, "customer_id")])
        .select(
            "fee", "opened", "closed", F.greatest("opened", "bought").alias("since")
        )
        .where(~all_not_null("closed") | (F.col("since") < F.col("closed")))
    )


def count_daily_active(
    subscriptions: DataFrame,
    customers: DataFrame,
    window_start: date = rules.WINDOW_START,
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Count started, cancelled and active subscriptions per day and region."""
    max_offset = (window_end - window_start).days
    was_ever_active = ~is_churned() | (F.col("cancellation_date") > F.col("start_date"))
    events = F.posexplode(F.array("start_date", "cancellation_date")).alias(
        "is_end", "day"
    )

    # Clamp events outside the reporting window to the day before or the day after it.
    day_offset = F.least(
        F.greatest(F.datediff("day", F.lit(window_start)), F.lit(-1)),
        F.lit(max_offset + 1),
    )
    daily_counts = (
        subscriptions.where(all_not_null("start_date") & was_ever_active)
        .join(customers, "customer_id", "left")
        .select("region", events)
        .where(all_not_null("day"))
        .groupBy("region", day_offset.alias("offset"))
        .agg(
            F.sum(1 - F.col("is_end")).alias("started"),
            F.sum("is_end").alias("cancelled"),
        )
    )
    cumulative_window = Window.partitionBy("region").orderBy("offset")
    return (
        fill_gaps(daily_counts, ["region"], "offset", F.lit(-1), F.lit(max_offset + 1))
        .select(
            F.date_add(F.lit(window_start), "offset").alias("day"),
            "region",
            "started",
            "cancelled",
            F.sum(F.col("started") - F.col("cancelled"))
            .over(cumulative_window)
            .alias("active"),
        )
        .where(F.col("day").between(window_start, window_end))
    )


def compute_cohort_retention(
    subscriptions: DataFrame, window_end: date = rules.WINDOW_END
) -> DataFrame:
    """Compute month-end retention for each start-month cohort."""
    max_offset = month_number(window_end) - F.col("cohort")
    churn_offset = to_month_number("cancellation_date") - F.col("cohort")
    has_churned = churn_offset <= max_offset
    cohort_counts = (
        subscriptions.where(F.col("start_date") <= window_end)
        .withColumn("cohort", to_month_number("start_date"))
        .groupBy(
            "cohort",
            F.greatest(F.when(has_churned, churn_offset), F.lit(0)).alias(
                "month_offset"
            ),
        )
        .agg(F.count("*").alias("members"), F.count_if(has_churned).alias("lost"))
    )
    cohort_window = Window.partitionBy("cohort")
    cohort_size = F.sum("members").over(cohort_window)
    retained = cohort_size - F.sum("lost").over(cohort_window.orderBy("month_offset"))
    return fill_gaps(
        cohort_counts, ["cohort"], "month_offset", F.lit(0), max_offset
    ).select(
        month_label(F.col("cohort")).alias("cohort_month"),
        "month_offset",
        cohort_size.alias("cohort_size"),
        retained.alias("retained"),
        (retained / cohort_size).alias("retention"),
    )


def with_tenure(subscriptions: DataFrame, window_end: date) -> DataFrame:
    """Add tenure_days (days observed) and is_event (true if cancelled, false if right-censored).

    Subscriptions that start after `window_end` or are cancelled before they start are excluded.
    """
    is_event = is_churned() & (F.col("cancellation_date") <= window_end)
    tenure_days = F.datediff(
        F.least("cancellation_date", F.lit(window_end)), "start_date"
    )
    tenure_df = subscriptions.withColumns(
        {"tenure_days": tenure_days, "is_event": is_event}
    )
    return tenure_df.where(F.col("tenure_days") >= 0)


def estimate_survival_curves(
    subscriptions: DataFrame,
    installations: DataFrame,
    window_end: date = rules.WINDOW_END,
) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve for each installation delay bucket."""
    exit_counts = (
        with_tenure(subscriptions, window_end)
        .join(installations, "customer_id")
        .groupBy(delay_bucket().alias("delay_bucket"), "tenure_days")
        .agg(F.count("*").alias("exits"), F.count_if("is_event").alias("cancelled"))
    )
    bucket_window = Window.partitionBy("delay_bucket")
    survival = F.product(1 - F.col("cancelled") / F.col("at_risk"))
    return (
        exit_counts.withColumn(
            "at_risk", F.sum("exits").over(bucket_window.orderBy(F.desc("tenure_days")))
        )
        .where(F.col("cancelled") > 0)
        .select("delay_bucket", "tenure_days", "at_risk", "cancelled")
        .withColumn("survival", survival.over(bucket_window.orderBy("tenure_days")))
    )
