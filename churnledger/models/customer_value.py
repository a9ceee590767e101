"""Expected customer value: the sum of future charges, each weighted by the survival
probability at its billing date and by the collection rate."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.numbers import null_to_zero, integer_divide, total
from churnledger.operators.customers import with_addon_fees
from churnledger.operators.retention import with_tenure
from churnledger.operators.revenue import filter_paid_payments
from churnledger.operators.series import create_literal_df
from churnledger.sources.tables import Tables

# Hazards are piecewise constant per quarter of tenure; the last band is open-ended.
BAND_DAYS, BANDS = 90, 5

# Prior weights for smoothing towards the overall rates: days of exposure for a band's hazard,
# and number of charges for an account's collection rate.
PRIOR_DAYS, PRIOR_CHARGES = 10_000, 24

# An account that pays over twice its contracted amount has sites or terms missing from the
# tables. Its value is predicted from its recent run rate instead.
OFF_CONTRACT_RATIO, RUN_RATE_DAYS = 2, 60


def build_account_snapshot(
    tables: Tables, cutoff: date, horizon_days: int
) -> DataFrame:
    """Snapshot each subscription as of `cutoff`, with its actual_value over the horizon."""
    days_after = F.datediff("payment_date", F.lit(cutoff))
    amount = F.col("amount")
    periods = {
        "paid": days_after <= 0,
        "paid_lately": days_after.between(1 - RUN_RATE_DAYS, 0),
        "actual_value": days_after.between(1, horizon_days),
    }
    payment_totals = (
        filter_paid_payments(tables.payments)
        .select("payment_id", "customer_id", "payment_date", "amount")
        .distinct()
        .groupBy("customer_id")
        .agg(
            *[
                F.sum(F.when(in_period, amount)).alias(name)
                for name, in_period in periods.items()
            ]
        )
    )
    contracts = with_addon_fees(
        with_tenure(tables.subscriptions, cutoff),
        tables.upsells.where(F.col("upsell_date") <= cutoff),
    )
    charge_count = integer_divide(F.col("tenure_days"), rules.CYCLE_DAYS) + 1
    charge = F.coalesce(
        F.col("monthly_fee") + F.col("upsell_fee"), F.col("paid") / charge_count
    )
    return contracts.join(payment_totals, "customer_id", "left").select(
        "customer_id",
        "tenure_days",
        "is_event",
        charge_count.alias("charges"),
        F.greatest(charge, F.lit(0)).cast("double").alias("charge"),
        *[null_to_zero(name).cast("double").alias(name) for name in periods],
    )


def fit(accounts: DataFrame) -> DataFrame:
    """Estimate the daily cancellation hazard per tenure band and the overall collection rate."""
    tenure = F.col("tenure_days")
    amount_due = F.col("charges") * F.col("charge")
    band = F.least(integer_divide(tenure, BAND_DAYS), F.lit(BANDS - 1))
    on_contract = ~_is_off_contract()
    totals = accounts.agg(
        F.array(
            *[F.count_if(F.col("is_event") & (band == b)) for b in range(BANDS)]
        ).alias("ends"),
        F.array(*[total(_days_in_band(tenure, b)) for b in range(BANDS)]).alias("days"),
        total(F.when(on_contract, F.greatest("paid", F.lit(0)))).alias("paid"),
        total(F.when(on_contract, amount_due)).alias("due"),
    ).first()

    overall_hazard = sum(totals.ends) / max(sum(totals.days), 1)
    collection_rate = round(totals.paid / totals.due, 9) if totals.due else 1.0
    rows = [
        (
            b * BAND_DAYS,
            (events + overall_hazard * PRIOR_DAYS) / (days + PRIOR_DAYS),
            collection_rate,
        )
        for b, (events, days) in enumerate(zip(totals.ends, totals.days))
    ]
    schema = "from_tenure_days int, daily_hazard double, collection_rate double"
    return create_literal_df(accounts.sparkSession, rows, schema)


def predict(accounts: DataFrame, model: DataFrame, horizon_days: int) -> DataFrame:
    """Return the actual and predicted value of each subscription active at the cutoff."""
    bands = sorted(model.collect())
    tenure = F.col("tenure_days")

    def cumulative_hazard(days: Column) -> Column:
        return sum(
            band.daily_hazard * _days_in_band(days, b) for b, band in enumerate(bands)
        )

    def add_charge(acc: Column, cycle: Column) -> Column:
        billing_day = (F.col("charges") + cycle) * rules.CYCLE_DAYS
        survival = F.exp(cumulative_hazard(tenure) - cumulative_hazard(billing_day))
        return acc + F.when(billing_day <= tenure + horizon_days, survival).otherwise(
            0.0
        )

    cycles = F.sequence(F.lit(0), F.lit(horizon_days // rules.CYCLE_DAYS))
    prior_yield = F.col("charge") * bands[0].collection_rate
    smoothed_yield = (F.col("paid") + PRIOR_CHARGES * prior_yield) / (
        F.col("charges") + PRIOR_CHARGES
    )
    run_rate = F.col("paid_lately") * rules.CYCLE_DAYS / RUN_RATE_DAYS
    charge_yield = F.when(_is_off_contract(), run_rate).otherwise(smoothed_yield)
    value = F.greatest(
        charge_yield * F.aggregate(cycles, F.lit(0.0), add_charge), F.lit(0.0)
    )
    return accounts.where(~F.col("is_event")).select(
        "customer_id", "actual_value", F.round(value, 2).alias("predicted_value")
    )


def _is_off_contract() -> Column:
    return F.col("paid") > OFF_CONTRACT_RATIO * F.col("charges") * F.col("charge")


def _days_in_band(tenure: Column, band: int) -> Column:
    days = F.greatest(tenure - band * BAND_DAYS, F.lit(0))
    return days if band == BANDS - 1 else F.least(days, F.lit(BAND_DAYS))
