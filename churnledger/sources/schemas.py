"""Declared schemas for all input tables. The first column of each is the table's ID."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from churnledger.functions.numbers import MONEY

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
MOMENT = TimestampNTZType()
FLAG = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PROFILE_FIELDS = dict(
    customer_id=ID,
    signup_date=DATE,
    region=TEXT,
    age_group=TEXT,
    acquisition_channel=TEXT,
    contract_length_months=INT,
)
_SUBSCRIPTION_FIELDS = dict(
    start_date=DATE, monthly_fee=MONEY, status=TEXT, cancellation_date=DATE
)

CORE_SCHEMAS = {
    "customers": _build_schema(**_PROFILE_FIELDS),
    "subscriptions": _build_schema(
        subscription_id=ID, customer_id=ID, **_SUBSCRIPTION_FIELDS
    ),
    "installations": _build_schema(
        installation_id=ID,
        customer_id=ID,
        scheduled_date=DATE,
        completed_date=DATE,
        installation_delay_days=INT,
        over_sla_flag=FLAG,
        first_time_success_flag=FLAG,
    ),
    "support_tickets": _build_schema(
        ticket_id=ID,
        customer_id=ID,
        created_date=DATE,
        issue_type=TEXT,
        resolved_flag=FLAG,
        resolution_time_hours=DoubleType(),
    ),
    "upsells": _build_schema(
        upsell_id=ID,
        customer_id=ID,
        upsell_type=TEXT,
        upsell_date=DATE,
        upsell_monthly_fee=MONEY,
    ),
    "payments": _build_schema(
        payment_id=ID,
        customer_id=ID,
        payment_date=DATE,
        amount=MONEY,
        payment_status=TEXT,
        booked_at=MOMENT,
    ),
}

FEED_SCHEMAS = {
    "signups": _build_schema(
        **_PROFILE_FIELDS,
        base_fee=MONEY,
        lead_days=INT,
        raw_delay_days=DecimalType(5, 1),
    ),
    "addon_orders": _build_schema(
        order_id=ID, customer_id=ID, upsell_type=TEXT, order_date=DATE
    ),
    "cancellation_requests": _build_schema(
        request_id=ID, customer_id=ID, window_frac=DecimalType(5, 4), note=TEXT
    ),
    "subscription_changes": _build_schema(
        change_id=ID,
        subscription_id=ID,
        customer_id=ID,
        changed_at=MOMENT,
        is_delete=FLAG,
        **_SUBSCRIPTION_FIELDS,
    ),
    "csv_lines": _build_schema(
        line_id=ID, table_name=TEXT, file_name=TEXT, line_no=INT, line_text=TEXT
    ),
    "price_rules": _build_schema(label=TEXT, kind=TEXT, amount=MONEY),
    "addon_offers": _build_schema(
        offer_id=ID,
        customer_id=ID,
        offer_date=DATE,
        upsell_type=TEXT,
        is_treated=FLAG,
        accepted_flag=FLAG,
    ),
}

SCHEMAS = CORE_SCHEMAS | FEED_SCHEMAS

# Branch offices send the core tables without booked_at, which is only set by head office billing.
BRANCH_FILE_SCHEMAS = {
    name: StructType([field for field in schema if field.name != "booked_at"])
    for name, schema in CORE_SCHEMAS.items()
}


class SchemaError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def find_schema_mismatches(df: DataFrame, expected_schema: StructType) -> list[str]:
    """Return a message for each expected column that is missing from `df` or has the wrong type."""
    actual_types = dict(df.dtypes)
    return [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
