"""Numeric helpers with explicit null handling, decimal precision and half-up rounding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(12, 2)

# Wide enough for any total, and the highest precision that Spark still stores in 64 bits.
MONEY_TOTAL = DecimalType(18, 2)


def clamp(value: Column, low, high) -> Column:
    """Clamp a value to [low, high], preserving nulls that least/greatest would replace."""
    return (
        F.when(value < low, F.lit(low)).when(value > high, F.lit(high)).otherwise(value)
    )


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return null_to_zero(F.sum(value))


def to_decimal(count: Column) -> Column:
    """Cast an integer to decimal to avoid overflow in products and float error in division."""
    return count.cast(DecimalType(19, 0))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null if the divisor is 0. Decimal division would lose scale."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """Return 100 x part / whole to two decimal places, ties away from zero; null if whole is 0."""
    return F.round(F.try_divide(to_decimal(part) * 100, to_decimal(whole)), 2)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of integers or decimals, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def bitmap_word_index(value: Column) -> Column:
    """Return the index of the 64-bit bitmap word that contains an integer's bit."""
    return F.shiftright(value, 6)


def bitmap_bit_mask(value: Column) -> Column:
    """Return the mask that selects an integer's bit within its bitmap word."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Jobs do this last, after all arithmetic."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
