"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs stray quotes, parses '12,50' as 1250 and rounds excess decimals.
External files with these problems must be rejected, so they are validated with regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
)

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers never backtrack, so a line of any length is matched in linear time.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def strip_byte_order_mark(line: Column) -> Column:
    """Remove one leading byte order mark from the line."""
    return F.regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields (null where empty). Return null for malformed quoting."""
    terminated_line = F.concat(line, F.lit(","))
    raw_fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"),
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),")),
    )
    return F.transform(raw_fields, _unquote)


def is_valid_for_type(text: Column, data_type: DataType) -> Column:
    """Check that non-null text is a well-formed, in-range value of the data type."""
    value = text.try_cast(data_type)
    in_range = (
        F.abs(value) < float("inf")
        if isinstance(data_type, DoubleType)
        else value.isNotNull()
    )
    return text.rlike(rf"\A(?:{_pattern_for_type(data_type)})\z") & in_range


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unescaped).otherwise(field)
    )


def _pattern_for_type(data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            return "-?[0-9]+"
        case DoubleType():
            return r"-?[0-9]+(\.[0-9]+)?"
        case DecimalType():
            return rf"-?[0-9]+(\.[0-9]{{1,{data_type.scale}}})?"
        case DateType():
            return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
        case BooleanType():
            return "(?i)true|false"
    raise TypeError(f"no CSV spelling is defined for {data_type.simpleString()}")
