"""Line-level validation of CSV files from branch offices."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnledger.functions.csv_text import (
    is_valid_for_type,
    split_fields,
    strip_byte_order_mark,
)
from churnledger.functions.numbers import MONEY
from churnledger.functions.terms import all_not_null
from churnledger.operators.ordered import running_total, scan
from churnledger.operators.skew import lookup, spread_if_narrow
from churnledger.sources.schemas import BRANCH_FILE_SCHEMAS, FEED_SCHEMAS, TEXT
from churnledger.sources.workspace import materialize

LINE_COLUMNS = FEED_SCHEMAS["csv_lines"].names


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Convert `read_raw_lines` output for files named `<table>.csv` to the `csv_lines` feed.

    Lines are numbered with range-sliced scans, so even a single large file is spread across tasks.
    """
    row_number = running_total(F.lit(1))
    arrival_order = ["arrived", "file_name", "block", "place"]
    numbered = materialize(
        scan(materialize(raw_lines), [], arrival_order, line_id=row_number)
    )
    return scan(numbered, ["file_name"], ["line_id"], line_no=row_number).select(
        "line_id",
        F.regexp_extract("file_name", r"([^/]*)\.csv$", 1).alias("table_name"),
        "file_name",
        F.col("line_no").cast("int"),
        "line_text",
    )


def validate_lines(
    lines: DataFrame, schemas: Mapping[str, StructType] = BRANCH_FILE_SCHEMAS
) -> DataFrame:
    """Split each non-header line into fields and add its validation outcome.

    The outcome is the first of 'bad_header', 'blank', 'bad_shape', 'bad_value' and 'no_id' that
    applies, otherwise 'loaded'. Lines are validated independently, so a file can span many tasks.
    """
    types_by_table = [
        F.when(
            F.col("table_name") == table,
            F.lit([c.dataType.simpleString() for c in schema]),
        )
        for table, schema in schemas.items()
    ]
    types_to_check = dict.fromkeys(
        c.dataType for s in schemas.values() for c in s if c.dataType != TEXT
    )

    def is_valid_field(text: Column, type_name: Column) -> Column:
        checks = [
            F.when(type_name == dtype.simpleString(), is_valid_for_type(text, dtype))
            for dtype in types_to_check
        ]
        return F.when(text.isNotNull(), F.coalesce(*checks))

    outcome = (
        F.when(~all_not_null("has_header"), "bad_header")
        .when(F.col("line_text") == "", "blank")
        .when(~F.array_size("fields").eqNullSafe(F.array_size("kinds")), "bad_shape")
        .when(
            F.array_contains(F.zip_with("fields", "kinds", is_valid_field), False),
            "bad_value",
        )
        .when(F.get("fields", 0).isNull(), "no_id")
        .otherwise("loaded")
    )
    data_lines = lines.where(F.col("line_no") > 1)
    return (
        lookup(
            data_lines,
            _match_headers(lines, schemas),
            on=["file_name", "table_name"],
            sampled=lines,
        )
        .transform(spread_if_narrow, "line_id")
        .withColumns(
            {
                "fields": split_fields(F.col("line_text")),
                "kinds": F.coalesce(*types_by_table),
            }
        )
        .select(*LINE_COLUMNS, "fields", outcome.alias("outcome"))
    )


def _match_headers(lines: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Return the table whose column names match each file's header."""
    header = strip_byte_order_mark(F.col("line_text"))
    table_matches = [
        F.when(header == ",".join(s.names), table) for table, s in schemas.items()
    ]
    return (
        lines.where(F.col("line_no") == 1)
        .groupBy("file_name", F.coalesce(*table_matches).alias("table_name"))
        .agg(F.lit(True).alias("has_header"))
    )


def parse_records(validated_lines: DataFrame, table: str) -> DataFrame:
    """Parse the valid lines for `table` into typed rows, keeping the source `line_id`."""
    typed_columns = [
        F.get("fields", i).try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(BRANCH_FILE_SCHEMAS[table])
    ]
    accepted = validated_lines.where(
        (F.col("table_name") == table) & (F.col("outcome") == "loaded")
    )
    return accepted.select(*typed_columns, "line_id")


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return rejected lines with their file name, line number, text and rejection reason."""
    rejected = validated_lines.where(F.col("outcome") != "loaded")
    return rejected.select(*LINE_COLUMNS, F.col("outcome").alias("reason"))


def get_line_outcomes(validated_lines: DataFrame) -> DataFrame:
    """Return each line's validation outcome, with the record ID for loaded lines."""
    record_id = F.when(
        F.col("outcome") == "loaded", F.get("fields", 0).try_cast("long")
    )
    return validated_lines.select(
        "line_id", "table_name", "outcome", record_id.alias("record_id")
    )


def validate_payment_lines(lines: DataFrame) -> DataFrame:
    """Validate payment files only, rejecting amounts with more integer digits than `MONEY` holds."""
    schema = BRANCH_FILE_SCHEMAS["payments"]
    relevant_lines = lines.where(
        (F.col("table_name") == "payments") | (F.col("line_no") == 1)
    )
    amount = F.get("fields", schema.names.index("amount"))
    outcome = F.col("outcome")
    has_too_many_digits = amount.rlike(f"[0-9]{{{MONEY.precision - MONEY.scale + 1}}}")
    return validate_lines(relevant_lines, {"payments": schema}).withColumn(
        "outcome",
        F.when((outcome == "loaded") & has_too_many_digits, "bad_value").otherwise(
            outcome
        ),
    )


def to_payment_ledger(payments: DataFrame) -> DataFrame:
    """Deduplicate payments and add `line_id` and `action` columns to track the last correction."""
    return payments.distinct().withColumns(
        {"line_id": F.lit(None).cast("long"), "action": F.lit("kept")}
    )


def get_payment_corrections(validated_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ledger rows to upsert for payments whose latest valid line is not yet applied."""
    records = parse_records(validated_lines, "payments")
    latest_line = F.max_by(F.struct(*records.columns[1:]), "line_id").alias("line")
    existing = ledger.select(
        "payment_id", "booked_at", "action", F.col("line_id").alias("held_line")
    )
    is_new = ~all_not_null("action") | (F.col("action") == "inserted")
    return (
        records.groupBy("payment_id")
        .agg(latest_line)
        .select("payment_id", "line.*")
        .join(existing, "payment_id", "left")
        .where(~all_not_null("held_line") | (F.col("held_line") < F.col("line_id")))
        .withColumn("action", F.when(is_new, "inserted").otherwise("updated"))
        .select(*ledger.columns)
    )
