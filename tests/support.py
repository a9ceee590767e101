"""Test helpers for writing input data directories and comparing results."""

import csv
import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from churnledger.sources.schemas import SCHEMAS

PARSERS = {
    "long": int,
    "integer": int,
    "double": float,
    "decimal": Decimal,
    "string": str,
    "boolean": "True".__eq__,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def parse_rows(csv_text, schema):
    """Parse CSV text into typed rows, treating empty fields as null."""
    parsers = [PARSERS[field.dataType.typeName()] for field in schema]
    return [
        [
            parse(text) if text else None
            for parse, text in zip(parsers, fields, strict=True)
        ]
        for fields in csv.reader(line.strip() for line in csv_text.strip().splitlines())
    ]


def make_arrow_table(name, rows):
    """Build an Arrow table with the named table's schema from tuples or CSV text."""
    schema = SCHEMAS[name]
    if isinstance(rows, str):
        rows = parse_rows(rows, schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(output_dir, **tables):
    """Write every table to a directory as Parquet. Unspecified tables are written empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def derive_tables(source_dir, output_dir, **queries):
    """Copy a data directory, replacing the given tables with query results. None omits a table."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    connection = connect_duckdb(source_dir)
    for name in SCHEMAS:
        if query := queries.get(name, f"FROM {name}"):
            connection.sql(query).write_parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with the directory's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, with a tolerance of 1e-9 for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_rows(df, expected_csv):
    """Assert that the DataFrame's rows match the CSV text, in any order."""
    assert_same_rows(df.collect(), parse_rows(expected_csv, df.schema))


def physical_plan(df):
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    non_float_key = [
        (v is None, type(v).__name__, v) for v in row if not isinstance(v, float)
    ]
    return non_float_key, [round(v, 4) for v in row if isinstance(v, float)]
