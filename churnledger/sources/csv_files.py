"""Read and write spreadsheet-compatible UTF-8 CSV with a header row.

Quotes are escaped by doubling, backslashes are literal, nulls are empty fields, dates are yyyy-MM-dd
and booleans are True or False. A table is a directory of part files, each with its own header.
"""

import csv
import io
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from churnledger.functions.csv_text import BYTE_ORDER_MARK
from churnledger.sources.folders import Folder
from churnledger.sources.workspace import run_concurrently, new_intermediate_path

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Limit file size: a multiline CSV file is read by a single task, and must also fit in a worksheet.
ROWS_PER_FILE = 1_000_000


def export_csv(
    tables: Mapping[str, DataFrame], folder: str, byte_order_mark: bool = False
) -> dict[str, DataFrame]:
    """Write the tables to CSV concurrently and return DataFrames that read the exported files."""

    def export_table(name: str, df: DataFrame) -> DataFrame:
        path = write_csv(df, folder, name, byte_order_mark)
        return read_csv(df.sparkSession, path, df.schema)

    return run_concurrently(export_table, tables)


def write_csv(
    df: DataFrame, folder: str, name: str, byte_order_mark: bool = False
) -> str:
    """Write `folder/<name>.csv`, overwriting any previous export, and return its path.

    The byte order mark tells spreadsheet programs to decode accented labels as UTF-8.
    """
    path = f"{folder}/{name}.csv"
    if Folder(df.sparkSession, path).is_file():
        raise FileExistsError(
            f"{path} is not an earlier export, and will not be replaced"
        )
    if byte_order_mark:
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    _create_writer(df).csv(path, mode="overwrite")
    return path


def write_single_csv(
    df: DataFrame, folder: str, name: str, byte_order_mark: bool = False
) -> str:
    """Write `folder/<name>.csv` as a single file, overwriting any existing one, and return its path.

    Tasks compute and format the rows in parallel; only concatenating the part files is sequential.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}.csv"
    if Folder(spark, folder).has(f"{name}.csv") and not Folder(spark, path).is_file():
        raise IsADirectoryError(f"{path} is a folder, and will not be replaced")
    _create_writer(df).csv(temp_dir := new_intermediate_path(spark), header=False)
    part_files = [
        f"{temp_dir}/{n}" for n in Folder(spark, temp_dir).names() if n.endswith(".csv")
    ]
    csv.writer(header_buffer := io.StringIO(), lineterminator="\n").writerow(df.columns)
    header = BYTE_ORDER_MARK * byte_order_mark + header_buffer.getvalue()
    Folder(spark, folder).join_files(f"{name}.csv", header, part_files)
    Folder(spark, temp_dir).remove()
    return path


def _create_writer(df: DataFrame) -> DataFrameWriter:
    boolean_columns = [column for column, dtype in df.dtypes if dtype == "boolean"]
    formatted = df.withColumns(
        {c: F.initcap(F.col(c).cast("string")) for c in boolean_columns}
    )
    writer = formatted.write.options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )
    return writer.options(timestampNTZFormat=TIMESTAMP_FORMAT, lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_sep: str = "\n"
) -> DataFrame:
    """Read trusted CSV, failing fast if a header or value does not match the schema."""
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema, lineSep=line_sep)


def read_external_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV from another tool, detecting the columns and line separator from its header."""
    first_row = spark.read.text(path, lineSep="\n").first()
    header = (
        first_row.value.removeprefix(BYTE_ORDER_MARK)
        if first_row
        else ",".join(schema.names)
    )
    fields = [
        schema[name] if name in schema.names else StructField(name, StringType())
        for name in next(csv.reader([header]))
    ]
    return read_csv(
        spark, path, StructType(fields), "\r\n" if header.endswith("\r") else "\n"
    )


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the CSV files under `folder` as raw lines, with metadata for ordering."""
    return spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).select(
        F.col("_metadata.file_modification_time").alias("arrived"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
