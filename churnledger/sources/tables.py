"""Load a job's input tables from a data folder, the catalog or existing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from urllib.parse import urlparse
from urllib.request import url2pathname

import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnledger.sources.csv_files import read_external_csv
from churnledger.sources.folders import Folder
from churnledger.sources.schemas import (
    BRANCH_FILE_SCHEMAS,
    CORE_SCHEMAS,
    SCHEMAS,
    SchemaError,
    find_schema_mismatches,
)
from churnledger.sources.workspace import run_concurrently


class Tables:
    """Lazily loaded input tables, accessed as `tables.payments` or `tables["payments"]`."""

    def __init__(self, reader: Callable[[str], DataFrame]):
        self._read = reader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, declared: bool = True
    ) -> Tables:
        """Load tables from `<name>.parquet`, falling back to `<name>.csv` (file or folder).

        Loading a table that lacks a declared column raises SchemaError, except for booked_at,
        which branch office payments omit. If `declared` is False, this check is skipped and
        Parquet schemas are inferred.
        """
        data_folder = Folder(spark, folder)

        def read_table(name: str) -> DataFrame:
            required = (
                BRANCH_FILE_SCHEMAS.get(name, SCHEMAS[name]).names if declared else []
            )
            if not data_folder.has(f"{name}.parquet") and data_folder.has(
                f"{name}.csv"
            ):
                df = read_external_csv(spark, f"{folder}/{name}.csv", SCHEMAS[name])
                _require_columns(name, required, df.columns)
                return df
            path = f"{folder}/{name}.parquet"
            return (
                read_parquet(spark, path, name, required)
                if declared
                else spark.read.parquet(path)
            )

        return cls(read_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Tables:
        """Load tables from a catalog database."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Tables:
        """Wrap existing DataFrames as named tables."""
        return cls(dataframes.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def core(self) -> dict[str, DataFrame]:
        """Return the six core tables, keyed by name."""
        return {name: self[name] for name in CORE_SCHEMAS}


def read_parquet(
    spark: SparkSession, path: str, table: str, required: Sequence[str] | None = None
) -> DataFrame:
    """Read a table's declared columns, raising SchemaError if a `required` one is missing.

    All columns are required by default. Spark would silently read a missing column as nulls, so
    the footers of the first and last files are checked, which does not trigger a Spark job.
    """
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    files = df._jdf.inputFiles()
    present = set(SCHEMAS[table].names)
    for index in {0, len(files) - 1} if len(files) else ():
        present &= _parquet_columns(spark, files[index])
    _require_columns(
        table, SCHEMAS[table].names if required is None else required, present
    )
    missing = set(SCHEMAS[table].names) - present
    return df.drop(*missing) if missing else df


def _parquet_columns(spark: SparkSession, file_uri: str) -> set[str]:
    """Return a file's column names. PyArrow is faster, but only Hadoop supports every file system."""
    if (parsed_uri := urlparse(file_uri)).scheme == "file":
        return {
            name.lower() for name in pq.read_schema(url2pathname(parsed_uri.path)).names
        }

    def get_jvm_class(name: str):
        return getattr(spark._jvm, name)

    path = get_jvm_class("org.apache.hadoop.fs.Path")(
        get_jvm_class("java.net.URI")(file_uri)
    )
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    footer = get_jvm_class("org.apache.parquet.hadoop.ParquetFileReader").readFooter(
        hadoop_conf, path
    )
    schema = footer.getFileMetaData().getSchema()
    return {schema.getFieldName(i).lower() for i in range(schema.getFieldCount())}


def _require_columns(
    table: str, required: Sequence[str], present: Collection[str]
) -> None:
    if missing := [column for column in required if column not in present]:
        raise SchemaError(f"{table}: {', '.join(missing)} missing")


def load_validated_tables(
    spark: SparkSession, folder: str, required: Mapping[str, Sequence[str]]
) -> Tables:
    """Load tables and validate their required columns, raising one SchemaError for all failures."""
    tables = Tables.from_folder(spark, folder, declared=False)

    def validate_table(name: str, columns: Sequence[str]) -> list[str]:
        try:
            return find_schema_mismatches(
                tables[name], StructType([SCHEMAS[name][c] for c in columns])
            )
        except AnalysisException as error:
            return [f"cannot be read ({error.getCondition()})"]

    table_errors = run_concurrently(validate_table, required)
    messages = [
        f"{name}: {message}" for name in table_errors for message in table_errors[name]
    ]
    if messages:
        raise SchemaError("; ".join(messages))
    return tables


def load_validated_core_tables(
    spark: SparkSession, folder: str
) -> dict[str, DataFrame]:
    """Load the six core tables, raising one SchemaError that lists any schema mismatches."""
    return load_validated_tables(
        spark, folder, {name: CORE_SCHEMAS[name].names for name in CORE_SCHEMAS}
    ).core()
