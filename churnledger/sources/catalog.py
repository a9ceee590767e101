"""Publish tables to the catalog so analysts can query them in SQL.

A session caches the file listing of a table it has queried, so replacing the table would cause
stale reads. Views and partitions are not cached. Each table version is therefore added as a
partition in `<database>_editions`, where the single-row view `current` points to the active
versions, and the published name is a view over the active partition. Altering `current` switches
all tables atomically, in every session.
"""

import hashlib
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from churnledger.sources.schemas import CORE_SCHEMAS
from churnledger.sources.store import Store
from churnledger.sources.tables import Tables

CORE_DATABASE = "subscription_core"


def publish(store: Store, tables: Mapping[str, DataFrame], database: str) -> Tables:
    """Commit the tables to the store, register them in the database and return them.

    The catalog is updated only after all rows are written, so readers see the old tables until
    then, and a rerun completes an interrupted run. The tables are not bucketed by customer to
    avoid skew: a large account would be read by a single task.
    """
    validate_identifier(database)
    store.commit(
        tables, published=sorted({*store.progress.get("published", []), *tables})
    )
    return register_tables(store, tables, database)


def is_published(store: Store) -> bool:
    """Return whether all six core tables have been published to the store."""
    return set(CORE_SCHEMAS) <= set(store.progress.get("published", []))


def register_tables(store: Store, names: Iterable[str], database: str) -> Tables:
    """Register committed tables in a database, creating it if needed. No data is copied."""
    validate_identifier(database)
    spark = store.spark
    versions_db = f"{database}_editions"
    for name in (database, versions_db):
        location = _quote_sql_string(f"{store.root}/{name}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location}")

    current_view, active_versions, view_queries = f"{versions_db}.current", {}, {}
    if spark.catalog.tableExists(current_view):
        active_versions = spark.table(current_view).first().asDict()
    for name in names:
        [path], schema_ddl = store.paths(name), store.schema(name).toNullable().toDDL()
        backing_table, version = f"{name}_{_digest(schema_ddl)}", _digest(path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {versions_db}.{backing_table} ({schema_ddl}) USING parquet "
            f"PARTITIONED BY (_edition STRING) LOCATION {_quote_sql_string(f'{store.root}/{versions_db}.db')}"
        )
        spark.sql(
            f"ALTER TABLE {versions_db}.{backing_table} "
            f"ADD IF NOT EXISTS PARTITION (_edition = '{version}') LOCATION {_quote_sql_string(path)}"
        )
        active_versions[backing_table] = version
        view_queries[name] = (
            f"SELECT * EXCEPT (_edition) FROM {versions_db}.{backing_table} "
            f"WHERE _edition = (SELECT {backing_table} FROM {current_view})"
        )

    select_list = ", ".join(
        f"'{version}' AS {backing_table}"
        for backing_table, version in active_versions.items()
    )
    define_view(spark, current_view, f"SELECT {select_list}")
    for name, query in view_queries.items():
        define_view(spark, f"{database}.{name}", query)
    return Tables.from_catalog(spark, database)


def define_view(spark: SparkSession, view: str, query: str) -> None:
    """Create a view or atomically alter an existing one. A table of the same name is dropped."""
    exists = spark.catalog.tableExists(view)
    if exists and spark.catalog.getTable(view).tableType != "VIEW":
        spark.sql(f"DROP TABLE {view}")
        exists = False
    spark.sql(f"{'ALTER' if exists else 'CREATE'} VIEW {view} AS {query}")


def validate_identifier(database: str) -> None:
    """Raise ValueError unless the name is a valid unquoted SQL identifier."""
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"not a plain database name: {database!r}")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _quote_sql_string(value: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'"
