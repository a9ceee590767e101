"""Helpers for aggregated time series and metrics, whose size is bounded by the date range."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def explode_range(first: Column, last: Column) -> Column:
    """Emit one row per integer from `first` to `last` inclusive, or none if `last` < `first`."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def fill_gaps(
    series: DataFrame, keys: Sequence[str], step_col: str, first: Column, last: Column
) -> DataFrame:
    """Add zero-filled rows for each key's missing steps from `first` to `last` inclusive.

    `series` must be unique by key and integer step, with all steps within the range. Each row
    generates the missing steps that follow it, which avoids joining a calendar table.
    """
    step_window = Window.partitionBy(*keys).orderBy(step_col)
    ranges = series.withColumns(
        {
            "_from": F.when(
                F.lag(step_col).over(step_window).isNull(), first
            ).otherwise(F.col(step_col)),
            "_to": F.coalesce(F.lead(step_col).over(step_window) - 1, last),
        }
    )
    is_observed = F.col("_step") == F.col(step_col)
    value_cols = [name for name in series.columns if name not in (*keys, step_col)]
    return ranges.withColumn(
        "_step", explode_range(F.col("_from"), F.col("_to"))
    ).select(
        *keys,
        F.col("_step").alias(step_col),
        *[
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in value_cols
        ],
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_metrics(metrics: Iterable[DataFrame]) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned = union_by_name(metrics)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid executor Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
