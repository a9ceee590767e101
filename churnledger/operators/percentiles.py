"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger.operators.ordered import group_total, running_total, scan
from churnledger.sources.workspace import materialize


def rank_values(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Rank a histogram with one row per group and value, for use with `percentile`.

    Spark's built-in exact percentile holds a whole group in memory. This ranks the values with
    a sliced running count instead. Rows with null values are kept but do not affect the ranks.
    """
    weight = F.when(F.col(value_col).isNotNull(), F.col(count_col)).otherwise(0)
    return scan(
        materialize(histogram),
        keys,
        [value_col],
        _rank=running_total(weight),
        _size=group_total(weight),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ranked values to the nearest-rank percentile, at rank ceil(percent * n / 100)."""
    return F.min(
        F.when(F.col("_rank") * 100 >= F.col("_size") * percent, F.col(value_col))
    )
