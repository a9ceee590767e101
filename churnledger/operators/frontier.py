"""Two-dimensional Pareto frontier (skyline query) without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnledger.functions.terms import all_not_null
from churnledger.operators.skew import lookup
from churnledger.sources.workspace import materialize

NUM_BINS = 1024


def find_pareto_frontier(
    df: DataFrame, keys: Sequence[str], x: str, y: str, num_bins: int = NUM_BINS
) -> DataFrame:
    """Return the non-dominated rows in each group, maximizing both `x` and `y`.

    The range of `x` is split into equal-width bins. The maximum `y` of the higher bins prunes
    nearly all rows before a shuffle, and only the remaining distinct values are sorted within
    each bin. Tied rows do not dominate each other, a null key forms its own group, and rows with
    a null `x` or `y` are excluded. `df` is scanned more than once.
    """
    min_x, max_x = df.agg(F.min(x), F.max(x)).first()
    bounds = (F.lit(bound).cast("double") for bound in (min_x, max_x))
    bin_id = F.coalesce(
        F.width_bucket(F.col(x).cast("double"), *bounds, num_bins), F.lit(0)
    )
    group_key = F.struct(F.lit(0), *keys)
    bin_keys = ["_group", "_strip"]
    binned = df.where(all_not_null(x, y)).withColumns(
        {"_group": group_key, "_strip": bin_id}
    )

    bin_maxima = binned.groupBy(*bin_keys).agg(F.max(y).alias(y))
    thresholds = materialize(
        bin_maxima.select(
            *bin_keys, _max_over_higher_positions(y, ["_group"], "_strip").alias("_bar")
        )
    )
    exceeds_threshold = ~all_not_null("_bar") | (F.col(y) > F.col("_bar"))
    candidates = lookup(binned, thresholds, on=bin_keys).where(exceeds_threshold)

    points = candidates.groupBy(*bin_keys, x).agg(F.max(y).alias(y))
    frontier = points.withColumn(
        "_bar", _max_over_higher_positions(y, bin_keys, x)
    ).where(exceeds_threshold)
    frontier = materialize(
        frontier.select("_group", x, y, F.lit(True).alias("_is_unbeaten"))
    )
    non_dominated = lookup(candidates, frontier, on=["_group", x, y]).where(
        "_is_unbeaten"
    )
    return non_dominated.select(*df.columns)


def _max_over_higher_positions(
    value_col: str, keys: Sequence[str], order_col: str
) -> Column:
    window = Window.partitionBy(*keys).orderBy(F.desc(order_col))
    return F.max(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
