"""Per-key interval overlaps, unions and differences without all-pairs comparisons.

An interval is a row with integer bounds and is half-open: [`start`, `stop`). Empty intervals and
those with a null endpoint or key overlap nothing.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger.functions.numbers import to_decimal, flag
from churnledger.functions.terms import all_not_null
from churnledger.operators.ordered import previous_non_null, running_total, scan
from churnledger.operators.series import union_by_name, explode_range
from churnledger.operators.skew import (
    explode_salts,
    find_hot_keys,
    assign_salt,
    get_shuffle_partitions,
    shuffled_if_large,
)
from churnledger.sources.workspace import materialize

# Bin width grows by a factor of 2^3 at each level.
LEVEL_BITS = 3

# Tie-break order for events at the same position, so that adjacent intervals do not overlap.
_CLOSING, _PERIOD_STOP, _PERIOD_START, _OPENING = range(4)


def add_overlap_totals(
    periods: DataFrame, intervals: DataFrame, keys: Sequence[str], interval_id: str
) -> DataFrame:
    """Add interval overlap counts and total overlap length to each period.

    `overlaps` counts the overlapping intervals, `carried_in` counts those that started before the
    period, and `shared` is the sum of the overlap lengths.

    Uses a sweep line rather than a join, since a large account's long intervals overlap nearly all
    its periods. Endpoints are ordered per key with running totals of intervals opened, intervals
    closed and length covered, and each period takes the difference between its two endpoints.
    Both inputs are deduplicated and are scanned more than once.
    """
    is_valid = F.col("start") < F.col("stop")
    position = F.col("at")
    event = F.col("event")
    period = F.struct("*").alias("period")
    timeline = union_by_name(
        [
            periods.select(
                *keys, period, _explode_endpoints(_PERIOD_START, _PERIOD_STOP)
            ),
            intervals.where(is_valid & all_not_null(interval_id, *keys)).select(
                *keys,
                F.col(interval_id).alias("interval"),
                _explode_endpoints(_OPENING, _CLOSING),
            ),
        ]
    )
    open_flag = flag(event == _OPENING)
    close_flag = flag(event == _CLOSING)
    running_totals = scan(
        timeline,
        keys,
        ["at", "event", "interval", "period"],
        distinct=True,
        opened=running_total(open_flag),
        closed=running_total(close_flag),
        offset=running_total(
            to_decimal(F.coalesce(position * (close_flag - open_flag), F.lit(0)))
        ),
    )

    is_stop = event == _PERIOD_STOP
    open_count = F.col("opened") - F.col("closed")
    covered_length = to_decimal(position) * open_count + F.col("offset")
    metrics = {
        "overlaps": F.when(is_stop, F.col("opened")).otherwise(-F.col("closed")),
        "carried_in": F.when(is_stop, 0).otherwise(open_count),
        "shared": F.when(is_stop, covered_length).otherwise(-covered_length),
    }
    is_valid_period = F.col("period.start") < F.col("period.stop")
    totals = [
        F.sum(F.when(is_valid_period, expr).otherwise(0)).alias(name)
        for name, expr in metrics.items()
    ]
    return (
        running_totals.where(all_not_null("period"))
        .groupBy("period")
        .agg(*totals)
        .select("period.*", *metrics)
    )


def overlap_join(many: DataFrame, few: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each overlapping pair of rows once, with the `start` and `stop` of the intersection.

    Each interval is assigned to the lowest level whose bin width is at least its length, so it
    spans at most two bins. A pair is matched at the longer interval's level, in the bin where the
    overlap starts. Hot keys in `many` are also salted. The inputs must not share column names
    other than the keys and endpoints, and both are scanned more than once.
    """
    is_hot = find_hot_keys(many, keys)
    num_salts = get_shuffle_partitions(many.sparkSession)
    left, right = _with_bin_level(many), _with_bin_level(few)
    left_levels, right_levels = (
        df.agg(F.collect_set("_own")).first()[0] for df in (left, right)
    )
    left = _assign_bins(left, right_levels, is_left=True).withColumn(
        "_lane", assign_salt(is_hot, num_salts, *many.columns)
    )
    right = _assign_bins(right, left_levels, is_left=False).withColumn(
        "_lane", explode_salts(is_hot, num_salts)
    )
    right = shuffled_if_large(
        right.withColumnsRenamed({"start": "_start", "stop": "_stop"})
    )
    bin_keys = ["_left_hosts", "_level", "_bin", "_lane"]
    start = F.greatest("start", "_start")
    stop = F.least("stop", "_stop")
    return (
        left.join(right, [*keys, *bin_keys])
        .where((start < stop) & (_bin(start) == F.col("_bin")))
        .withColumns({"start": start, "stop": stop})
        .drop(*bin_keys, "_start", "_stop")
    )


def union(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals per key, returning their `start` and `stop`."""
    return _find_maximal_intervals([intervals], keys, lambda is_open: is_open)


def difference(
    intervals: DataFrame, removed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the maximal intervals per key that are covered by `intervals` but not by `removed`."""
    return _find_maximal_intervals(
        [intervals, removed], keys, lambda is_open, is_removed: is_open & ~is_removed
    )


def _find_maximal_intervals(
    dfs: Sequence[DataFrame], keys: Sequence[str], predicate: Callable[..., Column]
) -> DataFrame:
    """Find the maximal intervals over which `predicate` is true.

    `predicate` takes one boolean column per input, indicating whether it has an open interval.

    Endpoints at the same position are summed map-side, so duplicates add no shuffle cost. Running
    totals then locate the predicate's transitions, which alternate between starts and stops.
    A large key's timeline is scanned in chunks.
    """
    delta_cols = [f"_side{i}" for i in range(len(dfs))]
    position = F.col("at")
    is_valid = (F.col("start") < F.col("stop")) & all_not_null(*keys)
    endpoints = [
        df.where(is_valid).select(
            *keys, _explode_endpoints(1, -1), F.lit(name).alias("_side")
        )
        for name, df in zip(delta_cols, dfs)
    ]
    delta_exprs = [
        F.sum(F.col("event") * flag(F.col("_side") == name)).alias(name)
        for name in delta_cols
    ]
    deltas = materialize(
        union_by_name(endpoints).groupBy(*keys, "at").agg(*delta_exprs)
    )
    open_counts = {f"{name}_open": running_total(F.col(name)) for name in delta_cols}
    state_after = predicate(*(F.col(count_col) > 0 for count_col in open_counts))
    state_before = predicate(
        *(
            F.col(count_col) > F.col(name)
            for count_col, name in zip(open_counts, delta_cols)
        )
    )
    transitions = scan(deltas, keys, ["at"], **open_counts).where(
        state_before != state_after
    )
    transitions = materialize(
        transitions.select(*keys, position, state_before.alias("_is_stop"))
    )
    stops = scan(transitions, keys, ["at"], start=previous_non_null(position)).where(
        "_is_stop"
    )
    return stops.select(*keys, "start", position.alias("stop"))


def _explode_endpoints(start_event: int, stop_event: int) -> Column:
    return F.stack(
        F.lit(2), "start", F.lit(start_event), "stop", F.lit(stop_event)
    ).alias("at", "event")


def _with_bin_level(intervals: DataFrame) -> DataFrame:
    length = (to_decimal(F.col("stop")) - F.col("start")).cast("double")
    bits = F.least(F.ceil(F.log2(length) / LEVEL_BITS) * LEVEL_BITS, F.lit(63))
    return intervals.where(F.col("start") < F.col("stop")).withColumn(
        "_own", bits.cast("int")
    )


def _assign_bins(
    intervals: DataFrame, other_levels: Sequence[int], is_left: bool
) -> DataFrame:
    """Bin each interval at its own level and replicate it to the other side's higher levels.

    `_left_hosts` ensures that replicas never join to other replicas. When levels are equal, the
    right side is replicated.
    """
    min_level = F.col("_own") + int(is_left)
    replica_levels = F.filter(
        F.lit(other_levels).cast("array<int>"), lambda level: level >= min_level
    )
    exploded = intervals.select(
        "*", F.posexplode(F.array_prepend(replica_levels, F.col("_own")))
    )
    return (
        exploded.toDF(*intervals.columns, "_visit", "_level")
        .withColumn("_left_hosts", (F.col("_visit") == 0) == is_left)
        .withColumn(
            "_bin", explode_range(_bin(F.col("start")), _bin(F.col("stop") - 1))
        )
        .drop("_own", "_visit")
    )


def _bin(position: Column) -> Column:
    return F.call_function("shiftright", position.cast("long"), F.col("_level"))
