"""Skew-resistant running totals and lag/lead for keys too large for a single task.

A window partitioned by customer sorts all rows of a corporate account in one task, and an
unpartitioned window does the same for the whole table. This module splits such hot keys into
contiguous slices at sampled boundaries. Windows run within each slice, and a summary table with
one row per slice supplies the values carried over from earlier and later slices. Keys that fit
in one task are never split and need only a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from churnledger.functions.numbers import flag, null_to_zero
from churnledger.operators.skew import MAX_SHARES, isin_null_safe, sample_rows

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated per slice and then merged.

    `over_rows` computes the local result within each slice. `summarize` aggregates each slice to
    one value, `over_slices` runs a window over those summaries to get the carry-over value, and
    `combine` merges that value into each row's local result.
    """

    value: Column
    over_rows: Callable[[str, WindowSpec], Column]
    summarize: Callable[[str, Column], Column]
    over_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    ignores_copies: bool = False


def running_total(value: Column) -> WindowMeasure:
    """Sum a non-null value per key, up to and including the current row."""
    return WindowMeasure(
        value,
        over_rows=_cumulative_sum(Window.currentRow),
        summarize=lambda name, _: F.sum(name),
        over_slices=_cumulative_sum(-1),
        combine=lambda local, carry: local + null_to_zero(carry),
    )


def group_total(value: Column) -> WindowMeasure:
    """Sum the value over all rows with the same key."""
    return WindowMeasure(
        value,
        over_rows=_cumulative_sum(Window.unboundedFollowing),
        summarize=lambda name, _: F.sum(name),
        over_slices=_cumulative_sum(Window.unboundedFollowing),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def previous_non_null(value: Column) -> WindowMeasure:
    """Get the previous non-null value for the same key (lag, ignoring nulls)."""
    return _nearest_non_null(value, "lag", F.max_by)


def following(value: Column) -> WindowMeasure:
    """Get the next non-null value for the same key (lead, ignoring nulls)."""
    return _nearest_non_null(value, "lead", F.min_by)


def _cumulative_sum(frame_end: int) -> Callable[[str, WindowSpec], Column]:
    return lambda name, rows: F.sum(name).over(
        rows.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _nearest_non_null(
    value: Column, offset_function: str, agg_function: Callable
) -> WindowMeasure:
    def get_offset_value(name: str, rows: WindowSpec) -> Column:
        return F.expr(f"{offset_function}(`{name}`) IGNORE NULLS").over(rows)

    def get_boundary_value(name: str, sort_key: Column) -> Column:
        return agg_function(name, F.when(F.col(name).isNotNull(), sort_key))

    return WindowMeasure(
        value,
        get_offset_value,
        get_boundary_value,
        get_offset_value,
        F.coalesce,
        ignores_copies=True,
    )


class RangeSlices:
    """Slice boundaries for rows grouped by `keys` and sorted by `order`, ascending, nulls first.

    `order` must uniquely identify rows within a key. With no keys, the whole table is one group.
    Boundaries are sampled once from `sampled` and then fixed, so a row's slice depends only on
    its own values and is deterministic across task retries.
    """

    def __init__(self, sampled: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        self._position = F.struct(*keys, *order)
        self._key_hash = F.xxhash64(F.lit(0), *keys)
        sort_keys_df = sampled.select(*keys, *order)
        # Also filtering on the leading ID column lets scans for hot keys skip row groups.
        self._id = (
            F.col(keys[0])
            if keys and sort_keys_df.dtypes[0][1] == "bigint"
            else F.lit(0)
        )
        self._cut_type = ArrayType(sort_keys_df.schema)
        boundaries = self._sample_cuts(sort_keys_df)
        self._cuts = [row.cut for row in boundaries]
        self._cut_keys = sorted({row.key_hash for row in boundaries})
        self._cut_ids = {row.id for row in boundaries}
        self._in_slice = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)

    @property
    def is_cut(self) -> Column:
        """Whether a row's key is split across multiple slices."""
        return isin_null_safe(self._id, self._cut_ids) & self._key_hash.isin(
            self._cut_keys
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the slice index (the number of boundaries before the row) using binary search."""
        rows = rows.withColumn(SLICE_COLUMN, F.lit(0))
        node_index = F.col(SLICE_COLUMN)
        for power in reversed(range(len(self._cuts).bit_length())):
            level_json = ",".join(self._cuts[2**power - 1 :: 2 ** (power + 1)])
            boundary = F.get(
                F.from_json(F.lit(f"[{level_json}]"), self._cut_type), node_index
            )
            rows = rows.withColumn(
                SLICE_COLUMN, 2 * node_index + flag(boundary < self._position)
            )

        # The generator acts as an optimizer barrier. Without it, Catalyst inlines each step into
        # the next, and the expression doubles in size with every level.
        return rows.withColumn(SLICE_COLUMN, F.explode(F.array(node_index)))

    def assign_distinct(self, rows: DataFrame) -> DataFrame:
        """Assign slices as in `assign` and drop exact duplicates.

        Duplicates are adjacent once sorted, so deduplication normally reuses the sort in `scan`.
        Repeated boundaries mean that one row's duplicates overflow a slice, in which case the
        input must be deduplicated first.
        """
        if len(set(self._cuts)) < len(self._cuts):
            return self.assign(rows.distinct())
        is_first = F.row_number().over(self._in_slice) == F.rank().over(self._in_slice)
        return (
            self.assign(rows)
            .withColumn("_first", is_first)
            .where("_first")
            .drop("_first")
        )

    def scan(
        self,
        rows: DataFrame,
        raw_df: DataFrame | None = None,
        tasks: int | None = None,
        **measures: WindowMeasure,
    ) -> DataFrame:
        """Add one column per measure to rows that already have a slice index.

        `raw_df` optionally holds the same rows before deduplication. If no measure is affected by
        duplicates, slice summaries are computed from it to avoid a second shuffle of the hot keys.
        `tasks` sets the number of partitions for the sort; by default Spark chooses.
        """
        value_exprs = {name: measure.value for name, measure in measures.items()}
        window_exprs = {
            name: m.over_rows(name, self._in_slice) for name, m in measures.items()
        }
        partitioned = (
            rows.repartition(tasks, *self.keys, SLICE_COLUMN) if tasks else rows
        )
        local_results = partitioned.withColumns(value_exprs).withColumns(window_exprs)
        if not self._cuts:
            return local_results

        if raw_df and all(measure.ignores_copies for measure in measures.values()):
            rows = self.assign(raw_df)
        carry_df = F.broadcast(self._carries(rows.withColumns(value_exprs), measures))
        joined = local_results.join(
            carry_df, F.struct(*self.keys, SLICE_COLUMN) == F.col("_slice_id"), "left"
        )
        combined_exprs = {
            n: m.combine(F.col(n), F.col("_carried")[n]) for n, m in measures.items()
        }
        return joined.withColumns(combined_exprs).drop("_slice_id", "_carried")

    def _carries(
        self, rows: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        """Compute the carry-over values, one row per slice of each hot key.

        There are at most two rows per boundary, so the result is always small enough to broadcast.
        """
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        carry_values = F.struct(
            *[m.over_slices(n, key_window).alias(n) for n, m in measures.items()]
        )
        return (
            rows.where(self.is_cut)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *[
                    m.summarize(name, self._position).alias(name)
                    for name, m in measures.items()
                ]
            )
            .select(
                F.struct(*self.keys, SLICE_COLUMN).alias("_slice_id"),
                carry_values.alias("_carried"),
            )
        )

    def _sample_cuts(self, sort_keys_df: DataFrame) -> list:
        """Collect sorted slice boundaries, one for every `per_share` sampled rows of a key."""
        sample = sample_rows(sort_keys_df)
        if sample is None:
            return []
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        return (
            sample.rows.withColumn("_place", row_number)
            .where(F.col("_place") % sample.per_share == 0)
            .orderBy(*self.keys, *self.order)
            .limit(2 * MAX_SHARES)
            .select(F.to_json(self._position), self._key_hash, self._id)
            .toDF("cut", "key_hash", "id")
            .collect()
        )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    distinct: bool = False,
    sampled: DataFrame | None = None,
    tasks: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by `keys` and sorted by `order`.

    `rows` is read more than once, so it should be materialized or cheap to recompute.
    Slice boundaries come from `sampled`, if given. With `distinct`, exact duplicates are dropped.
    `tasks` sets the number of partitions for the sort; by default Spark chooses.
    """
    slices = RangeSlices(sampled or rows, keys, order)
    sliced_df = slices.assign_distinct(rows) if distinct else slices.assign(rows)
    return slices.scan(sliced_df, rows, tasks, **measures).drop(SLICE_COLUMN)


def number_rows(
    rows: DataFrame, order: Sequence[str], output_col: str, *, distinct: bool = False
) -> DataFrame:
    """Add consecutive row numbers from 1 to n, sorted by `order` ascending with nulls last."""
    null_flags = {f"_no_{column}": F.col(column).isNull() for column in order}
    nulls_last_order = [column for pair in zip(null_flags, order) for column in pair]
    measures = {output_col: running_total(F.lit(1))}
    numbered = scan(
        rows.withColumns(null_flags),
        [],
        nulls_last_order,
        distinct=distinct,
        **measures,
    )
    return numbered.drop(*null_flags)
