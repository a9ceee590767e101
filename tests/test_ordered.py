"""Test range-sliced scans against a sequential reference implementation over sorted rows."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from churnledger.operators import ordered
from churnledger.operators.ordered import SLICE_COLUMN, RangeSlices, number_rows, scan
from churnledger.operators.percentiles import percentile, rank_values
from churnledger.operators.series import create_literal_df
from tests.support import assert_same_rows, physical_plan

pytestmark = pytest.mark.usefixtures("tiny_shares")

SCHEMA = "key bigint, day int, id bigint, value bigint"


def generate_skewed_rows(size=1500):
    """Generate rows where about a third have key 7, a third a null key, and most a null value."""
    rng = random.Random(size)
    return [
        (
            rng.choice([7, None, rng.randrange(200)]),
            rng.choice([None, 1, 1, 2, rng.randrange(50)]),
            row_id,
            rng.randrange(-5, 50) if rng.random() < 0.04 else None,
        )
        for row_id in rng.sample(range(-(2**60), 2**60), size)
    ]


def nulls_first(row):
    return [(value is not None, value) for value in row]


def reference_scan(rows):
    for _, group in groupby(sorted(set(rows), key=nulls_first), key=lambda row: row[0]):
        group = list(group)
        values = [row[-1] for row in group]
        running_totals = list(accumulate(value or 0 for value in values))
        for index, row in enumerate(group):
            previous_value = next(
                (v for v in reversed(values[:index]) if v is not None), None
            )
            next_value = next((v for v in values[index + 1 :] if v is not None), None)
            yield *row, running_totals[index], running_totals[
                -1
            ], previous_value, next_value


def run_scan(df, **options):
    value = F.col("value")
    amount = F.coalesce("value", F.lit(0))
    return scan(
        df,
        ["key"],
        ["day", "id"],
        so_far=ordered.running_total(amount),
        overall=ordered.group_total(amount),
        before=ordered.previous_non_null(value),
        after=ordered.following(value),
        **options,
    )


@pytest.mark.parametrize("size", [0, 1, 5, 40, 1500])
def test_scan_matches_reference_across_slice_boundaries(spark, size):
    rows = generate_skewed_rows(size)
    assert_same_rows(
        run_scan(create_literal_df(spark, rows, SCHEMA)).collect(), reference_scan(rows)
    )


@pytest.mark.parametrize("copies_of_one_row", [1, 800])
def test_distinct_scan_removes_duplicates(spark, copies_of_one_row):
    rows = generate_skewed_rows()
    df = create_literal_df(
        spark, rows + rows[:100] + rows[:1] * copies_of_one_row, SCHEMA
    )
    assert_same_rows(run_scan(df, distinct=True).collect(), reference_scan(rows))


def test_unrepresentative_sample_does_not_affect_results(spark):
    rows = generate_skewed_rows()
    unrelated_df = create_literal_df(spark, generate_skewed_rows(90), SCHEMA)
    result_df = run_scan(create_literal_df(spark, rows, SCHEMA), sampled=unrelated_df)
    assert_same_rows(result_df.collect(), reference_scan(rows))


def test_single_day_hot_key_is_split_evenly_across_slices(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(90_000).select(key.alias("key"), F.lit(1).alias("day"), "id")
    sizes_df = (
        RangeSlices(df, ["key"], ["day", "id"])
        .assign(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 90_000 / 50


def test_plan_scales_to_thousands_of_slices(spark, settings):
    df = spark.range(100_000)
    settings("spark.sql.shuffle.partitions", "5000")
    slices = RangeSlices(df, [], ["id"])
    settings("spark.sql.shuffle.partitions", "8")

    numbered_df = slices.scan(slices.assign(df), number=ordered.running_total(F.lit(1)))
    counts_df = numbered_df.agg(
        F.count_distinct(SLICE_COLUMN), F.count_if(F.col("number") != F.col("id") + 1)
    )
    slice_count, mismatch_count = counts_df.first()
    assert slice_count > 15_000 and mismatch_count == 0


def test_scan_without_hot_keys_uses_one_shuffle(spark):
    df = spark.range(5000).selectExpr(
        "id div 2 AS key", "id % 9 AS day", "id", "id AS value"
    )
    plan = physical_plan(run_scan(df, distinct=True))
    assert plan.count("Exchange") == 1 and "SinglePartition" not in plan


def test_carry_over_scan_pushes_hot_key_filter_down_to_parquet(
    spark, settings, tmp_path
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    columns = ["if(id % 3 = 0, 7, id + 9) AS key", "id % 9 AS day", "id", "id AS value"]
    spark.range(30_000).selectExpr(*columns).write.parquet(
        path := str(tmp_path / "rows")
    )
    assert (
        physical_plan(run_scan(spark.read.parquet(path))).count("EqualTo(key,7)") == 1
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_with_nulls_last(spark, partitions):
    rows = generate_skewed_rows()
    df = create_literal_df(spark, rows, SCHEMA).repartition(partitions)
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    expected = [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)]
    assert_same_rows(
        number_rows(df, ["key", "day", "id"], "number").collect(), expected
    )


def test_percentiles_use_exact_nearest_rank(spark):
    histogram = [("wide", value / 4, 1 + value % 3) for value in range(500)]
    histogram += [("ten", float(value), 1) for value in range(1, 11)]
    histogram += [("ten", None, 99), (None, None, 4)]
    df = create_literal_df(spark, histogram, "name string, value double, count bigint")
    result_df = (
        rank_values(df, ["name"], "value", "count")
        .groupBy("name")
        .agg(percentile("value", 50), percentile("value", 90))
    )
    wide_values = [
        value
        for name, value, count in histogram
        if name == "wide"
        for _ in range(count)
    ]
    assert len(wide_values) == 999
    expected = [
        ("wide", wide_values[499], wide_values[899]),
        ("ten", 5.0, 9.0),
        (None, None, None),
    ]
    assert_same_rows(result_df.collect(), expected)
