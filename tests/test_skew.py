"""Tests that skew-aware operators match plain joins and aggregations without skewed partitions."""

import pytest
from pyspark.sql import functions as F

from churnledger.operators import skew
from churnledger.sources.workspace import materialize
from tests.support import physical_plan, collect_sorted_rows

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(settings, tiny_shares):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 1 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 5000 END AS key"
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(key_expr, "id")


@pytest.fixture
def names(spark):
    return spark.range(4000).selectExpr("id AS key", "concat('name ', id) AS name")


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_find_hot_keys_matches_only_skewed_keys(facts, names):
    hot_keys_df = (
        facts.where(skew.find_hot_keys(facts, ["key"])).select("key").distinct()
    )
    assert collect_sorted_rows(hot_keys_df) == [(1,), (None,)]
    assert skew.find_hot_keys(names, ["key"]) is None


def test_lookup_matches_left_join_without_partition_skew(facts, names):
    expected_df = facts.join(names, "key", "left")
    result_df = skew.lookup(facts, names, on=["key"])
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert (
        max_partition_rows(result_df)
        < NUM_ROWS / 10
        < NUM_ROWS / 3
        <= max_partition_rows(expected_df)
    )


def test_lookup_uses_single_broadcast_join_for_small_table(facts, names, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "10m")
    plan = physical_plan(skew.lookup(facts, names, on=["key"]))
    assert "BroadcastHashJoin" in plan and "Union" not in plan


def test_transform_by_keys_matches_direct_transform(facts, names):
    def transform(df):
        counts_df = (
            df.distinct().groupBy("key", (F.col("id") % 7).alias("weekday")).count()
        )
        return counts_df.join(names, "key", "left")

    duplicated_df = facts.union(facts.where("id < 500"))
    assert collect_sorted_rows(
        skew.transform_by_keys(duplicated_df, ["key"], transform)
    ) == collect_sorted_rows(transform(facts))


@pytest.mark.parametrize("task_rows", [1_000, 100_000])
def test_deduplicate_and_transform_matches_direct_transform(
    facts, names, settings, task_rows
):
    def transform(df):
        counts_df = df.groupBy("key", (F.col("id") % 7).alias("weekday")).count()
        return counts_df.join(names, "key", "left")

    settings(skew.TASK_ROWS_SETTING, str(task_rows))
    duplicated_df = facts.union(facts.where("id < 500"))
    result_df = skew.deduplicate_and_transform_by_keys(
        duplicated_df, ["key"], transform, "id", duplicated_df
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(transform(facts))


def test_hot_key_is_deduplicated_in_bounded_partitions(facts, settings):
    settings(skew.TASK_ROWS_SETTING, "1000")
    deduped_df = skew.deduplicate_and_transform_by_keys(
        facts, ["key"], lambda df: df, "id", facts
    )
    assert max_partition_rows(deduped_df) < 1200


def test_key_over_task_row_limit_is_split_despite_small_share(spark, settings):
    settings("spark.sql.shuffle.partitions", "1")
    settings(skew.TASK_ROWS_SETTING, "500")
    input_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "IF(id % 30 = 0, 0, id) AS key", "id"
    )
    deduped_df = skew.deduplicate_and_transform_by_keys(
        input_df, ["key"], lambda df: df, "id", input_df
    )
    assert max_partition_rows(deduped_df) < 600
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(input_df)


def test_lookup_pushes_down_hot_key_filter_and_keeps_rare_nulls(facts, names):
    rare_nulls_df = materialize(facts.where("key IS NOT NULL OR id < 9"))
    result_df = skew.lookup(rare_nulls_df, materialize(names), on=["key"])
    assert "PushedFilters: [IsNotNull(key), EqualTo(key,1)]" in physical_plan(result_df)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        rare_nulls_df.join(names, "key", "left")
    )


def test_top_n_per_group_ranks_large_and_small_groups(facts):
    top_df = skew.top_n_per_group(facts, ["key"], [F.desc("id")], 2, "id")
    assert collect_sorted_rows(top_df.where("key IS NULL OR key IN (1, 2)")) == [
        (1, 29_994, 2),
        (1, 29_997, 1),
        (2, 2, 2),
        (2, 15_002, 1),
        (None, 29_995, 2),
        (None, 29_998, 1),
    ]


@pytest.mark.parametrize("files_per_core, is_shuffled", [(0, True), (1, False)])
def test_only_tables_with_few_files_are_repartitioned(
    spark, facts, files_per_core, is_shuffled
):
    num_files = files_per_core * spark.sparkContext.defaultParallelism
    input_df = materialize(facts.repartition(num_files)) if num_files else facts
    result_df = skew.spread_if_narrow(input_df, "id")
    assert ("Exchange" in physical_plan(result_df)) == is_shuffled
    assert result_df.count() == NUM_ROWS
