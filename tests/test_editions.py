"""Test multiset diffs between editions (table snapshots) and building an edition from feeds."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnledger.operators import editions
from churnledger.operators.series import create_literal_df
from churnledger.sources.schemas import SchemaError
from tests.datasets import SMALL_DATASET
from tests.support import assert_rows, physical_plan, collect_sorted_rows

SCHEMA = "id long, a string, b string, hours double"


def test_diff_matches_counter_subtraction(spark, monkeypatch):
    monkeypatch.setattr(editions, "_COPIES_AT_ONCE", 7)
    rng = random.Random(1)
    texts = [None, "", "x", "X", "x "]
    ids = [None, -(2**63), 2**63 - 1, *range(-3000, 3000, 37)]
    rows = [
        tuple(map(rng.choice, (ids, texts, texts, [None, 0.5]))) for _ in range(400)
    ]
    old = (
        rows[:300]
        + rows[:1] * 50
        + [(10**6, None, "x", None)]
        + [(2 * 10**6, "", "", 0.0)] * 2
    )
    new = rows[100:] + rows[200:210] * 14 + [(10**6, "x", None, None)]
    diff_df = editions.difference(
        *(create_literal_df(spark, snapshot, SCHEMA) for snapshot in (old, new))
    )
    assert Counter(collect_sorted_rows(editions.get_removed_rows(diff_df))) == Counter(
        old
    ) - Counter(new)
    assert Counter(collect_sorted_rows(editions.get_added_rows(diff_df))) == Counter(
        new
    ) - Counter(old)


def test_changed_records_are_classified_by_change_type(spark):
    old = [(1, "a", "b", 1.0)] * 3 + [(2, "a", None, 1.0)] * 2
    old += [(3, "a", "b", 1.0), (5, "", "", None)]
    new = [
        (1, "a", "b", 1.0),
        (2, "a", "", 2.0),
        (4, None, None, None),
        (5, "", "", None),
    ]
    diff_df = editions.difference(
        *(create_literal_df(spark, snapshot, SCHEMA) for snapshot in (old, new))
    )
    expected = '1,copies,2,0,\n2,updated,2,1,"b,hours"\n3,deleted,1,0,\n4,inserted,0,1,'
    assert_rows(editions.get_changed_records(diff_df), expected)


def test_diff_prunes_unchanged_id_ranges(spark, tmp_path):
    snapshots = []
    for name, changed_id in (("old", -1), ("new", 70_000)):
        df = spark.range(100_000).withColumn("a", F.col("id") == changed_id)
        df.write.parquet(f"{tmp_path}/{name}")
        snapshots.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert collect_sorted_rows(editions.find_changed_blocks(*snapshots)) == [
        (273, 69_888, 70_143)
    ]
    diff_df = editions.difference(*snapshots)
    assert "GreaterThanOrEqual(id,69888)" in physical_plan(diff_df)
    assert collect_sorted_rows(diff_df) == [(70_000, False, 1, 0), (70_000, True, 0, 1)]
    assert editions.difference(snapshots[0], snapshots[0]).isEmpty()


@pytest.mark.parametrize(
    "other",
    [
        "id long",
        "id long, b string, a string, hours double",
        SCHEMA.replace("double", "float"),
    ],
)
def test_diff_rejects_mismatched_schemas(spark, other):
    with pytest.raises(SchemaError, match="became"):
        editions.difference(
            create_literal_df(spark, [], SCHEMA), create_literal_df(spark, [], other)
        )


# Synthetic orders, requests and files.
FEEDS = {
    "signups": """
        8,2025-01-01,Madrid,,Web,24,30.00,1,2.5
        9,2025-01-01,Mars,,Web,24,30.00,1,
        1,,,,,,,,
    """,
    "addon_orders": "1,8,Indoor Camera,2025-02-01\n2,9,Indoor Camera,2025-02-01",
    "cancellation_requests": "1,8,0,moving house\n2,4,0,\n3,5,2,",
    "subscription_changes": """
        1,4,4,2025-06-01T00:00,False,2024-03-01,21.00,active,
        2,6,6,2025-06-01T00:00,True,,,,
    """,
    "csv_lines": [
        (
            1,
            "payments",
            "f",
            1,
            "payment_id,customer_id,payment_date,amount,payment_status",
        ),
        (2, "payments", "f", 2, "2,1,2024-01-31,37.98,paid"),
        (3, "payments", "f", 3, "x,1,,,"),
    ],
}
