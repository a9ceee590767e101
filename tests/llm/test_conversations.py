"""Tests for assembling chats from tables of turns. All turns defined here are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from churnledger.llm import conversations, jobs
from tests.llm.corpora import generate_text
from tests.support import connect_duckdb

CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"


def load_expected_turns(data_dir):
    turns = defaultdict(list)
    for conv_id, _, *turn in (
        connect_duckdb(data_dir).sql("FROM conversations ORDER BY ALL").fetchall()
    ):
        turns[conv_id].append(tuple(turn))
    return turns


def assemble_chats(turns, model, **options):
    chats = defaultdict(list)
    for row in (
        conversations.format_chats(turns, model, **options).sort("part").collect()
    ):
        chats[row.conv_id] += row.turns
    return chats


def test_sample_conversations_are_rendered_verbatim(spark, sample_data):
    expected = {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        for conv_id, turns in load_expected_turns(sample_data).items()
    }
    chats = jobs.formatted_chats(spark, sample_data).collect()
    assert {row.conv_id: row.text for row in chats} == expected


def test_masked_roles_are_recovered(spark, sample_data):
    keep_role = (F.col("turn") == 0) | (F.xxhash64("conv_id", "turn") % 3 != 0)
    df = jobs.read_table(spark, sample_data, "conversations")
    turns = conversations.number_turns(
        df.withColumn("role", F.when(keep_role, F.col("role")))
    )
    assert assemble_chats(turns, conversations.fit(turns)) == load_expected_turns(
        sample_data
    )


def test_roles_are_independent_of_part_size(spark, tiny_shares):
    rng = random.Random(4)
    labels = ["user", "assistant", "tool", "narrator", *[None] * 12]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(labels),
            generate_text(rng.randrange(3), rng.choice([2, 30]), 9),
        )
        for conv_id in (None, 1, 2)
        for turn in range(300)
    ]
    turns = conversations.number_turns(
        spark.createDataFrame(rows, CONVERSATIONS_SCHEMA)
    )
    model = conversations.fit(turns)
    baseline, *chunked = (
        assemble_chats(turns, model, turns_per_part=size) for size in (300, 1, 7)
    )
    assert chunked == [baseline] * 2
    assert [content for _, content in baseline[None]] == [row[3] for row in rows[:300]]


def test_handles_nulls_duplicates_ties_raw_transcripts_and_conflicting_columns(spark):
    snippet = "\nname: web\r\nUser: root\nname: db\n"
    rows = [(1, 0, "user", None)] * 2 + [
        (1, 1, None, "who said this"),
        (1, None, " Human", "last"),
    ]
    rows += [
        (2, 0, "assistant", snippet),
        (2, 1, "tool", "7"),
        (2, 1, "system", "tied"),
    ]
    rows += [
        (3, 0, None, "User: one\nNote: a\nAssistant: two"),
        (3, 1, None, "Note: three"),
    ]
    df = spark.createDataFrame(rows, CONVERSATIONS_SCHEMA).selectExpr(
        "*", "1 AS part", "1 AS place"
    )
    turns = conversations.number_turns(df)
    chats = assemble_chats(turns, conversations.fit(turns))
    assert chats[1] == [("user", ""), ("assistant", "who said this"), ("user", "last")]
    assert chats[2][0] == ("assistant", snippet)
    assert sorted(chats[2][1:]) == [("system", "tied"), ("tool", "7")]
    assert chats[3] == [
        ("user", "one\nNote: a"),
        ("assistant", "two"),
        ("user", "Note: three"),
    ]


def test_empty_table_returns_no_chats(spark, tmp_path):
    spark.createDataFrame([], CONVERSATIONS_SCHEMA).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    assert jobs.formatted_chats(spark, str(tmp_path)).collect() == []
