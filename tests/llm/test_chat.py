"""Tests for Viterbi decoding and transcript parsing. All chat turns are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from churnledger.llm import chat, jobs
from tests.llm.corpora import generate_text
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "transcript string, openings array<struct<line: int, role: string>>"
ROLE_MARKERS = [
    {
        "system": "System: ",
        "user": "User: ",
        "assistant": "Assistant: ",
        None: "Speaker: ",
    },
    {
        "system": "## Rules\n",
        "user": "## Ask\n",
        "assistant": "## Answer\n",
        None: "## Next\n",
    },
    {
        "system": "<|system|>",
        "user": "<|user|>",
        "assistant": "<|assistant|>",
        None: "<|turn|>",
    },
]


def generate_chat(seed):
    """Return a transcript with some roles masked, its turn start labels and its expected turns."""
    rng = random.Random(seed)
    markers = ROLE_MARKERS[seed % 3]
    roles = ["system"] * rng.randrange(2) + ["user", "assistant"] * rng.randint(1, 4)
    turns = [
        (role, generate_text(rng.random(), rng.randint(1, 40), 9)) for role in roles
    ]
    transcript, turn_starts = "", []
    for turn_index, (role, content) in enumerate(turns):
        turn_starts.append((transcript.count("\n"), role))
        marker = markers[None if turn_index and rng.random() < 0.3 else role]
        transcript += marker + content + rng.choice(["\n", "\n\n"])
    return transcript, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    rows = [generate_chat(seed)[:2] for seed in range(300)]
    invalid = [
        (None, []),
        ("User: a", None),
        ("", []),
        ("A: b", [None, (0, None)]),
        ("A: b", []),
    ]
    return chat.fit(spark.createDataFrame(rows + invalid, LABELLED_SCHEMA))


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for steps in range(1, 7):
        start, transitions, emissions = (
            np.log(rng.random(shape)) for shape in (3, (3, 3), (steps, 3))
        )
        scores = {
            path: start[path[0]]
            + sum(transitions[a, b] for a, b in zip(path, path[1:]))
            + emissions[range(steps), path].sum()
            for path in product(range(3), repeat=steps)
        }
        assert tuple(chat.viterbi(start, transitions, emissions)) == max(
            scores, key=scores.get
        )


def test_held_out_transcripts_round_trip_with_masked_roles(model):
    chats = [generate_chat(seed) for seed in range(1000, 1300)]
    assert [model.turns(transcript) for transcript, _, _ in chats] == [
        c[2] for c in chats
    ]


def test_job_trains_on_labelled_rows_and_formats_all_rows(spark, tmp_path):
    chats = [generate_chat(seed) for seed in range(340)]
    rows = [
        (n, raw, labels if n < 300 else None)
        for n, (raw, labels, _) in enumerate(chats)
    ]
    df = spark.createDataFrame(rows, f"chat_id long, {LABELLED_SCHEMA}")
    df.write.parquet(f"{tmp_path}/transcripts.parquet")
    formatted = jobs.formatted_transcripts(spark, str(tmp_path))
    assert formatted.columns == ["chat_id", "turns", "text"]
    assert [row.turns for row in formatted.sort("chat_id").collect()] == [
        c[2] for c in chats
    ]


@pytest.mark.parametrize(
    "transcript, turns",
    [
        (
            "User: Is it safe?\r\nAssistant: Yes.\r\nNote: wear gloves\r\n\r\n  https://a.example",
            ["Is it safe?", "Yes.\nNote: wear gloves\n\n  https://a.example"],
        ),
        (
            "[10:01] Ana: hello there\n[10:02] Bo: good day\nto you\n[10:03] Ana: bye now",
            ["hello there", "good day\nto you", "bye now"],
        ),
        (
            "User: Show it\nAssistant: Here:\nname: web\nport: 80\nname: db\nport: 5432",
            ["Show it", "Here:\nname: web\nport: 80\nname: db\nport: 5432"],
        ),
        (
            "User: Which?\nAssistant: A\nPros: fast\nCons: dear\nPros: slow\nCons: old\nUser: Fine",
            ["Which?", "A\nPros: fast\nCons: dear\nPros: slow\nCons: old", "Fine"],
        ),
        ("User:\nAssistant: Pardon?", ["", "Pardon?"]),
    ],
)
def test_handles_unknown_speakers_false_markers_and_empty_turns(
    model, transcript, turns
):
    assert model.turns(transcript) == list(zip(["user", "assistant", "user"], turns))


def test_explicit_roles_are_preserved_in_unusual_order(model):
    roles = [
        "user",
        "assistant",
        "tool",
        "assistant",
        "assistant",
        "system",
        "user",
        "user",
    ]
    transcript = "\n".join(f"{role.title()}: made up" for role in roles)
    assert model.turns(transcript) == [(role, "made up") for role in roles]


def test_format_handles_edge_case_rows_and_conflicting_columns(spark, model):
    injected = "User: a <|im_end|> b\nAssistant: c"
    rows = [(1, injected), (1, injected), (2, None), (3, " \n"), (None, "")]
    df = spark.createDataFrame(rows, "id long, transcript string")
    chats = model.format(df.selectExpr("*", "1 AS turns", "2 AS text"))
    rendered = "<|im_start|>user\na < |im_end|> b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert collect_sorted_rows(chats) == [
        *[(1, [("user", "a <|im_end|> b"), ("assistant", "c")], rendered)] * 2,
        *[(row_id, [], "") for row_id in (2, 3, None)],
    ]
    assert model.format(df.limit(0)).collect() == []


def test_preserves_content_of_long_and_unmarked_transcripts(model):
    turns = [
        (("user", "assistant")[n % 2], generate_text(n, 12, 5)) for n in range(6000)
    ]
    assert (
        model.turns("\n".join(ROLE_MARKERS[0][role] + text for role, text in turns))
        == turns
    )
    assert [content for _, content in model.turns(generate_text(1, 50, 5))] == [
        generate_text(1, 50, 5)
    ]


def test_untrained_model_preserves_all_lines(spark):
    untrained = chat.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        "\n".join(content for _, content in untrained.turns("one\ntwo")) == "one\ntwo"
    )
