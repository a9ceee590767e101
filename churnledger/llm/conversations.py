"""Build canonical chats from a table of turns with missing or nonstandard roles.

A row's role is treated as the speaker marker of its first line, and the `chat` model decodes each
conversation as a whole. A row without a role whose text starts with a known marker is a raw
transcript, and is split into turns. Any other row stays one turn, with its text unchanged.

Long conversations are split into parts. Each part first computes its best score for every pair of
entry and exit states, a second Viterbi pass over those scores selects the boundary states, and
then each part is decoded independently. The roles match those from decoding without splitting.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.llm import chat
from churnledger.llm.arrays import mix64
from churnledger.llm.chat import NUM_STATES, TranscriptModel
from churnledger.llm.tasks import Batches, iter_chunks, map_batches, settle
from churnledger.operators.ordered import (
    group_total,
    previous_non_null,
    running_total,
    scan,
)

TURNS_PER_PART = 512

_PART_BATCH_SIZE = 256
# Breaks ties between equally likely paths deterministically, regardless of part boundaries.
_TIE_BREAK_SCALE = 1e-5 / 2**64
_PART_KEYS = ["conv_id", "part"]


def number_turns(conversations: DataFrame) -> DataFrame:
    """Order and number rows of `conv_id`, `turn`, `role` and `text` for `fit` and `format_chats`.

    Rows are deduplicated and null text becomes an empty string. Null turn numbers sort last, and
    ties are broken by a content hash. Rows with a null id form one conversation.
    """
    normalized = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").isNull().alias("is_loose"),
        "turn",
        F.nullif(F.lower(F.trim(F.make_valid_utf8("role"))), F.lit("")).alias("role"),
        F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text"),
    ).withColumn("digest", F.xxhash64("role", "text"))
    numbered = scan(
        normalized,
        ["conv_id"],
        ["is_loose", "turn", "digest"],
        distinct=True,
        place=running_total(F.lit(1)),
        n_turns=group_total(F.lit(1)),
        before=previous_non_null(F.coalesce("role", F.lit(""))),
    )
    return settle(
        numbered.select("conv_id", "place", "n_turns", "role", "before", "text")
    )


def fit(turns: DataFrame) -> TranscriptModel:
    """Fit a model from state and observation counts over numbered turns with a known role."""
    return chat.from_counts(map_batches(turns, _count_observations, chat.COUNTS_SCHEMA))


def format_chats(
    turns: DataFrame, model: TranscriptModel, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format numbered turns as `turns` and ChatML `text` per `conv_id` and zero-based `part`.

    Known roles are preserved. Concatenating the parts' texts in order gives the full conversation.
    """
    rows = turns.withColumn("part", F.expr(f"(place - 1) div {turns_per_part}"))
    multipart_rows = _repartition_by_part(rows.where(F.col("n_turns") > turns_per_part))
    part_scores = map_batches(
        multipart_rows,
        _score_parts,
        "conv_id long, part long, scores binary",
        model=model,
    )
    sorted_scores = part_scores.repartition("conv_id").sortWithinPartitions(*_PART_KEYS)
    boundary_states = settle(
        map_batches(
            sorted_scores, _join_parts, "id long, number long, entry int, exit int"
        )
    )

    join_condition = F.col("conv_id").eqNullSafe(F.col("id")) & (
        F.col("part") == F.col("number")
    )
    schema = f"conv_id long, part long, turns {chat.TURNS_SCHEMA}"
    parsed = map_batches(
        _repartition_by_part(rows.join(boundary_states, join_condition, "left")),
        _decode_roles,
        schema,
        model=model,
    )
    return parsed.withColumn("text", chat.render_chatml(F.col("turns")))


def _repartition_by_part(df: DataFrame) -> DataFrame:
    return df.repartition(*_PART_KEYS).sortWithinPartitions("conv_id", "place")


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())


def _parse_parts(
    batches: Batches, model: TranscriptModel
) -> Iterator[tuple[dict, list[chat.ParsedText], np.ndarray]]:
    """Yield each part's first row, parsed texts and per-line emission scores."""
    for _, rows in groupby(_iter_rows(batches), itemgetter(*_PART_KEYS)):
        rows = list(rows)
        parsed_texts = [model.read_turn(row["role"], row["text"]) for row in rows]
        hashes = mix64(
            np.array([[row["place"]] for row in rows]) * NUM_STATES
            + np.arange(NUM_STATES)
        )
        for parsed, tie_breaker in zip(parsed_texts, hashes * _TIE_BREAK_SCALE):
            parsed.evidence[0] += tie_breaker
        yield rows[0], parsed_texts, np.concatenate(
            [parsed.evidence for parsed in parsed_texts]
        )


def _count_observations(batches: Batches) -> Batches:
    counts = Counter()
    for row in _iter_rows(batches):
        counts.update(
            chat.extract_turn_observations(row["role"], row["text"], row["before"])
        )
    yield from chat.counts_to_batches(counts)


def _score_parts(batches: Batches, model: TranscriptModel) -> Batches:
    schema = pa.schema(
        {"conv_id": pa.int64(), "part": pa.int64(), "scores": pa.binary()}
    )
    for first_row, _, emissions in _parse_parts(batches, model):
        scores = model.transitions + emissions[0]
        for emission in emissions[1:]:
            scores = (scores[:, :, None] + model.transitions[:NUM_STATES]).max(
                axis=1
            ) + emission
        yield pa.RecordBatch.from_pylist(
            [first_row | {"scores": scores.tobytes()}], schema
        )


def _join_parts(batches: Batches) -> Batches:
    """Run Viterbi over a sorted stream of part scores to select each part's entry and exit state.

    Only a one-byte backpointer per state is kept in memory for each part.
    """
    part_scores = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(part_scores, itemgetter("conv_id")):
        best_scores = np.append(np.full(NUM_STATES, -np.inf), 0)
        backpointers = bytearray()
        for part in parts:
            path_scores = best_scores[:, None] + np.frombuffer(part["scores"]).reshape(
                -1, NUM_STATES
            )
            backpointers.extend(path_scores.argmax(axis=0).tolist())
            best_scores = np.append(
                path_scores.max(axis=0) - path_scores.max(), -np.inf
            )
        states = np.full(
            len(backpointers) // NUM_STATES + 1, best_scores.argmax(), np.int32
        )
        for part_number in reversed(range(len(states) - 1)):
            states[part_number] = backpointers[
                part_number * NUM_STATES + states[part_number + 1]
            ]
        part_numbers = np.arange(len(states) - 1)
        conv_ids = pa.repeat(pa.scalar(conv_id, pa.int64()), len(part_numbers))
        boundary_states = {"entry": states[:-1], "exit": states[1:]}
        yield pa.record_batch(
            {"id": conv_ids, "number": part_numbers, **boundary_states}
        )


def _decode_roles(batches: Batches, model: TranscriptModel) -> Batches:
    schema = pa.schema(
        {"conv_id": pa.int64(), "part": pa.int64(), "turns": chat.TURNS_TYPE}
    )
    decoded_parts = []
    for first_row, parsed_texts, emissions in _parse_parts(batches, model):
        if first_row["exit"] is not None:
            emissions[-1, np.arange(NUM_STATES) != first_row["exit"]] = -np.inf
        start_scores = model.transitions[
            NUM_STATES if first_row["entry"] is None else first_row["entry"]
        ]
        states = iter(
            chat.viterbi(start_scores, model.transitions[:NUM_STATES], emissions)
        )
        decoded_parts.append(
            first_row
            | {
                "turns": [
                    turn for parsed in parsed_texts for turn in parsed.turns(states)
                ]
            }
        )
        if len(decoded_parts) == _PART_BATCH_SIZE or first_row["exit"] is not None:
            yield pa.RecordBatch.from_pylist(decoded_parts, schema)
            decoded_parts = []
    yield pa.RecordBatch.from_pylist(decoded_parts, schema)
