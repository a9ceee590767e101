"""Parse raw chat transcripts into canonical turns with a hidden Markov model.

Each line's hidden state encodes its role and whether it starts a turn. The observations are the
line's speaker marker, if any, and a few simple features. Viterbi decoding finds the most likely
state sequence, so roles are recovered even when a marker is anonymous or unknown, and a line
that only resembles a marker can remain part of the current turn. A marker that names a role can
only start a turn of that role.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger.llm.tasks import Batches, iter_chunks, decode_texts, map_batches
from churnledger.session import add_package_to_worker_path

ROLES = ("user", "assistant", "system", "tool")
# Alternative role names used in chat datasets.
ROLE_ALIASES = {
    "human": "user",
    "ai": "assistant",
    "gpt": "assistant",
    "developer": "system",
    "function": "tool",
}
TURNS_SCHEMA = "array<struct<role: string, content: string>>"
COUNTS_SCHEMA = "table string, value long, state long, lines long"

# State 2r starts a turn of role r, and state 2r + 1 continues it.
NUM_STATES = 2 * len(ROLES)
# Number of values per state in each count table. The first is the previous state (or none). The
# rest are observed features: the marker's name and style, the speaker's order of appearance, what
# precedes the line, and the line's length and last character.
_TABLE_SIZES = {
    "previous": NUM_STATES + 1,
    "name": 1 << 14,
    "style": 3,
    "speaker": 5,
    "place": 3,
    "length": 12,
    "ending": 4,
}
_SMOOTHING = 0.5
_POOLED_LINES = 10
_USUAL_MOVES = 5
# Sentinel for a missing observation, such as the speaker name of an unnamed turn.
_UNOBSERVED = -1

_NAME_PATTERN = r"([^\W\d]\w{0,19}(?: \w{1,19})?)"
# Speaker markers, after an optional timestamp: ### Name, **Name:**, <|name|>, [Name] and Name:
_MARKER_STYLES = (
    rf"#{{1,6}} ?{_NAME_PATTERN}(?::|$)",
    rf"\*\*{_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"<\|?{_NAME_PATTERN}\|?>:?",
    rf"\[{_NAME_PATTERN}\]:?",
    rf"{_NAME_PATTERN} ?:(?!//)",
)
_MARKER_PATTERN = re.compile(
    rf" {{0,3}}(?:\[\d[\d:/ .-]{{3,24}}\] ?)?(?:{'|'.join(_MARKER_STYLES)}) ?"
)
TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "content": pa.string()}))


class _Line(NamedTuple):
    number: int
    text: str
    name: str | None = None
    style: int = 0
    marker_end: int = 0


class ParsedText(NamedTuple):
    """A text's raw lines, its observed lines, and their emission log probabilities per state."""

    texts: list[str]
    lines: list[_Line]
    evidence: np.ndarray
    is_raw: bool

    def turns(self, states: Iterator[int]) -> list[tuple[str, str]]:
        """Return the role and content of each turn, consuming one state per observed line."""
        turn_starts = [
            (line, state) for line, state in zip(self.lines, states) if state % 2 == 0
        ]
        turn_ends = [*(line.number for line, _ in turn_starts[1:]), len(self.texts)]
        turns = []
        for (line, state), end in zip(turn_starts, turn_ends):
            content = "\n".join(self.texts[line.number : end])[line.marker_end :]
            turns.append(
                (ROLES[state // 2], content.strip("\n") if self.is_raw else content)
            )
        return turns


@dataclass(frozen=True)
class TranscriptModel:
    """A hidden Markov model with initial, transition and emission log probabilities."""

    transitions: np.ndarray
    emissions: Sequence[np.ndarray]
    known_names: np.ndarray

    def format(self, transcripts_df: DataFrame) -> DataFrame:
        """Replace the `transcript` column with parsed `turns` and their canonical `text`.

        Other columns pass through, but existing `turns` or `text` columns are overwritten. A null
        or blank transcript produces no turns and empty text. Rows are parsed independently.
        """
        add_package_to_worker_path(transcripts_df.sparkSession)

        @F.arrow_udf(TURNS_SCHEMA)
        def parse(texts: pa.Array) -> pa.Array:
            chunks = (
                decode_texts(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            )
            turn_arrays = [
                pa.array(map(self.turns, chunk), TURNS_TYPE) for chunk in chunks
            ]
            return pa.concat_arrays([pa.array([], TURNS_TYPE), *turn_arrays])

        parsed_df = transcripts_df.withColumn("turns", parse("transcript")).drop(
            "transcript"
        )
        return parsed_df.withColumn("text", render_chatml(F.col("turns")))

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """Return each turn's role and content, stripping its marker and surrounding blank lines."""
        parsed = self._read_transcript(transcript)
        if not parsed.lines:
            return []
        states = viterbi(self.transitions[-1], self.transitions[:-1], parsed.evidence)
        return parsed.turns(iter(states))

    def read_turn(self, role: str | None, text: str) -> ParsedText:
        """Parse text as a single turn, unless it has no role and starts with a known marker."""
        if role is None and any(
            self._is_familiar(line.name) for line in _read(_split(text))[:1]
        ):
            return self._read_transcript(text)
        lines, features = _extract_turn_features(
            raw_lines := text.split("\n"), ROLE_ALIASES.get(role, role)
        )
        return ParsedText(
            raw_lines, lines, self._evidence(lines, features), is_raw=False
        )

    def _read_transcript(self, transcript: str) -> ParsedText:
        lines = self._without_strays(_read(raw_lines := _split(transcript)))
        emission_scores = (
            self._evidence(lines, _extract_features(lines))
            if lines
            else np.empty((0, NUM_STATES))
        )
        return ParsedText(raw_lines, lines, emission_scores, is_raw=True)

    def _evidence(self, lines: Sequence[_Line], features: np.ndarray) -> np.ndarray:
        """Compute emission log probabilities. Only the first or a marked line can start a turn."""
        emission_scores = sum(
            table[values] for table, values in zip(self.emissions, features)
        )
        emission_scores[0, 1::2] = -np.inf
        emission_scores[
            [i for i, line in enumerate(lines) if i and not line.name], 0::2
        ] = -np.inf
        for scores, line in zip(emission_scores, lines):
            if line.name in ROLES:
                scores[[2 * i for i, role in enumerate(ROLES) if role != line.name]] = (
                    -np.inf
                )
        return emission_scores

    def _is_familiar(self, name: str | None) -> bool:
        return bool(name) and (name in ROLES or self.known_names[_hash_name(name)])

    def _without_strays(self, lines: list[_Line]) -> list[_Line]:
        """Treat unknown markers ("Note:", "port:") as plain text when known speakers are present.

        With only one known speaker, also keep the name that most often precedes it, if it recurs.
        """
        names = [line.name for line in lines if line.name]
        speakers = set(filter(self._is_familiar, set(names))) or set(names)
        if len(speakers) == 1:
            predecessor_counts = Counter(
                a for a, b in zip(names, names[1:]) if b in speakers and a != b
            )
            speakers |= {
                name
                for name, _ in predecessor_counts.most_common(1)
                if names.count(name) > 1
            }
        return [
            line if line.name in speakers else _Line(line.number, line.text)
            for line in lines
        ]


def fit(labeled_df: DataFrame) -> TranscriptModel:
    """Fit a model by counting states and observations in `transcript` and `openings`.

    `openings` lists each turn's zero-based start `line` and `role`. Rows with a null or an unknown
    role are skipped. Without training data, the model alternates between user and assistant.
    """
    training_df = labeled_df.select("transcript", "openings").dropna()
    return from_counts(map_batches(training_df, _count_observations, COUNTS_SCHEMA))


def from_counts(counts: DataFrame) -> TranscriptModel:
    """Build a model from COUNTS_SCHEMA rows. The table sizes bound the number of keys collected."""
    tables = {name: np.zeros((size, NUM_STATES)) for name, size in _TABLE_SIZES.items()}
    for name, value, state, line_count in (
        counts.groupBy(counts.columns[:3]).sum("lines").collect()
    ):
        tables[name][value, state] = line_count

    prev_state, next_state = np.indices(tables["previous"].shape)
    is_allowed = (next_state % 2 == 0) | (prev_state // 2 == next_state // 2)
    expects_assistant = np.isin(
        prev_state // 2, [ROLES.index("user"), ROLES.index("tool")]
    )
    is_expected = next_state == 2 * np.where(
        expects_assistant, ROLES.index("assistant"), ROLES.index("user")
    )
    transition_counts = (
        tables.pop("previous") + _SMOOTHING + _USUAL_MOVES * is_expected
    ) * is_allowed
    with np.errstate(divide="ignore"):
        transitions = np.log(
            transition_counts / transition_counts.sum(axis=1, keepdims=True)
        )
    known_names = tables["name"][:, 0::2].sum(axis=1) > tables["name"][:, 1::2].sum(
        axis=1
    )
    return TranscriptModel(
        transitions, list(map(_smoothed_log_probs, tables.values())), known_names
    )


def extract_turn_observations(
    role: str | None, text: str, prev_role: str | None
) -> Iterator[tuple]:
    """Yield training observations for a turn of known role. `prev_role` is None at the start."""
    role, prev_role = (ROLE_ALIASES.get(name, name) for name in (role, prev_role))
    if role in ROLES:
        lines, features = _extract_turn_features(text.split("\n"), role)
        states = [2 * ROLES.index(role) + bool(i) for i in range(len(lines))]
        yield from _iter_observations([_UNOBSERVED, *states], features)
        if prev_role is None:
            yield "previous", NUM_STATES, states[0]
        elif prev_role in ROLES:
            yield from (
                ("previous", 2 * ROLES.index(prev_role) + offset, states[0])
                for offset in (0, 1)
            )


def counts_to_batches(counts: Counter) -> Batches:
    """Convert observation counts to record batches matching COUNTS_SCHEMA."""
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, ["table", "value", "state", "lines"])


def render_chatml(turns: Column) -> Column:
    """Render turns as ChatML, escaping control tokens so that content cannot inject a turn."""

    def render_turn(turn: Column) -> Column:
        content = F.replace(turn["content"], F.lit("<|im_"), F.lit("< |im_"))
        return F.format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], content)

    return F.array_join(F.transform(turns, render_turn), "")


def viterbi(
    initial_scores: np.ndarray, transitions: np.ndarray, emission_scores: np.ndarray
) -> list[int]:
    """Decode the most likely state sequence from log probabilities. Ties go to the lower state."""
    best_scores = initial_scores + emission_scores[0]
    backpointers = np.zeros(emission_scores.shape, np.uint8)
    for step in range(1, len(emission_scores)):
        path_scores = best_scores[:, None] + transitions
        backpointers[step] = path_scores.argmax(axis=0)
        best_scores = path_scores.max(axis=0) + emission_scores[step]
    states = [int(best_scores.argmax())]
    for step in range(len(emission_scores) - 1, 0, -1):
        states.append(int(backpointers[step, states[-1]]))
    return states[::-1]


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Compute log probabilities per state. Unseen or missing values score equally in all states.

    Each state is smoothed towards the turn-start or continuation counts pooled across all roles.
    Otherwise, a role with few examples would give any unusual line the highest likelihood.
    """
    seen = counts.any(axis=1)
    log_probs = np.zeros_like(counts)
    pooled = counts[seen].reshape(-1, len(ROLES), 2).sum(axis=1) + _SMOOTHING
    smoothed = counts[seen] + _POOLED_LINES * np.tile(
        pooled / pooled.sum(axis=0), len(ROLES)
    )
    log_probs[seen] = np.log(smoothed / smoothed.sum(axis=0))
    return np.pad(log_probs, ((0, 1), (0, 0)))


def _split(transcript: str) -> list[str]:
    return transcript.replace("\r\n", "\n").split("\n")


def _read(raw_lines: Sequence[str]) -> list[_Line]:
    """Parse non-blank lines, extracting any leading candidate speaker marker."""
    lines = []
    for line_number, text in enumerate(raw_lines):
        if marker := _MARKER_PATTERN.match(text):
            style = marker.lastindex
            lines.append(
                _Line(line_number, text, marker[style].lower(), style, marker.end())
            )
        elif text.strip():
            lines.append(_Line(line_number, text))
    return lines


def _hash_name(name: str | None) -> int:
    return 1 + zlib.crc32(name.encode()) % (_TABLE_SIZES["name"] - 1) if name else 0


def _extract_features(lines: Sequence[_Line]) -> np.ndarray:
    """Build a feature matrix with one row per emission table and one column per line."""
    marked_lines = [line for line in lines if line.name]
    style_counts = Counter(line.style for line in marked_lines)
    dominant_style = max(style_counts, key=style_counts.get, default=0)
    speaker_ids = {
        name: i
        for i, name in enumerate(
            dict.fromkeys(line.name for line in marked_lines), start=1
        )
    }
    prev_line_numbers = [None, *(line.number for line in lines)]
    observations = [
        (
            _hash_name(line.name),
            line.style and 1 + (line.style != dominant_style),
            min(speaker_ids.get(line.name, 0), _TABLE_SIZES["speaker"] - 1),
            0 if prev_line_number is None else 1 + (line.number > prev_line_number + 1),
            *_outline(line),
        )
        for line, prev_line_number in zip(lines, prev_line_numbers)
    ]
    return np.array(observations).T


def _extract_turn_features(
    raw_lines: Sequence[str], role: str | None
) -> tuple[list[_Line], np.ndarray]:
    """Return a pre-segmented turn's first line and later non-blank lines, with their features."""
    continuation_lines = (
        _Line(i, text) for i, text in enumerate(raw_lines) if i and text.strip()
    )
    lines = [_Line(0, raw_lines[0], role), *continuation_lines]
    name_hashes = [_hash_name(role) if role else _UNOBSERVED, *[0] * (len(lines) - 1)]
    observations = [
        (name_hash, *[_UNOBSERVED] * 3, *_outline(line))
        for name_hash, line in zip(name_hashes, lines)
    ]
    return lines, np.array(observations).T


def _outline(line: _Line) -> tuple[int, int]:
    length_bucket = min(
        (len(line.text) - line.marker_end).bit_length(), _TABLE_SIZES["length"] - 1
    )
    return length_bucket, ".?:".find(line.text[-1:] or " ") + 1


def _iter_observations(
    states: Sequence[int], features: np.ndarray
) -> Iterator[tuple[str, int, int]]:
    """Yield (table, value, state) for each observed value. `states[0]` is the preceding state."""
    for table, values in zip(_TABLE_SIZES, [states, *features.tolist()]):
        yield from (
            (table, v, state)
            for v, state in zip(values, states[1:])
            if v != _UNOBSERVED
        )


def _count_observations(batches: Batches) -> Batches:
    counts = Counter()
    for chunk in iter_chunks(batches, column="transcript"):
        for transcript, turns in zip(
            decode_texts(chunk["transcript"]), chunk["openings"].to_pylist()
        ):
            role_by_line = {turn["line"]: turn["role"] for turn in turns if turn}
            lines = _read(_split(transcript))
            if (
                not lines
                or lines[0].number not in role_by_line
                or not set(role_by_line.values()) <= set(ROLES)
            ):
                continue
            states = [NUM_STATES]
            for line in lines:
                role = role_by_line.get(line.number)
                states.append(2 * ROLES.index(role) if role else states[-1] | 1)
            counts.update(_iter_observations(states, _extract_features(lines)))
    yield from counts_to_batches(counts)
