"""Extract a page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

A logistic model trained on labelled pages predicts the probability p that a token is in the main
text region, given its cues (`html_cues`). A word scores p, which is positive, and a tag scores
log p, which is negative. One linear scan finds the contiguous region with the highest sum. A
second model identifies boilerplate blocks embedded in that region, such as ads.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.llm.html_cues import BIT, CUES, extract_cues
from churnledger.llm.html_tokens import Page, Token
from churnledger.llm.tasks import Batches, iter_chunks, decode_texts, map_batches

_OUTSIDE, _IN_REGION, _INSET, _TEXT = range(4)
_TRAINING_STEPS = 400
_STEP_SIZE = 0.05
_PENALTY = 20
# Low confidence across a page must not truncate the region. Log odds are shifted up until the most
# likely words reach at least _SURE_LOG_ODDS, and are then scaled by _SHARPNESS.
_SURE_LOG_ODDS, _SHARPNESS = 1.5, 3


class TokenWeights:
    """Pairwise cue weights for the `region` model and the block-level `text` model."""

    def __init__(
        self, region: np.ndarray | None = None, text: np.ndarray | None = None
    ):
        zero_weights = np.zeros((len(CUES), len(CUES)))
        self.region, self.text = (
            zero_weights if w is None else w for w in (region, text)
        )
        self._known: dict[int, tuple[float, bool]] = {}

    @classmethod
    def from_counts(cls, counts: Sequence[tuple[int, int, int]]) -> "TokenWeights":
        """Fit both models to (cues, label, token count) rows."""
        cues, labels, token_counts = np.array(sorted(counts), np.int64).reshape(-1, 3).T
        is_region_text = labels >= _INSET
        return cls(
            _train(cues, labels > _OUTSIDE, token_counts),
            _train(
                cues[is_region_text] & ~BIT["linked"],
                labels[is_region_text] == _TEXT,
                token_counts[is_region_text],
            ),
        )

    def judge(self, cues: int) -> tuple[float, bool]:
        """Return a token's log odds of being in the region, and whether to keep its block if so."""
        if cues not in self._known:
            token_vec, block_vec = _to_feature_matrix(
                np.array([cues, cues & ~BIT["linked"]])
            )
            self._known[cues] = (
                float(token_vec @ self.region @ token_vec),
                block_vec @ self.text @ block_vec >= 0,
            )
        return self._known[cues]


def fit(labelled_df: DataFrame) -> TokenWeights:
    """Train on all pages, using the `html` and `main_text` (one line per block) columns.

    Tasks count tokens by cues and label, and only those counts are collected to the driver. Rows
    with a null in either column are skipped. Empty input produces untrained weights.
    """
    train_df = labelled_df.select("html", "main_text").dropna()
    schema = "cues long, label long, n long"
    counts_df = (
        map_batches(train_df, _count_tokens, schema).groupBy("cues", "label").sum("n")
    )
    return TokenWeights.from_counts(
        list(zip(*counts_df.toArrow().to_pydict().values()))
    )


def extract_main_text(pages_df: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return the `page_id`, `url` and main `text` of each page. Other columns are ignored.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Long pages are not truncated. Null, empty and boilerplate-only pages produce an empty
    string. IDs and URLs are passed through, including nulls and duplicates.
    """
    input_df = pages_df.select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html"
    )
    return map_batches(
        input_df,
        _extract_batches,
        "page_id long, url string, text string",
        weights=weights,
    )


def main_text(html: str, weights: TokenWeights) -> str:
    """Return the text of the top-scoring region as whole blocks, minus embedded boilerplate."""
    tokens = (page := Page(html)).tokens
    cues = extract_cues(page)
    predictions = {mask: weights.judge(mask) for mask in set(cues)}
    max_log_odds = max(
        (predictions[mask][0] for t, mask in zip(tokens, cues) if t.words), default=0
    )
    offset = max(_SURE_LOG_ODDS - max_log_odds, 0)
    scores = {
        mask: _score(mask, log_odds + offset)
        for mask, (log_odds, _) in predictions.items()
    }

    best_span = best_region(
        scores[mask] * (1 if t.tag else t.words) for t, mask in zip(tokens, cues)
    )
    if not (region := tokens[best_span]):
        return ""
    line_range = range(region[0].line, region[-1].line + 1)
    content_tokens = (
        token
        for token, mask in zip(tokens, cues)
        if predictions[mask][1] or not token.words
    )
    return "\n".join(
        _lines(token for token in content_tokens if token.line in line_range).values()
    )


def best_region(scores: Iterable[float]) -> slice:
    """Return the earliest contiguous slice with the highest positive sum (Kadane's algorithm)."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for stop, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = stop, 0.0
        elif running_sum > best_sum:
            best_span = slice(start, stop)
            best_sum = running_sum
    return best_span


def label_tokens(html: str, text: str) -> Iterable[tuple[int, int]]:
    """Yield (cues, label) for each tag and non-blank text token, given the known main text."""
    tokens, target_lines = (page := Page(html)).tokens, set(text.split("\n"))
    matched_lines = {
        line_number
        for line_number, line in _lines(tokens).items()
        if line in target_lines
    }
    # A line may also occur elsewhere on the page, so choose the region with the most matches.
    match_scores = (
        t.words if t.line in matched_lines else -t.words / 1000 for t in tokens
    )
    start, stop, _ = (
        best_region(match_scores) if matched_lines else slice(None)
    ).indices(len(tokens))
    # Include tags between the region and the nearest words if their layout cues occur within it.
    prev_text_index = max((i for i in range(start) if tokens[i].words), default=-1)
    next_text_index = min(
        (i for i in range(stop, len(tokens)) if tokens[i].words), default=len(tokens)
    )
    cues = extract_cues(page)
    ignored_bits = BIT["tag"] | BIT["box_tag"] | BIT["early"]
    region_cues = {cues[i] | ignored_bits for i in range(start, stop)}
    for index, token in enumerate(tokens):
        if token.words and start <= index < stop:
            yield cues[index], _TEXT if token.line in matched_lines else _INSET
        elif token.words or token.tag:
            in_region = (
                prev_text_index < index < next_text_index
                and cues[index] | ignored_bits in region_cues
            )
            yield cues[index], _IN_REGION if in_region else _OUTSIDE


def _score(cues: int, log_odds: float) -> float:
    log_prob = -float(np.logaddexp(0, -_SHARPNESS * log_odds))
    return log_prob if cues & BIT["tag"] else math.exp(log_prob)


def _lines(tokens: Iterable[Token]) -> dict[int, str]:
    """Map line numbers to their text, collapsing whitespace and omitting blank lines."""
    groups = groupby(
        (token for token in tokens if token.text), key=lambda token: token.line
    )
    lines = (
        (line_number, " ".join("".join(t.text for t in group).split()))
        for line_number, group in groups
    )
    return {line_number: line for line_number, line in lines if line}


def _to_feature_matrix(cues: np.ndarray) -> np.ndarray:
    return (cues[:, None] >> np.arange(len(CUES)) & 1).astype(np.float32)


def _train(cues: np.ndarray, labels: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on all pairs of cues using the Adam optimizer."""
    unique_cues, inverse = np.unique(cues, return_inverse=True)
    totals, positives = (
        np.bincount(inverse, n).astype(np.float32) for n in (tokens, tokens * labels)
    )
    features = _to_feature_matrix(unique_cues)
    weights, moment1, moment2 = np.zeros((3, len(CUES), len(CUES)), np.float32)
    for step in range(_TRAINING_STEPS):
        probs = (1 + np.tanh((features @ weights * features).sum(axis=1) / 2)) / 2
        gradient = (
            features.T * (totals * probs - positives)
        ) @ features + _PENALTY * weights
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights -= (
            _STEP_SIZE
            * (1 - step / _TRAINING_STEPS)
            * moment1
            / (np.sqrt(moment2) + 1e-6)
        )
    return weights


def _extract_batches(batches: Batches, weights: TokenWeights) -> Batches:
    for chunk in iter_chunks(batches, column="html"):
        texts = pa.array(
            (main_text(html, weights) for html in decode_texts(chunk["html"])),
            pa.string(),
        )
        yield pa.record_batch(
            {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}
        )


def _count_tokens(batches: Batches) -> Batches:
    counts = Counter()
    for chunk in iter_chunks(batches, column="html"):
        for html, text in zip(
            decode_texts(chunk["html"]), decode_texts(chunk["main_text"])
        ):
            counts.update(label_tokens(html, text))
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, ["cues", "label", "n"])
