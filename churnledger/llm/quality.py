"""A weakly supervised document quality classifier that needs no labelled data.

Overlapping labelling functions vote for or against each document, or abstain. Expectation-
maximisation estimates their accuracies from their agreement over the whole corpus (Dawid and
Skene, 1979; Ratner et al., 2016). The resulting soft labels train a linear scorer on hashed word
features, which also generalises to documents on which the functions abstain or disagree.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger.llm.arrays import (
    GOLDEN_RATIO_64,
    rolling_hashes,
    find_runs,
    segment_sums,
    stable_argsort,
)
from churnledger.llm.tasks import (
    Batches,
    bounded_sample,
    iter_chunks,
    map_batches,
    select_texts,
)
from churnledger.llm.words import WordSpans
from churnledger.session import add_package_to_worker_path

_NONE, _LOWER, _UPPER, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = range(7)
# Bytes in each character class. Non-ASCII bytes count as letters, and unlisted bytes as symbols.
_BYTE_CLASSES = {
    _NONE: b" \t\n\v\f\r",
    _LOWER: b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    _UPPER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _STOP: b".?!",
    _PUNCTUATION: b",;:'\"()-",
}
_CLASS_OF_BYTE = np.array(
    [
        next((c for c, members in _BYTE_CLASSES.items() if byte in members), _SYMBOL)
        for byte in range(256)
    ],
    np.uint8,
)
_IS_CONSONANT = np.isin(
    np.arange(256), list(b"bcdfghjklmnpqrstvwxzBCDFGHJKLMNPQRSTVWXZ")
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 36
_URL_PREFIXES = np.frombuffer(b"httpwww.ftp:", "<u4")
# An n-gram of _LOOP_WORDS words is a repetition loop after _LOOP_TIMES earlier uses in its text.
_LOOP_WORDS, _LOOP_TIMES = 4, 20
# Smoothing term added to the word count, so one outlier cannot dominate a very short text's score.
_DAMPING_WORDS = 8
_TEXT_CHUNK_BYTES = 1 << 19
_TRAINING_STEPS = 80
_REGULARIZATION_STRENGTH = 1e-6


class LabellingFunction(NamedTuple):
    """Votes on the fraction of a text's words that have a trait; abstains below `min_words`."""

    trait: str
    against: tuple[float, float]
    in_favour: tuple[float, float] | None = None
    min_words: int = 8


LABELLING_FUNCTIONS = (
    LabellingFunction("symbolic", against=(0.2, 1.0)),
    LabellingFunction("shouted", against=(0.3, 1.0)),
    LabellingFunction("stuttered", against=(0.3, 1.0)),
    LabellingFunction("overpunctuated", against=(0.3, 1.0)),
    LabellingFunction("numeric", against=(0.5, 1.0)),
    LabellingFunction("overlong", against=(0.3, 1.0)),
    LabellingFunction("address", against=(0.3, 1.0)),
    LabellingFunction("vowelless", against=(0.4, 1.0)),
    LabellingFunction("looping", against=(0.5, 1.0)),
    LabellingFunction("plain", against=(0.0, 0.65), in_favour=(0.85, 1.0), min_words=3),
    LabellingFunction(
        "function_word", against=(0.0, 0.05), in_favour=(0.12, 0.8), min_words=25
    ),
    LabellingFunction(
        "sentence_end", against=(0.0, 0.01), in_favour=(0.03, 0.3), min_words=60
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior for good documents, and each labelling function's accuracy when it votes."""

    prior: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, doc_counts: np.ndarray, steps: int = 200
    ) -> "LabelModel":
        """Fit by EM from vote patterns (1, -1, or 0 to abstain) and their document counts.

        Labelling functions are assumed better than chance, which makes the classes identifiable.
        """
        model = cls(0.5, np.full(votes.shape[1], 0.8))
        for _ in range(steps):
            positives = doc_counts * model.posterior(votes)
            correct_votes = positives @ (votes > 0) + (doc_counts - positives) @ (
                votes < 0
            )
            # Pseudocounts (four correct out of five) smooth the estimate when votes are rare.
            accuracies = (correct_votes + 4) / (doc_counts @ (votes != 0) + 5)
            model = cls(
                (positives.sum() + 1) / (doc_counts.sum() + 2),
                accuracies.clip(0.51, 0.999),
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        return _sigmoid(_logit(self.prior) + votes @ _logit(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer on hashed features, and the label model used to train it.

    The intercept is the log odds of the label model's prior. Very short texts score near the prior.
    """

    labels: LabelModel
    weights: np.ndarray

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `doc_id`, `quality_score` (0 to 1) and `keep` for each row of `docs`.

        The threshold is inclusive. A null text, or one without words, scores 0.
        """
        texts = select_texts(docs)
        scores = texts.select("doc_id", self._score(texts).alias("quality_score"))
        return scores.withColumn("keep", F.col("quality_score") >= threshold)

    def drop_rejected(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that `classify` keeps, preserving all columns, without a shuffle."""
        return docs.where(
            F.col("doc_id").isNotNull() & (self._score(docs) >= threshold)
        )

    def _score(self, docs: DataFrame) -> Column:
        add_package_to_worker_path(docs.sparkSession)

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for chunk in iter_chunks(
                [pa.record_batch({"text": texts})], _TEXT_CHUNK_BYTES
            ):
                words = WordFeatures(chunk["text"])
                word_scores = sum(
                    map(self.weights.take, words.features(len(self.weights)))
                )
                mean = segment_sums(word_scores, words.bounds, float) / (
                    words.counts + _DAMPING_WORDS
                )
                scores.append(
                    _sigmoid(mean + _logit(self.labels.prior)) * (words.counts > 0)
                )
            return pa.array(np.concatenate(scores))

        return score(docs["text"])


def fit(
    docs: DataFrame, dimensions: int = 16_384, sample_size: int = 10_000
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on at most `sample_size` of them.

    A model fitted on empty input gives a score of 0.5 to every text that has words.
    """
    texts = select_texts(docs)
    vote_counts = map_batches(
        texts.select("text"), _count_votes, "votes array<byte>, documents long"
    )
    patterns = sorted(vote_counts.groupBy("votes").sum("documents").collect())
    votes = np.array([row[0] for row in patterns]).reshape(-1, len(LABELLING_FUNCTIONS))
    label_model = LabelModel.fit(votes, np.array([row[1] for row in patterns]))

    schema = "doc_id long, label double, features array<int>, shares array<float>"
    sample = bounded_sample(texts, "doc_id", sample_size)
    examples = map_batches(
        sample,
        _build_training_examples,
        schema,
        labels=label_model,
        dimensions=dimensions,
    )
    weights = _train(
        examples.toArrow().sort_by("doc_id"), dimensions, _logit(label_model.prior)
    )
    return QualityModel(label_model, weights)


class WordFeatures(WordSpans):
    """Word spans with leading and trailing byte classes, used to compute votes and features."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        positions = (self.starts, self.starts + 1, self.ends - 2, self.ends - 1)
        self._outline = [_CLASS_OF_BYTE.take(self.data.take(pos)) for pos in positions]
        self._sizes, self._hashes = self.ends - self.starts, self.hashes()
        first, second, penultimate, last = self._outline
        # Flag encoded data as overlong, but not sentences in scripts written without spaces.
        is_ascii = (self.data.take(self.starts) | self.data.take(self.ends - 1)) < 128
        prefixes = np.ndarray(len(self.data) - 3, "<u4", self.buffer, strides=(1,))[
            self.starts
        ]
        consonants = np.add.reduceat(
            _IS_CONSONANT.take(self.data), self.starts, dtype=np.int32
        )
        self._flaws = {
            "symbolic": (first == _SYMBOL) | (last == _SYMBOL),
            "shouted": (first == _UPPER) & (second == _UPPER),
            "stuttered": self._hashes == self._previous(self._hashes),
            "overpunctuated": (penultimate >= _STOP) & (last >= _STOP),
            "numeric": (first == _DIGIT) & (last == _DIGIT),
            "overlong": is_ascii & (self._sizes > _LONG_WORD_BYTES),
            "address": np.isin(prefixes, _URL_PREFIXES),
            "vowelless": (consonants > _SHORT_WORD_BYTES)
            & (consonants + (last >= _STOP) == self._sizes),
            "looping": self._times_said_before() >= _LOOP_TIMES,
        }
        self._flawed = np.logical_or.reduce(list(self._flaws.values()))

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labelling function."""
        is_plain, last = ~self._flawed, self._outline[-1]
        is_short = (self._sizes <= _SHORT_WORD_BYTES) & (last == _LOWER)
        traits = self._flaws | {
            "plain": is_plain,
            "function_word": is_plain & is_short,
            "sentence_end": is_plain & (last == _STOP),
        }
        votes = np.zeros((len(self.counts), len(LABELLING_FUNCTIONS)), np.int8)
        for column, labeller in zip(votes.T, LABELLING_FUNCTIONS):
            fraction = segment_sums(
                traits[labeller.trait], self.bounds
            ) / self.counts.clip(min=1)
            for vote, interval in ((-1, labeller.against), (1, labeller.in_favour)):
                if interval:
                    column[(interval[0] <= fraction) & (fraction <= interval[1])] = vote
            column[self.counts < labeller.min_words] = 0
        return votes

    def features(self, dimensions: int) -> list[np.ndarray]:
        """Hash each word's shape, its shape with the previous word's ending, and its spelling.

        All flagged words share one spelling feature, so the scorer generalises from the noise in
        the training corpus to kinds it has not seen.
        """
        shape = self._flawed.astype(np.uint32)
        for classes in self._outline:
            shape = shape << 3 | classes
        context_shape = shape << 3 | self._previous(self._outline[-1])
        groups = enumerate(
            (shape, context_shape, self._hashes.astype(np.uint32) * ~self._flawed)
        )
        return [
            ((f << 2 | group_id) * (GOLDEN_RATIO_64 >> 32) >> 12) % dimensions
            for group_id, f in groups
        ]

    def _times_said_before(self) -> np.ndarray:
        """Count earlier occurrences, in the same text, of the n-gram ending at each word."""
        salted_hashes = self._hashes + np.arange(
            len(self.counts), dtype=np.uint64
        ).repeat(self.counts)
        ngrams = (
            rolling_hashes(np.pad(salted_hashes, (_LOOP_WORDS - 1, 0)), _LOOP_WORDS)
            >> 24
        )
        order = stable_argsort(ngrams)
        occurrences = np.empty(len(ngrams), np.int64)
        occurrences[order] = np.arange(len(ngrams)) - np.repeat(
            *find_runs(ngrams[order])
        )
        return occurrences

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one word, using zero for the first word of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = 0
        return shifted


def _count_votes(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, _TEXT_CHUNK_BYTES):
        votes, doc_counts = np.unique(
            WordFeatures(chunk["text"]).votes(), axis=0, return_counts=True
        )
        yield pa.record_batch({"votes": list(votes), "documents": doc_counts})


def _build_training_examples(
    batches: Batches, labels: LabelModel, dimensions: int
) -> Batches:
    for chunk in iter_chunks(batches, _TEXT_CHUNK_BYTES):
        words = WordFeatures(chunk["text"])
        row_offsets = np.repeat(np.arange(len(chunk)) * dimensions, words.counts)
        flat_indices, counts = np.unique(
            row_offsets + words.features(dimensions), return_counts=True
        )
        rows, features = np.divmod(flat_indices, dimensions)
        freqs = counts / (words.counts[rows] + _DAMPING_WORDS)
        bounds = np.searchsorted(rows, np.arange(len(chunk) + 1))
        examples = {
            "doc_id": chunk["doc_id"],
            "label": labels.posterior(words.votes()),
            "features": pa.ListArray.from_arrays(bounds, features.astype(np.int32)),
            "shares": pa.ListArray.from_arrays(bounds, freqs.astype(np.float32)),
        }
        yield pa.record_batch(examples).filter(words.counts > 0)


def _train(examples: pa.Table, dimensions: int, intercept: float) -> np.ndarray:
    """Fit logistic regression on soft labels using Nesterov's accelerated gradient descent."""
    if not len(examples):
        return np.zeros(dimensions)
    labels = examples["label"].to_numpy()
    features, freqs = (
        examples[name].combine_chunks() for name in ("features", "shares")
    )
    bounds = features.offsets.to_numpy()
    sizes = features.value_lengths().to_numpy()
    features, freqs = (
        features.values.to_numpy().astype(np.intp),
        freqs.values.to_numpy(),
    )

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights.take(features) * freqs, bounds, float)

    def average_features(row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            features, np.repeat(row_weights, sizes) * freqs, dimensions
        ) / len(row_weights)

    # Power iteration estimates the loss's maximum curvature, whose inverse is a safe step size.
    direction = np.ones(dimensions)
    for _ in range(8):
        direction = (
            average_features(compute_margins(direction / np.linalg.norm(direction))) / 4
        )
    step_size = 1 / (np.linalg.norm(direction) + _REGULARIZATION_STRENGTH)

    weights = lookahead = np.zeros(dimensions)
    for iteration in range(_TRAINING_STEPS):
        gradient = (
            average_features(_sigmoid(compute_margins(lookahead) + intercept) - labels)
            + _REGULARIZATION_STRENGTH * lookahead
        )
        weights, prev_weights = lookahead - step_size * gradient, weights
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights


def _logit(probability):
    return np.log(probability / (1 - probability))


def _sigmoid(logit):
    return (1 + np.tanh(logit / 2)) / 2
