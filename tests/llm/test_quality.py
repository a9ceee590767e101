"""Tests that the label model recovers known accuracies and the scorer matches held-out labels."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnledger.llm import quality
from churnledger.llm.jobs import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_sorted_rows


def test_expectation_maximisation_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.85, 0.7, 0.6, 0.6])
    true_labels = np.where(rng.random(40_000) < 0.8, 1, -1)[:, None]
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = quality.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [model.prior, *model.accuracies] == pytest.approx(
        [0.8, *accuracies], abs=0.02
    )
    is_good = true_labels[:, 0] > 0
    majority_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((model.posterior(votes) >= 0.5) == is_good) > majority_accuracy + 0.01
    )


def test_predictions_match_held_out_labels(spark, large_data):
    docs, labels_df = (
        read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    model = quality.fit(docs.join(labels_df, "doc_id", "left_anti"))
    predictions_df = model.classify(docs).join(labels_df, "doc_id")
    keep_rates = dict(
        predictions_df.groupBy("quality")
        .agg(F.avg(F.col("keep").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.998 and keep_rates[0] < 0.03

    # Synthetic low-quality text of types that do not appear in the corpus.
    rng = random.Random(1)
    unseen_texts = [
        " ".join(
            "".join(rng.choices("bcdfgklmnprstz", k=rng.randint(2, 9)))
            for _ in range(200)
        ),
        "Buy the best cheap watches online at a low price today. " * 200,
        "\n".join(f"https://example.org/{n}" for n in range(80)),
    ]
    assert (
        model.drop_rejected(make_documents_df(spark, enumerate(unseen_texts))).collect()
        == []
    )


def test_label_model_and_scores_match_reference(spark):
    # Synthetic, deliberately corrupted text.
    rows = [
        (n, generate_text(n, 5 + n).replace(" ", "### ", n * (n % 4 == 0) // 2))
        for n in range(120)
    ]
    model = quality.fit(make_documents_df(spark, rows))
    num_functions = len(quality.LABELLING_FUNCTIONS)
    doc_features = [quality.WordFeatures(pa.array([text])) for _, text in rows]
    votes = [words.votes()[0].tolist() for words in doc_features]

    def likelihood(row, label):
        return math.prod(
            a if vote == label else 1 - a for vote, a in zip(row, accuracies) if vote
        )

    prior, accuracies = 0.5, [0.8] * num_functions
    for _ in range(200):
        odds = [
            prior * likelihood(row, 1) / ((1 - prior) * likelihood(row, -1))
            for row in votes
        ]
        posteriors = [ratio / (1 + ratio) for ratio in odds]
        prior = (sum(posteriors) + 1) / (len(rows) + 2)
        for n in range(num_functions):
            correct_probs = [
                p if row[n] > 0 else 1 - p
                for row, p in zip(votes, posteriors)
                if row[n]
            ]
            accuracies[n] = min(
                max((sum(correct_probs) + 4) / (len(correct_probs) + 5), 0.51), 0.999
            )
    assert [model.labels.prior, *model.labels.accuracies] == pytest.approx(
        [prior, *accuracies]
    )

    expected_scores = []
    for words in doc_features:
        total = sum(
            model.weights[f]
            for group in words.features(len(model.weights))
            for f in group
        )
        expected_scores.append(
            1 / (1 + (1 - prior) / prior * math.exp(-total / (words.counts[0] + 8)))
        )
    predictions = collect_sorted_rows(model.classify(make_documents_df(spark, rows)))
    assert [score for _, score, _ in predictions] == pytest.approx(expected_scores)


def test_drops_corrupted_and_empty_text_and_preserves_prose_and_columns(spark):
    # Synthetic, deliberately corrupted text.
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", "%%% "),
        lambda text: " ".join(word for word in text.split()[:4] for _ in range(20)),
    ]
    corrupted_rows = [
        (-100 - n, corruptions[n % 3](generate_text(n + 0.5, 80))) for n in range(45)
    ]
    docs = make_documents_df(
        spark,
        [(n, generate_text(n, 3 + n)) for n in range(200)]
        + corrupted_rows
        + EDGE_CASE_ROWS,
    )
    model = quality.fit(docs, sample_size=150)
    predictions = collect_sorted_rows(model.classify(docs))
    assert {row[0] for row in predictions if row[1] == 0} >= {-(2**63), -7, 900}
    assert all(
        row[2] == (row[0] >= 0) for row in predictions if not 900 <= row[0] <= 904
    )
    assert len(predictions) == docs.where("doc_id IS NOT NULL").count()

    accepted_df = model.drop_rejected(docs)
    assert accepted_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(accepted_df)] == [
        row[0] for row in predictions if row[2]
    ]


def test_drops_number_and_url_lists_but_keeps_prose_containing_a_few(spark):
    # Synthetic number dumps and URL lists.
    noise_generators = [
        lambda n, count: " ".join(str(n * k * k + k) for k in range(3 * count)),
        lambda n, count: " ".join(
            f"https://example.org/articles/{n}/{k:08}" for k in range(count)
        ),
    ]
    noise_rows = [(-n, noise_generators[n % 2](n, 20)) for n in range(1, 46)]
    prose_rows = [
        (n, f"{generate_text(n + 0.5, 60 + n)} {noise_generators[n % 2](n, n % 3)}")
        for n in range(200)
    ]
    docs = make_documents_df(spark, noise_rows + prose_rows)
    assert [
        row[0] for row in collect_sorted_rows(quality.fit(docs).drop_rejected(docs))
    ] == list(range(200))


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = make_documents_df(spark, [(n, generate_text(n, 1 + n)) for n in range(150)])
    assert quality.fit(docs).drop_rejected(docs).count() == 150


def test_handles_empty_table(spark):
    model = quality.fit(make_documents_df(spark, []))
    assert model.classify(make_documents_df(spark, [])).collect() == []
    assert collect_sorted_rows(
        model.classify(make_documents_df(spark, [(1, "word")]))
    ) == [(1, 0.5, True)]
