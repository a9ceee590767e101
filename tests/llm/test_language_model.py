"""Tests for the distributed Kneser-Ney model against a reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from churnledger.llm import language_model
from churnledger.llm.blocks import SHARD_BYTES_SETTING
from churnledger.llm.language_model import LanguageModel, estimate_discounts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

START, END = "start", "end"
TRAINING_ROWS = [(n, generate_text(n % 50, 30 + n)) for n in range(70)] + [
    (70, "ka " * 400),
    *EDGE_CASE_ROWS[:-1],
]


def tokens(text):
    return [*(word.lower() for word in split_words(text)), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokens(text))
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = [
                0,
                *estimate_discounts([counts_of_counts[n] for n in (1, 2, 3, 4)]),
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: sum(next_counts.values())
            for context, next_counts in self.following.items()
        }
        self.freed = {
            context: sum(
                self.discounts[len(context) + 1][min(n, 3)]
                for n in next_counts.values()
            )
            for context, next_counts in self.following.items()
        }

    def ngrams(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return zip(*(padded[n:] for n in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.totals:
            return lower_order_prob
        count = self.following[context].get(ngram[-1], 0)
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def scores(self, text):
        counts = [self.words[token] for token in tokens(text)]
        smoothed_total = self.words.total() + 0.1 * (len(self.words) + 1)
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(counts)),
        )


@pytest.mark.parametrize("order, tasks", [(1, "16"), (3, "3"), (4, "8")])
def test_scores_match_reference_across_many_shards(spark, settings, order, tasks):
    settings("spark.sql.shuffle.partitions", tasks)
    settings(SHARD_BYTES_SETTING, "20000")
    model = language_model.fit(make_documents_df(spark, TRAINING_ROWS), order)
    reference = ReferenceModel(
        [text for doc_id, text in TRAINING_ROWS if doc_id is not None], order
    )
    eval_rows = [
        *TRAINING_ROWS[:5],
        (100, generate_text(100, 200).upper()),
        *EDGE_CASE_ROWS,
    ]
    expected = [
        (doc_id, *reference.scores(text))
        for doc_id, text in eval_rows
        if doc_id is not None
    ]
    assert model.shards > 8
    assert_same_rows(
        model.score(make_documents_df(spark, eval_rows)).collect(), expected
    )

    for context in [(START,) * 3, (b"ka",) * 3, (b"never", b"seen", b"ka")]:
        ngrams = ((*context, word)[-order:] for word in [*reference.words, b"unseen"])
        assert sum(map(reference.probability, ngrams)) == pytest.approx(1)


def test_discounts_match_hand_computed_values():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts([100, 0, 20, 10])
        == estimate_discounts([9, 1, 9, 9])
        == [0.5, 1, 1.5]
    )


def test_saved_model_reloads_and_is_not_overwritten(spark, tmp_path):
    docs = make_documents_df(spark, TRAINING_ROWS[:9])
    path = str(tmp_path / "a model")
    model = language_model.fit(docs, 2, path)
    assert collect_sorted_rows(
        LanguageModel.load(spark, path).score(docs)
    ) == collect_sorted_rows(model.score(docs))
    with pytest.raises(FileExistsError):
        language_model.fit(docs, 2, path)


def test_model_fit_on_empty_corpus_assigns_probability_one(spark):
    model = language_model.fit(make_documents_df(spark, []))
    assert collect_sorted_rows(model.score(make_documents_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(make_documents_df(spark, [])).count() == 0
