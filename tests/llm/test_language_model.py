import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetledger.llm import language_model
from fleetledger.llm.language_model import score_texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import collect_multiset, collect_dicts

START, END = "<start mark>", "<end mark>"


class ReferenceKneserNey:
    """In-memory reference implementation of recursive interpolated Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.totals = Counter()
        self.kinds = Counter()
        self.discounts = {}
        for n, counts in self.counts.items():
            n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
            self.discounts[n] = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.kinds[ngram[:-1]] += 1

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        history = ngram[:-1]
        if not self.totals[history]:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        discounted_count = max(self.counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * self.kinds[history] * lower_order_prob
        ) / self.totals[history]

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    typical_texts = [generate_text(rng, rng.randint(1, 90)) for _ in range(60)]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *typical_texts,
        "la " * 700,
        generate_text(rng, 20_000),
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, monkeypatch, texts, order):
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 4_000)
    training_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    model = ReferenceKneserNey(training_texts, order)
    counts = Counter(token for text in training_texts for token in [*words(text), END])
    docs = with_clashing_columns(make_documents_df(spark, enumerate(texts)))

    rows = collect_dicts(
        score_texts(docs, F.col("doc_id") % 3 > 0, order, block_bytes=2_000)
    )

    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        tokens = [*words(texts[row["doc_id"]]), END]
        add_one_probs = [
            (counts[token] + 1) / (counts.total() + len(counts) + 1) for token in tokens
        ]
        assert row["n_tokens"] == len(tokens)
        assert row["n_known"] == sum(token in counts for token in tokens)
        assert row["train_tokens"] == counts.total()
        assert row["unigram_score"] == pytest.approx(
            sum(map(math.log10, add_one_probs)), rel=1e-10
        )
        assert row["score"] == pytest.approx(
            model.score(texts[row["doc_id"]]), rel=1e-10
        )


def test_reference_model_probabilities_sum_to_one(texts):
    model = ReferenceKneserNey(texts, 3)
    vocabulary = [*(word for (word,) in model.counts[1]), "never-seen"]
    for history in [
        (START, START),
        ("la", "la"),
        ("ka", "never-seen"),
        ("never-seen", "ka"),
    ]:
        assert sum(
            model.probability((*history, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_counts_duplicate_rows_and_treats_null_condition_as_false(spark):
    docs = make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a c")])
    scores_df = score_texts(docs, F.col("doc_id") > 0, order=2)
    summary = collect_multiset(
        scores_df.select("doc_id", "in_training", "n_known", "train_tokens")
    )
    assert summary == {(1, True, 3, 6): 2, (None, False, 2, 6): 1}


def test_scores_are_zero_without_training_data(spark):
    (row,) = collect_dicts(
        score_texts(make_documents_df(spark, [(1, "a b")]), F.lit(False))
    )
    assert (row["n_tokens"], row["n_known"], row["unigram_score"], row["score"]) == (
        3,
        0,
        0,
        0,
    )
