"""Tests for the maximum-entropy language model."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from skyledger.llm import language_model
from skyledger.llm.language_model import fit_language_model
from skyledger.llm.maxent import END_TOKEN, NUM_OUTCOMES, WIDTH, MaxEnt
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    tokenize_words,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def maxent() -> MaxEnt:
    rng = np.random.default_rng(0)
    return MaxEnt(
        rng.dirichlet(np.ones(NUM_OUTCOMES)), rng.normal(0, 0.5, (256, WIDTH))
    )


def test_conditional_probabilities_sum_to_one_regardless_of_previous_document(maxent):
    tokens = np.array(
        [[7, 100 + outcome, END_TOKEN] for outcome in range(NUM_OUTCOMES)], np.uint64
    ).ravel()
    log_ratios = maxent.log_ratios(
        tokens, np.repeat(np.arange(NUM_OUTCOMES), 3)
    ).reshape(-1, 3)
    assert maxent.prior @ np.exp(log_ratios[:, :2]) == pytest.approx(1, rel=1e-5)


def test_gradient_matches_finite_differences(maxent):
    rng = np.random.default_rng(1)
    tokens = np.append(rng.integers(0, 9, 300, np.uint64), END_TOKEN)
    outcomes = rng.integers(0, NUM_OUTCOMES, 301)
    gradient = np.zeros(maxent.weights.shape, np.float32)
    feature_counts = np.zeros(256, np.int64)
    maxent.add_gradient(tokens, outcomes, gradient, feature_counts)
    step = 1e-4 * gradient
    perturbed_models = [
        MaxEnt(maxent.prior, maxent.weights + sign * step) for sign in (1, -1)
    ]
    loss_plus, loss_minus = (
        -model.log_ratios(tokens, outcomes).sum() for model in perturbed_models
    )
    assert (loss_plus - loss_minus) / 2 == pytest.approx(
        (gradient * step).sum(), rel=1e-3
    )
    assert feature_counts.sum() == 301 * 6


def make_repetitive_text(seed: int) -> str:
    """Generate a text of recurring phrases followed by a few rare words."""
    rng = random.Random(seed)
    return " ".join(
        [
            *(random_text(rng.randrange(30), 6) for _ in range(12)),
            random_text(seed, 3, vocabulary=2000).upper(),
        ]
    )


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(
    scattered, monkeypatch
):
    monkeypatch.setattr(language_model, "TOKENS_PER_GRADIENT", 1000)
    rows = [
        (doc_id, make_repetitive_text(doc_id)) for doc_id in range(200)
    ] + EDGE_CASE_ROWS
    rows += [
        (300 + doc_id, " ".join(sorted(make_repetitive_text(doc_id).split())))
        for doc_id in range(180, 200)
    ]
    docs_df = make_documents_df(scattered, rows)
    model = fit_language_model(
        docs_df, col("doc_id") < 180, weight_rows=2**13, head_tokens=150
    )
    scores = collect_sorted_rows(
        model.score(docs_df), "doc_id", "n_tokens", "n_known", "base_score", "score"
    )

    tokenized_docs = [(doc_id, [*tokenize_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id is not None and doc_id < 180
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = sort_rows(
        (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens),
        )
        for doc_id, tokens in tokenized_docs
    )
    assert (model.vocabulary.total, model.vocabulary.distinct) == (
        counts.total(),
        len(counts),
    )
    assert [row[:3] for row in scores] == [row[:3] for row in expected]
    assert [row[3] for row in scores] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )

    scores_by_id = {
        doc_id: (base_score, score) for doc_id, _, _, base_score, score in scores
    }
    assert all(-math.inf < score < 0 for _, score in scores_by_id.values())
    for held_out_id in range(180, 200):
        (base_score, score), (_, reordered_score) = (
            scores_by_id[held_out_id],
            scores_by_id[300 + held_out_id],
        )
        assert reordered_score < base_score < 1.5 * score


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_language_model(empty_df, lit(True), steps=1, weight_rows=256)
    assert model.score(empty_df).collect() == []
    (row,) = model.score(make_documents_df(spark, [(1, "two words")])).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0.0, -3 * math.log10(NUM_OUTCOMES)))
