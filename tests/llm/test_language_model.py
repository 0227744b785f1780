"""Tests for the Pitman-Yor model: sampling against exact probabilities, scoring against counts and held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallydesk.llm.language_model import score_texts
from tallydesk.llm.seating import (
    STRENGTH_GRID,
    sample_table_counts,
    compute_strength_log_likelihoods,
)
from tests.compare import assert_same_rows
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_words,
    tokenize_words,
)


def compute_exact_table_count_probabilities(
    customers: int, new_table_weight: float, discount: float
) -> np.ndarray:
    """Compute the Chinese restaurant process table count distribution, adding one customer at a time."""
    log_weights = np.zeros(1)
    for num_seated in range(1, customers):
        existing_table_log_weights = log_weights + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        log_weights = np.logaddexp(
            np.r_[existing_table_log_weights, -np.inf],
            np.r_[-np.inf, log_weights + math.log(new_table_weight)],
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


def generate_markov_words(seed: int, num_words: int) -> list[str]:
    """Generate words from a Markov chain in which each word has three possible successors."""
    rng, vocabulary, state = random.Random(seed), generate_words(60, 0), 0
    return [
        vocabulary[state := (7 * state + rng.randrange(3)) % 60]
        for _ in range(num_words)
    ]


def test_exact_probabilities_match_manual_calculation_for_three_customers():
    assert compute_exact_table_count_probabilities(3, 2, 0.5) == pytest.approx(
        np.array([0.5 * 1.5 * 2, 3 * 0.5 * 4, 8]) / 15.5
    )


@pytest.mark.parametrize("customers", [1, 2, 3, 40, 300, 3000])
@pytest.mark.parametrize(
    ("appeal", "discount"), [(0.001, 0.8), (2, 0.5), (20, 0.1), (30, 0.85), (1e6, 0.7)]
)
def test_sampled_table_counts_match_exact_distribution(customers, appeal, discount):
    samples = sample_table_counts(
        np.full(4000, customers),
        np.full(4000, appeal),
        discount,
        np.random.default_rng(0),
    )
    probs = compute_exact_table_count_probabilities(customers, appeal, discount)
    table_counts = np.arange(1, customers + 1)
    mean = probs @ table_counts
    std = math.sqrt(probs @ (table_counts - mean) ** 2)
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, abs=0.1 * std + 0.01)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.03)


def test_true_strength_maximizes_log_likelihood():
    rng = np.random.default_rng(0)
    table_counts = np.ones(500, int)
    for num_seated in range(1, 200):
        table_counts += rng.random(500) < (16 + 0.5 * table_counts) / (16 + num_seated)
    assert (
        STRENGTH_GRID[
            compute_strength_log_likelihoods(
                np.full(500, 200), table_counts, 0.5
            ).argmax()
        ]
        == 16
    )


def test_counts_are_exact_and_word_order_is_learned(spark):
    fluent = [generate_markov_words(seed, 80) for seed in range(120)]
    shuffled = [random.Random(0).sample(words, len(words)) for words in fluent[100:]]
    training_texts = [
        *map(" ".join, fluent[:100]),
        " ".join(generate_markov_words(999, 100_000)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *[
            *enumerate(training_texts),
            (0, training_texts[0]),
            (0, "an id again"),
            (None, "no id"),
        ],
        *[(-1, " ".join(words)) for words in fluent[100:]],
        *[(-2, " ".join(words)) for words in shuffled],
        *[(-3, text) for text in (*EDGE_CASE_TEXTS, "never seen")],
    ]
    scores_df = score_texts(
        make_docs_df(spark, rows),
        col("doc_id") >= 0,
        block_bytes=20_000,
        tokens_per_shard=30_000,
    )
    actual = scores_df.collect()

    tokenized_rows = [
        (doc_id, doc_id is not None and doc_id >= 0, [*tokenize_words(text), " "])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for _, is_training, tokens in tokenized_rows
        if is_training
        for token in tokens
    )
    total = counts.total()

    def unigram_log_prob(token: str) -> float:
        return math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))

    expected = [
        (
            doc_id,
            is_training,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(map(unigram_log_prob, tokens)),
        )
        for doc_id, is_training, tokens in tokenized_rows
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)
    assert all(3 < row.perplexity < 3.6 for row in actual if row.doc_id == -1)
    assert all(row.perplexity > 200 for row in actual if row.doc_id == -2)


def test_text_probabilities_sum_to_one(spark):
    training_rows = [
        (1, text) for text in ["a", "a b", "b", "", "a a b", "b a", "a b"] * 3
    ]
    eval_sequences = (
        {(): 0} | {(x,): 0 for x in "abz"} | {(x, y): 0 for x in "abz" for y in "abz"}
    )
    rows = training_rows + [
        (-i, " ".join(words)) for i, words in enumerate(eval_sequences)
    ]
    scores_df = score_texts(
        make_docs_df(spark, rows),
        col("doc_id") > 0,
        burn_in=0,
        samples=2,
        tokens_per_shard=20,
    )
    prob_by_id = {row.doc_id: 10**row.score for row in scores_df.collect()}
    probs = {words: prob_by_id[-i] for i, words in enumerate(eval_sequences)}
    # With "z" as the out-of-vocabulary word, texts of up to two words determine the probability of all longer texts.
    extension_ratios = np.array(
        [[probs[x, y] / probs[x,] for y in "abz"] for x in "abz"]
    )
    nonempty_probs = np.array([probs[x,] for x in "abz"]) @ np.linalg.inv(
        np.eye(3) - extension_ratios
    )
    assert probs[()] + nonempty_probs.sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_scores_are_zero_without_training_rows(spark, rows):
    scores_df = score_texts(make_docs_df(spark, rows), lit(False), burn_in=1, samples=1)
    assert_same_rows(
        scores_df,
        [
            (doc_id, False, len(tokenize_words(text)) + 1, 0, 0, 0.0, 0.0, 1.0)
            for doc_id, text in rows
        ],
    )
