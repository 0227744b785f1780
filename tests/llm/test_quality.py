"""Tests for the quality classifier and its rule ensemble."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from tallydesk.llm.inputs import load
from tallydesk.llm.quality import fit_quality_classifier, text_statistics
from tallydesk.llm.queries import quality_scores
from tallydesk.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tallydesk.session import create_literal_df
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_low_quality_text,
    get_executed_plan,
    generate_prose,
    add_conflicting_columns,
)


def make_labels_df(spark, rows):
    return add_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, quality int")
    ).withColumn("text", lit("extra"))


def test_learns_noisy_conjunction_with_few_rules(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(3000) for name in "abcd"}
    ground_truth = (features["a"] > 0.4) & (features["b"] <= 0.7)
    labels = (ground_truth ^ (rng.random(3000) < 0.05)).astype(int)
    model = fit_rule_ensemble(
        {name: values[:2000] for name, values in features.items()}, labels[:2000]
    )
    assert 0 < len(model.weights) < 15
    assert " if a > 0.4" in str(model).replace("0.399", "0.4")
    restored = RuleEnsemble.from_json(model.to_json())
    assert restored == model and str(restored) == str(model)

    features_df = create_literal_df(
        spark,
        zip(*features.values(), strict=True),
        "a double, b double, c double, d double",
    )
    scores = np.array(
        features_df.select(model.probability(struct("*"))).collect()
    ).ravel()
    assert ((scores > 0.5) == ground_truth)[2000:].mean() > 0.98
    assert scores[ground_truth].mean() == pytest.approx(0.95, abs=0.03)


def test_text_statistics_match_manual_calculation(spark):
    docs_df = make_docs_df(spark, [(1, "Go go go!\nÉ 42.\n\nÉ 42."), (2, None)])
    text_stats, null_stats = (
        row[0]
        for row in docs_df.orderBy("doc_id")
        .select(text_statistics(col("text")))
        .collect()
    )
    assert tuple(text_stats) == pytest.approx(
        [7, 22 / 7, 7 / 3, 1, 0, 2 / 7, 1 / 3, 3 / 22, 4 / 22, 2 / 22, 1 / 22]
    )
    assert set(null_stats) == {0}


def test_filters_held_out_low_quality_text_and_scores_edge_cases(spark):
    rows = [
        (
            i,
            (
                generate_prose(30 + i, i)
                if i % 3
                else generate_low_quality_text(30 + i, i)
            ),
        )
        for i in range(300)
    ]
    label_rows = [(i, int(i % 3 > 0)) for i in range(200)]
    labels_df = make_labels_df(
        spark, [*label_rows, *label_rows[:20], (None, 1), (1, None), (2, 7), (9999, 0)]
    )
    classifier = fit_quality_classifier(
        make_docs_df(spark, rows + rows[:9]), labels_df, max_examples=150
    )

    held_out_df = make_docs_df(spark, [*rows[200:], (1000, generate_prose(200_000, 1))])
    filtered_df = classifier.keep_good(held_out_df)
    assert filtered_df.columns == held_out_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        *(i for i in range(200, 300) if i % 3),
        1000,
    ]

    edge_case_scores_df = create_literal_df(
        spark, [(text,) for text in EDGE_CASE_TEXTS], "text string"
    ).select(classifier.score(col("text")))
    scores = [score for (score,) in edge_case_scores_df.collect()]
    assert all(0 < score < 1 for score in scores) and scores[0] == scores[1]
    assert "Python" not in get_executed_plan(filtered_df)


@pytest.mark.parametrize(
    ("rows", "marks", "score"),
    [
        ([], [(1, 1)], 0.5),
        ([(1, "a")], [], 0.5),
        ([(1, "a")], [(1, 1)], 0.75),
        ([(1, "a")], [(1, 0), (1, 1)], 0.5),
    ],
)
def test_score_falls_back_to_smoothed_prior_without_training_signal(
    spark, rows, marks, score
):
    classifier = fit_quality_classifier(
        make_docs_df(spark, rows), make_labels_df(spark, marks)
    )
    assert spark.range(1).select(classifier.score(lit("any text"))).first()[
        0
    ] == pytest.approx(score)


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    scored_rows = (
        quality_scores(spark, sample_data)
        .join(load(spark, sample_data, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in scored_rows if row.held_out])
        >= 0.97
    )
