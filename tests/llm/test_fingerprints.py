"""Tests for threshold-scaled sketches, using exact shingle sets as a reference."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallydesk.llm.fingerprints import (
    sketch_to_hex,
    containment,
    sketch_from_hex,
    merge_sketches,
    resemblance,
    sketch,
)
from tallydesk.session import create_literal_df
from tests.llm.corpus_data import EDGE_CASE_TEXTS, make_docs_df, generate_prose


def shingles(text: str) -> set[bytes]:
    data = text.encode().lower()
    return {data[i : i + 16] for i in range(max(len(data) - 15, 1))}


def sketch_text_pairs(spark, pairs, fraction=1 / 32):
    pairs_df = create_literal_df(spark, pairs, "one string, other string")
    return pairs_df.select(
        *[sketch(col(name), fraction).alias(name) for name in pairs_df.columns]
    )


@pytest.mark.parametrize(("fraction", "tolerance"), [(1, 1e-12), (1 / 32, 0.1)])
def test_estimates_containment_and_resemblance_of_short_and_long_texts(
    spark, fraction, tolerance
):
    book = generate_prose(40_000, 1)
    unrelated = generate_prose(400, 2)
    pairs = [
        (part, book)
        for part in (book[64_000:67_000], book[:3000] + unrelated, unrelated)
    ]
    pairs.append((book, book[:3000].upper()))
    left_col, right_col = col("one"), col("other")
    actual_df = sketch_text_pairs(spark, pairs, fraction).select(
        containment(left_col, right_col),
        resemblance(left_col, right_col),
        F.size(right_col),
    )
    for (containment_score, resemblance_score, size), pair in zip(
        actual_df.collect(), pairs, strict=True
    ):
        left, right = map(shingles, pair)
        assert containment_score == pytest.approx(
            len(left & right) / len(left), abs=tolerance
        )
        assert resemblance_score == pytest.approx(
            len(left & right) / len(left | right), abs=tolerance / 10
        )
        assert size == pytest.approx(fraction * len(right), rel=3 * tolerance)


def test_merged_sketches_of_overlapping_parts_equal_full_text_sketch(spark):
    texts = [generate_prose(num_words, num_words) for num_words in (*range(6, 16), 500)]
    parts_df = sketch_text_pairs(spark, [(text[:25], text[10:]) for text in texts])
    expected_df = sketch_text_pairs(spark, [(text, None) for text in texts]).select(
        "one"
    )
    assert (
        parts_df.select(merge_sketches(col("one"), col("other"))).collect()
        == expected_df.collect()
    )


def test_edge_case_texts_match_only_themselves(spark):
    pairs = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    left_col, right_col = col("one"), col("other")
    metrics = (
        containment(left_col, right_col),
        resemblance(left_col, right_col),
        sketch_to_hex(left_col) == sketch_to_hex(right_col),
    )
    actual = (
        sketch_text_pairs(spark, pairs)
        .select(*metrics, sketch_from_hex(sketch_to_hex(left_col)) == left_col)
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (*[(left or "") == (right or "")] * 3, True) for left, right in pairs
    ]


def test_empty_input(spark):
    assert make_docs_df(spark, []).select(sketch(col("text"))).collect() == []
