"""Tests for near-duplicate grouping, using a brute-force pairwise comparison as a reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallydesk.llm.hyperminhash import (
    band_keys,
    band_width,
    estimated_jaccard,
    compute_registers,
)
from tallydesk.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallydesk.session import create_literal_df, session_settings
from tests.compare import assert_same_rows
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_words,
    tokenize_words,
)


def brute_force_duplicate_groups(
    rows: list[tuple], threshold_percent: int
) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[i : i + 5])
                    for i in range(max(len(words) - 4, bool(words)))
                },
            )
        )
    group_by_doc = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            left
            and None not in (left_id, right_id)
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            low, high = sorted([group_by_doc[left_id], group_by_doc[right_id]])
            group_by_doc = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_by_doc.items()
            }
    return [
        (doc_id, len(shingles), group_by_doc[doc_id], group_by_doc[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def add_suffix_to_words(words: list[str], positions: list[int], suffix: object) -> str:
    return " ".join(
        f"{word}-{suffix}" if i in positions else word for i, word in enumerate(words)
    )


def generate_overlapping_sets(size: int, jaccard: float, seed: int) -> list[np.ndarray]:
    hashes = np.random.default_rng(seed).integers(2**64, size=size, dtype=np.uint64)
    num_exclusive = round(size * (1 - jaccard) / 2)
    return [np.sort(hashes[num_exclusive:]), np.sort(hashes[: size - num_exclusive])]


def test_jaccard_estimate_is_unbiased_for_small_and_large_sets(spark):
    cases = [
        (size, jaccard, seed)
        for size in (20, 200, 20_000)
        for jaccard in (0.0, 0.5, 0.8)
        for seed in range(40)
    ]
    rows = []
    for size, jaccard, seed in cases:
        hash_sets = generate_overlapping_sets(size, jaccard, seed)
        rows.append(
            (
                size,
                jaccard,
                *compute_registers(hash_sets).view(np.int16).tolist(),
                len(hash_sets[0]),
            )
        )
    pairs_df = create_literal_df(
        spark,
        rows,
        "size int, jaccard double, one array<short>, other array<short>, n long",
    )
    estimate = estimated_jaccard(col("one"), col("other"), col("n"), col("n"))
    for _, jaccard, mean in (
        pairs_df.groupBy("size", "jaccard").agg(avg(estimate)).collect()
    ):
        assert mean == pytest.approx(jaccard, abs=0.025)


@pytest.mark.parametrize("size", [10, 40, 1000])
def test_similar_sets_share_a_band_and_disjoint_sets_do_not(size):
    for seed in range(100):
        for jaccard in (0.8, 0.0):
            left_keys, right_keys = band_keys(
                compute_registers(generate_overlapping_sets(size, jaccard, seed)),
                band_width(0.8, 1e-6),
            )
            assert (left_keys == right_keys).any() == bool(jaccard)


@pytest.mark.parametrize(("percent", "small_bucket"), [(85, 8), (80, 1)])
def test_groups_match_brute_force_for_clusters_chains_and_boilerplate(
    spark, percent, small_bucket
):
    rng = random.Random(percent)
    cluster, chain, boilerplate, threshold_words = (
        generate_words(count, seed) for seed, count in enumerate([135, 150, 60, 104])
    )
    texts = [
        *[
            add_suffix_to_words(
                cluster, rng.sample(range(5, 130, 12), rng.randint(1, 3)), i
            )
            for i in range(90)
        ],
        *[
            add_suffix_to_words(cluster, [7, 40, 80, 100, 1 + i % 3], i // 2)
            for i in range(20)
        ],
        *[add_suffix_to_words(chain, range(0, 6 * i, 6), "drift") for i in range(20)],
        *[
            " ".join(boilerplate + generate_words(rng.randint(3, 25), 100 + i))
            for i in range(60)
        ],
        *[" ".join(threshold_words[:length]) for length in (104, percent + 4)],
        " ".join(threshold_words[-percent - 3 :]),
        *[" ".join(chain).upper()] * 30,
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual_df = near_duplicate_groups(
            make_docs_df(spark, rows), percent / 100, small_bucket=small_bucket
        )
        assert_same_rows(actual_df, brute_force_duplicate_groups(rows, percent))


def test_groups_match_brute_force_for_edge_case_rows(spark):
    long_doc_words = generate_words(100_000, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *[
            (50, "two  words"),
            (50, "two  words"),
            (50, "a bridge"),
            (51, "A bridge"),
            (None, "a bridge"),
        ],
        *[
            (60, " ".join(long_doc_words)),
            (61, add_suffix_to_words(long_doc_words, [0, 99_999], "end")),
            (62, " ".join(long_doc_words[:900])),
        ],
    ]
    assert_same_rows(
        near_duplicate_groups(make_docs_df(spark, rows)),
        brute_force_duplicate_groups(rows, 80),
    )


def test_deduplication_keeps_min_id_and_preserves_columns(spark):
    docs_df = make_docs_df(
        spark, [(2, "a b c"), (1, "A B C"), (1, "A B C"), (3, None), (4, None)]
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), docs_df.filter("doc_id != 2").distinct()
    )


def test_empty_input(spark):
    assert near_duplicate_groups(make_docs_df(spark, [])).isEmpty()
